"""Small versions of all tables, dense with edge cases. All data is synthetic and deliberately corrupted."""

import json
import math
import random
from datetime import datetime, timedelta

from modelmill.operators.examples import FLOWER_CLASSES, QUESTION_CLASSES
from tests.png_files import GREY, RGBA, write_png

NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
SPLIT_NAMES = ("training",) * 6 + (
    "validation",
    "validation",
    "test",
    "test",
    "Training",
    "",
    None,
)
TEXTS = (
    *(
        None,
        "",
        " ",
        "NULL",
        "null",
        "\\N",
        '"',
        '""',
        ",",
        "a,b",
        ' "quoted" ',
        "back\\",
        '\\"',
        "tab\there",
        "#note",
    ),
    *(
        "line\nbreak",
        "line\r\nbreak",
        "lone\rreturn",
        "\n",
        "end\r",
        "caf\u00e9",
        "cafe\u0301",
        "\U0001f331",
        "\uffee",
    ),
    *("\ufeffmark", "nul\x00byte", "a=b", "x" * 9000),
)
MALFORMED_DOCUMENTS = (
    None,
    "",
    " ",
    "null",
    "7",
    '"a"',
    "[]",
    "[{}]",
    "{}",
    '{"a": 1',
    '{"a": 1} x',
    "{},{}",
    "{'a': 1}",
)
UNEXPECTED_JSON_VALUES = (
    None,
    True,
    "0.5",
    "",
    [],
    [0.5],
    {},
    {"a": 1},
    -1,
    2,
    1.5,
    1e-30,
    12345678901234567890123,
)


class RandomValueGenerator(random.Random):
    """Seeded generator of mostly valid values with occasional edge cases."""

    def mostly(self, default, *alternatives, share: float = 0.15):
        return self.choice(alternatives) if self.random() < share else default

    def time(self) -> datetime:
        # 02:30 on this date falls in the DST gap of the session time zone.
        return datetime(
            2017,
            3,
            12,
            1 + self.randrange(4),
            30,
            microsecond=self.choice((0, 1, 999999)),
        )

    def damaged(self, values: list, *invalid_values) -> list | None:
        corrupted = [*values[:-1], self.choice((None, *invalid_values))]
        return self.mostly(
            values, None, [], values[1:], values * 2, corrupted, corrupted, corrupted
        )

    def stray_json(self, value, share: float):
        """Randomly drop fields from a JSON value or substitute unexpected values, at any depth."""
        if isinstance(value, dict):
            value = {
                key: self.stray_json(child, share)
                for key, child in value.items()
                if self.random() > share / 2
            }
        elif isinstance(value, list):
            value = [self.stray_json(child, share) for child in value]
        return self.mostly(value, *UNEXPECTED_JSON_VALUES, share=share)

    def document(self, value: dict, share: float = 0.04) -> str | None:
        text = json.dumps(
            self.stray_json(value, share), ensure_ascii=self.random() < 0.5
        )
        return self.mostly(
            text,
            f" {text}\r\n",
            text[:-1],
            text + "}",
            *MALFORMED_DOCUMENTS,
            share=0.12,
        )


def _generate_web_sessions(rng: RandomValueGenerator) -> list[dict]:
    days = (
        "20160731",
        "20160801",
        "20170315",
        "20170626",
        "20170630",
        "20170701",
        "20170712",
        "20170801",
        "20170901",
    )
    irregular_suffixes = (
        "",
        "0042",
        "20170315_redo",
        "20170630_redo",
        "20170315/a=b %41",
        "20170901 ",
        "intraday_20170901",
    )
    rows = []
    for i in range(400):
        pageviews = rng.mostly(rng.randrange(12), None, -3, 10**6)
        has_transactions = rng.random() < (0.7 if (pageviews or 0) > 7 else 0.1)
        operating_system = rng.mostly(rng.choice(("Droyd", "Lumen")), "droyd", *TEXTS)
        totals = {
            "transactions": rng.randrange(2) if has_transactions else None,
            "pageviews": pageviews,
        }
        device = {
            "operating_system": operating_system,
            "is_mobile": rng.choice((True, False, None)),
        }
        row = {
            "session_id": rng.mostly(i, 7, 2**63 - 1, -(2**63), share=0.35),
            "suffix": rng.mostly(rng.choice(days), *irregular_suffixes),
            "visitor_id": rng.choice((None, 0, i)),
            "visit_start": rng.mostly(rng.time(), None),
            "totals": rng.mostly(totals, None, {}),
            "device": rng.mostly(device, None, {}),
            "geo_network": rng.mostly(
                {"country": rng.choice(("North", "South", "true", ""))}, None, {}
            ),
            "landing_page": rng.choice(TEXTS),
            "exported_at": rng.time() + timedelta(seconds=2 * i),
        }
        rows += [row] * rng.mostly(1, 2, 3)
    return rows


def _generate_specimens(rng: RandomValueGenerator) -> list[dict]:
    rows = []
    for i in range(300):
        species_index = rng.randrange(3)
        baselines = {
            "bill_length_mm": 30,
            "bill_depth_mm": 15,
            "flipper_length_mm": 180,
            "body_mass_g": 3000,
        }
        row = {
            "specimen_id": rng.mostly(i, 1, -1),
            "species": rng.mostly(
                ("auk", "tern", "skua")[species_index], None, "", "a,b", share=0.08
            ),
            "island": rng.mostly(rng.choice(("East", "West")), *TEXTS),
            "sex": rng.choice(("MALE", "FEMALE", ".", "", None)),
            "ml_use": rng.choice(SPLIT_NAMES),
            "field_note": rng.choice(TEXTS),
        }
        for name, baseline in baselines.items():
            row[name] = rng.mostly(
                baseline * rng.gauss(1 + species_index / 3, 0.05),
                *NON_FINITE_VALUES,
                -0.0,
                5e-324,
                share=0.08,
            )
        rows += [row] * rng.mostly(1, 2)
    return [*rows, {"specimen_id": 0}]


def _generate_model_weights() -> list[dict]:
    terms_by_model = {
        ("a", "logistic_reg"): [
            ("intercept", "", -2.0),
            ("pageviews", "", 0.25),
            ("os", "", 0.5),
            ("os", "a=b", 9.0),
        ],
        ("b", "logistic_reg"): [("shoe_size", "", 1.0), ("intercept", "", math.nan)],
        ('c "\u00e9"', "logistic_reg"): [
            *[
                ("intercept", "", -1.0),
                ("intercept", "again", 0.5),
                ("pageviews", "", 0.125),
            ],
            *[
                ("is_mobile", "true", 0.5),
                ("is_mobile", "false", -0.25),
                ("is_mobile", "", 4.0),
            ],
            *[
                ("country", "true", 1.0),
                ("country", "North", -40.0),
                ("island", "East", 3.0),
            ],
            ("os", "Droyd", math.inf),
        ],
        ("a", "linear_reg"): [
            ("flipper_length_mm", "", 16.5),
            ("sex", "MALE", 200.0),
            ("sex", "", -7.0),
        ],
        ("mass", "linear_reg"): [
            ("intercept", "", 4000.0),
            ("island", "East", -math.inf),
            ("body_mass_g", "", 0.125),
        ],
    }
    columns = ("model_name", "model_type", "feature", "category", "weight")
    return [
        dict(zip(columns, (*model, *term)))
        for model, terms in terms_by_model.items()
        for term in terms
    ]


def _uri(rng: RandomValueGenerator, bucket: str) -> str:
    """Generate a URI. About a third point to the same object, and some point to objects that do not exist."""
    return f"store://{bucket}/{rng.mostly(rng.randrange(44), 0, share=0.33)}"


def _generate_classification_line(
    rng: RandomValueGenerator,
    uri_key: str,
    bucket: str,
    classes: tuple[str, ...],
    as_csv: bool,
) -> str | None:
    uri = _uri(rng, bucket)
    label = rng.mostly(
        classes[int(uri.rpartition("/")[2]) % len(classes)],
        "Java",
        "roses ",
        "",
        'a "b", c',
    )
    if not as_csv:
        annotations = [{"displayName": label}, {"displayName": classes[0]}][
            : rng.mostly(1, 0, 2, 2)
        ]
        return rng.document(
            {uri_key: uri, "classificationAnnotations": annotations, "extra": [1]}
        )
    quoted_line = '"{}","{}"'.format(uri, label.replace('"', '""'))
    malformed_lines = (
        None,
        "",
        ",",
        uri,
        f"{uri},{label},",
        f'{uri},"{label}',
        f'"{uri}"x,{label}',
        f"{uri}, {label}",
    )
    return rng.mostly(rng.choice((f"{uri},{label}", quoted_line)), *malformed_lines)


def _generate_box_line(rng: RandomValueGenerator, as_csv: bool) -> str | None:
    def generate_box() -> dict:
        x = rng.choice((0, 0.25, 0.5))
        y = rng.choice((0.0, 0.125))
        edges = {"xMin": x, "yMin": y, "xMax": rng.mostly(x + 0.5, x, 1.25), "yMax": 1}
        return {
            "displayName": rng.choice(("weed", "weed, broad", "background")),
            **edges,
        }

    if not as_csv:
        boxes = [generate_box() for _ in range(rng.randrange(4))]
        return rng.document(
            {"imageGcsUri": _uri(rng, "photos"), "boundingBoxAnnotations": boxes},
            share=0.02,
        )
    label, *edges = generate_box().values()
    edge_case_cells = ("", "NaN", " 0.5", "0.5d", "0x1p-1", "5e-1", ".5", '"0.5"')
    cells = [rng.mostly(str(edge), *edge_case_cells, share=0.1) for edge in edges]
    return ",".join([_uri(rng, "photos"), f'"{label}"', *cells])


def _generate_mask_line(rng: RandomValueGenerator, ml_use: str | None) -> str | None:
    class_names = ["leaf", "Leaf", "stem", "background", "\uffee", "\U0001f331"] + [
        "mould"
    ] * (ml_use != "training")

    def generate_annotation() -> dict:
        colours = [
            {"red": rng.choice((0, 0.5, 1)), "green": rng.choice((0, 0.999)), "blue": 0}
            for _ in range(5)
        ]
        colour_specs = [
            {"color": colour, "displayName": rng.choice(class_names)}
            for colour in colours
        ]
        return {
            "categoryMaskGcsUri": _uri(rng, "masks"),
            "annotationSpecColors": colour_specs[: rng.randrange(6)],
        }

    mask = {"maskAnnotation": generate_annotation()}
    segmentation = {"segmentationAnnotation": generate_annotation()}
    annotation_fields = rng.choice(
        (
            mask,
            mask,
            segmentation,
            mask | segmentation,
            segmentation | {"maskAnnotation": rng.choice((None, 7))},
        )
    )
    return rng.document(
        {"imageGcsUri": _uri(rng, "photos"), **annotation_fields}, share=0.005
    )


def _generate_manifest_lines(rng: RandomValueGenerator) -> list[dict]:
    datasets = ("image_class", "text_class", "image_box", "image_mask")
    rows = []
    for line_id in range(700):
        dataset = rng.mostly(rng.choice(datasets), "", "audio", share=0.03)
        as_csv = rng.random() < (0.03 if dataset == "image_mask" else 0.4)
        ml_use = rng.choice(SPLIT_NAMES)
        if dataset == "image_mask":
            line = _generate_mask_line(rng, ml_use)
        elif dataset == "image_box":
            line = _generate_box_line(rng, as_csv)
        elif dataset == "text_class":
            line = _generate_classification_line(
                rng, "textContent", "texts", QUESTION_CLASSES, as_csv
            )
        else:
            line = _generate_classification_line(
                rng, "imageGcsUri", "photos", FLOWER_CLASSES, as_csv
            )
        extension = ".csv" if as_csv else rng.choice((".jsonl", ".CSV"))
        source_fields = {
            "line_id": line_id,
            "source_file": f"{dataset}/{line_id % 3}{extension}",
            "line_no": line_id * 37 % 701,
        }
        rows.append(
            {
                **source_fields,
                "dataset": dataset,
                "ml_use": ml_use,
                "raw_line": line,
                "written_at": rng.time(),
            }
        )
    return rows


def _generate_text_objects(rng: RandomValueGenerator) -> list[dict]:
    words = (
        "Foo.bar()",
        "FOO",
        "foo",
        "[UNK]",
        "?!",
        "\u00c9cole",
        "\u0130",
        "no\u00a0break",
        "a\x1fb",
        "a\x85b",
    )
    separators = (" ", " ", "  ", "\t", "\r\n", "\x0b", "\x0c")
    bodies = [
        "".join(
            word + rng.choice(separators)
            for word in rng.choices(words + TEXTS[1:] + (f"t{i % 4}",) * 9, k=num_words)
        )
        for i, num_words in enumerate(rng.choices((1, 12, 40, 420), k=37))
    ]
    indexed_bodies = enumerate([*bodies, None, "", "... !"])
    return [
        {"uri": f"store://texts/{i}", "body": body, "updated_at": rng.time()}
        for i, body in indexed_bodies
    ]


def _generate_image_objects(rng: RandomValueGenerator) -> list[dict]:
    uris = [
        f"store://{bucket}/{i}" for bucket in ("photos", "masks") for i in range(40)
    ]
    rows = []
    for uri in [*uris, "", "plain", "/rooted", "a/b://c/d", "x://", "x://y/"]:
        height, width = rng.mostly(
            (rng.randint(1, 9), rng.randint(1, 9)), (1, 1), (32, 32), (2, 150), (131, 3)
        )
        channel_levels = (
            ((0, 127, 128, 255), (0, 254), (0, 0, 0, 1))
            if "masks" in uri
            else (range(256),) * 3
        )
        pixels = [
            rng.choice(levels)
            for _ in range(height * width)
            for levels in channel_levels
        ]
        row = {
            "uri": uri,
            "height": height,
            "width": width,
            "pixels": pixels,
            "updated_at": rng.time(),
        }
        if not uri.endswith("/0"):
            row["pixels"] = rng.damaged(pixels, -1, -2, 256)
            invalid_sizes = ((None, width), (-height, -width), (2**31 - 1, 2**31 - 1))
            size_overrides = [
                {"height": size[0], "width": size[1]} for size in invalid_sizes
            ]
            row |= rng.mostly(
                {}, *size_overrides, {"width": 0, "pixels": []}, share=0.1
            )
        rows.append(row)
    return rows


def _generate_png_uploads(rng: RandomValueGenerator) -> list[dict]:
    samples = [[rng.randrange(256) for _ in range(12)] for _ in range(5)]
    valid_png = write_png(samples, filters=range(5))
    files = (
        valid_png,
        valid_png,
        write_png(samples, GREY),
        write_png(samples, RGBA, (4,)),
        None,
        b"",
        b"no image",
        valid_png[:50],
    )
    return [
        {"uri": f"store://new/{i}", "file_bytes": file, "updated_at": rng.time()}
        for i, file in enumerate(files)
    ]


def _generate_patch_records(rng: RandomValueGenerator) -> list[dict]:
    rows = []
    for patch_id in rng.sample(range(-20, 200), 70):
        side = rng.randint(1, 3)
        row = {
            band: [rng.choice((0, 7.5, 255, -3e38, 3e38)) for _ in range(side * side)]
            for band in "rgb"
        }
        for plane in ("label_1", "label_2"):
            classes = rng.choice(
                (
                    (0,),
                    (0, 13),
                    (1, 2),
                    (*range(15), -0.0, -0.5, -1, 2.5, 13.5, 255, 3e38),
                )
            )
            row[plane] = rng.choices(classes, k=side * side)
        for plane in rng.sample(sorted(row), 2):
            row[plane] = rng.damaged(row[plane], *NON_FINITE_VALUES)
        source_fields = {
            "patch_id": patch_id,
            "source_file": rng.mostly(f"tiles-{patch_id % 9}", "", share=0.33),
        }
        declared_side = rng.mostly(side, 0, -side, 2**31 - 1, share=0.08)
        rows.append(
            {**source_fields, **row, "side": declared_side, "written_at": rng.time()}
        )
    return rows


def _generate_training_runs(rng: RandomValueGenerator) -> list[dict]:
    def generate_score() -> float:
        return rng.choice((0, 0.25, 0.5, 0.5, 0.95, 1, -0.0, 1e-7, 0.1 + 0.2))

    def generate_evaluation() -> str | None:
        points = [
            {
                "confidenceThreshold": generate_score(),
                "recall": generate_score(),
                "falsePositiveRate": generate_score(),
            },
            {"recall": 1},
        ]
        matrix = {
            "annotationSpecs": [{"id": "1", "displayName": "a"}, {"displayName": ""}],
            "rows": [[1, 0], [2, 3]],
        }
        auc_metrics = {"auPrc": generate_score(), "auRoc": generate_score()}
        return rng.document(
            {**auc_metrics, "confidenceMetrics": points, "confusionMatrix": matrix}
        )

    job_names = (
        "  My__Job (2)!",
        "-a",
        "a--b-",
        "\u0130z",
        "\u212a",
        "ok\n",
        "a" * 128,
        "a" * 129,
        "!!",
        "",
        None,
    )
    uris = (
        None,
        "",
        "/",
        "//",
        "://",
        "s://",
        "s://b",
        "s://b/",
        "s://b//",
        "s://b/k/",
        "b/k",
        "s://b://x",
        "b/\n",
    )
    class_lists = (None, [], ["only"], ["a", None, "a"], ["accuracy", '"', ""])
    arguments = (
        "--test-run",
        "--test-run",
        "--epochs",
        "YES",
        "n",
        "0",
        "True ",
        "maybe",
        "",
        None,
    )
    rows = []
    for run_id in range(160):
        class_metrics = {
            "precision": generate_score(),
            "recall": generate_score(),
            "f1-score": generate_score(),
            "support": 12,
        }
        report = {
            rng.choice(TEXTS[1:]): class_metrics,
            "accuracy": 0.5,
            "macro avg": class_metrics,
        }
        thresholds = {
            rng.mostly("auRoc", "auroc"): generate_score(),
            "auPrc": generate_score(),
            "other": 9,
        }
        history = {
            "loss": [1.5, generate_score()],
            "val.loss": [],
            'a "b"': generate_score(),
            "": [[1]],
            "Loss": [2],
        }
        row = {
            "run_id": run_id,
            "started_at": rng.time(),
            "job_name": rng.mostly("nightly", *job_names, share=0.5),
            "run_args": rng.mostly(rng.choices(arguments, k=rng.randrange(5)), None),
            "class_names": rng.mostly(["a", "b", "c"], *class_lists, share=0.5),
            "metric_name": rng.mostly(
                "auPrc", "auRoc", "auprc", "a.b", "", None, share=0.3
            ),
            "greater_is_better": rng.choice((True, False, None)),
            "thresholds_json": rng.document(thresholds, share=0.1),
            "history_json": rng.document(history, share=0.1),
            "test_json": rng.choice(
                (
                    None,
                    rng.document(
                        {"auPrc": generate_score(), "a.b": generate_score(), "": 3}
                    ),
                )
            ),
            "confusion_json": rng.document(
                {"labels": ["\u00e9", "b"], "matrix": [[5, 0], [-1, 2**40]]}
            ),
            "report_json": rng.document(report, share=0.1),
            "evaluations": rng.mostly(
                [generate_evaluation() for _ in range(rng.choice((1, 1, 2)))], None, []
            ),
            "model_uri": rng.choice(uris),
        }
        rows.append(row | ({"class_names": ["a", "b", "c"]} if run_id == 0 else {}))
    return rows


def _generate_score_rows(
    rng: RandomValueGenerator, count: int, generate_fields
) -> list[dict]:
    """Generate score rows with duplicates. One run has about a third of the rows, and one run ID is unknown."""
    rows = []
    for _ in range(count):
        run_id = rng.mostly(rng.choice((*range(1, 24), 999)), 0, share=0.33)
        row = {
            "run_id": run_id,
            "example_id": rng.randrange(9),
            "scored_at": rng.time(),
        }
        row["weight"] = rng.mostly(0.5, 0.0, -0.5, 4.0, *NON_FINITE_VALUES, share=0.4)
        rows += [row | generate_fields(run_id)] * rng.mostly(1, 2)
    return rows


def _generate_binary_scores(rng: RandomValueGenerator) -> list[dict]:
    def generate_fields(run_id: int) -> dict:
        score = (
            rng.choice((0.0, -0.0, 0.5, 1.0))
            if run_id % 3 == 1
            else rng.random() ** (1 + 40 * (run_id % 2))
        )
        label = {2: 0, 3: 1}.get(run_id, rng.randrange(2))
        return {
            "label": rng.mostly(label, None, 2, -1),
            "score": rng.mostly(score, -1.0, 1.5, *NON_FINITE_VALUES),
        }

    return _generate_score_rows(rng, 600, generate_fields)


def _generate_class_scores(rng: RandomValueGenerator) -> list[dict]:
    def generate_fields(_run_id: int) -> dict:
        scores = rng.choices(
            (0.0, -0.0, 0.1, 0.5, 0.5, 1.0, -2.0, 3e38), k=rng.mostly(3, 1)
        )
        label = rng.mostly(rng.randrange(len(scores)), None, -1, 3)
        return {"label": label, "scores": rng.damaged(scores, *NON_FINITE_VALUES)}

    return _generate_score_rows(rng, 500, generate_fields)


def _generate_pixel_scores(rng: RandomValueGenerator) -> list[dict]:
    def generate_fields(run_id: int) -> dict:
        channels = rng.mostly(1 + run_id % 3, 1, 5)
        labels = [
            rng.randrange(max(channels, 2) if run_id % 4 else 1)
            for _ in range(rng.randint(1, 6))
        ]
        scores = rng.choices(
            (0.0, -0.0, 0.5, 0.5, 0.75, -3.0, 2000.0), k=len(labels) * channels
        )
        return {
            "channels": rng.mostly(channels, 0, -1, 2**31 - 1, -(2**31), share=0.05),
            "truth": rng.damaged(labels, -1, 255),
            "scores": rng.damaged(scores, *NON_FINITE_VALUES),
        }

    return _generate_score_rows(rng, 200, generate_fields)


def build_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every table, keyed by table name."""
    return {
        "web_sessions": _generate_web_sessions(RandomValueGenerator(1)),
        "specimens": _generate_specimens(RandomValueGenerator(2)),
        "model_weights": _generate_model_weights(),
        "manifest_lines": _generate_manifest_lines(RandomValueGenerator(3)),
        "text_objects": _generate_text_objects(RandomValueGenerator(4)),
        "image_objects": _generate_image_objects(RandomValueGenerator(5)),
        "png_uploads": _generate_png_uploads(RandomValueGenerator(6)),
        "patch_records": _generate_patch_records(RandomValueGenerator(7)),
        "training_runs": _generate_training_runs(RandomValueGenerator(8)),
        "binary_scores": _generate_binary_scores(RandomValueGenerator(9)),
        "class_scores": _generate_class_scores(RandomValueGenerator(10)),
        "pixel_scores": _generate_pixel_scores(RandomValueGenerator(11)),
    }
