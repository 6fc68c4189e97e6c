"""Test conversion of labelled patches to PNG files, a manifest and a dataset."""

import hashlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from modelmill.errors import DataError
from modelmill.functions.legend import LEGEND
from modelmill.operators import patches
from modelmill.plans.patches import convert_patches, read_class_balance
from modelmill.plans.workspace import Workspace
from modelmill.queries import patches as queries
from modelmill.queries import patches_sql
from modelmill.sources.tables import read_table
from tests.png_files import read_png
from tests.support import (
    assert_same_rows,
    index_by_key,
    read_json_lines,
    run_sql,
    read_table_rows,
)

ANNOTATION_KEYS = ("patch_id", "annotator")


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def conversion(spark, tables):
    return convert_patches(
        Workspace.scratch(spark), read_table(spark, tables, "patch_records")
    )


@pytest.fixture(scope="module")
def written(conversion):
    return index_by_key(conversion.rows.dropna(subset="image_uri"), *ANNOTATION_KEYS)


def _pixels(uri):
    return read_png(Path(uri.removeprefix("file://")).read_bytes())["pixels"]


def test_writes_only_deduplicated_training_annotations(
    spark, tables, conversion, written
):
    rows = index_by_key(conversion.rows, *ANNOTATION_KEYS)
    duplicates = run_sql(tables, patches_sql.DUPLICATE_MASKS)
    colourised_masks = index_by_key(
        run_sql(tables, patches_sql.COLOURISED_MASKS), *ANNOTATION_KEYS
    )
    assert rows.keys() == colourised_masks.keys()
    assert all(
        row["class_names"] == colourised_masks[key]["class_names"]
        for key, row in rows.items()
    )
    assert {key for key, row in rows.items() if row["is_duplicate"]} == index_by_key(
        duplicates, *ANNOTATION_KEYS
    ).keys()
    assert written.keys() == {
        key
        for key, row in rows.items()
        if row["ml_use"] == "train" and not row["is_duplicate"]
    }
    assert sum(
        path.is_file() for path in Path(conversion.run.path("images")).rglob("*")
    ) == 2 * len(written)

    assert_same_rows(spark.read.parquet(conversion.run.path("duplicates")), duplicates)
    quarantined_count = spark.read.parquet(conversion.run.path("quarantine")).count()
    assert (
        quarantined_count
        == len(read_table_rows(tables, "patch_records")) - len(rows) / 2
    )


def test_files_contain_contrast_stretched_image_and_colourised_mask(tables, written):
    records = index_by_key(read_table_rows(tables, "patch_records"), "patch_id")
    for (patch_id, _), row in written.items():
        assert row["mask_uri"] == row["image_uri"].removesuffix(".png") + "_mask.png"
        assert (
            hashlib.md5(bytes(_pixels(row["mask_uri"]))).hexdigest() == row["mask_md5"]
        )
        values = np.array([records[patch_id][band] for band in "rgb"]).T.ravel()
        stretched = (values - values.min()) / (np.ptp(values) or 1) * 255
        assert _pixels(row["image_uri"]) == stretched.astype(int).tolist()


def test_manifest_lists_each_image_mask_pair_with_its_colours(conversion, written):
    def build_colour_spec(class_name):
        normalised_rgb = [byte / 255 for byte in bytes.fromhex(LEGEND[class_name])]
        return {
            "color": dict(zip(("red", "green", "blue"), normalised_rgb)),
            "displayName": class_name,
        }

    def build_line(row):
        colours = [build_colour_spec(name) for name in row["class_names"]]
        return {
            "imageGcsUri": row["image_uri"],
            "segmentationAnnotation": {
                "categoryMaskGcsUri": row["mask_uri"],
                "annotationSpecColors": colours,
            },
            "dataItemResourceLabels": {"ml_use": "train"},
        }

    assert_same_rows(
        read_json_lines(conversion.run.path("manifest")),
        [build_line(row) for row in written.values()],
    )
    assert conversion.dataset.split("training").count() == len(written)


def test_class_balance_matches_source_annotations(tables, conversion, written):
    records = index_by_key(read_table_rows(tables, "patch_records"), "patch_id")
    class_names = dict(enumerate(LEGEND))
    label_masks = [
        records[patch_id][f"label_{annotator}"] for patch_id, annotator in written
    ]
    label_counts = Counter(
        class_names.get(label) for mask in label_masks for label in mask
    )
    balance = dict(
        read_class_balance(conversion.run).select("class_name", "pixels").collect()
    )
    assert sum(balance.values()) == label_counts.total()
    non_black_classes = [name for name, colour in LEGEND.items() if colour != "000000"]
    assert [balance.get(name, 0) for name in non_black_classes] == [
        label_counts[name] for name in non_black_classes
    ]


def test_strict_mode_raises_on_invalid_shape_or_duplicate(
    spark, awkward_dir, workspace
):
    records_df = read_table(spark, awkward_dir, "patch_records")
    with pytest.raises(DataError, match="declared shape"):
        convert_patches(workspace, records_df, strict=True)
    with pytest.raises(DataError, match="repeats an earlier one.*first_patch_id"):
        convert_patches(
            workspace, patches.filter_valid_patches(records_df), strict=True
        )
    assert not list(Path(workspace.root).rglob("*.png"))


def test_empty_input_produces_empty_dataset(spark, empty_dir):
    assert queries.patch_dataset_balance(spark, empty_dir).collect() == [
        (0, "background", 0, 0)
    ]
