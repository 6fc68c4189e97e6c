"""Tests for reading manifests and the objects they reference. All lines are synthetic, some deliberately invalid."""

import gzip
import json
from pathlib import Path

import pytest

from modelmill.errors import DataError, SettingsError
from modelmill.operators import masks
from modelmill.operators.examples import parse_and_materialise
from modelmill.plans import imports, text
from modelmill.session import create_local_df
from modelmill.sources.manifests import (
    IMAGE_CLASS,
    IMAGE_MASK,
    TEXT_CLASS,
    parse_lines,
    read_manifests,
)
from modelmill.sources.objects import (
    read_binary_objects,
    read_image_objects,
    read_text_objects,
    write_objects,
)
from modelmill.sources.tables import read_table
from tests.support import index_by_key, collect_rows, table


def _make_classification_line(uri_key, uri, label):
    return json.dumps(
        {uri_key: uri, "classificationAnnotations": [{"displayName": label}]}
    )


@pytest.fixture
def flower_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'rose.png,roses\n\n"odd,""name"".png",daisy\r\nrose.png,Roses\n'
    )
    lines = [
        _make_classification_line("imageGcsUri", "rose.png", "tulips"),
        _make_classification_line("imageGcsUri", 7, "daisy"),
    ]
    (tmp_path / "b.jsonl").write_text("\n".join(lines))
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"rose.png,daisy\n"))
    return read_manifests(
        spark, [f"{tmp_path}/*.csv*", f"{tmp_path}/b.jsonl"], IMAGE_CLASS
    )


@pytest.fixture
def one_image(spark):
    return table(
        spark,
        "image_objects",
        [{"uri": "rose.png", "height": 1, "width": 1, "pixels": [9, 9, 9]}],
    )


def test_quoted_csv_fields_are_unescaped(flower_lines):
    assert {row.uri for row in parse_lines(flower_lines).collect()} == {
        "rose.png",
        'odd,"name".png',
        None,
    }


def test_import_registers_valid_lines_and_quarantines_invalid_lines(
    workspace, flower_lines, one_image
):
    result = imports.import_image_classes(
        workspace, "flowers", flower_lines, one_image, item_labels={"crew": "a"}
    )
    dataset = workspace.datasets.open("flowers")
    assert (dataset.info.import_schema, dataset.info.item_labels) == (
        IMAGE_CLASS,
        {"crew": "a"},
    )
    assert sorted(row.label_index for row in dataset.rows.collect()) == [0, 2, 4]
    quarantined = {
        (row.source_file.rpartition("/")[2], row.line_no): row.status
        for row in result.quarantine.collect()
    }
    assert quarantined == {
        ("a.csv", 2): "malformed",
        ("a.csv", 3): "missing_image",
        ("a.csv", 4): "unknown_label",
        ("b.jsonl", 2): "malformed",
    }


def test_failed_strict_import_does_not_register_dataset(
    workspace, flower_lines, one_image
):
    with pytest.raises(DataError, match="line_no"):
        imports.import_image_classes(
            workspace, "flowers", flower_lines, one_image, strict=True
        )
    assert "flowers" not in workspace.datasets


@pytest.mark.usefixtures("every_group_is_hot")
def test_line_numbers_are_correct_when_file_spans_partitions(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 3001))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_manifests(spark, str(tmp_path / "long.csv"), IMAGE_CLASS).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len({line.line_id for line in lines}) == 3000
    assert all(line.line_no == int(line.raw_line) for line in lines)


def test_read_manifests_rejects_empty_sources_and_unknown_dataset_type(spark):
    for sources, dataset in (
        ([], IMAGE_CLASS),
        ({"training": ""}, TEXT_CLASS),
        ("a.csv", "audio"),
    ):
        with pytest.raises(SettingsError):
            read_manifests(spark, sources, dataset)


def test_load_texts_reads_files_referenced_by_each_split(spark, workspace, tmp_path):
    (tmp_path / "texts").mkdir()
    (tmp_path / "texts/one two.txt").write_bytes("caf\u00e9\r\nsecond line\n".encode())
    (tmp_path / "texts/binary.txt").write_bytes(b"\xff\xfe")
    names_by_split = {"training": ["one two", "one two", "absent"], "test": ["binary"]}
    for split, names in names_by_split.items():
        lines = [
            _make_classification_line(
                "textContent", f"file://{tmp_path}/texts/{name}.txt", "java"
            )
            for name in names
        ]
        (tmp_path / f"{split}-1.jsonl").write_text("\n".join(lines))
    lines = read_manifests(
        spark, {split: f"{tmp_path}/{split}-*" for split in names_by_split}, TEXT_CLASS
    )
    run = workspace.new_run("load")
    texts_df = read_text_objects(spark, str(tmp_path / "texts"))

    loaded_df = text.load_texts(run, lines, texts_df)
    assert [row.body for row in loaded_df.filter("status = 'ok'").collect()] == [
        "caf\u00e9\r\nsecond line\n"
    ] * 2
    counts = index_by_key(spark.read.parquet(run.path("counts")), "ml_use")
    assert counts["training"] == {
        "ml_use": "training",
        "manifest_files": 1,
        "files": 3,
        "texts": 2,
        "labels": 3,
    }
    with pytest.raises(DataError, match="missing_text"):
        text.load_texts(workspace.new_run("load"), lines, texts_df, strict=True)


def test_object_readers_include_empty_files(spark, tmp_path):
    bodies = {
        f"file://{tmp_path}/{name}": body
        for name, body in (("a b+%20é.txt", ""), ("c d+%20é.txt", "text"))
    }
    for uri, body in bodies.items():
        Path(uri.removeprefix("file://")).write_text(body)
    assert sorted(
        read_text_objects(spark, str(tmp_path)).select("uri", "body").collect()
    ) == sorted(bodies.items())
    images_df = read_image_objects(spark, str(tmp_path)).select("uri", "readable")
    assert sorted(images_df.collect()) == [(uri, False) for uri in bodies]


def test_write_objects_is_idempotent_and_round_trips(spark, tmp_path):
    files = [
        (f"file://{tmp_path}/new folder/{name}", name.encode())
        for name in ("a.gz", "b c.png", "deep/d")
    ]
    objects_df = create_local_df(spark, files, "uri string, file_bytes binary")
    assert write_objects(objects_df) == write_objects(objects_df) == 3
    assert index_by_key(
        read_binary_objects(spark, str(tmp_path)).drop("updated_at"), "uri"
    ) == index_by_key(collect_rows(objects_df), "uri")


def test_build_class_masks_raises_on_invalid_line_in_strict_mode(spark, awkward_dir):
    parsed_df = parse_and_materialise(
        read_table(spark, awkward_dir, "manifest_lines"), IMAGE_MASK
    ).filter("well_formed")
    images_df = read_table(spark, awkward_dir, "image_objects")
    with pytest.raises(DataError, match="missing_mask|unknown_label"):
        masks.build_class_masks(
            parsed_df, images_df, masks.build_class_vocabulary(parsed_df), strict=True
        )
