"""Tests for catalog tables, exports and shards."""

import gzip
from datetime import date, datetime
from pathlib import Path

import pytest

from modelmill.errors import DataError, SettingsError
from modelmill.session import create_local_df
from modelmill.sources.catalog import Source, query_to_table, get_table_location
from modelmill.sources.exports import (
    ExportFormat,
    export_table,
    is_format_available,
    read_export,
    cast_datetimes_to_string,
)
from modelmill.sources.shards import in_range, read_shards, write_shards
from modelmill.sources.tables import read_table
from tests.support import assert_same_rows, collect_rows, read_table_rows


def test_table_name_is_generated_when_missing(spark):
    table_names = [
        query_to_table(spark, "SELECT 1 AS one", table) for table in (None, "")
    ]
    assert table_names[0] != table_names[1]
    assert (
        spark.read.parquet(get_table_location(spark, table_names[0])).collect()
        == spark.table(table_names[0]).collect()
        == [(1,)]
    )


def test_query_to_table_populates_empty_table_and_rejects_non_empty_table(spark):
    query_to_table(spark, "SELECT 1 AS a, 'x' AS b LIMIT 0", "fill_once")
    assert query_to_table(spark, "SELECT 'y' AS b, 2 AS a", "fill_once") == "fill_once"
    with pytest.raises(DataError, match="already holds rows"):
        query_to_table(spark, "SELECT 3 AS a, 'z' AS b", "fill_once")
    assert spark.table("fill_once").collect() == [(2, "y")]


@pytest.mark.parametrize(
    "given", [{}, {"table": ""}, {"table": "a", "query": "SELECT 1"}]
)
def test_source_requires_exactly_one_of_table_or_query(given):
    with pytest.raises(SettingsError):
        Source(**given)


@pytest.mark.parametrize(
    ("name", "file_format"),
    [
        ("specimens", ExportFormat("csv", delimiter="\t", header=False)),
        ("specimens", ExportFormat("csv", "bzip2", delimiter="|")),
        ("specimens", ExportFormat("json", "deflate")),
        ("manifest_lines", ExportFormat("csv")),
        ("training_runs", ExportFormat("json")),
        ("image_objects", ExportFormat("orc", "zlib")),
        ("web_sessions", ExportFormat("parquet", "zstd")),
    ],
)
def test_exports_round_trip_exactly(spark, awkward_dir, tmp_path, name, file_format):
    export_path = export_table(
        read_table(spark, awkward_dir, name), str(tmp_path / "out"), file_format
    )
    assert_same_rows(
        read_export(spark, export_path), read_table_rows(awkward_dir, name), tolerance=0
    )


def test_single_column_csv_preserves_null_rows(spark, tmp_path):
    notes_df = create_local_df(spark, zip([None, "", " ", "a", None]), "note string")
    assert_same_rows(
        read_export(spark, export_table(notes_df, str(tmp_path / "out"))),
        collect_rows(notes_df),
    )


@pytest.mark.parametrize("header", [True, False])
def test_csv_options_apply_to_every_part_file(spark, tmp_path, header):
    df = spark.range(2, numPartitions=2).selectExpr("id", "'a;b' AS note")
    export_table(df, str(tmp_path / "out"), ExportFormat("csv", "gzip", ";", header))
    contents = sorted(
        gzip.decompress(part_file.read_bytes()).decode()
        for part_file in tmp_path.glob("out/*.csv.gz")
    )
    assert contents == [
        "id;note\n" * header + f'{row_id};"a;b"\n' for row_id in range(2)
    ]


def test_csv_export_rejects_nested_columns(spark, small_dir, tmp_path):
    with pytest.raises(SettingsError, match="totals, device, geo_network"):
        export_table(
            read_table(spark, small_dir, "web_sessions"), str(tmp_path / "out")
        )


@pytest.mark.parametrize(
    "settings",
    [("xlsx",), ("csv", "snappy"), ("csv", "none", '"'), ("csv", "none", "")],
)
def test_export_format_rejects_invalid_settings(settings):
    with pytest.raises(SettingsError):
        ExportFormat(*settings)


@pytest.mark.parametrize("logical_types", [True, False])
def test_avro_round_trips_or_raises_when_not_installed(
    spark, small_dir, tmp_path, logical_types
):
    images_df = read_table(spark, small_dir, "image_objects")
    avro_format = ExportFormat("avro", logical_types=logical_types)
    if is_format_available(spark, "avro"):
        assert_same_rows(
            read_export(
                spark, export_table(images_df, str(tmp_path / "out"), avro_format)
            ),
            collect_rows(images_df),
        )
    else:
        with pytest.raises(SettingsError, match="not installed"):
            export_table(images_df, str(tmp_path / "out"), avro_format)


def test_casting_datetimes_to_string_preserves_microseconds(spark):
    row = (1, date(2017, 3, 12), datetime(2017, 3, 12, 2, 30, 0, 1))
    df = create_local_df(spark, [row], "n int, d date, t timestamp_ntz")
    assert cast_datetimes_to_string(df).first() == (
        1,
        "2017-03-12",
        "2017-03-12 02:30:00.000001",
    )


def test_out_of_range_shards_are_pruned(spark, tmp_path):
    df = create_local_df(
        spark, enumerate(["0099", "0100", "0102", "0103"]), "id int, suffix string"
    )
    shards_dir = write_shards(df, str(tmp_path / "shards"))
    for part_file in Path(shards_dir).glob("suffix=0103/*.parquet"):
        part_file.write_bytes(b"damaged for this test")
    in_range_df = read_shards(spark, shards_dir, df.schema, in_range(("0100", "0102")))
    assert sorted(in_range_df.collect()) == [(1, "0100"), (2, "0102")]


def test_suffixes_unsafe_for_partition_paths_are_preserved(spark, tmp_path):
    suffixes = ["", "1", "1\x00", "1/\u00e9", "1" * 400, "__HIVE_DEFAULT_PARTITION__"]
    df = create_local_df(spark, enumerate(suffixes), "id int, suffix string")
    shards_dir = write_shards(df, str(tmp_path / "shards"))
    assert sorted(read_shards(spark, shards_dir, df.schema).collect()) == df.collect()
    assert (
        sorted(
            read_shards(spark, shards_dir, df.schema, in_range(("1", "2"))).collect()
        )
        == df.collect()[1:5]
    )
