"""Streaming ingestion of manifest lines and text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, pmod, when, xxhash64

from modelmill import storage
from modelmill.operators.examples import QUESTION_CLASSES, label_index
from modelmill.session import get_shuffle_partitions
from modelmill.sources.manifests import TEXT_CLASS, parse_lines, parse_well_formed_items
from modelmill.streaming.job import StreamJob

QUARANTINE = "quarantine"


def _build_append_job(df: DataFrame, folder: str, *partition_by: str) -> StreamJob:
    """Build a Parquet append job. Spark's file sink logs each committed batch's files, so writes are exactly-once."""
    table_path = storage.join(folder, "table")
    writer = (
        df.writeStream.format("parquet")
        .option("path", table_path)
        .partitionBy(*partition_by)
    )
    return StreamJob(
        writer,
        folder,
        lambda: df.sparkSession.read.schema(df.schema).parquet(table_path),
    )


def line_import(lines: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends parsed lines to their dataset's partition and quarantines malformed raw lines.

    The table is partitioned by `destination`. All partitions share one sink, so each batch commits atomically.
    """
    well_formed = col("well_formed")
    routing_cols = {
        "destination": when(well_formed, col("dataset")).otherwise(QUARANTINE),
        "raw_line": when(~well_formed, col("raw_line")),
    }
    return _build_append_job(
        parse_lines(lines).withColumns(routing_cols).drop("well_formed"),
        folder,
        "destination",
    )


def summarize_imports(imported_df: DataFrame) -> DataFrame:
    """Return the `imported` and `quarantined` line counts and the `first_bad_line` per dataset and file."""
    is_quarantined = col("destination") == QUARANTINE
    return imported_df.groupBy("dataset", "source_file").agg(
        count_if(~is_quarantined).alias("imported"),
        count_if(is_quarantined).alias("quarantined"),
        F.min(when(is_quarantined, col("line_no"))).alias("first_bad_line"),
    )


def text_examples(
    lines: DataFrame,
    texts: DataFrame,
    folder: str,
    classes: Sequence[str] = QUESTION_CLASSES,
) -> StreamJob:
    """Build a job that appends an example once its manifest line and text have both arrived, however late.

    Stream-stream joins do not handle skew automatically, so the lines of each URI are salted. Each text
    is first joined with the few salt values in use for its URI, then with the lines on URI and salt.
    """
    salt = pmod(xxhash64("line_id"), lit(get_shuffle_partitions(lines.sparkSession)))
    labelled_df = parse_well_formed_items(lines, TEXT_CLASS).select(
        "line_id",
        "ml_use",
        "uri",
        label_index(classes).alias("label_index"),
        "written_at",
        salt.alias("lane"),
    )
    valid_lines_df = labelled_df.dropna(subset="label_index")
    salted_texts_df = texts.dropna(subset="body").join(
        valid_lines_df.select("uri", "lane").distinct(), "uri"
    )
    examples_df = valid_lines_df.join(salted_texts_df, ["uri", "lane"]).select(
        "line_id",
        "ml_use",
        "uri",
        "label_index",
        "body",
        greatest("written_at", "updated_at").alias("ready_at"),
    )
    return _build_append_job(examples_df, folder)
