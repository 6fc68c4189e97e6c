"""Input table schemas, and readers for tables stored as NAME.parquet in a data folder."""

import re

from pyspark.sql import DataFrame, SparkSession

from modelmill import storage

SCHEMAS = {
    "web_sessions": """
        session_id bigint, suffix string, visitor_id bigint, visit_start timestamp_ntz,
        totals struct<transactions: bigint, pageviews: bigint>,
        device struct<operating_system: string, is_mobile: boolean>,
        geo_network struct<country: string>, landing_page string, exported_at timestamp_ntz""",
    "specimens": """
        specimen_id bigint, species string, island string, bill_length_mm double, bill_depth_mm double,
        flipper_length_mm double, body_mass_g double, sex string, ml_use string, field_note string""",
    "model_weights": "model_name string, model_type string, feature string, category string, weight double",
    "manifest_lines": """
        line_id bigint, source_file string, line_no bigint, dataset string, ml_use string,
        raw_line string, written_at timestamp_ntz""",
    "text_objects": "uri string, body string, updated_at timestamp_ntz",
    "image_objects": "uri string, height int, width int, pixels array<smallint>, updated_at timestamp_ntz",
    "png_uploads": "uri string, file_bytes binary, updated_at timestamp_ntz",
    "patch_records": """
        patch_id bigint, source_file string, side int, r array<float>, g array<float>, b array<float>,
        label_1 array<float>, label_2 array<float>, written_at timestamp_ntz""",
    "training_runs": """
        run_id bigint, started_at timestamp_ntz, job_name string, run_args array<string>,
        class_names array<string>, metric_name string, greater_is_better boolean, thresholds_json string,
        history_json string, test_json string, confusion_json string, report_json string,
        evaluations array<string>, model_uri string""",
    "binary_scores": "run_id bigint, example_id bigint, label int, score double, scored_at timestamp_ntz",
    "class_scores": """
        run_id bigint, example_id bigint, label int, scores array<float>, weight double, scored_at timestamp_ntz""",
    "pixel_scores": """
        run_id bigint, example_id bigint, channels int, truth array<smallint>, scores array<float>,
        weight double, scored_at timestamp_ntz""",
}


def read_files(spark: SparkSession, table_name: str, *patterns: str) -> DataFrame:
    """Read Parquet files, folders or glob patterns, compressed or not, using the named table's schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(*patterns)


def stream_files(
    spark: SparkSession,
    table_name: str,
    pattern: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder or glob pattern, using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(pattern)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data folder."""
    return read_files(
        spark, table_name, storage.join(data_dir, f"{table_name}.parquet")
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data folder as a stream."""
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    return stream_files(
        spark, table_name, storage.join(escaped_dir, f"{{{table_name}.parquet}}")
    )
