"""Queries that run a streaming job until all available input is processed, then return its output."""

from pyspark.sql import DataFrame, SparkSession

from modelmill.queries.sessions import read_stored_models
from modelmill.sources.tables import stream_table
from modelmill.storage import new_work_path
from modelmill.streaming import manifests, registers, sessions


def stream_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, purchases, pageviews and mobile rows per feature table shard, deduplicating redelivered rows."""
    stream_df = stream_table(spark, data_dir, "web_sessions")
    return sessions.compute_shard_totals(
        sessions.feature_table(stream_df, new_work_path(spark, "features")).catch_up()
    )


def stream_session_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction for each session's latest export."""
    stream_df = stream_table(spark, data_dir, "web_sessions")
    models = read_stored_models(spark, data_dir)
    return sessions.upsert_latest_predictions(
        stream_df, models, new_work_path(spark, "predictions")
    ).catch_up()


def stream_manifest_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count imported and quarantined lines per manifest file."""
    stream_df = stream_table(spark, data_dir, "manifest_lines")
    return manifests.summarize_imports(
        manifests.line_import(stream_df, new_work_path(spark, "manifests")).catch_up()
    )


def stream_text_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text examples whose manifest line and text file have both arrived."""
    lines, texts = (
        stream_table(spark, data_dir, name)
        for name in ("manifest_lines", "text_objects")
    )
    return manifests.text_examples(
        lines, texts, new_work_path(spark, "examples")
    ).catch_up()


def stream_iou_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current pixel accuracy and mean IoU for each segmentation run."""
    stream_df = stream_table(spark, data_dir, "pixel_scores")
    return registers.pixel_metrics(
        stream_df, new_work_path(spark, "metrics")
    ).catch_up()


def stream_duplicate_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mask checksum with its occurrence count and first occurrence."""
    stream_df = stream_table(spark, data_dir, "patch_records")
    return registers.mask_checksums(
        stream_df, new_work_path(spark, "checksums")
    ).catch_up()


def stream_incumbents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current best model for each job."""
    stream_df = stream_table(spark, data_dir, "training_runs")
    return registers.incumbents(
        stream_df, new_work_path(spark, "incumbents")
    ).catch_up()
