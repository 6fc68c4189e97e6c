"""Stateful streaming jobs that maintain upsert tables of mask checksums, best models and pixel metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from modelmill import storage
from modelmill.functions.legend import mask_checksum
from modelmill.operators import gates, patches
from modelmill.operators.confusion import CELL_KEYS, run_summaries
from modelmill.operators.pixel_scores import pixel_cells
from modelmill.operators.run_results import with_comparison_metric
from modelmill.sources.registers import UpsertTable
from modelmill.streaming.job import StreamJob, build_upsert_job

METRICS_SCHEMA = (
    "run_id bigint, tiles bigint, pixels bigint, accuracy double, mean_iou double"
)


def mask_checksums(arriving: DataFrame, folder: str) -> StreamJob:
    """Build a job that tracks each annotated mask's checksum, number of `copies` and earliest written copy."""
    masks_df = patches.explode_annotations(arriving).withColumn(
        "mask_md5", mask_checksum(col("mask"))
    )
    earliest_copy = F.min(struct("written_at", "patch_id", "annotator"))
    checksums_df = masks_df.groupBy("mask_md5").agg(
        count("*").alias("copies"),
        earliest_copy["patch_id"].alias("first_patch_id"),
        earliest_copy["annotator"].alias("first_annotator"),
    )
    return build_upsert_job(checksums_df, folder, ["mask_md5"])


def incumbents(runs: DataFrame, folder: str) -> StreamJob:
    """Build a job that tracks the best run per job name, metric and direction, breaking ties by latest start time."""
    candidates_df = with_comparison_metric(runs).dropna(subset=["job_name", "metric"])
    signed_metric = gates.signed_metric(col("metric"), col("greater_is_better"))
    best_run = F.max(
        struct(
            signed_metric.alias("merit"), "started_at", "run_id", "metric", "model_uri"
        )
    )
    best_runs_df = candidates_df.groupBy(*gates.COMPARISON_KEYS).agg(
        count("*").alias("runs"),
        *[best_run[name].alias(name) for name in ("run_id", "metric", "model_uri")],
    )
    return build_upsert_job(best_runs_df, folder, list(gates.COMPARISON_KEYS))


def _get_reset_versions(spark: SparkSession, folder: str) -> storage.VersionedFolder:
    return storage.VersionedFolder(spark, storage.join(folder, "resets"))


def reset_pixel_metrics(spark: SparkSession, folder: str) -> None:
    """Reset a stopped `pixel_metrics` job's counts, effective when it is rebuilt. Past tiles are not reprocessed."""
    resets = _get_reset_versions(spark, folder)
    storage.write_bytes(spark, resets.path(resets.next_number()), b"")


def pixel_metrics(tiles: DataFrame, folder: str) -> StreamJob:
    """Build a job that accumulates each run's pixel confusion matrix and upserts accuracy and mean IoU every batch.

    State is keyed by confusion matrix cell, so a large run is spread over many keys. The key also
    includes a reset counter, so counts restart from zero after each reset.
    """
    spark = tiles.sparkSession
    period = _get_reset_versions(spark, folder).next_number()
    confusion_df = pixel_cells(
        tiles.withColumn("series", struct(lit(period).alias("period"), "run_id")),
        ["series"],
    )
    cells_df = confusion_df.select(
        "series.run_id",
        "true_index",
        "predicted_index",
        col("examples").alias("pixels"),
        "tiles",
    )
    counts_table = UpsertTable(
        spark, storage.join(folder, f"counts-{period}"), cells_df.schema, CELL_KEYS
    )
    metrics_table = UpsertTable(
        spark, storage.join(folder, f"metrics-{period}"), METRICS_SCHEMA, ["run_id"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_runs_df = counts_table.upsert(batch_df, batch_id).select("run_id")
        # The run_id range filter is pushed down to the scans, so they skip the counts of old runs.
        counts_df = counts_table.read().filter(
            col("run_id").between(
                *updated_runs_df.agg(F.min("run_id"), F.max("run_id")).first()
            )
        )
        summaries_df = run_summaries(
            counts_df.join(updated_runs_df, "run_id", "left_semi"),
            "pixels",
            also_sum=("tiles",),
        )
        metrics_table.upsert(
            summaries_df.select("run_id", "tiles", "pixels", "accuracy", "mean_iou"),
            batch_id,
        )

    return StreamJob(
        cells_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
        metrics_table.read,
    )
