"""Streaming feature and prediction jobs for session exports.

Exports can arrive arbitrarily late, so streaming state would have to hold every session ever seen.
Both jobs are stateless and rely on their output table to track what has been processed.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_contains,
    broadcast,
    col,
    count,
    count_if,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from modelmill import storage
from modelmill.functions.arrays import constant_array
from modelmill.functions.numbers import sigmoid
from modelmill.learning.linear import LinearModels
from modelmill.operators.sessions import purchase_label, session_features
from modelmill.operators.skew import min_group_rows
from modelmill.session import (
    get_advisory_partition_bytes,
    create_local_df,
    get_shuffle_partitions,
)
from modelmill.sources.registers import UpsertTable
from modelmill.sources.shards import read_shards, write_shards
from modelmill.streaming.job import StreamJob

DEDUP_KEYS = ["session_id", "exported_at"]
PREDICTIONS_SCHEMA = "session_id bigint, suffix string, exported_at timestamp_ntz, probability double, predicted_label int"
NUM_SHARD_BUCKETS = 1 << 16
NUM_DEDUP_BUCKETS = 1 << 10
# Bytes per field in Spark's row format, excluding variable-length string data.
FIELD_BYTES = 8

BucketSizes = dict[int, int]


def _shard_bucket() -> Column:
    return pmod(xxhash64("suffix"), lit(NUM_SHARD_BUCKETS))


def _dedup_bucket() -> Column:
    return pmod(xxhash64(*DEDUP_KEYS), lit(NUM_DEDUP_BUCKETS))


def _collect_bucket_stats(batch_df: DataFrame) -> tuple[BucketSizes, list[int]]:
    """Return the row count per shard bucket and the skewed dedup buckets, where most rows are duplicates.

    Only the key columns are scanned, and the number of hash buckets is fixed regardless of batch size.
    """
    key_hash = xxhash64(*DEDUP_KEYS).alias("key")
    counts = (
        batch_df.select(
            _shard_bucket().alias("shard"), _dedup_bucket().alias("delivery"), key_hash
        )
        .groupingSets([["shard"], ["delivery"]], "shard", "delivery")
        .agg(
            count("*").alias("size"),
            approx_count_distinct("key", rsd=0.15).alias("unique"),
        )
        .collect()
    )
    shard_sizes = {row.shard: row.size for row in counts if row.shard is not None}
    skewed = {
        row.delivery: row.size
        for row in counts
        if row.delivery is not None and row.size > 2 * row.unique
    }
    return shard_sizes, (
        list(skewed)
        if sum(skewed.values()) > min_group_rows(batch_df.sparkSession)
        else []
    )


def _build_shard_filter(shard_sizes: BucketSizes) -> Column:
    """Build a predicate matching the shards in a batch. Hash collisions may cause rare false positives."""
    return array_contains(constant_array(shard_sizes, "bigint"), _shard_bucket())


def _deduplicate_skewed_buckets(
    batch_df: DataFrame, skewed_buckets: list[int]
) -> DataFrame:
    """Deduplicate skewed buckets before the shuffle so that no single task has to sort all the duplicates."""
    if not skewed_buckets:
        return batch_df
    is_skewed = _dedup_bucket().isin(skewed_buckets)
    return batch_df.filter(~is_skewed).union(batch_df.filter(is_skewed).distinct())


def _estimate_num_partitions(batch_df: DataFrame, row_count: int) -> int:
    """Estimate a partition count that uses all cores and respects the advisory size, avoiding tiny partitions."""
    spark = batch_df.sparkSession
    partitions_by_size = math.ceil(
        row_count
        * len(batch_df.columns)
        * FIELD_BYTES
        / get_advisory_partition_bytes(spark)
    )
    target_partitions = max(partitions_by_size, spark.sparkContext.defaultParallelism)
    return max(1, min(target_partitions, row_count // min_group_rows(spark)))


def _assign_write_partitions(
    df: DataFrame, shard_sizes: BucketSizes, num_partitions: int
) -> DataFrame:
    """Add each row's write partition ID as `_task`. Identical rows get the same ID.

    Shards occupy consecutive offset ranges, and the full range is split evenly, so only a shard that spans
    a partition boundary produces multiple files. A row's offset within its shard comes from its hash.
    """
    sizes = shard_sizes.values()
    shard_ranges = zip(shard_sizes, itertools.accumulate(sizes, initial=0), sizes)
    ranges_df = broadcast(
        create_local_df(
            df.sparkSession, shard_ranges, "_slot bigint, _start bigint, _size bigint"
        )
    )
    offset = col("_start") + pmod(xxhash64(*df.columns), "_size")
    partition_id = (offset * num_partitions / max(1, sum(sizes))).cast("int")
    return df.join(ranges_df, _shard_bucket() == col("_slot")).select(
        *df.columns, partition_id.alias("_task")
    )


def _repartition_and_deduplicate(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by the assigned partition ID and drop duplicate rows.

    The window shares its sort with the writer, whereas `distinct` would need hash tables on top of that sort.
    """
    dedup_window = Window.partitionBy("suffix", *df.drop("suffix").columns).orderBy(
        "suffix"
    )
    ranked_df = df.repartitionById(num_partitions, "_task").withColumn(
        "_copy", row_number().over(dedup_window)
    )
    return ranked_df.filter(col("_copy") == 1).drop("_task", "_copy")


def feature_table(sessions: DataFrame, folder: str) -> StreamJob:
    """Append each session export's label and features exactly once to a table sharded by suffix.

    A batch writes only records that are not already in its shards. This makes writes idempotent,
    so a batch can be replayed after a restart even if it was partially written.
    """
    spark = sessions.sparkSession
    features_path = storage.join(folder, "features")
    features_df = sessions.select(
        *DEDUP_KEYS, purchase_label(), *session_features(), "suffix"
    )

    def read_features() -> DataFrame:
        table_exists = storage.exists(spark, features_path)
        return (
            read_shards(spark, features_path, features_df.schema)
            if table_exists
            else create_local_df(spark, [], features_df.schema)
        )

    def append_new_records(batch_df: DataFrame, _batch_id: int) -> None:
        shard_sizes, skewed_buckets = _collect_bucket_stats(batch_df)
        num_partitions = _estimate_num_partitions(batch_df, sum(shard_sizes.values()))
        if storage.exists(spark, features_path):
            existing_df = read_shards(
                spark,
                features_path,
                features_df.schema,
                _build_shard_filter(shard_sizes),
            )
            # The join also sorts the duplicates, so scale its partition count with the batch size.
            existing_df = existing_df.repartition(
                max(num_partitions, get_shuffle_partitions(spark)), *DEDUP_KEYS
            )
            # Deduplicate a skewed batch in full, as Spark would join each side of a union to the table separately.
            new_records_df = (batch_df.distinct() if skewed_buckets else batch_df).join(
                existing_df, DEDUP_KEYS, "left_anti"
            )
        else:
            new_records_df = _deduplicate_skewed_buckets(batch_df, skewed_buckets)
        assigned_df = _assign_write_partitions(
            new_records_df, shard_sizes, num_partitions
        )
        write_shards(
            assigned_df,
            features_path,
            append=True,
            arrange=lambda df: _repartition_and_deduplicate(df, num_partitions),
        )

    return StreamJob(
        features_df.writeStream.foreachBatch(append_new_records), folder, read_features
    )


def compute_shard_totals(features_df: DataFrame) -> DataFrame:
    """Aggregate row, purchase, pageview and mobile row counts per shard of the feature table."""
    return features_df.groupBy("suffix").agg(
        count("*").alias("row_count"),
        F.sum("label").alias("purchases"),
        F.sum("pageviews").alias("pageviews"),
        count_if("is_mobile").alias("mobile_rows"),
    )


def upsert_latest_predictions(
    sessions: DataFrame, models: LinearModels, folder: str
) -> StreamJob:
    """Upsert the prediction for each session's latest export, using the model whose name sorts last."""
    model = models.last_by_name()
    margin = col("margin")
    predictions_table = UpsertTable(
        sessions.sparkSession,
        storage.join(folder, "register"),
        PREDICTIONS_SCHEMA,
        ["session_id"],
        ["exported_at"],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        prediction_cols = sigmoid(margin).alias("probability"), (margin >= 0).cast(
            "int"
        ).alias("predicted_label")
        latest = max_by(
            struct("suffix", "exported_at", *prediction_cols), "exported_at"
        ).alias("latest")
        predictions_df = model.with_margin(batch_df).groupBy("session_id").agg(latest)
        predictions_table.upsert(
            predictions_df.select("session_id", "latest.*"), batch_id
        )

    features_df = sessions.select(
        "session_id", "suffix", "exported_at", *session_features()
    )
    return StreamJob(
        features_df.writeStream.foreachBatch(upsert_batch),
        folder,
        predictions_table.read,
    )
