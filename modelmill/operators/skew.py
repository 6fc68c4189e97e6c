"""Join helpers for skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from modelmill.session import create_local_df, get_shuffle_partitions

MIN_GROUP_ROWS_SETTING = "spark.modelmill.skew.minGroupRows"
DEFAULT_MIN_GROUP_ROWS = 20_000
PARTITIONS_PER_TASK = 4
# A row that will be joined to a full image or text payload counts as this many regular rows.
WIDE_ROW_WEIGHT = 100
# Size of the join key bitmap, in 64-bit words. It stays selective up to roughly ten million keys.
BITMAP_WORDS = 1 << 20

HotKeys = list[tuple[int, int]]


def min_group_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a group is not worth splitting."""
    return int(spark.conf.get(MIN_GROUP_ROWS_SETTING, str(DEFAULT_MIN_GROUP_ROWS)))


def max_partitions(spark: SparkSession) -> int:
    """Return the maximum number of equal-sized partitions per table, which also bounds hot key metadata."""
    return PARTITIONS_PER_TASK * get_shuffle_partitions(spark)


def find_hot_keys(rows: DataFrame, key: str, bulky: bool = False) -> HotKeys:
    """Return (key hash, partitions needed) for each key that exceeds the target partition size."""
    num_partitions = max_partitions(rows.sparkSession)
    min_rows = max(
        1, min_group_rows(rows.sparkSession) // (WIDE_ROW_WEIGHT if bulky else 1)
    )
    key_counts = rows.groupBy(xxhash64(key)).count().filter(col("count") > min_rows)
    top_keys = key_counts.orderBy(desc("count")).limit(num_partitions).collect()
    rows_per_partition = (
        max(min_rows, rows.count() / num_partitions) if top_keys else min_rows
    )
    return [
        (key_hash, math.ceil(size / rows_per_partition))
        for key_hash, size in sorted(top_keys)
        if size > rows_per_partition
    ]


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_cols: Sequence[Column | str],
    how: str = "left",
    *,
    bulky: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` with one row per key, salting hot keys.

    Rows with a hot key, including null, are assigned to salt buckets by a hash of `salt_cols`,
    and only that key's lookup row is replicated to each bucket. If `hot` is not provided,
    detecting hot keys requires an extra scan of the key column of `rows`.

    Set `bulky` when the table holds image or text payloads. Compressed size is a poor estimate of
    their in-memory size, so they are never broadcast, and the join's partitions are not coalesced.
    """
    spark = rows.sparkSession
    hot = find_hot_keys(rows, key, bulky) if hot is None else hot
    join_keys = [key]
    if hot:
        salt_counts = broadcast(
            create_local_df(spark, hot, "_key_hash bigint, _lanes int")
        )

        def with_salt_count(df: DataFrame) -> DataFrame:
            return (
                df.withColumn("_key_hash", xxhash64(key))
                .join(salt_counts, "_key_hash", "left")
                .fillna({"_lanes": 1})
            )

        salt = pmod(xxhash64(*salt_cols), "_lanes").cast("int")
        all_salts = explode(sequence(lit(0), col("_lanes") - 1))
        rows = (
            with_salt_count(rows).withColumn("_lane", salt).drop("_key_hash", "_lanes")
        )
        table = (
            with_salt_count(table)
            .withColumn("_lane", all_salts)
            .drop("_key_hash", "_lanes")
        )
        join_keys.append("_lane")
    if bulky:
        rows = rows.repartition(get_shuffle_partitions(spark), *join_keys)
        table = table.hint("merge")
    return rows.join(table, join_keys, how).drop("_lane")


def prefilter_by_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter out most records of `table` whose key is absent from `rows`, without shuffling `table`.

    This avoids processing unmatched records before a join, which removes the remaining false positives.
    Keys are hashed into a bitmap (a single-hash Bloom filter), so at most BITMAP_WORDS rows are broadcast.
    """
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = rows.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return table.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
        "semi",
    )
