"""Sharded tables, partitioned by date suffix.

A suffix that is not a safe folder name, such as an empty or very long one, is stored in a data column
instead. Those rows go to Spark's default (null) partition, which every read scans.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from modelmill.session import to_struct_type

SuffixRange = tuple[str, str]

_VALID_SUFFIX_PATTERN = r"\A[A-Za-z0-9][\w.-]{0,99}\z"
_INVALID_SUFFIX_COLUMN = "stray_suffix"


def in_range(suffixes: SuffixRange) -> Column:
    """Check whether a row's suffix is in the inclusive range, using string comparison."""
    return col("suffix").between(*suffixes)


def _rebalance_shards(rows: DataFrame) -> DataFrame:
    """Rebalance by suffix so that a small shard produces one file and a large one is split across tasks."""
    return rows.hint("rebalance", "suffix")


def write_shards(
    rows: DataFrame,
    folder: str,
    append: bool = False,
    arrange: Callable[[DataFrame], DataFrame] = _rebalance_shards,
) -> str:
    """Write a new sharded table, or append to one, and return its folder.

    `arrange` repartitions the rows for writing, after invalid suffixes have been replaced with null.
    If it also sorts them by that suffix, the writer does not sort them again.
    """
    suffix = col("suffix")
    is_valid = suffix.rlike(_VALID_SUFFIX_PATTERN)
    output_df = rows.withColumns(
        {
            "suffix": when(is_valid, suffix),
            _INVALID_SUFFIX_COLUMN: when(~is_valid, suffix),
        }
    )
    arrange(output_df).write.partitionBy("suffix").parquet(
        folder, mode="append" if append else "error"
    )
    return folder


def read_shards(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    suffix_filter: Column | None = None,
) -> DataFrame:
    """Read a sharded table, pruning partitions with an optional filter on `suffix`.

    The explicit schema prevents Spark from inferring a numeric type for the suffix.
    """
    predicate = lit(True) if suffix_filter is None else suffix_filter
    return (
        spark.read.schema(
            StructType(
                [
                    *to_struct_type(schema),
                    StructField(_INVALID_SUFFIX_COLUMN, StringType()),
                ]
            )
        )
        .parquet(folder)
        .filter(predicate | col("suffix").isNull())
        .withColumn("suffix", coalesce("suffix", _INVALID_SUFFIX_COLUMN))
        .filter(predicate)
        .drop(_INVALID_SUFFIX_COLUMN)
    )
