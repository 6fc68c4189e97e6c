"""Running totals, running maxima and row indices within groups of any size.

A window sorts each group in one task. When a group is too large for that, the rows are
range-partitioned into evenly sized slices by sort key. Each slice gets its own window, and a small
table of aggregates over the group's other slices is joined back. The results are exact for any
partition boundaries; sampling only affects how balanced the slices are.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from modelmill import storage
from modelmill.functions.numbers import total
from modelmill.operators.skew import max_partitions, min_group_rows

SAMPLES_PER_SLICE = 20


def with_searchsorted_index(
    df: DataFrame, output_col: str, sorted_array: Column, value: Column, max_length: int
) -> DataFrame:
    """Add the number of elements in an ascending array that are less than or equal to `value`.

    The binary search is unrolled into one projection per step so that Spark can use code generation.
    """
    indexed = df.withColumns({output_col: lit(0), "_sought": value})
    for bit in reversed(range(max_length.bit_length())):
        next_index = col(output_col) + (1 << bit)
        can_advance = get(sorted_array, next_index - 1) <= col("_sought")
        indexed = indexed.withColumn(
            output_col, when(can_advance, next_index).otherwise(col(output_col))
        )
    return indexed.drop("_sought")


def _make_range_partitioner(
    df: DataFrame, keys: Sequence[str], sort_key: Column
) -> Callable[[DataFrame], DataFrame] | None:
    """Return a function that adds a `_slice` index, non-decreasing in (keys, sort_key), or None if no group needs splitting."""
    spark = df.sparkSession
    max_group_size, row_count = (
        df.groupBy(*keys).count().agg(F.max("count"), total("count")).first()
    )
    rows_per_slice = max(min_group_rows(spark), row_count / max_partitions(spark))
    if (max_group_size or 0) <= rows_per_slice:
        return None
    range_key = struct(*keys, sort_key.alias("_order"))
    stride = int(min(SAMPLES_PER_SLICE, rows_per_slice))
    sample = df.sample(stride / rows_per_slice, seed=0).agg(
        sort_array(collect_list(range_key)).alias("places")
    )
    sampled_bounds = F.filter("places", lambda _, index: index % stride == stride - 1)
    # Embed the boundaries in the plan as a literal so they are identical across tasks and retries.
    bounds_json, bound_count = sample.select(
        to_json(sampled_bounds), F.size(sampled_bounds)
    ).first()
    bounds = sort_array(from_json(lit(bounds_json), sample.schema["places"].dataType))
    return lambda input_df: with_searchsorted_index(
        input_df, "_slice", bounds, range_key, bound_count
    )


@dataclass(frozen=True)
class _CumulativeAggregate:
    """A cumulative aggregate over ordered rows. `combine` merges two partial results, either of which may be null."""

    keys: Sequence[str]
    order: Column
    columns: Sequence[str]
    aggregate: Callable[[str], Column]
    combine: Callable[[str, str], Column]

    def _windows(
        self, partition_cols: Sequence[str], sort_key: Column | str, prefix: str = ""
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(sort_key)
        frames = {
            "earlier": window.rowsBetween(Window.unboundedPreceding, -1),
            "total": window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        }
        return {
            f"{prefix}{frame_name}_{name}": self.aggregate(name).over(frame)
            for name in self.columns
            for frame_name, frame in frames.items()
        }

    def _across_slices(self, sliced: DataFrame) -> DataFrame:
        """Compute cross-slice aggregates for groups that span multiple slices: at most two rows per boundary."""
        window_cols = self._windows(self.keys, "_slice", "_across_")
        return (
            sliced.groupBy(*self.keys, "_slice")
            .agg(*[self.aggregate(name).alias(name) for name in self.columns])
            .withColumns(
                {
                    **window_cols,
                    "_slices": count("*").over(Window.partitionBy(*self.keys)),
                }
            )
            .filter(col("_slices") > 1)
            .select(struct(*self.keys, "_slice").alias("_carried_to"), *window_cols)
        )

    def over(self, df: DataFrame) -> DataFrame:
        """Add `earlier_NAME`, aggregated over the group's preceding rows, and `total_NAME`, over the whole group."""
        with_slice = _make_range_partitioner(df, self.keys, self.order)
        if with_slice is None:
            return df.withColumns(self._windows(self.keys, self.order))
        slice_aggregates = self._across_slices(with_slice(df))
        preceding_cols, total_cols = (
            [f"{frame_name}_{name}" for name in self.columns]
            for frame_name in ("earlier", "total")
        )
        return (
            with_slice(df)
            .withColumns(self._windows([*self.keys, "_slice"], self.order))
            .join(
                broadcast(slice_aggregates),
                struct(*self.keys, "_slice") == col("_carried_to"),
                "left",
            )
            .withColumns(
                {name: self.combine(f"_across_{name}", name) for name in preceding_cols}
            )
            .withColumns(
                {name: coalesce(f"_across_{name}", name) for name in total_cols}
            )
            .drop("_slice", *slice_aggregates.columns)
        )


def _null_safe_add(left: str, right: str) -> Column:
    return zeroifnull(left) + zeroifnull(right)


def running_sums(
    df: DataFrame, keys: Sequence[str], sort_col: str, columns: Sequence[str]
) -> DataFrame:
    """Sum `columns` for each key and distinct value of the numeric column `sort_col`.

    Also adds `running_NAME`, the inclusive cumulative sum in descending `sort_col` order, and
    `total_NAME`, the total for the key. The input is read once.
    """
    sums = storage.checkpoint(
        df.groupBy(*keys, sort_col).agg(*[total(name).alias(name) for name in columns])
    )
    cumulative = _CumulativeAggregate(
        keys, -col(sort_col), columns, F.sum, _null_safe_add
    ).over(sums)
    running_cols = {
        f"running_{name}": _null_safe_add(f"earlier_{name}", name) for name in columns
    }
    return cumulative.withColumns(running_cols).drop(
        *[f"earlier_{name}" for name in columns]
    )


def with_row_index(
    df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add a zero-based row index per group, ordered by a unique `sort_key`. `size` names an optional group size column."""
    df_with_ones = df.withColumn("_rows", lit(1))
    cumulative = _CumulativeAggregate(
        keys, sort_key, ["_rows"], F.sum, _null_safe_add
    ).over(df_with_ones)
    size_cols = [col("total__rows").alias(size)] if size else []
    return cumulative.select(
        *df.columns, zeroifnull("earlier__rows").alias(output_col), *size_cols
    )


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], sort_key: Column, value: Column, output_col: str
) -> DataFrame:
    """Add the maximum `value` over the group's preceding rows, ordered by a unique `sort_key`; null for the first row."""
    df_with_value = df.withColumn(output_col, value)
    cumulative = _CumulativeAggregate(
        keys, sort_key, [output_col], F.max, greatest
    ).over(df_with_value)
    return cumulative.select(
        *df.columns, col(f"earlier_{output_col}").alias(output_col)
    )
