"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, and never increases the edge count. After a logarithmic
number of steps, every component is a star centred on its smallest node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from modelmill.operators.skew import HotKeys, salted_join, min_group_rows
from modelmill.scratch import ScratchSpace


def _compute_neighbour_stats(edges: DataFrame) -> DataFrame:
    """For each node, compute the minimum of itself and its neighbours, and count its smaller and larger neighbours."""
    endpoints_df = edges.select(explode(array("high", "low")).alias("node"), "low")
    is_neighbour_smaller = col("low") < col("node")
    return endpoints_df.groupBy("node").agg(
        F.min("low").alias("smallest"),
        count_if(is_neighbour_smaller).alias("below"),
        count_if(~is_neighbour_smaller).alias("above"),
    )


def _with_min_neighbour(
    edges: DataFrame, nodes: DataFrame, join_key: str, hot: HotKeys | None
) -> DataFrame:
    return salted_join(
        edges,
        nodes.select(col("node").alias(join_key), "smallest"),
        join_key,
        ["high", "low"],
        "inner",
        hot=hot,
    )


def _large_star(edges: DataFrame, nodes: DataFrame, hot: HotKeys | None) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, nodes, "low", hot).select(
        "high", col("smallest").alias("low")
    )


def _small_star(edges: DataFrame, nodes: DataFrame, hot: HotKeys | None) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return _with_min_neighbour(edges, nodes, "high", hot).select(
        new_high.alias("high"), col("smallest").alias("low")
    )


def connected_components(raw_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each connected `node` with its `component`, the smallest node reachable from it.

    `raw_edges` has two columns of the same orderable type. Edge direction and duplicates do not matter;
    self-loops and edges with a null endpoint are ignored. The result is backed by `scratch`.
    """
    src_col, dst_col = raw_edges.columns
    ordered_endpoints = greatest(src_col, dst_col).alias("high"), least(
        src_col, dst_col
    ).alias("low")
    edges = scratch.store(
        raw_edges.filter(col(src_col) != col(dst_col))
        .select(*ordered_endpoints)
        .distinct()
    )
    step = None
    while True:
        nodes = scratch.store(_compute_neighbour_stats(edges))
        has_chains, has_forks, max_degree = nodes.agg(
            bool_or((col("below") > 0) & (col("above") > 0)),
            bool_or(col("below") > 1),
            F.max(col("below") + col("above")),
        ).first()
        if not has_chains and not has_forks:
            scratch.discard(edges)
            return nodes.select("node", col("smallest").alias("component"))
        step = (
            _small_star
            if has_forks and (step is _large_star or not has_chains)
            else _large_star
        )
        hot_keys = None if max_degree > min_group_rows(raw_edges.sparkSession) else []
        previous_edges = edges
        edges = scratch.store(step(edges, nodes, hot_keys).distinct())
        scratch.discard(previous_edges, nodes)
