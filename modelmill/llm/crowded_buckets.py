"""Exact similarity verification for candidate buckets of any size, without enumerating all pairs.

Input members are labelled with their known connected component, so only edges between different
components are still needed. Two exact upper bounds prune most members at a cost linear in their size.
This eliminates buckets that are oversized because many documents share one passage. The few
remaining members are compared in tiles of bounded size, each of which emits a spanning forest.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from modelmill.llm import ragged
from modelmill.operators.skew import salted_join
from modelmill.scratch import ScratchSpace

# A tile holds two slices of a bucket. A member's weight is its shingle count plus a fixed overhead,
# which bounds the number of members per slice.
SLICE_WEIGHT = 1 << 18
MEMBER_WEIGHT = 1 << 8
SHINGLES_PER_PRODUCT = 1 << 11

Counts = Column | np.ndarray


def meets_jaccard_threshold(
    intersection_size: Counts, size: Counts, other_size: Counts, threshold: Fraction
) -> Counts:
    """Check whether two sets meet the Jaccard threshold given their sizes and overlap, using integer arithmetic."""
    return (
        intersection_size * threshold.denominator
        >= (size + other_size - intersection_size) * threshold.numerator
    )


def _get_multi_component_bucket_members(
    members_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the members of multi-component buckets with bucket statistics. `core` is the highest-weight component."""
    components_df = members_df.groupBy("bucket", "component").agg(
        F.sum(col("size") + MEMBER_WEIGHT).alias("weight"), F.min("size").alias("size")
    )
    agg_exprs = {
        "least_size": F.min("size"),
        "core": max_by("component", "weight"),
        "core_weight": F.max("weight"),
        "outer_weight": F.sum("weight") - F.max("weight"),
    }
    bucket_stats_df = components_df.groupBy("bucket").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    multi_component_df = scratch.store(bucket_stats_df.filter(col("outer_weight") > 0))
    return scratch.store(
        salted_join(
            members_df.drop(*agg_exprs), multi_component_df, "bucket", ["node"], "inner"
        )
    )


def _count_cross_component_shingles(
    members_df: DataFrame, shingle_sets_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Count each node's shingles that occur in another component, an upper bound on any cross-component overlap."""
    nodes_df = members_df.select("node", "component").distinct()
    node_shingles_df = shingle_sets_df.join(nodes_df, "node").select(
        "node", "component", explode("shingles").alias("shingle")
    )
    shingle_flags_df = node_shingles_df.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("is_shared")
    )
    shared_shingles_df = scratch.store(
        shingle_flags_df.filter("is_shared").select("shingle")
    )
    counts_df = (
        salted_join(node_shingles_df, shared_shingles_df, "shingle", ["node"], "semi")
        .groupBy("node")
        .agg(count("*").alias("shared"))
    )
    return scratch.store(counts_df)


def _replicate_into_tiles(members_df: DataFrame, slice_weight: int) -> DataFrame:
    """Replicate members so that every pair in a bucket shares a tile, unless both are in the core component."""
    outer_slices, core_slices = (
        ceil(col(name) / slice_weight) for name in ("outer_weight", "core_weight")
    )
    is_outer = col("component") != col("core")
    node_hash = xxhash64("node")
    own_slice = when(is_outer, pmod(node_hash, outer_slices)).otherwise(
        outer_slices + pmod(node_hash, core_slices)
    )
    partner_slices = sequence(
        lit(0), outer_slices + when(is_outer, core_slices).otherwise(0) - 1
    )
    replicated_df = members_df.withColumns(
        {"is_outer": is_outer, "own": own_slice}
    ).withColumn("partner", explode(partner_slices))
    tile_id = xxhash64("bucket", least("own", "partner"), greatest("own", "partner"))
    return replicated_df.filter(col("own") != col("partner")).select(
        tile_id.alias("tile"), "node", "component", "is_outer"
    )


def _compute_intersection_sizes(
    shingles: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    query_indices: np.ndarray,
) -> np.ndarray:
    """Count the shingles each set in `query_indices` shares with every set. Counts are exact where labels differ."""
    set_indices = ragged.get_parent_indices(offsets)
    groups = ragged.group_by_value(shingles)
    is_shared = groups.reduce(np.minimum, labels[set_indices]) != groups.reduce(
        np.maximum, labels[set_indices]
    )
    group_starts = groups.bounds[:-1][is_shared]
    counts = np.diff(groups.bounds)[is_shared]
    intersection_sizes = np.zeros((len(query_indices), len(labels)), np.int64)
    for start in range(0, len(group_starts), SHINGLES_PER_PRODUCT):
        batch = slice(start, start + SHINGLES_PER_PRODUCT)
        entries = groups.order[ragged.concat_ranges(group_starts[batch], counts[batch])]
        incidence_matrix = np.zeros((len(labels), len(counts[batch])), np.float32)
        incidence_matrix[
            set_indices[entries],
            ragged.get_parent_indices(ragged.lengths_to_bounds(counts[batch])),
        ] = 1
        intersection_sizes += (
            incidence_matrix[query_indices] @ incidence_matrix.T
        ).astype(np.int64)
    return intersection_sizes


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given the edges between `left` and `right`."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _find_tile_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    shingles, offsets = ragged.from_list_array(tile["shingles"])
    components, labels = np.unique(tile["component"].to_numpy(), return_inverse=True)
    outer_indices = np.flatnonzero(tile["is_outer"].to_numpy())
    sizes = np.diff(offsets)
    intersection_sizes = _compute_intersection_sizes(
        shingles, offsets, labels, outer_indices
    )
    left, right = np.nonzero(
        meets_jaccard_threshold(
            intersection_sizes, sizes[outer_indices, None], sizes, threshold
        )
    )
    roots = components[
        _find_component_roots(
            labels[outer_indices[left]], labels[right], len(components)
        )
    ]
    return pa.table({"node": components, "component": roots}).filter(
        roots != components
    )


def find_cross_component_edges(
    members_df: DataFrame,
    shingle_sets_df: DataFrame,
    threshold: Fraction,
    scratch: ScratchSpace,
    slice_weight: int = SLICE_WEIGHT,
) -> DataFrame:
    """Return edges that connect all components with a pair of similar members in the same bucket.

    `members_df` has `bucket`, `node`, `size` and `component`; `shingle_sets_df` has `node` and `shingles`.
    """
    members_df = _get_multi_component_bucket_members(members_df, scratch)
    shared_count = col("shared")
    size = col("size")
    if not members_df.isEmpty():
        with_counts_df = members_df.join(
            _count_cross_component_shingles(members_df, shingle_sets_df, scratch),
            "node",
        )
        # Prune by an upper bound on similarity: the best possible match contains only the shared shingles.
        members_df = _get_multi_component_bucket_members(
            with_counts_df.filter(
                meets_jaccard_threshold(shared_count, size, shared_count, threshold)
            ),
            scratch,
        )
    if not members_df.isEmpty():
        # Tighten the bound: no match can be smaller than the bucket's smallest member.
        members_df = _get_multi_component_bucket_members(
            members_df.filter(
                meets_jaccard_threshold(
                    shared_count, size, col("least_size"), threshold
                )
            ),
            scratch,
        )
    tiles = (
        _replicate_into_tiles(members_df, slice_weight)
        .join(shingle_sets_df, "node")
        .groupBy("tile")
    )
    return scratch.store(
        tiles.applyInArrow(
            lambda tile: _find_tile_edges(tile, threshold), "node long, component long"
        )
    )
