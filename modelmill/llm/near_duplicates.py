"""Cluster near-duplicate documents by word-shingle similarity and keep one document per cluster.

1. Compute a similarity sketch per document and split it into LSH bands. Identical shingle sets become one node.
2. Bucket the nodes that match in a band, and compare each with the bucket's leader (its smallest set).
3. Compute connected components over the verified edges, which resolves pairs and groups of near-identical documents.
4. Resolve buckets that still span multiple components exactly; see `crowded_buckets`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    min_by,
    monotonically_increasing_id,
)

from modelmill import storage
from modelmill.errors import SettingsError, require_positive
from modelmill.llm import ragged
from modelmill.llm.components import connected_components
from modelmill.llm.crowded_buckets import (
    meets_jaccard_threshold,
    find_cross_component_edges,
)
from modelmill.llm.documents import (
    document_key,
    select_versioned_documents,
    semi_join_and_deduplicate,
)
from modelmill.llm.sketches import (
    compute_lsh_band_keys,
    compute_shingle_sets,
    compute_similarity_sketches,
)
from modelmill.llm.words import mix64
from modelmill.operators.skew import find_hot_keys, salted_join
from modelmill.scratch import ScratchSpace


@dataclass(frozen=True)
class SimilaritySettings:
    """LSH settings. Documents match if the Jaccard similarity of their shingle sets is at least `threshold`.

    Every match is verified on the full sets. A similar pair is missed only if it collides in no band;
    `miss_probability` gives that false-negative rate, which decreases with more bands.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 4

    def __post_init__(self) -> None:
        require_positive(**vars(self))
        if self.threshold > 1:
            raise SettingsError("threshold must not exceed 1")

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a ratio of small integers, so that a similarity exactly equal to it passes."""
        return Fraction(self.threshold).limit_denominator()

    @property
    def miss_probability(self) -> float:
        """The false-negative probability for a pair exactly at the threshold; about 5e-6 by default."""
        return (1 - self.threshold**self.band_size) ** self.bands


def _compute_sketches(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute each document's shingle set `size`, a 128-bit `digest` of the set, and its LSH `buckets`."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.rebatch_by_text_size(batches, 2 * ragged.SLICE_BYTES):
            shingles, bounds = compute_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            sketches = compute_similarity_sketches(
                shingles, bounds, similarity.bands * similarity.band_size
            )
            buckets = compute_lsh_band_keys(sketches, similarity.bands).view(np.int64)
            row_offsets = np.arange(len(bounds))
            prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
            prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(shingles), np.cumsum(
                mix64(shingles)
            )
            yield (
                batch.select(["doc_id", "version"])
                .append_column("size", pa.array(np.diff(bounds)))
                .append_column(
                    "digest",
                    ragged.to_binary_array(
                        np.diff(prefix_sums[bounds], axis=0).ravel(), 2 * row_offsets
                    ),
                )
                .append_column(
                    "buckets",
                    ragged.to_list_array(
                        buckets.ravel(), similarity.bands * row_offsets
                    ),
                )
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, version long, size long, digest binary, buckets array<long>",
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Assign a `node` id to each distinct non-empty shingle set, with its minimum document id and one document key."""
    grouped = sketches.filter(col("size") > 0).groupBy("digest", "size", "buckets")
    nodes = grouped.agg(
        F.min("doc_id").alias("first_id"), F.min(document_key()).alias("key")
    )
    return nodes.withColumn("node", monotonically_increasing_id())


def _get_bucket_members(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the nodes of every multi-node bucket, with the bucket's member count and leader."""
    entries = nodes.select("node", "size", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("members"),
        min_by("node", "size").alias("leader"),
        F.min("size").alias("leader_size"),
    )
    shared_buckets = scratch.store(buckets.filter(col("members") > 1))
    return scratch.store(
        salted_join(entries, shared_buckets, "bucket", ["node"], "inner")
    )


def _compute_node_shingles(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the `shingles` of each given node from its representative document."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.rebatch_by_text_size(batches):
            shingles, bounds = compute_shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": ragged.to_list_array(shingles.view(np.int64), bounds),
                }
            )

    node_texts = texts.select(document_key().alias("key"), "text").join(
        nodes.select("key", "node"), "key"
    )
    return (
        node_texts.dropDuplicates(["key"])
        .drop("key")
        .mapInArrow(shingle_batches, "node long, shingles array<long>")
    )


def _find_leader_edges(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    size = col("size")
    leader_size = col("leader_size")
    passes_size_filter = (col("node") != col("leader")) & meets_jaccard_threshold(
        leader_size, size, leader_size, threshold
    )
    pairs = (
        members.filter(passes_size_filter)
        .select("node", "size", "leader", "leader_size")
        .distinct()
    )
    leaders = shingle_sets.select(
        col("node").alias("leader"), col("shingles").alias("leader_shingles")
    )
    pairs_with_shingles = salted_join(
        pairs.join(shingle_sets, "node"), leaders, "leader", ["node"], "inner"
    )
    intersection_size = F.size(array_intersect("shingles", "leader_shingles")).cast(
        "bigint"
    )
    return pairs_with_shingles.filter(
        meets_jaccard_threshold(intersection_size, size, leader_size, threshold)
    ).select("node", "leader")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _cluster_nodes(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilaritySettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the connected component of each node that has at least one edge."""
    threshold = similarity.exact_threshold
    members = _get_bucket_members(nodes, scratch)
    candidates = nodes.join(members.select("node").distinct(), "node", "semi")
    shingle_sets = scratch.store(
        _compute_node_shingles(texts, candidates, similarity.shingle_words)
    )
    components = connected_components(
        _find_leader_edges(members, shingle_sets, threshold), scratch
    )
    # Skip two-node buckets: the leader comparison already checked their only pair.
    large_bucket_members = members.filter(col("members") > 2).select(
        "bucket", "node", "size"
    )
    cross_edges = find_cross_component_edges(
        _with_component(large_bucket_members, components),
        shingle_sets,
        threshold,
        scratch,
    )
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(components.unionByName(cross_edges), scratch)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Assign each document to its connected component in the similarity graph.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the group's minimum id),
    `kept` (whether the row has that id) and `version`, a text hash that distinguishes rows with the same id.

    Texts that are null or contain no words match nothing. Duplicate rows get identical results.
    Rows that share an id are matched only by their texts. A row with a null id is matched like any
    other, but is kept only if every id in its group is null.
    """
    texts = select_versioned_documents(docs, id_column, text_column)
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.store(_compute_sketches(texts, similarity))
        if find_hot_keys(sketches.select(document_key().alias("key")), "key"):
            # Deduplicate to avoid skew: the text lookup join would send every copy of a row to one task.
            texts = texts.distinct()
        nodes = scratch.store(_deduplicate_shingle_sets(sketches))
        clustered_nodes = nodes.select("node", "digest", "first_id").join(
            _cluster_nodes(texts, nodes, similarity, scratch), "node"
        )
        component_labels = scratch.store(
            clustered_nodes.groupBy("component").agg(
                F.min("first_id").alias("linked_id")
            )
        )
        digest_labels = salted_join(
            clustered_nodes, component_labels, "component", ["node"]
        ).select("digest", "linked_id")
        set_ids = scratch.store(
            nodes.select("digest", "first_id").join(digest_labels, "digest", "left")
        )
        component_id = coalesce("linked_id", "first_id", "doc_id")
        groups = salted_join(
            sketches.drop("buckets"), set_ids, "digest", ["doc_id", "version"]
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
            "version",
        )
        return storage.checkpoint(groups)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicate_groups` marks as kept, deduplicating repeated rows."""
    groups = find_near_duplicate_groups(
        docs, similarity, id_column=id_column, text_column=text_column
    )
    return semi_join_and_deduplicate(
        docs, groups.filter("kept"), id_column, text_column
    )
