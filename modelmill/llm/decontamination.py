"""Find benchmark passages in training documents, allowing for word substitutions.

Document seeds (see `spaced_seeds`) are joined with benchmark seeds, and each hit is verified by comparing
the surrounding words. A benchmark whose measured size is small is broadcast to every task and joined
during the document scan. A larger one uses a shuffle join, see `seed_join`. Both strategies give
the same results, and neither shuffles the texts.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    count,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    struct,
    zeroifnull,
)

from modelmill import storage
from modelmill.llm import ragged
from modelmill.llm.blocks import ROW_BYTES
from modelmill.llm.documents import (
    document_key,
    anti_join_documents,
    select_versioned_documents,
    text_or_empty,
)
from modelmill.llm.seed_join import find_overlaps_by_seed_join
from modelmill.llm.spaced_seeds import (
    HIT_BATCH_SIZE,
    PaddedFingerprints,
    MatchTolerance,
    verify_hits,
)
from modelmill.llm.words import combine, ngram_fingerprints
from modelmill.scratch import ScratchSpace

BROADCAST_BYTES = 16 << 20
MAX_FILTER_BITS = 26
OVERLAPS_TYPE = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, substitutions: bigint>>"
)
# Aggregations that merge the overlaps of a (document, item) pair into one row.
OVERLAP_AGGREGATIONS = {"start": "min", "end": "max", "substitutions": "min"}


class _SeedIndex:
    """Sorted index of the benchmark seeds for one mask, with a prefilter that rejects most non-matching seeds."""

    def __init__(self, items: PaddedFingerprints, offsets: list[int], window: int):
        self.offsets = offsets
        positions = items.seed_starts(offsets)
        # Positions with the same item and context give the same result. Deduplicate them to keep repetitive items cheap.
        contexts = ngram_fingerprints(items.words, range(2 * window))[
            positions - window
        ]
        positions = positions[
            ragged.group_by_value(
                combine(items.text_at(positions).view(np.uint64), contexts)
            ).examples
        ]
        seeds = ngram_fingerprints(items.words, offsets)[positions]
        sort_order = np.argsort(seeds)
        self.seeds = seeds[sort_order]
        self.positions = positions[sort_order]
        self.filter_bits = min(MAX_FILTER_BITS, len(seeds).bit_length() + 6)
        self.filter = np.zeros(1 << self.filter_bits, bool)
        self.filter[self._filter_slots(seeds)] = True

    def _filter_slots(self, seeds: np.ndarray) -> np.ndarray:
        return (seeds >> (64 - self.filter_bits)).view(np.int64)

    def hits(self, docs: PaddedFingerprints) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (document position, item position) pairs with equal seeds, in batches."""
        seeds = ngram_fingerprints(docs.words, self.offsets)
        candidates = np.flatnonzero(self.filter[self._filter_slots(seeds)])
        starts = np.searchsorted(self.seeds, seeds[candidates])
        counts = np.searchsorted(self.seeds, seeds[candidates], "right") - starts
        candidates, starts, counts = (
            column[counts > 0] for column in (candidates, starts, counts)
        )
        for offset, length in ragged.iter_slices_by_size(counts, HIT_BATCH_SIZE):
            batch = slice(offset, offset + length)
            yield np.repeat(candidates[batch], counts[batch]), self.positions[
                ragged.concat_ranges(starts[batch], counts[batch])
            ]


def _merged(overlaps: pa.Table) -> pa.Table:
    """Aggregate overlaps into one row per (document, item) pair."""
    merged = overlaps.group_by(["row", "item"], use_threads=False).aggregate(
        list(OVERLAP_AGGREGATIONS.items())
    )
    return merged.rename_columns(
        {f"{name}_{agg_func}": name for name, agg_func in OVERLAP_AGGREGATIONS.items()}
    )


def _verify_overlaps(
    docs: PaddedFingerprints,
    items: PaddedFingerprints,
    doc_positions: np.ndarray,
    item_positions: np.ndarray,
    tolerance: MatchTolerance,
) -> pa.Table:
    """Verify the seed hits and return the merged overlaps around them."""
    text_indices = {
        "row": docs.text_at(doc_positions),
        "item": items.text_at(item_positions),
    }
    hits = pa.table(
        text_indices
        | {
            "word": docs.word_at(doc_positions),
            "needed": items.needed_at(item_positions),
        }
    )
    return _merged(
        verify_hits(
            hits, docs.around(doc_positions), items.around(item_positions), tolerance
        )
    )


def _find_overlaps_by_broadcast(
    benchmark: pa.Table, text: Column, tolerance: MatchTolerance
) -> Column:
    """Return an array column of each text's overlaps with a benchmark that is broadcast in the UDF closure."""

    def find_overlaps(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = PaddedFingerprints(benchmark["text"], tolerance.window)
        no_positions = np.empty(0, np.int64)
        seed_indexes = [
            _SeedIndex(items, offsets, tolerance.window)
            for offsets in tolerance.offsets
        ]
        for texts in (
            batch.slice(*text_slice)
            for batch in batches
            for text_slice in ragged.iter_text_slices(batch)
        ):
            docs = PaddedFingerprints(texts, tolerance.window)
            hit_batches = itertools.chain(
                [(no_positions, no_positions)],
                *(index.hits(docs) for index in seed_indexes),
            )
            overlaps = _merged(
                pa.concat_tables(
                    _verify_overlaps(docs, items, *hits, tolerance)
                    for hits in hit_batches
                )
            )
            sorted_overlaps = overlaps.append_column(
                "item_id", benchmark["item_id"].take(overlaps["item"])
            ).sort_by("row")
            bounds = np.searchsorted(
                sorted_overlaps["row"].to_numpy(), np.arange(len(texts) + 1)
            )
            fields = {
                name: ragged.to_contiguous_array(sorted_overlaps[name])
                for name in ("item_id", *OVERLAP_AGGREGATIONS)
            }
            yield ragged.to_list_array(
                pa.StructArray.from_arrays(fields.values(), list(fields)), bounds
            )

    return arrow_udf(find_overlaps, OVERLAPS_TYPE)(make_valid_utf8(text))


def _prepare_benchmark_items(benchmark: DataFrame, item_id: Column) -> DataFrame:
    text = make_valid_utf8(text_or_empty("text"))
    return benchmark.select(
        item_id.cast("bigint").alias("item_id"), text.alias("text")
    ).distinct()


def _estimate_size_bytes(items: DataFrame) -> int:
    return (
        items.agg(F.sum(octet_length("text").cast("bigint") + ROW_BYTES)).first()[0]
        or 0
    )


def _aggregate_overlaps(overlaps: DataFrame) -> DataFrame:
    by_pair = overlaps.groupBy("doc_id", "version", "item_id")
    return by_pair.agg(
        *[
            call_function(agg_func, col(name)).alias(name)
            for name, agg_func in OVERLAP_AGGREGATIONS.items()
        ]
    )


def _find_overlaps_by_shuffle(
    texts: DataFrame, items: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    with ScratchSpace(texts.sparkSession, "decontamination") as scratch:
        utf8_texts = texts.withColumn("text", make_valid_utf8("text"))
        return storage.checkpoint(
            _aggregate_overlaps(
                find_overlaps_by_seed_join(utf8_texts, items, tolerance, scratch)
            )
        )


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one row for each overlapping pair of document and benchmark item (`item_id`, `text`).

    Texts are lowercased and split into words on ASCII whitespace and punctuation. The output columns are
    `doc_id`, `version` (the text's hash), `item_id`, `start` and `end` (the document's word span from the
    first overlap to the last) and `substitutions` (the minimum over the pair's overlaps).

    A benchmark of up to `broadcast_bytes` is broadcast; a larger one uses a shuffle join on the seeds.

    An item shorter than the window must match exactly and in full. An item shorter than every mask (seven
    words by default) is too short to indicate contamination and never matches; nor do null texts. Duplicate
    rows count once on both sides, and null ids are preserved.
    """
    texts = select_versioned_documents(docs, id_column, text_column)
    items = _prepare_benchmark_items(benchmark, col("item_id"))
    if _estimate_size_bytes(items) > broadcast_bytes:
        return _find_overlaps_by_shuffle(texts, items, tolerance)
    return _aggregate_overlaps(
        texts.select(
            "doc_id",
            "version",
            inline(_find_overlaps_by_broadcast(items.toArrow(), texts.text, tolerance)),
        )
    )


def build_contamination_report(
    docs: DataFrame,
    overlaps: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Summarise `find_benchmark_overlaps` per row of `docs`: `doc_id`, `contaminated`, `n_items` and the `closest` overlap."""
    closest = F.min(struct("substitutions", "item_id", "start", "end"))
    overlap_stats = overlaps.groupBy(document_key().alias("key")).agg(
        count("*").alias("n_items"), closest.alias("closest")
    )
    joined = (
        select_versioned_documents(docs, id_column, text_column)
        .select(document_key().alias("key"))
        .join(overlap_stats, "key", "left")
    )
    n_items = zeroifnull("n_items")
    return joined.select(
        "key.doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "closest",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows of `docs` that `find_benchmark_overlaps` would match. A small benchmark is applied as a map-side filter."""
    # It does not matter which item matched. Without ids, a passage shared by many items is deduplicated and joined once.
    items = _prepare_benchmark_items(benchmark, lit(None))
    if _estimate_size_bytes(items) > broadcast_bytes:
        overlaps = _find_overlaps_by_shuffle(
            select_versioned_documents(docs, id_column, text_column), items, tolerance
        )
        return anti_join_documents(docs, overlaps, id_column, text_column)
    return docs.filter(
        size(
            _find_overlaps_by_broadcast(
                items.toArrow(), text_or_empty(text_column), tolerance
            )
        )
        == 0
    )
