"""Join document and benchmark spaced seeds when the benchmark is too large to broadcast.

The first pass shuffles only the seeds, to find those present on both sides. The second pass shuffles
the context words of these shared seeds, so that each hit can be verified directly after the join.
No text is shuffled, and the documents are scanned twice regardless of the benchmark's size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from modelmill.llm import ragged
from modelmill.llm.spaced_seeds import (
    HIT_BATCH_SIZE,
    PaddedFingerprints,
    MatchTolerance,
    verify_hits,
)
from modelmill.llm.words import ngram_fingerprints
from modelmill.operators.skew import salted_join
from modelmill.scratch import ScratchSpace

# Number of 64-bit slots per Bloom filter (16 MB). The false positive rate is about 1% at ten million seeds.
FILTER_SLOTS = 1 << 21
HITS_SCHEMA = (
    "doc_id long, version long, item_id long, start long, end long, substitutions long"
)


class _SeedBloomFilter:
    """A fixed-size Bloom filter that prunes seeds before the shuffles. The joins eliminate false positives."""

    def __init__(self, seeds: DataFrame):
        def compute_bitmasks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(
                    _compute_bloom_slots_and_bits(batch["seed"].to_numpy()),
                    ["slot", "bits"],
                )
                for batch in batches
            )

        bitmasks = seeds.mapInArrow(compute_bitmasks, "slot long, bits long")
        populated_slots = (
            bitmasks.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
        )
        self.slots = np.zeros(FILTER_SLOTS, np.int64)
        self.slots[populated_slots["slot"].to_numpy()] = populated_slots[
            "bits"
        ].to_numpy()

    def admits(self, seeds: np.ndarray) -> np.ndarray:
        slots, bits = _compute_bloom_slots_and_bits(seeds)
        return self.slots[slots] & bits == bits


def _compute_bloom_slots_and_bits(seeds: np.ndarray) -> list[np.ndarray]:
    """Return each seed's Bloom filter slot and the mask of its three bits in that slot."""
    first_bit, second_bit, third_bit = (
        1 << (seeds >> shift & 63) for shift in (0, 6, 12)
    )
    return [(seeds >> 18) % FILTER_SLOTS, first_bit | second_bit | third_bit]


def _iter_seeds(
    padded: PaddedFingerprints,
    tolerance: MatchTolerance,
    bloom_filter: _SeedBloomFilter | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of seeds and their positions, applying the Bloom filter if one is given."""
    for offsets in tolerance.offsets:
        positions = padded.seed_starts(offsets)
        seeds = ngram_fingerprints(padded.words, offsets).view(np.int64)
        if bloom_filter:
            positions = positions[bloom_filter.admits(seeds[positions])]
        for batch_start in range(0, len(positions), HIT_BATCH_SIZE):
            batch_positions = positions[batch_start : batch_start + HIT_BATCH_SIZE]
            yield seeds[batch_positions], batch_positions


def _extract_distinct_seeds(
    texts: DataFrame,
    tolerance: MatchTolerance,
    bloom_filter: _SeedBloomFilter | None = None,
) -> DataFrame:
    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.rebatch_by_text_size(batches):
            for seeds, _ in _iter_seeds(
                PaddedFingerprints(batch["text"], tolerance.window),
                tolerance,
                bloom_filter,
            ):
                yield pa.record_batch({"seed": seeds})

    return texts.select("text").mapInArrow(extract_seeds, "seed long").distinct()


def _find_seed_occurrences(
    texts: DataFrame, tolerance: MatchTolerance, bloom_filter: _SeedBloomFilter
) -> DataFrame:
    """Return one row per `seed` occurrence that passes the filter, with the text's keys and the inputs to `verify_hits`."""
    key_columns = [name for name in texts.columns if name != "text"]

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in ragged.rebatch_by_text_size(batches):
            padded = PaddedFingerprints(batch["text"], tolerance.window)
            for seeds, positions in _iter_seeds(padded, tolerance, bloom_filter):
                contexts = padded.around(positions)
                row_bounds = np.arange(len(positions) + 1)
                yield (
                    batch.select(key_columns)
                    .take(padded.text_at(positions))
                    .append_column("seed", pa.array(seeds))
                    .append_column("word", pa.array(padded.word_at(positions)))
                    .append_column("needed", pa.array(padded.needed_at(positions)))
                    .append_column(
                        "around",
                        ragged.to_binary_array(
                            contexts.ravel(), contexts.shape[1] * row_bounds
                        ),
                    )
                )

    long_fields = ", ".join(
        f"{name} long" for name in [*key_columns, "seed", "word", "needed"]
    )
    return texts.mapInArrow(extract_occurrences, f"{long_fields}, around binary")


def find_overlaps_by_seed_join(
    texts: DataFrame, items: DataFrame, tolerance: MatchTolerance, scratch: ScratchSpace
) -> DataFrame:
    """Return the verified hits between texts (`doc_id`, `version`, `text`) and items (`item_id`, `text`).

    The result reads from `scratch`. An overlap is reported once per matching seed. Skewed seeds are salted.
    """
    item_seeds = scratch.store(_extract_distinct_seeds(items, tolerance))
    doc_seeds = _extract_distinct_seeds(texts, tolerance, _SeedBloomFilter(item_seeds))
    shared_filter = _SeedBloomFilter(doc_seeds.join(item_seeds.hint("merge"), "seed"))
    scratch.discard(item_seeds)
    doc_contexts = scratch.store(
        _find_seed_occurrences(texts, tolerance, shared_filter)
        .drop("needed")
        .withColumnRenamed("around", "ours")
    )
    # Identical contexts within an item give the same result, so deduplicating them keeps repetitive items cheap.
    item_contexts = (
        _find_seed_occurrences(items, tolerance, shared_filter)
        .drop("word")
        .withColumnRenamed("around", "theirs")
        .distinct()
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context_columns = ["ours", "theirs"]
        width = 2 * tolerance.window - 1
        for batch in batches:
            contexts = (
                ragged.from_bytes(batch[name], np.uint64)[0].reshape(-1, width)
                for name in context_columns
            )
            yield from verify_hits(
                pa.table(batch).drop_columns(context_columns), *contexts, tolerance
            ).to_batches()

    hits = salted_join(
        doc_contexts,
        item_contexts,
        "seed",
        ["doc_id", "version", "word"],
        "inner",
        bulky=True,
    )
    return hits.select(
        "doc_id", "version", "item_id", "word", "needed", "ours", "theirs"
    ).mapInArrow(verify_batches, HITS_SCHEMA)
