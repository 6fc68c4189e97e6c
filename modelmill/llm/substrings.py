"""Remove passages duplicated from earlier documents, detected by doubling the window length at each level.

A word window can occur in two documents only if both of its halves do, so all windows are compared
only at the shortest length. Each later level compares just the windows formed from two shared windows,
and the search stops when no candidates remain. A longer window's fingerprint combines those of its
halves, so later levels never read the texts.

Levels above the removal threshold only measure repeat length. For that it is enough to extend each
repeat in whole-window steps from its *anchor*, the window where it starts in all its occurrences.
Each of those levels therefore has about half as many candidates as the previous one.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, zeroifnull

from modelmill import storage
from modelmill.errors import SettingsError, require_positive
from modelmill.llm import blocks, ragged
from modelmill.llm.documents import document_key, select_versioned_documents
from modelmill.llm.words import GOLDEN_GAMMA, combine, ngram_fingerprints, split_words
from modelmill.scratch import ScratchSpace

SPANS_TYPE = "array<struct<start: int, end: int>>"
CANDIDATES_SCHEMA = (
    f"block long, doc_id long, version long, longest_repeat long, removed_spans {SPANS_TYPE}, "
    "windows long, starts binary, fingerprints binary, is_anchor binary"
)
RESULT_SCHEMA = f"doc_id long, n_words long, n_removed long, kept_text string, removed_spans {SPANS_TYPE}, longest_repeat long"
# Advancing an occurrence by one word multiplies its position hash by this odd constant.
MARK_STEP = GOLDEN_GAMMA.astype(np.uint32)


def _build_span_lists(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, row_count: int
) -> pa.Array:
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return ragged.to_list_array(
        spans, ragged.lengths_to_bounds(np.bincount(rows, minlength=row_count))
    )


class _Windows(NamedTuple):
    """The candidate windows of one block, sorted by row and start, with the results so far for each row."""

    findings: pa.Table
    rows: np.ndarray
    starts: np.ndarray
    fingerprints: np.ndarray
    is_anchor: np.ndarray

    @property
    def doc_ids(self) -> np.ndarray:
        return self.findings["doc_id"].to_numpy()[self.rows]

    def only(self, mask: np.ndarray) -> "_Windows":
        return _Windows(self.findings, *(column[mask] for column in self[1:]))

    def doubled(self, shift: int) -> "_Windows":
        """Merge each window with the one starting `shift` words later, dropping it if there is none."""
        positions = (self.rows << 32) + self.starts
        right_indices = np.minimum(
            np.searchsorted(positions, positions + shift), len(positions) - 1
        )
        merged = self._replace(
            fingerprints=combine(self.fingerprints, self.fingerprints[right_indices])
        )
        return merged.only(positions[right_indices] == positions + shift)

    def place_marks(self) -> np.ndarray:
        """Return a 32-bit hash of each window's document and start. Their sum identifies a window's set of occurrences."""
        doc_hashes = combine(
            *(
                self.findings[name].to_numpy().view(np.uint64)
                for name in ("doc_id", "version")
            )
        )
        powers = np.full(self.starts.max(initial=0) + 1, MARK_STEP).cumprod(
            dtype=np.uint32
        )
        return (doc_hashes.astype(np.uint32) | 1)[self.rows] * powers[self.starts]

    def with_anchors(self, position_hash_sums: np.ndarray) -> "_Windows":
        """Flag each window as an anchor unless its occurrences are those of the previous window shifted by one word."""
        is_anchor = np.ones(len(self.rows), bool)
        is_anchor[1:] = position_hash_sums[1:] != position_hash_sums[:-1] * MARK_STEP
        return self._replace(is_anchor=is_anchor)

    def in_step_with_anchors(self, length: int) -> "_Windows":
        """Keep the windows whose offset from an anchor in the same document is a multiple of `length`."""
        alignment_keys = (self.rows << 32) + self.starts % length
        return self.only(np.isin(alignment_keys, alignment_keys[self.is_anchor]))

    def to_table(self) -> pa.Table:
        """Return one row per document that has remaining candidates or words to remove."""
        counts = np.bincount(self.rows, minlength=len(self.findings))
        bounds = ragged.lengths_to_bounds(counts)
        table = (
            self.findings.append_column("windows", pa.array(counts))
            .append_column("starts", ragged.to_binary_array(self.starts, bounds))
            .append_column(
                "fingerprints", ragged.to_binary_array(self.fingerprints, bounds)
            )
            .append_column("is_anchor", ragged.to_binary_array(self.is_anchor, bounds))
        )
        return table.filter((counts > 0) | (table["longest_repeat"].to_numpy() > 0))


def _extract_all_windows(texts: pa.Table, length: int) -> _Windows:
    words = split_words(texts["text"])
    flat_starts, bounds = words.window_starts(length)
    rows = ragged.get_parent_indices(bounds)
    empty = np.empty(0, np.int64)
    findings = (
        texts.select(["block", "doc_id", "version"])
        .append_column("longest_repeat", pa.array(np.zeros(len(texts), np.int64)))
        .append_column(
            "removed_spans", _build_span_lists(empty, empty, empty, len(texts))
        )
    )
    fingerprints = ngram_fingerprints(words.fingerprints(), range(length))[flat_starts]
    starts = (flat_starts - words.bounds[rows]).astype(np.int32)
    return _Windows(findings, rows, starts, fingerprints, np.zeros(len(rows), bool))


def _unpack_stored_windows(candidates: pa.Table) -> _Windows:
    starts, bounds = ragged.from_bytes(candidates["starts"], np.int32)
    fingerprints, _ = ragged.from_bytes(candidates["fingerprints"], np.uint64)
    is_anchor, _ = ragged.from_bytes(candidates["is_anchor"], bool)
    findings = candidates.drop_columns(
        ["windows", "starts", "fingerprints", "is_anchor"]
    )
    return _Windows(
        findings, ragged.get_parent_indices(bounds), starts, fingerprints, is_anchor
    )


@dataclass(frozen=True)
class _Level:
    """One level of the search, which compares all candidate windows of a given length."""

    length: int
    min_words: int

    def following(self) -> "_Level":
        """Return the next level, with twice the length. If that would skip `min_words`, the halves overlap to match it."""
        doubled_length = 2 * self.length
        return _Level(
            (
                min(doubled_length, self.min_words)
                if self.length < self.min_words
                else doubled_length
            ),
            self.min_words,
        )

    def _with_findings(self, windows: _Windows, is_duplicate: np.ndarray) -> _Windows:
        rows = windows.rows[is_duplicate]
        starts = windows.starts[is_duplicate]
        columns = dict(zip(windows.findings.column_names, windows.findings.columns))
        columns["longest_repeat"] = columns["longest_repeat"].to_numpy().copy()
        columns["longest_repeat"][rows] = self.length
        if self.length == self.min_words:
            spans = ragged.merge_spans(rows, starts, starts + self.length)
            columns["removed_spans"] = _build_span_lists(*spans, len(windows.findings))
        return windows._replace(findings=pa.table(columns))

    def survivors(
        self,
        source: DataFrame,
        get_windows: Callable[[pa.Table], _Windows],
        key_ranges: int,
    ) -> DataFrame:
        """Return the candidates for the next level."""
        # Levels below `min_words` only prune candidates, so false positives are harmless and ids are not needed.
        meets_threshold = self.length >= self.min_words
        aggregations = {"holders": np.add} | (
            {"first_id": np.minimum} if meets_threshold else {}
        )
        aggregations |= {"places": np.add} if self.length == self.min_words else {}
        aggregator = blocks.BlockAggregator(
            aggregations, key_ranges, coarse=not meets_threshold
        )

        def compute_partials(key: tuple, block: pa.Table) -> pa.Table:
            windows = get_windows(block)
            groups = ragged.group_by_value(windows.fingerprints)
            doc_ids = windows.doc_ids
            first_id = groups.reduce(np.minimum, doc_ids)
            values = {
                "holders": 1 + (groups.reduce(np.maximum, doc_ids) > first_id),
                "first_id": first_id,
            }
            if "places" in aggregations:
                values["places"] = groups.reduce(np.add, windows.place_marks()).astype(
                    np.int32
                )
            return aggregator.partials(key[0], groups.keys, values)

        def extend_windows(block: pa.Table, packed_totals: pa.Table) -> pa.Table:
            windows = get_windows(block)
            totals = blocks.unpack_totals(packed_totals, *aggregations)
            group_indices = ragged.group_by_value(windows.fingerprints).numbers()
            if meets_threshold:
                windows = self._with_findings(
                    windows, totals["first_id"][group_indices] < windows.doc_ids
                )
            if "places" in aggregations:
                windows = windows.with_anchors(
                    totals["places"][group_indices].astype(np.uint32)
                )
            next_length = self.following().length
            extended = windows.only(totals["holders"][group_indices] > 1).doubled(
                next_length - self.length
            )
            return (
                extended.in_step_with_anchors(next_length)
                if meets_threshold
                else extended
            ).to_table()

        partials_df = source.groupBy("block").applyInArrow(
            compute_partials, aggregator.partials_schema
        )
        totals_df = aggregator.answers(partials_df).drop("elected", "summary")
        return (
            source.groupBy("block")
            .cogroup(totals_df.groupBy("block"))
            .applyInArrow(extend_windows, CANDIDATES_SCHEMA)
        )


def _find_repeats(texts: DataFrame, level: _Level, block_bytes: int) -> DataFrame:
    """Return the spans to remove and the longest repeat for each document with duplicate passages."""
    layout = blocks.BlockLayout(texts, block_bytes)
    seed_words = level.length
    partitioned_df = layout.with_block(texts).repartition(layout.tasks, "block")
    with ScratchSpace(texts.sparkSession, "substrings") as scratch:
        key_ranges = layout.key_ranges(layout.expected_words)
        candidates_df = scratch.store(
            level.survivors(
                partitioned_df,
                lambda block: _extract_all_windows(block, seed_words),
                key_ranges,
            )
        )
        while num_candidates := candidates_df.agg(F.sum("windows")).first()[0]:
            level, previous_df = level.following(), candidates_df
            candidates_df = scratch.store(
                level.survivors(
                    previous_df,
                    _unpack_stored_windows,
                    layout.key_ranges(num_candidates),
                )
            )
            scratch.discard(previous_df)
        return storage.checkpoint(
            candidates_df.select(
                document_key().alias("key"), "removed_spans", "longest_repeat"
            )
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ragged.rebatch_by_text_size(batches):
        words, spans = split_words(batch["text"]), batch["removed_spans"]
        rows = np.repeat(np.arange(len(batch)), pc.list_value_length(spans).to_numpy())
        span_starts, span_ends = (
            words.bounds[rows] + offsets.to_numpy()
            for offsets in spans.flatten().flatten()
        )
        next_word_offsets = np.append(words.starts, len(words.content))[span_ends]
        byte_lengths = (
            np.minimum(next_word_offsets, words.text_bounds[rows + 1])
            - words.starts[span_starts]
        )
        remaining_bytes = np.delete(
            words.content, ragged.concat_ranges(words.starts[span_starts], byte_lengths)
        )
        bounds = words.text_bounds - ragged.lengths_to_bounds(
            np.bincount(rows, byte_lengths, len(batch)).astype(np.int64)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(
                    rows, span_ends - span_starts, len(batch)
                ).astype(np.int64),
                "kept_text": ragged.to_binary_array(remaining_bytes, bounds).view(
                    pa.string()
                ),
                "removed_spans": spans,
                "longest_repeat": batch["longest_repeat"],
            }
        )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    *,
    seed_words: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Remove every passage of at least `min_words` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, using 64-bit fingerprints. The first
    level uses windows of `seed_words` words, which defaults to half of `min_words`.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, `kept_text` (the text without the
    removed words and their trailing whitespace), `removed_spans` (zero-based word positions, end exclusive)
    and `longest_repeat`. The latter is the largest window length (`min_words` times 1, 2, 4 and so on) at which
    the document matches an earlier one, or 0. It distinguishes shared boilerplate from a copied article.

    Null text is treated as empty. Passages are not deduplicated within a text or between rows with the
    same id, and duplicate rows get the same result. Rows with a null id are excluded from matching and
    keep their full text.
    """
    seed_words = (min_words + 1) // 2 if seed_words is None else seed_words
    require_positive(
        min_words=min_words, seed_words=seed_words, block_bytes=block_bytes
    )
    if seed_words > min_words:
        raise SettingsError("seed_words must not exceed min_words")
    texts = select_versioned_documents(docs, id_column, text_column)
    repeats = _find_repeats(
        texts.filter(col("doc_id").isNotNull()),
        _Level(seed_words, min_words),
        block_bytes,
    )
    # Avoid a broadcast join: the spans grow with the corpus, and Spark underestimates their size a hundredfold.
    unique_repeats = repeats.dropDuplicates(["key"]).hint("merge")
    joined_df = texts.select(document_key().alias("key"), "text").join(
        unique_repeats, "key", "left"
    )
    spans = coalesce("removed_spans", array().cast(SPANS_TYPE)).alias("removed_spans")
    longest_repeat = zeroifnull("longest_repeat").alias("longest_repeat")
    return joined_df.select("key.doc_id", "text", spans, longest_repeat).mapInArrow(
        _remove_spans, RESULT_SCHEMA
    )
