"""Score texts with a word n-gram model, trained on the corpus and evaluated as a backoff automaton.

The model is interpolated Kneser-Ney without pruning, so it is about as large as the corpus and stays
distributed. Counts are aggregated across all document blocks, one order at a time from the
highest down, because each order's counts are numbers of distinct n-grams of the order above. Each
block then builds only the states and arcs reachable from its own texts, and scores the texts with them.
"""

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from modelmill import storage
from modelmill.errors import require_positive
from modelmill.llm import blocks, ragged
from modelmill.llm.automaton import ROOT_STATE, BackoffAutomaton, arc_keys
from modelmill.llm.documents import text_or_empty
from modelmill.llm.words import combine, mix64, split_words
from modelmill.scratch import ScratchSpace

# Fingerprints of the begin and end tokens that delimit each text.
BEGIN, END = mix64(np.array([1, 2], np.uint64))
# Fallback discount for an order with too few rare n-grams to estimate one.
DEFAULT_DISCOUNT = 0.75
BASE_PSEUDOCOUNT = 0.5
RESULT_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class _NgramSummary(NamedTuple):
    """Summary statistics for all n-grams of one order in the training texts."""

    distinct: int = 0
    mass: int = 0
    once: int = 0
    twice: int = 0
    tokens: int = 0

    @property
    def discount(self) -> float:
        return (
            self.once / (self.once + 2 * self.twice)
            if self.once and self.twice
            else DEFAULT_DISCOUNT
        )


def _summarise(totals: blocks.Totals) -> list[int]:
    count = totals["count"]
    return [
        int(np.sum(values))
        for values in (
            count > 0,
            count,
            count == 1,
            count == 2,
            totals.get("occurrences", 0),
        )
    ]


def _get_statistic_names(length: int, order: int) -> list[str]:
    """Return the names of the statistics aggregated for n-grams of the given length.

    `count` is the occurrence count at the highest order, and the continuation count (distinct preceding
    words) at lower orders. `followers` and `mass` are the number and the summed counts of the n-grams that
    extend an n-gram by one word.
    """
    return (
        ["count"]
        + ["followers", "mass"] * (length < order)
        + ["occurrences"] * (length == 1)
    )


class _TokenStream:
    """The tokens of one block: for each text, a begin token, its lowercased words and an end token."""

    def __init__(self, block: pa.Table):
        words = split_words(pc.ascii_lower(block["text"]))
        self.bounds = ragged.lengths_to_bounds(words.counts + 2)
        self.tokens = np.full(self.bounds[-1], END)
        self.tokens[self.bounds[:-1]] = BEGIN
        self.is_begin = self.tokens == BEGIN
        self.tokens[ragged.concat_ranges(self.bounds[:-1] + 1, words.counts)] = (
            words.fingerprints()
        )
        self.is_learned = (
            np.repeat(block["training"].to_numpy(), words.counts + 2) & ~self.is_begin
        )
        # A begin token is its own predecessor, which pads the first n-grams of a text.
        self.previous = np.arange(len(self.tokens)) - ~self.is_begin

    def grams(self, length: int) -> ragged.Groups:
        """Group token positions by the n-gram ending at each position."""
        fingerprints = self.tokens
        for _ in range(length - 1):
            fingerprints = combine(fingerprints[self.previous], self.tokens)
        return ragged.group_by_value(fingerprints)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.where(self.is_begin, 0, values), self.bounds[:-1])


def _count_ngrams(
    texts: DataFrame,
    higher_order_counts: DataFrame | None,
    length: int,
    order: int,
    key_ranges: int,
) -> DataFrame:
    """Compute global counts for each block's n-grams of one order, given the counts of the next higher order."""
    aggregator = blocks.BlockAggregator(
        dict.fromkeys(_get_statistic_names(length, order), np.add),
        key_ranges,
        summarise=_summarise,
    )

    def compute_partial_counts(
        key: tuple, block: pa.Table, packed_totals: pa.Table | None
    ) -> pa.Table:
        stream = _TokenStream(block)
        ngrams = stream.grams(length)
        ngram_ids = ngrams.numbers()
        count_by_ngram = functools.partial(np.bincount, minlength=len(ngrams.keys))
        stats = dict.fromkeys(
            ["count", "occurrences"], count_by_ngram(ngram_ids[stream.is_learned])
        )
        if packed_totals is not None:
            # Each distinct higher-order n-gram is counted once, by the block elected as its owner.
            totals = blocks.unpack_totals(packed_totals, "count", "elected")
            is_owned = (totals["elected"] > 0) & (totals["count"] > 0)
            end_positions = stream.grams(length + 1).examples[is_owned]
            contexts = ngram_ids[stream.previous[end_positions]]
            stats.update(
                count=count_by_ngram(ngram_ids[end_positions]),
                followers=count_by_ngram(contexts),
            )
            stats.update(mass=count_by_ngram(contexts, totals["count"][is_owned]))
        return aggregator.partials(key[0], ngrams.keys, stats)

    by_block = texts.groupBy("block")
    schema = aggregator.partials_schema
    if higher_order_counts is None:
        partials = by_block.applyInArrow(
            lambda key, block: compute_partial_counts(key, block, None), schema
        )
    else:
        projected_counts = higher_order_counts.select(
            "block", "key_range", "entries", "count", "elected"
        )
        partials = by_block.cogroup(projected_counts.groupBy("block")).applyInArrow(
            compute_partial_counts, schema
        )
    return aggregator.answers(partials)


def _build_automaton(
    stream: _TokenStream,
    unigrams: ragged.Groups,
    counts: list[blocks.Totals],
    summaries: list[_NgramSummary],
) -> tuple[BackoffAutomaton, int]:
    """Build the automaton reachable from a block's texts and return it with its start state. Lists ascend from order 1."""
    order, labels = len(counts), unigrams.numbers()
    arcs = []
    failure_weights = []
    failure_targets = [np.array([ROOT_STATE])]
    # These variables describe the next lower order, starting with the empty n-gram.
    lower_order_ids = np.zeros(len(labels), np.int32)
    first_state = ROOT_STATE
    start_state = ROOT_STATE
    followers = np.array([summaries[0].distinct])
    mass = np.array([summaries[0].mass])
    probability = np.array([1 / (summaries[0].distinct + 1)])
    for length, (totals, summary) in enumerate(zip(counts, summaries), start=1):
        ngrams = unigrams if length == 1 else stream.grams(length)
        end_positions = ngrams.examples
        divisor = np.maximum(mass, 1)
        context = lower_order_ids[stream.previous[end_positions]]
        suffix = lower_order_ids[end_positions]
        backoff = np.where(mass > 0, summary.discount * followers / divisor, 1.0)
        discounted_prob = (
            np.maximum(totals["count"] - summary.discount, 0) / divisor[context]
        )
        probability = discounted_prob + backoff[context] * probability[suffix]
        failure_weights.append(np.log10(backoff))
        keys = arc_keys(first_state + context, labels[end_positions])
        targets = first_state + suffix
        if length < order:
            failure_targets.append(targets)
            lower_order_ids = ngrams.numbers()
            first_state = first_state + len(mass)
            followers = totals["followers"]
            mass = totals["mass"]
            targets = first_state + np.arange(len(end_positions), dtype=np.int32)
            start_state = first_state + lower_order_ids[0]
        seen = np.flatnonzero(totals["count"])
        seen = seen[np.argsort(keys[seen])]
        arcs.append((keys[seen], np.log10(probability[seen]), targets[seen]))
    tables = map(np.concatenate, [*zip(*arcs), failure_weights, failure_targets])
    return BackoffAutomaton(order - 1, *tables), start_state


def _score_block(
    block: pa.Table, packed_totals: pa.Table, summaries: list[_NgramSummary]
) -> pa.Table:
    order = len(summaries)
    unigram_summary = summaries[0]
    counts = [
        blocks.unpack_totals(
            packed_totals.filter(pc.field("length") == length),
            *_get_statistic_names(length, order),
        )
        for length in range(1, order + 1)
    ]
    stream = _TokenStream(block)
    unigrams = stream.grams(1)
    automaton, start_state = _build_automaton(stream, unigrams, counts, summaries)
    labels = unigrams.numbers()
    occurrences = counts[0]["occurrences"]
    unigram_probs = (occurrences + BASE_PSEUDOCOUNT) / (
        unigram_summary.tokens + BASE_PSEUDOCOUNT * (unigram_summary.distinct + 1)
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "training": block["training"],
            "n_tokens": np.diff(stream.bounds) - 1,
            "n_known": stream.sum_by_text(occurrences[labels] > 0),
            "train_tokens": np.full(len(block), unigram_summary.tokens),
            "base_score": stream.sum_by_text(np.log10(unigram_probs)[labels]),
            "score": stream.sum_by_text(
                automaton.read(labels, stream.is_begin, start_state)
            ),
        }
    )


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Train a model on the rows where `is_training` is true, and score every row with it.

    Texts are tokenised on ASCII whitespace, with A-Z lowercased and one end token appended. All
    out-of-vocabulary words map to a single unknown token. N-grams are identified by 64-bit fingerprints.

    Returns one row per input row: `doc_id`, `training`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `score` (the model's log10 probability of the text) and `base_score` (the same under
    a unigram model with add-0.5 smoothing), which serves as a baseline for the score.

    A null text is treated as empty and has only the end token. A null `is_training` is treated as false. Ids
    are only passed through, and duplicate rows are trained on and scored once per occurrence. Without
    training rows, every token is the unknown token and both scores are 0.
    """
    require_positive(order=order, block_bytes=block_bytes)
    texts = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        coalesce(is_training, lit(False)).alias("training"),
        text_or_empty(text_column).alias("text"),
    )
    layout = blocks.BlockLayout(texts, block_bytes)
    key_ranges = layout.key_ranges(layout.expected_words)
    with ScratchSpace(docs.sparkSession, "language-model") as scratch:
        texts = scratch.store_bucketed(layout.with_block(texts), "block", layout.tasks)
        ngram_counts, counts_by_order, summaries = None, [], []
        for length in range(order, 0, -1):
            ngram_counts = scratch.store(
                _count_ngrams(texts, ngram_counts, length, order, key_ranges)
            )
            summary_aggs = [
                zeroifnull(F.sum(col("summary")[i]))
                for i in range(len(_NgramSummary._fields))
            ]
            summaries.insert(0, _NgramSummary(*ngram_counts.agg(*summary_aggs).first()))
            counts_by_order.append(
                ngram_counts.drop("summary", "elected").withColumn(
                    "length", lit(length)
                )
            )
        model = functools.reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            counts_by_order,
        )
        cogrouped = texts.groupBy("block").cogroup(model.groupBy("block"))
        scores = cogrouped.applyInArrow(
            lambda block, packed_totals: _score_block(block, packed_totals, summaries),
            RESULT_SCHEMA,
        )
        return storage.checkpoint(scores)
