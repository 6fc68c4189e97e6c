"""Tests for backoff automaton scores against a recursive Kneser-Ney reference implementation."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from modelmill.llm import blocks
from modelmill.llm.language_model import score_texts
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows

BEGIN, END = "begin mark", "end mark"


def _extract_ngrams(text, order):
    tokens = [BEGIN] * (order - 1) + words_of(ascii_lower(text)) + [END]
    return list(zip(*(tokens[offset:] for offset in range(order))))


class KneserNey:
    def __init__(self, texts, order):
        counts, self.levels = (
            Counter(ngram for text in texts for ngram in _extract_ngrams(text, order)),
            {},
        )
        for length in range(order, 0, -1):
            context_counts = Counter()
            counts_of_counts = Counter(counts.values())
            for ngram, count in counts.items():
                context_counts[ngram[:-1]] += count
            n1, n2 = counts_of_counts[1], counts_of_counts[2]
            discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
            self.levels[length] = (
                counts,
                context_counts,
                Counter(ngram[:-1] for ngram in counts),
                discount,
            )
            counts = Counter(ngram[1:] for ngram in counts)
        self.tokens = Counter(
            token for text in texts for (token,) in _extract_ngrams(text, 1)
        )

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        counts, context_counts, successor_counts, discount = self.levels[len(ngram)]
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if not context_counts[context]:
            return lower_order_prob
        return (
            max(counts[ngram] - discount, 0)
            + discount * successor_counts[context] * lower_order_prob
        ) / context_counts[context]


def _compute_expected_scores(rows, order):
    training_mask = [doc_id is not None and doc_id % 3 != 0 for doc_id, _ in rows]
    model = KneserNey(
        [text for (_, text), is_training in zip(rows, training_mask) if is_training],
        order,
    )
    total_tokens = model.tokens.total()
    for (doc_id, text), is_training in zip(rows, training_mask):
        counts = [model.tokens[token] for (token,) in _extract_ngrams(text, 1)]
        yield {
            "doc_id": doc_id,
            "training": is_training,
            "n_tokens": len(counts),
            "n_known": sum(map(bool, counts)),
            "train_tokens": total_tokens,
            "base_score": sum(
                math.log10(
                    (count + 0.5) / (total_tokens + 0.5 * (len(model.tokens) + 1))
                )
                for count in counts
            ),
            "score": sum(
                math.log10(model.probability(ngram))
                for ngram in _extract_ngrams(text, order)
            ),
        }


@pytest.mark.parametrize(
    ("order", "fan_out"), [(1, 3), (3, 5), (4, blocks.MAX_FAN_OUT)]
)
def test_scores_match_reference_model_regardless_of_fan_out(
    spark, monkeypatch, order, fan_out
):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", fan_out)
    rows = [
        (doc_id, generate_text(doc_id, 40, vocabulary=3 + doc_id))
        for doc_id in range(50)
    ]
    rows += [
        (50, generate_text(1, 40, vocabulary=4).upper()),
        (51, generate_text("lanes", 9000, vocabulary=9)),
        *make_edge_case_rows(20_000),
    ]
    scores_df = score_texts(
        documents(spark, rows), col("doc_id") % 3 != 0, order, block_bytes=16_000
    )
    assert_same_rows(scores_df, list(_compute_expected_scores(rows, order)), 1e-9)


def test_every_duplicate_row_counts_in_training_and_scoring(spark):
    rows = [(1, "a b a c")] * 200 + [(None, "a c b")] * 100 + [(2, "c a b"), (3, "b b")]
    scores_df = score_texts(
        documents(spark, rows), col("doc_id") % 3 != 0, 2, block_bytes=1000
    )
    assert_same_rows(scores_df, list(_compute_expected_scores(rows, 2)), 1e-9)


@pytest.mark.parametrize(
    "context", [(BEGIN, BEGIN), ("w0", "w1"), ("unseen", "w1"), ("w1", "unseen")]
)
def test_reference_probabilities_sum_to_one_over_vocabulary_and_unknown_token(context):
    model = KneserNey([generate_text(seed, 30, vocabulary=8) for seed in range(10)], 3)
    assert sum(
        model.probability((*context, token)) for token in [*model.tokens, "unseen"]
    ) == pytest.approx(1)


def test_scores_are_zero_without_training_rows(spark):
    scores_df = score_texts(documents(spark, [(1, "a b")]), lit(False), order=2)
    assert scores_df.collect() == [(1, False, 3, 0, 0, 0.0, 0.0)]


def test_empty_input_returns_no_rows(spark):
    assert score_texts(documents(spark, []), lit(True)).isEmpty()
