"""Tests for segmentation sampling against exhaustive enumeration and the SentencePiece decoder."""

import math
import os
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from modelmill.llm.pieces import decode_piece_ids, sample_segmentations
from modelmill.llm.queries import SENTENCEPIECE_MODEL_FILE, load_default_vocabulary
from modelmill.session import create_local_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)
from tests.support import explain_plan, collect_rows

SHORT_TEXT = "onth, er 𐀀"


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_default_vocabulary(spark)


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE))
    )


def _enumerate_segmentations(escaped_text, processor):
    if not escaped_text:
        yield ()
    for length in range(1, len(escaped_text) + 1):
        prefix_ids = (processor.piece_to_id(escaped_text[:length]),)
        if prefix_ids == (processor.unk_id(),):
            prefix_ids = tuple(
                processor.piece_to_id(f"<0x{byte:02X}>")
                for byte in escaped_text[0].encode()
            ) * (length == 1)
        if prefix_ids:
            yield from (
                prefix_ids + suffix_ids
                for suffix_ids in _enumerate_segmentations(
                    escaped_text[length:], processor
                )
            )


def _compute_segmentation_probabilities(vocabulary, processor, alpha):
    segmentations = _enumerate_segmentations(
        f" {SHORT_TEXT}".replace(" ", "▁"), processor
    )
    weights = {
        ids: math.exp(alpha * vocabulary.log_probs[list(ids)].sum())
        for ids in segmentations
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_requesting_more_samples_than_exist_returns_each_segmentation_once(
    spark, vocabulary, processor
):
    expected = _compute_segmentation_probabilities(vocabulary, processor, 0.5)
    docs_df = documents(spark, [(1, SHORT_TEXT)])
    samples = sample_segmentations(
        docs_df, vocabulary, len(expected) + 5, alpha=0.5
    ).collect()
    assert [row.sample for row in samples] == list(range(len(expected)))
    assert {
        tuple(row.piece_ids): math.exp(row.log_prob) for row in samples
    } == pytest.approx(expected)
    assert {row.log_inclusion for row in samples} == {0.0}
    assert [row.perturbed for row in samples] == sorted(
        (row.perturbed for row in samples), reverse=True
    )


def test_samples_without_replacement_and_inclusion_weighting_is_unbiased(
    spark, vocabulary, processor
):
    probs = _compute_segmentation_probabilities(vocabulary, processor, 0.3)
    num_docs = 12_000
    docs_df = spark.range(num_docs).select(
        col("id").alias("doc_id"), lit(SHORT_TEXT).alias("text")
    )
    frequencies = defaultdict(Counter)
    estimates = Counter()
    for row in collect_rows(sample_segmentations(docs_df, vocabulary, 3, alpha=0.3)):
        frequencies[row["sample"]][tuple(row["piece_ids"])] += 1 / num_docs
        estimates[tuple(row["piece_ids"])] += (
            math.exp(row["log_prob"] - row["log_inclusion"]) / num_docs
        )

    sequence_probs = {(): 1.0}
    for sample in range(3):
        sequence_probs = {
            (*prefix, ids): prefix_prob * prob / (1 - sum(map(probs.get, prefix)))
            for prefix, prefix_prob in sequence_probs.items()
            for ids, prob in probs.items()
            if ids not in prefix
        }
        expected = Counter()
        for sequence, prob in sequence_probs.items():
            expected[sequence[-1]] += prob
        assert (
            max(abs(frequencies[sample][ids] - expected[ids]) for ids in probs) < 0.015
        )
    assert max(abs(estimates[ids] - prob) for ids, prob in probs.items()) < 0.015


def test_edge_case_texts_round_trip(spark, vocabulary, processor):
    texts = [
        "  two  spaces ",
        "a▁mark",
        "<s></s><unk><0x41>",
        "\n",
        "ﬁ Å e\u0301",
        " " * 100,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    samples_df = sample_segmentations(documents(spark, rows), vocabulary)
    assert "Exchange" not in explain_plan(samples_df)
    decoded = samples_df.withColumn(
        "text", decode_piece_ids(col("piece_ids"), vocabulary)
    ).collect()
    first_samples = [(row.doc_id, row.text) for row in decoded if row.sample == 0]
    assert to_sorted_tuples(first_samples) == to_sorted_tuples(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert all(
        row.round_trip and processor.decode(row.piece_ids) == row.text
        for row in decoded
    )
    assert [
        (row.piece_ids, row.log_prob, row.log_inclusion)
        for row in decoded
        if row.doc_id == -5
    ] == [([], 0.0, 0.0)]
    assert len({tuple(row.piece_ids) for row in decoded if row.doc_id == 2**62}) == 3
    assert set(
        Counter(tuple(row.piece_ids) for row in decoded if row.doc_id == 9001).values()
    ) == {2}


def test_samples_depend_on_seed_and_key_but_not_partitioning_or_sample_count(
    spark, vocabulary
):
    docs_df = documents(
        spark,
        [
            (doc_id, f"thinner weather {generate_text(doc_id % 2, 5)} " * 9)
            for doc_id in range(20)
        ],
    )

    def collect_first_two_samples(df, num_samples, seed):
        samples_df = sample_segmentations(
            df, vocabulary, num_samples, alpha=0.2, seed=seed
        )
        return sorted(
            samples_df.filter("sample < 2")
            .select("doc_id", "sample", "piece_ids")
            .collect()
        )

    baseline = collect_first_two_samples(docs_df, 2, seed=0)
    assert (
        baseline
        == collect_first_two_samples(docs_df.repartition(5), 4, seed=0)
        != collect_first_two_samples(docs_df, 2, seed=1)
    )
    assert len({tuple(row.piece_ids) for row in baseline}) == 40


def test_decode_accepts_standard_encoding_and_returns_null_for_invalid_ids(
    spark, vocabulary, processor
):
    incomplete_utf8_ids = [processor.piece_to_id("<0xE2>")]
    id_lists = [
        processor.encode(" Grüße 𐀀", add_bos=True, add_eos=True),
        [],
        incomplete_utf8_ids,
        None,
        [5, None],
        [32_000],
        [-1],
    ]
    decoded_df = (
        create_local_df(spark, zip(id_lists), "ids array<int>")
        .coalesce(1)
        .select(decode_piece_ids(col("ids"), vocabulary))
    )
    assert [row[0] for row in decoded_df.collect()] == [
        " Grüße 𐀀",
        "",
        "\ufffd",
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert sample_segmentations(documents(spark, []), vocabulary).isEmpty()
