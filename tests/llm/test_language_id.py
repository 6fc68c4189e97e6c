"""Tests for language identification, using synthetic languages built from small syllable sets."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from modelmill.errors import DataError
from modelmill.llm.language_id import (
    LanguageIdentifier,
    build_codewords,
    fit_language_identifier,
)
from tests.llm.corpus import documents, make_edge_case_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = ["".join(pair) for pair in itertools.product("bdfgklmnprstvz", "aeiouäé")]
LANGUAGES = {f"l{i}": random.Random(i).sample(SYLLABLES, 14) for i in range(8)}


def _generate_text(language, seed, num_words=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(LANGUAGES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def _predict_languages(model, docs_df):
    return [row[0] for row in docs_df.select(model.identify(col("text"))).collect()]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, _generate_text(language, seed), language)
        for language in LANGUAGES
        for seed in range(30)
    ]
    rows += [(seed, _generate_text("l0", seed), "l0") for seed in range(30, 600)]
    rows += [
        (None, None, "only null"),
        (1, "123", "no letters"),
        (2, _generate_text("l1", 0), None),
    ]
    return fit_language_identifier(
        documents(spark, rows, LABELLED_SCHEMA), examples_per_language=50
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 100])
def test_codewords_have_no_constant_bits_and_meet_min_hamming_distance(languages):
    codewords = build_codewords(languages)
    assert (np.abs(codewords.sum(axis=0)) < languages).all()
    assert (
        min(
            (left != right).sum()
            for left, right in itertools.combinations(codewords, 2)
        )
        >= codewords.shape[1] / 4
    )


def test_decode_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    uniform_weights = np.full((4, 7), 1 / 7)
    single_bit_errors = codewords[2] * (1 - 2 * np.eye(7))
    assert set(
        LanguageIdentifier(list("abcd"), codewords, None, uniform_weights)
        .decode(single_bit_errors, 0.1)
        .field(0)
        .to_pylist()
    ) == {"c"}

    unreliable_bits = np.flatnonzero(codewords[0] != codewords[1])[:2]
    equidistant_code = np.where(
        np.isin(range(7), unreliable_bits), codewords[0], codewords[1]
    )[None]
    weights = uniform_weights.copy()
    (tie,) = (
        LanguageIdentifier(list("abcd"), codewords, None, uniform_weights)
        .decode(equidistant_code, 0.1)
        .to_pylist()
    )
    assert tie["ambiguous"] and {tie["language"], tie["runner_up"]} == {"a", "b"}
    weights[1, unreliable_bits] = 0.01
    (weighted,) = (
        LanguageIdentifier(list("abcd"), codewords, None, weights)
        .decode(equidistant_code, 0.1)
        .to_pylist()
    )
    assert (weighted["language"], weighted["ambiguous"]) == ("b", False)


def test_predicts_language_of_unseen_texts(spark, model):
    rows = [
        (seed, _generate_text(language, seed), language)
        for language in LANGUAGES
        for seed in range(1000, 1020)
    ]
    predictions = _predict_languages(model, documents(spark, rows, LABELLED_SCHEMA))
    assert model.languages == list(LANGUAGES) and [
        row.language for row in predictions
    ] == [row[2] for row in rows]
    assert all(0.1 <= row.score <= 1 and not row.ambiguous for row in predictions)


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(
    spark, model
):
    misleading_prefix_text = (
        f"{_generate_text('l1', 0, 20)} {_generate_text('l2', 0, 50_000)}"
    )
    texts = [
        misleading_prefix_text,
        _generate_text("l3", 5) + f" {_generate_text('l4', 0, 2)}" * 500,
        "漢字漢字",
        None,
        "",
        " 12 … 34 !",
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    predictions = _predict_languages(model, docs_df)
    assert (
        [row.language for row in predictions[:2]] == ["l2", "l3"]
        and predictions[2].ambiguous
        and predictions[2].language != "und"
    )
    assert predictions[3:] == [("und", 0.0, True, None)] * 3
    identified_df = model.keep_identified(docs_df)
    assert identified_df.columns == docs_df.columns and [
        row.doc_id for row in identified_df.collect()
    ] == [0, 1]


def test_predictions_are_independent_of_row_order(spark, model):
    forward_predictions, reversed_predictions = (
        _predict_languages(model, documents(spark, make_edge_case_rows()[::step]))
        for step in (1, -1)
    )
    assert [row.score for row in forward_predictions] == pytest.approx(
        [row.score for row in reversed(reversed_predictions)]
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, True, None)), ([(1, "ba", "l0")], ("l0", 1.0, False, None))],
)
def test_fit_handles_zero_or_one_language(spark, rows, expected):
    identifier = fit_language_identifier(documents(spark, rows, LABELLED_SCHEMA))
    docs_df = documents(spark, [(1, "words")])
    assert (
        _predict_languages(identifier, docs_df) == [expected]
        and identifier.keep_identified(docs_df).count() == 1
    )


def test_fit_learns_language_with_only_duplicate_examples(spark):
    rows = [(doc_id, _generate_text("l0", 0), "l0") for doc_id in range(3000)] + [
        (-1, _generate_text("l1", 0), "l1")
    ]
    identifier = fit_language_identifier(
        documents(spark, rows, LABELLED_SCHEMA), examples_per_language=30
    )
    assert [
        row.language
        for row in _predict_languages(
            identifier, documents(spark, rows[-2:], LABELLED_SCHEMA)
        )
    ] == ["l0", "l1"]


def test_fit_raises_when_max_languages_exceeded(spark):
    with pytest.raises(DataError, match="more than 1 languages"):
        fit_language_identifier(
            documents(spark, [(1, "a", "l0"), (2, "b", "l1")], LABELLED_SCHEMA),
            max_languages=1,
        )
