"""Tests for passage deduplication against a brute-force sliding window search."""

import random

import pytest

from modelmill.errors import SettingsError
from modelmill.llm import blocks
from modelmill.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    replace_words,
    to_sorted_tuples,
    words_of,
)


def _find_duplicate_window_starts(rows, length):
    """Return, for each row, the start offsets of windows that also occur in a document with a smaller ID."""
    windows = [
        list(zip(*(words[offset:] for offset in range(length))))
        for words in (words_of(text) for _, text in rows)
    ]
    min_doc_ids = {}
    for (doc_id, _), doc_windows in zip(rows, windows):
        for window in doc_windows if doc_id is not None else ():
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    return [
        [
            offset
            for offset, window in enumerate(doc_windows)
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        for (doc_id, _), doc_windows in zip(rows, windows)
    ]


def _brute_force(rows, min_words):
    longest_repeats, length = [0] * len(rows), min_words
    while any(duplicate_starts := _find_duplicate_window_starts(rows, length)):
        longest_repeats, length = [
            length if starts else previous
            for starts, previous in zip(duplicate_starts, longest_repeats)
        ], 2 * length
    for (doc_id, text), starts, longest_repeat in zip(
        rows, _find_duplicate_window_starts(rows, min_words), longest_repeats
    ):
        words, removed_indices = words_of(text), {
            start + offset for start in starts for offset in range(min_words)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), remaining_words, sorted(
            removed_indices
        ), longest_repeat


def _normalize_results(rows):
    for row in rows:
        removed_indices = [
            i for start, end in row.removed_spans for i in range(start, end)
        ]
        yield row.doc_id, row.n_words, row.n_removed, words_of(
            row.kept_text
        ), removed_indices, row.longest_repeat


def test_keeps_passages_only_in_document_with_lowest_id(spark):
    passage = generate_text("passage", 30).split()
    repeated_phrase = generate_text("chorus", 15)
    rows = [
        (5, "Intro\t" + "\n".join(passage) + " \r\nthe  end "),
        (1, " ".join(passage)),
        (6, " ".join(passage[:12] + ["but"] + passage[13:26])),
        (7, replace_words(" ".join(passage), 10, 20)),
        (8, " ".join(passage).upper()),
        (9, f"{repeated_phrase} {repeated_phrase}"),
        (10, "la " * 40),
        (11, "la " * 14),
        (3, " ".join(generate_text("long", 120_000).split()[-13:])),
        *make_edge_case_rows(),
    ]
    result = remove_repeated_passages(documents(spark, rows)).collect()
    assert to_sorted_tuples(_normalize_results(result)) == to_sorted_tuples(
        _brute_force(rows, 13)
    )
    assert {row.doc_id: row.n_removed for row in result if row.n_removed} == {
        5: 30,
        6: 13,
        11: 14,
        2**62: 13,
    }
    assert [
        (row.kept_text, row.longest_repeat) for row in result if row.doc_id == 5
    ] == [("Intro\tthe  end ", 26)]


def test_prefix_doubling_finds_random_and_nested_repeats_with_small_blocks_and_low_fan_out(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 8)
    source_words = generate_text("source", 60, vocabulary=3).split()
    rng = random.Random(0)
    texts = [generate_text(seed, 25, vocabulary=4) for seed in range(60)]
    texts += [
        " ".join(source_words[rng.randrange(30) :][: rng.randrange(5, 40)])
        for _ in range(40)
    ]
    rows = list(enumerate([*texts, "x y " * 9, "y x " * 15, "z " + "x y " * 11]))
    result_df = remove_repeated_passages(
        documents(spark, rows), 5, seed_words=1, block_bytes=300
    )
    assert to_sorted_tuples(
        _normalize_results(result_df.collect())
    ) == to_sorted_tuples(_brute_force(rows, 5))


@pytest.mark.parametrize("copies", [3, 300])
def test_preserves_duplicate_row_count_when_removing_passages(spark, copies):
    passage = generate_text("passage", 14)
    rows = [
        (1, passage),
        *[(2, f"{passage} and more")] * copies,
        (2, passage),
        (3, "clean"),
    ]
    result_df = remove_repeated_passages(documents(spark, rows), block_bytes=2000)
    assert to_sorted_tuples(
        _normalize_results(result_df.collect())
    ) == to_sorted_tuples(_brute_force(rows, 13))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_raises_when_seed_words_exceeds_min_passage_length(spark):
    with pytest.raises(SettingsError, match="seed_words"):
        remove_repeated_passages(documents(spark, []), 5, seed_words=6)
