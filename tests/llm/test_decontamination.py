"""Tests for spaced-seed benchmark overlap detection, checked against a brute-force comparison of all windows."""

import itertools
import operator

import pytest

from modelmill.errors import SettingsError
from modelmill.llm.decontamination import (
    BROADCAST_BYTES,
    find_benchmark_overlaps,
    build_contamination_report,
    drop_contaminated,
)
from modelmill.llm.spaced_seeds import MatchTolerance
from modelmill.session import create_local_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    replace_words,
    to_sorted_tuples,
)
from tests.support import explain_plan

QUESTION = generate_text("question", 13)
parametrize_join_strategies = pytest.mark.parametrize(
    "limit", [BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)


def _create_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def _brute_force(rows, items):
    for (doc_id, doc_text), (item_id, item_text) in itertools.product(rows, items):
        doc_windows, item_windows = (
            list(zip(*(text.split()[i:] for i in range(13))))
            for text in (doc_text, item_text)
        )
        distances = [
            min(
                sum(map(operator.ne, doc_window, item_window))
                for item_window in item_windows
            )
            for doc_window in doc_windows
        ]
        if match_starts := [i for i, distance in enumerate(distances) if distance <= 2]:
            yield doc_id, item_id, match_starts[0], match_starts[-1] + 13, min(
                distances
            )


@parametrize_join_strategies
def test_matches_at_most_two_word_substitutions(spark, limit):
    substitutions = [
        positions
        for count in range(4)
        for positions in itertools.combinations(range(13), count)
    ]
    rows = [
        (doc_id, f"before {replace_words(QUESTION, *positions)} after")
        for doc_id, positions in enumerate(substitutions)
    ]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, rows),
        _create_benchmark_df(spark, [(7, QUESTION)]),
        broadcast_bytes=limit,
    )
    expected = [
        (doc_id, 7, 1, 14, len(positions))
        for doc_id, positions in enumerate(substitutions)
        if len(positions) < 3
    ]
    assert sorted(overlaps_df.drop("version").collect()) == expected


@parametrize_join_strategies
@pytest.mark.usefixtures("every_group_is_hot")
def test_matches_brute_force_on_random_and_repetitive_texts(spark, limit):
    rows = [(i, generate_text(i, 60, vocabulary=3)) for i in range(120)] + [
        (120, "w0 " * 70)
    ]
    items = [(i, generate_text(-i - 1, 25, vocabulary=3)) for i in range(6)] + [
        (6, "w0 " * 60)
    ]
    docs_df = documents(spark, rows)
    benchmark_df = _create_benchmark_df(spark, items)
    expected = list(_brute_force(rows, items))
    overlaps_df = find_benchmark_overlaps(
        docs_df, benchmark_df, broadcast_bytes=limit
    ).drop("version")
    assert sorted(overlaps_df.collect()) == expected and 10 < len(expected) < 200
    clean_rows = drop_contaminated(
        docs_df, benchmark_df, broadcast_bytes=limit
    ).collect()
    assert {row.doc_id for row in clean_rows} == dict(rows).keys() - {
        doc_id for doc_id, *_ in expected
    }


@parametrize_join_strategies
def test_handles_edge_cases_in_documents_and_benchmark(spark, limit):
    short_text = generate_text("short", 8)
    long_text_tail = " ".join(generate_text("long", 120_000).split()[-13:])
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, short_text),
        (3, "too few words to tell"),
        (None, long_text_tail),
        (4, None),
        (5, ""),
    ]
    fragments = [
        " ".join(QUESTION.split()[part]) for part in (slice(12), slice(12, None))
    ]
    reformatted_question = QUESTION.upper().replace(" ", ",\n")
    contaminated_rows = [
        (1, reformatted_question),
        (2, f"so {short_text}!"),
        (3, f"{short_text} {QUESTION}"),
        (None, QUESTION),
    ]
    other_rows = [
        *enumerate(
            [*fragments, replace_words(short_text, 7), "too few words to tell"], start=4
        ),
        (1, "clean"),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, contaminated_rows + other_rows)
    benchmark_df = _create_benchmark_df(spark, items)

    report = build_contamination_report(
        docs_df, find_benchmark_overlaps(docs_df, benchmark_df, broadcast_bytes=limit)
    ).collect()
    assert len(report) == len(contaminated_rows + other_rows)
    assert {row.doc_id: row.n_items for row in report if row.contaminated} == {
        1: 1,
        2: 1,
        3: 2,
        None: 1,
        2**62: 1,
    }
    clean_df = drop_contaminated(docs_df, benchmark_df, broadcast_bytes=limit)
    assert clean_df.columns == docs_df.columns and (
        "Exchange" in explain_plan(clean_df)
    ) == (limit == 0)
    assert to_sorted_tuples(
        clean_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(row for row in other_rows if row[0] != 2**62)


def test_invalid_utf8_affects_only_the_containing_word(spark):
    # The last byte is deliberately corrupt.
    docs_df = documents(
        spark, [(1, QUESTION.encode() + b"\xff")], "doc_id bigint, text binary"
    )
    assert (
        find_benchmark_overlaps(docs_df, _create_benchmark_df(spark, [(7, QUESTION)]))
        .first()
        .substitutions
        == 1
    )


@parametrize_join_strategies
def test_empty_tables_have_no_overlaps(spark, limit):
    for rows, items in itertools.permutations([[], [(1, QUESTION)]]):
        assert find_benchmark_overlaps(
            documents(spark, rows),
            _create_benchmark_df(spark, items),
            broadcast_bytes=limit,
        ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(SettingsError, match="would miss"):
        MatchTolerance(masks=("1111111",))
