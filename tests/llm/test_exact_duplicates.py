"""Tests for exact deduplication with the digest index across incremental batches."""

import hashlib

import pytest

from modelmill.errors import SettingsError
from modelmill.llm.exact_duplicates import (
    DigestIndex,
    compute_text_digests,
    drop_exact_duplicates,
)
from tests.llm.corpus import documents, make_edge_case_rows, to_sorted_tuples, words_of
from tests.support import explain_plan


def _brute_force(rows):
    for doc_id, text in rows:
        normalized_text = "".join(words_of(text))
        duplicates = [
            row for row in rows if "".join(words_of(row[1])) == normalized_text
        ]
        canonical_row = min(
            duplicates, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
        )
        yield doc_id, canonical_row[0], len(duplicates), canonical_row == (
            doc_id,
            text,
        ), hashlib.sha256(normalized_text.encode()).hexdigest()


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark, tmp_path):
    rows = [
        (3, "a b"),
        (2, "ab"),
        (4, "a\tb"),
        (5, "A b"),
        (6, "a\u00a0b"),
        (8, "😀 "),
        (7, "\n😀"),
        *make_edge_case_rows(20_000),
    ]
    index = DigestIndex(spark, str(tmp_path), 3)
    digests_df = compute_text_digests(documents(spark, rows))
    index.add(digests_df)
    resolved_rows = index.resolve(digests_df).drop("version").collect()
    assert to_sorted_tuples(resolved_rows) == to_sorted_tuples(_brute_force(rows))
    canonical_ids = {
        row.doc_id: row.keep_id for row in resolved_rows if row.doc_id in range(9)
    }
    assert canonical_ids == {2: 3, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 7}


@pytest.mark.usefixtures("every_group_is_hot")
def test_deduplicates_later_batches_against_index_idempotently(spark, tmp_path):
    index_dir = str(tmp_path / "team's index")

    def process_batch(rows):
        docs_df = documents(spark, rows)
        deduplicated_df = drop_exact_duplicates(docs_df, DigestIndex(spark, index_dir))
        assert deduplicated_df.columns == docs_df.columns
        return to_sorted_tuples(deduplicated_df.select("doc_id", "text").collect())

    assert process_batch([(5, "old"), (5, "old"), (None, "no id")]) == [
        (5, "old"),
        (None, "no id"),
    ]
    second_batch = [(1, "o l d"), *((doc_id, "new") for doc_id in range(10, 200))]
    assert process_batch(second_batch) == process_batch(second_batch) == [(10, "new")]
    assert DigestIndex(spark, index_dir).entries().count() == 3
    with pytest.raises(SettingsError, match="8 buckets"):
        DigestIndex(spark, index_dir, 5)


def test_anti_join_uses_sort_merge_without_shuffling_bucketed_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), 4)
    digests_df = compute_text_digests(
        documents(spark, list(enumerate("abcdefghijklmnop")))
    )
    index.add(digests_df)
    assert len(list(tmp_path.glob("digests/*.parquet"))) == 4
    plan = explain_plan(index.new_entries(digests_df))
    index_side = (
        plan.partition("SortMergeJoin LeftAnti")[2]
        .partition("\n\n")[0]
        .rpartition(":  ")[2]
    )
    assert (
        "Bucketed: true" in plan
        and "Scan parquet" in index_side
        and "Exchange" not in index_side
    )
    assert plan.index("SortMergeJoin") < plan.index(
        "Aggregate"
    ), "copies must be merged before the join"


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert drop_exact_duplicates(
        documents(spark, []), DigestIndex(spark, str(tmp_path))
    ).isEmpty()
