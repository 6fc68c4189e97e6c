"""Tests that multi-step operators return complete results when executors are lost after every step.

One duplicated row makes up most of the input, so the tests exercise the skew-handling code paths.
"""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from modelmill import storage
from modelmill.llm.decontamination import drop_contaminated
from modelmill.llm.exact_duplicates import DigestIndex, drop_exact_duplicates
from modelmill.llm.language_model import score_texts
from modelmill.llm.near_duplicates import find_near_duplicate_groups
from modelmill.llm.substrings import remove_repeated_passages
from modelmill.scratch import ScratchSpace
from modelmill.session import create_local_df
from tests.llm.corpus import documents, generate_text, replace_words
from tests.support import simulate_executor_loss

ARTICLE = generate_text("article", 20)
REPEATS = 50
ROWS = [
    (1, ARTICLE),
    *[(2, ARTICLE)] * REPEATS,
    (3, replace_words(ARTICLE, 19)),
    (4, replace_words(ARTICLE, *range(20))),
]


@pytest.fixture
def docs(spark, every_group_is_hot, monkeypatch):
    def inject_executor_loss(func):
        def wrapper(*args):
            result = func(*args)
            simulate_executor_loss(spark)
            return result

        return wrapper

    for target, name in (
        (ScratchSpace, "store"),
        (ScratchSpace, "store_bucketed"),
        (DigestIndex, "add"),
        (storage, "checkpoint"),
    ):
        monkeypatch.setattr(target, name, inject_executor_loss(getattr(target, name)))
    return documents(spark, ROWS)


def _count_rows_across_executor_loss(df, *columns):
    """Count occurrences of each row, asserting that the counts are unchanged after another executor loss."""
    selected_df = df.select(*columns)
    counts_before = Counter(map(tuple, selected_df.collect()))
    simulate_executor_loss(df.sparkSession)
    assert Counter(map(tuple, selected_df.collect())) == counts_before
    return counts_before


def test_exact_deduplication_survives_executor_loss(spark, docs, tmp_path):
    deduplicated_df = drop_exact_duplicates(docs, DigestIndex(spark, str(tmp_path)))
    assert _count_rows_across_executor_loss(deduplicated_df, "doc_id") == {
        (1,): 1,
        (3,): 1,
        (4,): 1,
    }


def test_near_duplicate_grouping_survives_executor_loss(docs):
    groups_df = find_near_duplicate_groups(docs)
    assert _count_rows_across_executor_loss(groups_df, "doc_id", "component_id") == {
        (1, 1): 1,
        (2, 1): REPEATS,
        (3, 1): 1,
        (4, 4): 1,
    }


def test_repeated_passage_removal_survives_executor_loss(docs):
    deduplicated_df = remove_repeated_passages(docs, block_bytes=1000)
    assert _count_rows_across_executor_loss(deduplicated_df, "doc_id", "n_removed") == {
        (1, 0): 1,
        (2, 20): REPEATS,
        (3, 19): 1,
        (4, 0): 1,
    }


def test_language_model_scoring_survives_executor_loss(docs):
    scores_df = score_texts(docs, col("doc_id") == 2, 2, block_bytes=1000)
    train_tokens = 21 * REPEATS
    row_counts = _count_rows_across_executor_loss(
        scores_df, "doc_id", "n_known", "train_tokens"
    )
    assert row_counts == {
        (1, 21, train_tokens): 1,
        (2, 21, train_tokens): REPEATS,
        (3, 20, train_tokens): 1,
        (4, 1, train_tokens): 1,
    }


def test_shuffle_join_decontamination_survives_executor_loss(spark, docs):
    benchmark_df = create_local_df(spark, [(7, ARTICLE)], "item_id bigint, text string")
    assert _count_rows_across_executor_loss(
        drop_contaminated(docs, benchmark_df, broadcast_bytes=0), "doc_id"
    ) == {(4,): 1}
