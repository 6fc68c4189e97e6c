"""Tests for partitioning documents into blocks of bounded size."""

from collections import Counter

from modelmill.llm import blocks
from modelmill.session import create_local_df
from tests.support import explain_plan

DOCS_SCHEMA = "doc_id bigint, text string"


def test_distributes_duplicate_rows_across_blocks_without_data_loss(spark, monkeypatch):
    monkeypatch.setattr(blocks, "COPIES_AT_ONCE", 100)
    rows = (
        [(None, "no id")] * 1001
        + [(7, "an id")] * 1000
        + [(doc_id, "other") for doc_id in range(1000)]
    )
    docs_df = create_local_df(spark, rows, DOCS_SCHEMA)
    layout = blocks.BlockLayout(docs_df, block_bytes=4000)
    assigned_rows = layout.with_block(docs_df).collect()
    assert Counter(row[:2] for row in assigned_rows) == Counter(rows)
    assert (
        max(Counter(row.block for row in assigned_rows).values())
        < 1.5 * len(rows) / layout.blocks
    )


def test_avoids_shuffle_for_duplicate_texts_with_distinct_ids_and_one_long_text(spark):
    docs_df = create_local_df(
        spark,
        [(0, "long " * 5000), *((doc_id, "copy") for doc_id in range(1000))],
        DOCS_SCHEMA,
    )
    assert "Exchange" not in explain_plan(
        blocks.BlockLayout(docs_df, block_bytes=4000).with_block(docs_df)
    )
