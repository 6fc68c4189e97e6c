"""Tests for the LLM queries, run on the sample tables with production settings."""

import zlib
from collections import Counter, defaultdict

import pytest

from modelmill.llm import queries, queries_sql
from tests.llm.corpus import to_sorted_tuples, words_of
from tests.llm.test_near_duplicates import brute_force_duplicate_groups
from tests.support import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_sql,
    read_table_rows,
)


@pytest.fixture(scope="module")
def docs(sample_dir):
    return index_by_key(read_table_rows(sample_dir, "documents"), "doc_id")


def _fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def test_exact_dedup_matches_sql(spark, sample_dir):
    assert_same_rows(
        queries.flag_exact_duplicates(spark, sample_dir),
        run_sql(sample_dir, queries_sql.EXACT_DEDUP_SQL),
    )


def test_passage_dedup_matches_sql(spark, sample_dir):
    result_df = queries.deduplicate_passages(spark, sample_dir).drop(
        "removed_spans", "longest_repeat"
    )
    assert_same_rows(result_df, run_sql(sample_dir, queries_sql.PASSAGE_DEDUP_SQL))


def test_near_dedup_matches_brute_force(spark, sample_dir, docs):
    expected = brute_force_duplicate_groups(
        [(doc_id, doc["text"]) for doc_id, doc in docs.items()]
    )
    assert to_sorted_tuples(
        queries.flag_near_duplicates(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)


def test_url_verdicts_use_longest_matching_rule(spark, sample_dir):
    verdicts = index_by_key(queries.compute_url_verdicts(spark, sample_dir), "page_id")
    assert (
        verdicts.keys()
        == index_by_key(read_table_rows(sample_dir, "pages"), "page_id").keys()
    )
    for row in verdicts.values():
        matching_rules = [
            (host + path, verdict)
            for verdict, host, path in queries.URL_RULES
            if f".{row['host']}".endswith(f".{host}") and row["path"].startswith(path)
        ]
        assert (row["rule"], row["verdict"]) == max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )


def test_shards_are_balanced_and_slots_are_contiguous(spark, sample_dir, docs):
    assignments = index_by_key(
        queries.assign_document_shards(spark, sample_dir), "doc_id"
    )
    sizes = Counter()
    slots = defaultdict(list)
    for doc_id, doc in docs.items():
        row = assignments[doc_id]
        content = doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.01 * min(
        sizes.values()
    )
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_language_model_outperforms_unigram_baseline_on_holdout(
    spark, sample_dir, docs
):
    holdout_rows = [
        row
        for row in collect_rows(
            queries.compute_language_model_scores(spark, sample_dir)
        )
        if row["held_out"]
    ]
    assert {row["doc_id"] for row in holdout_rows} == {
        doc_id for doc_id in docs if _fold(doc_id) == 1
    }
    assert sum(row["score"] > row["base_score"] for row in holdout_rows) > 0.9 * len(
        holdout_rows
    )


def test_flags_exactly_the_documents_containing_benchmark_passages(
    spark, sample_dir, docs
):
    def extract_ngrams(text, length):
        words = words_of(text)
        return set(zip(*(words[offset:] for offset in range(length))))

    def find_overlapping_doc_ids(length):
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(item["text"], length)
                for item in read_table_rows(sample_dir, "benchmark")
            )
        )
        return {
            doc_id
            for doc_id, doc in docs.items()
            if extract_ngrams(doc["text"], length) & benchmark_ngrams
        }

    report = index_by_key(
        queries.detect_benchmark_contamination(spark, sample_dir), "doc_id"
    )
    assert report.keys() == docs.keys()
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= {doc_id for doc_id, row in report.items() if row["contaminated"]}
        <= find_overlapping_doc_ids(6)
    )


def test_language_id_is_accurate_on_holdout(spark, sample_dir, docs):
    holdout_rows = [
        row
        for row in collect_rows(queries.predict_document_languages(spark, sample_dir))
        if row["held_out"]
    ]
    assert {row["doc_id"] for row in holdout_rows} == {
        doc_id for doc_id in docs if _fold(doc_id) == 0
    }
    assert sum(
        row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in holdout_rows
    ) >= 0.98 * len(holdout_rows)


def test_each_document_has_three_tokenizations_that_round_trip(spark, sample_dir, docs):
    samples = index_by_key(
        queries.sample_document_tokenizations(spark, sample_dir).drop("piece_ids"),
        "doc_id",
        "sample",
    )
    assert samples.keys() == {
        (doc_id, sample) for doc_id in docs for sample in range(3)
    }
    assert all(
        row["round_trip"] and row["log_prob"] <= 0 >= row["log_inclusion"]
        for row in samples.values()
    )
