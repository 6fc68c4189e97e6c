"""Tests for the corpus pipeline, using sample documents with injected test cases."""

from pathlib import Path

import pytest

import corpus_pipeline
from modelmill.session import create_local_df
from tests.llm.corpus import documents, replace_words
from tests.support import read_table_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def sentences(sample_dir):
    """Return 20 distinct 80-word texts for each of two languages, with no word sequences shared between texts."""
    docs = read_table_rows(sample_dir, "documents")
    texts = []
    for language in ("de", "en"):
        words = list(
            dict.fromkeys(
                word
                for doc in docs
                if doc["lang"] == language
                for word in doc["text"].split()
            )
        )
        words = [word for word in words if word.isalpha()]
        texts += [
            (" ".join(words[start : start + 80]), language)
            for start in range(0, 1600, 80)
        ]
    return texts


def _write_benchmark(spark, data_dir, texts):
    create_local_df(
        spark, enumerate(texts), "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_drops_only_expected_documents(spark, sentences, tmp_path):
    rows = [
        (doc_id, text, language)
        for doc_id, (text, language) in enumerate(sentences[:38])
    ]
    rows += [(100, None, "en"), (101, "", None), (102, "12 345", "de")]
    rows += [
        (110, rows[0][1], None),
        (111, f"{rows[1][1]}\n", "de"),
        rows[2],
        (120, replace_words(rows[3][1], 40), "de"),
    ]
    rows += [(None, *sentences[38]), (130, f"{sentences[39][0]} " * 400, "en")]
    _write_benchmark(
        spark, tmp_path, [replace_words(" ".join(rows[4][1].split()[20:35]), 7), None]
    )

    docs_df, dropped_ids = documents(spark, rows, LABELLED_SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.columns == docs_df.columns
        dropped_ids[name] = sorted(
            row.doc_id
            for row in docs_df.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .collect()
        )
        docs_df = output_df
    assert dropped_ids == {
        "language_id": [100, 101, 102],
        "exact_dedup": [1, 2, 110],
        "near_dedup": [120],
        "decontamination": [4],
    }
    samples_df = corpus_pipeline.encode_pieces(spark, docs_df, str(tmp_path))
    assert samples_df.filter("round_trip").count() == 3 * docs_df.count()


def test_pipeline_handles_empty_corpus_and_retains_only_last_checkpoint(
    spark, tmp_path
):
    documents(spark, [], LABELLED_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    _write_benchmark(spark, tmp_path, [])
    samples_df = corpus_pipeline.run(spark, str(tmp_path))
    assert samples_df.isEmpty() and "piece_ids" in samples_df.columns
    assert (
        len(
            list(
                Path(spark.conf.get("spark.checkpoint.dir")).glob(
                    "*/corpus-pipeline-*/*"
                )
            )
        )
        == 1
    )
