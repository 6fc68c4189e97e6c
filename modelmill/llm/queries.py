"""Corpus queries that run each operator with production settings, given a SparkSession and a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    struct,
    trim,
)

from modelmill import storage
from modelmill.errors import require_non_empty
from modelmill.llm.decontamination import (
    find_benchmark_overlaps,
    build_contamination_report,
)
from modelmill.llm.documents import read_corpus_table, text_or_empty
from modelmill.llm.exact_duplicates import DigestIndex, compute_text_digests
from modelmill.llm.language_id import fit_language_identifier
from modelmill.llm.language_model import score_texts
from modelmill.llm.lattice import Vocabulary
from modelmill.llm.near_duplicates import find_near_duplicate_groups
from modelmill.llm.pieces import read_vocabulary, sample_segmentations
from modelmill.llm.sharding import RecordSpec, ShardedStore, plan_shards
from modelmill.llm.substrings import remove_repeated_passages
from modelmill.llm.url_filters import RULES_SCHEMA, apply_url_rules
from modelmill.operators.ordering import with_row_index

# Crawl filtering rules as (verdict, host, path prefix).
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
LONG_TEXT_THRESHOLD = 2000
NUM_SHARDS = 8
NUM_FOLDS = 5
LANGUAGE_HELD_OUT_FOLD = 0
SCORING_HELD_OUT_FOLD = 1


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _fold() -> Column:
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS


def load_default_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the 32,000-piece vocabulary from a directory on the submitting machine (default: $TOKENIZER_DIR)."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    require_non_empty(TOKENIZER_DIR=model_dir)
    return read_vocabulary(
        spark, f"file://{Path(model_dir, SENTENCEPIECE_MODEL_FILE).resolve()}"
    )


def compute_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching URL rule, falling back to the rules for its aliases."""
    rules = array(*[struct(*map(lit, rule)) for rule in URL_RULES]).cast(
        f"array<struct<{RULES_SCHEMA}>>"
    )
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), spark.tvf.inline(rules)
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that occur in an earlier document, and hash the remaining words."""
    # The pattern skips single spaces, by far the most common separator, as they are already normalised.
    normalised_text = trim(
        regexp_replace("kept_text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
        "removed_spans",
        "longest_repeat",
    )


def sample_document_tokenizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample several distinct tokenizations per document, each with a round-trip decoding check."""
    return sample_segmentations(
        _read_documents(spark, data_dir), load_default_vocabulary(spark)
    )


def flag_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents into a new digest index and resolve each one to its canonical copy.

    Long texts are loaded as the first batch and short ones are deduplicated against them. This order
    ensures that the first copy indexed is also the longest.
    """
    index = DigestIndex(spark, storage.new_work_path(spark, "digest-index"))
    digests = compute_text_digests(_read_documents(spark, data_dir))
    index.add(digests.filter(col("length") >= LONG_TEXT_THRESHOLD))
    index.add(digests.filter(col("length") < LONG_TEXT_THRESHOLD))
    return index.resolve(digests).drop("version")


def assign_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size; `slot` is the zero-based index within a shard."""
    document_spec = RecordSpec.of_documents()
    columns = {
        "size": document_spec.size,
        "text_crc32": crc32(text_or_empty("text")),
        "group": document_spec.group,
    }
    doc_metadata = storage.checkpoint(
        _read_documents(spark, data_dir).withColumns(columns).select("doc_id", *columns)
    )
    metadata_spec = RecordSpec(col("doc_id"), col("size"), col("group"))
    store = ShardedStore(spark, storage.new_work_path(spark, "shards"))
    version = store.publish(plan_shards(doc_metadata, metadata_spec, NUM_SHARDS))
    assignments = store.slot_map(version).assign(doc_metadata, metadata_spec)
    return with_row_index(
        assignments, ["shard"], struct("virtual_slot", "doc_id", "group"), "slot"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(version).alias("map_version"),
    )


def compute_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on four of the five folds."""
    scores = score_texts(
        _read_documents(spark, data_dir), _fold() != SCORING_HELD_OUT_FOLD
    )
    return scores.withColumn("training", ~col("training")).withColumnRenamed(
        "training", "held_out"
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document shares a 13-gram with a benchmark item, allowing up to two word substitutions."""
    docs = _read_documents(spark, data_dir)
    return build_contamination_report(
        docs,
        find_benchmark_overlaps(docs, read_corpus_table(spark, data_dir, "benchmark")),
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the labels from four of the five folds."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", _fold() == LANGUAGE_HELD_OUT_FOLD
    )
    prediction = fit_language_identifier(docs.filter(~col("held_out"))).identify(
        col("text")
    )
    predictions = docs.withColumn("found", prediction).select(
        "doc_id", "held_out", "found.*"
    )
    return predictions.withColumnRenamed("language", "lang_pred")


def flag_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir)).drop("version")
