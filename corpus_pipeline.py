"""Convert a table of raw documents into token sequences for training.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession

from modelmill import storage
from modelmill.llm.decontamination import drop_contaminated
from modelmill.llm.documents import read_corpus_table
from modelmill.llm.exact_duplicates import DigestIndex, drop_exact_duplicates
from modelmill.llm.language_id import fit_language_identifier
from modelmill.llm.near_duplicates import drop_near_duplicates
from modelmill.llm.pieces import sample_segmentations
from modelmill.llm.queries import load_default_vocabulary
from modelmill.scratch import ScratchSpace


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on labelled documents and drop texts that are ambiguous, null or have no letters."""
    return fit_language_identifier(docs).keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, storage.new_work_path(spark, "digest-index"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table. Texts with no words are always kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample subword segmentations per document, verified by decoding. Null or empty text yields one empty sample."""
    return sample_segmentations(docs, load_default_vocabulary(spark))


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table.

    Each stage's output is materialized as Parquet in shared scratch space. Only the final output is retained.
    """
    scratch = ScratchSpace(spark, "corpus-pipeline")
    docs = source_docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = scratch.store(stage(spark, docs, sf_dir))
        if previous_docs is not source_docs:
            scratch.discard(previous_docs)
    return docs
