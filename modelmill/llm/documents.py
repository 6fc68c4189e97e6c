"""Helpers for reading document tables and joining operator results back to the source rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, struct, xxhash64

from modelmill import storage


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, such as `documents` or `benchmark`, from a corpus directory."""
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def text_or_empty(text_column: str) -> Column:
    """Cast the text column to string, replacing nulls with the empty string."""
    return coalesce(col(text_column).cast("string"), lit(""))


def select_versioned_documents(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select `doc_id`, `version` and a non-null `text`.

    The version is a hash of the text. It distinguishes rows with duplicate or null ids.
    """
    text = text_or_empty(text_column)
    doc_id = col(id_column).cast("bigint")
    return docs.select(
        doc_id.alias("doc_id"), xxhash64(text).alias("version"), text.alias("text")
    )


def document_key() -> Column:
    """Return a null-safe join key of id and version for rows from `select_versioned_documents`."""
    return struct("doc_id", "version")


def _source_document_key(id_column: str, text_column: str) -> Column:
    version = xxhash64(text_or_empty(text_column))
    return struct(
        col(id_column).cast("bigint").alias("doc_id"), version.alias("version")
    )


def anti_join_documents(
    docs: DataFrame, doc_keys: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the rows of `docs` whose id and version are not in `doc_keys`."""
    key_column = make_unique_column_name(docs, "key")
    return docs.join(
        doc_keys.select(document_key().alias(key_column)),
        _source_document_key(id_column, text_column) == col(key_column),
        "anti",
    )


def semi_join_and_deduplicate(
    docs: DataFrame, doc_keys: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one row of `docs` for each id and version in `doc_keys`, choosing deterministically among duplicates."""
    key_column = make_unique_column_name(docs, "key")
    rank_column = make_unique_column_name(docs, "turn")
    non_text_columns = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != text_column
    ]
    dedup_window = Window.partitionBy(key_column).orderBy(
        xxhash64(*[col(name).cast("string") for name in non_text_columns])
    )
    deduplicated = (
        docs.withColumn(key_column, _source_document_key(id_column, text_column))
        .withColumn(rank_column, row_number().over(dedup_window))
        .filter(col(rank_column) == 1)
    )
    return deduplicated.join(
        doc_keys.select(document_key().alias(key_column)), key_column, "semi"
    ).drop(key_column, rank_column)
