"""Remove exact duplicates incrementally, using a persistent index of previously seen digests.

The index is a Parquet table, bucketed and sorted by digest. Each batch's digests are shuffled into the
same buckets, so a sort-merge anti-join finds the new ones without shuffling the index, and they are
appended as one file per bucket. Only built-in Spark expressions are used.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, replace, sha2, struct, unhex

from modelmill import storage
from modelmill.errors import SettingsError, require_positive
from modelmill.llm.documents import (
    document_key,
    select_versioned_documents,
    semi_join_and_deduplicate,
)
from modelmill.llm.words import WHITESPACE
from modelmill.operators.skew import salted_join
from modelmill.session import get_shuffle_partitions


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace. Literal replacements are several times faster than a regex."""
    for character in WHITESPACE:
        text = replace(text, lit(character))
    return text


def compute_text_digests(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Scan the texts once and checkpoint each row's `doc_id`, `version`, `length` and SHA-256 `digest`.

    Texts that differ only in ASCII whitespace have the same digest. A null text is treated as empty.
    """
    digest = unhex(sha2(remove_whitespace(col("text")), 256))
    texts = select_versioned_documents(docs, id_column, text_column)
    length = F.length("text").alias("length")
    return storage.checkpoint(
        texts.select("doc_id", "version", length, digest.alias("digest"))
    )


class DigestIndex:
    """Index from each digest to its canonical document, persisted in a directory across sessions.

    The bucket count is fixed when the index is created and defaults to the session's shuffle partition
    count. Batches must be added one at a time. Adding a batch is idempotent, so a failed job
    can safely be rerun.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark = spark
        self.files = storage.qualify_path(spark, storage.join(folder, "digests"))
        layout_path = storage.join(folder, "layout.json")
        if not storage.exists(spark, layout_path):
            num_buckets = get_shuffle_partitions(spark) if buckets is None else buckets
            require_positive(buckets=num_buckets)
            file_system, location = storage.resolve(spark, self.files)
            file_system.mkdirs(location)
            storage.write_json(spark, layout_path, {"buckets": num_buckets})
        self.buckets = storage.read_json(spark, layout_path)["buckets"]
        if buckets not in (None, self.buckets):
            raise SettingsError(f"the index in {folder} has {self.buckets} buckets")

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Temporarily register the files as a table and yield its name. Spark reads bucketing only from the catalog."""
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = self.files.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} (digest BINARY, keeper STRUCT<doc_id: BIGINT, version: BIGINT>) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def entries(self) -> DataFrame:
        """Return each `digest` currently indexed, with the id and version of its canonical document (`keeper`)."""
        with self._table() as table_name:
            return self.spark.table(table_name)

    def _joined(self, per_digest: DataFrame, how: str) -> DataFrame:
        return per_digest.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )

    def new_entries(self, digests: DataFrame) -> DataFrame:
        """Return the digests not yet indexed, each with its canonical document.

        The document with the longest text is chosen. Ties are broken by smallest id, with nulls last.
        """
        rank = struct(
            -col("length"),
            col("doc_id").isNull(),
            document_key().alias("keeper"),
            "digest",
        )
        # Joining on the grouping key itself would let Spark push the join below the aggregation, sending
        # all duplicates of a text to one task and causing skew.
        canonical = (
            digests.groupBy("digest")
            .agg(F.min(rank).alias("best"))
            .select("best.digest", "best.keeper")
        )
        return self._joined(canonical, "anti")

    def add(self, digests: DataFrame) -> None:
        """Append a batch's `new_entries`. Existing entries are never replaced."""
        with self._table() as table_name:
            self.new_entries(digests).write.insertInto(table_name)

    def resolve(self, digests: DataFrame) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `version` for each row of already added digests.

        `group_size` counts the input rows with that digest. Rows with the same id and text are one
        document, so they share the same `kept` value.
        """
        group_sizes = digests.groupBy("digest").agg(count("*").alias("group_size"))
        groups = storage.checkpoint(self._joined(group_sizes, "inner"))
        return salted_join(digests, groups, "digest", ["doc_id", "version"]).select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("keeper") == document_key()).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "version",
        )


def drop_exact_duplicates(
    docs: DataFrame,
    index: DigestIndex,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a batch to the index and return one row for each canonical document in the batch."""
    digests = compute_text_digests(docs, id_column=id_column, text_column=text_column)
    index.add(digests)
    return semi_join_and_deduplicate(
        docs, index.resolve(digests).filter("kept"), id_column, text_column
    )
