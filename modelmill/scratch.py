"""Temporary tables for a run's intermediate results, stored in the work folder shared by all executors."""

import itertools
import uuid
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from modelmill import storage
from modelmill.session import setting

# Makes Spark delete a query's shuffle files when it finishes instead of waiting for garbage collection.
SHUFFLE_FILE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace:
    """A temporary folder of Parquet tables, deleted when the `with` block exits.

    Storing a table truncates its lineage, and the data survives executor loss. A result needed after
    the block must be written elsewhere first, for example with `storage.checkpoint`.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self._folder = storage.qualify_path(
            spark, storage.new_work_path(spark, purpose)
        )
        self._numbers = itertools.count()
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove(self._folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise `df` as Parquet and return a DataFrame backed by the written files."""
        path, writer = self._writer(df)
        with setting(self.spark, SHUFFLE_FILE_CLEANUP_KEY, "true"):
            writer.save()
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        self._paths[stored_df] = path
        return stored_df

    def store_bucketed(self, df: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Like `store`, but bucket by `key` so later aggregations and joins on it avoid reshuffling this table."""
        num_buckets = min(
            num_buckets,
            int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        path, writer = self._writer(df.repartition(num_buckets, key))
        table_name = f"scratch_{uuid.uuid4().hex}"
        with setting(self.spark, SHUFFLE_FILE_CLEANUP_KEY, "true"):
            writer.bucketBy(num_buckets, key).saveAsTable(table_name)
        stored_df = self.spark.table(table_name)
        # The DataFrame has already resolved the bucket spec. The table is external, so dropping it keeps the files.
        self.spark.sql(f"DROP TABLE {table_name}")
        self._paths[stored_df] = path
        return stored_df

    def discard(self, *tables: DataFrame) -> None:
        """Delete the files of stored tables that will not be read again."""
        for table in tables:
            self._remove(self._paths.pop(table))

    def _writer(self, df: DataFrame) -> tuple[str, DataFrameWriter]:
        path = storage.join(self._folder, next(self._numbers))
        return path, df.write.format("parquet").options(path=path, compression="zstd")

    def _remove(self, scratch_path: str) -> None:
        fs, hadoop_path = storage.resolve(self.spark, scratch_path)
        fs.delete(hadoop_path, True)
