"""Keyed tables with upsert support, stored as plain Parquet."""

import functools
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from modelmill import storage
from modelmill.session import create_local_df

PART_NAME = re.compile(r"batch-(?P<first>\d+)(?:-(?P<last>\d+))?")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, stored as numbered batches of changed rows.

    An upsert writes only its own rows and is idempotent per batch ID, so replaying a
    micro-batch is safe. Reads return the latest row for each key, ordered by `newest_by`
    with ties broken by write order.

    Every `fold_every` batches are compacted into one part, every `fold_every` such parts into a larger one,
    and so on. Older parts stay untouched meanwhile, so a row is rewritten only a logarithmic number of times.
    Parts written by this instance are deleted one compaction after they are superseded, which gives
    in-flight reads a grace period.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    fold_every: int = 24
    _written: set[str] = field(default_factory=set, init=False, compare=False)

    @property
    def _batches(self) -> storage.VersionedFolder:
        return storage.VersionedFolder(self.spark, self.folder, "batch-")

    def _live_parts(self, min_batch_id: int = 0) -> list[str]:
        """List the paths of parts not superseded by compaction, oldest first, from `min_batch_id` onwards."""
        matches = filter(
            None,
            map(PART_NAME.fullmatch, storage.list_child_names(self.spark, self.folder)),
        )
        batch_ranges = [
            (int(match["first"]), int(match["last"] or match["first"]), match[0])
            for match in matches
        ]
        live_paths, max_covered_id = [], min_batch_id - 1
        for _, last_batch_id, name in sorted(
            batch_ranges, key=lambda batch_range: (batch_range[0], -batch_range[1])
        ):
            if last_batch_id > max_covered_id:
                live_paths.append(storage.join(self.folder, name))
                max_covered_id = last_batch_id
        return live_paths

    def _read_part(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _write_part(self, path: str, df: DataFrame) -> None:
        with storage.publishing(self.spark, path) as staging_path:
            df.write.parquet(staging_path)
        self._written.add(path)

    def _fold(self, last_batch_id: int) -> None:
        for superseded_path in self._written - set(self._live_parts()):
            fs, hadoop_path = storage.resolve(self.spark, superseded_path)
            fs.delete(hadoop_path, True)
            self._written.remove(superseded_path)
        num_batches = self.fold_every
        while (last_batch_id + 1) % (num_batches * self.fold_every) == 0:
            num_batches *= self.fold_every
        first_batch_id = last_batch_id + 1 - num_batches
        # Sort by key so that filters on the first key column can skip most of a large part.
        compacted_df = self._merged(
            self._live_parts(first_batch_id)
        ).sortWithinPartitions(*self.keys)
        self._write_part(
            storage.join(self.folder, f"batch-{first_batch_id}-{last_batch_id}"),
            compacted_df,
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert rows, at most one per key, and return them as stored. Usable as a `foreachBatch` callback."""
        version = self._batches.next_number() if batch_id is None else batch_id
        if storage.exists(self.spark, self._batches.path(version)):
            # Stateful streaming operators commit their state only if the batch is evaluated.
            df.write.save(format="noop", mode="append")
        else:
            self._write_part(self._batches.path(version), df)
            if self.fold_every > 1 and (version + 1) % self.fold_every == 0:
                self._fold(version)
        return self._read_part(self._batches.path(version))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merged(self._live_parts())

    def _merged(self, paths: list[str]) -> DataFrame:
        part_dfs = [self._read_part(path) for path in paths]
        if len(part_dfs) < 2:
            return (
                part_dfs[0]
                if part_dfs
                else create_local_df(self.spark, [], self.schema)
            )
        columns = part_dfs[0].columns
        indexed_dfs = [
            part_df.withColumn("_part", lit(index))
            for index, part_df in enumerate(part_dfs)
        ]
        latest_row = max_by(struct(*columns), struct(*self.newest_by, "_part")).alias(
            "_newest"
        )
        output_cols = [
            name if name in self.keys else col("_newest")[name].alias(name)
            for name in columns
        ]
        return (
            functools.reduce(DataFrame.union, indexed_dfs)
            .groupBy(*self.keys)
            .agg(latest_row)
            .select(*output_cols)
        )
