"""Helpers for starting streaming jobs and reading their output."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from modelmill import storage
from modelmill.sources.registers import UpsertTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and its sink. A job recreated with the same folder resumes from its checkpoint."""

    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    def _start(self, **trigger_options: object) -> StreamingQuery:
        return self.writer.trigger(**trigger_options).start(
            checkpointLocation=storage.join(self.folder, "checkpoint")
        )

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query with `every` as its processing-time trigger interval."""
        return self._start(processingTime=every)

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the current output table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()


def build_upsert_job(updates_df: DataFrame, folder: str, keys: list[str]) -> StreamJob:
    """Build a job that upserts a streaming aggregation's updated rows into a table on each micro-batch."""
    table = UpsertTable(
        updates_df.sparkSession,
        storage.join(folder, "register"),
        updates_df.schema,
        keys,
    )
    return StreamJob(
        updates_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        folder,
        table.read,
    )
