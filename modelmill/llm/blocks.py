"""Corpus-wide aggregation for high-cardinality keys (about one per word), such as windows and n-grams.

Emitting a row per occurrence would shuffle many times the corpus size. Instead, documents are partitioned
into blocks of a few megabytes, and each block pre-aggregates its own occurrences. It then sends its distinct
keys, packed by key range, for global aggregation. Totals are returned in the order the keys were
sent, so neither positions nor keys are shuffled twice. A hot key, even one in a third of all documents,
costs one entry per block like any other key.

In a large corpus, one row per (block, key range) pair would be almost empty. In that case keys are
routed through relays, each of which merges one wide key range for a subset of blocks and forwards the result
as if it were a block. This keeps the row count linear in the corpus size, at the cost of an extra shuffle.
"""

import itertools
import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from modelmill.llm import ragged
from modelmill.session import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 16
# Maximum number of rows emitted by one block or relay.
MAX_FAN_OUT = 8192
# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
ROW_BYTES = 32
# A key range holds one entry per this many block bytes, so key ranges and blocks use similar memory.
BYTES_PER_ENTRY = 4
# Estimate for typical text. The worst case is one word per two bytes, which triples the size of a key range.
BYTES_PER_WORD = 6
# Number of copies of a duplicate row that a task generates per batch.
COPIES_AT_ONCE = 4096

Totals = dict[str, np.ndarray]


class BlockLayout:
    """The partitioning of a corpus into blocks, tasks and key ranges. It does not affect results."""

    def __init__(self, texts: DataFrame, block_bytes: int):
        spark = texts.sparkSession
        row_bytes = octet_length("text").cast("bigint") + ROW_BYTES
        group_sizes_df = texts.groupBy(xxhash64("doc_id", "text")).agg(
            F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
        )
        agg_exprs = F.sum("all"), F.max(col("all") - col("one"))
        total_bytes, max_duplicate_bytes = group_sizes_df.agg(
            *map(zeroifnull, agg_exprs)
        ).first()
        self._has_crowd = max_duplicate_bytes > block_bytes
        self.expected_words = total_bytes // BYTES_PER_WORD
        self._cores = spark.sparkContext.defaultParallelism
        self._range_entries = max(1, block_bytes // BYTES_PER_ENTRY)
        self.blocks = max(self._cores, math.ceil(total_bytes / block_bytes))
        self.tasks = max(get_shuffle_partitions(spark), self.blocks // BLOCKS_PER_TASK)

    def with_block(self, texts: DataFrame) -> DataFrame:
        """Add a `block` ID column. Duplicate rows are salted across blocks if they would overflow a single one."""
        df, salt_cols = (
            (self._numbered_copies(texts), ["copy"]) if self._has_crowd else (texts, [])
        )
        block = pmod(xxhash64("doc_id", "text", *salt_cols), lit(self.blocks))
        return df.select(*texts.columns, block.alias("block"))

    def _numbered_copies(self, texts: DataFrame) -> DataFrame:
        """Number duplicate rows in a `copy` column. Rows are counted and regenerated so retries are deterministic."""
        last_index = col("copies") - 1
        counts_df = texts.groupBy(*texts.columns).agg(count("*").alias("copies"))
        batches_df = counts_df.withColumn(
            "first", explode(sequence(lit(0), last_index, lit(COPIES_AT_ONCE)))
        )
        copy_indices = sequence(
            "first", least(col("first") + COPIES_AT_ONCE - 1, last_index)
        )
        return batches_df.repartition(self.tasks, "doc_id", "text", "first").withColumn(
            "copy", explode(copy_indices)
        )

    def key_ranges(self, entries: int) -> int:
        """Return the number of key ranges needed for an estimated entry count."""
        return max(self._cores, math.ceil(entries / self._range_entries))


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast integers to the smallest signed type that fits them."""
    signed_bound = min(int(values.min(initial=0)), -int(values.max(initial=0)) - 1)
    return values.astype(np.min_scalar_type(signed_bound))


def _compress_values(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice as its item size plus zstd data, as the shuffle codec compresses small integers poorly."""
    codec = pa.Codec("zstd")
    header = bytes([values.itemsize])
    chunks = (values[start:end] for start, end in itertools.pairwise(offsets.tolist()))
    return pa.array(
        [header + codec.compress(chunk, asbytes=True) for chunk in chunks], pa.binary()
    )


def _decompress_values(rows: pa.Table, name: str) -> np.ndarray:
    codec = pa.Codec("zstd")
    chunks = zip(rows[name].to_pylist(), rows["entries"].to_pylist())
    arrays = [
        np.frombuffer(codec.decompress(chunk[1:], chunk[0] * entries), f"<i{chunk[0]}")
        for chunk, entries in chunks
    ]
    return np.concatenate([np.empty(0, np.int8), *arrays])


def unpack_totals(responses: pa.Table, *names: str) -> Totals:
    """Unpack the named totals from one block's responses, in the order of its keys."""
    sorted_responses = responses.select(["key_range", "entries", *names]).sort_by(
        "key_range"
    )
    return {name: _decompress_values(sorted_responses, name) for name in names}


def _group_request_keys(requests: pa.Table) -> ragged.Groups:
    key_bytes, _ = ragged.from_bytes(requests["keys"])
    return ragged.group_by_value(
        key_bytes.view(f"<u{len(key_bytes) // requests['entries'].to_numpy().sum()}")
    )


def _build_responses(
    requests: pa.Table,
    key_groups: ragged.Groups,
    totals: Totals,
    summary: list[int] | None,
) -> pa.Table:
    """Map per-key totals back to the request rows. At most one request per key is marked `elected`."""
    group_ids = key_groups.numbers()
    offsets = ragged.lengths_to_bounds(requests["entries"].to_numpy())
    responses = {
        name: _downcast_integers(total)[group_ids] for name, total in totals.items()
    }
    responses["elected"] = np.zeros(len(group_ids), np.int8)
    responses["elected"][key_groups.examples] = totals.get("elected", 1)
    columns = {name: requests[name] for name in ("block", "key_range", "entries")}
    columns["summary"] = pa.array(
        [summary] + [None] * (len(requests) - 1), pa.list_(pa.int64())
    )
    return pa.table(
        columns
        | {
            name: _compress_values(column, offsets)
            for name, column in responses.items()
        }
    )


class BlockAggregator:
    """Aggregate by key across blocks: each block emits its `partials` and reads the `answers` with `unpack_totals`.

    `operations` maps each value name to its reduce function. With `coarse`, keys are truncated to 32 bits, so a
    few keys in ten thousand collide and share totals. `summarise` computes statistics from the totals of a
    subset of distinct keys; summing the responses' `summary` column gives the statistics for all keys.
    """

    def __init__(
        self,
        operations: Mapping[str, np.ufunc],
        num_key_ranges: int,
        coarse: bool = False,
        summarise: Callable[[Totals], list[int]] = lambda _: [],
    ):
        self.operations = operations
        self._coarse = coarse
        self._summarise = summarise
        self._hops = max(1, math.ceil(math.log(num_key_ranges, MAX_FAN_OUT)))
        self._fan_out = math.ceil(num_key_ranges ** (1 / self._hops))
        common_fields = "block long, key_range long, entries long"
        value_fields = ", ".join(f"{name} binary" for name in operations)
        self.partials_schema = f"{common_fields}, keys binary, {value_fields}"
        self._answers_schema = (
            f"{common_fields}, summary array<long>, {value_fields}, elected binary"
        )

    def partials(
        self, block: pa.Scalar, keys: np.ndarray, values: Totals, hop: int = 1
    ) -> pa.Table:
        """Pack a block's partial aggregates into one row per key range. `keys` must be distinct and ascending."""
        key_range = (((keys >> 32) * np.uint64(self._fan_out**hop)) >> 32).view(
            np.int64
        )
        range_starts = np.flatnonzero(ragged.mark_run_starts(key_range))
        offsets = np.append(range_starts, len(keys))
        columns = {
            "block": pa.repeat(block, len(range_starts)),
            "key_range": key_range[range_starts],
            "entries": np.diff(offsets),
        }
        output_keys = (
            keys.astype(np.uint32) if self._coarse and hop == self._hops else keys
        )
        columns["keys"] = ragged.to_binary_array(output_keys, offsets)
        return pa.table(
            columns
            | {
                name: _compress_values(_downcast_integers(values[name]), offsets)
                for name in self.operations
            }
        )

    def answers(self, partials_df: DataFrame, hop: int = 1) -> DataFrame:
        """Return the global totals for each row's keys, plus `elected`, which is 1 in exactly one block per key."""

        def aggregate_key_range(requests: pa.Table) -> pa.Table:
            key_groups, totals = self._merged(requests)
            return _build_responses(
                requests, key_groups, totals, self._summarise(totals)
            )

        def forward_requests(relay_key: tuple, requests: pa.Table) -> pa.Table:
            key_groups, totals = self._merged(requests)
            return self.partials(relay_key[0], key_groups.keys, totals, hop + 1)

        def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            summary = (
                list(map(sum, zip(*responses["summary"].drop_null().to_pylist())))
                or None
            )
            return _build_responses(
                requests,
                _group_request_keys(requests),
                unpack_totals(responses, *self.operations, "elected"),
                summary,
            )

        if hop == self._hops:
            return partials_df.groupBy("key_range").applyInArrow(
                aggregate_key_range, self._answers_schema
            )
        relays_per_range = self._fan_out ** (self._hops - hop)
        relay_id = col("key_range") * relays_per_range + pmod(
            xxhash64("block"), lit(relays_per_range)
        )
        relay_groups = (
            partials_df.withColumn("relay", relay_id)
            .repartition("relay")
            .groupBy("relay")
        )
        responses_df = self.answers(
            relay_groups.applyInArrow(forward_requests, self.partials_schema), hop + 1
        )
        return relay_groups.cogroup(responses_df.groupBy("block")).applyInArrow(
            route_responses, self._answers_schema
        )

    def _merged(self, requests: pa.Table) -> tuple[ragged.Groups, Totals]:
        key_groups = _group_request_keys(requests)
        return key_groups, {
            name: key_groups.reduce(ufunc, _decompress_values(requests, name))
            for name, ufunc in self.operations.items()
        }
