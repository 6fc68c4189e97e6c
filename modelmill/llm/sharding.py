"""Balance shards by size in bytes, using a fixed number of virtual slots.

Each record is hashed to a slot that never changes. A small, versioned map assigns slots to shards.
Rebalancing or changing the shard count updates only a few map entries. Records are partitioned by
slot in storage, so none are rewritten.
"""

import heapq
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, when, xxhash64

from modelmill import storage
from modelmill.errors import SettingsError, require_positive
from modelmill.functions.arrays import constant_array
from modelmill.llm.documents import text_or_empty

DEFAULT_NUM_SLOTS = 4096
# Rebalancing stops once the largest and smallest shards differ by at most this fraction of the mean size.
BALANCE_TOLERANCE = 0.005
UNASSIGNED = -1


@dataclass(frozen=True)
class RecordSpec:
    """Column expressions for a record's id, its size in bytes, and the group key used to co-locate records."""

    id: Column
    size: Column
    group: Column

    @classmethod
    def of_documents(cls, id_column: str = "doc_id", text_column: str = "text") -> Self:
        """Size documents by UTF-8 bytes plus a separator, and group identical texts. Null text is treated as empty."""
        text = text_or_empty(text_column)
        return cls(
            col(id_column).cast("bigint"),
            octet_length(text).cast("bigint") + 1,
            xxhash64(text),
        )


@dataclass(frozen=True)
class SlotMap:
    """Each slot's assigned shard and last measured size in bytes.

    `scattered` holds the hashes of groups that are larger than a whole shard. Their records are
    distributed across all slots by id instead of by group key.
    """

    shards: int
    shard_of: list[int]
    slot_bytes: list[int]
    scattered: list[int]

    def slot(self, spec: RecordSpec) -> Column:
        """Return an expression for a record's virtual slot."""
        group_hash = xxhash64(spec.group)
        slot_hash = when(group_hash.isin(self.scattered), xxhash64(spec.id)).otherwise(
            group_hash
        )
        return pmod(slot_hash, lit(len(self.shard_of))).cast("int")

    def assign(self, df: DataFrame, spec: RecordSpec) -> DataFrame:
        """Add or replace the `virtual_slot` and `shard` columns, without a shuffle."""
        shard = constant_array(self.shard_of, "int")[col("virtual_slot")]
        return df.withColumn("virtual_slot", self.slot(spec)).withColumn("shard", shard)

    def measured(self, df: DataFrame, spec: RecordSpec) -> Self:
        """Return a copy of the map with `slot_bytes` computed from `df`."""
        bytes_by_slot = dict(
            df.groupBy(self.slot(spec)).agg(F.sum(spec.size)).collect()
        )
        return replace(
            self,
            slot_bytes=[
                bytes_by_slot.get(slot) or 0 for slot in range(len(self.shard_of))
            ],
        )

    def shard_bytes(self) -> list[int]:
        """Return the size of each shard in bytes."""
        return (
            np.bincount(self.shard_of, self.slot_bytes, self.shards)
            .astype(np.int64)
            .tolist()
        )

    def rebalanced(
        self, shards: int | None = None, tolerance: float = BALANCE_TOLERANCE
    ) -> Self:
        """Return a map balanced for the given shard count. A slot moves only if its shard is removed or overloaded."""
        shards = self.shards if shards is None else shards
        if not 0 < shards <= len(self.shard_of):
            raise SettingsError(
                f"shards must be from 1 to the number of slots, {len(self.shard_of)}"
            )
        # Give empty slots a small weight so that they, and their future records, are also distributed evenly.
        weights = np.maximum(self.slot_bytes, 1 / len(self.shard_of))
        assignments = np.where(
            np.array(self.shard_of) < shards, self.shard_of, UNASSIGNED
        )
        _assign_remaining_slots(assignments, weights, shards)
        _rebalance_slots(assignments, weights, shards, tolerance)
        return replace(self, shards=shards, shard_of=assignments.tolist())

    def moves_from(self, previous: Self) -> dict[int, tuple[int, int]]:
        """Return the old and new shard of each slot reassigned since `previous`."""
        pairs = enumerate(zip(previous.shard_of, self.shard_of, strict=True))
        return {slot: (old, new) for slot, (old, new) in pairs if old != new}


def _assign_remaining_slots(
    assignments: np.ndarray, weights: np.ndarray, shards: int
) -> None:
    """Greedily assign each unassigned slot to the least loaded shard, largest slots first."""
    is_unassigned = assignments == UNASSIGNED
    load_heap = sorted(
        zip(
            np.bincount(
                assignments[~is_unassigned], weights[~is_unassigned], shards
            ).tolist(),
            range(shards),
        )
    )
    for slot in sorted(
        np.flatnonzero(is_unassigned), key=lambda index: -weights[index]
    ):
        load, shard = load_heap[0]
        assignments[slot] = shard
        heapq.heapreplace(load_heap, (load + weights[slot], shard))


def _rebalance_slots(
    assignments: np.ndarray, weights: np.ndarray, shards: int, tolerance: float
) -> None:
    """Move slots from the most to the least loaded shard until the gap is within tolerance or cannot be reduced."""
    loads = np.bincount(assignments, weights, shards)
    is_eligible_source = np.ones(shards, bool)
    while True:
        source = np.where(is_eligible_source, loads, -1).argmax()
        target = loads.argmin()
        gap = loads[source] - loads[target]
        if gap <= tolerance * loads.mean():
            return
        movable_slots = np.flatnonzero(
            (assignments == source) & (weights < gap) & ~np.isclose(weights, gap)
        )
        if not len(movable_slots):
            is_eligible_source[source] = False
            continue
        ideal_weight = min(
            gap / 2, loads.mean() - loads[target], abs(loads[source] - loads.mean())
        )
        slot = movable_slots[np.abs(weights[movable_slots] - ideal_weight).argmin()]
        assignments[slot] = target
        loads[[source, target]] += -weights[slot], weights[slot]


def plan_shards(
    df: DataFrame, spec: RecordSpec, shards: int, slots: int = DEFAULT_NUM_SLOTS
) -> SlotMap:
    """Build the initial slot map for `df`, collecting one total per slot regardless of data size.

    A group stays in one shard unless it is larger than a shard. Null ids and group keys are treated as
    ordinary values, and a null size counts as zero. Duplicate rows are all counted and go to the same
    shard. For empty input, the slots are distributed evenly.
    """
    require_positive(shards=shards, slots=slots)
    plan = SlotMap(shards, [UNASSIGNED] * slots, [], []).measured(df, spec)
    target_shard_bytes = sum(plan.slot_bytes) / shards
    if oversized_slots := [
        slot for slot, size in enumerate(plan.slot_bytes) if size > target_shard_bytes
    ]:
        groups = df.filter(plan.slot(spec).isin(oversized_slots)).groupBy(
            xxhash64(spec.group)
        )
        oversized_groups = (
            groups.agg(F.sum(spec.size).alias("bytes"))
            .filter(col("bytes") > target_shard_bytes)
            .collect()
        )
        plan = replace(
            plan, scattered=sorted(group_hash for group_hash, _ in oversized_groups)
        ).measured(df, spec)
    return plan.rebalanced()


class ShardedStore:
    """A folder of records partitioned by virtual slot, with the version history of their slot map."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.files = storage.join(folder, "records")
        self.versions = storage.VersionedFolder(spark, storage.join(folder, "maps"))

    def publish(self, slot_map: SlotMap) -> int:
        """Publish a slot map as the latest version and return its number. Readers of earlier versions are unaffected."""
        version = self.versions.next_number()
        storage.write_json(self.spark, self.versions.path(version), asdict(slot_map))
        return version

    def slot_map(self, version: int | None = None) -> SlotMap:
        """Load the given version of the slot map, defaulting to the latest."""
        resolved_version = (
            self.versions.next_number() - 1 if version is None else version
        )
        return SlotMap(
            **storage.read_json(self.spark, self.versions.path(resolved_version))
        )

    def append(self, df: DataFrame, spec: RecordSpec) -> None:
        """Append rows to the store. Spark splits the write of a large slot across several tasks."""
        slotted_df = df.withColumn("virtual_slot", self.slot_map().slot(spec))
        slotted_df.hint("rebalance", "virtual_slot").write.parquet(
            self.files, "append", "virtual_slot"
        )

    def rebalance(self, spec: RecordSpec, shards: int | None = None) -> int:
        """Recompute slot sizes from the stored rows and publish a map balanced for the given shard count."""
        return self.publish(
            self.slot_map()
            .measured(self.spark.read.parquet(self.files), spec)
            .rebalanced(shards)
        )

    def read_shard(self, shard: int, version: int | None = None) -> DataFrame:
        """Read the rows of one shard. Partition pruning limits the scan to its slots."""
        slots = [
            slot
            for slot, assigned_shard in enumerate(self.slot_map(version).shard_of)
            if assigned_shard == shard
        ]
        return self.spark.read.parquet(self.files).filter(
            col("virtual_slot").isin(slots)
        )
