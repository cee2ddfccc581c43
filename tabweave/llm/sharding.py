"""Size-balanced sharding using a fixed number of virtual slots and a versioned slot-to-shard map.

Records are hashed to slots. Spark sums the bytes per slot, and only those few thousand totals are
needed to build the map. Rebalancing or changing the shard count updates only a few map entries, so
most records stay in their current shard. Records are processed entirely with built-in DataFrame
functions.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tabweave.operators.ordering import number_rows
from tabweave.sources import files

_VERSION_FILE = "version-{:06d}.json"


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard assignments, plus the skewed groups of identical texts that are split across slots."""

    version: int
    n_shards: int
    shards: Sequence[int]
    split_groups: Sequence[int]

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save this version alongside earlier ones. Raises ``FileExistsError`` if the version already exists."""
        files.write_json(
            spark, f"{directory}/{_VERSION_FILE.format(self.version)}", asdict(self)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, version: int | None = None
    ) -> SlotMap | None:
        """Load the given version. By default, load the latest, or return ``None`` if there are no versions."""
        names = (
            files.glob_paths(spark, directory, "version-*.json")
            if version is None
            else [_VERSION_FILE.format(version)]
        )
        return (
            cls(**files.read_json(spark, f"{directory}/{names[-1]}")) if names else None
        )


def with_size_and_group(documents: DataFrame) -> DataFrame:
    """Add or replace ``size``, the UTF-8 byte length of ``text`` (0 if null) plus 1, and ``group``, the text hash."""
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + 1
    return documents.withColumns({"size": size, "group": xxhash64("text")})


def plan_shards(
    records: DataFrame,
    n_shards: int,
    previous: SlotMap | None = None,
    n_slots: int = 4096,
) -> SlotMap:
    """Build the next slot map version from the output of :func:`with_size_and_group`.

    The slots of ``previous`` are reused, if given. Identical texts share a slot, unless their group exceeds
    the target shard size, in which case it is distributed by ``doc_id``. There are fewer than ``n_shards``
    such groups. If there are no records, unassigned slots are distributed round-robin.
    """
    n_slots = len(previous.shards) if previous else n_slots
    if not 0 < n_shards <= n_slots:
        raise ValueError(f"the number of shards must be from 1 to {n_slots}")
    total_bytes = records.agg(F.sum("size")).first()[0] or 0
    skewed = (
        records.groupBy("group")
        .agg(F.sum("size").alias("bytes"))
        .filter(col("bytes") > total_bytes / n_shards)
    )
    split_groups = sorted(row.group for row in skewed.collect())
    bytes_by_slot = dict(
        records.groupBy(_slot(n_slots, split_groups)).agg(F.sum("size")).collect()
    )
    slot_sizes = [bytes_by_slot.get(slot, 0) for slot in range(n_slots)]
    shards = _rebalance(
        previous.shards if previous else [n_shards] * n_slots, slot_sizes, n_shards
    )
    return SlotMap(
        previous.version + 1 if previous else 1, n_shards, shards, split_groups
    )


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace ``virtual_slot`` and ``shard`` without a shuffle. Duplicate rows go to the same shard."""
    shards = from_json(lit(json.dumps(list(slot_map.shards))), "array<int>")
    with_slot = records.withColumn(
        "virtual_slot", _slot(len(slot_map.shards), slot_map.split_groups)
    )
    return with_slot.withColumn("shard", shards[col("virtual_slot")])


def number_within_shards(assigned: DataFrame) -> DataFrame:
    """Add or replace ``position``, a consecutive zero-based row number per shard, ordered by slot and ID.

    Large shards are never sorted in a single task.
    """
    numbered = number_rows(
        assigned, ["shard"], ["virtual_slot", "doc_id", "group"], "_position"
    )
    return numbered.withColumn("position", col("_position")).drop(
        "_position", "_position_total"
    )


def write_shards(documents: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the documents to a new Parquet table partitioned by shard. Multiple tasks can write each shard."""
    assigned = assign_shards(with_size_and_group(documents), slot_map).drop(
        "size", "group"
    )
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _slot(n_slots: int, split_groups: Sequence[int]) -> Column:
    key = when(col("group").isin(*split_groups), xxhash64("doc_id")).otherwise(
        col("group")
    )
    return pmod(key if split_groups else col("group"), lit(n_slots)).cast("int")


def _rebalance(
    current_shards: Sequence[int], slot_sizes: Sequence[int], n_shards: int
) -> list[int]:
    """Keep the slots that fit each shard's target size, largest first, and move the rest to the least loaded shard."""
    target_bytes = sum(slot_sizes) / n_shards
    shards = list(current_shards)
    loads = [0] * n_shards
    unassigned = []
    for slot in sorted(range(len(shards)), key=lambda slot: -slot_sizes[slot]):
        current_shard = shards[slot]
        size = slot_sizes[slot]
        if current_shard < n_shards and (
            not size
            or not loads[current_shard]
            or loads[current_shard] + size <= target_bytes
        ):
            loads[current_shard] += size
        elif size:
            unassigned.append(slot)
        else:
            shards[slot] = slot % n_shards
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned:
        load, shards[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_sizes[slot], shards[slot]))
    return shards
