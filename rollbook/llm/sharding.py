"""Sharding with a fixed number of virtual slots.

Each record is hashed to one of thousands of slots, and a small versioned map assigns each slot to a shard. Rebalancing
updates the map, so only records in reassigned slots change shard. All per-record work uses built-in Spark functions.

Records are hashed by text, which co-locates identical texts. A hot slot, one larger than the mean shard size, is
*salted* instead (see ``spread_slots``): its records are rehashed with their id across all slots.

A record's size is the UTF-8 length of its text plus one separator byte. Null text is treated as empty, and null is a
valid id. Every row is assigned a shard; rows with the same id and text are adjacent in the same shard.
"""

import heapq
import json
import re
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.frames import unique_column_name
from rollbook.llm.steps import save_result
from rollbook.sources.files import Location

SLOTS = 4096

# Each shard's positions are computed in this many parallel sub-buckets, so that no task sorts a whole shard.
SUB_BUCKETS = 512


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from slots to shards."""

    version: int
    shards: int
    shard_of_slot: list[int]
    spread_slots: list[int]

    def slot(self, text_hash: Column) -> Column:
        num_slots = len(self.shard_of_slot)
        base_slot = F.pmod(text_hash, num_slots)
        salted_slot = F.pmod(
            F.xxhash64(F.col("doc_id").cast("long"), text_hash), num_slots
        )
        return (
            F.when(base_slot.isin(self.spread_slots), salted_slot)
            .otherwise(base_slot)
            .cast("int")
        )

    def shard(self, slot: Column) -> Column:
        return F.get(
            F.from_json(F.lit(json.dumps(self.shard_of_slot)), "array<int>"), slot
        )


def load_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Load the given version of the slot map. By default, return the latest, or ``None`` if no map exists yet."""
    map_dir = Location(spark, folder)
    if version is None:
        versions = [
            int(match[1])
            for name in map_dir.names()
            if (match := re.fullmatch(r"v([0-9]+)\.json", name))
        ]
        if not versions:
            return None
        version = max(versions)
    return SlotMap(**json.loads((map_dir / f"v{version}.json").read_text()))


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    map_folder: str,
    slots: int = SLOTS,
    tolerance: float = 0.01,
) -> DataFrame:
    """Rebalance the slot map in ``map_folder`` for these documents and return their shard assignments.

    The first call creates a map with ``slots`` slots. Later calls, with different documents or a different shard count,
    move slots until shard sizes differ by at most ``tolerance`` times their mean or no move improves the balance. If
    the map changes, it is saved as the next version.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard``, ``position`` (contiguous from 0 within
    the shard, in a deterministic shuffled order) and ``map_version``.
    """
    spark = docs.sparkSession
    stored_map = load_slot_map(spark, map_folder)
    slot_map = stored_map or SlotMap(0, num_shards, [0] * slots, [])
    if not 1 <= num_shards <= len(slot_map.shard_of_slot):
        raise ValueError(
            f"shards must be from 1 to the number of slots, {len(slot_map.shard_of_slot)}"
        )
    records = save_result(_compute_doc_metadata(docs), "shard-records")

    slot_sizes = _bytes_per_slot(records, slot_map)
    mean_shard_size = sum(slot_sizes) / num_shards
    if new_hot_slots := {
        slot for slot, size in enumerate(slot_sizes) if size > mean_shard_size
    } - set(slot_map.spread_slots):
        slot_map = replace(
            slot_map, spread_slots=sorted(new_hot_slots.union(slot_map.spread_slots))
        )
        slot_sizes = _bytes_per_slot(records, slot_map)
    assignments = stored_map.shard_of_slot if stored_map else [None] * slots
    slot_map = replace(
        slot_map,
        shards=num_shards,
        shard_of_slot=_rebalance_slots(assignments, slot_sizes, num_shards, tolerance),
    )
    if slot_map != stored_map:
        slot_map = replace(slot_map, version=slot_map.version + 1)
        _publish_slot_map(slot_map, Location(spark, map_folder))

    sharded = records.withColumn("virtual_slot", slot_map.slot(F.col("text_hash")))
    sharded = sharded.withColumn("shard", slot_map.shard(F.col("virtual_slot")))
    columns = ["doc_id", "size", "text_crc32", "virtual_slot", "shard", "position"]
    return _with_positions(sharded).select(
        *columns, F.lit(slot_map.version).alias("map_version")
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the rows as Parquet under ``path/shard=<n>``. Any existing ``shard`` column is replaced.

    Reading a shard's files by part number yields its rows in the ``position`` order from ``assign_shards``.
    """
    hash_col = unique_column_name(docs, "text_hash")
    sub_bucket_col = unique_column_name(docs, "lane")
    hashed = docs.withColumn(hash_col, F.xxhash64(_text_or_empty()))
    sharded = hashed.withColumns(
        {
            "shard": slot_map.shard(slot_map.slot(F.col(hash_col))),
            sub_bucket_col: _sub_bucket_id(hash_col),
        }
    )
    sharded.orderBy("shard", sub_bucket_col, hash_col, "doc_id").drop(
        sub_bucket_col, hash_col
    ).write.partitionBy("shard").parquet(path)


def _sub_bucket_id(hash_col: str) -> Column:
    return F.pmod(F.xxhash64(hash_col, "doc_id"), SUB_BUCKETS)


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _compute_doc_metadata(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        (F.octet_length(_text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(_text_or_empty().cast("binary")).alias("text_crc32"),
        F.xxhash64(_text_or_empty()).alias("text_hash"),
    )


def _bytes_per_slot(records: DataFrame, slot_map: SlotMap) -> list[int]:
    totals = dict(
        records.groupBy(slot_map.slot(F.col("text_hash"))).agg(F.sum("size")).collect()
    )
    return [totals.get(slot, 0) for slot in range(len(slot_map.shard_of_slot))]


def _rebalance_slots(
    assignments: list[int | None],
    slot_sizes: list[int],
    num_shards: int,
    tolerance: float,
) -> list[int]:
    """Greedily place unassigned slots, largest first, on the least-loaded shard, then reduce any remaining skew."""
    slots_by_shard: list[set[int]] = [set() for _ in range(num_shards)]
    unassigned = []
    for slot, shard in enumerate(assignments):
        if shard is not None and shard < num_shards:
            slots_by_shard[shard].add(slot)
        elif slot_sizes[slot]:
            unassigned.append(slot)
        else:
            slots_by_shard[slot % num_shards].add(slot)
    loads = [sum(slot_sizes[slot] for slot in slots) for slots in slots_by_shard]
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in sorted(unassigned, key=lambda slot: -slot_sizes[slot]):
        shard = load_heap[0][1]
        slots_by_shard[shard].add(slot)
        loads[shard] += slot_sizes[slot]
        heapq.heapreplace(load_heap, (loads[shard], shard))

    while max(loads) - min(loads) > tolerance * sum(loads) / num_shards and (
        move := _find_best_move(slots_by_shard, loads, slot_sizes)
    ):
        slot, source, target = move
        slots_by_shard[source].remove(slot)
        slots_by_shard[target].add(slot)
        loads[source] -= slot_sizes[slot]
        loads[target] += slot_sizes[slot]
    shard_by_slot = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return [shard_by_slot[slot] for slot in range(len(assignments))]


def _find_best_move(
    slots_by_shard: list[set[int]], loads: list[int], slot_sizes: list[int]
) -> tuple[int, int, int] | None:
    """Pick a slot to move from the largest eligible shard to the smallest, pushing neither far past the mean load."""
    target = loads.index(min(loads))
    mean_load = sum(loads) / len(loads)
    for source in sorted(range(len(loads)), key=lambda shard: -loads[shard]):
        ideal_size = min(loads[source] - mean_load, mean_load - loads[target])
        if candidates := [
            slot
            for slot in slots_by_shard[source]
            if 0 < slot_sizes[slot] < loads[source] - loads[target]
        ]:
            return (
                min(
                    candidates,
                    key=lambda slot: (abs(slot_sizes[slot] - ideal_size), slot),
                ),
                source,
                target,
            )
    return None


def _publish_slot_map(slot_map: SlotMap, map_dir: Location) -> None:
    temp_file = map_dir / f"draft-{uuid4().hex}"
    temp_file.write_text(json.dumps(asdict(slot_map)))
    if not temp_file.rename_to(map_dir / f"v{slot_map.version}.json"):
        temp_file.delete()
        raise FileExistsError(
            f"another job has stored version {slot_map.version} in {map_dir.uri}"
        )


def _with_positions(sharded: DataFrame) -> DataFrame:
    bucketed = sharded.withColumn("lane", _sub_bucket_id("text_hash"))
    cumulative_window = Window.partitionBy("shard").orderBy("lane")
    # Small enough to broadcast: at most SUB_BUCKETS rows per shard, regardless of the record count.
    offsets = bucketed.groupBy("shard", "lane").count()
    offsets = offsets.select(
        "shard",
        "lane",
        (F.sum("count").over(cumulative_window) - F.col("count")).alias("start"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy("text_hash", "doc_id")
    )
    return bucketed.join(F.broadcast(offsets), ["shard", "lane"]).withColumn(
        "position", F.col("start") + row_number - 1
    )
