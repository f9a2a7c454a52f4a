"""Sharding by fixed virtual slots.

Every record hashes into one of some thousand slots, for good. The bytes in each
slot are summed, and a small versioned map says which shard each slot belongs to.
Rebalancing edits the map: it moves a few slots from heavy shards to light ones and
stores the outcome as the next version; no record is hashed anew.

Defined results: a null text has no bytes; records that are alike share a slot; an
empty table gives a map whose slots are dealt evenly. The map has one row per slot,
so it may go through the driver and be broadcast whatever the size of the table.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Slots that records hash into. Never changes for a stored table.
SLOTS = 8192

MAP_SCHEMA = "slot int, shard int"

#: Bytes and rows of each slot.
Load = Mapping[int, tuple[int, int]]


def slot_of(*keys: str | Column, slots: int = SLOTS) -> Column:
    """The slot of a record."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_load(records: DataFrame, slot: str = "virtual_slot", size: str = "size") -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot that has any."""
    found = records.groupBy(slot).agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows"))
    return {r[slot]: (r["bytes"] or 0, r["rows"]) for r in found.toLocalIterator()}


def new_map(load: Load, shards: int, slots: int = SLOTS) -> list[int]:
    """Shard of each slot: the heaviest slot first, each to the lightest shard."""
    light = [(0, 0, shard) for shard in range(shards)]
    out = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-load.get(s, (0, 0))[0], s)):
        held, count, shard = light[0]
        out[slot] = shard
        heapq.heapreplace(light, (held + load.get(slot, (0, 0))[0], count + 1, shard))
    return out


def rebalanced(old: Sequence[int], load: Load, shards: int, tolerance: float = 0.01) -> list[int]:
    """The map after moving slots until every shard is within ``tolerance`` of the mean, or
    no move helps. Slots of shards that no longer exist move first."""
    out = list(old)
    size = [load.get(slot, (0, 0))[0] for slot in range(len(out))]
    held = [0] * shards
    own: list[list[int]] = [[] for _ in range(shards)]
    homeless = []
    for slot, shard in enumerate(out):
        if shard < shards:
            held[shard] += size[slot]
            own[shard].append(slot)
        else:
            homeless.append(slot)

    def move(slot: int, to: int) -> None:
        out[slot] = to
        held[to] += size[slot]
        own[to].append(slot)

    for slot in sorted(homeless, key=lambda s: -size[s]):
        move(slot, min(range(shards), key=held.__getitem__))
    mean = sum(held) / shards
    movable = set(range(shards))
    while movable:
        heavy, light = max(movable, key=held.__getitem__), min(range(shards), key=held.__getitem__)
        if held[heavy] <= (1 + tolerance) * mean and held[light] >= (1 - tolerance) * mean:
            break
        gap = held[heavy] - held[light]
        fitting = [slot for slot in own[heavy] if 0 < size[slot] < gap]
        if not fitting:  # such as a single slot above the mean
            movable.remove(heavy)
            continue
        slot = min(fitting, key=lambda s: abs(gap - 2 * size[s]))
        own[heavy].remove(slot)
        held[heavy] -= size[slot]
        move(slot, light)
    return out


def store_map(spark: SparkSession, shards: Sequence[int], folder: str, version: int) -> None:
    """Store the map as one version in ``folder``; a stored version is never overwritten."""
    rows = spark.createDataFrame(list(enumerate(shards)), MAP_SCHEMA)
    rows.coalesce(1).write.parquet(f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A stored version of the map, by default the latest: ``slot, shard``."""
    versions = spark.read.schema(f"{MAP_SCHEMA}, version int").parquet(folder)
    if version is None:
        version = _latest(spark, folder)
    return versions.filter(F.col("version") == version).select("slot", "shard")


def _latest(spark: SparkSession, folder: str) -> int:
    return spark.read.schema(f"{MAP_SCHEMA}, version int").parquet(folder).agg(F.max("version")).first()[0]


def rebalance(spark: SparkSession, folder: str, load: Load, shards: int, tolerance: float = 0.01) -> list[int]:
    """Edit the latest map in ``folder`` for the present load and store it as the next version."""
    version = _latest(spark, folder)
    old = [r["shard"] for r in read_map(spark, folder, version).orderBy("slot").collect()]
    new = rebalanced(old, load, shards, tolerance)
    store_map(spark, new, folder, version + 1)
    return new


def assign(records: DataFrame, slot_map: DataFrame, slot: str = "virtual_slot") -> DataFrame:
    """``records`` with the ``shard`` that the map gives their slot."""
    shard = slot_map.select(F.col("slot").alias("_slot"), "shard")
    return records.drop("shard").join(F.broadcast(shard), F.col(slot) == F.col("_slot"), "left").drop("_slot")


def place_in_shard(
    records: DataFrame,
    load: Load,
    shards: Sequence[int],
    order: Sequence[str],
    slot: str = "virtual_slot",
    output: str = "place",
) -> DataFrame:
    """``records`` with their number within their shard, from 0 without gaps.

    The records of one slot are numbered together and the slots of a shard follow
    each other, so no task handles a whole shard.
    """
    filled: dict[int, int] = {}
    first = []
    for number, shard in enumerate(shards):
        first.append((number, filled.get(shard, 0)))
        filled[shard] = first[-1][1] + load.get(number, (0, 0))[1]
    starts = records.sparkSession.createDataFrame(first, "_slot int, _first long")
    within = F.row_number().over(Window.partitionBy(slot).orderBy(*order))
    return (
        records.withColumn("_within", within - 1)
        .join(F.broadcast(starts), F.col(slot) == F.col("_slot"), "left")
        .withColumn(output, F.col("_first") + F.col("_within"))
        .drop("_slot", "_first", "_within")
    )
