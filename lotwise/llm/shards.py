"""Pack a corpus into shards by best-fit-decreasing bin packing.

Rows that belong together form a group that no shard boundary may cut.
Groups go largest first into the fullest shard that still has room for them.

Packing is a sequence of choices, so it needs a short list.  Groups above a
small fraction of a shard are packed one by one; there are few of them.  All
others are first thrown by hash into parcels of about that fraction, and the
parcels are packed.  The list then has at most about two entries for each such
fraction of the corpus, however many rows there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.llm.tables import kept, read

#: A parcel's share of a shard: how evenly shards can be filled.
PARCEL = 1 / 400
#: Rows that one task numbers at a time.
NUMBERED_ROWS = 100_000


class FreeSpace:
    """Shards by free space in a balanced search tree (an AA tree).

    Entries are (free, shard) pairs; `take_tightest` finds, removes and
    returns the smallest one with enough room in logarithmic time.
    """

    def __init__(self):
        self.root = None

    def add(self, free: int, shard: int) -> None:
        self.root = self._add(self.root, (free, shard))

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        node, found = self.root, None
        while node:
            if node[1][0] >= size:
                node, found = node[2], node[1]
            else:
                node = node[3]
        if found:
            self.root = self._remove(self.root, found)
        return found

    # A node is [level, entry, left, right].
    @staticmethod
    def _skew(node):
        if node and node[2] and node[2][0] == node[0]:
            left = node[2]
            node[2], left[3] = left[3], node
            return left
        return node

    @staticmethod
    def _split(node):
        if node and node[3] and node[3][3] and node[3][3][0] == node[0]:
            right = node[3]
            node[3], right[2] = right[2], node
            right[0] += 1
            return right
        return node

    def _add(self, node, entry):
        if node is None:
            return [1, entry, None, None]
        side = 2 if entry < node[1] else 3
        node[side] = self._add(node[side], entry)
        return self._split(self._skew(node))

    def _remove(self, node, entry):
        if entry == node[1]:
            if node[2] is None or node[3] is None:
                return node[2] or node[3]
            heir = node[3]
            while heir[2]:
                heir = heir[2]
            node[1] = heir[1]
            node[3] = self._remove(node[3], heir[1])
        else:
            side = 2 if entry < node[1] else 3
            node[side] = self._remove(node[side], entry)
        level = min(node[2][0] if node[2] else 0, node[3][0] if node[3] else 0) + 1
        if level < node[0]:
            node[0] = level
            if node[3] and node[3][0] > level:
                node[3][0] = level
        node = self._skew(node)
        node[3] = self._skew(node[3])
        if node[3]:
            node[3][3] = self._skew(node[3][3])
        node = self._split(node)
        node[3] = self._split(node[3])
        return node


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each item.  An item above `capacity` gets a shard alone."""
    space, shards, place = FreeSpace(), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        free, shard = space.take_tightest(sizes[i]) or (max(capacity, sizes[i]), shards)
        shards = max(shards, shard + 1)
        place[i] = shard
        space.add(free - sizes[i], shard)
    return place


def smallest_capacity(sizes: list[int], shards: int) -> list[int]:
    """Best-fit-decreasing placement into at most `shards` shards, as even as it gets.

    Raises the capacity from the mean until everything fits.
    """
    rest, left = sorted(sizes, reverse=True), shards
    total = sum(sizes)
    while left > 1 and rest and rest[0] * left > total:   # groups that fill a shard alone
        total -= rest.pop(0)
        left -= 1
    capacity = math.ceil(total / max(1, left))
    while max(place := best_fit_decreasing(sizes, capacity), default=0) >= shards:
        capacity += max(1, capacity // 2000)
    return place


def pack(rows: DataFrame, group: str, size: str, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """Add `shard` (int, from 0) to `rows`.

    With `capacity`, uses as few shards of that size as best fit finds; with
    `shards`, fills that many as evenly as whole groups allow.  A group above
    the capacity has a shard of its own.  `group` (text or binary) and `size`
    (long) must not be NULL.  Reads `rows` three times, so pass a stored table.
    """
    columns = [c for c in rows.columns if c != "shard"]
    items = rows.select(F.struct(*columns).alias("row"), F.col(group).alias("group"), F.col(size).cast("long").alias("size"))
    total = items.agg(F.sum("size")).first()[0] or 0
    parcel_size = max(1, int((capacity or total / shards) * PARCEL))
    parcels = max(1, math.ceil(total / parcel_size))
    parcel = F.pmod(F.xxhash64("group"), F.lit(parcels))

    # A group is large if its rows add up to a parcel, so there are at most `parcels` of them.
    groups = items.groupBy("group").agg(F.sum("size").alias("size"))
    large = F.col("size") >= parcel_size
    parts = (
        groups.groupBy(F.when(large, F.col("group")).alias("whole"), F.when(~large, parcel).alias("parcel"))
        .agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "parcel", "whole").collect()
    )
    sizes = [r["size"] for r in parts]
    place = best_fit_decreasing(sizes, capacity) if capacity else smallest_capacity(sizes, shards)
    kind = rows.schema[group].dataType.simpleString()
    placed = rows.sparkSession.createDataFrame(
        [(r["whole"], r["parcel"], shard) for r, shard in zip(parts, place)], f"whole {kind}, parcel long, shard int"
    )
    whole = placed.filter("whole IS NOT NULL").select("whole", F.col("shard").alias("own"))
    mixed = placed.filter("whole IS NULL").select("parcel", F.col("shard").alias("shared"))
    return (
        items.withColumn("parcel", parcel)
        .join(F.broadcast(mixed), "parcel", "left")
        .join(F.broadcast(whole), F.col("group") == F.col("whole"), "left")
        .select("row.*", F.coalesce("own", "shared").alias("shard"))
    )


def numbered_within(rows: DataFrame, part: str, order: list[Column], name: str) -> DataFrame:
    """Add `name`: positions from 0 without gaps inside each `part`.

    Every part is cut by hash into slices of about NUMBERED_ROWS rows, which
    are numbered apart and moved up by the sizes of the slices before them.
    """
    slices = max(1, math.ceil(rows.count() / NUMBERED_ROWS))
    columns = [c for c in rows.columns if c != name]
    cut = rows.select(
        F.struct(*columns).alias("row"), F.col(part).alias("part"), F.struct(*order).alias("order"),
        F.pmod(F.xxhash64(*order), F.lit(slices)).alias("slice"),
    )
    before = Window.partitionBy("part").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy("part", "slice").count().select("part", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("part", "slice").orderBy("order")) - 1
    placed = cut.withColumn("at", within).join(starts, ["part", "slice"])
    return placed.select("row.*", (F.col("start") + F.col("at")).alias(name))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """All documents in shards of nearly equal bytes; identical texts stay together.

    A document counts the UTF-8 bytes of its text (NULL: none) and 16 more.
    Groups of copies larger than a shard's share fill a shard alone.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("text_group"),
    )
    packed = kept(pack(kept(rows, "sizes"), "text_group", "size", shards=shards), "packed")
    placed = numbered_within(packed, "shard", [F.col("doc_id"), F.col("text_group")], "slot")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
