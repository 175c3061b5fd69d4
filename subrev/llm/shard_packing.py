"""Packs indivisible groups of documents into shards by best-fit decreasing.

Groups are taken by falling size, and each enters the shard with the least
remaining capacity that still holds it, found in a balanced search tree.
Documents of a group (here: copies of one text) always share a shard.

Only a bounded number of items is packed on the driver: groups above a fixed
fraction of a shard by themselves, and all smaller groups dealt by hash into
a fixed number of bundles per shard, each of which is one item.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subrev.llm.frames import durable, unused
from subrev.sources.tables import read_table

#: Items per shard: bundles of small groups, and at most as many large groups.
ITEMS_PER_SHARD = 128


class CapacityTree:
    """A treap of (remaining capacity, bin) with a successor search."""

    def __init__(self) -> None:
        self._root: list | None = None  # [key, priority, left, right]
        self._random = random.Random(0)

    def _split(self, node: list | None, key: tuple) -> tuple[list | None, list | None]:
        """The nodes below ``key``, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _join(self, low: list | None, high: list | None) -> list | None:
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._join(low[3], high)
            return low
        high[2] = self._join(low, high[2])
        return high

    def add(self, room: int, bin_id: int) -> None:
        low, high = self._split(self._root, (room, bin_id))
        self._root = self._join(self._join(low, [(room, bin_id), self._random.random(), None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the fullest bin with room for ``size``; None if there is none."""
        low, high = self._split(self._root, (size, -1))
        found = high
        while found is not None and found[2] is not None:
            found = found[2]
        if found is not None:
            _, high = self._split(high, (found[0][0], found[0][1] + 1))
        self._root = self._join(low, high)
        return found[0] if found else None


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """The bin of each item and the number of bins; an item above ``capacity`` has a bin alone."""
    tree, bins, n_bins = CapacityTree(), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, bins[i] = tree.take_tightest(sizes[i]) or (capacity, n_bins)
        n_bins += bins[i] == n_bins
        if room > sizes[i]:
            tree.add(room - sizes[i], bins[i])
    return bins, n_bins


def pack_evenly(sizes: list[int], n_bins: int) -> list[int]:
    """Bins 0 to ``n_bins - 1`` of the items, at the least capacity for which best fit needs no more.

    An item larger than an equal share has a bin alone, and the others share
    the remaining bins.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    total, alone = sum(sizes), 0
    while alone < min(len(order), n_bins - 1) and sizes[order[alone]] * (n_bins - alone) > total:
        total -= sizes[order[alone]]
        alone += 1
    rest = order[alone:]
    left = [sizes[i] for i in rest]
    low = max([-(-total // (n_bins - alone)), *left[:1]])
    high = low + max([0, *left])  # best fit leaves no two bins that fit together, so this is enough
    while high - low > low // 100_000:
        middle = (low + high) // 2
        if best_fit_decreasing(left, middle)[1] <= n_bins - alone:
            high = middle
        else:
            low = middle + 1
    bins = dict(zip(order[:alone], range(alone)))
    bins |= {i: alone + b for i, b in zip(rest, best_fit_decreasing(left, high)[0])}
    return [bins[i] for i in range(len(sizes))]


def pack_groups(rows: DataFrame, group: str, size: str, n_shards: int | None = None,
                capacity: int | None = None) -> DataFrame:
    """``rows`` with the ``shard`` of their group, for a number of shards or for a fixed capacity.

    ``size`` is a non-negative whole number; NULL groups are one group.  With
    ``capacity``, as few shards as best fit needs are opened.  An existing
    column ``shard`` is replaced, and an empty table stays empty.
    """
    rows = rows.drop("shard")
    key = unused(rows, "group_key")
    groups = durable(rows.groupBy(F.col(group).alias(key)).agg(F.sum(size).cast("long").alias("_size")))
    total = groups.agg(F.sum("_size")).first()[0] or 0
    items = ITEMS_PER_SHARD * (n_shards or max(1, -(-total // capacity)))
    item = F.when(F.col("_size") * items > total, F.concat(F.lit("group "), F.coalesce(F.col(key).cast("string"), F.lit(""))))
    item = F.coalesce(item, F.concat(F.lit("bundle "), F.pmod(F.xxhash64(key), F.lit(items)).cast("string")))
    groups = groups.withColumn("_item", item)
    listed = groups.groupBy("_item").agg(F.sum("_size").alias("_size")).orderBy("_item").collect()
    sizes = [r["_size"] for r in listed]
    bins = pack_evenly(sizes, n_shards) if n_shards else best_fit_decreasing(sizes, capacity)[0]
    packed = rows.sparkSession.createDataFrame([(r["_item"], b) for r, b in zip(listed, bins)], "_item string, shard int")
    shards = groups.join(packed, "_item").select(key, "shard")
    return rows.join(shards, F.col(group).eqNullSafe(F.col(key))).drop(key)


def number_slots(rows: DataFrame, shard: str, key: str, rows_per_chunk: int = 100_000) -> DataFrame:
    """``rows`` with a gapless ``slot`` from 0 in each shard.

    Rows are numbered within chunks of a shard, chosen by a hash of ``key``,
    and a chunk starts after the rows of the chunks before it, so no task
    holds a whole shard.
    """
    chunks = max(1, rows.count() // rows_per_chunk)
    rows = rows.drop("slot")
    chunk, at, before = (unused(rows, c) for c in ("chunk", "at", "before"))
    dealt = rows.withColumn(chunk, F.pmod(F.xxhash64(key), F.lit(chunks)))
    sizes = dealt.groupBy(shard, chunk).agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy(shard).orderBy(chunk)) - F.col("n")
    in_chunk = F.row_number().over(Window.partitionBy(shard, chunk).orderBy(key)) - 1
    return (dealt.withColumn(at, in_chunk).join(sizes.select(shard, chunk, earlier.alias(before)), [shard, chunk])
            .withColumn("slot", (F.col(before) + F.col(at)).cast("long")).drop(chunk, at, before))


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """Shard and slot of each document, with copies of a text together and shards near equal in bytes.

    A document weighs the UTF-8 bytes of its text plus 8; a NULL text weighs 8.
    """
    text = F.coalesce("text", F.lit(""))
    rows = durable(docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text).alias("text_key")))
    placed = durable(pack_groups(rows, "text_key", "size", n_shards=n_shards).drop("text_key"))
    return number_slots(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def run_shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal size."""
    return shard_documents(read_table(spark, data_dir, "documents"), 24)
