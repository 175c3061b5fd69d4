"""Links documents whose word shingles overlap, by adaptive multi-match prefixes.

Shingles are ordered from rare to frequent by a count sketch of the whole
corpus.  If two sets reach the similarity, the first ``size - ceil(t * size) +
m`` shingles of both share at least ``m`` of them.  Each document picks the
``m`` (its matches) with the least estimated cost: a longer prefix costs more
postings, but more required matches leave fewer candidates.

* Equal sets are joined once, through their document with the smallest id.
* In short posting lists every pair is counted, and pairs that share enough
  shingles are candidates.  Longer lists are first split by the size of the sets,
  since similar sets have similar sizes, which leaves most of them short.
* In lists that stay long, such as those of near copies, two documents are
  linked if parity sketches of their sets do not rule out that they are similar.
  So unrelated documents with a frequent shingle in common do not end up in one group.
  Only the very longest lists link all their documents to the first one without a test.
* Each connected group of candidates is then compared exactly, with every set
  sent once, and only links that connect something new are returned.  A group
  with more shingles than a fixed number is cut into blocks, and pairs of blocks are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subrev.llm.components import connected_components
from subrev.llm.frames import durable, sorted_groups, stored, text_blocks
from subrev.llm.shingles import ShingleHasher, mix
from subrev.sources.tables import read_table

#: Counters of the frequency sketch (log2); 8 MB on the driver and in each task, whatever the corpus.
SKETCH_BITS = 20
#: The fewest and the most matches a document may ask for, if it has as many shingles.
MIN_MATCHES, MAX_MATCHES = 4, 8
#: Posting lists up to this length are joined pair by pair.
SHORT_LIST = 32
#: Posting lists up to this length, of sets of similar size, are compared by sketches in one task.
LONG_LIST = 2048
#: The most bits of a set's parity sketch; up to that, it has as many as the set has shingles.
PARITY_BITS = 1 << 16
#: Shingles of the sets compared in one task, about; larger candidate groups are cut into blocks of half the size.
GROUP_SHINGLES = 4_000_000
#: Bits of the table that tells which documents may be in a candidate group; 1 MB, whatever the corpus.
MEMBER_BITS = 1 << 23


def shingle_counts(docs: DataFrame, k: int) -> np.ndarray:
    """How many documents hold the shingles of each sketch cell (by their top ``SKETCH_BITS`` hash bits)."""
    bits = SKETCH_BITS
    slices = min(64, 1 << bits)
    width = (1 << bits) // slices

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = ShingleHasher(k), np.zeros(1 << bits, np.int64)
        for block in text_blocks(batches):
            sets = [s for s in hasher.sets(block.column("text")) if len(s)]
            if sets:
                cells = (np.concatenate(sets) >> np.uint64(64 - bits)).astype(np.int64)
                counts += np.bincount(cells, minlength=1 << bits)
        yield pa.RecordBatch.from_pydict({
            "slice": pa.array(range(slices), pa.int32()),
            "counts": pa.array([c.astype("<u4").tobytes() for c in counts.reshape(slices, width)], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                total[i] = total.get(i, 0) + np.frombuffer(counts, "<u4").astype(np.int64)
        yield pa.RecordBatch.from_pydict({"slice": pa.array(list(total), pa.int32()),
                                          "counts": pa.array([c.astype("<i8").tobytes() for c in total.values()], pa.binary())})

    schema = "slice int, counts binary"
    merged = docs.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(merge, schema).collect()
    return np.concatenate([np.frombuffer(r["counts"], "<i8") for r in sorted(merged)]) if merged else np.zeros(1 << bits, np.int64)


def least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of this size must share with any set as similar as ``percent``."""
    return -(-size * percent // 100)


def adaptive_prefix(shingles: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The rarest shingles to match on, and how many of them a candidate must share."""
    shift = np.uint64(64 - int(math.log2(len(counts))))
    seen = counts[(shingles >> shift).astype(np.int64)]
    base = len(shingles) - int(least_overlap(len(shingles), percent)) + 1
    order = np.lexsort((shingles, seen))[:base + MAX_MATCHES - 1]
    postings = np.cumsum(seen[order])
    # A prefix of base + m - 1 shingles meets at most postings / m documents m times.
    fewest = min(MIN_MATCHES, int(least_overlap(len(shingles), percent)))
    costs = [postings[n - 1] * 0.1 + n + postings[n - 1] / m for m in range(fewest, MAX_MATCHES + 1)
             if (n := base + m - 1) <= len(order)]
    matches = int(np.argmin(costs)) + fewest
    return shingles[order[:base + matches - 1]], matches


def parity_sketch(shingles: np.ndarray) -> bytes:
    """For each cell of the hash range, if the set has an odd number of shingles there.

    The sketches of two sets differ in no more bits than the sets in shingles.
    """
    bits = min(PARITY_BITS, max(64, 1 << (len(shingles) - 1).bit_length()))
    cells = (shingles & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(cells, minlength=bits) & 1).astype(bool)).tobytes()


def shingle_sets(docs: DataFrame, k: int, percent: int, counts: np.ndarray) -> DataFrame:
    """``doc_id, n_shingles, set_key, matches, prefix, parity`` of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(k)
        for block in text_blocks(batches):
            sizes, keys, matches, prefixes, parities = [], [], [], [], []
            for s in hasher.sets(block.column("text")):
                prefix, m = adaptive_prefix(s, shared.value, percent) if len(s) else (s, 0)
                sizes.append(len(s))
                keys.append(np.array([s.sum(), mix(s).sum()], np.uint64).tobytes())
                matches.append(m)
                prefixes.append(prefix.astype(np.int64))
                parities.append(parity_sketch(s) if len(s) else b"")
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                "set_key": pa.array(keys, pa.binary()), "matches": pa.array(matches, pa.int32()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())), "parity": pa.array(parities, pa.binary())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_key binary, matches int, prefix array<long>, parity binary")


def merge_groups(group: np.ndarray, i: int, near: np.ndarray) -> np.ndarray:
    """Put ``i`` and all groups of ``near`` into one; returns one of ``near`` from each of these groups."""
    _, one = np.unique(group[near], return_index=True)
    group[np.isin(group, group[near])] = group[i]
    return near[one]


def possible_links(ids: np.ndarray, sizes: np.ndarray, parities: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose sizes and parity sketches allow them to be similar."""
    width = min(map(len, parities))
    # Folding a sketch in halves gives the sketch with half as many cells.
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(p, np.uint64).reshape(-1, width // 8), axis=0) for p in parities])
    group, links = np.arange(len(ids)), []
    for i in range(len(ids)):
        other = np.flatnonzero(group != group[i])
        if not len(other):
            break
        differ = np.bitwise_count(bits[other] ^ bits[i]).sum(axis=1, dtype=np.int64)
        near = other[(100 + percent) * differ <= (100 - percent) * (sizes[other] + sizes[i])]
        if len(near):
            links += [(int(ids[i]), int(ids[j])) for j in merge_groups(group, i, near)]
    return links


def candidate_links(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of document ids; sets that are similar enough are connected by them.

    Two similar documents share as many prefix shingles as the one with fewer
    ``matches`` asks for.  Either they meet in short lists for all of these, or
    in a long list for at least one.
    """
    postings = sets.select(F.explode("prefix").alias("shingle"), "doc_id", "n_shingles", "matches")
    lists = postings.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    listed = durable(postings.join(lists, "shingle"))
    # Similar sets are in the same band of sizes or in neighbouring ones; a little more than the ratio makes up for rounding.
    own = F.floor(F.log("n_shingles") / math.log(100 / percent + 0.001)).cast("int")
    banded = (listed.where(F.col("n") > SHORT_LIST).withColumn("own", own)
              .withColumn("band", F.explode(F.array("own", F.col("own") + 1))).drop("n"))
    crowded = durable(banded.groupBy("shingle", "band").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
                      .where(F.col("n") > SHORT_LIST))
    short = (listed.where(F.col("n") <= SHORT_LIST).drop("n").withColumns({"own": F.lit(0), "band": F.lit(0)})
             .unionByName(banded.join(crowded, ["shingle", "band"], "left_anti")))
    left, right = short.alias("l"), short.alias("r")
    met = (left.join(right, (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.band") == F.col("r.band"))
                     & (F.greatest("l.own", "r.own") == F.col("l.band")) & (F.col("l.doc_id") < F.col("r.doc_id"))
                     & (F.col("l.n_shingles") * 100 >= F.col("r.n_shingles") * percent)
                     & (F.col("r.n_shingles") * 100 >= F.col("l.n_shingles") * percent))
           .groupBy(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b"))
           .agg(F.count("*").alias("shared"), F.min(F.least("l.matches", "r.matches")).alias("needed"))
           .where("shared >= needed").select("a", "b"))
    long = banded.select("shingle", "band", "doc_id").join(crowded, ["shingle", "band"])
    longest = long.where((F.col("n") > LONG_LIST) & (F.col("doc_id") > F.col("first")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["shingle", "band"]):
            links = possible_links(group["doc_id"].to_numpy(), group["n_shingles"].to_numpy(), group["parity"].to_pylist(), percent)
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    keys = ["shingle", "band"]
    tested = (long.where(F.col("n") <= LONG_LIST).select(*keys, "doc_id").join(sets.select("doc_id", "n_shingles", "parity"), "doc_id")
              .select(*keys, "doc_id", "n_shingles", "parity").repartition(*keys).sortWithinPartitions(*keys)
              .mapInArrow(compare, "a long, b long"))
    return met.union(tested).union(longest.select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct())


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that connect all of them; with both values in ``side``, only across it."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, code = np.unique(flat, return_inverse=True)
    order = np.argsort(code, kind="stable")
    holders, begins = owner[order], np.searchsorted(code[order], np.arange(code.max() + 2))
    starts = np.cumsum(sizes) - sizes
    group, links, two_sided = np.arange(len(sets)), [], side.any() and not side.all()
    for i in range(len(sets)):
        if two_sided and side[i]:
            continue
        own = code[starts[i]:starts[i] + sizes[i]]
        a, n = begins[own], begins[own + 1] - begins[own]
        at = np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(holders[at], minlength=len(sets))
        similar = (100 + percent) * shared >= percent * (sizes[i] + sizes)
        similar &= group != group[i]
        if two_sided:
            similar &= side
        near = np.flatnonzero(similar)
        if len(near):
            links += [(int(ids[i]), int(ids[j])) for j in merge_groups(group, i, near)]
    return links


def possible_members(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` without most of those that are no ``node`` of ``groups``, found without a shuffle of the texts."""
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(MEMBER_BITS))
    marks = (groups.select(place("node").alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, CAST(place % 64 AS INT)))").alias("marks")))
    return (docs.withColumn("place", place("doc_id")).join(F.broadcast(marks), F.shiftright("place", 6) == F.col("word"))
            .where(F.getbit("marks", (F.col("place") % 64).cast("int")) == 1).select(docs.columns))


def similar_links(docs: DataFrame, sets: DataFrame, groups: DataFrame, k: int, percent: int) -> DataFrame:
    """Exact links ``a, b`` within candidate ``groups`` (``node, component``) that connect all similar ``sets``."""
    sizes = (groups.join(sets.select(F.col("doc_id").alias("node"), "n_shingles"), "node").groupBy("component")
             .agg(F.ceil(F.sum("n_shingles") / (GROUP_SHINGLES // 2)).cast("int").alias("blocks")))
    own = F.when(F.col("blocks") > 2, F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).otherwise(0)
    members = groups.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", "blocks", own.alias("own"))
    chosen = possible_members(docs, groups).join(members, "doc_id")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(k)
        for block in text_blocks(batches):
            sets = pa.array([s.tobytes() for s in hasher.sets(block.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in ("doc_id", "component", "blocks", "own")), sets],
                                             ["doc_id", "component", "blocks", "own", "shingles"])

    sets = chosen.select("doc_id", "text", "component", "blocks", "own").mapInArrow(
        hashed, "doc_id long, component long, blocks int, own int, shingles binary")
    dealt = sets.withColumn("other", F.explode(F.when(F.col("blocks") > 2, F.sequence(F.lit(0), F.col("blocks") - 1))
                                               .otherwise(F.array(F.lit(0))))).select(
        "doc_id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["component", "low", "high"]):
            side = (group["own"].to_numpy() == group["high"][0].as_py()) & (group["low"][0].as_py() != group["high"][0].as_py())
            links = spanning_links(group["doc_id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()],
                                   side, percent)
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    keys = ["component", "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each row of ``docs`` (``doc_id, text``).

    Two documents link when the Jaccard similarity of their sets of ``k``-word
    shingles is at least ``percent`` hundredths; ``component_id`` is the
    smallest id reachable by links.  A text shorter than ``k`` words is one
    shingle.  A NULL text or one without words has none and links with
    nothing.  Rows that share an id count as one document.  A row without an
    id has no component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = stored(shingle_sets(docs, k, percent, shingle_counts(docs, k)), "shingle-sets")
    usable = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = usable.groupBy("set_key").agg(F.min("doc_id").alias("first"))
    copies = usable.select("doc_id", "set_key").join(first, "set_key").where("doc_id > first").select("first", "doc_id")
    distinct_sets = usable.join(first, "set_key").where("doc_id = first").dropDuplicates(["doc_id", "set_key"])
    groups = connected_components(candidate_links(distinct_sets, percent))
    links = similar_links(docs, distinct_sets, groups, k, percent)
    found = connected_components(links.union(copies))
    return (sets.select("doc_id", "n_shingles").join(found, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Documents without words, and rows without an id, all stay.  Of rows that
    share the id that stays, one is kept.
    """
    leaders = similar_documents(docs, k, percent).where("n_shingles > 0 AND component_id = doc_id").select("doc_id").distinct()
    words = F.coalesce(F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(False)) & F.col("doc_id").isNotNull()
    kept = docs.where(words).join(leaders, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(docs.columns).union(docs.where(~words))


def run_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 90 % or more."""
    return similar_documents(read_table(spark, data_dir, "documents"), k=3, percent=90)
