"""Near-duplicate vectors through an inverted multi-index.

The halves of the vectors have a codebook each, and the product of the two is
a grid of cells that holds every vector.  A vector visits the cells nearest to
it, in the order of the summed distances to their two centroids, and is
compared exactly with the vectors there.  How many cells it visits is the
least number that reaches the target recall on known links, and the grid is made
coarser until a fixed number of visits is enough for that.

The codebooks come from a bounded sample.  The known links come from comparing
part of that sample with all vectors, so that small groups in a large table
show up too; where there are few, made-up links at the threshold, the hardest
to find, join them.  All vectors are indexed and searched.  A cell above a fixed size is cut into blocks, so a hot cell is
many tasks.  Equal vectors are compared once and counted by their weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subrev.llm.components import connected_components
from subrev.llm.frames import durable, sorted_groups
from subrev.sources.tables import read_table

#: The fewest vectors the codebooks are fitted on, chosen by a hash of the vector, and how many for each centroid.
SAMPLE, SAMPLE_PER_CENTROID = 10_000, 16
#: The mean number of vectors in a cell, and the most centroids of a codebook; they keep it up to 268 million vectors.
CELL_SIZE, MOST_CENTROIDS = 64, 2048
#: Vectors of the sample that are compared with all vectors to learn how far apart links lie.
QUERIES = 4096
#: The most links, and the fewest, that the number of visits is fitted on.
MOST_LINKS, FEWEST_LINKS = 10_000, 1000
#: Vectors of one cell in a task.
BLOCK = 4096
#: The most cells a vector may visit; a grid that needs more is too fine.
MAX_VISITS = 64


def _centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids, started from points far apart in the sample's order."""
    found = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)]
    for _ in range(rounds):
        own = np.concatenate([_distances(points[i:i + 4096], found).argmin(axis=1) for i in range(0, len(points), 4096)])
        sums = np.zeros_like(found)
        np.add.at(sums, own, points)
        counts = np.bincount(own, minlength=len(found))[:, None]
        found = np.where(counts > 0, sums / np.maximum(counts, 1), found)
    return found


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids ** 2).sum(1)


class MultiIndex:
    """Two codebooks and the traversal of their grid, for vectors of length 1."""

    def __init__(self, sample: np.ndarray, k: int, links: tuple[np.ndarray, np.ndarray], recall: float):
        self.half = sample.shape[1] // 2
        self.visits = MAX_VISITS + 1
        while self.visits > MAX_VISITS:  # ends, since a grid of at most MAX_VISITS cells is visited whole
            self.books = _centroids(sample[:, :self.half], k), _centroids(sample[:, self.half:], k)
            self.k = len(self.books[1])
            self.visits = int(np.quantile(self.ranks(*links), recall, method="higher"))
            k = k * 3 // 4

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The visit at which either end of each link meets the other; above ``MAX_VISITS`` if none does."""
        near_a, near_b = self.cells(a, MAX_VISITS), self.cells(b, MAX_VISITS)
        hit = (near_a == near_b[:, :1]) | (near_b == near_a[:, :1])
        return np.where(hit.any(axis=1), hit.argmax(axis=1) + 1, MAX_VISITS + 1)

    def cells(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest cells of each vector, nearest first.

        The cell of the i-th and j-th nearest centroids has (i + 1) * (j + 1)
        cells that are no farther, itself included, which bounds the search.
        """
        near, far = [], []
        for part, book in zip((vectors[:, :self.half], vectors[:, self.half:]), self.books):
            distances = _distances(part, book)
            some = np.argpartition(distances, n - 1, axis=1)[:, :n] if n < len(book) else np.arange(len(book))[None].repeat(len(part), 0)
            nearest = np.take_along_axis(distances, some, axis=1)
            order = np.argsort(nearest, axis=1, kind="stable")
            near.append(np.take_along_axis(some, order, axis=1))
            far.append(np.take_along_axis(nearest, order, axis=1))
        i, j = np.array([(i, j) for i in range(near[0].shape[1]) for j in range(min(near[1].shape[1], n // (i + 1)))]).T
        order = np.argsort(far[0][:, i] + far[1][:, j], axis=1, kind="stable")[:, :n]
        return np.take_along_axis(near[0][:, i] * self.k + near[1][:, j], order, axis=1)


def made_up_links(vectors: np.ndarray, threshold: float, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``n`` of the vectors, and for each one a vector at a cosine of ``threshold`` in a random direction."""
    rng = np.random.default_rng(0)
    a = vectors[rng.integers(len(vectors), size=n)]
    side = rng.normal(size=a.shape)
    side -= (side * a).sum(axis=1, keepdims=True) * a
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    return a, threshold * a + max(0.0, 1 - threshold ** 2) ** 0.5 * side


def known_links(distinct: DataFrame, queries: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Both ends of an even sample of the links between ``queries`` and all vectors ``v``.

    Vectors of one direction always share a cell, so their links tell nothing
    and are left out.
    """
    dimension = queries.shape[1]
    shared = distinct.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        order, query, found = np.zeros(0), np.zeros(0, np.int64), np.zeros((0, dimension))
        for batch in batches:
            vectors = batch.column("v").flatten().to_numpy().reshape(-1, dimension)
            for first in range(0, len(vectors), 1024):
                part = vectors[first:first + 1024]
                part = part / np.linalg.norm(part, axis=1, keepdims=True)
                cosine = part @ shared.value.T
                row, q = np.nonzero((cosine >= threshold) & (cosine < 1 - 1e-9))
                drawn = rng.random(len(row))
                both = np.concatenate((order, drawn))
                limit = np.partition(both, MOST_LINKS)[MOST_LINKS] if len(both) > MOST_LINKS else 1
                old, new = order < limit, drawn < limit
                order, query = np.concatenate((order[old], drawn[new])), np.concatenate((query[old], q[new]))
                found = np.concatenate((found[old], part[row[new]]))
        yield pa.RecordBatch.from_pydict({
            "draw": pa.array(order), "query": pa.array(query), "vector": pa.array([v.astype("<f8").tobytes() for v in found], pa.binary())})

    links = (distinct.select("v").mapInArrow(search, "draw double, query long, vector binary")
             .orderBy("draw").limit(MOST_LINKS).collect())
    ends = np.frombuffer(b"".join(r["vector"] for r in links), "<f8").reshape(-1, dimension)
    return queries[np.array([r["query"] for r in links], np.int64)], ends


def _unit(column: pa.Array, dimension: int) -> np.ndarray:
    """The vectors of a binary column scaled to length 1."""
    found = np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, dimension)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _compare(group: pa.Table, dimension: int, threshold: float) -> pa.RecordBatch:
    """Weighted link counts and connecting links of one block of a cell and its visitors."""
    cell = group["cell"][0].as_py()
    home = group["home"].to_numpy()
    lives = home & (group["own"].to_numpy() == cell)
    ids, weights, own = (group[c].to_numpy() for c in ("vec_id", "weight", "own"))
    vectors = _unit(group["vector"].combine_chunks(), dimension)
    residents = np.flatnonzero(lives)
    visited = np.stack(group["visited"].take(pa.array(residents)).to_numpy()) if len(residents) else None
    counts, label, links = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
    for first in range(0, len(residents), 256):
        rows = residents[first:first + 256]
        a, b = np.nonzero(vectors[rows] @ vectors.T >= threshold)
        r = rows[a]
        # Two residents meet once; a pair that meets in both cells counts in the later one.
        back = (visited[first + a] == own[b][:, None]).any(axis=1) & (own[b] != cell)
        once = np.where(lives[b], r < b, ~back | (own[b] < cell))
        a, b, r = a[once], b[once], r[once]
        np.add.at(counts, r, weights[b])
        np.add.at(counts, b, weights[r])
        for i in np.unique(r):
            near = b[r == i]
            _, one = np.unique(label[near], return_index=True)
            links += [(ids[i], ids[j]) for j in near[one] if label[j] != label[i]]
            label[np.isin(label, label[near])] = label[i]
    found = np.flatnonzero(counts)
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_pydict({
        "a": pa.array([*ids[found].tolist(), *map(int, a)], pa.int64()),
        "b": pa.array([*[None] * len(found), *map(int, b)], pa.int64()),
        "n": pa.array([*counts[found].tolist(), *[0] * len(links)], pa.int64())})


def _scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``vec_id, length, v`` of each vector, with a NULL ``v`` for those that link with nothing.

    A power of two brings the largest component near 1, so that no square gets
    lost; it changes no cosine.  A vector of one component gets a zero as its
    second one, as an index needs two halves.
    """
    for batch in batches:
        lengths = pc.list_value_length(batch.column("v")).fill_null(0).to_numpy()
        flat = batch.column("v").flatten().to_numpy(zero_copy_only=False)  # NULL becomes NaN
        largest = np.zeros(len(lengths))
        if len(flat):
            filled = lengths > 0
            largest[filled] = np.maximum.reduceat(np.abs(flat), (np.cumsum(lengths) - lengths)[filled])
        usable = np.isfinite(largest) & (largest > 0)
        flat = np.ldexp(flat, np.repeat(-np.frexp(np.where(usable, largest, 1))[1], lengths))[np.repeat(usable, lengths)]
        kept = np.where(usable, lengths, 0)
        flat = np.insert(flat, np.cumsum(kept)[kept == 1], 0.0)
        ends = np.cumsum([0, *np.where(kept == 1, 2, kept)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array(lengths, pa.int32()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat), mask=pa.array(~usable))], ["vec_id", "length", "v"])


def link_vectors(rows: DataFrame, threshold: float = 0.9, recall: float = 0.995) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of each row of ``rows`` (``vec_id, embedding``).

    Vectors link at a cosine of ``threshold`` or more; only those of equal length
    are compared, and each length has an index of its own.  NULL, zero and empty
    vectors and those with NULL or non-finite components link with nothing.
    Equal vectors link with each other.  Rows that share an id share their
    links; a row without an id has none.
    """
    rows = (rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
            .mapInArrow(_scaled, "vec_id long, length int, v array<double>"))
    valid = rows.where("v IS NOT NULL AND vec_id IS NOT NULL")
    lengths = [r["length"] for r in valid.select("length").distinct().collect()]
    alone = (rows.where("v IS NULL OR vec_id IS NULL")
             .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")))
    parts = [_link_equal_lengths(valid.where(F.col("length") == n).select("vec_id", "v"), max(n, 2), threshold, recall) for n in sorted(lengths)]
    return reduce(DataFrame.union, parts, alone)


def _link_equal_lengths(rows: DataFrame, dimension: int, threshold: float, recall: float) -> DataFrame:
    """The result of ``link_vectors`` for vectors ``v`` of one length."""
    distinct = durable(rows.groupBy("v").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight")))
    n = distinct.count()
    k = int(np.clip((n / CELL_SIZE) ** 0.5, 4, MOST_CENTROIDS))
    sample = np.array([r["v"] for r in distinct.orderBy(F.xxhash64("v")).limit(max(SAMPLE, SAMPLE_PER_CENTROID * k)).collect()])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    # Codebooks lie closer to the vectors they are fitted on, so other ones tell how many visits are needed.
    n_queries = max(1, min(QUERIES, len(sample) // 2))
    queries, rest = sample[:n_queries], sample[n_queries:] if len(sample) > 1 else sample
    links = known_links(distinct, queries, threshold)
    if (missing := FEWEST_LINKS - len(links[0])) > 0:
        links = tuple(map(np.concatenate, zip(links, made_up_links(queries, threshold, missing))))
    index = MultiIndex(rest, k, links, recall)
    shared = rows.sparkSession.sparkContext.broadcast(index)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                flat = batch.column("v").flatten().to_numpy()
                vectors = flat.reshape(-1, dimension)
                visited = shared.value.cells(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), shared.value.visits)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id"), "weight": batch.column("weight"), "own": pa.array(visited[:, 0].astype(np.int32)),
                    "visited": pa.array(list(visited.astype(np.int32)), pa.list_(pa.int32())),
                    "vector": pa.array([v.astype("<f8").tobytes() for v in vectors], pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["cell", "block"]):
            yield _compare(group, dimension, threshold)

    placed = durable(distinct.mapInArrow(assign, "vec_id long, weight long, own int, visited array<int>, vector binary"))
    blocks = (placed.groupBy(F.col("own").alias("cell")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
              .where("blocks > 1"))  # few cells, as each holds more than BLOCK vectors
    visits = placed.withColumn("cell", F.explode("visited")).join(blocks, "cell", "left").na.fill(1, ["blocks"])
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    # In its own cell a vector lives in one block and visits the blocks before it.
    dealt = (visits.withColumn("home_block", F.when(F.col("cell") == F.col("own"), block))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.coalesce("home_block", F.col("blocks") - 1))))
             .withColumn("home", F.coalesce(F.col("home_block") == F.col("block"), F.lit(False)))
             .select("cell", "block", "home", "vec_id", "weight", "own", "visited", "vector"))
    found = durable(dealt.repartition("cell", "block").sortWithinPartitions("cell", "block")
                    .mapInArrow(compare, "a long, b long, n long"))
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    components = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    classes = distinct.select("v", F.col("vec_id").alias("first"), "weight")
    linked = (rows.join(classes, "v").join(counts, "first", "left")
              .join(components, F.col("first") == F.col("node"), "left"))
    return linked.select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).cast("long").alias("n_links"),
        F.coalesce("component", "first").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def run_vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
