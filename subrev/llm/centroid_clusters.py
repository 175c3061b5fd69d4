"""Clusters vectors around centroids, with the work sharded by dimension (Lloyd's algorithm).

The vectors are whole numbers and lie in tiles: some rows, and the columns of one
shard.  In each round a task measures its tiles against its slice of the
centroids.  These partial distances are exact, so the tiles of the same rows can
be added up by key, which gives the nearest centroid.  The choice goes back to the
tiles, and each shard updates its own slice of the centroids.

The tiles stay where they are in all rounds: only partial distances, choices and
the sums of each cluster move.  The driver holds the centroids alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subrev.llm.frames import durable, sorted_groups, stored
from subrev.sources.tables import read_table

#: Vectors in a tile, and dimensions in a shard.
TILE_ROWS, SHARD_COLUMNS = 2048, 32


def pack(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as they need, all first bytes first, so that they compress well."""
    size = next((s for s in (1, 2, 4) if not len(values) or -(1 << 8 * s - 1) <= values.min() and values.max() < 1 << 8 * s - 1), 8)
    return bytes([size]) + np.ascontiguousarray(values, f"<i{size}").view(np.uint8).reshape(-1, size).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    size = data[0]
    return np.frombuffer(data, np.uint8, offset=1).reshape(size, -1).T.copy().view(f"<i{size}").ravel().astype(np.int64)


def distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number vectors."""
    most = int(np.abs(rows).max(initial=0)) * int(np.abs(centroids).max(initial=0)) * rows.shape[1]
    if most < 1 << 53:  # exact, and faster, in floating point
        products = (rows.astype(float) @ centroids.T.astype(float)).astype(np.int64)
    else:
        products = rows @ centroids.T
    return (rows ** 2).sum(1)[:, None] - 2 * products + (centroids ** 2).sum(1)


def _tiles(vectors: DataFrame, dimension: int) -> DataFrame:
    """``chunk, vec_ids, slices``: up to ``TILE_ROWS`` vectors ``v`` in a row, cut by columns."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(first, TILE_ROWS)
                rows = part.column("v").flatten().to_numpy().reshape(-1, dimension)
                slices = [pack(rows[:, i:i + SHARD_COLUMNS].ravel()) for i in range(0, dimension, SHARD_COLUMNS)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk]), pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                     pa.array([slices], pa.list_(pa.binary()))], ["chunk", "vec_ids", "slices"])
                chunk += 1

    return vectors.mapInArrow(cut, "chunk long, vec_ids array<long>, slices array<binary>")


def _nearest(tiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``chunk, clusters, far``: the nearest centroid of each row of a chunk, and its squared distance."""
    shared = tiles.sparkSession.sparkContext.broadcast(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, shard, data in zip(*(batch.column(c).to_pylist() for c in ("chunk", "shard", "data"))):
                own = shared.value[:, shard * SHARD_COLUMNS:(shard + 1) * SHARD_COLUMNS]
                partial = distances(unpack(data).reshape(-1, own.shape[1]), own)
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk]), "partial": pa.array([pack(partial.ravel())], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["chunk"]):
            total = sum(unpack(p.as_py()) for p in group["partial"]).reshape(-1, len(shared.value))
            clusters = total.argmin(axis=1)  # the first of equal ones
            yield pa.RecordBatch.from_pydict({
                "chunk": group["chunk"].combine_chunks()[:1], "clusters": pa.array([pack(clusters)], pa.binary()),
                "far": pa.array([pack(total[np.arange(len(total)), clusters])], pa.binary())})

    return (tiles.mapInArrow(measure, "chunk long, partial binary").repartition("chunk").sortWithinPartitions("chunk")
            .mapInArrow(add, "chunk long, clusters binary, far binary"))


def _moved(tiles: DataFrame, nearest: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster, rounded down; a centroid without vectors stays."""
    k, dimension = centroids.shape
    shards = -(-dimension // SHARD_COLUMNS)
    shared = tiles.sparkSession.sparkContext.broadcast(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for shard, data, clusters in zip(*(batch.column(c).to_pylist() for c in ("shard", "data", "clusters"))):
                own = unpack(clusters)
                rows = unpack(data).reshape(len(own), -1)
                order = np.argsort(own, kind="stable")
                found, starts = np.unique(own[order], return_index=True)
                held = total.setdefault(shard, np.zeros((k, rows.shape[1] + 1), np.int64))
                held[found, :-1] += np.add.reduceat(rows[order], starts)
                held[:, -1] += np.bincount(own, minlength=k)
        yield pa.RecordBatch.from_pydict({"shard": pa.array(list(total), pa.int32()),
                                          "sums": pa.array([pack(t.ravel()) for t in total.values()], pa.binary())})

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["shard"]):
            shard = group["shard"][0].as_py()
            own = shared.value[:, shard * SHARD_COLUMNS:(shard + 1) * SHARD_COLUMNS]
            total = sum(unpack(s.as_py()) for s in group["sums"]).reshape(k, -1)
            new = np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), own)
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "slice": pa.array([pack(new.ravel())], pa.binary())})

    choices = nearest.select("chunk", "clusters", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    slices = (tiles.join(choices, ["shard", "chunk"]).select("shard", "data", "clusters").mapInArrow(sums, "shard int, sums binary")
              .repartition("shard").sortWithinPartitions("shard").mapInArrow(update, "shard int, slice binary").collect())
    return np.hstack([unpack(r["slice"]).reshape(k, -1) for r in sorted(slices)])


def cluster_vectors(rows: DataFrame, k: int = 40, rounds: int = 5, dimension: int = 64, seed: int = 2, scale: int = 256) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of the vectors in ``rows`` (``vec_id, embedding``).

    A component ``x`` counts as the whole number ``floor(scale * x)``.  Vectors
    that are NULL, of another length than ``dimension``, or hold NULL or
    non-finite components are left out, as are those with components so large
    that squared distances would exceed 64 bits.  The first centroids are the
    ``k`` vectors with the least hash of ``seed`` and ``vec_id``; fewer vectors
    make fewer clusters.  Of equally near centroids the first counts.  Repeated
    rows count each time, and an empty table gives an empty result.
    """
    spark = rows.sparkSession
    most = int((2 ** 63 / dimension) ** 0.5 / 4) / scale
    values = F.col("embedding").cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= most))
    vectors = (rows.where((F.size(values) == dimension) & usable)
               .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(values, lambda x: F.floor(x * scale)).alias("v")))
    first = (vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "v")
             .limit(k).collect())
    centroids = np.array([r["v"] for r in first], np.int64).reshape(-1, dimension)
    chunks = stored(_tiles(vectors, dimension), "vector-tiles")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Kept by shard and chunk, so that no round moves them; a lost part is read from the stored chunks again.
    tiles = (chunks.select("chunk", F.posexplode("slices").alias("shard", "data"))
             .repartition(partitions, "shard", "chunk").persist())
    for _ in range(rounds if first else 0):
        centroids = _moved(tiles, _nearest(tiles, centroids), centroids)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, clusters, far in zip(batch.column("vec_ids"), batch.column("clusters"), batch.column("far")):
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(unpack(clusters.as_py()), pa.int32()),
                                                  pa.array(unpack(far.as_py()))], ["vec_id", "cluster", "distance"])

    placed = durable(chunks.select("chunk", "vec_ids").join(_nearest(tiles, centroids), "chunk")
                     .select("vec_ids", "clusters", "far").mapInArrow(spread, "vec_id long, cluster int, distance long"))
    tiles.unpersist()
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    names = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())], "cluster int, components string")
    clusters = inertia.join(names, "cluster").select(
        "cluster", "cluster_inertia", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2("components", 256).alias("centroid_sha256"))
    return placed.join(F.broadcast(clusters), "cluster").select(  # k rows
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of all embeddings."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
