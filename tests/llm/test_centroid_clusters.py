"""Clustering by shards against a plain version with whole vectors."""

from __future__ import annotations

import hashlib
import math
import random

from subrev.llm import centroid_clusters

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def _plain(rows: list[tuple], k: int, rounds: int, dimension: int) -> list[tuple]:
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimension and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (sha(f"2:{r[0]}"), r[1]))[:k]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for n in range(rounds + 1):
        own = [min((far(v, c), j) for j, c in enumerate(centroids)) for _, v in kept]
        if n < rounds:
            members = [[v for (_, v), (_, o) in zip(kept, own) if o == j] for j in range(len(centroids))]
            centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    inertia = [sum(d for d, o in own if o == j) for j in range(len(centroids))]
    return sorted((i, j, d, inertia[j], sum(inertia), sha(",".join(map(str, centroids[j])))) for (i, _), (d, j) in zip(kept, own))


def test_clusters_equal_the_plain_version(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(i, [rng.gauss(i % 4, 1) for _ in range(7)]) for i in range(300)]
    rows += [(300 + i, [float(i % 2)] * 7) for i in range(20)]  # ties
    rows += [(5, rows[5][1]), (400, None), (401, [1.0] * 6), (402, [None] * 7), (403, [float("nan")] * 7), (404, [float("inf")] * 7),
             (405, []), (406, [3e5, *[-3e5] * 6])]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, cluster string")
    for tile, columns in ((2048, 32), (16, 3)):  # the second makes many tiles and uneven shards
        monkeypatch.setattr(centroid_clusters, "TILE_ROWS", tile)
        monkeypatch.setattr(centroid_clusters, "SHARD_COLUMNS", columns)
        got = centroid_clusters.cluster_vectors(table, 6, 3, 7).collect()
        assert sorted(map(tuple, got)) == _plain(rows, 6, 3, 7)
    few = centroid_clusters.cluster_vectors(table.where("vec_id < 3"), 6, 2, 7).collect()
    assert sorted(map(tuple, few)) == _plain(rows[:3], 6, 2, 7)
    assert centroid_clusters.cluster_vectors(table.limit(0), 6, 2, 7).count() == 0
