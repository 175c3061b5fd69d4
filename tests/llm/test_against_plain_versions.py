"""Line removal, shard packing and revisits against plain versions, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from subrev.llm import line_spread, revisits, shard_packing


def test_shared_lines_equal_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(line_spread, "NEAR", 0.3)  # few sites make rough sketches
    rng = random.Random(2)
    rows = [(i, "\n".join(rng.choice([f"line {min(int(rng.expovariate(0.1)), 40)}", f" own {i} ", "", "\t"]) for _ in range(rng.randint(0, 12))),
             rng.choice([None, *(f"s{j}" for j in range(25))])) for i in range(400)]
    rows += [(400 + i, rows[i % 7][1], f"copy{i}") for i in range(60)]
    sites, texts = defaultdict(set), defaultdict(set)
    for _, text, site in rows:
        for line in text.split("\n"):
            if line.strip() and site:
                sites[line.strip()].add(site)
                texts[line.strip()].add(text)
    shared = {line for line in sites if min(len(sites[line]), len(texts[line])) >= 12}
    want = {i: "\n".join(x for x in text.split("\n") if x.strip() not in shared) for i, text, _ in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in line_spread.drop_shared_lines(docs, 12).collect()}
    assert shared and got == want


def _plain_best_fit(sizes: list[int], capacity: int) -> list[int]:
    room, bins = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [(r, b) for b, r in enumerate(room) if r >= sizes[i] and r > 0]
        if fits:
            bins[i] = min(fits)[1]
        else:
            bins[i] = len(room)
            room.append(capacity)
        room[bins[i]] -= sizes[i]
    return bins


def test_best_fit_equals_a_plain_search(spark):
    rng = random.Random(3)
    for n in (0, 1, 5, 60, 300):
        sizes = [rng.choice([1, 2, 7, 7, rng.randint(1, 120)]) for _ in range(n)]
        assert shard_packing.best_fit_decreasing(sizes, 100)[0] == _plain_best_fit(sizes, 100)
    rows = spark.createDataFrame([(f"g{i}", rng.randint(1, 40)) for i in range(150) for _ in range(3)], "g string, size long")
    packed = shard_packing.pack_groups(rows, "g", "size", capacity=400)
    filled = packed.groupBy("shard").agg(F.sum("size")).collect()
    total = sum(r[1] for r in filled)
    assert packed.groupBy("g").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    assert all(r[1] <= 400 for r in filled) and len(filled) <= total / 400 * 1.1 + 1


def test_revisits_equal_a_scan_of_all_earlier_responses(spark):
    rng = random.Random(4)
    records = []
    for i in range(600):  # one address has most captures, so it spans several ranges
        url = rng.choice(["http://a.test/", "http://a.test/", "http://a.test/", "http://b.test/x", f"http://c.test/{i % 9}"])
        full = rng.random() < 0.3
        records.append((i, "response" if full else "revisit", url, rng.randint(0, 300), 200 if full else 304, {"etag": rng.choice("xy")}, f"d{i}" if full else None))
    want = {}
    for i, kind, url, at, _, headers, _ in records:
        if kind == "revisit":
            earlier = [(r[3], r[0], r[5]["etag"]) for r in records if r[1] == "response" and r[2] == url and r[3] < at]
            want[i] = (max(earlier)[1], "resolved" if max(earlier)[2] == headers["etag"] else "changed") if earlier else (None, "no_response")
    table = spark.createDataFrame(records, "record_id long, kind string, url string, at long, status int, headers map<string,string>, digest string")
    got = revisits.resolve_revisits(table.withColumn("captured_at", F.timestamp_seconds("at")))
    assert {r["record_id"]: (r["response_id"], r["outcome"]) for r in got.collect()} == want
    assert revisits.resolve_revisits(table.limit(0).withColumn("captured_at", F.timestamp_seconds("at"))).count() == 0
