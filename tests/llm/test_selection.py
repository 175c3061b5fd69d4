"""Operators that drop, link or place documents, on small built tables with odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from subrev.llm import decontaminate, jaccard_join, line_spread, revisits, rule_quality, shard_packing, vector_links

WORDS = [f"w{i}" for i in range(3000)]


def _text(seed: int, n: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _similar(texts: dict, k: int, percent: int) -> dict:
    """Smallest id reachable by links, by comparing all pairs."""
    sets = {}
    for i, t in texts.items():
        words = (t or "").lower().split()
        sets[i] = {tuple(words[j:j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if v == old else v for i, v in label.items()}
    return label


def test_jaccard_groups_equal_all_pairs(spark, monkeypatch):
    rng, texts = random.Random(3), {0: None, 1: "", 2: "one", 3: "ONE", 4: "two words"}
    for i in range(5, 150):  # near copies of few texts, so that some posting lists are long
        words = _text(i % 4 if i < 110 else i).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts[i] = " ".join(words)
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    for shingles, short, bits in ((4_000_000, 32, 20), (1500, 4, 20), (4_000_000, 8, 4)):  # then small blocks, long lists, and a full sketch
        monkeypatch.setattr(jaccard_join, "GROUP_SHINGLES", shingles)
        monkeypatch.setattr(jaccard_join, "SHORT_LIST", short)
        monkeypatch.setattr(jaccard_join, "SKETCH_BITS", bits)
        got = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_documents(docs, 3, 90).collect()}
        assert got == _similar(texts, 3, 90)
    twice = docs.union(docs.where("doc_id IN (1, 7)")).withColumn("component", F.lit("clash"))
    kept = [r["doc_id"] for r in jaccard_join.keep_one_of_each(twice).collect()]
    assert sorted(kept) == sorted([1, *(i for i, c in _similar(texts, 5, 80).items() if i == c)])
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


def test_common_phrases_do_not_group_unrelated_documents(spark, monkeypatch):
    phrases, texts = [_text(1000 + i, 12) for i in range(10)], {}
    for i in range(80):  # each has all phrases between words of its own; every tenth is a near copy of the one before
        parts = [p for j, phrase in enumerate(phrases) for p in (_text(2000 + 10 * (i - (i % 10 == 9)) + j, 20), phrase)]
        texts[i] = " ".join(parts) + (" end" if i % 10 == 9 else "")
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    monkeypatch.setattr(jaccard_join, "SHORT_LIST", 8)
    monkeypatch.setattr(jaccard_join, "SKETCH_BITS", 4)  # so full that common shingles look as rare as others
    sets = jaccard_join.shingle_sets(docs, 3, 90, jaccard_join.shingle_counts(docs, 3))
    links = {tuple(sorted(r)) for r in jaccard_join.candidate_links(sets, 90).collect()}
    assert links == {(i - 1, i) for i in range(9, 80, 10)}
    monkeypatch.setattr(jaccard_join, "LONG_LIST", 16)  # linked without a test, and then compared exactly
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_documents(docs, 3, 90).collect()}
    assert got == _similar(texts, 3, 90)


def test_shared_lines_go_but_copies_and_own_lines_stay(spark):
    rows = [(i, f"own line number {i} is long enough\n shared \n\nlast {i}", f"site{i % 12}") for i in range(24)]
    rows += [(100, None, "a"), (101, "", None), (102, "shared", "b"), (103, "own line\nown line", "b")]
    rows += [(104, "shared\nshared\nmine", "b"), *((200 + i, "a page\nthat many sites copy", f"site{i}") for i in range(14))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in line_spread.drop_shared_lines(docs, min_sites=12).collect()}
    assert got == {i: t.replace("\n shared ", "") if i < 100 else t for i, t, _ in rows} | {102: "", 104: "mine"}
    same = line_spread.drop_shared_lines(docs, min_sites=14).exceptAll(docs)
    assert same.count() == 0
    assert line_spread.drop_shared_lines(docs.limit(0)).count() == 0


def test_benchmark_passages_with_edits_case_and_spacing(spark):
    item = _text(1, 40)
    edited = item.replace("w1", "v1", 3)
    rows = [(1, f"{_text(2)} {item} {_text(3)}"), (2, f"É {item.upper().replace(' ', '!!  ')}"), (3, edited), (4, _text(4)), (5, None), (6, ""),
            (7, item[:len(item) // 4]), (1, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(9, item), (10, None), (11, "short"), (9, item)], "item_id long, text string")
    found = decontaminate.find_passages(docs, bench).collect()
    assert sorted(r["doc_id"] for r in found) == [1, 1, 2, 3] and {r["item_id"] for r in found} == {9}
    first = next(r for r in found if r["doc_id"] == 1 and r["start"])
    assert item in rows[0][1].encode()[first["start"] - 1:first["end"] + 1].decode()
    assert sorted(r["doc_id"] for r in decontaminate.drop_contaminated(docs, bench).collect()) == [4, 5, 6, 7]
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == len(rows)


def test_excerpts_of_benchmark_items_are_found_wherever_they_start():
    item = _text(1, 80)
    index = decontaminate.PassageIndex([(9, item)])
    excerpts = [item[at:at + 80] for at in range(len(item) - 79)]
    found = index.search([f"{_text(2, 20)} {e} {_text(3, 20)}" for e in excerpts])
    assert sorted(f[0] for f in found) == list(range(len(excerpts)))
    assert index.search([_text(4), _text(5)]) == []


def test_groups_fill_shards_evenly(spark):
    rows = [(i, "a" * (i % 50) if i % 3 else "hot") for i in range(600)] + [(600, None), (600, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    placed = shard_packing.shard_documents(docs, 4).collect()
    assert len(placed) == len(rows)
    for shard in {r["shard"] for r in placed}:
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len({r["shard"] for r in placed if r["size"] == 11 and r["doc_id"] % 3 == 0}) == 1
    assert shard_packing.best_fit_decreasing([6, 5, 4, 3, 2], 10) == ([0, 1, 0, 1, 1], 2)
    assert shard_packing.shard_documents(docs.limit(0), 4).count() == 0


def test_rules_learn_held_out_labels(spark):
    rows = [(i, _text(i, 30) if i % 2 else "#$% " * 30, i % 2) for i in range(300)] + [(300, None, 0), (301, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    score = rule_quality.fit_quality(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    scored = rule_quality.score_quality(table.withColumn("letters", F.lit("clash")), score).where(rule_quality.held_out()).collect()
    assert scored and all((r["score"] >= 0.5) == bool(r["quality"]) for r in scored)
    assert rule_quality.fit_rules(spark.createDataFrame([], "label int"), [], "label") == (0.0, {})


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    vectors = [(centres[i % 30] + rng.normal(size=16) * (0.15 if i % 30 < 5 else 1)).tolist() for i in range(600)]
    vectors[10] = vectors[40]
    rows = [*enumerate(vectors), (600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [1.0]), (604, [None] * 16)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for block in (4096, 8):  # the second cuts cells into blocks
        monkeypatch.setattr(vector_links, "BLOCK", block)
        got = {r["vec_id"]: r for r in vector_links.link_vectors(table, recall=1.0).collect()}
        assert len(got) == len(rows)
        assert [got[i]["n_links"] for i in range(600)] == (near.sum(1) - 1).tolist()
        assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(600, 605))
        assert all(got[i]["component_id"] == got[j]["component_id"] for i, j in np.argwhere(near).tolist())
    assert vector_links.link_vectors(table.limit(0)).count() == 0


def test_vector_links_of_small_groups_outside_the_sample(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "SAMPLE", 150)
    rng = np.random.default_rng(8)
    first = rng.normal(size=(3000, 32))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    vectors = np.concatenate((first, first + rng.normal(size=first.shape) * 0.075))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = int((unit @ unit.T >= 0.9).sum() - len(unit)) // 2
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vector_links.link_vectors(table).agg(F.sum("n_links")).first()[0] // 2
    assert pairs > 1000 and 0.97 * pairs <= found <= pairs


def test_vectors_of_odd_lengths_and_sizes(spark):
    rng = np.random.default_rng(4)
    many = rng.normal(size=(40, 6))
    rows = [*enumerate(many.tolist()), (100, [1.0]), (101, [2.5]), (102, [-3.0]), (103, [1e-200, 2e-200, 0.0]), (104, [1.0, 2.0, 0.1]),
            (105, [1e300, -1e300, 1e300]), (106, [5e-324, 5e-324, 0.0]), (107, [0.0]), (108, []), (109, [1e-200, 2e-200, 0.0]), (None, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS v", "2 AS length")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_links.link_vectors(table).collect()}
    unit = many / np.linalg.norm(many, axis=1, keepdims=True)
    assert [got[i][0] for i in range(40)] == ((unit @ unit.T >= 0.9).sum(1) - 1).tolist() and len(got) == len(rows)
    assert {i: got[i] for i in (*range(100, 110), None)} == {
        100: (1, 100), 101: (1, 100), 102: (0, 102), 103: (3, 103), 104: (3, 103), 105: (0, 105), 106: (3, 103), 107: (0, 107), 108: (0, 108),
        109: (3, 103), None: (0, None)}


def test_vector_cells_stay_small_as_the_table_grows():
    rng, sizes = np.random.default_rng(1), []
    for n in (4_000, 64_000):
        vectors = rng.normal(size=(n, 16))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        k = int((n / vector_links.CELL_SIZE) ** 0.5)
        index = vector_links.MultiIndex(vectors[:10_000], k, (vectors[:50], vectors[:50]), 0.9)
        sizes.append(n / len(np.unique(index.cells(vectors, 1))))
    assert sizes[1] < 2 * sizes[0]


def test_vector_grid_is_coarse_enough_for_the_target_recall():
    sample = np.random.default_rng(2).normal(size=(10_000, 64))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    links = vector_links.made_up_links(sample, 0.9, 1000)
    index = vector_links.MultiIndex(sample, 256, links, 0.995)
    assert index.visits <= vector_links.MAX_VISITS
    assert (index.ranks(*links) <= index.visits).mean() >= 0.995


def test_revisits_take_the_latest_earlier_response(spark):
    url, same = "https://www.Site.test:443/a?b=2&a=1#x", "http://site.test/a?a=1&b=2"
    rows = [(1, "response", url, 1, 200, {"etag": "x", "content-length": "9", "age": "1"}, "d1"),
            (2, "revisit", same, 5, 304, {"etag": "W/x", "content-length": "0", "age": "7"}, None),
            (3, "response", same, 5, 200, {"etag": "y"}, "d2"), (4, "revisit", same, 6, 304, {"etag": "x"}, None),
            (5, "revisit", same, 1, 304, {"etag": "x"}, None), (6, "revisit", None, 9, 304, {}, None),
            (7, "revisit", same, 8, 304, None, None), (8, "response", same, 7, 500, {"etag": "z"}, "d3")]
    records = spark.createDataFrame([(i, k, u, s, t, h, d) for i, k, u, t, s, h, d in rows],
                                    "record_id long, kind string, url string, status int, at long, headers map<string,string>, digest string")
    got = {r["record_id"]: r for r in revisits.resolve_revisits(records.withColumn("captured_at", F.timestamp_seconds("at"))).collect()}
    assert {i: (r["outcome"], r["response_id"]) for i, r in got.items()} == {
        2: ("resolved", 1), 4: ("changed", 3), 5: ("no_response", None), 6: ("no_response", None), 7: ("unverified", 3)}
    assert got[2]["headers"] == {"etag": "W/x", "content-length": "9", "age": "7"} and got[2]["digest"] == "d1"
