"""Benchmark passages against edit distances between all texts and segments."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from subrev.llm import decontaminate
from subrev.llm.decontaminate import SEGMENTS, edit_budget, plain


def _least_edits(pattern: np.ndarray, text: np.ndarray) -> int:
    """The fewest edits between a pattern and any passage of a text."""
    row = np.zeros(len(text) + 1, np.int64)
    column = np.arange(len(text) + 1)
    for i, letter in enumerate(pattern):
        new = np.concatenate(([i + 1], np.minimum(row[:-1] + (text != letter), row[1:] + 1)))
        row = np.minimum.accumulate(new - column) + column
    return int(row.min())


def _segments(text: str) -> list[np.ndarray]:
    data, found = plain(text)[0], []
    for size, step in SEGMENTS:
        last = max(0, len(data) - size)
        found += [data[at:at + size] for at in {*range(0, last, step), last}]
    return found


def _edited(rng: random.Random, text: str, n: int) -> str:
    for _ in range(n):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "q", text[at] + "z"]) + text[at + 1:]
    return text


@pytest.mark.parametrize("hits", [1 << 21, 50])
def test_found_documents_equal_those_by_edit_distance(monkeypatch, hits):
    monkeypatch.setattr(decontaminate, "MOST_HITS", hits)  # the second looks at few items at a time
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdeiou", k=rng.randint(2, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(i, text(rng.choice([5, 12, 20, 40]))) for i in range(25)]
    docs = []
    for i in range(150):
        source = items[i % 25][1]
        at = rng.randrange(max(1, len(source) - 70))
        docs.append(f"{text(10)} {_edited(rng, source[at:at + rng.choice([60, 75, 120, 300])], rng.choice([0, 0, 1, 3, 4, 8, 12]))} {text(10)}")
    found = {f[:2] for f in decontaminate.PassageIndex(items).search(docs)}
    plains = [plain(d)[0] for d in docs]
    want = {(i, item) for item, t in items for i, d in enumerate(plains)
            if any(_least_edits(s, d) <= edit_budget(len(s)) for s in _segments(t))}
    assert found == want and 40 < len(want) < 150


def test_short_items_are_found_as_whole_words():
    index = decontaminate.PassageIndex([(1, "The big cat."), (2, "cat"), (3, "a b c d"), (4, ""), (5, None), (6, "the BIG cat")])
    texts = ["see the big cat run", "the big cats", "the", "big cat", None, "a, b: c d", "THE\nbig - cat", "xa b c d"]
    assert sorted(f[:2] for f in index.search(texts)) == [(0, 1), (0, 6), (5, 3), (6, 1), (6, 6)]
    text, item, start, end, edits = index.search(texts)[0]
    assert texts[text][start:end] == "the big cat" and edits == 0


def test_a_benchmark_of_several_blocks(spark, monkeypatch):
    rng = random.Random(5)
    items = [(i, " ".join(f"w{rng.randrange(900)}" for _ in range(40))) for i in range(12)]
    docs = spark.createDataFrame([(i, f"before {items[i][1]} after" if i < 12 else f"clean text {i}" if i < 20 else None, "x") for i in range(22)],
                                 "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 700)
    assert sorted(tuple(r[:2]) for r in decontaminate.find_passages(docs, bench).collect()) == [(i, i) for i in range(12)]
    kept = decontaminate.drop_contaminated(docs, bench)
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(12, 22)] and kept.columns == docs.columns
    assert decontaminate.drop_contaminated(docs.limit(0), bench).count() == 0
    assert decontaminate.find_passages(docs.where(F.lit(False)), bench).count() == 0
