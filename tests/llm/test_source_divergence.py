"""Divergence of sources against a version that prices every term of every pair."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from subrev.llm import source_divergence

TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def _plain(rows: list[tuple], min_docs: int, most: int) -> set[tuple]:
    """The result by its definition."""
    langs: dict[str, dict[str, Counter]] = {}
    in_docs: dict[str, Counter] = {}
    for text, lang, source in rows:
        terms = TERMS.findall(_lower(text or ""))
        langs.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        in_docs.setdefault(lang or "", Counter()).update(set(terms))
    out = set()
    for lang, sources in langs.items():
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        shares = {}
        for name, counts in [*sources.items(), (None, sum(sources.values(), Counter()))]:
            total = sum(counts[t] for t in kept)
            shares[name] = {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}
        f = lambda p, q: (p - q) ** 2 // q
        for a in sources:
            pairs = [(b, sum(f(shares[a][t], shares[b][t]) for t in kept)) for b in sources if b != a]
            terms = [(t, f(shares[a][t], shares[None][t])) for t in kept if sources[a][t] and shares[a][t] > shares[None][t]]
            for part, items, limit in (("pair", pairs, len(pairs)), ("term", terms, most)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, a, part, item, value, i + 1) for i, (item, value) in enumerate(items[:limit])}
    return out


def test_divergence_equals_its_definition(spark, monkeypatch):
    rng = random.Random(6)
    words = ["The", "the", "café", "CAFÉ", "日本", "x1y", "a-b", "\x00z", "Ünï", *(f"{a}{b}" for a in "abcdefgh" for b in "klmnop")]
    rows = [(" ".join(rng.choices(words[:10 + 10 * (i % 5)], k=rng.randint(0, 30))), rng.choice(["en", "en", "de", None]),
             rng.choice(["s1", "s2", "s3", "S3", None, "é"])) for i in range(400)]
    rows += [(None, "en", "empty"), ("", "xx", "one"), ("!!", "xx", "two"), ("rare words", "yy", "one"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int")
    for cells, pairs in ((500_000, 1 << 20), (50, 8)):  # the second makes many blocks and short parts
        monkeypatch.setattr(source_divergence, "BLOCK_CELLS", cells)
        monkeypatch.setattr(source_divergence, "MOST_PAIRS", pairs)
        got = source_divergence.source_divergence(docs, 3, 20).collect()
        assert {tuple(r) for r in got} == _plain(rows, 3, 20) and len(got) == len(_plain(rows, 3, 20))
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_tree_finds_all_cells_that_share_a_column():
    rng = np.random.default_rng(3)
    for shape in ((1, 1), (3, 90), (40, 5), (20, 20)):
        row, column = np.nonzero(rng.random(shape) < 0.4)
        found = {(int(i), int(j)) for a, b in source_divergence.QuadTree(row, column).common_cells() for i, j in zip(a, b)}
        assert found == {(i, j) for i in range(len(row)) for j in range(len(row)) if column[i] == column[j] and row[i] < row[j]}
