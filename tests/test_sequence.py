"""Numbering within a key from one global sort, against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from subrev.operators.sequence import number_within_key


def test_numbers_and_next_values_match_a_sorted_list(spark):
    # Made-up rows: key "k0" holds about half of them, some keys are NULL and
    # some values are NULL, so NULL ordering and NULL groups are exercised.
    rng = random.Random(7)
    rows = []
    for i in range(4000):
        key = "k0" if rng.random() < 0.5 else rng.choice([None, *[f"k{j}" for j in range(1, 60)]])
        value = None if rng.random() < 0.05 else rng.randint(0, 500)
        rows.append((key, value, i))
    df = spark.createDataFrame(rows, "key string, value int, seq int")
    got = {r["seq"]: (r["row_no"], r["next_value"])
           for r in number_within_key(df, "key", [F.col("value").asc_nulls_first(), F.col("seq")],
                                      "value").collect()}

    expected = {}
    groups = {}
    for key, value, seq in rows:
        groups.setdefault(key, []).append((value, seq))
    for members in groups.values():
        members.sort(key=lambda m: (m[0] is not None, m[0] if m[0] is not None else 0, m[1]))
        for n, (_, seq) in enumerate(members):
            nxt = members[n + 1][0] if n + 1 < len(members) else None
            expected[seq] = (n + 1, nxt)
    assert got == expected
