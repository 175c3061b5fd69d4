"""Row comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, Decimal):
        return ("n", float(v), v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v), v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v)[1])) for v in row)


def _equal(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] == "n" and nb[0] == "n":
        if isinstance(na[2], float) or isinstance(nb[2], float):
            return math.isclose(na[1], nb[1], rel_tol=tol, abs_tol=tol)
        return Decimal(na[2]) == Decimal(nb[2])
    return na == nb


def assert_same_rows(spark_rows, duck_rows, tol: float = 1e-9, ordered: bool = False):
    """Assert two row sets are equal (as multisets unless ``ordered``)."""
    left = [tuple(r) for r in spark_rows]
    right = [tuple(r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    if not ordered:
        left = sorted(left, key=_sort_key)
        right = sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: widths differ"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _equal(x, y, tol), f"row {i} col {j}: spark {a!r} != duckdb {b!r}"


def check_against_sql(spark_df, con, sql: str, tol: float = 1e-9, ordered: bool = False):
    spark_rows = spark_df.collect()
    duck_rows = con.execute(sql).fetchall()
    assert_same_rows(spark_rows, duck_rows, tol, ordered)
    return spark_rows
