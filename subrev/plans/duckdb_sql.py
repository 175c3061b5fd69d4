"""SQL fragments for DuckDB used by the reports' check queries.

DuckDB divides decimals as doubles, so quotients that must round exactly
are computed in integer cents: ``sign(a) * sign(b) * ((2|a| + |b|) // 2|b|)``
is ``a / b`` rounded half away from zero.
"""

from __future__ import annotations


def utc_day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def month_label(day_expr: str) -> str:
    return f"strftime({day_expr}, '%Y-%m')"


def day_label(day_expr: str) -> str:
    return f"strftime({day_expr}, '%Y-%m-%d')"


def eur_value(total: str = "total", currency: str = "currency") -> str:
    return (f"round(CASE WHEN lower({currency}) = 'usd' THEN {total} * 0.91 "
            f"WHEN lower({currency}) = 'eur' THEN {total} END, 2)")


PAID_SUBSCRIPTION = "paid AND paid_at_utc IS NOT NULL AND subscription IS NOT NULL"


def _cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


def round_div(num: str, den: str, scale: int = 2) -> str:
    """``round(num / den, scale)`` exactly, for decimal or integer operands; NULL at den 0."""
    a = f"(CAST(({num}) * 100 AS HUGEINT) * {10 ** scale})"
    b = f"NULLIF(CAST(({den}) * 100 AS HUGEINT), 0)"
    q = f"(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))))"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) / {10 ** scale} AS DECIMAL(38,{scale}))"


def growth(x: str, prev: str) -> str:
    """``round((x - prev) / prev, 2)`` exactly; NULL when prev is 0 or NULL."""
    return round_div(f"({x}) - ({prev})", prev, 2)
