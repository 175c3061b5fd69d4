"""Money expressions: fixed-rate EUR conversion and exact decimal rounding.

Money stays decimal end to end, so sums do not depend on partitioning.
``F.round`` rounds half away from zero.  Divisions cast their operands to
``decimal(20, k)`` first so that Spark keeps at least 17 fractional digits,
enough to round quotients of realistic amounts exactly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reports' fixed conversion to EUR: a USD amount times 0.91, a EUR amount
# as it is; any other currency has no EUR value.
FIXED_EUR_RATES = {"usd": Decimal("0.91"), "eur": Decimal("1")}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def eur_value(amount="total", currency="currency", rates=None) -> Column:
    """EUR value of an amount, rounded to cents; NULL for unknown currencies.

    The currency code is lower-cased but not trimmed, so ``'eur '`` has no rate.
    """
    rates = FIXED_EUR_RATES if rates is None else rates
    code = F.lower(_col(currency))
    amt = _col(amount)
    expr = None
    for name, rate in rates.items():
        value = amt if Decimal(rate) == 1 else amt * F.lit(Decimal(rate))
        expr = F.when(code == name, value) if expr is None else expr.when(code == name, value)
    return F.round(expr, 2).cast("decimal(18,2)")


def rounded_ratio(num, den, scale: int = 2, num_type: str = "decimal(20,2)",
                  out_type: str = "decimal(38,2)") -> Column:
    """``round(num / den, scale)``; NULL when ``den`` is 0 or NULL."""
    n = _col(num).cast(num_type)
    d = _col(den).cast("decimal(20,0)") if num_type.endswith(",0)") else _col(den).cast(num_type)
    return F.round(F.try_divide(n, F.when(d != 0, d)), scale).cast(out_type)


def rounded_share(part, whole, scale: int = 4) -> Column:
    """Share ``part / whole`` of two counts or amounts as ``decimal(10, scale)``."""
    p = _col(part).cast("decimal(20,2)")
    w = _col(whole).cast("decimal(20,2)")
    return F.round(F.try_divide(p, F.when(w != 0, w)), scale).cast(f"decimal(10,{scale})")


def amount_ratio(num, den) -> Column:
    """``round(num / den, 2)`` of two amounts as ``decimal(38,2)``; NULL when den is 0 or NULL."""
    n = _col(num).cast("decimal(20,2)")
    d = _col(den).cast("decimal(20,2)")
    return F.round(F.try_divide(n, F.when(d != 0, d)), 2).cast("decimal(38,2)")


def growth(x, prev) -> Column:
    """``round((x - prev) / prev, 2)``; NULL when prev is 0 or NULL, or x is NULL."""
    xv = _col(x).cast("decimal(20,2)")
    pv = _col(prev).cast("decimal(20,2)")
    return F.round(F.try_divide(xv - pv, F.when(pv != 0, pv)), 2).cast("decimal(38,2)")
