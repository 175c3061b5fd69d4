"""Per-period metrics (active customers, ARPU, MRR) and their growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subrev.functions import growth, rounded_ratio
from subrev.operators.lines import customer_period_revenue


def period_metrics(lines: DataFrame, period: str = "month", by: Sequence[str] = ()) -> DataFrame:
    """Active customers, ARPU and MRR per period (and ``by`` keys).

    Aggregates in two steps, first per customer and then per period, which
    gives the exact distinct customer count without Spark's ``Expand``
    rewrite of ``count(DISTINCT)`` next to a ``sum``.  Columns: the period
    label, ``by``, ``total_customers``, ``arpu_eur``, ``mrr_eur``.
    """
    name = "month_year" if period == "month" else "date"
    per_customer = customer_period_revenue(lines, period, by)
    totals = (per_customer.groupBy(name, *by)
              .agg(F.count("customer_id").alias("total_customers"),
                   F.sum("revenue_sum").alias("revenue_sum")))
    return totals.select(
        name, *by, "total_customers",
        rounded_ratio("revenue_sum", "total_customers").alias("arpu_eur"),
        F.round("revenue_sum", 2).cast("decimal(38,2)").alias("mrr_eur"),
    )


def add_growth(df: DataFrame, order: str, columns: dict[str, str],
               by: Sequence[str] = ()) -> DataFrame:
    """Append ``round((x - prev) / prev, 2)`` against the previous row.

    ``columns`` maps a value column to its growth column.  The previous row is
    the previous row in ``order`` within ``by``, not the previous calendar
    period.  One window spec serves all lags, so Spark plans a single
    ``Window`` node; with no ``by`` it runs on one task, which is only used
    after aggregating to one row per period.
    """
    w = Window.partitionBy(*by).orderBy(F.col(order).asc_nulls_first())
    return df.withColumns({out: growth(src, F.lag(src).over(w)) for src, out in columns.items()})


MONTH_GROWTH = {"mrr_eur": "mrr_mom_growth", "total_customers": "total_customers_mom_growth",
                "arpu_eur": "arpu_mom_growth"}
DAY_GROWTH = {"mrr_eur": "mrr_daily_growth", "total_customers": "total_customers_daily_growth",
              "arpu_eur": "arpu_daily_growth"}
