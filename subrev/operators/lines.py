"""Revenue lines: the deduplicated unit every MRR report sums.

A line is a distinct (UTC day, customer, amount, raw currency) of paid
subscription invoices.  Equal invoices of one customer on one day therefore
count once, and ``'usd'`` and ``'USD'`` stay apart.  The distinct runs as a
hash aggregate with map-side partial aggregation, and its shuffle is keyed on
all four columns, so a customer holding a large share of rows still spreads
over many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subrev.functions import eur_value, is_paid_subscription, month_label, utc_day


def revenue_lines(invoices: DataFrame, extra_keys: Sequence[str] = (),
                  rates=None) -> DataFrame:
    """Distinct paid subscription lines with their EUR value.

    Columns: ``day`` (date), ``customer_id``, ``total``, ``currency``, the
    ``extra_keys`` and ``revenue_eur`` (decimal(18,2), NULL for unknown
    currencies).
    """
    keys = [utc_day("invoice_ts").alias("day"), "customer_id", "total", "currency", *extra_keys]
    return (invoices.where(is_paid_subscription())
            .select(*keys)
            .distinct()
            .withColumn("revenue_eur", eur_value("total", "currency", rates)))


def customer_period_revenue(lines: DataFrame, period: str = "month",
                            by: Sequence[str] = ()) -> DataFrame:
    """Revenue per (period label, *by, customer_id); NULL customers kept as a group.

    ``period`` is ``month`` (``month_year``) or ``day`` (``date``).  Columns:
    the period label, ``by``, ``customer_id``, ``line_count`` and
    ``revenue_sum`` (unrounded decimal; NULL when all values are NULL).
    """
    label = (month_label("day").alias("month_year") if period == "month"
             else F.date_format("day", "yyyy-MM-dd").alias("date"))
    name = "month_year" if period == "month" else "date"
    return (lines.select(label, *by, "customer_id", "revenue_eur")
            .groupBy(name, *by, "customer_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum("revenue_eur").alias("revenue_sum")))
