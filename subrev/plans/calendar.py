"""Calendar-complete reports: the date spine, the customer-day grid and gapless series.

The spine runs from the first to the last UTC invoice day over all invoice
rows, unpaid included.  Its bounds are computed by one aggregate and used as
a scalar subquery, so the grid is generated per customer row with
``explode(sequence(...))`` rather than joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subrev.functions import day_label, utc_day
from subrev.operators.lines import revenue_lines
from subrev.operators.periods import DAY_GROWTH, add_growth, period_metrics
from subrev.plans import duckdb_sql as q
from subrev.plans.mrr import DAILY_COLUMNS
from subrev.session import ensure_utc
from subrev.sources import read_table


def invoice_day_bounds(invoices: DataFrame) -> DataFrame:
    """One row: ``lo`` and ``hi``, the first and last UTC invoice day."""
    day = utc_day("invoice_ts")
    return invoices.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))


def spine_days(invoices: DataFrame) -> Column:
    """Array of every day of the invoice span (NULL when there are no invoices)."""
    bounds = invoice_day_bounds(invoices)
    return F.sequence(bounds.select("lo").scalar(), bounds.select("hi").scalar())


def invoice_date_spine(invoices: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last invoice day; no rows when empty."""
    return (invoice_day_bounds(invoices)
            .select(F.explode(F.sequence("lo", "hi")).alias("date"))
            .orderBy("date"))


def customer_day_grid(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every (day of the invoice span, distinct customer) pair.

    The output has days x customers rows by definition; it is generated in
    the customers' partitions, so it spreads as the customer table does.
    """
    ids = customers.select("customer_id").distinct()
    return ids.select(F.explode(spine_days(invoices)).alias("date"), "customer_id")


def gapless_daily_mrr(invoices: DataFrame) -> DataFrame:
    """The daily MRR report on every day of the invoice span.

    Days without lines show 0 customers, 0 MRR and NULL ARPU, and growth
    compares with the previous calendar day.  The daily aggregate (one row
    per day with lines) is joined to the spine, both a row per day.
    """
    metrics = period_metrics(revenue_lines(invoices), "day")
    spine = invoice_date_spine(invoices).select(day_label("date").alias("date"))
    filled = (spine.join(metrics, "date", "left")
              .select("date",
                      F.coalesce("total_customers", F.lit(0)).cast("bigint").alias("total_customers"),
                      "arpu_eur",
                      F.when(F.col("total_customers").isNull(), F.lit(0))
                       .otherwise(F.col("mrr_eur")).cast("decimal(38,2)").alias("mrr_eur")))
    return add_growth(filled, "date", DAY_GROWTH).select(DAILY_COLUMNS).orderBy("date")


def mrr_moving_average(invoices: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of gapless daily MRR (NULL for the first days)."""
    series = gapless_daily_mrr(invoices).select("date", "mrr_eur")
    w = Window.orderBy("date")
    frame = w.rowsBetween(-(days - 1), 0)
    return (series.withColumn(
        "mrr_7d_avg",
        F.when(F.row_number().over(w) >= days, F.avg(F.col("mrr_eur").cast("double")).over(frame)))
        .orderBy("date"))


def month_starts(invoices: DataFrame) -> Column:
    """Array of the first day of every month of the invoice span."""
    bounds = invoice_day_bounds(invoices)
    first = F.trunc(bounds.select("lo").scalar(), "month")
    last = F.trunc(bounds.select("hi").scalar(), "month")
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))


def customer_mrr_at_date(customers: DataFrame, invoices: DataFrame, dates: list[dt.date] | None = None) -> DataFrame:
    """Each known customer's revenue in the month ending on each date, by default every month end of the invoices.

    The month of a date d is (add_months(d, -1), d].  Revenue is summed per
    customer and date first, which leaves a customer one list with at most an
    entry for each date.  The list meets the customer once, and the dates
    without revenue are added after that join, so the result is never shuffled.
    """
    lines = revenue_lines(invoices).where("customer_id IS NOT NULL")
    if dates is None:  # months by their first day; a line can only count for the end of its own month and of the next one
        listed, as_of = month_starts(invoices), F.last_day("date")
        near = F.array(F.trunc("day", "month"), F.trunc(F.add_months("day", 1), "month"))
    else:
        listed, as_of = F.array(*map(F.lit, dict.fromkeys(dates))).cast("array<date>"), F.col("date")
        near = listed
    sums = (lines.select("customer_id", "day", "revenue_eur", F.explode(near).alias("date"))
            .where((F.add_months(as_of, -1) < F.col("day")) & (F.col("day") <= as_of))
            .groupBy("customer_id", "date").agg(F.sum("revenue_eur").cast("decimal(38,2)").alias("eur")))
    if dates is None:
        sums = sums.where(F.col("date") <= invoice_day_bounds(invoices).select("hi").scalar())
    by_date = sums.groupBy("customer_id").agg(F.collect_list(F.struct("date", "eur")).alias("sums"))
    entries = "array<struct<date:date,eur:decimal(38,2)>>"
    known = F.coalesce("sums", F.array().cast(entries))
    without = F.array_except(listed, known["date"])
    nothing = F.arrays_zip(without, F.array_repeat(F.lit(0).cast("decimal(38,2)"), F.size(without))).cast(entries)
    return (customers.select("customer_id").distinct().join(by_date, "customer_id", "left")
            .select("customer_id", F.inline(F.concat(known, nothing)))
            .select(as_of.alias("as_of_date"), "customer_id", F.col("eur").alias("mrr_eur")))


def run_invoice_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return invoice_date_spine(read_table(spark, data_dir, "invoices"))


def run_customer_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return customer_day_grid(read_table(spark, data_dir, "customers"),
                             read_table(spark, data_dir, "invoices"))


def run_gapless_daily_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return gapless_daily_mrr(read_table(spark, data_dir, "invoices"))


def run_mrr_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return mrr_moving_average(read_table(spark, data_dir, "invoices"))


def run_customer_mrr_at_date(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return customer_mrr_at_date(read_table(spark, data_dir, "customers"),
                                read_table(spark, data_dir, "invoices"))


_SPINE = f"""spine AS (
  SELECT CAST(d AS DATE) AS date FROM (SELECT min({q.utc_day('invoice_ts')}) AS lo,
    max({q.utc_day('invoice_ts')}) AS hi FROM invoices) b,
  LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS d)
)"""

# Every day of the invoice span in DuckDB SQL.
INVOICE_DATE_SPINE_SQL = f"WITH {_SPINE} SELECT date FROM spine ORDER BY date"

# Days x customers in DuckDB SQL.
CUSTOMER_DAY_GRID_SQL = f"""
WITH {_SPINE}
SELECT s.date, c.customer_id FROM spine s, (SELECT DISTINCT customer_id FROM customers) c
"""

_GAPLESS = f"""{_SPINE}, lines AS (
  SELECT DISTINCT {q.utc_day('invoice_ts')} AS day, customer_id, total, currency
  FROM invoices WHERE {q.PAID_SUBSCRIPTION}
), d AS (
  SELECT day, count(DISTINCT customer_id) AS n, sum({q.eur_value()}) AS s, count(*) AS k
  FROM lines GROUP BY day
), g AS (
  SELECT {q.day_label('spine.date')} AS date, CAST(coalesce(d.n, 0) AS BIGINT) AS total_customers,
    {q.round_div('d.s', 'd.n')} AS arpu_eur,
    CAST(CASE WHEN d.k IS NULL THEN 0 ELSE round(d.s, 2) END AS DECIMAL(38,2)) AS mrr_eur
  FROM spine LEFT JOIN d ON spine.date = d.day
)"""

# Gapless daily MRR in DuckDB SQL.
GAPLESS_DAILY_MRR_SQL = f"""
WITH {_GAPLESS}
SELECT date, total_customers, arpu_eur, mrr_eur,
  {q.growth('mrr_eur', 'lag(mrr_eur) OVER (ORDER BY date)')} AS mrr_daily_growth,
  {q.growth('total_customers', 'lag(total_customers) OVER (ORDER BY date)')} AS total_customers_daily_growth,
  {q.growth('arpu_eur', 'lag(arpu_eur) OVER (ORDER BY date)')} AS arpu_daily_growth
FROM g ORDER BY date
"""

# Seven-day moving average of gapless daily MRR in DuckDB SQL.
MRR_MOVING_AVERAGE_SQL = f"""
WITH {_GAPLESS}
SELECT date, mrr_eur,
  CASE WHEN row_number() OVER (ORDER BY date) >= 7 THEN
    CAST(avg(mrr_eur) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) END AS mrr_7d_avg
FROM g ORDER BY date
"""

# Customer MRR at each month end in DuckDB SQL.
CUSTOMER_MRR_AT_DATE_SQL = f"""
WITH b AS (SELECT date_trunc('month', min({q.utc_day('invoice_ts')})) AS lo,
                  date_trunc('month', max({q.utc_day('invoice_ts')})) AS hi FROM invoices),
ends AS (SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS as_of_date
         FROM b, LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS m)),
ids AS (SELECT DISTINCT customer_id FROM customers),
lines AS (
  SELECT DISTINCT {q.utc_day('invoice_ts')} AS day, customer_id, total, currency
  FROM invoices WHERE {q.PAID_SUBSCRIPTION}
)
SELECT e.as_of_date, i.customer_id,
  CAST(CASE WHEN count(l.day) = 0 THEN 0 ELSE round(sum(round(CASE WHEN lower(l.currency) = 'usd'
    THEN l.total * 0.91 WHEN lower(l.currency) = 'eur' THEN l.total END, 2)), 2) END AS DECIMAL(38,2)) AS mrr_eur
FROM ends e CROSS JOIN ids i
LEFT JOIN lines l ON l.customer_id = i.customer_id
  AND l.day > CAST(e.as_of_date - INTERVAL 1 MONTH AS DATE) AND l.day <= e.as_of_date
GROUP BY e.as_of_date, i.customer_id
"""
