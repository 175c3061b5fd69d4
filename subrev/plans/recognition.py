"""Revenue recognition: what was billed, what has been earned, and what is still owed as service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subrev.functions import eur_value, month_label, rounded_ratio, utc_day
from subrev.functions.predicates import is_paid_subscription
from subrev.plans import duckdb_sql as q
from subrev.plans.corrections import latest_sql, latest_versions
from subrev.session import ensure_utc
from subrev.sources import read_table

_TIES = ["subscription", "currency", "total", "invoice_ts", "period_start", "period_end"]


def earned_by_month(amounts: DataFrame) -> DataFrame:
    """``month, earned`` of every row's ``amount``, spread evenly over the days from ``start`` up to, not including, ``end``.

    What is earned through a day is rounded to cents, and a month gets the
    difference between its last day and the day before it, so the parts of an
    amount always add up to it.  A row is expanded to months, not to days.
    """
    last = F.date_sub("end", 1)
    months = F.sequence(F.trunc("start", "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    days = F.datediff("end", "start")
    through = lambda day: rounded_ratio(F.col("amount") * F.greatest(F.datediff(F.least(day, last), "start") + 1, F.lit(0)), days)
    return (amounts.select("amount", "start", "end", F.explode(months).alias("month"))
            .select("month", (through(F.last_day("month")) - through(F.date_sub("month", 1))).alias("earned")))


def revenue_recognition_schedule(invoices: DataFrame) -> DataFrame:
    """Billed, recognized and deferred revenue per calendar month, in EUR.

    Each paid subscription invoice counts by its latest version.  It is billed on its
    invoice day and earned evenly over the days of its service period, or on the
    invoice day if it has none.  Deferred revenue is all that was billed less all
    that was recognized so far, so it ends at 0; it is negative while service
    runs ahead of its invoices.
    """
    day, start, end = utc_day("invoice_ts"), utc_day("period_start"), utc_day("period_end")
    has_period = F.coalesce(start < end, F.lit(False))
    paid = (latest_versions(invoices, _TIES).where(is_paid_subscription())
            .select(day.alias("day"), eur_value().alias("amount"), F.when(has_period, start).otherwise(day).alias("start"),
                    F.when(has_period, end).otherwise(F.date_add(day, 1)).alias("end"))
            .where("amount IS NOT NULL AND day IS NOT NULL"))
    nothing = F.lit(0).cast("decimal(38,2)")
    billed = paid.select(F.trunc("day", "month").alias("month"), F.col("amount").cast("decimal(38,2)").alias("billed"), nothing.alias("earned"))
    earned = earned_by_month(paid).select("month", nothing.alias("billed"), "earned")
    sums = billed.union(earned).groupBy("month").agg(F.sum("billed").alias("billed"), F.sum("earned").alias("earned"))
    spine = (sums.agg(F.min("month").alias("low"), F.max("month").alias("high"))
             .select(F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    so_far = Window.orderBy("month")  # one row per month
    money = lambda c: F.coalesce(c, nothing).cast("decimal(38,2)")
    rows = spine.join(sums, "month", "left").select("month", money("billed").alias("billed_eur"), money("earned").alias("recognized_eur"))
    deferred = F.sum(F.col("billed_eur") - F.col("recognized_eur")).over(so_far)
    return rows.select(month_label("month").alias("month_year"), "billed_eur", "recognized_eur",
                       deferred.cast("decimal(38,2)").alias("deferred_eur")).orderBy("month_year")


def run_revenue_recognition_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed, recognized and deferred revenue of all invoices."""
    ensure_utc(spark)
    return revenue_recognition_schedule(read_table(spark, data_dir, "invoices"))


# The schedule in DuckDB SQL, day by day.
REVENUE_RECOGNITION_SCHEDULE_SQL = f"""
WITH v AS ({latest_sql(*_TIES)}),
p AS (SELECT {q.utc_day('invoice_ts')} AS day, {q.eur_value()} AS v, {q.utc_day('period_start')} AS a, {q.utc_day('period_end')} AS z
  FROM v WHERE {q.PAID_SUBSCRIPTION}),
s AS (SELECT day, v, CASE WHEN a < z THEN a ELSE day END AS a, CASE WHEN a < z THEN z ELSE day + 1 END AS z FROM p WHERE v IS NOT NULL),
e AS (SELECT v, z - a AS n, a, unnest(range(CAST(z - a AS BIGINT))) AS i FROM s),
d AS (SELECT CAST(a + CAST(i AS INT) AS DATE) AS day, {q.round_div('v * (i + 1)', 'n')} - {q.round_div('v * i', 'n')} AS earned FROM e),
m AS (SELECT date_trunc('month', day) AS month, sum(b) AS billed, sum(r) AS recognized
  FROM (SELECT day, v AS b, 0 AS r FROM s UNION ALL SELECT day, 0, earned FROM d) GROUP BY 1),
g AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM m)
SELECT {q.month_label('month')}, coalesce(billed, 0), coalesce(recognized, 0),
  sum(coalesce(billed, 0) - coalesce(recognized, 0)) OVER (ORDER BY month)
FROM g LEFT JOIN m USING (month) ORDER BY month
"""
