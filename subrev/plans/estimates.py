"""Cheap estimates for dashboards over very large invoice histories.

``approx_daily_active_customers`` counts distinct paying customers per UTC
day with a theta sketch instead of a shuffle of every (day, customer) pair:
each task keeps one bounded sketch per day and only the sketches are
shuffled.  A sketch of 2^14 entries is exact below that many customers and
has a relative standard error of about 0.8% above it.  The per-day
sketches can also be kept (``daily_active_sketches``) and merged into
weekly or monthly distinct counts without reading the invoices again.

``approx_customer_revenue_quantiles`` describes the spread of per-customer
monthly revenue with Spark's Greenwald-Khanna ``percentile_approx``; an
accuracy of 10 000 bounds the rank error by n / 10 000 per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subrev.functions import is_paid_subscription, utc_day
from subrev.operators.lines import customer_period_revenue, revenue_lines
from subrev.session import ensure_utc
from subrev.sources import read_table

SKETCH_LG_ENTRIES = 14
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def daily_active_sketches(invoices: DataFrame, lg_entries: int = SKETCH_LG_ENTRIES) -> DataFrame:
    """One theta sketch of paying customer ids per UTC invoice day (``date``, ``sketch``)."""
    return (invoices.where(is_paid_subscription())
            .select(utc_day("invoice_ts").alias("date"), "customer_id")
            .groupBy("date")
            .agg(F.theta_sketch_agg("customer_id", lg_entries).alias("sketch")))


def approx_daily_active_customers(invoices: DataFrame,
                                  lg_entries: int = SKETCH_LG_ENTRIES) -> DataFrame:
    """Estimated distinct paying customers per UTC day with a paid subscription invoice."""
    return (daily_active_sketches(invoices, lg_entries)
            .select("date", F.theta_sketch_estimate("sketch").cast("bigint")
                    .alias("active_customers_est")))


def monthly_active_customers(sketches: DataFrame) -> DataFrame:
    """Distinct paying customers per month, merged from stored per-day sketches."""
    return (sketches.groupBy(F.date_format("date", "yyyy-MM").alias("month_year"))
            .agg(F.theta_sketch_estimate(F.theta_union_agg("sketch")).cast("bigint")
                 .alias("active_customers_est")))


def approx_customer_revenue_quantiles(invoices: DataFrame, quantiles=QUANTILES,
                                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Customers and approximate revenue percentiles per month over per-customer MRR."""
    per_customer = (customer_period_revenue(revenue_lines(invoices), "month")
                    .where(F.col("customer_id").isNotNull())
                    .select("month_year",
                            F.round("revenue_sum", 2).cast("decimal(38,2)").alias("mrr_eur"))
                    .where(F.col("mrr_eur").isNotNull()))
    pct = F.percentile_approx("mrr_eur", list(quantiles), accuracy)
    named = [f"p{round(q * 100)}_eur" for q in quantiles]
    return (per_customer.groupBy("month_year")
            .agg(F.count(F.lit(1)).alias("customers"), pct.alias("pct"))
            .select("month_year", "customers",
                    *[F.col("pct")[i].cast("decimal(38,2)").alias(n) for i, n in enumerate(named)]))


def run_approx_daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return approx_daily_active_customers(read_table(spark, data_dir, "invoices")).orderBy("date")


def run_approx_customer_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return (approx_customer_revenue_quantiles(read_table(spark, data_dir, "invoices"))
            .orderBy("month_year"))
