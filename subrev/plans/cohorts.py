"""Cohort reports: retention counts and rates, revenue by cohort month, conversion, growth.

A cohort is the UTC month of ``customers.created_utc`` (taken as the
activation).  A customer whose exported versions fall in two months belongs
to both.  Retention counts customers paying a positive subscription invoice
in each calendar month after activation; invoices of customers missing from
the customer table are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subrev.functions import is_paid_subscription, month_index, month_label, rounded_share, utc_day
from subrev.operators.cohorts import (
    HORIZON, cohort_counts, cohort_members, positive_payment_months,
)
from subrev.operators.lines import revenue_lines
from subrev.plans import duckdb_sql as q
from subrev.session import ensure_utc
from subrev.sources import read_table


def cohort_retention(customers: DataFrame, invoices: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per activation month: cohort size and members paying in months 0..horizon."""
    members = cohort_members(customers)
    return (cohort_counts(members, positive_payment_months(invoices), horizon=horizon)
            .orderBy(F.col("activation_month").asc_nulls_first()))


def cohort_retention_rate(customers: DataFrame, invoices: DataFrame,
                          horizon: int = HORIZON) -> DataFrame:
    """The retention matrix as shares of cohort size, 4 places."""
    counts = cohort_retention(customers, invoices, horizon)
    return counts.select(
        "activation_month", "total_customers",
        *[rounded_share(f"month_{k}", "total_customers").alias(f"rate_month_{k}")
          for k in range(horizon + 1)])


def cohort_by_segment(customers: DataFrame, invoices: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Retention counts per (segment as stored, activation month)."""
    members = cohort_members(customers, keys=["segment"])
    return (cohort_counts(members, positive_payment_months(invoices), keys=["segment"],
                          horizon=horizon)
            .orderBy(F.col("segment").asc_nulls_first(), F.col("activation_month").asc_nulls_first()))


def cohort_revenue_matrix(customers: DataFrame, invoices: DataFrame,
                          horizon: int = HORIZON) -> DataFrame:
    """Paying members and their revenue in each of a cohort's months 0..horizon.

    Every (cohort, offset) appears; it shows 0 revenue when no member had a
    line there and NULL when lines exist but none has a EUR value.
    """
    members = cohort_members(customers, drop_null_cohort=True)
    per_customer = (revenue_lines(invoices)
                    .groupBy(month_index("day").alias("month_idx"), "customer_id")
                    .agg(F.sum("revenue_eur").alias("revenue_sum")))
    activity = (members.join(per_customer, "customer_id")
                .select("activation_month",
                        (F.col("month_idx") - F.col("activation_idx")).alias("month_offset"),
                        "revenue_sum")
                .where(F.col("month_offset").between(0, horizon))
                .groupBy("activation_month", "month_offset")
                .agg(F.count(F.lit(1)).alias("paying_customers"),
                     F.sum("revenue_sum").alias("revenue_sum")))
    grid = (members.select("activation_month").distinct()
            .select("activation_month",
                    F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("month_offset")))
    joined = grid.join(activity, ["activation_month", "month_offset"], "left")
    return (joined.select(
        "activation_month", F.col("month_offset").cast("int"),
        F.coalesce("paying_customers", F.lit(0)).cast("bigint").alias("paying_customers"),
        F.when(F.col("paying_customers").isNull(), F.lit(0))
         .otherwise(F.round("revenue_sum", 2)).cast("decimal(38,2)").alias("revenue_eur"))
        .orderBy("activation_month", "month_offset"))


def paid_conversion(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Share of each cohort that ever paid a positive subscription invoice."""
    members = cohort_members(customers)
    payers = (invoices.where(is_paid_subscription() & (F.col("total") > 0))
              .select("customer_id").distinct().withColumn("converted", F.lit(True)))
    per_cohort = (members.join(payers, "customer_id", "left")
                  .groupBy("activation_month")
                  .agg(F.count(F.lit(1)).alias("total_customers"),
                       F.count_if(F.coalesce("converted", F.lit(False))).alias("converted")))
    return (per_cohort.select("activation_month", "total_customers", "converted",
                              rounded_share("converted", "total_customers").alias("conversion_rate"))
            .orderBy(F.col("activation_month").asc_nulls_first()))


def new_customer_growth(customers: DataFrame) -> DataFrame:
    """Activations per UTC month and their growth against the previous row."""
    from subrev.operators.periods import add_growth
    activations = (customers.where(F.col("created_utc").isNotNull())
                   .select(month_label(utc_day("created_utc")).alias("month_year"), "customer_id")
                   .distinct()
                   .groupBy("month_year").agg(F.count(F.lit(1)).alias("new_customers")))
    return add_growth(activations, "month_year", {"new_customers": "new_customers_growth"}) \
        .orderBy("month_year")


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return cohort_retention(read_table(spark, data_dir, "customers"),
                            read_table(spark, data_dir, "invoices"))


def run_cohort_retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return cohort_retention_rate(read_table(spark, data_dir, "customers"),
                                 read_table(spark, data_dir, "invoices"))


def run_cohort_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return cohort_by_segment(read_table(spark, data_dir, "customers"),
                             read_table(spark, data_dir, "invoices"))


def run_cohort_revenue_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return cohort_revenue_matrix(read_table(spark, data_dir, "customers"),
                                 read_table(spark, data_dir, "invoices"))


def run_paid_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return paid_conversion(read_table(spark, data_dir, "customers"),
                           read_table(spark, data_dir, "invoices"))


def run_new_customer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return new_customer_growth(read_table(spark, data_dir, "customers"))


_MONTH_IDX = "(year({d}) * 12 + month({d}) - 1)"


def _cohort_sql(seg: bool) -> str:
    key = "segment, " if seg else ""
    on_seg = "m.segment IS NOT DISTINCT FROM s.segment AND " if seg else ""
    month_cols = ",\n  ".join(
        f"CAST(count(DISTINCT CASE WHEN p.mi - m.ai = {k} THEN m.customer_id END) AS BIGINT) AS month_{k}"
        for k in range(HORIZON + 1))
    cday = q.utc_day("created_utc")
    iday = q.utc_day("invoice_ts")
    return f"""
WITH members AS (
  SELECT DISTINCT {key}{q.month_label(cday)} AS activation_month,
         {_MONTH_IDX.format(d=cday)} AS ai, customer_id FROM customers
), pays AS (
  SELECT DISTINCT {_MONTH_IDX.format(d=iday)} AS mi, customer_id FROM invoices
  WHERE {q.PAID_SUBSCRIPTION} AND total > 0
)
SELECT {key}m.activation_month, CAST(count(DISTINCT m.customer_id) AS BIGINT) AS total_customers,
  {month_cols}
FROM members m LEFT JOIN pays p ON m.customer_id = p.customer_id
GROUP BY {key}m.activation_month
ORDER BY {key}m.activation_month NULLS FIRST
"""


# Cohort retention matrix in DuckDB SQL (conditional distinct counts), a check of ``cohort_retention``.
COHORT_RETENTION_SQL = _cohort_sql(False)

# Cohort retention per segment in DuckDB SQL, a check of ``cohort_by_segment``.
COHORT_BY_SEGMENT_SQL = _cohort_sql(True)

# Retention shares in DuckDB SQL, a check of ``cohort_retention_rate``.
COHORT_RETENTION_RATE_SQL = f"""
WITH c AS ({COHORT_RETENTION_SQL.replace('ORDER BY m.activation_month NULLS FIRST', '')})
SELECT activation_month, total_customers,
  {", ".join(f"CAST({q.round_div(f'month_{k}', 'total_customers', 4)} AS DECIMAL(10,4)) AS rate_month_{k}" for k in range(HORIZON + 1))}
FROM c ORDER BY activation_month NULLS FIRST
"""

# Free-to-paid conversion per cohort in DuckDB SQL, a check of ``paid_conversion``.
PAID_CONVERSION_SQL = f"""
WITH members AS (
  SELECT DISTINCT {q.month_label(q.utc_day('created_utc'))} AS activation_month, customer_id FROM customers
), payers AS (
  SELECT DISTINCT customer_id FROM invoices WHERE {q.PAID_SUBSCRIPTION} AND total > 0
), c AS (
  SELECT activation_month, count(*) AS total_customers,
         count(p.customer_id) AS converted
  FROM members m LEFT JOIN payers p USING (customer_id) GROUP BY activation_month
)
SELECT activation_month, CAST(total_customers AS BIGINT), CAST(converted AS BIGINT),
  CAST({q.round_div('converted', 'total_customers', 4)} AS DECIMAL(10,4)) AS conversion_rate
FROM c ORDER BY activation_month NULLS FIRST
"""

# Activations per month with growth in DuckDB SQL, a check of ``new_customer_growth``.
NEW_CUSTOMER_GROWTH_SQL = f"""
WITH a AS (
  SELECT {q.month_label(q.utc_day('created_utc'))} AS month_year, count(DISTINCT customer_id) AS n
  FROM customers WHERE created_utc IS NOT NULL GROUP BY 1
)
SELECT month_year, CAST(n AS BIGINT) AS new_customers,
  {q.growth('n', 'lag(n) OVER (ORDER BY month_year)')} AS new_customers_growth
FROM a ORDER BY month_year
"""

# Revenue of each cohort in its months 0..12 in DuckDB SQL, a check of ``cohort_revenue_matrix``.
COHORT_REVENUE_MATRIX_SQL = f"""
WITH members AS (
  SELECT DISTINCT {q.month_label(q.utc_day('created_utc'))} AS activation_month,
         {_MONTH_IDX.format(d=q.utc_day('created_utc'))} AS ai, customer_id
  FROM customers WHERE created_utc IS NOT NULL
), lines AS (
  SELECT DISTINCT {q.utc_day('invoice_ts')} AS day, customer_id, total, currency
  FROM invoices WHERE {q.PAID_SUBSCRIPTION}
), cm AS (
  SELECT {_MONTH_IDX.format(d='day')} AS mi, customer_id, sum({q.eur_value()}) AS s
  FROM lines GROUP BY 1, 2
), grid AS (
  SELECT DISTINCT activation_month, o AS month_offset FROM members, range(0, 13) t(o)
), act AS (
  SELECT m.activation_month, cm.mi - m.ai AS month_offset, count(*) AS paying, sum(cm.s) AS s
  FROM members m JOIN cm ON m.customer_id = cm.customer_id
  WHERE cm.mi - m.ai BETWEEN 0 AND 12 GROUP BY 1, 2
)
SELECT g.activation_month, CAST(g.month_offset AS INTEGER) AS month_offset,
  CAST(coalesce(a.paying, 0) AS BIGINT) AS paying_customers,
  CAST(CASE WHEN a.paying IS NULL THEN 0 ELSE round(a.s, 2) END AS DECIMAL(38,2)) AS revenue_eur
FROM grid g LEFT JOIN act a ON g.activation_month = a.activation_month AND g.month_offset = a.month_offset
ORDER BY 1, 2
"""
