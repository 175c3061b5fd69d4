"""Customer rankings by revenue and the concentration of monthly revenue.

``top_customers`` keeps the reports' historical rule: each distinct
(customer, amount, currency) counts once, so twelve payments of 100 EUR add
up to 100.  ``top_customers_total_revenue`` counts every invoice once by its
latest exported version, which is the total revenue to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subrev.functions import eur_value, is_paid_subscription, rounded_share
from subrev.operators.lines import customer_period_revenue, revenue_lines
from subrev.operators.ranking import top_k, top_k_per_group
from subrev.operators.versions import latest_customer_rows, latest_invoice_versions
from subrev.plans import duckdb_sql as q
from subrev.session import ensure_utc
from subrev.sources import read_table


def known_customer_ids(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id").distinct()


def customer_distinct_amount_revenue(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per known customer: sum of EUR values of its distinct (amount, currency) pairs.

    Amounts are deduplicated and summed per customer before the semi join,
    so the join sees one row per customer whatever the customer's volume.
    """
    amounts = (invoices.where(is_paid_subscription())
               .select("customer_id", "total", "currency").distinct()
               .withColumn("revenue_eur", eur_value()))
    per_customer = (amounts.groupBy("customer_id")
                    .agg(F.round(F.sum("revenue_eur"), 2).cast("decimal(38,2)").alias("revenue_mrr")))
    return per_customer.join(known_customer_ids(customers), "customer_id", "left_semi")


def top_customers(customers: DataFrame, invoices: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` known customers with the most revenue, ties by customer_id."""
    return top_k(customer_distinct_amount_revenue(customers, invoices), "revenue_mrr",
                  "customer_id", n).select("customer_id", "revenue_mrr")


def top_customers_total_revenue(customers: DataFrame, invoices: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` known customers with the most revenue, each invoice once, with rank."""
    latest = latest_invoice_versions(invoices, ["invoice_ts", "customer_id", "total", "currency", "subscription"]).where(is_paid_subscription())
    per_customer = (latest.select("customer_id", eur_value().alias("v"))
                    .groupBy("customer_id")
                    .agg(F.sum("v").cast("decimal(38,2)").alias("revenue_eur"),
                         F.count(F.lit(1)).alias("invoice_count"))
                    .join(known_customer_ids(customers), "customer_id", "left_semi"))
    best = top_k(per_customer, "revenue_eur", "customer_id", n)
    w = Window.orderBy(F.col("revenue_eur").desc_nulls_last(), "customer_id")
    return (best.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id",
                        "revenue_eur", "invoice_count")
            .orderBy("rank"))


def top_customers_by_segment(customers: DataFrame, invoices: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` customers by revenue within each (lower-cased, trimmed) segment."""
    revenue = customer_distinct_amount_revenue(customers, invoices)
    segments = latest_customer_rows(customers).select(
        "customer_id", F.lower(F.trim("segment")).alias("segment"))
    ranked = top_k_per_group(revenue.join(segments, "customer_id", "left"), ["segment"],
                             "revenue_mrr", "customer_id", n)
    return (ranked.select("segment", "rank", "customer_id", "revenue_mrr")
            .orderBy(F.col("segment").asc_nulls_first(), "rank"))


def customer_monthly_mrr(invoices: DataFrame) -> DataFrame:
    """Revenue lines per (month, non-NULL customer): line count and MRR."""
    per = customer_period_revenue(revenue_lines(invoices), "month")
    return (per.where(F.col("customer_id").isNotNull())
            .select("month_year", "customer_id", "line_count",
                    F.round("revenue_sum", 2).cast("decimal(38,2)").alias("mrr_eur")))


def top_customers_by_month(invoices: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest MRR in each month."""
    monthly = customer_monthly_mrr(invoices)
    ranked = top_k_per_group(monthly, ["month_year"], "mrr_eur", "customer_id", n)
    return ranked.select("month_year", "rank", "customer_id", "mrr_eur").orderBy("month_year", "rank")


def revenue_concentration(invoices: DataFrame) -> DataFrame:
    """Share of each month's revenue from its largest and ten largest customers."""
    monthly = customer_monthly_mrr(invoices).withColumn("r", F.coalesce("mrr_eur", F.lit(0)))
    totals = monthly.groupBy("month_year").agg(F.count(F.lit(1)).alias("paying_customers"),
                                               F.sum("r").alias("total_eur"))
    top = (top_k_per_group(monthly, ["month_year"], "r", "customer_id", 10)
           .groupBy("month_year")
           .agg(F.sum(F.when(F.col("rank") == 1, F.col("r"))).alias("top1_eur"),
                F.sum("r").alias("top10_eur")))
    joined = totals.join(top, "month_year")
    money = {c: F.col(c).cast("decimal(38,2)") for c in ("total_eur", "top1_eur", "top10_eur")}
    return (joined.select("month_year", "paying_customers", *[v.alias(k) for k, v in money.items()])
            .withColumn("top1_share", rounded_share("top1_eur", "total_eur"))
            .withColumn("top10_share", rounded_share("top10_eur", "total_eur"))
            .orderBy("month_year"))


def run_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return top_customers(read_table(spark, data_dir, "customers"),
                         read_table(spark, data_dir, "invoices"))


def run_top_customers_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return top_customers_total_revenue(read_table(spark, data_dir, "customers"),
                                       read_table(spark, data_dir, "invoices"))


def run_top_customers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return top_customers_by_segment(read_table(spark, data_dir, "customers"),
                                    read_table(spark, data_dir, "invoices"))


def run_customer_monthly_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return customer_monthly_mrr(read_table(spark, data_dir, "invoices")).orderBy("month_year", "customer_id")


def run_top_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return top_customers_by_month(read_table(spark, data_dir, "invoices"))


def run_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return revenue_concentration(read_table(spark, data_dir, "invoices"))


_LINES = f"""lines AS (
  SELECT DISTINCT {q.utc_day('invoice_ts')} AS day, customer_id, total, currency
  FROM invoices WHERE {q.PAID_SUBSCRIPTION}
)"""

_CUSTOMER_MONTHLY = f"""{_LINES}, cm AS (
  SELECT {q.month_label('day')} AS month_year, customer_id, CAST(count(*) AS BIGINT) AS line_count,
         CAST(round(sum({q.eur_value()}), 2) AS DECIMAL(38,2)) AS mrr_eur
  FROM lines WHERE customer_id IS NOT NULL GROUP BY 1, 2
)"""

# Top 100 customers by distinct-amount revenue in DuckDB SQL, a check of ``top_customers``.
TOP_CUSTOMERS_SQL = f"""
WITH amounts AS (
  SELECT DISTINCT customer_id, total, currency FROM invoices WHERE {q.PAID_SUBSCRIPTION}
)
SELECT customer_id, CAST(round(sum({q.eur_value()}), 2) AS DECIMAL(38,2)) AS revenue_mrr
FROM amounts WHERE customer_id IN (SELECT customer_id FROM customers)
GROUP BY customer_id ORDER BY revenue_mrr DESC NULLS LAST, customer_id LIMIT 100
"""

# Latest exported version per invoice id in DuckDB SQL.
LATEST_INVOICES_CTE = """latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY exported_at DESC,
      CASE WHEN paid THEN 2 WHEN NOT paid THEN 1 ELSE 0 END DESC,
      paid_at_utc DESC NULLS LAST, voided_at_utc DESC NULLS LAST,
      invoice_ts DESC NULLS LAST, customer_id DESC NULLS LAST, total DESC NULLS LAST,
      currency DESC NULLS LAST, subscription DESC NULLS LAST, due_date_utc DESC NULLS LAST,
      coupon DESC NULLS LAST, status DESC NULLS LAST, amount_due DESC NULLS LAST,
      amount_paid DESC NULLS LAST, tax DESC NULLS LAST, billing_reason DESC NULLS LAST,
      period_start DESC NULLS LAST, period_end DESC NULLS LAST, description DESC NULLS LAST) AS rn
    FROM invoices) WHERE rn = 1
)"""

# Top 100 customers by total revenue, each invoice once, in DuckDB SQL.
TOP_CUSTOMERS_TOTAL_REVENUE_SQL = f"""
WITH {LATEST_INVOICES_CTE}, per AS (
  SELECT customer_id, CAST(sum({q.eur_value()}) AS DECIMAL(38,2)) AS revenue_eur,
         CAST(count(*) AS BIGINT) AS invoice_count
  FROM latest WHERE {q.PAID_SUBSCRIPTION} AND customer_id IN (SELECT customer_id FROM customers)
  GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY revenue_eur DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
  customer_id, revenue_eur, invoice_count
FROM per ORDER BY revenue_eur DESC NULLS LAST, customer_id LIMIT 100
"""

# Revenue per customer and month in DuckDB SQL, a check of ``customer_monthly_mrr``.
CUSTOMER_MONTHLY_MRR_SQL = f"WITH {_CUSTOMER_MONTHLY} SELECT * FROM cm ORDER BY 1, 2"

# Ten largest customers per month in DuckDB SQL, a check of ``top_customers_by_month``.
TOP_CUSTOMERS_BY_MONTH_SQL = f"""
WITH {_CUSTOMER_MONTHLY}, r AS (
  SELECT month_year, CAST(row_number() OVER (PARTITION BY month_year
         ORDER BY mrr_eur DESC NULLS LAST, customer_id) AS INTEGER) AS rank, customer_id, mrr_eur FROM cm
)
SELECT * FROM r WHERE rank <= 10 ORDER BY month_year, rank
"""

# Revenue concentration per month in DuckDB SQL, a check of ``revenue_concentration``.
REVENUE_CONCENTRATION_SQL = f"""
WITH {_CUSTOMER_MONTHLY}, r AS (
  SELECT month_year, coalesce(mrr_eur, 0) AS r,
    row_number() OVER (PARTITION BY month_year ORDER BY coalesce(mrr_eur, 0) DESC, customer_id) AS rk
  FROM cm
), a AS (
  SELECT month_year, count(*) AS n, sum(r) AS t, sum(CASE WHEN rk = 1 THEN r END) AS t1,
         sum(CASE WHEN rk <= 10 THEN r END) AS t10 FROM r GROUP BY 1
)
SELECT month_year, CAST(n AS BIGINT) AS paying_customers, CAST(t AS DECIMAL(38,2)) AS total_eur,
  CAST(t1 AS DECIMAL(38,2)) AS top1_eur, CAST(t10 AS DECIMAL(38,2)) AS top10_eur,
  CAST({q.round_div('t1', 't', 4)} AS DECIMAL(10,4)) AS top1_share,
  CAST({q.round_div('t10', 't', 4)} AS DECIMAL(10,4)) AS top10_share
FROM a ORDER BY 1
"""

# Latest row per customer in DuckDB SQL.
LATEST_CUSTOMERS_CTE = """latest_c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST,
      created_utc DESC NULLS LAST, segment DESC NULLS LAST, email DESC NULLS LAST,
      name DESC NULLS LAST, country DESC NULLS LAST, signup_channel DESC NULLS LAST) AS rn
    FROM customers) WHERE rn = 1
)"""

# Ten largest customers per segment in DuckDB SQL, a check of ``top_customers_by_segment``.
TOP_CUSTOMERS_BY_SEGMENT_SQL = f"""
WITH amounts AS (
  SELECT DISTINCT customer_id, total, currency FROM invoices WHERE {q.PAID_SUBSCRIPTION}
), rev AS (
  SELECT customer_id, CAST(round(sum({q.eur_value()}), 2) AS DECIMAL(38,2)) AS revenue_mrr
  FROM amounts WHERE customer_id IN (SELECT customer_id FROM customers) GROUP BY customer_id
), {LATEST_CUSTOMERS_CTE}, r AS (
  SELECT lower(trim(c.segment)) AS segment, rev.customer_id, rev.revenue_mrr,
    CAST(row_number() OVER (PARTITION BY lower(trim(c.segment))
         ORDER BY rev.revenue_mrr DESC NULLS LAST, rev.customer_id) AS INTEGER) AS rank
  FROM rev LEFT JOIN latest_c c USING (customer_id)
)
SELECT segment, rank, customer_id, revenue_mrr FROM r WHERE rank <= 10
ORDER BY segment NULLS FIRST, rank
"""
