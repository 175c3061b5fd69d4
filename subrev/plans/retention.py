"""Net and gross revenue retention of paying customers.

For a lag L and a month M, the base is every known customer with positive
MRR in month M - L.  Net revenue retention (NRR) is those customers' MRR in
M over their MRR in M - L, expansion included; gross revenue retention (GRR)
caps each customer's current MRR at its base MRR, so it only measures
revenue kept.  The usual lags are 1 (month over month) and 12 (year over
year).

Customer MRR is first reduced to one row per (month, customer).  A window
partitioned by customer and ordered by month index then reads, for each
base row, the MRR exactly L months later with a ``rangeBetween(L, L)``
frame, so there is no self-join; each window partition holds at most one
row per month of one customer's history.  The last month of the data is a
scalar subquery over the filtered invoice scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subrev.functions import is_paid_subscription, month_index, month_label, rounded_share, utc_day
from subrev.functions.calendar import month_from_index
from subrev.operators.lines import revenue_lines
from subrev.plans import duckdb_sql as q
from subrev.session import ensure_utc
from subrev.sources import read_table

LAGS = (1, 12)


def net_revenue_retention(invoices: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Per (month, lag): base customers and MRR, their current MRR, NRR and GRR.

    Columns: ``month_year``, ``lag_months``, ``base_month``,
    ``base_customers``, ``retained_customers`` (base customers with positive
    MRR now), ``base_mrr_eur``, ``current_mrr_eur``, ``capped_mrr_eur``,
    ``nrr`` and ``grr``.  Months run from the first month with a full lag
    to the last month of the data.
    """
    lines = revenue_lines(invoices).where(F.col("customer_id").isNotNull())
    cm = (lines.groupBy(month_index("day").alias("m"), "customer_id")
          .agg(F.coalesce(F.round(F.sum("revenue_eur"), 2), F.lit(0)).cast("decimal(38,2)").alias("mrr")))
    # The last month of the data, as a scalar subquery.
    last_m = (invoices.where(is_paid_subscription() & F.col("customer_id").isNotNull())
              .select(F.max(month_index(utc_day("invoice_ts")))).scalar())
    by_customer = Window.partitionBy("customer_id").orderBy("m")
    later = F.array(*[F.struct(F.lit(int(n)).alias("lag_months"),
                               F.sum("mrr").over(by_customer.rangeBetween(int(n), int(n))).alias("now"))
                      for n in lags])
    base = (cm.select("customer_id", F.col("m").alias("base_m"), F.col("mrr").alias("base_mrr"),
                      later.alias("later"))
            .where(F.col("base_mrr") > 0)
            .select("customer_id", "base_m", "base_mrr", F.explode("later").alias("l"))
            .select("customer_id", "base_m", "base_mrr", "l.lag_months",
                    (F.col("base_m") + F.col("l.lag_months")).alias("m"),
                    F.coalesce("l.now", F.lit(0)).alias("now_mrr")))
    now = F.col("now_mrr")
    joined = base.where(F.col("m") <= last_m)
    per = (joined.groupBy("m", "lag_months", "base_m")
           .agg(F.count(F.lit(1)).alias("base_customers"),
                F.count_if(now > 0).alias("retained_customers"),
                F.sum("base_mrr").alias("base_mrr_eur"),
                F.sum(now).alias("current_mrr_eur"),
                F.sum(F.least(now, F.col("base_mrr"))).alias("capped_mrr_eur")))
    money = "decimal(38,2)"
    return (per.select(
        month_label(month_from_index("m")).alias("month_year"), F.col("lag_months").cast("int"),
        month_label(month_from_index("base_m")).alias("base_month"),
        F.col("base_customers").cast("bigint"), F.col("retained_customers").cast("bigint"),
        F.col("base_mrr_eur").cast(money), F.col("current_mrr_eur").cast(money),
        F.col("capped_mrr_eur").cast(money),
        rounded_share("current_mrr_eur", "base_mrr_eur").alias("nrr"),
        rounded_share("capped_mrr_eur", "base_mrr_eur").alias("grr"))
        .orderBy("lag_months", "month_year"))


def run_net_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month and year-over-year revenue retention from the folder's invoices."""
    ensure_utc(spark)
    return net_revenue_retention(read_table(spark, data_dir, "invoices"))


# Revenue retention at lags 1 and 12 in DuckDB SQL, a check of ``net_revenue_retention``.
NET_REVENUE_RETENTION_SQL = f"""
WITH lines AS (
  SELECT DISTINCT {q.utc_day('invoice_ts')} AS day, customer_id, total, currency
  FROM invoices WHERE {q.PAID_SUBSCRIPTION} AND customer_id IS NOT NULL
), cm AS (
  SELECT year(day) * 12 + month(day) - 1 AS m, customer_id,
         coalesce(CAST(round(sum({q.eur_value()}), 2) AS DECIMAL(38,2)), 0) AS mrr
  FROM lines GROUP BY 1, 2
), base AS (
  SELECT b.customer_id, b.m AS base_m, b.mrr AS base_mrr, l.lag AS lag_months, b.m + l.lag AS m
  FROM cm b, (VALUES (1), (12)) l(lag) WHERE b.mrr > 0
), j AS (
  SELECT base.*, coalesce(cm.mrr, 0) AS now_mrr
  FROM base LEFT JOIN cm ON cm.m = base.m AND cm.customer_id = base.customer_id
  WHERE base.m <= (SELECT max(m) FROM cm)
), per AS (
  SELECT m, lag_months, base_m, count(*) AS base_customers, count(*) FILTER (WHERE now_mrr > 0) AS retained,
         sum(base_mrr) AS base_mrr_eur, sum(now_mrr) AS current_mrr_eur,
         sum(least(now_mrr, base_mrr)) AS capped_mrr_eur
  FROM j GROUP BY 1, 2, 3
)
SELECT strftime(make_date(CAST(floor(m / 12) AS INTEGER), CAST(m % 12 + 1 AS INTEGER), 1), '%Y-%m') AS month_year,
       CAST(lag_months AS INTEGER) AS lag_months,
       strftime(make_date(CAST(floor(base_m / 12) AS INTEGER), CAST(base_m % 12 + 1 AS INTEGER), 1), '%Y-%m')
         AS base_month,
       CAST(base_customers AS BIGINT) AS base_customers, CAST(retained AS BIGINT) AS retained_customers,
       CAST(base_mrr_eur AS DECIMAL(38,2)) AS base_mrr_eur, CAST(current_mrr_eur AS DECIMAL(38,2)) AS current_mrr_eur,
       CAST(capped_mrr_eur AS DECIMAL(38,2)) AS capped_mrr_eur,
       CAST({q.round_div('current_mrr_eur', 'base_mrr_eur', 4)} AS DECIMAL(10,4)) AS nrr,
       CAST({q.round_div('capped_mrr_eur', 'base_mrr_eur', 4)} AS DECIMAL(10,4)) AS grr
FROM per ORDER BY lag_months, month_year
"""
