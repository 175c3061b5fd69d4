"""Monthly and daily recurring revenue reports.

MRR of a period is the EUR value of its paid subscription revenue lines (see
``subrev.operators.lines``).  ARPU is MRR over the period's distinct paying
customers, and each growth column compares a period with the previous row of
the report, not the previous calendar period: days without lines are absent
from the daily report.  Invoices of customers missing from the customer
table count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subrev.operators.lines import revenue_lines
from subrev.operators.periods import DAY_GROWTH, MONTH_GROWTH, add_growth, period_metrics
from subrev.plans import duckdb_sql as q
from subrev.plans.staging import source_root
from subrev.session import ensure_utc
from subrev.sources import load_table, read_table, save_table

MONTHLY_COLUMNS = ["month_year", "total_customers", "arpu_eur", "mrr_eur", "mrr_mom_growth",
                   "total_customers_mom_growth", "arpu_mom_growth"]
DAILY_COLUMNS = ["date", "total_customers", "arpu_eur", "mrr_eur", "mrr_daily_growth",
                 "total_customers_daily_growth", "arpu_daily_growth"]
DAILY_MRR_TABLE = "daily_mrr"


def monthly_mrr(invoices: DataFrame, rates=None) -> DataFrame:
    """Active customers, ARPU and MRR per UTC month with month-over-month growth."""
    metrics = period_metrics(revenue_lines(invoices, rates=rates), "month")
    return add_growth(metrics, "month_year", MONTH_GROWTH).select(MONTHLY_COLUMNS).orderBy("month_year")


def daily_mrr(invoices: DataFrame, rates=None) -> DataFrame:
    """Active customers, ARPU and MRR per UTC day that has a line, with day-over-day growth."""
    metrics = period_metrics(revenue_lines(invoices, rates=rates), "day")
    return add_growth(metrics, "date", DAY_GROWTH).select(DAILY_COLUMNS).orderBy("date")


def build_daily_mrr_table(invoices: DataFrame, root: str | None = None) -> DataFrame:
    """Compute the daily report and store it as table ``daily_mrr``, replacing it."""
    spark = invoices.sparkSession
    save_table(daily_mrr(invoices), DAILY_MRR_TABLE, "overwrite", root)
    return load_table(spark, DAILY_MRR_TABLE, root).orderBy("date")


def run_monthly_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return monthly_mrr(read_table(spark, data_dir, "invoices"))


def run_daily_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return build_daily_mrr_table(read_table(spark, data_dir, "invoices"), source_root(spark, data_dir))


def _period_report_sql(label_fn, label: str, suffix: str) -> str:
    return f"""
WITH lines AS (
  SELECT DISTINCT {q.utc_day('invoice_ts')} AS day, customer_id, total, currency
  FROM invoices WHERE {q.PAID_SUBSCRIPTION}
), per_period AS (
  SELECT {label_fn('day')} AS {label}, count(DISTINCT customer_id) AS n,
         sum({q.eur_value()}) AS s
  FROM lines GROUP BY 1
), metrics AS (
  SELECT {label}, CAST(n AS BIGINT) AS total_customers,
         {q.round_div('s', 'n')} AS arpu_eur, CAST(round(s, 2) AS DECIMAL(38,2)) AS mrr_eur
  FROM per_period
)
SELECT {label}, total_customers, arpu_eur, mrr_eur,
  {q.growth('mrr_eur', f'lag(mrr_eur) OVER (ORDER BY {label})')} AS mrr_{suffix}_growth,
  {q.growth('total_customers', f'lag(total_customers) OVER (ORDER BY {label})')}
    AS total_customers_{suffix}_growth,
  {q.growth('arpu_eur', f'lag(arpu_eur) OVER (ORDER BY {label})')} AS arpu_{suffix}_growth
FROM metrics ORDER BY {label}
"""


# Monthly MRR report in DuckDB SQL, a check of ``monthly_mrr``.
MONTHLY_MRR_SQL = _period_report_sql(q.month_label, "month_year", "mom")

# Daily MRR report in DuckDB SQL, a check of ``daily_mrr``.
DAILY_MRR_SQL = _period_report_sql(q.day_label, "date", "daily")
