"""Unusual daily MRR changes: a rolling z-score test of day-to-day changes.

The frame is the change itself and the six changes before it (rows, not
calendar days), and a change is flagged when its absolute z-score exceeds
1.96.  With a frame of n rows no score can exceed (n - 1) / sqrt(n), so short
frames can never flag anything; 1.96 is a threshold, not a 95% test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subrev.operators.lines import revenue_lines
from subrev.operators.periods import period_metrics
from subrev.operators.rolling import significant_changes
from subrev.plans import duckdb_sql as q
from subrev.plans.mrr import DAILY_MRR_TABLE, build_daily_mrr_table
from subrev.plans.staging import source_root
from subrev.session import ensure_utc
from subrev.sources import load_table, read_table, table_exists

SWEEP_WINDOWS = (1, 3, 7, 14, 30)


def significant_mrr_changes(daily: DataFrame, window: int = 7, min_periods: int | None = None,
                            threshold: float = 1.96) -> DataFrame:
    """Flag days of a daily MRR series (``date``, ``mrr_eur``) with unusual changes."""
    return (significant_changes(daily.select("date", "mrr_eur"), "date", "mrr_eur", window,
                                min_periods, threshold)
            .orderBy("date"))


def significant_changes_from_store(spark: SparkSession, invoices: DataFrame | None = None,
                                   root: str | None = None, **kwargs) -> DataFrame:
    """Test the stored ``daily_mrr`` table; build and store it first if it is missing."""
    if table_exists(spark, DAILY_MRR_TABLE, root):
        daily = load_table(spark, DAILY_MRR_TABLE, root)
    elif invoices is not None:
        daily = build_daily_mrr_table(invoices, root)
    else:
        raise ValueError("no stored daily_mrr table and no invoices to build it from")
    return significant_mrr_changes(daily, **kwargs)


def zscore_window_sweep(invoices: DataFrame, windows=SWEEP_WINDOWS,
                        threshold: float = 1.96) -> DataFrame:
    """The change test for several frame lengths; one row per (window, flagged date).

    Every branch starts from the same daily aggregation, whose shuffle Spark
    reuses, so the invoices are aggregated once.
    """
    daily = period_metrics(revenue_lines(invoices), "day").select("date", "mrr_eur")
    parts = [significant_changes(daily, "date", "mrr_eur", int(w), int(w), threshold)
             .select(F.lit(int(w)).alias("window"), "date", "mrr_change", "z_score_change")
             for w in windows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("window", "date")


def significant_changes_by_currency(invoices: DataFrame, window: int = 7,
                                    threshold: float = 1.96) -> DataFrame:
    """The change test run separately on each currency's daily MRR series."""
    lines = revenue_lines(invoices).withColumn("currency_code", F.lower("currency"))
    daily = period_metrics(lines, "day", by=["currency_code"])
    return (significant_changes(daily.select("currency_code", "date", "mrr_eur"), "date",
                                "mrr_eur", window, window, threshold, by=["currency_code"])
            .orderBy("currency_code", "date"))


def run_significant_mrr_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the daily MRR table stored for ``data_dir``, which is built first if there is none."""
    ensure_utc(spark)
    return significant_changes_from_store(spark, read_table(spark, data_dir, "invoices"), source_root(spark, data_dir))


def run_zscore_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return zscore_window_sweep(read_table(spark, data_dir, "invoices"))


def run_significant_changes_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return significant_changes_by_currency(read_table(spark, data_dir, "invoices"))


def _zscore_sql(window: int, key: str = "", window_col: str = "") -> str:
    part = f"PARTITION BY {key}" if key else ""
    key_sel = f"{key}, " if key else ""
    lines_key = f", lower(currency) AS {key}" if key else ""
    group_key = f"{key}, " if key else ""
    return f"""
WITH lines AS (
  SELECT DISTINCT {q.utc_day('invoice_ts')} AS day, customer_id, total, currency{lines_key}
  FROM invoices WHERE {q.PAID_SUBSCRIPTION}
), daily AS (
  SELECT {group_key}{q.day_label('day')} AS date, CAST(round(sum({q.eur_value()}), 2) AS DECIMAL(38,2)) AS mrr_eur
  FROM lines GROUP BY {group_key}{q.day_label('day')}
), changes AS (
  SELECT {key_sel}date, mrr_eur - lag(mrr_eur) OVER ({part} ORDER BY date) AS mrr_change FROM daily
), scored AS (
  SELECT {key_sel}date, mrr_change,
    count(mrr_change) OVER f AS n, avg(CAST(mrr_change AS DOUBLE)) OVER f AS m,
    stddev_samp(CAST(mrr_change AS DOUBLE)) OVER f AS sd
  FROM changes WHERE mrr_change IS NOT NULL
  WINDOW f AS ({part} ORDER BY date ROWS BETWEEN {window - 1} PRECEDING AND CURRENT ROW)
), z AS (
  SELECT {key_sel}date, CAST(mrr_change AS DECIMAL(38,2)) AS mrr_change,
    CASE WHEN n >= {window} AND sd <> 0 THEN (CAST(mrr_change AS DOUBLE) - m) / sd END AS z_score_change
  FROM scored
)
SELECT {window_col}{key_sel}date, mrr_change, z_score_change FROM z
WHERE abs(z_score_change) > 1.96
"""


# Flagged days of the daily MRR series in DuckDB SQL, a check of ``significant_mrr_changes``.
SIGNIFICANT_MRR_CHANGES_SQL = _zscore_sql(7) + "ORDER BY date"

# The same test per currency code in DuckDB SQL.
SIGNIFICANT_CHANGES_BY_CURRENCY_SQL = _zscore_sql(7, "currency_code") + "ORDER BY currency_code, date"

# The window sweep in DuckDB SQL: one block per window length.
ZSCORE_WINDOW_SWEEP_SQL = ("SELECT * FROM (" + " UNION ALL ".join(
    f"({_zscore_sql(w, window_col=f'CAST({w} AS INTEGER) AS \"window\", ')})" for w in SWEEP_WINDOWS)
    + ') ORDER BY "window", date')
