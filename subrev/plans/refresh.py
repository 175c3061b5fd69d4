"""Rebuild the five core reports as stored tables and report each outcome.

The reports are built in a fixed order: ``monthly_mrr``, ``daily_mrr``,
``cohort_retention``, ``top_customers`` and ``significant_mrr_changes``.
Each is written as a table of its own name, replacing earlier contents; the
significance test reads the ``daily_mrr`` table just written, so it always
describes the stored daily series.  A report that fails is recorded as
``failed`` and the others still run.  Spark's commit protocol makes each
overwrite all-or-nothing, so a failed report leaves its earlier table in
place, and a rerun writes the same tables and rows again.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from subrev.plans.cohorts import COHORT_RETENTION_SQL, cohort_retention
from subrev.plans.mrr import (DAILY_MRR_SQL, DAILY_MRR_TABLE, MONTHLY_MRR_SQL, daily_mrr,
                              monthly_mrr)
from subrev.plans.ranking import TOP_CUSTOMERS_SQL, top_customers
from subrev.plans.significance import SIGNIFICANT_MRR_CHANGES_SQL, significant_mrr_changes
from subrev.plans.staging import source_root
from subrev.session import ensure_utc
from subrev.sources import load_table, read_table, save_table

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = T.StructType([
    T.StructField("report_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def report_builders(invoices: DataFrame, customers: DataFrame,
                    root: str | None) -> list[tuple[str, Callable[[], DataFrame]]]:
    """The reports in build order, each as a function returning its DataFrame."""
    spark = invoices.sparkSession
    return [
        ("monthly_mrr", lambda: monthly_mrr(invoices)),
        (DAILY_MRR_TABLE, lambda: daily_mrr(invoices)),
        ("cohort_retention", lambda: cohort_retention(customers, invoices)),
        ("top_customers", lambda: top_customers(customers, invoices)),
        ("significant_mrr_changes",
         lambda: significant_mrr_changes(load_table(spark, DAILY_MRR_TABLE, root))),
    ]


def refresh_billing_reports(invoices: DataFrame, customers: DataFrame,
                            root: str | None = None) -> DataFrame:
    """Write every core report as a table under ``root``; one outcome row per report."""
    spark = invoices.sparkSession
    outcomes = []
    failed: set[str] = set()
    for name, build in report_builders(invoices, customers, root):
        try:
            if name == "significant_mrr_changes" and DAILY_MRR_TABLE in failed:
                raise RuntimeError("daily_mrr was not written in this run")
            save_table(build(), name, "overwrite", root, register=True)
            outcomes.append((name, "written", load_table(spark, name, root).count()))
        except Exception:
            log.exception("report %s failed", name)
            failed.add(name)
            outcomes.append((name, "failed", None))
    return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)


def run_refresh_billing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return refresh_billing_reports(read_table(spark, data_dir, "invoices"),
                                   read_table(spark, data_dir, "customers"),
                                   f"{source_root(spark, data_dir)}/reports")


def _refresh_sql() -> str:
    parts = [("monthly_mrr", MONTHLY_MRR_SQL), ("daily_mrr", DAILY_MRR_SQL),
             ("cohort_retention", COHORT_RETENTION_SQL), ("top_customers", TOP_CUSTOMERS_SQL),
             ("significant_mrr_changes", SIGNIFICANT_MRR_CHANGES_SQL)]
    return " UNION ALL ".join(
        f"SELECT '{name}' AS report_name, 'written' AS status, "
        f"(SELECT CAST(count(*) AS BIGINT) FROM ({sql}) r) AS row_count"
        for name, sql in parts) + " ORDER BY report_name"


# Outcome of a refresh on intact tables in DuckDB SQL: every report written,
# with the row count of its own check query.
REFRESH_BILLING_REPORTS_SQL = _refresh_sql()
