"""Every report with a SQL statement of its result, compared with DuckDB.

Each report runs through its ``(spark, data_dir)`` job on the smallest
scale and on the folder of odd rows (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from conftest import duckdb_tables
from compare import check_against_sql
from subrev.plans import cohorts, mrr, quality, ranking, significance

CASES = {
    "monthly_mrr": (mrr.run_monthly_mrr, mrr.MONTHLY_MRR_SQL, True),
    "daily_mrr": (mrr.run_daily_mrr, mrr.DAILY_MRR_SQL, True),
    "significant_mrr_changes": (significance.run_significant_mrr_changes,
                                significance.SIGNIFICANT_MRR_CHANGES_SQL, True),
    "zscore_window_sweep": (significance.run_zscore_window_sweep,
                            significance.ZSCORE_WINDOW_SWEEP_SQL, True),
    "significant_changes_by_currency": (significance.run_significant_changes_by_currency,
                                        significance.SIGNIFICANT_CHANGES_BY_CURRENCY_SQL, False),
    "cohort_retention": (cohorts.run_cohort_retention, cohorts.COHORT_RETENTION_SQL, True),
    "cohort_by_segment": (cohorts.run_cohort_by_segment, cohorts.COHORT_BY_SEGMENT_SQL, False),
    "cohort_retention_rate": (cohorts.run_cohort_retention_rate, cohorts.COHORT_RETENTION_RATE_SQL, True),
    "paid_conversion": (cohorts.run_paid_conversion, cohorts.PAID_CONVERSION_SQL, True),
    "new_customer_growth": (cohorts.run_new_customer_growth, cohorts.NEW_CUSTOMER_GROWTH_SQL, True),
    "cohort_revenue_matrix": (cohorts.run_cohort_revenue_matrix, cohorts.COHORT_REVENUE_MATRIX_SQL, True),
    "top_customers": (ranking.run_top_customers, ranking.TOP_CUSTOMERS_SQL, True),
    "top_customers_total_revenue": (ranking.run_top_customers_total_revenue,
                                    ranking.TOP_CUSTOMERS_TOTAL_REVENUE_SQL, True),
    "top_customers_by_segment": (ranking.run_top_customers_by_segment,
                                 ranking.TOP_CUSTOMERS_BY_SEGMENT_SQL, False),
    "customer_monthly_mrr": (ranking.run_customer_monthly_mrr, ranking.CUSTOMER_MONTHLY_MRR_SQL, True),
    "top_customers_by_month": (ranking.run_top_customers_by_month, ranking.TOP_CUSTOMERS_BY_MONTH_SQL, True),
    "revenue_concentration": (ranking.run_revenue_concentration, ranking.REVENUE_CONCENTRATION_SQL, True),
    "payment_consistency": (quality.run_payment_consistency, quality.PAYMENT_CONSISTENCY_SQL, False),
    "due_date_anomalies": (quality.run_due_date_anomalies, quality.DUE_DATE_ANOMALIES_SQL, False),
    "accepted_currency_values": (quality.run_accepted_currency_values,
                                 quality.ACCEPTED_CURRENCY_VALUES_SQL, False),
    "orphan_invoices": (quality.run_orphan_invoices, quality.ORPHAN_INVOICES_SQL, True),
    "duplicate_invoice_report": (quality.run_duplicate_invoice_report,
                                 quality.DUPLICATE_INVOICE_REPORT_SQL, True),
    "quarantine_invalid_invoices": (quality.run_quarantine_invalid_invoices,
                                    quality.QUARANTINE_INVALID_INVOICES_SQL, False),
    "customer_quality_checks": (quality.run_customer_quality_checks,
                                quality.CUSTOMER_QUALITY_CHECKS_SQL, False),
    "fx_rate_coverage": (quality.run_fx_rate_coverage, quality.FX_RATE_COVERAGE_SQL, True),
    "late_invoice_report": (quality.run_late_invoice_report, quality.LATE_INVOICE_REPORT_SQL, True),
}


@pytest.fixture(scope="module")
def connections(small_dir, odd_dir):
    return {"small_dir": duckdb_tables(small_dir), "odd_dir": duckdb_tables(odd_dir)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, request, connections, name, folder):
    job, sql, ordered = CASES[name]
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), connections[folder], sql, tol=1e-6, ordered=ordered)
