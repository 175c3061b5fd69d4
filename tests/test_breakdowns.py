"""MRR breakdowns and counting variants against DuckDB."""

from __future__ import annotations

import pytest

from conftest import duckdb_tables
from compare import check_against_sql
from subrev.plans import breakdowns as b

CASES = {
    "mrr_by_currency": (b.run_mrr_by_currency, b.MRR_BY_CURRENCY_SQL, False),
    "mrr_by_coupon": (b.run_mrr_by_coupon, b.MRR_BY_COUPON_SQL, False),
    "mrr_by_plan": (b.run_mrr_by_plan, b.MRR_BY_PLAN_SQL, False),
    "mrr_by_segment": (b.run_mrr_by_segment, b.MRR_BY_SEGMENT_SQL, False),
    "total_revenue": (b.run_total_revenue, b.TOTAL_REVENUE_SQL, True),
    "dated_currency_mrr": (b.run_dated_currency_mrr, b.DATED_CURRENCY_MRR_SQL, True),
    "normalized_mrr": (b.run_normalized_mrr, b.NORMALIZED_MRR_SQL, True),
    "monthly_mrr_by_invoice": (b.run_monthly_mrr_by_invoice, b.MONTHLY_MRR_BY_INVOICE_SQL, True),
    "monthly_mrr_as_of_close": (b.run_monthly_mrr_as_of_close, b.MONTHLY_MRR_AS_OF_CLOSE_SQL, True),
    "contracted_mrr_snapshot": (b.run_contracted_mrr_snapshot, b.CONTRACTED_MRR_SNAPSHOT_SQL, True),
    "arr_by_plan": (b.run_arr_by_plan, b.ARR_BY_PLAN_SQL, False),
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_breakdown_matches_sql(spark, request, name, folder):
    job, sql, ordered = CASES[name]
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), duckdb_tables(data_dir), sql, tol=1e-9, ordered=ordered)
