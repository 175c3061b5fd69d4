"""Refreshing the core report tables: outcomes, reruns and a failing report."""

from __future__ import annotations

import pytest

from conftest import duckdb_tables
from compare import check_against_sql
from subrev.plans import refresh
from subrev.sources import load_table, read_table


def _rows(df):
    return sorted(df.collect(), key=repr)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_refresh_matches_sql_and_reruns_the_same(spark, request, scratch, folder):
    data_dir = request.getfixturevalue(folder)
    inv, cust = read_table(spark, data_dir, "invoices"), read_table(spark, data_dir, "customers")
    root = f"{scratch}/refresh-{folder}"
    first = refresh.refresh_billing_reports(inv, cust, root)
    check_against_sql(first, duckdb_tables(data_dir), refresh.REFRESH_BILLING_REPORTS_SQL,
                      tol=0, ordered=False)
    tables = {n: _rows(load_table(spark, n, root)) for n, _ in
              refresh.report_builders(inv, cust, root)}
    second = refresh.refresh_billing_reports(inv, cust, root)
    assert _rows(second) == _rows(first)
    for name, rows in tables.items():
        assert _rows(load_table(spark, name, root)) == rows


def test_failing_report_is_recorded_and_others_run(spark, small_dir, scratch):
    inv = read_table(spark, small_dir, "invoices")
    broken = read_table(spark, small_dir, "customers").drop("created_utc")
    out = {r.report_name: (r.status, r.row_count) for r in
           refresh.refresh_billing_reports(inv, broken, f"{scratch}/refresh-broken").collect()}
    assert out["cohort_retention"] == ("failed", None)
    assert out["monthly_mrr"][0] == out["daily_mrr"][0] == "written"
    assert out["significant_mrr_changes"][0] == "written"
    assert len(out) == 5
