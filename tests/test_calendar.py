"""Calendar reports against DuckDB, plus properties of the gapless series."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import duckdb_tables
from compare import check_against_sql
from subrev.operators.lines import revenue_lines
from subrev.plans import calendar, mrr
from subrev.sources import read_table

CASES = {
    "invoice_date_spine": (calendar.run_invoice_date_spine, calendar.INVOICE_DATE_SPINE_SQL, True),
    "customer_day_grid": (calendar.run_customer_day_grid, calendar.CUSTOMER_DAY_GRID_SQL, False),
    "gapless_daily_mrr": (calendar.run_gapless_daily_mrr, calendar.GAPLESS_DAILY_MRR_SQL, True),
    "mrr_moving_average": (calendar.run_mrr_moving_average, calendar.MRR_MOVING_AVERAGE_SQL, True),
    "customer_mrr_at_date": (calendar.run_customer_mrr_at_date, calendar.CUSTOMER_MRR_AT_DATE_SQL, False),
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_calendar_matches_sql(spark, request, name, folder):
    job, sql, ordered = CASES[name]
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), duckdb_tables(data_dir), sql, tol=1e-9, ordered=ordered)


def test_gapless_agrees_with_daily_on_days_with_lines(spark, small_dir):
    inv = read_table(spark, small_dir, "invoices")
    cols = ["date", "total_customers", "arpu_eur", "mrr_eur"]
    daily = mrr.daily_mrr(inv).select(cols)
    gapless = calendar.gapless_daily_mrr(inv).select(cols)
    assert daily.exceptAll(gapless).count() == 0


def test_empty_invoices_give_empty_spine(spark, small_dir):
    inv = read_table(spark, small_dir, "invoices").limit(0)
    assert calendar.invoice_date_spine(inv).count() == 0
    assert calendar.gapless_daily_mrr(inv).count() == 0


def test_customer_mrr_on_any_dates_equals_a_sum_over_lines(spark, small_dir):
    invoices, customers = (read_table(spark, small_dir, t) for t in ("invoices", "customers"))
    dates = [dt.date(2024, 3, 31), dt.date(2024, 3, 30), dt.date(2024, 2, 29), dt.date(2025, 7, 14), dt.date(1999, 1, 1)]
    starts = [dt.date(2024, 2, 29), dt.date(2024, 2, 29), dt.date(2024, 1, 29), dt.date(2025, 6, 14), dt.date(1998, 12, 1)]
    lines = [(r["customer_id"], r["day"], r["revenue_eur"]) for r in revenue_lines(invoices).collect()]
    got = {(r["as_of_date"], r["customer_id"]): r["mrr_eur"] for r in calendar.customer_mrr_at_date(customers, invoices, dates).collect()}
    ids = {r[0] for r in customers.select("customer_id").collect()}
    assert set(got) == {(d, i) for d in dates for i in ids}
    want = dict.fromkeys(got, 0)
    for d, start in zip(dates, starts):
        for i, day, eur in lines:
            if i in ids and start < day <= d:
                want[d, i] = [*(want[d, i] or []), eur]
    total = lambda v: v and (sum(x for x in v if x is not None) if any(x is not None for x in v) else None)
    assert got == {k: total(v) for k, v in want.items()} and any(got.values())
