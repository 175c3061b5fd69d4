"""Sketch-based estimates checked against exact counts and ranks."""

from __future__ import annotations

import math

import pytest

from conftest import duckdb_tables
from subrev.plans import estimates as est
from subrev.plans.duckdb_sql import PAID_SUBSCRIPTION, eur_value, utc_day
from subrev.sources import read_table

EXACT_DAILY = f"""
SELECT {utc_day('invoice_ts')} AS date, count(DISTINCT customer_id) AS exact
FROM invoices WHERE {PAID_SUBSCRIPTION} GROUP BY 1
"""


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_daily_active_within_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r[0]: r[1] for r in est.run_approx_daily_active_customers(spark, data_dir).collect()}
    exact = {r[0]: r[1] for r in duckdb_tables(data_dir).execute(EXACT_DAILY).fetchall()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        if n <= 100:
            assert got[day] == n, day
        else:
            assert abs(got[day] - n) <= 0.05 * n, day


def test_repeated_rows_do_not_raise_estimate(spark, small_dir):
    inv = read_table(spark, small_dir, "invoices")
    once = sorted(est.approx_daily_active_customers(inv).collect())
    twice = sorted(est.approx_daily_active_customers(inv.unionAll(inv)).collect())
    assert once == twice


def test_sketch_rollup_counts_month_customers(spark, small_dir):
    inv = read_table(spark, small_dir, "invoices")
    months = {r[0]: r[1] for r in est.monthly_active_customers(est.daily_active_sketches(inv)).collect()}
    exact = dict(duckdb_tables(small_dir).execute(f"""
        SELECT strftime({utc_day('invoice_ts')}, '%Y-%m'), count(DISTINCT customer_id)
        FROM invoices WHERE {PAID_SUBSCRIPTION} GROUP BY 1""").fetchall())
    assert months == exact


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_quantiles_rank_within_one_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    populations = {}
    for r in duckdb_tables(data_dir).execute("""
            WITH lines AS (SELECT DISTINCT """ + utc_day("invoice_ts") + """ AS day, customer_id,
                                  total, currency FROM invoices WHERE """ + PAID_SUBSCRIPTION + """)
            SELECT strftime(day, '%Y-%m'), customer_id, round(sum(""" + eur_value() + """), 2) AS v
            FROM lines WHERE customer_id IS NOT NULL GROUP BY 1, 2""").fetchall():
        if r[2] is not None:
            populations.setdefault(r[0], []).append(float(r[2]))
    rows = est.run_approx_customer_revenue_quantiles(spark, data_dir).collect()
    assert {r.month_year for r in rows} == set(populations)
    for r in rows:
        values = sorted(populations[r.month_year])
        n = len(values)
        assert r.customers == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in zip(est.QUANTILES, (r.p50_eur, r.p90_eur, r.p99_eur)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - float(got)) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r.month_year, q)
