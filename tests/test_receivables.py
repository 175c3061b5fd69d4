"""Receivables and change-feed reports against DuckDB, and the exact median operator."""

from __future__ import annotations

import random

import pytest

from conftest import duckdb_tables
from compare import check_against_sql
from subrev.operators.quantiles import exact_lower_quantile
from subrev.plans import receivables as rv

CASES = {
    "receivables_aging": (rv.run_receivables_aging, rv.RECEIVABLES_AGING_SQL, True),
    "days_to_pay": (rv.run_days_to_pay, rv.DAYS_TO_PAY_SQL, True),
    "payment_failure_rate": (rv.run_payment_failure_rate, rv.PAYMENT_FAILURE_RATE_SQL, True),
    "dunning_recovery": (rv.run_dunning_recovery, rv.DUNNING_RECOVERY_SQL, True),
    "apply_invoice_updates": (rv.run_apply_invoice_updates, rv.APPLY_INVOICE_UPDATES_SQL, False),
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_receivables_match_sql(spark, request, name, folder):
    job, sql, ordered = CASES[name]
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), duckdb_tables(data_dir), sql, tol=1e-9, ordered=ordered)


def test_exact_lower_quantile_matches_sorting(spark):
    rng = random.Random(7)
    rows = []
    for g in range(5):
        n = rng.randint(1, 300)
        # Repeated values and a wide spread, so some bins hold many equal values.
        rows += [(g, float(rng.choice([0.0, 0.0, rng.uniform(-5, 60)]))) for _ in range(n)]
    rows.append((9, None))
    df = spark.createDataFrame(rows, "g int, v double")
    for q in (0.01, 0.5, 0.9, 1.0):
        got = {r["g"]: r["x"] for r in exact_lower_quantile(df, ["g"], "v", q, 0.25, "x").collect()}
        for g in range(5):
            vals = sorted(v for k, v in rows if k == g and v is not None)
            import math
            assert got[g] == vals[math.ceil(q * len(vals)) - 1]
        assert 9 not in got
