"""Churn propensity: exact panel features, a learnable pattern and scoring of current customers."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from conftest import duckdb_tables
from subrev.plans import propensity as pr
from subrev.plans.duckdb_sql import PAID_SUBSCRIPTION, eur_value, utc_day
from subrev.sources import read_table
from subrev.sources.tables import INVOICES_SCHEMA

# Brute force of the label and the history features of the panel.
PANEL_SQL = f"""
WITH lines AS (SELECT DISTINCT {utc_day('invoice_ts')} AS day, customer_id, total, currency
               FROM invoices WHERE {PAID_SUBSCRIPTION} AND customer_id IS NOT NULL),
months AS (SELECT customer_id, year(day) * 12 + month(day) - 1 AS m
           FROM lines GROUP BY 1, 2),
bounds AS (SELECT max(m) AS last_m FROM months)
SELECT a.customer_id, a.m,
       a.m - (SELECT min(m) FROM months b WHERE b.customer_id = a.customer_id) AS tenure,
       (SELECT count(*) FROM months b WHERE b.customer_id = a.customer_id AND b.m <= a.m) AS paying,
       coalesce(a.m - (SELECT max(m) FROM months b WHERE b.customer_id = a.customer_id AND b.m < a.m) - 1, 0)
         AS gap,
       CASE WHEN a.m = (SELECT last_m FROM bounds) THEN NULL
            ELSE NOT EXISTS (SELECT 1 FROM months b WHERE b.customer_id = a.customer_id AND b.m = a.m + 1)
       END AS churned_next
FROM months a
"""


def test_panel_matches_brute_force(spark, odd_dir):
    panel = pr.churn_panel(read_table(spark, odd_dir, "invoices"))
    got = sorted((r.customer_id, r.m, int(r.tenure_months), int(r.paying_months), int(r.gap_before),
                  r.churned_next) for r in panel.collect())
    want = sorted(tuple(r) for r in duckdb_tables(odd_dir).execute(PANEL_SQL).fetchall())
    assert got == want


def test_panel_revenue_matches_brute_force(spark, odd_dir):
    sql = f"""
    SELECT customer_id, year(day) * 12 + month(day) - 1 AS m, coalesce(sum({eur_value()}), 0)
    FROM (SELECT DISTINCT {utc_day('invoice_ts')} AS day, customer_id, total, currency
          FROM invoices WHERE {PAID_SUBSCRIPTION} AND customer_id IS NOT NULL) GROUP BY 1, 2
    """
    want = {(c, m): float(v) for c, m, v in duckdb_tables(odd_dir).execute(sql).fetchall()}
    panel = pr.churn_panel(read_table(spark, odd_dir, "invoices")).collect()
    assert len(panel) == len(want)
    for r in panel:
        assert math.isclose(r.log_revenue, math.log1p(max(want[(r.customer_id, r.m)], 0.0)), rel_tol=1e-9)


def _invoice(i, cust, month, total):
    when = dt.datetime(2024 + (month - 1) // 12, (month - 1) % 12 + 1, 3, tzinfo=dt.timezone.utc)
    values = {f.name: None for f in INVOICES_SCHEMA.fields}
    values.update(invoice_id=f"i{i}", customer_id=cust, invoice_ts=when, total=Decimal(total),
                  currency="eur", paid=True, paid_at_utc=when, subscription="s", status="paid",
                  amount_due=Decimal(total), amount_paid=Decimal(total),
                  billing_reason="subscription_cycle", exported_at=when)
    return tuple(values[f.name] for f in INVOICES_SCHEMA.fields)


def _pattern(spark):
    rows, i = [], 0
    # Made-up customers: steady payers pay every month of 2024; skippers pay
    # every other month, so after each of their payments they miss a month.
    for c in range(30):
        for m in range(1, 13):
            i += 1
            rows.append(_invoice(i, f"steady{c:02d}", m, f"{50 + c}.00"))
    for c in range(30):
        for m in range(1 + c % 2, 13, 2):
            i += 1
            rows.append(_invoice(i, f"skip{c:02d}", m, f"{50 + c}.00"))
    return spark.createDataFrame(rows, INVOICES_SCHEMA)


def test_model_learns_a_clear_pattern(spark):
    panel = pr.churn_panel(_pattern(spark))
    ev = pr.evaluate_churn_model(panel).first()
    assert ev.holdout_month == "2024-11"
    assert ev.rows == 45 and ev.churners == 15
    assert ev.auc > 0.95


def test_scores_every_customer_of_the_last_month(spark):
    scored = {r.customer_id: r for r in pr.churn_propensity(_pattern(spark)).collect()}
    # Steady payers and the skippers that paid in December are the current customers.
    assert set(scored) == {f"steady{c:02d}" for c in range(30)} | {f"skip{c:02d}" for c in range(1, 30, 2)}
    assert {r.month_year for r in scored.values()} == {"2024-12"}
    steady = max(scored[f"steady{c:02d}"].churn_probability for c in range(30))
    skip = min(scored[f"skip{c:02d}"].churn_probability for c in range(1, 30, 2))
    assert steady < 0.5 < skip


def test_job_on_billing_data(spark, small_dir):
    out = pr.run_churn_propensity_model(spark, small_dir).collect()
    assert out
    assert all(0.0 <= r.churn_probability <= 1.0 for r in out)
    assert len({r.customer_id for r in out}) == len(out)
    assert len({r.month_year for r in out}) == 1
