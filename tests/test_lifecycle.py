"""Lifecycle metrics against DuckDB, and the MRR bridge identity."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import duckdb_tables
from compare import check_against_sql
from subrev.plans import lifecycle as lc
from subrev.plans.ranking import customer_monthly_mrr
from subrev.sources import read_table
from subrev.sources.tables import INVOICES_SCHEMA

CASES = {
    "churn_rate": (lc.run_churn_rate, lc.CHURN_RATE_SQL, True),
    "lifetime_value": (lc.run_lifetime_value, lc.LIFETIME_VALUE_SQL, True),
    "ltv_to_cac": (lc.run_ltv_to_cac, lc.LTV_TO_CAC_SQL, True),
    "cac_by_channel": (lc.run_cac_by_channel, lc.CAC_BY_CHANNEL_SQL, True),
    "mrr_movements": (lc.run_mrr_movements, lc.MRR_MOVEMENTS_SQL, True),
    "saas_quick_ratio": (lc.run_saas_quick_ratio, lc.SAAS_QUICK_RATIO_SQL, True),
    "customer_tenure": (lc.run_customer_tenure, lc.CUSTOMER_TENURE_SQL, True),
    "coupon_customer_retention": (lc.run_coupon_customer_retention, lc.COUPON_CUSTOMER_RETENTION_SQL, True),
    "subscriptions_without_invoices": (lc.run_subscriptions_without_invoices,
                                       lc.SUBSCRIPTIONS_WITHOUT_INVOICES_SQL, True),
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_lifecycle_matches_sql(spark, request, name, folder):
    job, sql, ordered = CASES[name]
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), duckdb_tables(data_dir), sql, tol=1e-9, ordered=ordered)


def test_bridge_explains_every_change(spark, odd_dir):
    inv = read_table(spark, odd_dir, "invoices")
    mrr = (customer_monthly_mrr(inv).groupBy("month_year")
           .agg(F.sum(F.coalesce("mrr_eur", F.lit(0))).alias("mrr")))
    moves = lc.mrr_movements(inv).join(mrr, "month_year", "left").orderBy("month_year").collect()
    prev = 0
    for row in moves:
        now = row["mrr"] or 0
        parts = (row["new_eur"] + row["expansion_eur"] + row["contraction_eur"] + row["churned_eur"]
                 + row["reactivation_eur"])
        assert now - prev == parts, row["month_year"]
        prev = now


def _invoice(i, cust, month, total, paid=True):
    when = dt.datetime(2024, month, 10, tzinfo=dt.timezone.utc)
    values = {f.name: None for f in INVOICES_SCHEMA.fields}
    values.update(invoice_id=f"i{i}", customer_id=cust, invoice_ts=when, total=Decimal(total),
                  currency="eur", paid=paid, paid_at_utc=when if paid else None, subscription="s",
                  status="paid" if paid else "open", exported_at=when)
    return tuple(values[f.name] for f in INVOICES_SCHEMA.fields)


def test_quick_ratio_sides_and_months_without_losses(spark):
    # Made-up invoices: a pays 100, then 150 (expansion), skips March and
    # returns in April with 60 (reactivation); b is new in February with 40
    # and churns in March; c has only an unpaid invoice, which never counts.
    rows = [_invoice(1, "a", 1, "100.00"), _invoice(2, "a", 2, "150.00"), _invoice(3, "a", 4, "60.00"),
            _invoice(4, "b", 2, "40.00"), _invoice(5, "c", 3, "999.00", paid=False)]
    got = [(r.month_year, r.gained_eur, r.lost_eur, r.quick_ratio)
           for r in lc.saas_quick_ratio(spark.createDataFrame(rows, INVOICES_SCHEMA)).collect()]
    assert got == [
        ("2024-01", Decimal("100.00"), Decimal("0.00"), None),
        ("2024-02", Decimal("90.00"), Decimal("0.00"), None),
        ("2024-03", Decimal("0.00"), Decimal("190.00"), Decimal("0.00")),
        ("2024-04", Decimal("60.00"), Decimal("0.00"), None),
    ]
