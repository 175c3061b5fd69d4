"""Customer profiles, invoice facts, payback, plan migrations and churn causes against SQL and built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import check_against_sql
from conftest import duckdb_tables
from subrev.plans import facts, lifecycle, movements, profiles
from subrev.sources.tables import CUSTOMERS_SCHEMA, INVOICES_SCHEMA

CASES = {
    "profile": (profiles.run_customer_billing_profile, profiles.CUSTOMER_BILLING_PROFILE_SQL),
    "facts": (facts.run_invoice_fact_table, facts.INVOICE_FACT_TABLE_SQL),
    "migrations": (movements.run_plan_migrations, movements.PLAN_MIGRATIONS_SQL),
    "causes": (movements.run_churn_causes, movements.CHURN_CAUSES_SQL),
    "payback": (lifecycle.run_channel_payback, lifecycle.CHANNEL_PAYBACK_SQL),
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, name, folder):
    job, sql = CASES[name]
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), duckdb_tables(data_dir), sql)


def _rows(schema, *rows):
    return [tuple(r.get(c) for c in schema.names) for r in rows]


def test_payback_takes_the_first_month_that_reaches_the_spend(spark):
    day = lambda m: dt.datetime(2024, m, 3)
    customers = spark.createDataFrame(_rows(
        CUSTOMERS_SCHEMA, *({"customer_id": c, "created_utc": day(m), "signup_channel": ch} for c, m, ch in
                            [("a", 2, " Ads"), ("b", 2, "ads"), ("c", 2, "organic"), ("d", 6, "ads"), ("e", 3, "events")])), CUSTOMERS_SCHEMA)
    invoices = spark.createDataFrame(_rows(
        INVOICES_SCHEMA, *({"customer_id": c, "invoice_ts": day(m), "total": Decimal(t), "currency": "eur", "paid": True, "paid_at_utc": day(m),
                            "subscription": "s"} for c, m, t in [("a", 1, 900), ("a", 2, 10), ("b", 4, 20), ("a", 5, 5), ("e", 3, 1)])), INVOICES_SCHEMA)
    spend = spark.createDataFrame([(1, dt.date(2024, 2, 1), "ADS", "x", Decimal(30), "eur"), (2, dt.date(2024, 3, 9), "events", "x", Decimal(9), "eur"),
                                   (3, dt.date(2024, 6, 9), "ads", "x", Decimal(-1), "eur")],
                                  "spend_id long, spend_date date, channel string, campaign string, amount decimal(18,2), currency string")
    got = {(r["month_year"], r["channel"]): (float(r["revenue_eur"]), r["payback_months"]) for r in lifecycle.channel_payback(spend, customers, invoices).collect()}
    assert got == {("2024-02", "ads"): (35.0, 2), ("2024-02", "organic"): (0.0, 0), ("2024-03", "events"): (1.0, None), ("2024-06", "ads"): (0.0, None)}


def test_causes_add_up_to_churn(spark, small_dir):
    causes = movements.run_churn_causes(spark, small_dir).groupBy("month_year").sum("churned_customers").collect()
    churned = {r["month_year"]: r["churned"] for r in lifecycle.run_churn_rate(spark, small_dir).collect()}
    assert dict(map(tuple, causes)) == {m: n for m, n in churned.items() if n}
