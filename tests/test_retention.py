"""Net and gross revenue retention: DuckDB SQL on the data folders and a hand-worked case."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import check_against_sql
from conftest import duckdb_tables
from subrev.plans import retention as rt
from subrev.sources.tables import INVOICES_SCHEMA


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = check_against_sql(rt.run_net_revenue_retention(spark, data_dir), duckdb_tables(data_dir),
                             rt.NET_REVENUE_RETENTION_SQL, ordered=True)
    assert rows


def _invoice(i, cust, month, total, currency="eur"):
    when = dt.datetime(2024, month, 10, tzinfo=dt.timezone.utc)
    values = {f.name: None for f in INVOICES_SCHEMA.fields}
    values.update(invoice_id=f"i{i}", customer_id=cust, invoice_ts=when, total=Decimal(total),
                  currency=currency, paid=True, paid_at_utc=when, subscription="s", status="paid",
                  amount_due=Decimal(total), amount_paid=Decimal(total),
                  billing_reason="subscription_cycle", exported_at=when)
    return tuple(values[f.name] for f in INVOICES_SCHEMA.fields)


def test_expansion_churn_and_new_customers(spark):
    # Made-up invoices: a expands from 100 to 150, b churns, c is new in
    # February, d pays only in an unknown currency, which counts as 0.
    rows = [_invoice(1, "a", 1, "100.00"), _invoice(2, "a", 2, "150.00"),
            _invoice(3, "b", 1, "100.00"), _invoice(4, "c", 2, "50.00"),
            _invoice(5, "d", 1, "70.00", "gbp")]
    out = rt.net_revenue_retention(spark.createDataFrame(rows, INVOICES_SCHEMA), lags=[1]).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.month_year, r.lag_months, r.base_month) == ("2024-02", 1, "2024-01")
    assert (r.base_customers, r.retained_customers) == (2, 1)
    assert (r.base_mrr_eur, r.current_mrr_eur, r.capped_mrr_eur) == (
        Decimal("200.00"), Decimal("150.00"), Decimal("100.00"))
    assert (r.nrr, r.grr) == (Decimal("0.7500"), Decimal("0.5000"))
