"""Revenue recognition against day-by-day SQL and built invoices."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import check_against_sql
from conftest import duckdb_tables
from subrev.plans.recognition import REVENUE_RECOGNITION_SCHEDULE_SQL, revenue_recognition_schedule, run_revenue_recognition_schedule
from subrev.sources.tables import INVOICES_SCHEMA


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_schedule_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = check_against_sql(run_revenue_recognition_schedule(spark, data_dir), duckdb_tables(data_dir), REVENUE_RECOGNITION_SCHEDULE_SQL, ordered=True)
    assert rows[-1]["deferred_eur"] == 0


def test_amounts_are_spread_by_days_and_add_up(spark):
    day = lambda text: dt.datetime.fromisoformat(text)
    def invoice(i, at, total, start=None, end=None, currency="eur", exported="2024-01-01"):
        values = {"invoice_id": i, "invoice_ts": day(at), "total": Decimal(total), "currency": currency, "paid": True, "paid_at_utc": day(at),
                  "subscription": "s", "period_start": start and day(start), "period_end": end and day(end), "exported_at": day(exported)}
        return tuple(values.get(c) for c in INVOICES_SCHEMA.names)
    rows = [invoice("a", "2024-01-31", "100.00", "2024-01-31", "2024-03-02"),  # 1, 29 and 1 of 31 days
            invoice("b", "2024-01-05", "10.00"), invoice("c", "2024-05-09", "1.00", "2024-05-09", "2024-05-09"),
            invoice("d", "2024-02-01", "7.00", currency="gbp"), invoice("a", "2023-12-01", "999.00", exported="2023-12-02")]
    got = revenue_recognition_schedule(spark.createDataFrame(rows, INVOICES_SCHEMA)).collect()
    assert [(r[0], *map(float, r[1:])) for r in got] == [
        ("2024-01", 110.0, 13.23, 96.77), ("2024-02", 0.0, 93.54, 3.23), ("2024-03", 0.0, 3.23, 0.0), ("2024-04", 0.0, 0.0, 0.0), ("2024-05", 1.0, 1.0, 0.0)]
    assert revenue_recognition_schedule(spark.createDataFrame([], INVOICES_SCHEMA)).count() == 0
