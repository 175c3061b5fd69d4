"""Trial conversion: DuckDB SQL from raw payment times, and the window edges on built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import check_against_sql
from conftest import duckdb_tables
from subrev.plans import conversion as cv
from subrev.sources.tables import INVOICES_SCHEMA

SUBS_SCHEMA = ("subscription_id string, customer_id string, plan string, billing_interval string, "
               "quantity int, unit_amount decimal(18,2), currency string, status string, "
               "started_at timestamp, trial_end timestamp, canceled_at timestamp")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = check_against_sql(cv.run_trial_conversion(spark, data_dir), duckdb_tables(data_dir),
                             cv.TRIAL_CONVERSION_SQL, ordered=True)
    assert rows


def _ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def _sub(sid, trial_end):
    start = _ts("2024-01-01T00:00:00")
    return (sid, "c", "p", "month", 1, Decimal("10.00"), "eur", "active", start,
            None if trial_end is None else _ts(trial_end), None)


def _paid(i, sid, when, total="10.00"):
    t = _ts(when)
    values = {f.name: None for f in INVOICES_SCHEMA.fields}
    values.update(invoice_id=f"i{i}", customer_id="c", invoice_ts=t, total=Decimal(total), currency="eur",
                  paid=True, paid_at_utc=t, subscription=sid, status="paid", amount_due=Decimal(total),
                  amount_paid=Decimal(total), billing_reason="subscription_cycle", exported_at=t)
    return tuple(values[f.name] for f in INVOICES_SCHEMA.fields)


def test_window_edges(spark):
    # Made-up subscriptions whose trials end on 31 January 2024 at 10:00; the
    # window closes on 29 February 2024 at 10:00.
    end = "2024-01-31T10:00:00"
    subs = [_sub("a", end), _sub("b", end), _sub("c", end), _sub("d", end), _sub("e", end),
            _sub("f", None)]
    invoices = [
        _paid(1, "a", "2024-01-31T09:00:00"),            # before the trial end: does not count
        _paid(2, "a", "2024-02-29T10:00:00"),            # exactly at the window end: converts
        _paid(3, "b", "2024-01-31T11:00:00"),            # same day, after the trial end: converts
        _paid(4, "c", "2024-02-29T10:00:01"),            # one second late: pays later
        _paid(5, "e", "2024-02-10T00:00:00", "0.00"),    # zero total: not a payment
        _paid(6, "f", "2024-02-01T00:00:00"),            # no trial: not counted
    ]
    out = cv.trial_outcomes(spark.createDataFrame(subs, SUBS_SCHEMA),
                            spark.createDataFrame(invoices, INVOICES_SCHEMA)).collect()
    got = {r.subscription_id: (r.converted, r.paid_after_window) for r in out}
    assert got == {"a": (True, False), "b": (True, False), "c": (False, True),
                   "d": (False, False), "e": (False, False)}
    summary = cv.trial_conversion(spark.createDataFrame(subs, SUBS_SCHEMA),
                                  spark.createDataFrame(invoices, INVOICES_SCHEMA)).collect()
    # The rows end on 29 February, before 1 March, so January's window is not complete.
    assert [(r.trial_end_month, r.trials, r.converted, r.converted_later, r.never_paid, r.conversion_rate,
             r.window_complete) for r in summary] == [("2024-01", 5, 2, 1, 2, Decimal("0.4000"), False)]
