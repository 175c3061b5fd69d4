"""Stream jobs: results after restarts and replayed batches equal a batch computation.

The feeds below are made up for the tests.  Each is written as several files
into a folder; the jobs read one file per micro-batch, so every file is one
delivery.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from compare import assert_same_rows
from subrev.sources.tables import INVOICE_UPDATES_SCHEMA, INVOICES_SCHEMA
from subrev.streaming import events, exports

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def _ts(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def _event(eid, inv, etype, ets, recv, paid=None, paid_at=None, voided=None, total=None, status=None):
    return (eid, inv, etype, _ts(ets), _ts(recv), paid, None if paid_at is None else _ts(paid_at),
            None if voided is None else _ts(voided), None if total is None else Decimal(total), status)


# Deliveries in received_at order: redelivered copies, a copy within the same
# delivery, an event received two days late, and events of one invoice
# arriving out of event_ts order.
DELIVERIES = [
    [_event(1, "in_a", "invoice.created", 0, 0.1, paid=False, total="10.00", status="open"),
     _event(2, "in_a", "invoice.payment_failed", 1, 1.1, paid=False, status="open"),
     _event(2, "in_a", "invoice.payment_failed", 1, 1.2, paid=False, status="open"),
     _event(3, "in_b", "invoice.created", 2, 2.1, total="20.00", status="open")],
    [_event(1, "in_a", "invoice.created", 0, 5.0, paid=False, total="10.00", status="open"),
     _event(5, "in_a", "invoice.paid", 30, 30.5, paid=True, paid_at=30, status="paid"),
     _event(6, "in_b", "invoice.voided", 31, 31.5, voided=31, status="void")],
    [_event(4, "in_a", "invoice.paid", 3, 51.0, paid=True, paid_at=3, total="12.00"),
     _event(5, "in_a", "invoice.paid", 30, 52.0, paid=True, paid_at=30, status="paid"),
     _event(7, "in_c", "invoice.paid", 52, 52.5, paid=True, paid_at=52, total="5.00", status="paid"),
     _event(8, "in_c", "invoice.paid", 53, 53.5, paid=True, paid_at=53, status="paid")],
]


def _write_files(spark, rows_per_file, schema, folder, start=0):
    for i, rows in enumerate(rows_per_file, start):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/delivery_{i:03d}")


def _flat_feed(spark, folder, upto):
    """Write the first ``upto`` deliveries as Parquet files directly under ``folder``."""
    for i, rows in enumerate(DELIVERIES[:upto]):
        tmp = tempfile.mkdtemp(prefix="delivery-")
        spark.createDataFrame(rows, INVOICE_UPDATES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(tmp)
        part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
        target = f"{folder}/delivery_{i:03d}.parquet"
        if not os.path.exists(target):
            os.link(f"{tmp}/{part}", target)


def _expected_clean(deliveries):
    first = {}
    for rows in deliveries:
        for r in rows:
            if r[0] not in first or r[4] < first[r[0]][4]:
                first[r[0]] = r
    return list(first.values())


def _expected_state(deliveries):
    clean = _expected_clean(deliveries)
    out = []
    for inv in sorted({r[1] for r in clean}):
        evs = [r for r in clean if r[1] == inv]
        row = [inv]
        for idx in (5, 6, 7, 8, 9):
            carrying = [r for r in evs if r[idx] is not None]
            row.append(max(carrying, key=lambda r: (r[3], r[0]))[idx] if carrying else None)
        row += [len(evs), max(r[3] for r in evs)]
        out.append(tuple(row))
    return out


def _expected_daily(deliveries):
    clean = _expected_clean(deliveries)
    out = []
    for day in sorted({r[3].date() for r in clean}):
        evs = [r for r in clean if r[3].date() == day]
        paid = [r for r in evs if r[2] == "invoice.paid"]
        out.append((day, len(paid), sum(r[2] == "invoice.payment_failed" for r in evs),
                    sum(r[2] == "invoice.voided" for r in evs), len({r[1] for r in paid}),
                    sum(r[4] > r[3] + dt.timedelta(hours=24) for r in evs)))
    return out


def _drop_last_commit(checkpoint):
    """Forget that the last micro-batch finished, so the next start replays it."""
    commits = f"{checkpoint}/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="subrev-stream-")


def test_dedupe_resumes_and_replays_without_duplicates(spark, run_dir):
    feed = f"{run_dir}/feed"
    os.makedirs(feed)
    _flat_feed(spark, feed, 2)
    args = (spark, feed, f"{run_dir}/clean", f"{run_dir}/ck")
    first = events.dedupe_invoice_events(*args, max_files_per_trigger=1)
    assert_same_rows(first.collect(), _expected_clean(DELIVERIES[:2]))
    _flat_feed(spark, feed, 3)
    events.dedupe_invoice_events(*args, max_files_per_trigger=1)
    _drop_last_commit(f"{run_dir}/ck")
    result = events.dedupe_invoice_events(*args, max_files_per_trigger=1)
    assert result.columns == events.EVENT_COLUMNS
    assert_same_rows(result.collect(), _expected_clean(DELIVERIES))


def test_invoice_state_is_order_independent_and_replay_safe(spark, run_dir):
    feed = f"{run_dir}/feed"
    os.makedirs(feed)
    _flat_feed(spark, feed, 3)
    args = (spark, feed, f"{run_dir}/state", f"{run_dir}/ck")
    events.stream_invoice_state(*args, max_files_per_trigger=1)
    _drop_last_commit(f"{run_dir}/ck")
    result = events.stream_invoice_state(*args, max_files_per_trigger=1)
    assert result.columns == events.STATE_COLUMNS
    expected = _expected_state(DELIVERIES)
    assert_same_rows(result.collect(), expected)
    # The late event 4 (event_ts hour 3) must not override event 5's later payment time.
    in_a = [r for r in expected if r[0] == "in_a"][0]
    assert in_a[2] == _ts(30) and in_a[4] == Decimal("12.00") and in_a[5] == "paid" and in_a[6] == 4


def test_compacted_state_has_one_row_per_invoice_and_survives_replays(spark, run_dir):
    feed, state = f"{run_dir}/feed", f"{run_dir}/state"
    os.makedirs(feed)
    _flat_feed(spark, feed, 2)
    args = (spark, feed, state, f"{run_dir}/ck")
    events.stream_invoice_state(*args, max_files_per_trigger=1, compact_every=1)
    _flat_feed(spark, feed, 3)
    events.stream_invoice_state(*args, max_files_per_trigger=1, compact_every=1)
    assert len(os.listdir(f"{state}_snapshots")) == 2  # before the second and the third batch
    for upto in (2, 2, 1):  # again, or with less, changes nothing
        events.compact_invoice_state(spark, state, upto)
    snapshots = sorted(os.listdir(f"{state}_snapshots"))
    assert len(snapshots) == 3
    rows = spark.read.parquet(f"{state}_snapshots/{snapshots[-1]}")
    assert rows.count() == rows.select("invoice_id").distinct().count() == 3
    _drop_last_commit(f"{run_dir}/ck")
    result = events.stream_invoice_state(*args, max_files_per_trigger=1)
    assert_same_rows(result.collect(), _expected_state(DELIVERIES))


def test_daily_payment_counts_take_late_events(spark, run_dir):
    feed = f"{run_dir}/feed"
    os.makedirs(feed)
    _flat_feed(spark, feed, 2)
    args = (spark, feed, f"{run_dir}/log", f"{run_dir}/daily", f"{run_dir}/ck")
    events.stream_daily_payment_events(*args, max_files_per_trigger=1)
    _flat_feed(spark, feed, 3)
    events.stream_daily_payment_events(*args, max_files_per_trigger=1)
    _drop_last_commit(f"{run_dir}/ck")
    result = events.stream_daily_payment_events(*args, max_files_per_trigger=1)
    assert result.columns == events.DAILY_COLUMNS
    assert_same_rows(result.collect(), _expected_daily(DELIVERIES))


def _invoice(inv, exported_hours, total="9.99"):
    return (inv, "cus_1", T0, Decimal(total), "eur", True, T0, "sub_1", None, None, None, "paid",
            Decimal(total), Decimal(total), Decimal("0.00"), "subscription_cycle", None, None, None,
            _ts(exported_hours))


def test_export_stream_drops_exact_repeats_only(spark, run_dir):
    files = [[_invoice("in_1", 1), _invoice("in_1", 1), _invoice("in_2", 1)],
             [_invoice("in_1", 1), _invoice("in_1", 2)],
             [_invoice("in_2", 1), _invoice("in_3", 3, total="1.00"),
              (None,) * 19 + (_ts(4),), (None,) * 19 + (_ts(4),)]]
    source = f"{run_dir}/exports"
    _write_files(spark, files[:2], INVOICES_SCHEMA, source)
    args = (spark, source, f"{run_dir}/raw", f"{run_dir}/ck")
    exports.stream_load_invoice_exports(*args, max_files_per_trigger=1)
    _write_files(spark, files[2:], INVOICES_SCHEMA, source, start=2)
    exports.stream_load_invoice_exports(*args, max_files_per_trigger=1)
    _drop_last_commit(f"{run_dir}/ck")
    result = exports.stream_load_invoice_exports(*args, max_files_per_trigger=1)
    assert result.schema == INVOICES_SCHEMA
    expected = {r for f in files for r in f}
    assert_same_rows(result.collect(), list(expected))
