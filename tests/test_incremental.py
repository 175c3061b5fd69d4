"""Incremental daily MRR: batches in export order equal one full recompute."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from subrev.plans import incremental as inc
from subrev.plans import mrr
from subrev.sources import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.select(mrr.DAILY_COLUMNS).collect())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_batches_equal_full_recompute(spark, request, scratch, folder):
    data_dir = request.getfixturevalue(folder)
    invoices = read_table(spark, data_dir, "invoices")
    root = f"{scratch}/incremental-{folder}"
    for cut in inc.export_cutoffs(invoices):
        inc.update_daily_mrr(invoices.where(F.unix_micros("exported_at") <= F.lit(cut)), root)
    stored = inc.update_daily_mrr(invoices, root)
    assert _rows(stored) == _rows(mrr.daily_mrr(invoices))
    assert inc.last_processed(spark, root) == invoices.agg(F.max(F.unix_micros("exported_at"))).first()[0]
    again = inc.update_daily_mrr(invoices, root)
    assert _rows(again) == _rows(stored)


def test_late_row_changes_its_day_and_the_next(spark, small_dir, scratch):
    invoices = read_table(spark, small_dir, "invoices")
    root = f"{scratch}/incremental-late"
    before = {r[0]: tuple(r) for r in inc.update_daily_mrr(invoices, root).collect()}
    days = sorted(before)
    old_day = days[len(days) // 2]
    newest = invoices.agg(F.max("exported_at")).first()[0]
    # A made-up paid subscription invoice for an old day, exported after everything else.
    late = (invoices.where(F.col("subscription").isNotNull()).limit(1)
            .withColumn("invoice_id", F.lit("late-row"))
            .withColumn("customer_id", F.lit("late-customer"))
            .withColumn("invoice_ts", F.to_timestamp(F.lit(f"{old_day} 12:00:00")))
            .withColumn("paid", F.lit(True))
            .withColumn("paid_at_utc", F.to_timestamp(F.lit(f"{old_day} 12:00:00")))
            .withColumn("total", F.lit(42).cast("decimal(18,2)"))
            .withColumn("currency", F.lit("eur"))
            .withColumn("exported_at", F.lit(newest + dt.timedelta(hours=1))))
    after = {r[0]: tuple(r) for r in inc.update_daily_mrr(invoices.unionByName(late), root).collect()}
    assert after.keys() == before.keys()
    changed = {d for d in days if after[d] != before[d]}
    nxt = days[days.index(old_day) + 1]
    assert old_day in changed and changed <= {old_day, nxt}
    assert _rows(inc.stored_daily_mrr(spark, root)) == _rows(mrr.daily_mrr(invoices.unionByName(late)))
