"""Selecting one version per key: ties, NULLs, and how often rows are shuffled."""

from __future__ import annotations

from itertools import product

from subrev.operators.events import unique_events
from subrev.operators.versions import latest_by, latest_invoice_versions
from subrev.plans.receivables import merge_invoice_events
from subrev.sources import read_table


def test_latest_row_with_nulls_and_ties(spark):
    rows = [(k, *r) for k in ("a", None) for r in product((None, 1, 2), (None, 5), (None, "x", "y"))]
    df = spark.createDataFrame(rows + rows[:-1], "k string, note int, first int, second string")
    latest = latest_by(df, "k", ["first", -df["note"]], ["second", "unknown"])
    assert latest.columns == df.columns
    assert sorted(map(tuple, latest.collect()), key=str) == [("a", 1, 5, "y"), (None, 1, 5, "y")]


def test_earliest_copy_of_an_event(spark):
    rows = [(1, 9, "late"), (1, 3, "early"), (1, 3, "early"), (2, None, None), (2, 4, "b"), (None, 1, "c")]
    df = spark.createDataFrame(rows, "event_id long, received_at int, status string")
    assert sorted(map(tuple, unique_events(df.select("status", "received_at", "event_id")).collect()), key=str) == [
        ("c", 1, None), ("early", 3, 1), (None, None, 2)]


def test_merging_events_shuffles_each_table_once_by_invoice(spark, small_dir):
    invoices, updates = (read_table(spark, small_dir, t) for t in ("invoices", "invoice_updates"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = merge_invoice_events(latest_invoice_versions(invoices), updates)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 2
