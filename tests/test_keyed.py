"""Tables that take changes by key, and the current invoices kept in one."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import check_against_sql
from conftest import duckdb_tables
from subrev.plans import receivables
from subrev.sources import read_table
from subrev.sources.keyed import KeyedTable

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])


def _files(root: str) -> dict[str, float]:
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/**/*.parquet", recursive=True)}


def test_an_upsert_touches_the_buckets_of_its_keys_alone(spark, scratch):
    root = f"{scratch}/keyed"
    rows = spark.range(200).selectExpr("concat('k', id) AS k", "id AS n")
    best = lambda df: df.groupBy("k").agg(F.max("n").alias("n"))
    table = KeyedTable(spark, "best", "k", SCHEMA, root, 16)
    assert table.read().count() == 0 and table.upsert(rows.limit(0), best) == set()
    assert table.upsert(rows, best) == set(range(16))
    before, files = table.bucket_folders(), _files(root)
    change = spark.createDataFrame([("k7", 900), ("k8", 1), ("new", 5), (None, 3)], SCHEMA)
    again = KeyedTable(spark, "best", "k", SCHEMA, root, 99)  # an existing table keeps its number of buckets
    touched = again.upsert(change, best)
    after = again.bucket_folders()
    assert 0 < len(touched) <= 4 and {b for b in after if after[b] != before[b]} == touched
    assert {f: t for f, t in _files(root).items() if f in files} == files
    want = {f"k{i}": i for i in range(200)} | {"k7": 900, "new": 5, None: 3}
    assert {r["k"]: r["n"] for r in again.read().collect()} == want
    again.upsert(change, best)
    assert {r["k"]: r["n"] for r in again.read().collect()} == want and again.read().count() == len(want)


def test_a_failed_write_leaves_the_old_rows(spark, scratch):
    table = KeyedTable(spark, "kept", "k", SCHEMA, f"{scratch}/keyed")
    table.replace(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA))
    broken = table.read().withColumn("n", F.when(F.col("k") == "b", F.raise_error(F.lit("lost"))).otherwise(F.lit(9)))
    with pytest.raises(Exception, match="lost"):
        table.replace(broken)
    assert sorted(map(tuple, table.read().collect())) == [("a", 1), ("b", 2)]
    table.replace(table.read().withColumn("n", F.lit(5)))
    assert sorted(map(tuple, table.read().collect())) == [("a", 5), ("b", 5)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_current_invoices_in_batches_equal_one_merge(spark, request, scratch, folder):
    data_dir, root = request.getfixturevalue(folder), f"{scratch}/current-{folder}"
    invoices, updates = (read_table(spark, data_dir, t) for t in ("invoices", "invoice_updates"))
    # The second batch brings late events, overlapping events, later exports and invoices whose events came first.
    receivables.upsert_current_invoices(invoices.where("exported_at < '2024-09-01'"), updates.where("event_id % 3 > 0"), root=root)
    rest = updates.where("event_id % 3 < 2")
    for _ in range(2):
        current = receivables.upsert_current_invoices(invoices.where("exported_at >= '2024-08-01'"), rest, root=root)
        columns = ["invoice_id", *receivables.EVENT_FIELDS, "event_count", "last_event_ts"]
        check_against_sql(current.select(columns), duckdb_tables(data_dir), receivables.APPLY_INVOICE_UPDATES_SQL)


def test_events_of_one_invoice_leave_the_other_buckets_alone(spark, small_dir, scratch):
    root = f"{scratch}/one-invoice"
    invoices, updates = (read_table(spark, small_dir, t) for t in ("invoices", "invoice_updates"))
    receivables.upsert_current_invoices(invoices, updates, root=root)
    table = receivables.current_invoices(spark, root=root)
    before = table.bucket_folders()
    one = updates.orderBy("event_id").limit(1).withColumn("event_id", F.lit(-1).cast("long")).withColumn("status", F.lit("made up"))
    receivables.upsert_current_invoices(invoices.limit(0), one.withColumn("event_ts", F.lit("2030-01-01").cast("timestamp")), root=root)
    after = table.bucket_folders()
    assert len(after) > 10 and sum(after[b] != before[b] for b in after) == 1
