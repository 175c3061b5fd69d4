"""Replacing stored tables safely."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from subrev.plans.incremental import update_daily_mrr
from subrev.plans.mrr import daily_mrr
from subrev.sources import load_table, read_table, save_table, table_exists


def test_failed_overwrite_keeps_the_old_rows(spark, scratch):
    root = f"{scratch}/store"
    assert not table_exists(spark, "kept", root)
    save_table(spark.range(5), "kept", root=root)
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        save_table(broken, "kept", root=root)
    assert load_table(spark, "kept", root).count() == 5
    save_table(load_table(spark, "kept", root).where("id > 1"), "kept", root=root)
    save_table(spark.range(2), "kept", "append", root)
    assert load_table(spark, "kept", root).count() == 5


def test_the_catalog_name_shows_the_latest_write(spark, scratch):
    save_table(spark.range(1), "named_rows", root=f"{scratch}/one")
    save_table(spark.range(5), "named_rows", root=f"{scratch}/two")
    assert spark.table("named_rows").count() == 5


def test_daily_mrr_keeps_its_history_after_a_failed_write(spark, small_dir, scratch, monkeypatch):
    root = f"{scratch}/restart"
    invoices = read_table(spark, small_dir, "invoices")
    update_daily_mrr(invoices.where("exported_at < '2024-06-01'"), root)
    from subrev.plans import incremental
    save = incremental.save_table

    def failing(df, name, *args, **options):
        bad = df.withColumn("date", F.raise_error(F.lit("lost"))) if "date" in df.columns else df
        return save(bad, name, *args, **options)

    monkeypatch.setattr(incremental, "save_table", failing)
    with pytest.raises(Exception, match="lost"):
        update_daily_mrr(invoices, root)
    monkeypatch.undo()
    got = update_daily_mrr(invoices, root)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, daily_mrr(invoices).select(got.columns).collect()))
