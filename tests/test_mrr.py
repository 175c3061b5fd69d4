"""Monthly and daily MRR against hand-made rows and the DuckDB check queries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import duckdb_tables
from compare import check_against_sql
from subrev.plans import mrr
from subrev.sources import read_table
from subrev.sources.tables import INVOICES_SCHEMA

D = Decimal


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def invoice(iid, cust, when, total, cur, paid=True, paid_at="same", sub="s", voided=None):
    paid_at_v = ts(when) if paid_at == "same" else (ts(paid_at) if paid_at else None)
    return (iid, cust, ts(when), D(total), cur, paid, paid_at_v, sub, ts(voided) if voided else None,
            None, None, "paid", D(total), D(total), None, "subscription_cycle", None, None, None,
            ts(when))


GOLDEN = [
    invoice("i01", "c1", "2024-12-30 10:00:00", "100.00", "eur", paid_at="2025-01-01 09:00:00", sub="s1"),
    invoice("i02", "c1", "2025-01-02 10:00:00", "100.00", "eur", sub="s1"),
    invoice("i03", "c2", "2025-01-02 11:00:00", "200.00", "usd", sub="s2"),
    invoice("i04", "c2", "2025-01-02 15:00:00", "200.00", "usd", sub="s2"),
    invoice("i05", "c2", "2025-01-02 16:00:00", "200.00", "USD", sub="s2"),
    invoice("i06", "c3", "2025-01-31 23:59:59", "50.00", "gbp", paid_at="2025-02-01 00:00:00", sub="s3"),
    invoice("i07", "c9", "2025-01-31 12:00:00", "30.00", "eur", sub="s9"),
    invoice("i08", "c1", "2025-02-01 00:00:00", "100.00", "eur", sub="s1"),
    invoice("i09", "c5", "2025-02-01 08:00:00", "0.00", "eur", sub="s5"),
    invoice("i10", "c2", "2025-02-02 08:00:00", "10.50", "usd", sub="s2"),
    invoice("i11", "c2", "2025-02-03 08:00:00", "999.00", "eur", paid=False, paid_at=None, sub="s2"),
    invoice("i12", "c3", "2025-02-03 09:00:00", "999.00", "eur", paid_at=None, sub="s3"),
    invoice("i13", "c3", "2025-02-03 10:00:00", "70.00", "eur", sub=None),
    invoice("i14", "c5", "2025-02-04 10:00:00", "-20.00", "eur", sub="s5", voided="2025-02-05 10:00:00"),
    invoice("i15", "c1", "2025-02-05 10:00:00", "999.00", "eur", paid=False, sub="s1"),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, INVOICES_SCHEMA)


def test_monthly_golden(golden):
    rows = [tuple(r) for r in mrr.monthly_mrr(golden).collect()]
    assert rows == [
        ("2024-12", 1, D("100.00"), D("100.00"), None, None, None),
        ("2025-01", 4, D("123.50"), D("494.00"), D("3.94"), D("3.00"), D("0.24")),
        ("2025-02", 3, D("29.85"), D("89.56"), D("-0.82"), D("-0.25"), D("-0.76")),
    ]


def test_daily_golden(golden):
    rows = [tuple(r) for r in mrr.daily_mrr(golden).collect()]
    assert rows == [
        ("2024-12-30", 1, D("100.00"), D("100.00"), None, None, None),
        ("2025-01-02", 2, D("232.00"), D("464.00"), D("3.64"), D("1.00"), D("1.32")),
        ("2025-01-31", 2, D("15.00"), D("30.00"), D("-0.94"), D("0.00"), D("-0.94")),
        ("2025-02-01", 2, D("50.00"), D("100.00"), D("2.33"), D("0.00"), D("2.33")),
        ("2025-02-02", 1, D("9.56"), D("9.56"), D("-0.90"), D("-0.50"), D("-0.81")),
        ("2025-02-04", 1, D("-20.00"), D("-20.00"), D("-3.09"), D("0.00"), D("-3.09")),
    ]


def test_repeated_rows_change_nothing(golden):
    doubled = golden.unionAll(golden)
    assert mrr.monthly_mrr(doubled).collect() == mrr.monthly_mrr(golden).collect()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_monthly_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(mrr.monthly_mrr(read_table(spark, data_dir, "invoices")),
                      duckdb_tables(data_dir), mrr.MONTHLY_MRR_SQL, ordered=True)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_daily_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(mrr.daily_mrr(read_table(spark, data_dir, "invoices")),
                      duckdb_tables(data_dir), mrr.DAILY_MRR_SQL, ordered=True)


def test_daily_sums_to_monthly(spark, small_dir):
    from pyspark.sql import functions as F
    inv = read_table(spark, small_dir, "invoices")
    daily = (mrr.daily_mrr(inv).groupBy(F.substring("date", 1, 7).alias("month_year"))
             .agg(F.sum("mrr_eur").alias("s")))
    monthly = mrr.monthly_mrr(inv).select("month_year", "mrr_eur")
    bad = daily.join(monthly, "month_year").where(~F.col("s").eqNullSafe(F.col("mrr_eur")))
    assert bad.count() == 0


def test_daily_table_is_stored(spark, small_dir):
    first = mrr.run_daily_mrr(spark, small_dir).collect()
    again = mrr.run_daily_mrr(spark, small_dir).collect()
    assert first == again
    assert spark.table("daily_mrr").count() == len(first)
