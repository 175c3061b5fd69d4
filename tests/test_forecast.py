"""MRR forecast: exact on a straight line, sane on the billing data."""

from __future__ import annotations

from decimal import Decimal

from subrev.plans import forecast as fc
from subrev.plans.mrr import monthly_mrr
from subrev.sources import read_table


def _series(spark, values, start=(2024, 11)):
    y, m = start
    rows = []
    for v in values:
        rows.append((f"{y:04d}-{m:02d}", None if v is None else Decimal(v)))
        m += 1
        if m > 12:
            y, m = y + 1, 1
    return spark.createDataFrame(rows, "month_year string, mrr_eur decimal(38,2)")


def test_straight_line_is_extended_exactly(spark):
    out = fc.mrr_forecast(_series(spark, ["100.00", "110.00", None, "130.00", "140.00"]),
                          horizon=3).orderBy("months_ahead").collect()
    assert [r.month_year for r in out] == ["2025-04", "2025-05", "2025-06"]
    assert [r.mrr_eur_forecast for r in out] == [Decimal("150.00"), Decimal("160.00"), Decimal("170.00")]
    assert all(r.mrr_eur_low == r.mrr_eur_forecast == r.mrr_eur_high for r in out)
    assert out[0].months_fitted == 4


def test_fit_uses_only_recent_months(spark):
    out = fc.mrr_forecast(_series(spark, ["900.00", "10.00", "20.00", "30.00"]),
                          horizon=1, fit_months=3).collect()
    assert out[0].mrr_eur_forecast == Decimal("40.00")


def test_backtest_on_billing_data(spark, small_dir):
    series = monthly_mrr(read_table(spark, small_dir, "invoices"))
    months = series.count()
    bt = fc.backtest_forecast(series, holdout=2).collect()
    assert len(bt) == min(2, months)
    out = fc.run_mrr_forecast(spark, small_dir).collect()
    assert len(out) == 6
    assert all(r.mrr_eur_low <= r.mrr_eur_forecast <= r.mrr_eur_high for r in out)
