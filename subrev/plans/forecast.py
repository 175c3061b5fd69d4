"""Forecast monthly MRR from the monthly series.

The model is a least-squares linear trend over the last ``fit_months``
months of the monthly report, extended ``horizon`` months past the last
observed month, with an approximate 95% band from the residual standard
error.  The fit needs only five sums (n, Σx, Σy, Σxy, Σx²), so it runs as
one Spark aggregate over the series and the forecast rows come from
``sequence`` + ``explode``; nothing is collected to the driver.

``backtest_forecast`` holds out the last months, fits on the rest and
reports the absolute percentage error of each held-out month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subrev.plans.mrr import monthly_mrr
from subrev.session import ensure_utc
from subrev.sources import read_table

Z95 = 1.96


def month_index(label: str | F.Column) -> F.Column:
    """Months since year 0 of a ``yyyy-MM`` label, so consecutive months differ by one."""
    col = F.col(label) if isinstance(label, str) else label
    return F.substring(col, 1, 4).cast("int") * 12 + F.substring(col, 6, 2).cast("int") - 1


def month_label_of(index: F.Column) -> F.Column:
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))


def trend_fit(series: DataFrame, fit_months: int = 12) -> DataFrame:
    """One row: slope, intercept, residual standard error and the last observed month index."""
    pts = (series.where(F.col("mrr_eur").isNotNull())
           .select(month_index("month_year").alias("x"), F.col("mrr_eur").cast("double").alias("y")))
    last_x = pts.select(F.max("x")).scalar()
    recent = pts.where(F.col("x") > last_x - fit_months)
    fitted = recent.agg(F.count("*").alias("n"), F.max("x").alias("last_x"), F.avg("y").alias("mean"), F.regr_slope("y", "x").alias("slope"),
                        F.regr_intercept("y", "x").alias("intercept"), F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"))
    # One month alone has no slope and goes on as it is.
    slope, intercept = F.coalesce("slope", F.lit(0.0)), F.coalesce("intercept", "mean")
    rse = F.when(F.col("n") > 2, F.sqrt(F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0)) / (F.col("n") - 2)))
    return fitted.where("n > 0").select("n", "last_x", slope.alias("slope"), intercept.alias("intercept"), rse.alias("rse"))


def mrr_forecast(series: DataFrame, horizon: int = 6, fit_months: int = 12) -> DataFrame:
    """Forecast MRR for the ``horizon`` months after the last month of ``series``.

    ``series`` has ``month_year`` (``yyyy-MM``) and ``mrr_eur``.  Columns:
    ``month_year``, ``months_ahead``, ``mrr_eur_forecast`` and the band
    ``mrr_eur_low`` / ``mrr_eur_high`` (NULL when fewer than three months fit).
    """
    fit = trend_fit(series, fit_months)
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead"))
    x = F.col("last_x") + F.col("months_ahead")
    point = F.col("intercept") + F.col("slope") * x
    money = "decimal(38,2)"
    return ahead.select(
        month_label_of(x).alias("month_year"), "months_ahead",
        F.round(point, 2).cast(money).alias("mrr_eur_forecast"),
        F.round(point - Z95 * F.col("rse"), 2).cast(money).alias("mrr_eur_low"),
        F.round(point + Z95 * F.col("rse"), 2).cast(money).alias("mrr_eur_high"),
        F.col("n").alias("months_fitted"))


def backtest_forecast(series: DataFrame, holdout: int = 3, fit_months: int = 12) -> DataFrame:
    """Fit without the last ``holdout`` calendar months and compare the forecast with what happened.

    The last month is a scalar subquery over the series.
    """
    last_x = series.select(F.max(month_index("month_year"))).scalar()
    cut = series.withColumn("held", month_index("month_year") > last_x - holdout)
    train = cut.where(~F.col("held")).select("month_year", "mrr_eur")
    actual = cut.where(F.col("held")).select("month_year", F.col("mrr_eur").alias("actual"))
    fc = mrr_forecast(train, horizon=holdout, fit_months=fit_months)
    ape = F.abs(F.col("mrr_eur_forecast") - F.col("actual")) / F.abs(F.col("actual"))
    return (fc.join(actual, "month_year")
            .select("month_year", "months_ahead", "mrr_eur_forecast", "actual",
                    F.when(F.col("actual") != 0, ape).cast("double").alias("abs_pct_error")))


def run_mrr_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six months of forecast from the monthly report over the folder's invoices."""
    ensure_utc(spark)
    return mrr_forecast(monthly_mrr(read_table(spark, data_dir, "invoices"))).orderBy("month_year")
