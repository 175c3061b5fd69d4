"""Rolling z-score of the changes of an ordered series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_difference(series: DataFrame, order: str, value: str, out: str,
                     by: Sequence[str] = ()) -> DataFrame:
    """``value`` minus the previous row's ``value`` (in ``order`` within ``by``)."""
    w = Window.partitionBy(*by).orderBy(order)
    return series.withColumn(out, (F.col(value) - F.lag(value).over(w)).cast("decimal(38,2)"))


def rolling_zscore(changes: DataFrame, order: str, value: str, window: int = 7,
                   min_periods: int | None = None, by: Sequence[str] = (),
                   out: str = "z_score_change") -> DataFrame:
    """Append ``(x - mean) / stddev_samp`` over the row and the ``window - 1`` rows before it.

    The frame counts rows, not calendar days.  Rows whose frame holds fewer
    than ``min_periods`` values, or whose deviation is 0 or undefined, get
    NULL (never NaN, which Spark would order above every number).
    """
    min_periods = window if min_periods is None else min_periods
    frame = Window.partitionBy(*by).orderBy(order).rowsBetween(-(window - 1), 0)
    x = F.col(value).cast("double")
    n = F.count(x).over(frame)
    mean = F.avg(x).over(frame)
    sd = F.stddev_samp(x).over(frame)
    return changes.withColumn(out, F.when((n >= min_periods) & (sd != 0), (x - mean) / sd))


def significant_changes(series: DataFrame, order: str, value: str, window: int = 7,
                        min_periods: int | None = None, threshold: float = 1.96,
                        by: Sequence[str] = ()) -> DataFrame:
    """Rows whose change has an absolute rolling z-score strictly above ``threshold``.

    Changes are first differences of ``value``; rows without a change (the
    first row, a NULL value and the row after it) are dropped before the
    frames are formed.  Columns: ``by``, ``order``, ``mrr_change``,
    ``z_score_change``.
    """
    changes = (first_difference(series, order, value, "mrr_change", by)
               .where(F.col("mrr_change").isNotNull()))
    scored = rolling_zscore(changes, order, "mrr_change", window, min_periods, by)
    return (scored.where(F.abs("z_score_change") > threshold)
            .select(*by, order, "mrr_change", "z_score_change"))
