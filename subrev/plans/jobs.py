"""Jobs of ``(spark, data_dir)`` made from reports that take tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from subrev.session import ensure_utc
from subrev.sources import read_table


def table_job(report: Callable[..., DataFrame], *tables: str, **options) -> Callable[[SparkSession, str], DataFrame]:
    """A job that reads ``tables`` from a data folder and runs ``report`` on them."""
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        ensure_utc(spark)
        return report(*(read_table(spark, data_dir, t) for t in tables), **options)
    job.__name__ = f"run_{report.__name__}"
    job.__doc__ = report.__doc__
    return job
