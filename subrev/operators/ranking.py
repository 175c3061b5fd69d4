"""Top-k operators.

``top_k`` is a global ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its best k rows and only those
reach the final merge.  ``top_k_per_group`` filters ``row_number() <= k``,
which Spark plans with a partial ``WindowGroupLimit`` before the shuffle, so
a group holding a large share of rows sends only k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(value: str, key: str) -> list[Column]:
    """Value descending with NULL last, then key ascending as the tie-break."""
    return [F.col(value).desc_nulls_last(), F.col(key).asc_nulls_first()]


def top_k(df: DataFrame, value: str, key: str, k: int) -> DataFrame:
    return df.orderBy(*ranking_order(value, key)).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], value: str, key: str, k: int,
                    rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group, with the rank as an int column."""
    w = Window.partitionBy(*groups).orderBy(*ranking_order(value, key))
    return (df.withColumn(rank, F.row_number().over(w).cast("int"))
            .where(F.col(rank) <= k))
