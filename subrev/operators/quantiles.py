"""Exact order statistics per group without gathering a group in one place.

``exact_lower_quantile`` finds, per group, the value at 1-based position
``ceil(q * n)`` of the ascending values.  A first pass counts values per
coarse bin (pre-aggregated before the shuffle); a running count over the
bins of each group locates the bin holding that position.  A second pass
counts exact values only inside that bin.  Each step shuffles counts, not
the group's values, so a large group never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_lower_quantile(df: DataFrame, groups: Sequence[str], value: str, q: float,
                         bin_width: float, out: str) -> DataFrame:
    """One row per group: ``groups`` and ``out``, the value at position ceil(q * n)."""
    vals = df.where(F.col(value).isNotNull()).select(
        *groups, F.col(value).alias("_v"), F.floor(F.col(value) / F.lit(bin_width)).alias("_b"))
    per_bin = vals.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*groups)
    located = (per_bin.withColumns({"_cum": F.sum("_c").over(running), "_n": F.sum("_c").over(whole)})
               .withColumn("_k", F.ceil(F.lit(q) * F.col("_n")))
               .where((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_cum") >= F.col("_k")))
               .select(*groups, "_b", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_r")))
    in_bin = (vals.join(located, [*groups, "_b"])
              .groupBy(*groups, "_r", "_v").agg(F.count(F.lit(1)).alias("_c")))
    by_value = Window.partitionBy(*groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    return (in_bin.withColumn("_cum", F.sum("_c").over(by_value))
            .where((F.col("_cum") - F.col("_c") < F.col("_r")) & (F.col("_cum") >= F.col("_r")))
            .select(*groups, F.col("_v").alias(out)))
