"""Numbering rows within a key by a total order, without one task per key.

A window partitioned by the key puts every row of a key in one task, so a
key holding a large share of the rows is processed by a single task.  Here
the rows are sorted once with a global ``orderBy``, whose range partitioning
splits a large key across many tasks.  Each row's global position is its
partition's offset (one row per partition, so a small table) plus its index
inside the partition.  The rank within the key is the position minus the
key's first position (an aggregate that combines before its shuffle), and
the next row of the same key is found by an equi-join on ``position + 1``,
whose join keys are all distinct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subrev.session import checkpoint_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def number_within_key(df: DataFrame, key: str, order: Sequence[Column], next_of: str,
                      rank: str = "row_no", next_col: str = "next_value") -> DataFrame:
    """``df`` with ``rank`` (1, 2, ... per ``key`` in ``order``) and ``next_col``.

    ``next_col`` is ``next_of`` of the following row of the same key, NULL on
    the key's last row, as ``lead(next_of)`` over the key would give.  The
    ordering must be total (rows distinct on the ordered columns) for the
    result to be deterministic.  NULL keys form one group, as in a window.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = df.columns
    placed = (df.orderBy(F.col(key).asc_nulls_first(), *order)
              .withColumns({"_pid": F.spark_partition_id(),
                            "_idx": F.monotonically_increasing_id()
                            .bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))}))
    # Positions depend on how the sort split the rows, so they are fixed in
    # the checkpoint folder before anything joins on them.
    placed = placed.checkpoint(eager=True)
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    positioned = (placed.join(F.broadcast(offsets), "_pid")
                  .select(*cols, (F.col("_off") + F.col("_idx")).alias("_pos")))
    firsts = positioned.groupBy(F.col(key).alias("_k")).agg(F.min("_pos").alias("_first"))
    following = positioned.select((F.col("_pos") - 1).alias("_pos"), F.col(key).alias("_nk"),
                                  F.col(next_of).alias("_nv"))
    joined = (positioned.join(firsts, F.col(key).eqNullSafe(F.col("_k")))
              .join(following, "_pos", "left"))
    return joined.select(
        *cols, (F.col("_pos") - F.col("_first") + 1).cast("int").alias(rank),
        F.when(F.col("_nk").eqNullSafe(F.col(key)), F.col("_nv")).alias(next_col))
