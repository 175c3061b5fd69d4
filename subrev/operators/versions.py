"""Selecting one version per key from repeated exports.

Each selection is a ``max`` aggregate keyed on the id, over a struct that holds
the row with its ordering columns first.  Struct ordering puts NULL fields
lowest, as the tie-break rules require.  Being an aggregate, it reduces repeated
rows inside each task before the shuffle, unlike a ``row_number`` window, which
shuffles and sorts every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, key: str, order: list[str | Column], tie_break: list[str] = ()) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, given as columns or expressions.

    ``tie_break`` columns extend the ordering so that the choice among rows
    tied on ``order`` is deterministic, whatever the partitioning.  The result
    stays partitioned by ``key``, so a join on it needs no further shuffle.
    """
    named = [key, *(c for c in order if isinstance(c, str))]
    rest = [c for c in dict.fromkeys([*tie_break, *df.columns]) if c in df.columns and c not in named]
    return (df.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_row"))
            .select(*(key if c == key else F.col("_row")[c].alias(c) for c in df.columns)))


# Columns that settle ties left by the documented orderings, greatest first.
INVOICE_TIE_BREAK = ["invoice_ts", "customer_id", "total", "currency", "subscription",
                     "due_date_utc", "coupon", "status", "amount_due", "amount_paid", "tax",
                     "billing_reason", "period_start", "period_end", "description"]
CUSTOMER_TIE_BREAK = ["email", "name", "country", "signup_channel"]


def paid_rank():
    """true before false before NULL."""
    return F.when(F.col("paid"), 2).when(~F.col("paid"), 1).otherwise(0)


def latest_invoice_versions(invoices: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per invoice id, its most recently exported row, or only some ``columns`` of it.

    Ties on ``exported_at`` prefer paid true, then false, then NULL, then the
    greatest ``paid_at_utc`` and ``voided_at_utc`` (NULL lowest).
    """
    if columns is not None:  # then no other column is read or shuffled
        order = ["invoice_id", "exported_at", "paid", "paid_at_utc", "voided_at_utc"]
        invoices = invoices.select(*dict.fromkeys([*order, *columns]))
    return latest_by(invoices, "invoice_id", ["exported_at", paid_rank(), "paid_at_utc", "voided_at_utc"], INVOICE_TIE_BREAK)


def latest_customer_rows(customers: DataFrame) -> DataFrame:
    """Per customer id, the row with the greatest updated_at, then created_utc, then segment."""
    return latest_by(customers, "customer_id", ["updated_at", "created_utc", "segment"], CUSTOMER_TIE_BREAK)
