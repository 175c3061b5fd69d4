"""Row predicates of the billing model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_paid_subscription() -> Column:
    """Paid subscription revenue: paid is true and paid_at_utc and subscription are set.

    A NULL ``paid`` yields NULL, which ``where`` drops.
    """
    return F.col("paid") & F.col("paid_at_utc").isNotNull() & F.col("subscription").isNotNull()


def qualifies() -> Column:
    """The same rule as a two-valued flag (false, never NULL)."""
    return F.coalesce(is_paid_subscription(), F.lit(False))
