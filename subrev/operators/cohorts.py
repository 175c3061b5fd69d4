"""Cohort operators: activation cohorts and calendar-month offsets.

Months are integer month indexes, so an offset is a subtraction (31 January
to 1 February is month 1).  Payments are joined to cohort members on
``customer_id`` after both sides are reduced to distinct (month, customer)
pairs, which bounds what the join shuffles by customers times months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subrev.functions import is_paid_subscription, month_index, month_label, utc_day

HORIZON = 12


def cohort_members(customers: DataFrame, keys: Sequence[str] = (),
                   drop_null_cohort: bool = False) -> DataFrame:
    """Distinct (keys, activation month, customer); a NULL created_utc is its own cohort."""
    day = utc_day("created_utc")
    members = customers.select(*keys, month_label(day).alias("activation_month"),
                               month_index(day).alias("activation_idx"), "customer_id")
    if drop_null_cohort:
        members = members.where(F.col("activation_idx").isNotNull())
    return members.distinct()


def positive_payment_months(invoices: DataFrame) -> DataFrame:
    """Distinct (month index, customer) with a positive paid subscription invoice."""
    return (invoices.where(is_paid_subscription() & (F.col("total") > 0))
            .select(month_index(utc_day("invoice_ts")).alias("month_idx"), "customer_id")
            .distinct())


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(right, cond, how)
    return joined.select(*[left[k] for k in keys],
                         *[left[c] for c in left.columns if c not in keys],
                         *[right[c] for c in right.columns if c not in keys])


def cohort_counts(members: DataFrame, payments: DataFrame, keys: Sequence[str] = (),
                  horizon: int = HORIZON) -> DataFrame:
    """Cohort size and members paying in each of months 0..horizon.

    Sizes come from the members alone, so customers who never paid still
    count; payments outside 0..horizon are ignored.  Columns: keys,
    ``activation_month``, ``total_customers``, ``month_0`` .. ``month_<horizon>``.
    """
    group = [*keys, "activation_month"]
    sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("total_customers"))
    offsets = (members.join(payments, "customer_id")
               .select(*group, (F.col("month_idx") - F.col("activation_idx")).alias("offset"))
               .where(F.col("offset").between(0, horizon)))
    pivot = offsets.groupBy(*group).pivot("offset", list(range(horizon + 1))).count()
    joined = _null_safe_join(sizes, pivot, group, "left")
    months = [F.coalesce(F.col(str(k)), F.lit(0)).cast("bigint").alias(f"month_{k}")
              for k in range(horizon + 1)]
    return joined.select(*group, "total_customers", *months)
