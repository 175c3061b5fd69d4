"""Column expressions shared by every report (all built-in, JVM-side)."""

from subrev.functions.calendar import (
    day_label, month_index, month_label, month_start, utc_day, utc_micros_before,
)
from subrev.functions.money import (
    FIXED_EUR_RATES, eur_value, growth, rounded_ratio, rounded_share,
)
from subrev.functions.predicates import is_paid_subscription, qualifies

__all__ = [
    "FIXED_EUR_RATES", "day_label", "eur_value", "growth", "is_paid_subscription",
    "month_index", "month_label", "month_start", "qualifies", "rounded_ratio",
    "rounded_share", "utc_day", "utc_micros_before",
]
