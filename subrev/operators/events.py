"""The invoice change feed: redelivered events and per-field latest values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_FIELDS = ("paid", "paid_at_utc", "voided_at_utc", "total", "status")


def unique_events(updates: DataFrame) -> DataFrame:
    """One row per event_id: its earliest received copy (copies agree on the payload)."""
    event = F.struct("received_at", *(c for c in updates.columns if c not in ("received_at", "event_id")))
    return (updates.groupBy("event_id").agg(F.min(event).alias("_e"))
            .select(*(c if c == "event_id" else F.col("_e")[c].alias(c) for c in updates.columns)))


def latest_field(field: str) -> Column:
    """Value of ``field`` from the event with the greatest (event_ts, event_id) that sets it."""
    return F.max_by(F.col(field), F.when(F.col(field).isNotNull(), F.struct("event_ts", "event_id")))


def invoice_event_state(events: DataFrame) -> DataFrame:
    """Per invoice: the latest non-NULL value of each field, event count and last event time.

    ``events`` holds one row per event id (the output of ``unique_events``),
    so a plain count is the number of distinct events; a distinct count
    beside the other aggregates would make Spark expand and shuffle every
    row twice.
    """
    return events.groupBy("invoice_id").agg(
        *[latest_field(f).alias(f) for f in EVENT_FIELDS],
        F.count(F.lit(1)).alias("event_count"),
        F.max("event_ts").alias("last_event_ts"))
