"""Stream jobs over the invoice change feed (``invoice_updates``).

The feed redelivers events: the same ``event_id`` can arrive several times,
and copies differ only in ``received_at``.  ``first_deliveries`` keeps one
row of state per ``event_id`` in Spark's state store (a streaming
aggregation without watermark, so an event received days late is still
recognised) and marks, in every micro-batch, the events seen for the first
time.  Detecting a repeat costs a state lookup per incoming row, not a scan of
the events stored so far.

The jobs then write only first deliveries:

* ``dedupe_invoice_events`` appends them to a clean event table;
* ``stream_invoice_state`` folds them into per-invoice state;
* ``stream_daily_payment_events`` recounts the event days they touch.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subrev.functions import utc_day
from subrev.sources.store import find_paths
from subrev.sources.tables import INVOICE_UPDATES_SCHEMA
from subrev.streaming.feed import (
    BATCH_COLUMN, read_batches, run_available, stream_table, write_batch,
)

EVENT_COLUMNS = [f.name for f in INVOICE_UPDATES_SCHEMA.fields]
_PAYLOAD = [c for c in EVENT_COLUMNS if c not in ("event_id", "received_at")]

# Invoice fields whose latest non-NULL value the state keeps.
STATE_FIELDS = ["paid", "paid_at_utc", "voided_at_utc", "total", "status"]
STATE_COLUMNS = ["invoice_id", *STATE_FIELDS, "event_count", "last_event_ts"]

# Event types counted by the daily payment report.
PAID_EVENT = "invoice.paid"
FAILED_EVENT = "invoice.payment_failed"
VOIDED_EVENT = "invoice.voided"
LATE_AFTER_HOURS = 24
DAILY_COLUMNS = ["event_date", "paid_events", "failed_events", "voided_events", "paid_invoices",
                 "late_events"]


def first_deliveries(events: DataFrame) -> DataFrame:
    """Streaming: per ``event_id`` touched in a micro-batch, its earliest copy and whether it is new.

    ``current_timestamp()`` is the micro-batch's timestamp in a stream (stored
    in the checkpoint, so a replayed batch sees the same value).  An event is
    new in a batch when the first and the last batch that saw it are both
    this one.  Copies agree on every column but ``received_at``, so the
    minimum of ``(received_at, payload)`` is the earliest copy.  Run in
    ``update`` mode; keep rows where ``is_new``.
    """
    return (events.withColumn("_seen", F.current_timestamp())
            .groupBy("event_id")
            .agg(F.min(F.struct("received_at", *_PAYLOAD)).alias("_first"),
                 F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen"))
            .select(*[F.col("event_id") if c == "event_id" else F.col(f"_first.{c}").alias(c)
                      for c in EVENT_COLUMNS],
                    (F.col("_first_seen") == F.col("_last_seen")).alias("is_new")))


def _new_events(batch: DataFrame) -> DataFrame:
    return batch.where("is_new").select(*EVENT_COLUMNS)


def _run_on_new_events(spark: SparkSession, source: str, checkpoint: str, handle,
                       max_files_per_trigger: int | None) -> None:
    """Run ``handle(new_events, batch_id)`` for each micro-batch of the feed until caught up."""
    feed = stream_table(spark, source, INVOICE_UPDATES_SCHEMA, max_files_per_trigger)
    writer = (first_deliveries(feed).writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: handle(_new_events(batch), batch_id)))
    run_available(writer, checkpoint)


def dedupe_invoice_events(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each event of the feed once, as its earliest received copy, to ``table``.

    Returns the clean events with the feed's columns.  Events are ordered by
    day within each batch's files, so readers filtering on ``event_ts`` skip
    row groups.
    """
    def handle(new: DataFrame, batch_id: int) -> None:
        write_batch(new, table, batch_id, sort_by=["event_ts"])

    _run_on_new_events(spark, source, checkpoint, handle, max_files_per_trigger)
    return read_batches(spark, table, INVOICE_UPDATES_SCHEMA).select(*EVENT_COLUMNS)


def _latest_value(field: str) -> F.Column:
    """Struct ``(event_ts, event_id, v)`` of the latest event carrying a non-NULL ``field``."""
    return F.max(F.when(F.col(field).isNotNull(),
                        F.struct("event_ts", "event_id", F.col(field).alias("v"))))


_STATE_LOG_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    *[T.StructField(f"_{f}", T.StructType([
        T.StructField("event_ts", T.TimestampType()), T.StructField("event_id", T.LongType()),
        T.StructField("v", INVOICE_UPDATES_SCHEMA[f].dataType)])) for f in STATE_FIELDS],
    T.StructField("event_count", T.LongType()),
    T.StructField("last_event_ts", T.TimestampType()),
])


def partial_invoice_state(events: DataFrame) -> DataFrame:
    """Per invoice, the state contributed by ``events`` (each event counted once)."""
    return (events.groupBy("invoice_id")
            .agg(*[_latest_value(f).alias(f"_{f}") for f in STATE_FIELDS],
                 F.count(F.lit(1)).alias("event_count"),
                 F.max("event_ts").alias("last_event_ts")))


def _merged_partials(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("invoice_id")
            .agg(*[F.max(f"_{f}").alias(f"_{f}") for f in STATE_FIELDS],
                 F.sum("event_count").cast("long").alias("event_count"),
                 F.max("last_event_ts").alias("last_event_ts")))


def merge_invoice_state(partials: DataFrame) -> DataFrame:
    """Combine partial states per invoice: latest value per field, summed counts.

    Every step is a maximum or a sum, so the result does not depend on the
    order in which events arrived.
    """
    return _merged_partials(partials).select("invoice_id", *[F.col(f"_{f}.v").alias(f) for f in STATE_FIELDS],
                                             "event_count", "last_event_ts")


def _stored_state(spark: SparkSession, state_table: str) -> tuple[DataFrame, DataFrame, int]:
    """The newest snapshot, the partial states of later batches, and the last batch in the snapshot (-1 for none)."""
    folders = [p.rsplit("/", 1)[0] for p in find_paths(spark, f"{state_table}_snapshots/upto=*/_SUCCESS")]
    upto = int(folders[-1].rsplit("=", 1)[1].split("-")[0]) if folders else -1
    reader = spark.read.schema(_STATE_LOG_SCHEMA)
    snapshot = reader.parquet(folders[-1]) if folders else spark.createDataFrame([], _STATE_LOG_SCHEMA)
    later = read_batches(spark, state_table, _STATE_LOG_SCHEMA).where(F.col(BATCH_COLUMN) > upto).drop(BATCH_COLUMN)
    return snapshot, later, upto


def compact_invoice_state(spark: SparkSession, state_table: str, upto: int) -> None:
    """Fold the partial states of all batches up to ``upto`` into a new snapshot with one row per invoice.

    Readers then take those batches from the snapshot alone, so a batch that
    is replayed after its snapshot is not counted twice.  A snapshot counts once
    it is complete; until then the one before it and the partial states do.
    """
    snapshot, later, done = _stored_state(spark, state_table)
    if upto > done:
        folder = f"{state_table}_snapshots/upto={upto:012d}-{uuid.uuid4().hex[:8]}"
        _merged_partials(snapshot.union(later)).write.mode("errorifexists").parquet(folder)


def invoice_state(spark: SparkSession, state_table: str) -> DataFrame:
    """The current per-invoice state held in ``state_table``."""
    snapshot, later, _ = _stored_state(spark, state_table)
    return merge_invoice_state(snapshot.union(later))


def stream_invoice_state(spark: SparkSession, source: str, state_table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, compact_every: int = 20) -> DataFrame:
    """Keep the per-invoice state of the feed current; returns it after catching up.

    Each micro-batch upserts the state of the invoices its new events touch
    by adding one partition of partial states to ``state_table``; reading the
    table merges the partials per invoice (merge on read).  A replayed batch
    rewrites its own partition, so no event is applied twice.  Before every
    ``compact_every``-th batch the earlier partial states become a snapshot, so
    a read costs one row per invoice and the partial states of a bounded number
    of batches, however long the stream runs.
    """
    def handle(new: DataFrame, batch_id: int) -> None:
        if batch_id % compact_every == 0:
            compact_invoice_state(spark, state_table, batch_id - 1)
        write_batch(partial_invoice_state(new), state_table, batch_id)

    _run_on_new_events(spark, source, checkpoint, handle, max_files_per_trigger)
    return invoice_state(spark, state_table)


MONTH_PARTITION = "event_month"
_DAY_LOG_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("invoice_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("late", T.BooleanType()),
    T.StructField(MONTH_PARTITION, T.StringType()),
])
_DAILY_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    *[T.StructField(c, T.LongType()) for c in DAILY_COLUMNS[1:]],
    T.StructField(MONTH_PARTITION, T.StringType()),
])


def daily_payment_counts(events: DataFrame) -> DataFrame:
    """Per event day: paid, failed and voided events, distinct paid invoices and late events.

    ``events`` holds one row per event with ``event_date``, ``event_type``,
    ``invoice_id`` and ``late``.
    """
    def is_type(name: str) -> F.Column:
        return F.col("event_type") == name

    return (events.groupBy("event_date")
            .agg(F.count_if(is_type(PAID_EVENT)).alias("paid_events"),
                 F.count_if(is_type(FAILED_EVENT)).alias("failed_events"),
                 F.count_if(is_type(VOIDED_EVENT)).alias("voided_events"),
                 F.count_distinct(F.when(is_type(PAID_EVENT), F.col("invoice_id"))).alias("paid_invoices"),
                 F.count_if("late").alias("late_events"))
            .select(*DAILY_COLUMNS))


def _day_rows(events: DataFrame) -> DataFrame:
    late = F.col("received_at") > F.col("event_ts") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    return events.select(utc_day("event_ts").alias("event_date"), "event_id", "invoice_id",
                         "event_type", late.alias("late"))


def stream_daily_payment_events(spark: SparkSession, source: str, event_table: str,
                                results_table: str, checkpoint: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-day payment event counts current; returns the results table after catching up.

    Each micro-batch stores its new events by month and batch, then recounts
    the months its events fall in, of which alone it reads the stored events, and
    replaces those month partitions of ``results_table``.  A late event therefore updates the
    day it belongs to, and a replayed batch recounts to the same values.  The
    list of touched months is bounded by the calendar span of the feed.
    """
    def handle(new: DataFrame, batch_id: int) -> None:
        month = F.date_format("event_date", "yyyy-MM")
        (_day_rows(new).withColumns({MONTH_PARTITION: month, BATCH_COLUMN: F.lit(batch_id).cast("long")})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(MONTH_PARTITION, BATCH_COLUMN).parquet(event_table))
        stored = read_batches(spark, event_table, _DAY_LOG_SCHEMA, upto=batch_id)
        months = [r[0] for r in stored.where(F.col(BATCH_COLUMN) == batch_id)
                  .select(MONTH_PARTITION).distinct().collect()]
        if not months:
            return
        counts = daily_payment_counts(stored.where(F.col(MONTH_PARTITION).isin(months)))
        (counts.withColumn(MONTH_PARTITION, month)
         .repartition(MONTH_PARTITION)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(MONTH_PARTITION).parquet(results_table))

    _run_on_new_events(spark, source, checkpoint, handle, max_files_per_trigger)
    return daily_results(spark, results_table)


def daily_results(spark: SparkSession, results_table: str) -> DataFrame:
    """The stored per-day payment event counts."""
    try:
        df = spark.read.schema(_DAILY_SCHEMA).parquet(results_table)
    except AnalysisException:
        df = spark.createDataFrame([], _DAILY_SCHEMA)
    return df.select(*DAILY_COLUMNS)
