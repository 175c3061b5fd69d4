"""Receivables and payment collection: open invoices, time to pay, failures and dunning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subrev.functions import month_label, rounded_share, utc_day
from subrev.functions.calendar import MICROS_PER_DAY
from subrev.operators.events import EVENT_FIELDS, invoice_event_state, unique_events
from subrev.operators.quantiles import exact_lower_quantile
from subrev.operators.versions import latest_invoice_versions
from subrev.plans import duckdb_sql as q
from subrev.plans.jobs import table_job
from subrev.plans.lifecycle import USD_TO_EUR
from subrev.plans.quality import bad_due_date
from subrev.plans.staging import source_root
from subrev.session import checkpoint_root, ensure_utc
from subrev.sources import read_table
from subrev.sources.keyed import KeyedTable
from subrev.sources.tables import INVOICE_UPDATES_SCHEMA, INVOICES_SCHEMA

PAID, FAILED, VOIDED = "invoice.paid", "invoice.payment_failed", "invoice.voided"
CURRENT_INVOICES_TABLE = "invoices_current"


def receivables_aging(invoices: DataFrame) -> DataFrame:
    """Open, unpaid invoices by days past due at the last invoice day of the data."""
    as_of = invoices.select(F.max(utc_day("invoice_ts"))).scalar()
    latest = latest_invoice_versions(invoices, ["status", "due_date_utc", "total", "currency"])
    open_rows = latest.where(~F.coalesce("paid", F.lit(False)) & F.col("voided_at_utc").isNull()
                             & F.col("status").isin("open", "uncollectible"))
    days = F.datediff(as_of, utc_day("due_date_utc"))
    bucket = (F.when(bad_due_date(), "no_due_date").when(days <= 0, "not_due")
              .when(days <= 30, "1_30").when(days <= 60, "31_60").when(days <= 90, "61_90")
              .otherwise("over_90"))
    value = (F.when(F.lower("currency") == "usd", F.col("total") * F.lit(USD_TO_EUR))
             .when(F.lower("currency") == "eur", F.col("total")))
    return (open_rows.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("invoice_count"),
                 F.round(F.coalesce(F.sum(value), F.lit(0)), 2).cast("decimal(38,2)").alias("open_eur"))
            .orderBy("bucket"))


def days_to_pay(invoices: DataFrame) -> DataFrame:
    """Delay from invoice to payment per invoice month: mean, lower median, max, share over 30 days.

    The (month, delay) pairs are checkpointed once: the statistics and the
    two passes of the exact median read that narrow table instead of each
    re-sorting the latest-version selection over whole invoice rows.
    """
    checkpoint_root(invoices.sparkSession)
    paid = latest_invoice_versions(invoices, ["invoice_ts"]).where(F.col("paid") & F.col("paid_at_utc").isNotNull())
    delays = paid.select(
        month_label(utc_day("invoice_ts")).alias("month_year"),
        ((F.unix_micros("paid_at_utc") - F.unix_micros("invoice_ts")) / F.lit(MICROS_PER_DAY)).alias("d")
    ).checkpoint(eager=True)
    stats = delays.groupBy("month_year").agg(
        F.count(F.lit(1)).alias("paid_invoices"), F.avg("d").alias("mean_days"),
        F.max("d").alias("max_days"), F.count_if(F.col("d") > 30).alias("over_30"))
    median = exact_lower_quantile(delays, ["month_year"], "d", 0.5, 1 / 1440, "median_days")
    return (stats.join(median, "month_year", "left")
            .select("month_year", "paid_invoices", "mean_days", "median_days", "max_days",
                    rounded_share("over_30", "paid_invoices").alias("share_over_30"))
            .orderBy("month_year"))


def payment_events(updates: DataFrame) -> DataFrame:
    """The payment attempts of the change feed, each event once, with only the columns that they need."""
    columns = ["event_id", "invoice_id", "event_type", "event_ts", "received_at"]
    return unique_events(updates.select(columns)).where(F.col("event_type").isin(PAID, FAILED))


def payment_failure_rate(updates: DataFrame) -> DataFrame:
    """Monthly share of payment attempts (paid or failed events) that failed."""
    attempts = (payment_events(updates)
                .select(month_label(utc_day("event_ts")).alias("month_year"), "invoice_id",
                        (F.col("event_type") == FAILED).alias("failed")))
    per_invoice = (attempts.groupBy("month_year", "invoice_id")
                   .agg(F.count(F.lit(1)).alias("a"), F.count_if("failed").alias("f")))
    per_month = (per_invoice.groupBy("month_year")
                 .agg(F.sum("a").alias("attempts"), F.sum("f").alias("failures"),
                      F.count_if(F.col("f") > 0).alias("failing_invoices")))
    return (per_month.select("month_year", F.col("attempts").cast("bigint"),
                             F.col("failures").cast("bigint"),
                             rounded_share("failures", "attempts").alias("failure_rate"),
                             F.col("failing_invoices").cast("bigint"))
            .orderBy("month_year"))


def dunning_recovery(updates: DataFrame) -> DataFrame:
    """Invoices with a failed payment, how many were paid later, by month of first failure."""
    events = payment_events(updates)
    failures = (events.where(F.col("event_type") == FAILED)
                .groupBy("invoice_id").agg(F.min("event_ts").alias("first_failure")))
    paid = events.where(F.col("event_type") == PAID).select("invoice_id", F.col("event_ts").alias("paid_ts"))
    recovered = (failures.join(paid, "invoice_id")
                 .where(F.col("paid_ts") > F.col("first_failure"))
                 .groupBy("invoice_id").agg(F.min("paid_ts").alias("recovered_at")))
    per = failures.join(recovered, "invoice_id", "left")
    days = (F.unix_micros("recovered_at") - F.unix_micros("first_failure")) / F.lit(MICROS_PER_DAY)
    per_month = (per.groupBy(month_label(utc_day("first_failure")).alias("month_year"))
                 .agg(F.count(F.lit(1)).alias("failed_invoices"),
                      F.count("recovered_at").alias("recovered_invoices"),
                      F.avg(days).alias("mean_days_to_recover")))
    return (per_month.select("month_year", "failed_invoices", "recovered_invoices",
                             rounded_share("recovered_invoices", "failed_invoices").alias("recovery_rate"),
                             "mean_days_to_recover")
            .orderBy("month_year"))


def merge_invoice_events(latest: DataFrame, events: DataFrame) -> DataFrame:
    """Invoices with their events applied, field by field.

    ``latest`` holds one row per invoice and ``events`` one per event.  Returns
    every invoices column with the five event fields updated, ``event_count``,
    ``last_event_ts``, and the five values before any event as ``exported``.
    Events of unknown invoices are ignored.
    """
    # Events are combined per invoice before the shuffle; those of unknown invoices fall away in the join.
    joined = latest.alias("b").join(invoice_event_state(events).alias("s"), "invoice_id", "left")
    columns = [F.coalesce(f"s.{c}", f"b.{c}").alias(c) if c in EVENT_FIELDS else F.col(c) for c in latest.columns]
    return joined.select(*columns, F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"), "last_event_ts",
                         F.struct(*(F.col(f"b.{c}") for c in EVENT_FIELDS)).alias("exported"))


_EXPORTED = T.StructType([INVOICES_SCHEMA[f] for f in EVENT_FIELDS])
_CURRENT_SCHEMA = T.StructType([*INVOICES_SCHEMA.fields, T.StructField("event_count", T.LongType()),
                                T.StructField("last_event_ts", T.TimestampType()), T.StructField("exported", _EXPORTED)])


def current_invoices(spark: SparkSession, table: str = CURRENT_INVOICES_TABLE, root: str | None = None) -> KeyedTable:
    """The stored table of current invoices; ``exported`` keeps the values that events have replaced."""
    return KeyedTable(spark, table, "invoice_id", _CURRENT_SCHEMA, root)


def upsert_current_invoices(invoices: DataFrame, updates: DataFrame, table: str = CURRENT_INVOICES_TABLE,
                            root: str | None = None) -> DataFrame:
    """Bring the stored current invoices up to date with new exports and new events; returns the table.

    Both may overlap with earlier ones or repeat them.  The events are kept in a
    table of their own, so late events and events that arrive before their
    invoice still count.  Only the buckets of the invoices that are named are
    read and written.
    """
    spark = invoices.sparkSession
    current = current_invoices(spark, table, root)
    events = KeyedTable(spark, f"{table}_events", "invoice_id", INVOICE_UPDATES_SCHEMA, root, current.buckets)
    touched = events.upsert(updates, unique_events)
    touched |= current.buckets_of(invoices)
    if touched:
        exported = [F.col(f"exported.{c}").alias(c) if c in EVENT_FIELDS else F.col(c) for c in INVOICES_SCHEMA.names]
        exports = current.read(touched).select(exported).unionByName(invoices.select(INVOICES_SCHEMA.names))
        current.replace(merge_invoice_events(latest_invoice_versions(exports), events.read(touched)))
    return current.read()


def run_apply_invoice_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored invoices and return each invoice's state."""
    ensure_utc(spark)
    current = upsert_current_invoices(read_table(spark, data_dir, "invoices"), read_table(spark, data_dir, "invoice_updates"),
                                      root=source_root(spark, data_dir))
    return current.select("invoice_id", *EVENT_FIELDS, "event_count", "last_event_ts")


run_receivables_aging = table_job(receivables_aging, "invoices")
run_days_to_pay = table_job(days_to_pay, "invoices")
run_payment_failure_rate = table_job(payment_failure_rate, "invoice_updates")
run_dunning_recovery = table_job(dunning_recovery, "invoice_updates")

_LATEST = """latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY exported_at DESC,
      CASE WHEN paid THEN 2 WHEN NOT paid THEN 1 ELSE 0 END DESC,
      paid_at_utc DESC NULLS LAST, voided_at_utc DESC NULLS LAST,
      invoice_ts DESC NULLS LAST, customer_id DESC NULLS LAST, total DESC NULLS LAST,
      currency DESC NULLS LAST, subscription DESC NULLS LAST, due_date_utc DESC NULLS LAST,
      coupon DESC NULLS LAST, status DESC NULLS LAST, amount_due DESC NULLS LAST,
      amount_paid DESC NULLS LAST, tax DESC NULLS LAST, billing_reason DESC NULLS LAST,
      period_start DESC NULLS LAST, period_end DESC NULLS LAST, description DESC NULLS LAST) AS rn
    FROM invoices) WHERE rn = 1
)"""

_EVENTS = """ev AS (
  SELECT DISTINCT ON (event_id) * FROM invoice_updates ORDER BY event_id, received_at
)"""

# Open receivables by days past due in DuckDB SQL.
RECEIVABLES_AGING_SQL = f"""
WITH {_LATEST}, o AS (
  SELECT *, date_diff('day', {q.utc_day('due_date_utc')},
    (SELECT max({q.utc_day('invoice_ts')}) FROM invoices)) AS d FROM latest
  WHERE paid IS NOT TRUE AND voided_at_utc IS NULL AND status IN ('open', 'uncollectible')
)
SELECT CASE WHEN due_date_utc IS NULL OR due_date_utc < TIMESTAMPTZ '1971-01-01 00:00:00+00' THEN 'no_due_date'
  WHEN d <= 0 THEN 'not_due' WHEN d <= 30 THEN '1_30' WHEN d <= 60 THEN '31_60' WHEN d <= 90 THEN '61_90'
  ELSE 'over_90' END AS bucket, count(*) AS invoice_count,
  CAST(round(coalesce(sum(CASE WHEN lower(currency) = 'usd' THEN total * 0.91
    WHEN lower(currency) = 'eur' THEN total END), 0), 2) AS DECIMAL(38,2)) AS open_eur
FROM o GROUP BY 1 ORDER BY 1
"""

# Days to pay per invoice month in DuckDB SQL.
DAYS_TO_PAY_SQL = f"""
WITH {_LATEST}, d AS (
  SELECT {q.month_label(q.utc_day('invoice_ts'))} AS month_year,
    (epoch_us(paid_at_utc) - epoch_us(invoice_ts)) / 86400000000.0 AS d
  FROM latest WHERE paid AND paid_at_utc IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY month_year ORDER BY d) AS pos,
    count(*) OVER (PARTITION BY month_year) AS n FROM d
)
SELECT month_year, count(*) AS paid_invoices, avg(d) AS mean_days,
  max(d) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) AS median_days, max(d) AS max_days,
  CAST({q.round_div('count(*) FILTER (WHERE d > 30)', 'count(*)', 4)} AS DECIMAL(10,4)) AS share_over_30
FROM r GROUP BY 1 ORDER BY 1
"""

# Monthly payment failure rate in DuckDB SQL.
PAYMENT_FAILURE_RATE_SQL = f"""
WITH {_EVENTS}, a AS (
  SELECT {q.month_label(q.utc_day('event_ts'))} AS month_year, invoice_id, event_type = 'invoice.payment_failed' AS failed
  FROM ev WHERE event_type IN ('invoice.paid', 'invoice.payment_failed')
)
SELECT month_year, count(*) AS attempts, count(*) FILTER (WHERE failed) AS failures,
  CAST({q.round_div('count(*) FILTER (WHERE failed)', 'count(*)', 4)} AS DECIMAL(10,4)) AS failure_rate,
  count(DISTINCT invoice_id) FILTER (WHERE failed) AS failing_invoices
FROM a GROUP BY 1 ORDER BY 1
"""

# Dunning recovery by month of first failure in DuckDB SQL.
DUNNING_RECOVERY_SQL = f"""
WITH {_EVENTS}, f AS (
  SELECT invoice_id, min(event_ts) AS ff FROM ev WHERE event_type = 'invoice.payment_failed' GROUP BY 1
), r AS (
  SELECT f.invoice_id, f.ff, (SELECT min(p.event_ts) FROM ev p WHERE p.invoice_id = f.invoice_id
    AND p.event_type = 'invoice.paid' AND p.event_ts > f.ff) AS rec FROM f
)
SELECT {q.month_label(q.utc_day('ff'))} AS month_year, count(*) AS failed_invoices, count(rec) AS recovered_invoices,
  CAST({q.round_div('count(rec)', 'count(*)', 4)} AS DECIMAL(10,4)) AS recovery_rate,
  avg((epoch_us(rec) - epoch_us(ff)) / 86400000000.0) AS mean_days_to_recover
FROM r GROUP BY 1 ORDER BY 1
"""

# Current payment state per invoice after the change feed in DuckDB SQL.
APPLY_INVOICE_UPDATES_SQL = f"""
WITH {_LATEST}, {_EVENTS}, e AS (SELECT * FROM ev WHERE invoice_id IN (SELECT invoice_id FROM latest)),
s AS (
  SELECT invoice_id,
    arg_max(paid, (event_ts, event_id)) FILTER (WHERE paid IS NOT NULL) AS paid,
    arg_max(paid_at_utc, (event_ts, event_id)) FILTER (WHERE paid_at_utc IS NOT NULL) AS paid_at_utc,
    arg_max(voided_at_utc, (event_ts, event_id)) FILTER (WHERE voided_at_utc IS NOT NULL) AS voided_at_utc,
    arg_max(total, (event_ts, event_id)) FILTER (WHERE total IS NOT NULL) AS total,
    arg_max(status, (event_ts, event_id)) FILTER (WHERE status IS NOT NULL) AS status,
    count(DISTINCT event_id) AS event_count, max(event_ts) AS last_event_ts
  FROM e GROUP BY invoice_id
)
SELECT l.invoice_id, coalesce(s.paid, l.paid) AS paid, coalesce(s.paid_at_utc, l.paid_at_utc) AS paid_at_utc,
  coalesce(s.voided_at_utc, l.voided_at_utc) AS voided_at_utc, coalesce(s.total, l.total) AS total,
  coalesce(s.status, l.status) AS status, coalesce(s.event_count, 0) AS event_count, s.last_event_ts
FROM latest l LEFT JOIN s USING (invoice_id) ORDER BY l.invoice_id
"""
