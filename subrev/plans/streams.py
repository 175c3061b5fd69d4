"""Stream jobs over one data folder's change feed and invoice exports.

Each job keeps its tables under the folder's state root in the warehouse and
its checkpoint under the session's ``spark.checkpoint.dir``, both tagged by
the input location, so a second run over the same input resumes from the
checkpoint and finds nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subrev.plans.staging import source_root
from subrev.session import checkpoint_root, ensure_utc, input_tag
from subrev.sources.tables import table_path
from subrev.streaming import events, exports


def _locations(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    root = source_root(spark, data_dir)
    return f"{root}/{job}", f"{checkpoint_root(spark)}/{job}_{input_tag(data_dir)}"


def run_stream_dedupe_invoice_events(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    table, checkpoint = _locations(spark, data_dir, "invoice_events_clean")
    return events.dedupe_invoice_events(spark, table_path(data_dir, "invoice_updates"), table,
                                        checkpoint)


def run_stream_invoice_state(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    table, checkpoint = _locations(spark, data_dir, "invoice_state")
    return events.stream_invoice_state(spark, table_path(data_dir, "invoice_updates"), table,
                                       checkpoint)


def run_stream_daily_payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    results, checkpoint = _locations(spark, data_dir, "daily_payment_events")
    return events.stream_daily_payment_events(spark, table_path(data_dir, "invoice_updates"),
                                              f"{results}_log", results, checkpoint)


def run_stream_load_invoice_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    table, checkpoint = _locations(spark, data_dir, "invoices_raw_stream")
    return exports.stream_load_invoice_exports(spark, table_path(data_dir, "invoices"), table,
                                               checkpoint)


# Earliest copy of each event in DuckDB SQL.
STREAM_DEDUPE_INVOICE_EVENTS_SQL = """
SELECT event_id, invoice_id, event_type, event_ts, received_at, paid, paid_at_utc, voided_at_utc, total, status
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM invoice_updates)
WHERE rn = 1
"""

_LATEST = """(SELECT DISTINCT ON (invoice_id) invoice_id, {f} AS v FROM e WHERE {f} IS NOT NULL
              ORDER BY invoice_id, event_ts DESC, event_id DESC)"""

# Per-invoice state of the change feed in DuckDB SQL.
STREAM_INVOICE_STATE_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id) * FROM invoice_updates ORDER BY event_id, received_at),
base AS (SELECT invoice_id, count(*) AS event_count, max(event_ts) AS last_event_ts FROM e GROUP BY 1)
SELECT base.invoice_id, p.v AS paid, pa.v AS paid_at_utc, vo.v AS voided_at_utc, t.v AS total,
       s.v AS status, base.event_count, base.last_event_ts
FROM base
LEFT JOIN {_LATEST.format(f='paid')} p USING (invoice_id)
LEFT JOIN {_LATEST.format(f='paid_at_utc')} pa USING (invoice_id)
LEFT JOIN {_LATEST.format(f='voided_at_utc')} vo USING (invoice_id)
LEFT JOIN {_LATEST.format(f='total')} t USING (invoice_id)
LEFT JOIN {_LATEST.format(f='status')} s USING (invoice_id)
"""

# Per-day payment event counts in DuckDB SQL.
STREAM_DAILY_PAYMENT_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM invoice_updates ORDER BY event_id, received_at)
SELECT CAST(event_ts AS DATE) AS event_date,
  count(*) FILTER (WHERE event_type = 'invoice.paid') AS paid_events,
  count(*) FILTER (WHERE event_type = 'invoice.payment_failed') AS failed_events,
  count(*) FILTER (WHERE event_type = 'invoice.voided') AS voided_events,
  count(DISTINCT invoice_id) FILTER (WHERE event_type = 'invoice.paid') AS paid_invoices,
  count(*) FILTER (WHERE received_at > event_ts + INTERVAL 24 HOUR) AS late_events
FROM e GROUP BY 1
"""

# Distinct invoice export rows in DuckDB SQL.
STREAM_LOAD_INVOICE_EXPORTS_SQL = """
SELECT DISTINCT invoice_id, customer_id, invoice_ts, total, currency, paid, paid_at_utc, subscription,
  voided_at_utc, due_date_utc, coupon, status, amount_due, amount_paid, tax, billing_reason,
  period_start, period_end, description, exported_at
FROM invoices
"""
