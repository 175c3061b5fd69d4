"""Billing tables stored as Parquet, one folder or file per table.

Only the columns a report selects are read: the scans below are lazy, so
Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BILLING_TABLES = ("invoices", "customers", "subscriptions", "invoice_updates", "fx_rates",
                  "marketing_spend", "export_records")

_TS = T.TimestampType()
_MONEY = T.DecimalType(18, 2)

# Declared schemas of the billing exports, used where a reader must not infer.
INVOICES_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("invoice_ts", _TS),
    T.StructField("total", _MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("paid", T.BooleanType()),
    T.StructField("paid_at_utc", _TS),
    T.StructField("subscription", T.StringType()),
    T.StructField("voided_at_utc", _TS),
    T.StructField("due_date_utc", _TS),
    T.StructField("coupon", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("amount_due", _MONEY),
    T.StructField("amount_paid", _MONEY),
    T.StructField("tax", _MONEY),
    T.StructField("billing_reason", T.StringType()),
    T.StructField("period_start", _TS),
    T.StructField("period_end", _TS),
    T.StructField("description", T.StringType()),
    T.StructField("exported_at", _TS),
])

INVOICE_UPDATES_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("invoice_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_ts", _TS),
    T.StructField("received_at", _TS),
    T.StructField("paid", T.BooleanType()),
    T.StructField("paid_at_utc", _TS),
    T.StructField("voided_at_utc", _TS),
    T.StructField("total", _MONEY),
    T.StructField("status", T.StringType()),
])

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("created_utc", _TS),
    T.StructField("email", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("signup_channel", T.StringType()),
    T.StructField("updated_at", _TS),
])


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one billing table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
