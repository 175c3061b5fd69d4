"""The customer entity table: one row per customer from four billing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subrev.functions import eur_value, qualifies
from subrev.plans import duckdb_sql as q
from subrev.plans.corrections import latest_sql, latest_versions
from subrev.plans.receivables import FAILED
from subrev.plans.staging import source_root
from subrev.session import ensure_utc
from subrev.sources import load_table, read_table, save_table

PROFILE_TABLE = "customer_billing_profile"
_TIES = ["customer_id", "subscription", "currency", "total", "status"]


def _parts(rows: DataFrame, **columns: Column) -> DataFrame:
    """Rows of one table as parts of customer profiles; what the table does not tell is NULL."""
    kinds = {"known": "boolean", "newest": "struct<updated_at:timestamp,segment:string>", "created_utc": "timestamp",
             "subscriptions": "bigint", "revenue": "decimal(38,2)", "last_paid_at": "timestamp", "open_invoices": "bigint", "failed": "bigint"}
    return rows.select("customer_id", *(columns.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()))


def customer_billing_profile(customers: DataFrame, subscriptions: DataFrame, invoices: DataFrame, updates: DataFrame) -> DataFrame:
    """Master data, active subscriptions, revenue, open invoices and failed payments of each customer.

    Every table contributes partial rows with the same columns.  They are
    united and summed up once, so Spark combines them before the only shuffle
    by customer, and a customer with very many rows needs no join.
    An invoice counts by its latest version; repeated rows count once.
    """
    latest = latest_versions(invoices, _TIES)
    open_now = ~F.coalesce("paid", F.lit(False)) & F.col("voided_at_utc").isNull() & F.col("status").isin("open", "uncollectible")
    failed = (updates.where(F.col("event_type") == FAILED).select("invoice_id", "event_id").distinct()
              .join(latest.select("invoice_id", "customer_id"), "invoice_id").select("customer_id", "event_id").distinct())
    running = subscriptions.where("canceled_at IS NULL").select("customer_id", "subscription_id").distinct()
    parts = (_parts(customers, known=F.lit(True), newest=F.struct("updated_at", "segment"), created_utc=F.col("created_utc"))
             .union(_parts(running, subscriptions=F.lit(1)))
             .union(_parts(latest, revenue=F.when(qualifies(), eur_value()), last_paid_at=F.when(qualifies(), F.col("paid_at_utc")),
                           open_invoices=open_now.cast("bigint")))
             .union(_parts(failed, failed=F.lit(1))))
    count = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)
    whole = parts.groupBy("customer_id").agg(
        F.max("known").alias("known"), F.max("newest").alias("newest"), F.min("created_utc").alias("created_utc"),
        count("subscriptions", "active_subscriptions"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue_eur"),
        F.max("last_paid_at").alias("last_paid_at"), count("open_invoices", "open_invoices"), count("failed", "failed_payments"))
    return whole.where("known").select("customer_id", "newest.segment", "created_utc", "active_subscriptions", "revenue_eur", "last_paid_at",
                                       "open_invoices", "failed_payments")


def run_customer_billing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the profile of every customer, replacing earlier ones."""
    ensure_utc(spark)
    tables = (read_table(spark, data_dir, t) for t in ("customers", "subscriptions", "invoices", "invoice_updates"))
    root = source_root(spark, data_dir)
    save_table(customer_billing_profile(*tables), PROFILE_TABLE, "overwrite", root)
    return load_table(spark, PROFILE_TABLE, root)


# Customer profiles in DuckDB SQL.
CUSTOMER_BILLING_PROFILE_SQL = f"""
WITH v AS ({latest_sql(*_TIES)}),
c AS (SELECT customer_id, min(created_utc) AS created FROM customers GROUP BY 1),
g AS (SELECT customer_id, segment FROM customers QUALIFY row_number() OVER (
  PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, segment DESC NULLS LAST) = 1),
s AS (SELECT customer_id, count(DISTINCT subscription_id) AS n FROM subscriptions WHERE canceled_at IS NULL GROUP BY 1),
i AS (SELECT customer_id, sum({q.eur_value()}) FILTER (WHERE {q.PAID_SUBSCRIPTION}) AS eur,
  max(paid_at_utc) FILTER (WHERE {q.PAID_SUBSCRIPTION}) AS last,
  count(*) FILTER (WHERE paid IS NOT TRUE AND voided_at_utc IS NULL AND status IN ('open', 'uncollectible')) AS open FROM v GROUP BY 1),
f AS (SELECT v.customer_id, count(DISTINCT event_id) AS n FROM invoice_updates u JOIN v USING (invoice_id)
  WHERE event_type = 'invoice.payment_failed' GROUP BY 1)
SELECT c.customer_id, g.segment, created, coalesce(s.n, 0), coalesce(eur, 0), last, coalesce(open, 0), coalesce(f.n, 0)
FROM c LEFT JOIN g USING (customer_id) LEFT JOIN s USING (customer_id) LEFT JOIN i USING (customer_id) LEFT JOIN f USING (customer_id)
"""
