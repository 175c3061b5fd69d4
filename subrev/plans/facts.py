"""The wide invoice table that dashboards read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subrev.functions import eur_value, qualifies, utc_day
from subrev.plans import duckdb_sql as q
from subrev.plans.breakdowns import subscription_plans
from subrev.plans.corrections import given_back, latest_sql, latest_versions
from subrev.plans.staging import source_root
from subrev.session import ensure_utc
from subrev.sources import load_table, read_table, save_table

INVOICE_FACTS_TABLE = "invoice_facts"
_TIES = ["customer_id", "subscription", "currency", "total", "invoice_ts"]


def customer_traits(customers: DataFrame) -> DataFrame:
    """``customer_id, low, high, segment, country_code``: the traits of a customer from ``low`` up to, not including, ``high``.

    The first version also holds before it was exported, so its ``low`` is NULL;
    the last one has no ``high``.
    """
    country = F.upper(F.regexp_replace("country", r"^\s+|\s+$", ""))
    versions = (customers.groupBy("customer_id", "updated_at")
                .agg(F.max(F.struct("segment", country.alias("country_code"))).alias("traits")))
    by_time = Window.partitionBy("customer_id").orderBy("updated_at")
    return versions.select("customer_id", F.when(F.lag("updated_at").over(by_time).isNotNull(), F.col("updated_at")).alias("low"),
                           F.lead("updated_at").over(by_time).alias("high"), "traits.*")


def invoice_fact_table(invoices: DataFrame, customers: DataFrame, subscriptions: DataFrame, credit_notes: DataFrame, refunds: DataFrame) -> DataFrame:
    """Each invoice once, in EUR, with its plan, the money given back, and the customer's segment and country at invoice time.

    Unpaid and one-off invoices are included; repeated rows in any table change nothing.
    The customer's version is found by an equal id and a time range, so Spark
    can split a customer with very many invoices.
    """
    rows = latest_versions(invoices, _TIES)
    returned = (given_back(credit_notes, "credit_note_id", "eur").union(given_back(refunds, "refund_id", "eur"))
                .groupBy("invoice_id").agg(F.sum("eur").alias("returned")))
    traits = customer_traits(customers)
    at = F.coalesce(rows["invoice_ts"], F.lit("0001-01-01").cast("timestamp"))
    then = ((rows["customer_id"] == traits["customer_id"]) & (traits["low"].isNull() | (traits["low"] <= at))
            & (traits["high"].isNull() | (at < traits["high"])))
    return (rows.join(traits, then, "left").drop(traits["customer_id"])
            .join(subscription_plans(subscriptions), "subscription", "left").join(returned, "invoice_id", "left")
            .select("invoice_id", "customer_id", utc_day("invoice_ts").alias("invoice_date"), eur_value().alias("revenue_eur"),
                    qualifies().alias("qualifies"), F.coalesce("returned", F.lit(0)).cast("decimal(38,2)").alias("returned_eur"),
                    "plan", "billing_interval", "segment", "country_code"))


def run_invoice_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the invoice facts, replacing earlier ones."""
    ensure_utc(spark)
    tables = (read_table(spark, data_dir, t) for t in ("invoices", "customers", "subscriptions", "credit_notes", "refunds"))
    root = source_root(spark, data_dir)
    save_table(invoice_fact_table(*tables), INVOICE_FACTS_TABLE, "overwrite", root)
    return load_table(spark, INVOICE_FACTS_TABLE, root)


# Invoice facts in DuckDB SQL.
INVOICE_FACT_TABLE_SQL = f"""
WITH v AS ({latest_sql(*_TIES)}),
g AS (SELECT invoice_id, sum(eur) AS eur FROM (
  SELECT invoice_id, {q.eur_value('amount')} AS eur FROM (SELECT DISTINCT * FROM credit_notes)
  UNION ALL SELECT invoice_id, {q.eur_value('amount')} FROM (SELECT DISTINCT * FROM refunds)) GROUP BY 1),
c AS (SELECT customer_id, updated_at, segment, upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS country FROM customers),
t AS (SELECT v.invoice_id, c.segment, c.country FROM v JOIN c USING (customer_id) QUALIFY row_number() OVER (PARTITION BY v.invoice_id
  ORDER BY updated_at <= invoice_ts DESC, CASE WHEN updated_at <= invoice_ts THEN updated_at END DESC, updated_at,
  segment DESC NULLS LAST, country DESC NULLS LAST) = 1)
SELECT v.invoice_id, v.customer_id, {q.utc_day('invoice_ts')}, {q.eur_value('v.total', 'v.currency')}, coalesce({q.PAID_SUBSCRIPTION}, false), coalesce(g.eur, 0),
  lower(trim(s.plan)), CASE WHEN s.plan IS NOT NULL THEN s.billing_interval END, t.segment, t.country
FROM v LEFT JOIN g USING (invoice_id) LEFT JOIN t USING (invoice_id) LEFT JOIN subscriptions s ON v.subscription = s.subscription_id
"""
