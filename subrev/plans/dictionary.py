"""Column descriptions for the loaded billing tables.

The descriptions travel with the data in two ways: ``describe_columns``
attaches each one as the column's ``comment`` metadata, which Spark writes
into the Parquet schema and shows in ``DESCRIBE TABLE``; and
``column_descriptions`` lists them as a data dictionary beside each
column's type and fill, profiled in one aggregation pass per table.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subrev.plans.staging import source_root
from subrev.session import ensure_utc
from subrev.sources import load_table, read_table, save_table

# Human descriptions of the billing export columns, per table.
COLUMN_DESCRIPTIONS = {
    "invoices": {
        "invoice_id": "Invoice identifier from the billing system; an invoice can be exported more than once.",
        "customer_id": "Identifier of the billed customer; may name a customer missing from the customer export.",
        "invoice_ts": "When the invoice was created (UTC); its UTC day is the revenue day.",
        "total": "Invoice total in the invoice currency, including tax and discounts.",
        "currency": "Billing currency code as exported; case is not normalised.",
        "paid": "Whether the invoice has been paid.",
        "paid_at_utc": "When the payment succeeded (UTC); empty for unpaid invoices.",
        "subscription": "Subscription the invoice bills; empty for one-off invoices.",
        "voided_at_utc": "When the invoice was voided (UTC), if it was.",
        "due_date_utc": "Payment due date (UTC); may be empty or implausible and needs checking.",
        "coupon": "Coupon applied to the invoice, if any.",
        "status": "Billing status of the invoice (draft, open, paid, void, uncollectible).",
        "amount_due": "Amount the customer owes on the invoice.",
        "amount_paid": "Amount the customer has paid on the invoice.",
        "tax": "Tax included in the total.",
        "billing_reason": "Why the invoice was raised, such as a subscription cycle or a manual invoice.",
        "period_start": "Start of the service period the invoice covers (UTC).",
        "period_end": "End of the service period the invoice covers (UTC).",
        "description": "Free-text invoice description.",
        "exported_at": "When this version of the row was exported (UTC); later exports supersede earlier ones.",
    },
    "customers": {
        "customer_id": "Customer identifier; one customer can appear in several exports.",
        "created_utc": "When the customer account was created (UTC); its month is the activation cohort.",
        "email": "Contact email as entered; case and spacing are not normalised.",
        "name": "Customer or company name.",
        "country": "Country of the customer as exported.",
        "segment": "Business segment of the customer.",
        "signup_channel": "Marketing channel the customer signed up through.",
        "updated_at": "When this version of the customer row was exported (UTC).",
    },
    "subscriptions": {
        "subscription_id": "Subscription identifier; invoices name it as their subscription.",
        "customer_id": "Identifier of the customer who subscribed.",
        "plan": "Plan subscribed to; case is not normalised.",
        "billing_interval": "How often the subscription is billed: every month or every year.",
        "quantity": "Number of units, such as seats, that are billed.",
        "unit_amount": "Price of one unit for one billing interval, in the subscription currency.",
        "currency": "Currency code of the unit amount.",
        "status": "Billing status of the subscription (active, past_due, canceled).",
        "started_at": "When the subscription started (UTC).",
        "trial_end": "When its trial ends or ended (UTC); empty without a trial.",
        "canceled_at": "When it was canceled (UTC); empty while it runs.",
    },
}


def describe_columns(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """``df`` with each described column carrying its description as ``comment`` metadata."""
    for name in df.columns:
        if name in comments:
            df = df.withMetadata(name, {"comment": comments[name]})
    return df


def column_profile(df: DataFrame, table: str, comments: dict[str, str]) -> DataFrame:
    """One row per column: type, description, non-NULL rows and approximate distinct values."""
    stats = [F.struct(F.lit(f.name).alias("column_name"),
                      F.lit(f.dataType.simpleString()).alias("data_type"),
                      F.lit(comments.get(f.name)).cast("string").alias("description"),
                      F.count(f.name).alias("non_null_rows"),
                      F.approx_count_distinct(f.name).alias("approx_distinct"))
             for f in df.schema.fields]
    return (df.agg(F.count(F.lit(1)).alias("table_rows"), F.array(*stats).alias("cols"))
            .select(F.lit(table).alias("table_name"), "table_rows", F.inline("cols")))


def column_descriptions(tables: dict[str, DataFrame],
                        descriptions: dict[str, dict[str, str]] = COLUMN_DESCRIPTIONS) -> DataFrame:
    """The data dictionary of ``tables``, with the columns that lack a description flagged by NULL."""
    profiles = [column_profile(df, name, descriptions.get(name, {})) for name, df in tables.items()]
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "data_type", "description",
                      "table_rows", "non_null_rows", "approx_distinct")


def store_described_tables(spark: SparkSession, data_dir: str, names: Iterable[str] = COLUMN_DESCRIPTIONS) -> dict[str, DataFrame]:
    """Store billing tables with a description on every column, replacing their rows; returns them as stored.

    The descriptions are part of the stored files, so every later reader finds them.
    """
    root = f"{source_root(spark, data_dir)}/described"
    for name in names:
        save_table(describe_columns(read_table(spark, data_dir, name), COLUMN_DESCRIPTIONS[name]), name, "overwrite", root, register=False)
    return {name: load_table(spark, name, root) for name in names}


def billing_data_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """Every column of the tables with its place, type, stored description and number of NULL rows."""
    listed = []
    for name, df in tables.items():
        columns = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                            F.lit(f.metadata.get("comment")).cast("string").alias("description"), F.count_if(F.col(f"`{f.name}`").isNull()).alias("null_rows"))
                   for i, f in enumerate(df.schema)]
        listed.append(df.agg(F.array(*columns).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.union, listed).orderBy("table_name", "position")


def run_billing_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the billing tables with descriptions and list the dictionary that the stored tables hold."""
    ensure_utc(spark)
    return billing_data_dictionary(store_described_tables(spark, data_dir))


def run_column_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store invoices and customers with their column descriptions and profile the stored tables."""
    ensure_utc(spark)
    tables = store_described_tables(spark, data_dir, ["invoices", "customers"])
    stored = {name: {f.name: f.metadata.get("comment") for f in df.schema} for name, df in tables.items()}
    return column_descriptions(tables, stored).orderBy("table_name", "column_name")


# NULL rows per column of the three billing tables in DuckDB SQL.
DICTIONARY_NULL_ROWS_SQL = """
WITH t AS (SELECT 'invoices' AS name, i::JSON AS r FROM invoices i UNION ALL SELECT 'customers', c::JSON FROM customers c
  UNION ALL SELECT 'subscriptions', s::JSON FROM subscriptions s)
SELECT name, key, count(*) FILTER (WHERE json_extract_string(r, '$.' || key) IS NULL)
FROM (SELECT name, r, unnest(json_keys(r)) AS key FROM t) GROUP BY 1, 2
"""
