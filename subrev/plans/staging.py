"""Staging tables built from the repeated billing exports.

Exports repeat rows (an append that ran twice) and re-export changed
versions.  These jobs keep the latest version per key, convert to EUR, reload
without copies, and version the customer history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subrev.functions import eur_value, qualifies, utc_day
from subrev.operators.sequence import number_within_key
from subrev.operators.versions import latest_customer_rows, latest_invoice_versions
from subrev.plans import duckdb_sql as q
from subrev.session import checkpoint_root, ensure_utc, input_tag, warehouse_root
from subrev.sources import load_table, read_table, save_table, table_exists

LATEST_INVOICES_TABLE = "invoices_latest"
CUSTOMER_DIMENSION_TABLE = "customers_latest"
RELOADED_INVOICES_TABLE = "invoices_reloaded"
CUSTOMER_HISTORY_TABLE = "customer_history"


def source_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for tables that accumulate state from one source folder."""
    return f"{warehouse_root(spark)}/subrev_{input_tag(data_dir)}"


def write_latest_invoice_versions(invoices: DataFrame, root: str | None = None) -> DataFrame:
    """Store the latest version of each invoice as the staging table, replacing it."""
    save_table(latest_invoice_versions(invoices), LATEST_INVOICES_TABLE, "overwrite", root)
    return load_table(invoices.sparkSession, LATEST_INVOICES_TABLE, root)


def invoices_eur_staging(invoices: DataFrame) -> DataFrame:
    """Every invoice row with its UTC day, EUR amount and whether it is paid subscription revenue."""
    return invoices.select("invoice_id", "customer_id", "invoice_ts",
                           utc_day("invoice_ts").alias("invoice_date"), "total", "currency",
                           eur_value().alias("revenue_eur"), qualifies().alias("qualifies"),
                           "subscription", "exported_at")


def reload_invoices(incoming: DataFrame, table: str = RELOADED_INVOICES_TABLE,
                    root: str | None = None) -> DataFrame:
    """Append the rows of ``incoming`` that the table does not hold yet.

    Rows equal in every column are one row, NULLs included; one aggregate over
    the incoming and the stored rows finds the new ones.  A rerun, or a rerun after a failed
    job (whose output Spark's commit protocol discards), appends nothing new,
    so the table always holds each exported row once.  Of the table, only rows
    exported in the time span of ``incoming`` are compared, which the Parquet
    statistics of older loads rule out without reading them.
    """
    spark = incoming.sparkSession
    if table_exists(spark, table, root):
        first, last = incoming.agg(F.min("exported_at"), F.max("exported_at")).first()
        near = F.col("exported_at").isNull() | F.col("exported_at").between(F.lit(first), F.lit(last))
        stored = load_table(spark, table, root).where(near).select(*incoming.columns)
        rows = incoming.withColumn("_stored", F.lit(False)).union(stored.withColumn("_stored", F.lit(True)))
        new_rows = rows.groupBy(*incoming.columns).agg(F.bool_or("_stored").alias("_stored")).where("NOT _stored").drop("_stored")
    else:
        new_rows = incoming.distinct()
    save_table(new_rows, table, "append", root)
    return load_table(spark, table, root)


def latest_customer_dimension(customers: DataFrame) -> DataFrame:
    """One current row per customer with normalised email (trimmed, lower) and country (trimmed, upper)."""
    latest = latest_customer_rows(customers)
    return latest.select(
        "customer_id", "created_utc",
        F.lower(F.regexp_replace("email", r"^\s+|\s+$", "")).alias("email_norm"),
        F.upper(F.regexp_replace("country", r"^\s+|\s+$", "")).alias("country_code"),
        "segment", "signup_channel", "updated_at")


def write_customer_dimension(customers: DataFrame, root: str | None = None) -> DataFrame:
    save_table(latest_customer_dimension(customers), CUSTOMER_DIMENSION_TABLE, "overwrite", root)
    return load_table(customers.sparkSession, CUSTOMER_DIMENSION_TABLE, root)


HISTORY_VALUES = ["created_utc", "email", "name", "country", "segment", "signup_channel"]


def customer_history(customers: DataFrame) -> DataFrame:
    """Versioned customer history: distinct rows ordered per customer, with validity ranges.

    Versions are numbered from one global sort rather than a window per
    customer, so a customer with very many versions is spread over many
    tasks.  ``valid_to`` is the next version's ``updated_at``; a version is
    current when that is NULL.
    """
    versions = customers.select("customer_id", "updated_at", *HISTORY_VALUES).distinct()
    order = [F.col("updated_at").asc_nulls_first(), F.col("created_utc").asc_nulls_first(),
             F.col("segment").asc_nulls_first(), F.col("email").asc_nulls_first(),
             F.col("name").asc_nulls_first(), F.col("country").asc_nulls_first(),
             F.col("signup_channel").asc_nulls_first()]
    numbered = number_within_key(versions, "customer_id", order, "updated_at", "version_no", "valid_to")
    return numbered.select(
        "customer_id", "version_no", F.col("updated_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"), *HISTORY_VALUES)


def merge_customer_history(customers: DataFrame, table: str = CUSTOMER_HISTORY_TABLE,
                           root: str | None = None) -> DataFrame:
    """Merge new customer versions into the history table; reruns add nothing.

    Stored versions and incoming rows are combined, and the history is
    rebuilt from the union.  The rebuilt history is checkpointed to the
    shared checkpoint folder before it replaces the table it was read from.
    """
    spark = customers.sparkSession
    incoming = customers.select("customer_id", "updated_at", *HISTORY_VALUES)
    if table_exists(spark, table, root):
        stored = load_table(spark, table, root).select(
            "customer_id", F.col("valid_from").alias("updated_at"), *HISTORY_VALUES)
        incoming = incoming.unionByName(stored)
        checkpoint_root(spark)
        merged = customer_history(incoming).checkpoint(eager=True)
    else:
        merged = customer_history(incoming)
    save_table(merged, table, "overwrite", root)
    return load_table(spark, table, root)


def customers_sharing_email(customers: DataFrame) -> DataFrame:
    """Normalised emails used by two or more customer ids, with the ids in ascending order."""
    pairs = (customers.where(F.col("email").isNotNull())
             .select(F.lower(F.regexp_replace("email", r"^\s+|\s+$", "")).alias("email_norm"), "customer_id")
             .distinct())
    return (pairs.groupBy("email_norm")
            .agg(F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
            .withColumn("customer_count", F.size("customer_ids").cast("bigint"))
            .where(F.col("customer_count") >= 2)
            .orderBy("email_norm"))


def customer_identity_clusters(customers: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Group customer ids linked through shared normalised emails into components.

    Label propagation on the customer-email graph: each email takes the
    least label of its customers, each customer the least label of its
    emails and of the customer its label names (pointer jumping, so a label
    travels along a long chain of shared emails in far fewer rounds than the
    chain has links).  Every label is always the id of a customer in the
    same component and only decreases, so the fixed point is the least id
    of each component.  Each round is a few joins and aggregations whose
    result is checkpointed to the shared checkpoint folder, which bounds
    lineage and lets a lost executor's work be redone from the last round.
    ``cluster_id`` is the least id of the component.  The rounds run until
    no label changes; a ``max_rounds`` that is reached first raises instead
    of returning unfinished components.
    """
    spark = customers.sparkSession
    checkpoint_root(spark)
    ids = customers.select("customer_id").distinct()
    edges = (customers.where(F.col("email").isNotNull())
             .select(F.lower(F.regexp_replace("email", r"^\s+|\s+$", "")).alias("email"), "customer_id")
             .distinct().checkpoint(eager=True))
    labels = ids.select("customer_id", F.col("customer_id").alias("label")).checkpoint(eager=True)
    rounds = 0
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"identity clusters did not converge within {max_rounds} rounds")
        rounds += 1
        email_label = (edges.join(labels, "customer_id")
                       .groupBy("email").agg(F.min("label").alias("label")))
        pushed = (edges.join(email_label, "email")
                  .groupBy("customer_id").agg(F.min("label").alias("pushed")))
        jump = labels.select(F.col("customer_id").alias("label"), F.col("label").alias("jumped"))
        best = F.least("label", F.coalesce("pushed", "label"), F.coalesce("jumped", "label"))
        nxt = (labels.join(pushed, "customer_id", "left").join(jump, "label", "left")
               .select("customer_id", best.alias("label"), (best < F.col("label")).alias("changed"))
               .checkpoint(eager=True))
        labels = nxt.select("customer_id", "label")
        if nxt.where("changed").limit(1).count() == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select("customer_id", F.col("label").alias("cluster_id"), "cluster_size")
            .orderBy("customer_id"))


def run_latest_invoice_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return write_latest_invoice_versions(read_table(spark, data_dir, "invoices"))


def run_invoices_eur_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return invoices_eur_staging(read_table(spark, data_dir, "invoices"))


def run_idempotent_invoice_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the invoices of ``data_dir`` into that source's reloaded table, twice.

    The second load stands for a rerun after a stop: it must add nothing.
    """
    ensure_utc(spark)
    root = source_root(spark, data_dir)
    invoices = read_table(spark, data_dir, "invoices")
    reload_invoices(invoices, root=root)
    return reload_invoices(invoices, root=root)


def run_latest_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return write_customer_dimension(read_table(spark, data_dir, "customers"))


def run_customer_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer export of ``data_dir`` into that source's history table."""
    ensure_utc(spark)
    root = source_root(spark, data_dir)
    return merge_customer_history(read_table(spark, data_dir, "customers"), root=root) \
        .orderBy("customer_id", "version_no")


def run_customers_sharing_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_sharing_email(read_table(spark, data_dir, "customers"))


def run_customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_identity_clusters(read_table(spark, data_dir, "customers"))


_INVOICE_COLUMNS = ("invoice_id, customer_id, invoice_ts, total, currency, paid, paid_at_utc, subscription, "
                    "voided_at_utc, due_date_utc, coupon, status, amount_due, amount_paid, tax, billing_reason, "
                    "period_start, period_end, description, exported_at")

# Latest version per invoice in DuckDB SQL.
LATEST_INVOICE_VERSIONS_SQL = f"""
SELECT {_INVOICE_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY exported_at DESC,
    CASE WHEN paid THEN 2 WHEN NOT paid THEN 1 ELSE 0 END DESC,
    paid_at_utc DESC NULLS LAST, voided_at_utc DESC NULLS LAST,
    invoice_ts DESC NULLS LAST, customer_id DESC NULLS LAST, total DESC NULLS LAST,
    currency DESC NULLS LAST, subscription DESC NULLS LAST, due_date_utc DESC NULLS LAST,
    coupon DESC NULLS LAST, status DESC NULLS LAST, amount_due DESC NULLS LAST,
    amount_paid DESC NULLS LAST, tax DESC NULLS LAST, billing_reason DESC NULLS LAST,
    period_start DESC NULLS LAST, period_end DESC NULLS LAST, description DESC NULLS LAST) AS rn
  FROM invoices) WHERE rn = 1
"""

# Invoice staging with EUR amounts in DuckDB SQL.
INVOICES_EUR_STAGING_SQL = f"""
SELECT invoice_id, customer_id, invoice_ts, {q.utc_day('invoice_ts')} AS invoice_date, total, currency,
  CAST({q.eur_value()} AS DECIMAL(18,2)) AS revenue_eur,
  coalesce({q.PAID_SUBSCRIPTION}, false) AS qualifies, subscription, exported_at
FROM invoices
"""

# Distinct invoice rows in DuckDB SQL.
IDEMPOTENT_INVOICE_RELOAD_SQL = f"SELECT DISTINCT {_INVOICE_COLUMNS} FROM invoices"

# Current customer dimension in DuckDB SQL.
LATEST_CUSTOMER_DIMENSION_SQL = """
SELECT customer_id, created_utc, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_norm,
  upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS country_code, segment, signup_channel, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST,
  created_utc DESC NULLS LAST, segment DESC NULLS LAST, email DESC NULLS LAST, name DESC NULLS LAST,
  country DESC NULLS LAST, signup_channel DESC NULLS LAST) AS rn FROM customers) WHERE rn = 1
"""

# Versioned customer history in DuckDB SQL.
CUSTOMER_HISTORY_SCD2_SQL = """
WITH v AS (SELECT DISTINCT customer_id, updated_at, created_utc, email, name, country, segment, signup_channel
           FROM customers),
o AS (SELECT *, row_number() OVER w AS version_no, lead(updated_at) OVER w AS valid_to FROM v
      WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST, created_utc NULLS FIRST,
        segment NULLS FIRST, email NULLS FIRST, name NULLS FIRST, country NULLS FIRST, signup_channel NULLS FIRST))
SELECT customer_id, CAST(version_no AS INTEGER), updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
  created_utc, email, name, country, segment, signup_channel
FROM o ORDER BY customer_id, version_no
"""

# Emails shared by several customer ids in DuckDB SQL.
CUSTOMERS_SHARING_EMAIL_SQL = """
WITH p AS (SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_norm, customer_id
           FROM customers WHERE email IS NOT NULL)
SELECT email_norm, list_sort(list(customer_id)) AS customer_ids, count(*) AS customer_count
FROM p GROUP BY 1 HAVING count(*) >= 2 ORDER BY 1
"""
