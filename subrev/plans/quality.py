"""Data checks of the billing exports.

Each check counts rows over the whole table, repeats included, and always
returns its rows (zero allowed), so a dashboard can alert on any change.
All counts of one report come from a single aggregate pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subrev.functions import is_paid_subscription, utc_micros_before
from subrev.plans import duckdb_sql as q
from subrev.session import ensure_utc
from subrev.sources import read_table, save_table

# Due dates before this instant are the 1970 placeholder of the billing export.
PLAUSIBLE_DUE_FROM = dt.datetime(1971, 1, 1, tzinfo=dt.timezone.utc)
# Currency codes the fixed-rate reports convert (after lower-casing).
ACCEPTED_CURRENCIES = ("eur", "usd")
# Customer segments of the customer export.
KNOWN_SEGMENTS = ("smb", "mid_market", "enterprise")


def _checks_to_rows(agg_row: DataFrame, names: list[str], value_type: str = "bigint") -> DataFrame:
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return agg_row.selectExpr(f"stack({len(names)}, {stack}) AS (check, violations)") \
        .withColumn("violations", F.col("violations").cast(value_type))


def payment_consistency(invoices: DataFrame) -> DataFrame:
    """Rows whose payment flag, payment time and void time contradict each other."""
    checks = {
        "paid_without_time": F.col("paid") & F.col("paid_at_utc").isNull(),
        "time_without_paid": ~F.col("paid") & F.col("paid_at_utc").isNotNull(),
        "paid_and_voided": F.col("paid") & F.col("voided_at_utc").isNotNull(),
    }
    row = invoices.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()])
    return _checks_to_rows(row, list(checks))


def bad_due_date(col: str = "due_date_utc"):
    return F.col(col).isNull() | utc_micros_before(col, PLAUSIBLE_DUE_FROM)


def due_date_anomalies(invoices: DataFrame) -> DataFrame:
    """Rows with a NULL due date or one before 1971, with the invoice time range of each."""
    checks = {
        "null_due_date": F.col("due_date_utc").isNull(),
        "implausible_due_date": F.coalesce(utc_micros_before("due_date_utc", PLAUSIBLE_DUE_FROM),
                                           F.lit(False)),
    }
    aggs = []
    for name, cond in checks.items():
        aggs += [F.count_if(cond).alias(f"{name}_n"),
                 F.min(F.when(cond, F.col("invoice_ts"))).alias(f"{name}_lo"),
                 F.max(F.when(cond, F.col("invoice_ts"))).alias(f"{name}_hi")]
    row = invoices.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}_n`, `{n}_lo`, `{n}_hi`" for n in checks)
    return row.selectExpr(
        f"stack({len(checks)}, {stack}) AS (check, violations, first_invoice_ts, last_invoice_ts)")


def accepted_currency_values(invoices: DataFrame, accepted=ACCEPTED_CURRENCIES) -> DataFrame:
    """Raw currency values the fixed-rate reports cannot convert, with their row counts."""
    bad = invoices.where(F.col("currency").isNull() | ~F.lower("currency").isin(*accepted))
    return (bad.groupBy("currency")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.coalesce(is_paid_subscription(), F.lit(False))).alias("paid_subscription_rows"))
            .select("currency",
                    F.when(F.col("currency").isNull(), "null").otherwise("not_allowed").alias("reason"),
                    "row_count", "paid_subscription_rows")
            .orderBy(F.col("currency").asc_nulls_first()))


def orphan_invoices(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids named by invoices but missing from the customer table.

    Invoices are aggregated per customer id first, so the anti join sees one
    row per id however many invoices a customer has.
    """
    per_customer = (invoices.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("invoice_rows"),
                         F.count_if(F.coalesce(is_paid_subscription(), F.lit(False))).alias("paid_subscription_rows"),
                         F.min("invoice_ts").alias("first_invoice_ts"),
                         F.max("invoice_ts").alias("last_invoice_ts")))
    known = customers.select("customer_id").distinct()
    return per_customer.join(known, "customer_id", "left_anti").orderBy("customer_id")


def duplicate_invoice_report(invoices: DataFrame) -> DataFrame:
    """Invoice ids with several rows: exact repeats versus differing re-exports."""
    versions = (invoices.groupBy(*invoices.columns).agg(F.count(F.lit(1)).alias("copies")))
    per_id = (versions.groupBy("invoice_id")
              .agg(F.sum("copies").alias("row_count"),
                   F.count(F.lit(1)).alias("distinct_versions"),
                   F.min("exported_at").alias("first_exported_at"),
                   F.max("exported_at").alias("last_exported_at"),
                   F.count_distinct(F.coalesce(F.col("paid").cast("string"), F.lit("null"))).alias("paid_values")))
    return (per_id.where(F.col("row_count") > 1)
            .select("invoice_id", F.col("row_count").cast("bigint"), "distinct_versions",
                    (F.col("row_count") - F.col("distinct_versions")).cast("bigint").alias("exact_repeats"),
                    "first_exported_at", "last_exported_at",
                    (F.col("paid_values") > 1).alias("paid_changed"))
            .orderBy("invoice_id"))


QUARANTINE_RULES = ("null_customer", "bad_currency", "null_paid", "paid_without_time",
                    "time_without_paid", "bad_due_date")


def invoice_reasons():
    """Array of rule codes an invoice row breaks, in ascending order."""
    rules = {
        "null_customer": F.col("customer_id").isNull(),
        "bad_currency": F.col("currency").isNull() | ~F.lower("currency").isin(*ACCEPTED_CURRENCIES),
        "null_paid": F.col("paid").isNull(),
        "paid_without_time": F.coalesce(F.col("paid") & F.col("paid_at_utc").isNull(), F.lit(False)),
        "time_without_paid": F.coalesce(~F.col("paid") & F.col("paid_at_utc").isNotNull(), F.lit(False)),
        "bad_due_date": bad_due_date(),
    }
    codes = [F.when(rules[name], F.lit(name)) for name in sorted(rules)]
    return F.filter(F.array(*codes), lambda c: c.isNotNull())


def quarantine_invalid_invoices(invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split invoices into (valid rows, quarantined rows with their reasons)."""
    tagged = invoices.withColumn("reasons", invoice_reasons())
    valid = tagged.where(F.size("reasons") == 0).drop("reasons")
    quarantined = tagged.where(F.size("reasons") > 0)
    return valid, quarantined


def write_quarantine(invoices: DataFrame, valid_table: str = "invoices_clean",
                     quarantine_table: str = "invoices_quarantine", root: str | None = None) -> DataFrame:
    """Write valid and quarantined rows to two tables; return the quarantine."""
    valid, quarantined = quarantine_invalid_invoices(invoices)
    save_table(valid, valid_table, "overwrite", root)
    save_table(quarantined, quarantine_table, "overwrite", root)
    from subrev.sources import load_table
    return load_table(invoices.sparkSession, quarantine_table, root) \
        .select("invoice_id", "exported_at", "reasons")


def customer_quality_checks(customers: DataFrame) -> DataFrame:
    """Nine checks of the customer export, one row each."""
    trimmed = lambda c: F.regexp_replace(c, r"^\s+|\s+$", "")
    email_norm = F.lower(trimmed("email"))
    country_norm = F.upper(trimmed("country"))
    row_checks = {
        "null_created_utc": F.col("created_utc").isNull(),
        "null_email": F.col("email").isNull(),
        "null_country": F.col("country").isNull(),
        "null_segment": F.col("segment").isNull(),
        "email_not_normalized": F.col("email").isNotNull() & (F.col("email") != email_norm),
        "country_not_normalized": F.col("country").isNotNull() & (F.col("country") != country_norm),
        "unknown_segment": F.col("segment").isNotNull()
        & ~F.lower(trimmed("segment")).isin(*KNOWN_SEGMENTS),
    }
    distinct_rows = customers.groupBy(*customers.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = (distinct_rows.groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows")))
    dup = per_id.agg(
        (F.sum("rows") - F.sum("versions")).alias("exact_repeat_rows"),
        F.count_if(F.col("versions") >= 2).alias("customer_id_versions"))
    row = customers.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in row_checks.items()])
    return _checks_to_rows(row, list(row_checks)).unionByName(
        _checks_to_rows(dup, ["exact_repeat_rows", "customer_id_versions"]))


def fx_rate_coverage(fx_rates: DataFrame) -> DataFrame:
    """Per currency: date range, days without a rate, restated days and bad rates."""
    per_day = fx_rates.groupBy("currency", "valid_from").agg(F.count(F.lit(1)).alias("rows"))
    days = (per_day.groupBy("currency")
            .agg(F.min("valid_from").alias("first_day"), F.max("valid_from").alias("last_day"),
                 F.count(F.lit(1)).alias("days_with_rate"),
                 F.count_if(F.col("rows") > 1).alias("restated_days")))
    rows = (fx_rates.groupBy("currency")
            .agg(F.count_if(F.col("source") == "manual_correction").alias("corrected_rows"),
                 F.count_if(F.coalesce(F.col("rate_to_eur") <= 0, F.lit(True))).alias("non_positive_rates")))
    joined = days.join(rows, days["currency"].eqNullSafe(rows["currency"])).drop(rows["currency"])
    span = F.datediff("last_day", "first_day") + 1
    return (joined.select("currency", "first_day", "last_day",
                          (span - F.col("days_with_rate")).cast("bigint").alias("days_without_rate"),
                          "restated_days", "corrected_rows", "non_positive_rates")
            .orderBy(F.col("currency").asc_nulls_first()))


def late_invoice_report(invoices: DataFrame, late_days: int = 7) -> DataFrame:
    """How late invoice rows reach the export, per UTC invoice month."""
    from subrev.functions import month_label, rounded_share, utc_day
    delay = F.floor((F.unix_micros("exported_at") - F.unix_micros("invoice_ts")) / F.lit(86_400_000_000))
    per_month = (invoices.select(month_label(utc_day("invoice_ts")).alias("month_year"),
                                 delay.cast("bigint").alias("delay"))
                 .groupBy("month_year")
                 .agg(F.count(F.lit(1)).alias("row_count"),
                      F.count_if(F.col("delay") >= late_days).alias("late_rows"),
                      F.max("delay").alias("max_delay_days")))
    return (per_month.withColumn("late_share", rounded_share("late_rows", "row_count"))
            .orderBy("month_year"))


def _run(fn, *tables):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        ensure_utc(spark)
        return fn(*[read_table(spark, data_dir, t) for t in tables])
    job.__name__ = f"run_{fn.__name__}"
    job.__doc__ = f"Read {', '.join(tables)} from ``data_dir`` and run ``{fn.__name__}``."
    return job


run_payment_consistency = _run(payment_consistency, "invoices")
run_due_date_anomalies = _run(due_date_anomalies, "invoices")
run_accepted_currency_values = _run(accepted_currency_values, "invoices")
run_orphan_invoices = _run(orphan_invoices, "invoices", "customers")
run_duplicate_invoice_report = _run(duplicate_invoice_report, "invoices")
run_customer_quality_checks = _run(customer_quality_checks, "customers")
run_fx_rate_coverage = _run(fx_rate_coverage, "fx_rates")
run_late_invoice_report = _run(late_invoice_report, "invoices")


def run_quarantine_invalid_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid and quarantined invoice tables; return the quarantine."""
    ensure_utc(spark)
    return write_quarantine(read_table(spark, data_dir, "invoices"))


_DUE_BEFORE = "TIMESTAMPTZ '1971-01-01 00:00:00+00'"

# Payment consistency checks in DuckDB SQL.
PAYMENT_CONSISTENCY_SQL = """
SELECT * FROM (VALUES
  ('paid_without_time', (SELECT count(*) FROM invoices WHERE paid AND paid_at_utc IS NULL)),
  ('time_without_paid', (SELECT count(*) FROM invoices WHERE NOT paid AND paid_at_utc IS NOT NULL)),
  ('paid_and_voided', (SELECT count(*) FROM invoices WHERE paid AND voided_at_utc IS NOT NULL))
) t("check", violations)
"""

# Due date checks in DuckDB SQL.
DUE_DATE_ANOMALIES_SQL = f"""
SELECT 'null_due_date' AS "check", count(*) AS violations, min(invoice_ts), max(invoice_ts)
FROM invoices WHERE due_date_utc IS NULL
UNION ALL
SELECT 'implausible_due_date', count(*), min(invoice_ts), max(invoice_ts)
FROM invoices WHERE due_date_utc < {_DUE_BEFORE}
"""

# Unconvertible currency values in DuckDB SQL.
ACCEPTED_CURRENCY_VALUES_SQL = f"""
SELECT currency, CASE WHEN currency IS NULL THEN 'null' ELSE 'not_allowed' END AS reason,
  count(*) AS row_count, count(*) FILTER (WHERE {q.PAID_SUBSCRIPTION}) AS paid_subscription_rows
FROM invoices WHERE currency IS NULL OR lower(currency) NOT IN ('eur', 'usd')
GROUP BY currency ORDER BY currency NULLS FIRST
"""

# Orphan customer ids in DuckDB SQL.
ORPHAN_INVOICES_SQL = f"""
SELECT customer_id, count(*) AS invoice_rows,
  count(*) FILTER (WHERE {q.PAID_SUBSCRIPTION}) AS paid_subscription_rows,
  min(invoice_ts) AS first_invoice_ts, max(invoice_ts) AS last_invoice_ts
FROM invoices WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id ORDER BY customer_id
"""

# Repeated invoice ids in DuckDB SQL.
DUPLICATE_INVOICE_REPORT_SQL = """
WITH v AS (SELECT invoice_id, exported_at, paid, count(*) AS copies FROM invoices GROUP BY ALL),
d AS (SELECT DISTINCT * FROM invoices)
SELECT i.invoice_id, i.row_count, (SELECT count(*) FROM d WHERE d.invoice_id = i.invoice_id) AS distinct_versions,
  i.row_count - (SELECT count(*) FROM d WHERE d.invoice_id = i.invoice_id) AS exact_repeats,
  i.first_exported_at, i.last_exported_at, i.paid_changed
FROM (
  SELECT invoice_id, count(*) AS row_count, min(exported_at) AS first_exported_at,
    max(exported_at) AS last_exported_at,
    count(DISTINCT coalesce(CAST(paid AS VARCHAR), 'null')) > 1 AS paid_changed
  FROM invoices GROUP BY invoice_id HAVING count(*) > 1
) i ORDER BY i.invoice_id
"""

# Quarantined invoice rows with their reasons in DuckDB SQL.
QUARANTINE_INVALID_INVOICES_SQL = f"""
SELECT invoice_id, exported_at, reasons FROM (
  SELECT invoice_id, exported_at, list_sort(list_filter([
    CASE WHEN due_date_utc IS NULL OR due_date_utc < {_DUE_BEFORE} THEN 'bad_due_date' END,
    CASE WHEN currency IS NULL OR lower(currency) NOT IN ('eur', 'usd') THEN 'bad_currency' END,
    CASE WHEN customer_id IS NULL THEN 'null_customer' END,
    CASE WHEN paid IS NULL THEN 'null_paid' END,
    CASE WHEN paid AND paid_at_utc IS NULL THEN 'paid_without_time' END,
    CASE WHEN NOT paid AND paid_at_utc IS NOT NULL THEN 'time_without_paid' END
  ], lambda x: x IS NOT NULL)) AS reasons FROM invoices
) WHERE len(reasons) > 0
"""

# Customer export checks in DuckDB SQL.
CUSTOMER_QUALITY_CHECKS_SQL = """
SELECT * FROM (VALUES
  ('null_created_utc', (SELECT count(*) FROM customers WHERE created_utc IS NULL)),
  ('null_email', (SELECT count(*) FROM customers WHERE email IS NULL)),
  ('null_country', (SELECT count(*) FROM customers WHERE country IS NULL)),
  ('null_segment', (SELECT count(*) FROM customers WHERE segment IS NULL)),
  ('email_not_normalized', (SELECT count(*) FROM customers WHERE email <> lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')))),
  ('country_not_normalized', (SELECT count(*) FROM customers WHERE country <> upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')))),
  ('unknown_segment', (SELECT count(*) FROM customers
     WHERE lower(regexp_replace(segment, '^\\s+|\\s+$', '', 'g')) NOT IN ('smb', 'mid_market', 'enterprise'))),
  ('exact_repeat_rows', (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers))),
  ('customer_id_versions', (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM customers)
     GROUP BY customer_id HAVING count(*) >= 2)))
) t("check", violations)
"""

# Exchange-rate coverage in DuckDB SQL.
FX_RATE_COVERAGE_SQL = """
WITH d AS (SELECT currency, valid_from, count(*) AS n FROM fx_rates GROUP BY ALL)
SELECT d.currency, min(valid_from) AS first_day, max(valid_from) AS last_day,
  CAST(date_diff('day', min(valid_from), max(valid_from)) + 1 - count(*) AS BIGINT) AS days_without_rate,
  count(*) FILTER (WHERE n > 1) AS restated_days,
  (SELECT count(*) FROM fx_rates f WHERE f.currency IS NOT DISTINCT FROM d.currency
     AND f.source = 'manual_correction') AS corrected_rows,
  (SELECT count(*) FROM fx_rates f WHERE f.currency IS NOT DISTINCT FROM d.currency
     AND (f.rate_to_eur <= 0 OR f.rate_to_eur IS NULL)) AS non_positive_rates
FROM d GROUP BY d.currency ORDER BY d.currency NULLS FIRST
"""

# Export delay per invoice month in DuckDB SQL.
LATE_INVOICE_REPORT_SQL = f"""
WITH r AS (
  SELECT {q.month_label(q.utc_day('invoice_ts'))} AS month_year,
    CAST(floor((epoch_us(exported_at) - epoch_us(invoice_ts)) / 86400000000.0) AS BIGINT) AS delay
  FROM invoices
)
SELECT month_year, count(*) AS row_count, count(*) FILTER (WHERE delay >= 7) AS late_rows,
  max(delay) AS max_delay_days,
  CAST({q.round_div('count(*) FILTER (WHERE delay >= 7)', 'count(*)', 4)} AS DECIMAL(10,4)) AS late_share
FROM r GROUP BY 1 ORDER BY 1
"""
