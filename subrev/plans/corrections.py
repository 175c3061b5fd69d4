"""Reports that explain or correct recurring revenue.

Refunds and credit notes lower MRR, equal charges on one day may be double
charges, the change feed may contradict the exported invoices, and customer
numbers, revenue per customer and subscription survival tell why MRR moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subrev.functions import eur_value, month_index, month_label, rounded_ratio, rounded_share, utc_day
from subrev.functions.predicates import is_paid_subscription
from subrev.operators.versions import latest_by, paid_rank
from subrev.plans import duckdb_sql as q
from subrev.plans.jobs import table_job
from subrev.plans.mrr import MONTHLY_MRR_SQL, monthly_mrr

#: The invoice status that each closing event of the change feed means.
CLOSING_EVENTS = {"invoice.paid": "paid", "invoice.voided": "void", "invoice.marked_uncollectible": "uncollectible"}


def latest_versions(invoices: DataFrame, tie_break: list[str]) -> DataFrame:
    """The latest exported version of each invoice, with the columns of ``tie_break`` alone settling further ties."""
    order = ["exported_at", "paid", "paid_at_utc", "voided_at_utc"]
    return latest_by(invoices.select(*dict.fromkeys(["invoice_id", *order, *tie_break])), "invoice_id",
                     ["exported_at", paid_rank(), "paid_at_utc", "voided_at_utc"], tie_break)


def given_back(notes: DataFrame, key: str, name: str) -> DataFrame:
    """EUR given back per invoice, with every note counted once."""
    once = notes.groupBy(key).agg(F.max(F.struct("invoice_id", "amount", "currency")).alias("note")).select("note.*")
    return once.groupBy("invoice_id").agg(F.sum(eur_value("amount")).alias(name))


def refund_adjusted_mrr(invoices: DataFrame, credit_notes: DataFrame, refunds: DataFrame) -> DataFrame:
    """Monthly MRR net of credit notes and refunds, which lower the month of their invoice."""
    paid = (latest_versions(invoices, ["subscription", "currency", "total", "invoice_ts"]).where(is_paid_subscription())
            .select("invoice_id", month_label(utc_day("invoice_ts")).alias("month_year"), eur_value().alias("eur"))
            .where("eur IS NOT NULL AND month_year IS NOT NULL"))
    joined = (paid.join(given_back(credit_notes, "credit_note_id", "credited"), "invoice_id", "left")
              .join(given_back(refunds, "refund_id", "refunded"), "invoice_id", "left"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")
    sums = joined.groupBy("month_year").agg(total("eur").alias("gross_mrr_eur"), total("credited").alias("credited_eur"),
                                            total("refunded").alias("refunded_eur"))
    net = F.col("gross_mrr_eur") - F.col("credited_eur") - F.col("refunded_eur")
    return sums.withColumn("net_mrr_eur", net.cast("decimal(38,2)")).orderBy("month_year")


def mrr_trend_drivers(invoices: DataFrame) -> DataFrame:
    """Each month's MRR change split into the effects of customer numbers and of revenue per customer."""
    coupons = (invoices.where(is_paid_subscription() & F.col("coupon").isNotNull() & F.col("customer_id").isNotNull())
               .select(month_label(utc_day("invoice_ts")).alias("month_year"), "customer_id").distinct()
               .groupBy("month_year").agg(F.count("*").alias("with_coupon")))
    months = monthly_mrr(invoices).select("month_year", "total_customers", "mrr_eur").join(coupons, "month_year", "left")
    before = Window.orderBy("month_year")  # one row per month
    n, mrr = F.col("total_customers").cast("decimal(12,0)"), F.col("mrr_eur").cast("decimal(20,2)")
    rows = months.withColumns({"last_n": F.lag(n).over(before), "last_mrr": F.lag(mrr).over(before)})
    effect = rounded_ratio((n - F.col("last_n")) * F.col("last_mrr"), "last_n")
    change = F.when(F.col("last_n") != 0, mrr - F.col("last_mrr")).cast("decimal(38,2)")
    days = F.dayofmonth(F.last_day(F.to_date(F.concat("month_year", F.lit("-01")))))
    return rows.select(
        "month_year", "total_customers", "mrr_eur", change.alias("mrr_change_eur"),
        F.when(change.isNotNull(), effect).alias("customer_effect_eur"), (change - effect).cast("decimal(38,2)").alias("arpu_effect_eur"),
        rounded_ratio("mrr_eur", days).alias("mrr_per_day_eur"),
        rounded_share(F.coalesce("with_coupon", F.lit(0)), "total_customers").alias("coupon_customer_share")).orderBy("month_year")


def subscription_survival(subscriptions: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of a plan's subscriptions still running after each number of months.

    Subscriptions without a start are left out; repeated rows count once.
    """
    started, canceled = month_index(utc_day("started_at")), month_index(utc_day("canceled_at"))
    last = subscriptions.select(F.max(F.greatest(started, canceled))).scalar()
    ages = (subscriptions.select("subscription_id", "plan", "started_at", "canceled_at").distinct().where("started_at IS NOT NULL")
            .select(F.lower(F.trim("plan")).alias("plan"), F.greatest(F.coalesce(canceled, last) - started, F.lit(0)).cast("int").alias("month_no"),
                    F.col("canceled_at").isNotNull().cast("long").alias("canceled"))
            .groupBy("plan", "month_no").agg(F.count("*").alias("n"), F.sum("canceled").alias("canceled")))
    months = ages.groupBy("plan").agg(F.max("month_no").alias("most")).select(
        "plan", F.explode(F.sequence(F.lit(0), "most")).alias("month_no"), F.lit(0).alias("n"), F.lit(0).alias("canceled"))
    counts = ages.union(months).groupBy("plan", "month_no").agg(F.sum("n").alias("n"), F.sum("canceled").alias("canceled"))
    by_age = Window.partitionBy("plan").orderBy("month_no")
    return (counts.withColumn("at_risk", F.sum("n").over(by_age.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("survival_rate", F.product(1 - F.col("canceled") / F.col("at_risk")).over(by_age))
            .select("plan", "month_no", "at_risk", "canceled", "survival_rate").orderBy("plan", "month_no"))


def possible_double_charges(invoices: DataFrame) -> DataFrame:
    """Invoices with different ids that charge a customer the same amount on the same day."""
    code = F.lower(F.regexp_replace("currency", r"^\s+|\s+$", ""))
    charged = (latest_versions(invoices, ["customer_id", "currency", "total", "invoice_ts"])
               .where("paid AND paid_at_utc IS NOT NULL AND customer_id IS NOT NULL AND currency IS NOT NULL AND total > 0"))
    return (charged.where("invoice_id IS NOT NULL")
            .groupBy("customer_id", utc_day("invoice_ts").alias("invoice_date"), "total", code.alias("currency_code"))
            .agg(F.sort_array(F.collect_list("invoice_id")).alias("invoice_ids"), F.count("*").alias("invoice_count")).where("invoice_count > 1")
            .withColumn("extra_amount", (F.col("total") * (F.col("invoice_count") - 1)).cast("decimal(38,2)")))


def invoice_feed_reconciliation(invoices: DataFrame, updates: DataFrame) -> DataFrame:
    """Invoices whose exported status contradicts the change feed, and those that no export holds."""
    exported = latest_versions(invoices, ["status"]).select("invoice_id", F.col("status").alias("exported_status"), "exported_at", F.lit(True).alias("held"))
    events = updates.where("invoice_id IS NOT NULL").select("invoice_id", "event_type", "event_ts", "event_id").join(exported, "invoice_id", "left")
    state = F.create_map(*(F.lit(x) for pair in CLOSING_EVENTS.items() for x in pair))[F.col("event_type")]
    counts = state.isNotNull() & (F.col("held").isNull() | (F.col("event_ts") <= F.col("exported_at")))
    found = events.groupBy("invoice_id").agg(F.max("held").alias("held"), F.max("exported_status").alias("exported_status"),
                                             F.max(F.when(counts, F.struct("event_ts", "event_id", state.alias("state")))).alias("feed"))
    issue = F.when(F.col("held").isNull(), "not_exported").when(
        F.col("feed").isNotNull() & ~F.col("feed.state").eqNullSafe(F.col("exported_status")), "state_differs")
    return found.select("invoice_id", issue.alias("issue"), "exported_status", F.col("feed.state").alias("feed_status"),
                        F.col("feed.event_ts").alias("feed_ts")).where("issue IS NOT NULL")


run_refund_adjusted_mrr = table_job(refund_adjusted_mrr, "invoices", "credit_notes", "refunds")
run_mrr_trend_drivers = table_job(mrr_trend_drivers, "invoices")
run_subscription_survival = table_job(subscription_survival, "subscriptions")
run_possible_double_charges = table_job(possible_double_charges, "invoices")
run_invoice_feed_reconciliation = table_job(invoice_feed_reconciliation, "invoices", "invoice_updates")


def latest_sql(*ties: str) -> str:
    order = "".join(f", {c} DESC NULLS LAST" for c in ("paid_at_utc", "voided_at_utc", *ties))
    return f"""SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY exported_at DESC NULLS LAST,
    CASE WHEN paid THEN 2 WHEN NOT paid THEN 1 ELSE 0 END DESC{order}) = 1"""


# MRR net of refunds and credit notes in DuckDB SQL.
REFUND_ADJUSTED_MRR_SQL = f"""
WITH v AS ({latest_sql('subscription', 'currency', 'total', 'invoice_ts')}),
p AS (SELECT invoice_id, {q.month_label(q.utc_day('invoice_ts'))} AS m, {q.eur_value()} AS eur FROM v WHERE {q.PAID_SUBSCRIPTION}),
c AS (SELECT invoice_id, sum({q.eur_value('amount')}) AS s FROM (SELECT DISTINCT * FROM credit_notes) GROUP BY 1),
r AS (SELECT invoice_id, sum({q.eur_value('amount')}) AS s FROM (SELECT DISTINCT * FROM refunds) GROUP BY 1)
SELECT m, sum(eur), coalesce(sum(c.s), 0), coalesce(sum(r.s), 0), sum(eur) - coalesce(sum(c.s), 0) - coalesce(sum(r.s), 0)
FROM p LEFT JOIN c USING (invoice_id) LEFT JOIN r USING (invoice_id) WHERE eur IS NOT NULL AND m IS NOT NULL GROUP BY m ORDER BY m
"""

# Drivers of the MRR trend in DuckDB SQL.
MRR_TREND_DRIVERS_SQL = f"""
WITH report AS ({MONTHLY_MRR_SQL}), c AS (
  SELECT {q.month_label(q.utc_day('invoice_ts'))} AS month_year, count(DISTINCT customer_id) AS k
  FROM invoices WHERE {q.PAID_SUBSCRIPTION} AND coupon IS NOT NULL GROUP BY 1
), b AS (SELECT *, lag(total_customers) OVER w AS pn, lag(mrr_eur) OVER w AS pm FROM report WINDOW w AS (ORDER BY month_year)),
e AS (SELECT *, CASE WHEN pn <> 0 THEN mrr_eur - pm END AS change,
  CASE WHEN mrr_eur IS NOT NULL THEN {q.round_div('(total_customers - pn) * CAST(pm AS DECIMAL(20,2))', 'pn')} END AS effect FROM b)
SELECT month_year, total_customers, mrr_eur, change, effect, change - effect,
  {q.round_div('mrr_eur', "day(last_day(CAST(month_year || '-01' AS DATE)))")}, {q.round_div('coalesce(k, 0)', 'total_customers', 4)}
FROM e LEFT JOIN c USING (month_year) ORDER BY month_year
"""

# Subscription survival in DuckDB SQL.
SUBSCRIPTION_SURVIVAL_SQL = f"""
WITH s AS (SELECT DISTINCT subscription_id, lower(trim(plan)) AS plan, {q.utc_day('started_at')} AS a, {q.utc_day('canceled_at')} AS z,
  started_at, canceled_at, plan AS raw FROM subscriptions),
t AS (SELECT plan, z, greatest(0, date_diff('month', a, coalesce(z, (SELECT max(greatest(a, z)) FROM s)))) AS age FROM s WHERE a IS NOT NULL),
g AS (SELECT plan, unnest(range(max(age) + 1)) AS k FROM t GROUP BY plan),
n AS (SELECT g.plan, k, count(*) AS at_risk, count(*) FILTER (WHERE age = k AND z IS NOT NULL) AS canceled
  FROM g JOIN t ON t.plan IS NOT DISTINCT FROM g.plan AND t.age >= k GROUP BY g.plan, k)
SELECT plan, k, at_risk, canceled, product(1 - canceled / at_risk) OVER (PARTITION BY plan ORDER BY k) FROM n ORDER BY plan NULLS FIRST, k
"""

# Possible double charges in DuckDB SQL.
POSSIBLE_DOUBLE_CHARGES_SQL = f"""
WITH v AS ({latest_sql('customer_id', 'currency', 'total', 'invoice_ts')})
SELECT customer_id, {q.utc_day('invoice_ts')} AS d, total, lower(regexp_replace(currency, '^\\s+|\\s+$', '', 'g')) AS code,
  list(invoice_id ORDER BY invoice_id), count(*), total * (count(*) - 1)
FROM v WHERE paid AND paid_at_utc IS NOT NULL AND customer_id IS NOT NULL AND currency IS NOT NULL AND total > 0 AND invoice_id IS NOT NULL
GROUP BY customer_id, d, total, code HAVING count(*) > 1
"""

# Invoices that contradict the change feed in DuckDB SQL.
INVOICE_FEED_RECONCILIATION_SQL = f"""
WITH v AS ({latest_sql('status')}), u AS (
  SELECT u.*, v.status AS held_status, v.invoice_id IS NOT NULL AS held, v.exported_at,
    CASE event_type WHEN 'invoice.paid' THEN 'paid' WHEN 'invoice.voided' THEN 'void' WHEN 'invoice.marked_uncollectible' THEN 'uncollectible' END AS state
  FROM invoice_updates u LEFT JOIN v USING (invoice_id) WHERE u.invoice_id IS NOT NULL
), c AS (SELECT * FROM u WHERE state IS NOT NULL AND (NOT held OR event_ts <= exported_at)
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY event_ts DESC NULLS LAST, event_id DESC NULLS LAST) = 1)
SELECT DISTINCT u.invoice_id, CASE WHEN u.held THEN 'state_differs' ELSE 'not_exported' END, u.held_status, c.state, c.event_ts
FROM u LEFT JOIN c USING (invoice_id) WHERE NOT u.held OR c.state IS NOT NULL AND c.state IS DISTINCT FROM u.held_status
"""
