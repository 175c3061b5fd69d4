"""How customers move: between plans, and away."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subrev.functions import month_index, month_label, utc_day
from subrev.functions.calendar import month_from_index
from subrev.plans import duckdb_sql as q
from subrev.plans.breakdowns import plan_lines
from subrev.plans.jobs import table_job
from subrev.plans.ranking import CUSTOMER_MONTHLY_MRR_SQL, customer_monthly_mrr


def plan_migrations(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Customers and their revenue by the plan they came from and the plan they have, per month.

    A customer's plan in a month is the one with most revenue, the first by
    name of equal ones, and is compared with that of the previous month in which
    the customer paid.  Revenue counts over all plans of the customer.
    """
    lines = plan_lines(invoices, subscriptions).where("plan IS NOT NULL AND customer_id IS NOT NULL")
    by_plan = (lines.groupBy("customer_id", month_index("day").alias("m"), "plan")
               .agg(F.sum(F.coalesce("revenue_eur", F.lit(0))).alias("eur")))
    months = by_plan.groupBy("customer_id", "m").agg(
        F.min_by("plan", F.struct(-F.col("eur"), "plan")).alias("to_plan"), F.sum("eur").alias("after"))
    before = Window.partitionBy("customer_id").orderBy("m")  # one row per month
    moves = months.withColumns({"from_plan": F.lag("to_plan").over(before), "before": F.lag("after").over(before)}).where("from_plan IS NOT NULL")
    money = lambda c, name: F.sum(c).cast("decimal(38,2)").alias(name)
    return (moves.groupBy(month_label(month_from_index("m")).alias("month_year"), "from_plan", "to_plan")
            .agg(F.count("*").alias("customers"), money("before", "mrr_before_eur"), money("after", "mrr_after_eur"))
            .orderBy("month_year", "from_plan", "to_plan"))


def churn_causes(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Customers who paid last month but not this month, and their revenue, by cause.

    The first of these causes holds: ``unpaid`` if a subscription invoice of this month
    was not paid, ``not_billed`` if a subscription still runs at its end,
    ``canceled`` if one was canceled by then, else ``unknown``.
    """
    paid = customer_monthly_mrr(invoices).select(
        "customer_id", month_index(F.to_date(F.concat("month_year", F.lit("-01")))).alias("paid_m"), F.coalesce("mrr_eur", F.lit(0)).alias("eur"))
    last = paid.select(F.max("paid_m")).scalar()
    after = F.lead("paid_m").over(Window.partitionBy("customer_id").orderBy("paid_m"))
    churned = (paid.withColumn("next", after).withColumn("m", F.col("paid_m") + 1)
               .where((F.col("m") <= last) & (F.col("next").isNull() | (F.col("next") > F.col("m")))).select("customer_id", "m", "eur"))
    billed = (invoices.where("subscription IS NOT NULL AND voided_at_utc IS NULL")
              .select("customer_id", month_index(utc_day("invoice_ts")).alias("m"), F.lit(True).alias("billed")).distinct())
    # By months, a customer has few different subscriptions, however many there are.
    terms = subscriptions.select("customer_id", month_index(utc_day("started_at")).alias("started"),
                                 month_index(utc_day("canceled_at")).alias("ended")).distinct()
    runs = (F.col("started") <= F.col("m")) & (F.col("ended").isNull() | (F.col("ended") > F.col("m")))
    state = (churned.select("customer_id", "m").join(terms, "customer_id").groupBy("customer_id", "m")
             .agg(F.max(runs).alias("runs"), F.max(F.col("ended") <= F.col("m")).alias("ended")))
    cause = F.when(F.col("billed"), "unpaid").when(F.col("runs"), "not_billed").when(F.col("ended"), "canceled").otherwise("unknown")
    return (churned.join(billed, ["customer_id", "m"], "left").join(state, ["customer_id", "m"], "left")
            .groupBy(month_label(month_from_index("m")).alias("month_year"), cause.alias("cause"))
            .agg(F.count("*").alias("churned_customers"), F.sum("eur").cast("decimal(38,2)").alias("lost_mrr_eur"))
            .orderBy("month_year", "cause"))


run_plan_migrations = table_job(plan_migrations, "invoices", "subscriptions")
run_churn_causes = table_job(churn_causes, "invoices", "subscriptions")

# Plan migrations in DuckDB SQL.
PLAN_MIGRATIONS_SQL = f"""
WITH l AS (SELECT DISTINCT {q.utc_day('i.invoice_ts')} AS day, i.customer_id, i.total, i.currency, lower(trim(s.plan)) AS plan, s.billing_interval
  FROM invoices i JOIN subscriptions s ON i.subscription = s.subscription_id
  WHERE i.paid AND i.paid_at_utc IS NOT NULL AND s.plan IS NOT NULL AND i.customer_id IS NOT NULL),
p AS (SELECT customer_id, {q.month_label('day')} AS m, plan, sum(coalesce({q.eur_value()}, 0)) AS eur FROM l GROUP BY ALL),
t AS (SELECT customer_id, m, sum(eur) AS eur FROM p GROUP BY ALL),
b AS (SELECT customer_id, m, plan FROM p QUALIFY row_number() OVER (PARTITION BY customer_id, m ORDER BY eur DESC, plan) = 1),
w AS (SELECT m, plan, eur, lag(plan) OVER c AS old, lag(eur) OVER c AS old_eur FROM t JOIN b USING (customer_id, m) WINDOW c AS (PARTITION BY customer_id ORDER BY m))
SELECT m, old, plan, count(*), sum(old_eur), sum(eur) FROM w WHERE old IS NOT NULL GROUP BY ALL ORDER BY 1, 2, 3
"""

# Causes of churn in DuckDB SQL.
CHURN_CAUSES_SQL = f"""
WITH r AS (SELECT customer_id, CAST(month_year || '-01' AS DATE) AS d, coalesce(mrr_eur, 0) AS eur FROM ({CUSTOMER_MONTHLY_MRR_SQL})),
c AS (SELECT customer_id, CAST(d + INTERVAL 1 MONTH AS DATE) AS d, eur FROM r WHERE d < (SELECT max(d) FROM r)
  AND NOT EXISTS (SELECT 1 FROM r n WHERE n.customer_id = r.customer_id AND n.d = r.d + INTERVAL 1 MONTH)),
e AS (SELECT *, CAST(d + INTERVAL 1 MONTH AS DATE) AS z FROM c)
SELECT strftime(d, '%Y-%m'), CASE
  WHEN EXISTS (SELECT 1 FROM invoices i WHERE i.customer_id = e.customer_id AND subscription IS NOT NULL AND voided_at_utc IS NULL
    AND {q.utc_day('invoice_ts')} >= d AND {q.utc_day('invoice_ts')} < z) THEN 'unpaid'
  WHEN EXISTS (SELECT 1 FROM subscriptions s WHERE s.customer_id = e.customer_id AND {q.utc_day('started_at')} < z
    AND (canceled_at IS NULL OR {q.utc_day('canceled_at')} >= z)) THEN 'not_billed'
  WHEN EXISTS (SELECT 1 FROM subscriptions s WHERE s.customer_id = e.customer_id AND {q.utc_day('canceled_at')} < z) THEN 'canceled'
  ELSE 'unknown' END AS cause, count(*), sum(eur)
FROM e GROUP BY ALL ORDER BY 1, 2
"""
