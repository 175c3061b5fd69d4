"""Variants of the monthly MRR report: breakdowns, other counting rules, other rates.

``mrr_by_*`` split the monthly report by a dimension.  ``total_revenue``
counts every paid invoice once, recurring or not.  ``dated_currency_mrr``
converts at the exchange rate valid on each line's day, and
``normalized_mrr`` spreads yearly subscription invoices over twelve months.
``monthly_mrr_by_invoice`` counts invoice ids instead of distinct same-day
amounts, and ``monthly_mrr_as_of_close`` shows restatements from late exports.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subrev.functions import (
    eur_value, is_paid_subscription, month_index, month_label, rounded_ratio, utc_day,
)
from subrev.functions.calendar import MICROS_PER_DAY
from subrev.functions.calendar import month_from_index
from subrev.operators.lines import customer_period_revenue, revenue_lines
from subrev.operators.periods import MONTH_GROWTH, add_growth, period_metrics
from subrev.operators.versions import latest_by, latest_invoice_versions
from subrev.plans import duckdb_sql as q
from subrev.plans.jobs import table_job
from subrev.plans.mrr import MONTHLY_COLUMNS

MANUAL_CORRECTION = "manual_correction"
FIXED_USD = Decimal("0.91")
# Month range of the contracted MRR snapshot in the billing exports.
SNAPSHOT_FIRST_MONTH = "2023-01"
SNAPSHOT_LAST_MONTH = "2025-12"


def _monthly_by(lines: DataFrame, key: str, with_growth: bool = True) -> DataFrame:
    metrics = period_metrics(lines, "month", by=[key])
    if with_growth:
        metrics = add_growth(metrics, "month_year", {"mrr_eur": "mrr_mom_growth"}, by=[key])
    return metrics.orderBy("month_year", F.col(key).asc_nulls_first())


def mrr_by_currency(invoices: DataFrame) -> DataFrame:
    """Monthly report per lower-cased (untrimmed) currency code; NULL is its own group."""
    lines = revenue_lines(invoices).withColumn("currency_code", F.lower("currency"))
    return _monthly_by(lines, "currency_code")


def mrr_by_coupon(invoices: DataFrame) -> DataFrame:
    """Monthly report per coupon as stored; no coupon (NULL) is its own group."""
    return _monthly_by(revenue_lines(invoices, extra_keys=["coupon"]), "coupon")


def subscription_plans(subscriptions: DataFrame) -> DataFrame:
    """Plan (lower-cased, trimmed) and billing interval per subscription id."""
    plan = F.lower(F.trim("plan"))
    return subscriptions.select(
        F.col("subscription_id").alias("subscription"), plan.alias("plan"),
        F.when(plan.isNotNull(), F.col("billing_interval")).alias("billing_interval"))


def plan_lines(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Distinct revenue lines with the plan and billing interval of their subscription.

    Qualifying invoices are first reduced to distinct (day, customer, amount,
    currency, subscription), then joined to the subscription table.
    """
    keyed = (invoices.where(is_paid_subscription())
             .select(utc_day("invoice_ts").alias("day"), "customer_id", "total", "currency",
                     "subscription").distinct())
    return (keyed.join(subscription_plans(subscriptions), "subscription", "left")
            .select("day", "customer_id", "total", "currency", "plan", "billing_interval")
            .distinct()
            .withColumn("revenue_eur", eur_value()))


def mrr_by_plan(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Monthly customers, ARPU and MRR per (plan, billing interval)."""
    metrics = period_metrics(plan_lines(invoices, subscriptions), "month", by=["plan", "billing_interval"])
    return metrics.orderBy("month_year", F.col("plan").asc_nulls_first(),
                           F.col("billing_interval").asc_nulls_first())


def customer_segments(customers: DataFrame) -> DataFrame:
    """Segment of each customer's row with the greatest updated_at; ties take the greatest segment."""
    latest = customers.groupBy("customer_id").agg(
        F.max_by("segment", F.struct("updated_at", "segment")).alias("segment"))
    return latest


def mrr_by_segment(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly customers, ARPU and MRR per customer segment (unknown customers: NULL).

    Revenue is summed per (month, customer) before the segment join, so the
    join sees at most one row per customer and month.
    """
    per_customer = customer_period_revenue(revenue_lines(invoices), "month")
    with_segment = per_customer.join(customer_segments(customers), "customer_id", "left")
    totals = (with_segment.groupBy("month_year", "segment")
              .agg(F.count("customer_id").alias("total_customers"),
                   F.sum("revenue_sum").alias("revenue_sum")))
    return (totals.select("month_year", "segment", "total_customers",
                          rounded_ratio("revenue_sum", "total_customers").alias("arpu_eur"),
                          F.round("revenue_sum", 2).cast("decimal(38,2)").alias("mrr_eur"))
            .orderBy("month_year", F.col("segment").asc_nulls_first()))


def total_revenue(invoices: DataFrame) -> DataFrame:
    """Paid revenue per month, each invoice once, split into recurring and one-off."""
    paid = invoices.where(F.col("paid") & F.col("paid_at_utc").isNotNull())
    paid = paid.select("invoice_id", "exported_at", "total", "currency", "subscription", "invoice_ts", "customer_id")
    chosen = latest_by(paid, "invoice_id", ["exported_at", "total", "currency"], ["subscription", "invoice_ts", "customer_id"])
    valued = chosen.select(month_label(utc_day("invoice_ts")).alias("month_year"),
                           eur_value().alias("v"),
                           F.col("subscription").isNotNull().alias("recurring"))
    per_month = (valued.groupBy("month_year")
                 .agg(F.sum(F.when(F.col("recurring"), F.col("v"))).alias("rec"),
                      F.sum(F.when(~F.col("recurring"), F.col("v"))).alias("one"),
                      F.count(F.lit(1)).alias("invoice_count"),
                      F.count_if(F.col("v").isNull()).alias("unconverted_count")))
    rec = F.coalesce("rec", F.lit(0)).cast("decimal(38,2)")
    one = F.coalesce("one", F.lit(0)).cast("decimal(38,2)")
    return (per_month.select("month_year", rec.alias("recurring_eur"), one.alias("one_off_eur"),
                             (rec + one).cast("decimal(38,2)").alias("total_eur"),
                             "invoice_count", "unconverted_count")
            .orderBy("month_year"))


def daily_rates(fx_rates: DataFrame, last_day) -> DataFrame:
    """Rate to EUR per (currency, day), carrying the latest rate forward.

    Rows restated for one day resolve to the manual correction, then the
    greatest rate.  Each rate covers the days until the next one; the last
    covers the days up to ``last_day``.  The result has at most one row per
    currency and calendar day.
    """
    per_day = (fx_rates.groupBy("currency", "valid_from")
               .agg(F.max_by("rate_to_eur", F.struct(F.col("source") == MANUAL_CORRECTION,
                                                     F.col("rate_to_eur"))).alias("rate")))
    nxt = F.lead("valid_from").over(Window.partitionBy("currency").orderBy("valid_from"))
    ranges = per_day.withColumn("until", F.coalesce(F.date_sub(nxt, 1), F.greatest(last_day, F.col("valid_from"))))
    return ranges.select("currency", F.explode(F.sequence("valid_from", "until")).alias("day"), "rate")


def dated_currency_mrr(invoices: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """The monthly report with each line converted at the rate valid on its day.

    EUR converts at 1.  Other codes take the rate with the greatest
    ``valid_from`` on or before the line's day; no such rate gives NULL.  The
    rate table is expanded to one row per (currency, day), bounded by the
    calendar, and joined on equality; adaptive execution broadcasts it when
    its measured size allows.
    """
    base = revenue_lines(invoices).withColumn("code", F.lower("currency"))
    last_line_day = base.select(F.max("day")).scalar()
    rates = daily_rates(fx_rates, last_line_day).withColumnRenamed("currency", "code")
    joined = base.join(rates, ["code", "day"], "left")
    value = F.when(F.col("code") == "eur", F.col("total")) \
        .otherwise(F.col("total") * F.col("rate"))
    lines = joined.withColumn("revenue_eur", F.round(value, 2).cast("decimal(18,2)"))
    metrics = period_metrics(lines, "month")
    return add_growth(metrics, "month_year", MONTH_GROWTH).select(MONTHLY_COLUMNS).orderBy("month_year")


def normalized_mrr(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Monthly MRR with yearly subscription lines spread evenly over twelve months."""
    yearly_subs = (subscriptions.where(F.col("billing_interval") == "year")
                   .select(F.col("subscription_id").alias("subscription"))
                   .distinct().withColumn("is_year", F.lit(True)))
    rows = (invoices.where(is_paid_subscription())
            .select(utc_day("invoice_ts").alias("day"), "customer_id", "total", "currency",
                    "subscription").distinct()
            .join(yearly_subs, "subscription", "left"))
    lines = (rows.groupBy("day", "customer_id", "total", "currency")
             .agg(F.max(F.coalesce("is_year", F.lit(False))).alias("is_year"))
             .withColumn("v", eur_value()))
    # Amounts in twelfths of a cent are integers, so the spread sums exactly
    # and each month rounds once, half away from zero.
    cents = (F.col("v") * 100).cast("decimal(38,0)")
    spread = lines.select(
        month_index("day").alias("m0"),
        F.when(F.col("is_year"), cents).otherwise(cents * 12).alias("twelfths"),
        F.explode(F.when(F.col("is_year"), F.sequence(F.lit(0), F.lit(11)))
                  .otherwise(F.array(F.lit(0)))).alias("k"))
    per_month = (spread.groupBy((F.col("m0") + F.col("k")).alias("m"))
                 .agg(F.coalesce(F.sum("twelfths"), F.lit(0)).alias("t")))
    amount = (F.round(F.col("t") / F.lit(12), 0) / F.lit(100)).cast("decimal(38,2)")
    return (per_month.select(month_label(month_from_index("m")).alias("month_year"),
                             amount.alias("normalized_mrr_eur"))
            .orderBy("month_year"))


def monthly_mrr_by_invoice(invoices: DataFrame) -> DataFrame:
    """The monthly report counting each invoice id once, by its latest version."""
    latest = latest_invoice_versions(
        invoices, ["invoice_ts", "customer_id", "total", "currency", "subscription"]).where(is_paid_subscription())
    lines = latest.select(utc_day("invoice_ts").alias("day"), "customer_id",
                          eur_value().alias("revenue_eur"))
    metrics = period_metrics(lines, "month")
    return add_growth(metrics, "month_year", MONTH_GROWTH).select(MONTHLY_COLUMNS).orderBy("month_year")


def monthly_mrr_as_of_close(invoices: DataFrame, close_days: int = 5) -> DataFrame:
    """Each month's MRR as exported by its close (next month start + 5 days) and now.

    A line is known at the close when any of its qualifying rows was exported
    before the close of the line's month.
    """
    qual = invoices.where(is_paid_subscription()).withColumn("day", utc_day("invoice_ts"))
    next_month = F.add_months(F.trunc("day", "month"), 1)
    close_expr = F.unix_date(F.date_add(next_month, close_days)).cast("long") * F.lit(MICROS_PER_DAY)
    late = F.unix_micros("exported_at") >= close_expr
    per_row = qual.select("day", "customer_id", "total", "currency", late.alias("late"))
    lines = (per_row.groupBy("day", "customer_id", "total", "currency")
             .agg(F.min(F.col("late").cast("int")).alias("all_late"),
                  F.count_if("late").alias("late_rows"))
             .withColumn("v", eur_value()))
    per_month = (lines.groupBy(month_label("day").alias("month_year"))
                 .agg(F.sum(F.when(F.col("all_late") == 0, F.col("v"))).alias("at_close"),
                      F.sum("v").alias("now"),
                      F.sum("late_rows").alias("late_rows")))
    at_close = F.round("at_close", 2).cast("decimal(38,2)")
    now = F.round("now", 2).cast("decimal(38,2)")
    return (per_month.select(
        "month_year", at_close.alias("mrr_at_close"), now.alias("mrr_now"),
        (F.coalesce(now, F.lit(0)) - F.coalesce(at_close, F.lit(0))).cast("decimal(38,2)")
        .alias("restatement_eur"),
        F.col("late_rows").cast("bigint").alias("late_rows"))
        .orderBy("month_year"))


def _in_eur(amount: F.Column) -> F.Column:
    # The rate is applied before any division, so quotients keep 15 decimal
    # places and round to cents exactly.
    return (F.when(F.lower("currency") == "usd", amount * F.lit(FIXED_USD))
            .when(F.lower("currency") == "eur", amount))


def active_subscription_months(subscriptions: DataFrame, first_idx, last_idx,
                               value: F.Column, keep=()) -> DataFrame:
    """One row per (month index ``m``, subscription active at that month end) in [first, last].

    A subscription is active at a month end when it started by then and was
    not canceled by then.  ``first_idx`` and ``last_idx`` are month indices
    (ints or scalar columns).  Columns: ``m``, ``customer_id``, ``keep`` and
    ``v`` (``value``).  Each subscription expands only to its active months.
    """
    first, last = F.lit(first_idx) if isinstance(first_idx, int) else first_idx, \
        F.lit(last_idx) if isinstance(last_idx, int) else last_idx
    start_idx = month_index(utc_day("started_at"))
    end_idx = F.coalesce(month_index(utc_day("canceled_at")) - 1, last)
    lo = F.greatest(start_idx, first)
    hi = F.least(end_idx, last)
    return (subscriptions.select("customer_id", *keep, value.alias("v"), lo.alias("lo"), hi.alias("hi"))
            .where(F.col("lo") <= F.col("hi"))
            .select("customer_id", *keep, "v", F.explode(F.sequence("lo", "hi")).alias("m")))


def contracted_mrr_snapshot(subscriptions: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Contracted MRR of active subscriptions at each month end from ``first_month`` to ``last_month``.

    A subscription is active at a month end when it started by then and was
    not canceled by then.  Each subscription expands only to the months it
    was active, and amounts are summed per (month, customer) before the
    monthly totals.  Months are ``yyyy-MM`` strings; every month appears.
    """
    y0, m0 = (int(x) for x in first_month.split("-"))
    y1, m1 = (int(x) for x in last_month.split("-"))
    first_idx, last_idx = y0 * 12 + m0 - 1, y1 * 12 + m1 - 1
    in_eur = _in_eur(F.col("unit_amount") * F.col("quantity"))
    value = F.round(F.when(F.col("billing_interval") == "year", in_eur / F.lit(12)).otherwise(in_eur), 2)
    active = active_subscription_months(subscriptions, first_idx, last_idx, value)
    per_customer = (active.groupBy("m", "customer_id")
                    .agg(F.count(F.lit(1)).alias("subs"), F.sum("v").alias("s"),
                         F.count_if(F.col("v").isNull()).alias("unconverted")))
    per_month = (per_customer.groupBy("m")
                 .agg(F.sum("subs").alias("active_subscriptions"),
                      F.count("customer_id").alias("active_customers"),
                      F.sum("s").alias("s"), F.sum("unconverted").alias("unconverted")))
    months = (subscriptions.sparkSession.range(1)
              .select(F.explode(F.sequence(F.lit(first_idx), F.lit(last_idx))).alias("m")))
    return (months.join(per_month, "m", "left")
            .select(month_label(month_from_index("m")).alias("month_year"),
                    F.coalesce("active_subscriptions", F.lit(0)).cast("bigint").alias("active_subscriptions"),
                    F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
                    F.coalesce("s", F.lit(0)).cast("decimal(38,2)").alias("contracted_mrr_eur"),
                    F.coalesce("unconverted", F.lit(0)).cast("bigint").alias("unconverted"))
            .orderBy("month_year"))


def arr_by_plan(subscriptions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Contracted annual recurring revenue per (month end, plan, billing interval).

    The months run over the invoice span; the bounds are scalar subqueries,
    not values brought to the driver.  A subscription's ARR is its yearly
    amount, or twelve times its monthly amount, in EUR at the fixed rates,
    rounded to cents; amounts are summed per (month, plan, interval,
    customer) before the totals, so ``active_customers`` is exact.  Plan
    names are trimmed and lower-cased.
    """
    idx = month_index(utc_day("invoice_ts"))
    first = invoices.select(F.min(idx)).scalar()
    last = invoices.select(F.max(idx)).scalar()
    in_eur = _in_eur(F.col("unit_amount") * F.col("quantity"))
    value = F.round(F.when(F.col("billing_interval") == "year", in_eur).otherwise(in_eur * F.lit(12)), 2)
    keys = ["plan", "billing_interval"]
    subscriptions = subscriptions.withColumn("plan", F.lower(F.trim("plan")))
    active = active_subscription_months(subscriptions, first, last, value, keep=keys)
    per_customer = (active.groupBy("m", *keys, "customer_id")
                    .agg(F.count(F.lit(1)).alias("subs"), F.sum("v").alias("s"),
                         F.count_if(F.col("v").isNull()).alias("unconverted")))
    per_plan = (per_customer.groupBy("m", *keys)
                .agg(F.sum("subs").alias("active_subscriptions"),
                     F.count("customer_id").alias("active_customers"),
                     F.sum("s").alias("s"), F.sum("unconverted").alias("unconverted")))
    return (per_plan.select(month_label(month_from_index("m")).alias("month_year"), *keys,
                            F.col("active_subscriptions").cast("bigint"),
                            F.col("active_customers").cast("bigint"),
                            F.coalesce("s", F.lit(0)).cast("decimal(38,2)").alias("contracted_arr_eur"),
                            F.col("unconverted").cast("bigint"))
            .orderBy("month_year", F.col("plan").asc_nulls_first(),
                     F.col("billing_interval").asc_nulls_first()))


run_mrr_by_currency = table_job(mrr_by_currency, "invoices")
run_mrr_by_coupon = table_job(mrr_by_coupon, "invoices")
run_mrr_by_plan = table_job(mrr_by_plan, "invoices", "subscriptions")
run_mrr_by_segment = table_job(mrr_by_segment, "invoices", "customers")
run_total_revenue = table_job(total_revenue, "invoices")
run_dated_currency_mrr = table_job(dated_currency_mrr, "invoices", "fx_rates")
run_normalized_mrr = table_job(normalized_mrr, "invoices", "subscriptions")
run_monthly_mrr_by_invoice = table_job(monthly_mrr_by_invoice, "invoices")
run_monthly_mrr_as_of_close = table_job(monthly_mrr_as_of_close, "invoices")
run_contracted_mrr_snapshot = table_job(contracted_mrr_snapshot, "subscriptions",
                                   first_month=SNAPSHOT_FIRST_MONTH, last_month=SNAPSHOT_LAST_MONTH)
run_arr_by_plan = table_job(arr_by_plan, "subscriptions", "invoices")


_LINES = f"""lines AS (
  SELECT DISTINCT {q.utc_day('invoice_ts')} AS day, customer_id, total, currency
  FROM invoices WHERE {q.PAID_SUBSCRIPTION}
)"""


def _by_sql(lines_cte: str, key_expr: str, key: str, growth: bool = True) -> str:
    growth_col = (f""",
  {q.growth('mrr_eur', f'lag(mrr_eur) OVER (PARTITION BY {key} ORDER BY month_year)')} AS mrr_mom_growth"""
                  if growth else "")
    return f"""
WITH {lines_cte}, m AS (
  SELECT {q.month_label('day')} AS month_year, {key_expr} AS {key},
         count(DISTINCT customer_id) AS n, sum({q.eur_value()}) AS s
  FROM lines GROUP BY 1, 2
), r AS (
  SELECT month_year, {key}, CAST(n AS BIGINT) AS total_customers, {q.round_div('s', 'n')} AS arpu_eur,
         CAST(round(s, 2) AS DECIMAL(38,2)) AS mrr_eur FROM m
)
SELECT month_year, {key}, total_customers, arpu_eur, mrr_eur{growth_col}
FROM r ORDER BY month_year, {key} NULLS FIRST
"""


# Monthly MRR per currency code in DuckDB SQL.
MRR_BY_CURRENCY_SQL = _by_sql(_LINES, "lower(currency)", "currency_code")

# Monthly MRR per coupon in DuckDB SQL.
MRR_BY_COUPON_SQL = _by_sql(f"""lines AS (
  SELECT DISTINCT {q.utc_day('invoice_ts')} AS day, customer_id, total, currency, coupon
  FROM invoices WHERE {q.PAID_SUBSCRIPTION}
)""", "coupon", "coupon")

# Monthly MRR per plan and billing interval in DuckDB SQL.
MRR_BY_PLAN_SQL = f"""
WITH lines AS (
  SELECT DISTINCT {q.utc_day('i.invoice_ts')} AS day, i.customer_id, i.total, i.currency,
    lower(trim(s.plan)) AS plan, CASE WHEN s.plan IS NOT NULL THEN s.billing_interval END AS billing_interval
  FROM invoices i LEFT JOIN subscriptions s ON i.subscription = s.subscription_id
  WHERE i.paid AND i.paid_at_utc IS NOT NULL AND i.subscription IS NOT NULL
), m AS (
  SELECT {q.month_label('day')} AS month_year, plan, billing_interval,
         count(DISTINCT customer_id) AS n, sum({q.eur_value()}) AS s
  FROM lines GROUP BY 1, 2, 3
)
SELECT month_year, plan, billing_interval, CAST(n AS BIGINT) AS total_customers,
  {q.round_div('s', 'n')} AS arpu_eur, CAST(round(s, 2) AS DECIMAL(38,2)) AS mrr_eur
FROM m ORDER BY 1, 2 NULLS FIRST, 3 NULLS FIRST
"""

# Monthly MRR per customer segment in DuckDB SQL.
MRR_BY_SEGMENT_SQL = f"""
WITH {_LINES}, seg AS (
  SELECT customer_id, segment FROM (SELECT customer_id, segment, row_number() OVER (
    PARTITION BY customer_id ORDER BY updated_at DESC, segment DESC NULLS LAST) AS rn FROM customers)
  WHERE rn = 1
), m AS (
  SELECT {q.month_label('l.day')} AS month_year, seg.segment,
         count(DISTINCT l.customer_id) AS n, sum({q.eur_value('l.total', 'l.currency')}) AS s
  FROM lines l LEFT JOIN seg ON l.customer_id = seg.customer_id GROUP BY 1, 2
)
SELECT month_year, segment, CAST(n AS BIGINT) AS total_customers, {q.round_div('s', 'n')} AS arpu_eur,
  CAST(round(s, 2) AS DECIMAL(38,2)) AS mrr_eur
FROM m ORDER BY 1, 2 NULLS FIRST
"""

# Paid revenue per month, each invoice once, in DuckDB SQL.
TOTAL_REVENUE_SQL = f"""
WITH chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY exported_at DESC, total DESC NULLS LAST,
      currency DESC NULLS LAST, subscription DESC NULLS LAST, invoice_ts DESC, customer_id DESC NULLS LAST) AS rn
    FROM invoices WHERE paid AND paid_at_utc IS NOT NULL) WHERE rn = 1
), v AS (
  SELECT {q.month_label(q.utc_day('invoice_ts'))} AS month_year, {q.eur_value()} AS v,
         subscription IS NOT NULL AS recurring FROM chosen
)
SELECT month_year,
  CAST(coalesce(sum(v) FILTER (WHERE recurring), 0) AS DECIMAL(38,2)) AS recurring_eur,
  CAST(coalesce(sum(v) FILTER (WHERE NOT recurring), 0) AS DECIMAL(38,2)) AS one_off_eur,
  CAST(coalesce(sum(v), 0) AS DECIMAL(38,2)) AS total_eur,
  count(*) AS invoice_count, count(*) FILTER (WHERE v IS NULL) AS unconverted_count
FROM v GROUP BY 1 ORDER BY 1
"""

# Monthly MRR at the rate valid on each line's day in DuckDB SQL (an as-of join).
DATED_CURRENCY_MRR_SQL = f"""
WITH {_LINES}, rates AS (
  SELECT currency, valid_from,
    arg_max(rate_to_eur, (source = 'manual_correction', rate_to_eur)) AS rate
  FROM fx_rates GROUP BY 1, 2
), valued AS (
  SELECT l.day, l.customer_id,
    round(CASE WHEN lower(l.currency) = 'eur' THEN l.total ELSE l.total * r.rate END, 2) AS v
  FROM lines l ASOF LEFT JOIN rates r ON lower(l.currency) = r.currency AND l.day >= r.valid_from
), m AS (
  SELECT {q.month_label('day')} AS month_year, count(DISTINCT customer_id) AS n, sum(v) AS s
  FROM valued GROUP BY 1
), r AS (
  SELECT month_year, CAST(n AS BIGINT) AS total_customers, {q.round_div('s', 'n')} AS arpu_eur,
         CAST(round(s, 2) AS DECIMAL(38,2)) AS mrr_eur FROM m
)
SELECT month_year, total_customers, arpu_eur, mrr_eur,
  {q.growth('mrr_eur', 'lag(mrr_eur) OVER (ORDER BY month_year)')} AS mrr_mom_growth,
  {q.growth('total_customers', 'lag(total_customers) OVER (ORDER BY month_year)')} AS total_customers_mom_growth,
  {q.growth('arpu_eur', 'lag(arpu_eur) OVER (ORDER BY month_year)')} AS arpu_mom_growth
FROM r ORDER BY month_year
"""

_MONTH_IDX = "(year({d}) * 12 + month({d}) - 1)"

# Monthly MRR with yearly lines spread over twelve months in DuckDB SQL (integer twelfths of cents).
NORMALIZED_MRR_SQL = f"""
WITH rows AS (
  SELECT DISTINCT {q.utc_day('i.invoice_ts')} AS day, i.customer_id, i.total, i.currency,
    coalesce(s.billing_interval = 'year', false) AS is_year
  FROM invoices i LEFT JOIN subscriptions s ON i.subscription = s.subscription_id
  WHERE i.paid AND i.paid_at_utc IS NOT NULL AND i.subscription IS NOT NULL
), lines AS (
  SELECT day, customer_id, total, currency, bool_or(is_year) AS is_year FROM rows GROUP BY 1, 2, 3, 4
), parts AS (
  SELECT {_MONTH_IDX.format(d='day')} + k AS m,
    CASE WHEN is_year THEN CAST({q.eur_value()} * 100 AS HUGEINT)
         ELSE CAST({q.eur_value()} * 100 AS HUGEINT) * 12 END AS twelfths
  FROM lines, LATERAL (SELECT unnest(CASE WHEN is_year THEN range(0, 12) ELSE [0] END) AS k)
), per AS (SELECT m, coalesce(sum(twelfths), 0) AS t FROM parts GROUP BY m)
SELECT strftime(make_date(CAST(m // 12 AS INTEGER), CAST(m % 12 + 1 AS INTEGER), 1), '%Y-%m') AS month_year,
  CAST(CAST(sign(t) * ((2 * abs(t) + 12) // 24) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS normalized_mrr_eur
FROM per ORDER BY 1
"""

# Monthly MRR counting each invoice id once (latest version) in DuckDB SQL.
MONTHLY_MRR_BY_INVOICE_SQL = f"""
WITH latest AS (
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
), m AS (
  SELECT {q.month_label(q.utc_day('invoice_ts'))} AS month_year, count(DISTINCT customer_id) AS n,
         sum({q.eur_value()}) AS s
  FROM latest WHERE {q.PAID_SUBSCRIPTION} GROUP BY 1
), r AS (
  SELECT month_year, CAST(n AS BIGINT) AS total_customers, {q.round_div('s', 'n')} AS arpu_eur,
         CAST(round(s, 2) AS DECIMAL(38,2)) AS mrr_eur FROM m
)
SELECT month_year, total_customers, arpu_eur, mrr_eur,
  {q.growth('mrr_eur', 'lag(mrr_eur) OVER (ORDER BY month_year)')} AS mrr_mom_growth,
  {q.growth('total_customers', 'lag(total_customers) OVER (ORDER BY month_year)')} AS total_customers_mom_growth,
  {q.growth('arpu_eur', 'lag(arpu_eur) OVER (ORDER BY month_year)')} AS arpu_mom_growth
FROM r ORDER BY month_year
"""

# Monthly MRR at month close versus now in DuckDB SQL.
MONTHLY_MRR_AS_OF_CLOSE_SQL = f"""
WITH q AS (
  SELECT {q.utc_day('invoice_ts')} AS day, customer_id, total, currency, exported_at FROM invoices
  WHERE {q.PAID_SUBSCRIPTION}
), c AS (
  SELECT *, exported_at >= CAST(date_trunc('month', day) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS late FROM q
), at_close AS (
  SELECT {q.month_label('day')} AS month_year, sum({q.eur_value()}) AS s FROM
    (SELECT DISTINCT day, customer_id, total, currency FROM c WHERE NOT late) GROUP BY 1
), now AS (
  SELECT {q.month_label('day')} AS month_year, sum({q.eur_value()}) AS s FROM
    (SELECT DISTINCT day, customer_id, total, currency FROM c) GROUP BY 1
), late AS (SELECT {q.month_label('day')} AS month_year, count(*) FILTER (WHERE late) AS n FROM c GROUP BY 1)
SELECT now.month_year, CAST(round(at_close.s, 2) AS DECIMAL(38,2)) AS mrr_at_close,
  CAST(round(now.s, 2) AS DECIMAL(38,2)) AS mrr_now,
  CAST(coalesce(round(now.s, 2), 0) - coalesce(round(at_close.s, 2), 0) AS DECIMAL(38,2)) AS restatement_eur,
  CAST(late.n AS BIGINT) AS late_rows
FROM now LEFT JOIN at_close USING (month_year) LEFT JOIN late USING (month_year)
ORDER BY 1
"""

# Contracted MRR at each month end from 2023-01 to 2025-12 in DuckDB SQL.
CONTRACTED_MRR_SNAPSHOT_SQL = """
WITH months AS (
  SELECT CAST(m AS DATE) AS m FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS m)
), s AS (
  SELECT *, round(CASE WHEN lower(currency) = 'usd' THEN v * 0.91 WHEN lower(currency) = 'eur' THEN v END, 2) AS e
  FROM (SELECT *, CASE WHEN billing_interval = 'year' THEN unit_amount * quantity / 12.0
                       ELSE unit_amount * quantity END AS v FROM subscriptions)
), a AS (
  SELECT months.m, s.subscription_id, s.customer_id, s.e FROM months JOIN s
    ON s.started_at < CAST(months.m + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC'
   AND (s.canceled_at IS NULL OR s.canceled_at >= CAST(months.m + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC')
)
SELECT strftime(months.m, '%Y-%m') AS month_year, count(a.subscription_id) AS active_subscriptions,
  count(DISTINCT a.customer_id) AS active_customers,
  CAST(coalesce(sum(a.e), 0) AS DECIMAL(38,2)) AS contracted_mrr_eur,
  count(a.subscription_id) FILTER (WHERE a.e IS NULL) AS unconverted
FROM months LEFT JOIN a ON months.m = a.m GROUP BY 1 ORDER BY 1
"""

# Contracted ARR per month end, plan and interval over the invoice span in DuckDB SQL,
# a check of ``arr_by_plan``.
ARR_BY_PLAN_SQL = """
WITH span AS (
  SELECT min(CAST(date_trunc('month', CAST(timezone('UTC', invoice_ts) AS DATE)) AS DATE)) AS lo,
         max(CAST(date_trunc('month', CAST(timezone('UTC', invoice_ts) AS DATE)) AS DATE)) AS hi
  FROM invoices
), months AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM span
), s AS (
  SELECT *, round(CASE WHEN billing_interval = 'year' THEN e ELSE e * 12 END, 2) AS arr
  FROM (SELECT *, CASE WHEN lower(currency) = 'usd' THEN unit_amount * quantity * 0.91
                       WHEN lower(currency) = 'eur' THEN unit_amount * quantity END AS e FROM subscriptions)
), a AS (
  SELECT months.m, s.subscription_id, s.customer_id, lower(trim(s.plan)) AS plan, s.billing_interval, s.arr FROM months JOIN s
    ON s.started_at < CAST(months.m + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC'
   AND (s.canceled_at IS NULL OR s.canceled_at >= CAST(months.m + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC')
)
SELECT strftime(m, '%Y-%m') AS month_year, plan, billing_interval,
       count(*) AS active_subscriptions, count(DISTINCT customer_id) AS active_customers,
       CAST(coalesce(sum(arr), 0) AS DECIMAL(38,2)) AS contracted_arr_eur,
       count(*) FILTER (WHERE arr IS NULL) AS unconverted
FROM a GROUP BY 1, 2, 3 ORDER BY 1, 2 NULLS FIRST, 3 NULLS FIRST
"""
