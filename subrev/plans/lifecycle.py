"""Customer lifecycle metrics: churn, lifetime value, acquisition cost, the MRR bridge.

"Active in a month" means having a paid subscription invoice dated in that
UTC month.  Activity is reduced to distinct (month index, customer) pairs
first; the per-customer windows below then see at most one row per month of
a customer's history, however many invoices the customer has.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subrev.functions import (
    is_paid_subscription, month_index, month_label, rounded_ratio, rounded_share, utc_day,
)
from subrev.functions.calendar import month_from_index
from subrev.functions.money import amount_ratio
from subrev.plans import duckdb_sql as q
from subrev.plans.cohorts import new_customer_growth
from subrev.plans.jobs import table_job
from subrev.plans.mrr import monthly_mrr
from subrev.plans.ranking import CUSTOMER_MONTHLY_MRR_SQL, customer_monthly_mrr

USD_TO_EUR = Decimal("0.91")


def active_months(invoices: DataFrame) -> DataFrame:
    """Distinct (month index ``m``, customer) with a paid subscription invoice."""
    return (invoices.where(is_paid_subscription() & F.col("customer_id").isNotNull())
            .select(month_index(utc_day("invoice_ts")).alias("m"), "customer_id").distinct())


def _with_neighbours(active: DataFrame) -> DataFrame:
    w = Window.partitionBy("customer_id").orderBy("m")
    return active.withColumns({"prev_m": F.lag("m").over(w), "next_m": F.lead("m").over(w),
                               "first_m": F.min("m").over(w.rowsBetween(Window.unboundedPreceding, 0))})


def _month_grid(active: DataFrame, start_offset: int = 0) -> DataFrame:
    """One row per month index from the first active month (+ offset) to the last."""
    bounds = active.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    return bounds.select(F.explode(F.sequence(F.col("lo") + start_offset, F.col("hi"))).alias("m"))


def churn_counts(invoices: DataFrame) -> DataFrame:
    """Per month index: customers active the month before and how many of them churned."""
    active = _with_neighbours(active_months(invoices))
    per_month = (active.groupBy((F.col("m") + 1).alias("m"))
                 .agg(F.count(F.lit(1)).alias("active_prev"),
                      F.count_if(F.coalesce(F.col("next_m") != F.col("m") + 1, F.lit(True))).alias("churned")))
    grid = _month_grid(active_months(invoices), 1)
    return (grid.join(per_month, "m", "left")
            .select("m", F.coalesce("active_prev", F.lit(0)).alias("active_prev"),
                    F.coalesce("churned", F.lit(0)).alias("churned")))


def churn_rate(invoices: DataFrame) -> DataFrame:
    """Share of last month's paying customers who did not pay this month."""
    counts = churn_counts(invoices)
    return (counts.select(month_label(month_from_index("m")).alias("month_year"),
                          F.col("active_prev").cast("bigint"), F.col("churned").cast("bigint"),
                          rounded_share("churned", "active_prev").alias("churn_rate"))
            .orderBy("month_year"))


def lifetime_value(invoices: DataFrame) -> DataFrame:
    """Monthly ARPU divided by monthly churn: ``arpu * active_prev / churned``."""
    churn = churn_rate(invoices).select("month_year", "active_prev", "churned")
    arpu = monthly_mrr(invoices).select("month_year", "arpu_eur")
    joined = arpu.join(churn, "month_year")
    ltv = F.when((F.col("churned") != 0) & (F.col("active_prev") != 0),
                 rounded_ratio(F.col("arpu_eur") * F.col("active_prev"), "churned"))
    return (joined.select("month_year", "arpu_eur", "active_prev", "churned",
                          ltv.cast("decimal(38,2)").alias("ltv_eur"))
            .orderBy("month_year"))


def _spend_eur():
    return F.when(F.lower("currency") == "usd", F.col("amount") * F.lit(USD_TO_EUR)) \
        .when(F.lower("currency") == "eur", F.col("amount"))


def monthly_spend(marketing_spend: DataFrame, by=()) -> DataFrame:
    """EUR spend per month (and ``by``); NULL amounts and other currencies skipped."""
    return (marketing_spend.groupBy(month_label("spend_date").alias("month_year"), *by)
            .agg(F.round(F.coalesce(F.sum(_spend_eur()), F.lit(0)), 2)
                 .cast("decimal(38,2)").alias("spend_eur")))


def ltv_to_cac(invoices: DataFrame, customers: DataFrame, marketing_spend: DataFrame) -> DataFrame:
    """Lifetime value over acquisition cost per new customer, by month."""
    ltv = lifetime_value(invoices).select("month_year", "ltv_eur")
    new = new_customer_growth(customers).select("month_year", "new_customers")
    spend = monthly_spend(marketing_spend)
    joined = ltv.join(new, "month_year").join(spend, "month_year")
    cac = rounded_ratio("spend_eur", "new_customers")
    return (joined.withColumn("cac_eur", cac)
            .withColumn("ltv_to_cac", rounded_ratio("ltv_eur", "cac_eur"))
            .select("month_year", "ltv_eur", "new_customers", "spend_eur", "cac_eur", "ltv_to_cac")
            .orderBy("month_year"))


def cac_by_channel(marketing_spend: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend per new customer by (month, channel); a missing side counts as 0."""
    spend = (marketing_spend.withColumn("channel", F.lower(F.trim("channel")))
             .transform(lambda d: monthly_spend(d, by=["channel"])))
    new = (customers.where(F.col("created_utc").isNotNull() & F.col("signup_channel").isNotNull())
           .select(month_label(utc_day("created_utc")).alias("month_year"),
                   F.lower(F.trim("signup_channel")).alias("channel"), "customer_id")
           .distinct()
           .groupBy("month_year", "channel").agg(F.count(F.lit(1)).alias("new_customers")))
    joined = spend.join(new, ["month_year", "channel"], "full")
    return (joined.select("month_year", "channel",
                          F.coalesce("spend_eur", F.lit(0)).cast("decimal(38,2)").alias("spend_eur"),
                          F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"))
            .withColumn("cac_eur", rounded_ratio("spend_eur", "new_customers"))
            .orderBy("month_year", "channel"))


def channel_payback(marketing_spend: DataFrame, customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Months until the customers won through a channel in a month have paid back what was spent there to win them.

    Members are the new customers that ``cac_by_channel`` counts.  Their revenue
    counts from the month in which they were won through the last month with
    any revenue; ``payback_months`` is NULL if it has not reached the spend by then.
    """
    at = lambda label: month_index(F.to_date(F.concat(label, F.lit("-01"))))
    won = cac_by_channel(marketing_spend, customers).where("new_customers > 0").withColumn("m", at("month_year"))
    members = (customers.where("created_utc IS NOT NULL AND signup_channel IS NOT NULL")
               .select("customer_id", month_index(utc_day("created_utc")).alias("m"), F.lower(F.trim("signup_channel")).alias("channel")).distinct())
    revenue = customer_monthly_mrr(invoices).select("customer_id", at("month_year").alias("paid_m"), F.coalesce("mrr_eur", F.lit(0)).alias("eur"))
    by_month = (members.join(revenue, "customer_id").where("paid_m >= m")
                .groupBy("m", "channel", (F.col("paid_m") - F.col("m")).alias("k")).agg(F.sum("eur").alias("eur")))
    # Every month counts, with or without revenue; a group has one row for each.
    last = revenue.select(F.max("paid_m")).scalar()
    months = won.select("m", "channel", "spend_eur", F.explode(F.when(last >= F.col("m"), F.sequence(F.lit(0), last - F.col("m")))).alias("k"))
    so_far = F.sum(F.coalesce("eur", F.lit(0))).over(Window.partitionBy("m", "channel").orderBy("k"))
    paid_back = (months.join(by_month, ["m", "channel", "k"], "left").withColumn("so_far", so_far).groupBy("m", "channel")
                 .agg(F.sum("eur").alias("revenue_eur"), F.min(F.when(F.col("so_far") >= F.col("spend_eur"), F.col("k"))).alias("payback_months")))
    return (won.join(paid_back, ["m", "channel"], "left")
            .select("month_year", "channel", "spend_eur", "new_customers", F.coalesce("revenue_eur", F.lit(0)).cast("decimal(38,2)").alias("revenue_eur"),
                    F.col("payback_months").cast("int"))
            .orderBy("month_year", "channel"))


def mrr_movements(invoices: DataFrame) -> DataFrame:
    """Monthly MRR bridge: new, expansion, contraction, churned and reactivated revenue.

    For every month, mrr(m) - mrr(m - 1) is the sum of the five columns.
    """
    r = (customer_monthly_mrr(invoices)
         .select(month_index(F.to_date(F.concat("month_year", F.lit("-01")))).alias("m"),
                 "customer_id", F.coalesce("mrr_eur", F.lit(0)).alias("r")))
    w = Window.partitionBy("customer_id").orderBy("m")
    series = r.withColumns({"prev_m": F.lag("m").over(w), "prev_r": F.lag("r").over(w),
                            "next_m": F.lead("m").over(w)})
    cont = F.col("prev_m") == F.col("m") - 1
    diff = F.col("r") - F.col("prev_r")
    in_month = (series.groupBy("m").agg(
        F.sum(F.when(F.col("prev_m").isNull(), F.col("r"))).alias("new_eur"),
        F.sum(F.when(cont & (diff > 0), diff)).alias("expansion_eur"),
        F.sum(F.when(cont & (diff < 0), diff)).alias("contraction_eur"),
        F.sum(F.when(F.col("prev_m").isNotNull() & ~cont, F.col("r"))).alias("reactivation_eur")))
    churned = (series.where(F.coalesce(F.col("next_m") != F.col("m") + 1, F.lit(True)))
               .groupBy((F.col("m") + 1).alias("m")).agg(F.sum(-F.col("r")).alias("churned_eur")))
    grid = _month_grid(r)
    money = ["new_eur", "expansion_eur", "contraction_eur", "churned_eur", "reactivation_eur"]
    return (grid.join(in_month, "m", "left").join(churned, "m", "left")
            .select(month_label(month_from_index("m")).alias("month_year"),
                    *[F.coalesce(c, F.lit(0)).cast("decimal(38,2)").alias(c) for c in money])
            .orderBy("month_year"))


def saas_quick_ratio(invoices: DataFrame) -> DataFrame:
    """Monthly quick ratio: MRR gained (new, expansion, reactivation) over MRR lost.

    Lost MRR is contraction plus churn, as a positive amount.  A ratio above
    1 means the month added more recurring revenue than it lost; it is NULL
    in months that lost nothing.  Built on the MRR bridge, so both sides
    reconcile with the month-over-month change in MRR.
    """
    bridge = mrr_movements(invoices)
    gained = F.col("new_eur") + F.col("expansion_eur") + F.col("reactivation_eur")
    lost = -(F.col("contraction_eur") + F.col("churned_eur"))
    return (bridge.select("month_year", gained.cast("decimal(38,2)").alias("gained_eur"),
                          lost.cast("decimal(38,2)").alias("lost_eur"))
            .withColumn("quick_ratio", amount_ratio("gained_eur", "lost_eur"))
            .orderBy("month_year"))


def customer_tenure(invoices: DataFrame) -> DataFrame:
    """Per paying customer: first and last paying month, paying months and gaps."""
    per = (active_months(invoices).groupBy("customer_id")
           .agg(F.min("m").alias("lo"), F.max("m").alias("hi"), F.count(F.lit(1)).alias("n")))
    span = F.col("hi") - F.col("lo") + 1
    return (per.select("customer_id",
                       month_label(month_from_index("lo")).alias("first_month"),
                       month_label(month_from_index("hi")).alias("last_month"),
                       F.col("n").cast("bigint").alias("paying_months"),
                       span.cast("bigint").alias("span_months"),
                       (span - F.col("n")).cast("bigint").alias("gap_months"),
                       ((span - F.col("n")) > 0).alias("returned"))
            .orderBy("customer_id"))


def coupon_customer_retention(invoices: DataFrame) -> DataFrame:
    """Next-month retention of paying customers with and without a coupon."""
    pairs = (invoices.where(is_paid_subscription() & F.col("customer_id").isNotNull())
             .groupBy(month_index(utc_day("invoice_ts")).alias("m"), "customer_id")
             .agg(F.max(F.col("coupon").isNotNull()).alias("used_coupon")))
    w = Window.partitionBy("customer_id").orderBy("m")
    flagged = pairs.withColumn("retained", F.coalesce(F.lead("m").over(w) == F.col("m") + 1, F.lit(False)))
    last = pairs.select(F.max("m")).scalar()
    per = (flagged.where(F.col("m") < last)
           .groupBy("m", "used_coupon")
           .agg(F.count(F.lit(1)).alias("customers"), F.count_if("retained").alias("retained")))
    return (per.select(month_label(month_from_index("m")).alias("month_year"), "used_coupon",
                       "customers", "retained",
                       rounded_share("retained", "customers").alias("retention_rate"))
            .orderBy("month_year", "used_coupon"))


def subscriptions_without_invoices(subscriptions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Subscriptions that never produced a paid invoice, with how often invoices name them."""
    per_sub = (invoices.where(F.col("subscription").isNotNull())
               .groupBy(F.col("subscription").alias("subscription_id"))
               .agg(F.count(F.lit(1)).alias("invoice_rows"),
                    F.count_if(F.coalesce(F.col("paid") & F.col("paid_at_utc").isNotNull(),
                                          F.lit(False))).alias("paid_rows")))
    joined = subscriptions.join(per_sub, "subscription_id", "left")
    return (joined.where(F.coalesce("paid_rows", F.lit(0)) == 0)
            .select("subscription_id", "customer_id", "plan", "billing_interval", "status", "started_at",
                    F.coalesce("invoice_rows", F.lit(0)).cast("bigint").alias("invoice_rows"))
            .orderBy("subscription_id"))


run_churn_rate = table_job(churn_rate, "invoices")
run_lifetime_value = table_job(lifetime_value, "invoices")
run_ltv_to_cac = table_job(ltv_to_cac, "invoices", "customers", "marketing_spend")
run_cac_by_channel = table_job(cac_by_channel, "marketing_spend", "customers")
run_channel_payback = table_job(channel_payback, "marketing_spend", "customers", "invoices")
run_mrr_movements = table_job(mrr_movements, "invoices")
run_saas_quick_ratio = table_job(saas_quick_ratio, "invoices")
run_customer_tenure = table_job(customer_tenure, "invoices")
run_coupon_customer_retention = table_job(coupon_customer_retention, "invoices")
run_subscriptions_without_invoices = table_job(subscriptions_without_invoices, "subscriptions", "invoices")


_IDX = "(year({d}) * 12 + month({d}) - 1)"
_LABEL = "strftime(make_date(CAST({m} // 12 AS INTEGER), CAST({m} % 12 + 1 AS INTEGER), 1), '%Y-%m')"
_ACTIVE = f"""active AS (
  SELECT DISTINCT {_IDX.format(d=q.utc_day('invoice_ts'))} AS m, customer_id FROM invoices
  WHERE {q.PAID_SUBSCRIPTION} AND customer_id IS NOT NULL
)"""
_CHURN = f"""{_ACTIVE}, months AS (
  SELECT unnest(range((SELECT min(m) + 1 FROM active), (SELECT max(m) + 1 FROM active))) AS m
), churn AS (
  SELECT months.m, count(a.customer_id) AS active_prev,
    count(a.customer_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM active b
      WHERE b.customer_id = a.customer_id AND b.m = months.m)) AS churned
  FROM months LEFT JOIN active a ON a.m = months.m - 1 GROUP BY months.m
)"""

# Monthly churn in DuckDB SQL.
CHURN_RATE_SQL = f"""
WITH {_CHURN}
SELECT {_LABEL.format(m='m')} AS month_year, CAST(active_prev AS BIGINT), CAST(churned AS BIGINT),
  CAST({q.round_div('churned', 'active_prev', 4)} AS DECIMAL(10,4)) AS churn_rate
FROM churn ORDER BY 1
"""

_MONTHLY_ARPU = f"""lines AS (
  SELECT DISTINCT {q.utc_day('invoice_ts')} AS day, customer_id, total, currency
  FROM invoices WHERE {q.PAID_SUBSCRIPTION}
), arpu AS (
  SELECT {q.month_label('day')} AS month_year, {q.round_div(f'sum({q.eur_value()})', 'count(DISTINCT customer_id)')} AS arpu_eur
  FROM lines GROUP BY 1
)"""

# Lifetime value per month in DuckDB SQL.
LIFETIME_VALUE_SQL = f"""
WITH {_CHURN}, {_MONTHLY_ARPU}
SELECT a.month_year, a.arpu_eur, CAST(c.active_prev AS BIGINT), CAST(c.churned AS BIGINT),
  CASE WHEN c.churned <> 0 AND c.active_prev <> 0 THEN {q.round_div('a.arpu_eur * c.active_prev', 'c.churned')} END AS ltv_eur
FROM arpu a JOIN churn c ON a.month_year = {_LABEL.format(m='c.m')} ORDER BY 1
"""

_SPEND = "CASE WHEN lower(currency) = 'usd' THEN amount * 0.91 WHEN lower(currency) = 'eur' THEN amount END"

# Lifetime value over acquisition cost per month in DuckDB SQL.
LTV_TO_CAC_SQL = f"""
WITH {_CHURN}, {_MONTHLY_ARPU}, ltv AS (
  SELECT a.month_year, CASE WHEN c.churned <> 0 AND c.active_prev <> 0
    THEN {q.round_div('a.arpu_eur * c.active_prev', 'c.churned')} END AS ltv_eur
  FROM arpu a JOIN churn c ON a.month_year = {_LABEL.format(m='c.m')}
), new AS (
  SELECT {q.month_label(q.utc_day('created_utc'))} AS month_year, count(DISTINCT customer_id) AS new_customers
  FROM customers WHERE created_utc IS NOT NULL GROUP BY 1
), spend AS (
  SELECT strftime(spend_date, '%Y-%m') AS month_year,
    CAST(round(coalesce(sum({_SPEND}), 0), 2) AS DECIMAL(38,2)) AS spend_eur FROM marketing_spend GROUP BY 1
), j AS (
  SELECT ltv.month_year, ltv.ltv_eur, new.new_customers, spend.spend_eur,
    {q.round_div('spend.spend_eur', 'new.new_customers')} AS cac_eur
  FROM ltv JOIN new USING (month_year) JOIN spend USING (month_year)
)
SELECT month_year, ltv_eur, CAST(new_customers AS BIGINT), spend_eur, cac_eur,
  {q.round_div('ltv_eur', 'cac_eur')} AS ltv_to_cac
FROM j ORDER BY 1
"""

# Acquisition cost per new customer by channel in DuckDB SQL.
CAC_BY_CHANNEL_SQL = f"""
WITH spend AS (
  SELECT strftime(spend_date, '%Y-%m') AS month_year, lower(trim(channel)) AS channel,
    CAST(round(coalesce(sum({_SPEND}), 0), 2) AS DECIMAL(38,2)) AS spend_eur
  FROM marketing_spend GROUP BY 1, 2
), new AS (
  SELECT {q.month_label(q.utc_day('created_utc'))} AS month_year, lower(trim(signup_channel)) AS channel,
    count(DISTINCT customer_id) AS n
  FROM customers WHERE created_utc IS NOT NULL AND signup_channel IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(s.month_year, n.month_year) AS month_year, coalesce(s.channel, n.channel) AS channel,
  CAST(coalesce(s.spend_eur, 0) AS DECIMAL(38,2)) AS spend_eur, CAST(coalesce(n.n, 0) AS BIGINT) AS new_customers,
  {q.round_div('coalesce(s.spend_eur, 0)', 'coalesce(n.n, 0)')} AS cac_eur
FROM spend s FULL JOIN new n ON s.month_year = n.month_year AND s.channel = n.channel
ORDER BY 1, 2
"""

# Payback of acquisition cost by month and channel in DuckDB SQL.
CHANNEL_PAYBACK_SQL = f"""
WITH cac AS ({CAC_BY_CHANNEL_SQL}), r AS ({CUSTOMER_MONTHLY_MRR_SQL}),
a AS (SELECT *, CAST(month_year || '-01' AS DATE) AS d FROM cac WHERE new_customers > 0),
m AS (SELECT DISTINCT customer_id, {q.month_label(q.utc_day('created_utc'))} AS month_year, lower(trim(signup_channel)) AS channel FROM customers),
k AS (SELECT month_year, channel, spend_eur, new_customers, unnest(range(date_diff('month', d,
  (SELECT max(CAST(month_year || '-01' AS DATE)) FROM r)) + 1)) AS k FROM a),
s AS (SELECT k.*, (SELECT coalesce(sum(mrr_eur), 0) FROM m JOIN r USING (customer_id) WHERE m.month_year = k.month_year AND m.channel = k.channel
  AND r.month_year >= k.month_year AND date_diff('month', CAST(k.month_year || '-01' AS DATE), CAST(r.month_year || '-01' AS DATE)) <= k.k) AS eur FROM k)
SELECT a.month_year, a.channel, a.spend_eur, a.new_customers, coalesce(arg_max(eur, k), 0), min(k) FILTER (WHERE eur >= s.spend_eur)
FROM a LEFT JOIN s USING (month_year, channel) GROUP BY ALL ORDER BY 1, 2
"""

# Monthly MRR bridge in DuckDB SQL.
MRR_MOVEMENTS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT {q.utc_day('invoice_ts')} AS day, customer_id, total, currency
  FROM invoices WHERE {q.PAID_SUBSCRIPTION} AND customer_id IS NOT NULL
), r AS (
  SELECT {_IDX.format(d='day')} AS m, customer_id, coalesce(round(sum({q.eur_value()}), 2), 0) AS r
  FROM lines GROUP BY 1, 2
), months AS (SELECT unnest(range((SELECT min(m) FROM r), (SELECT max(m) + 1 FROM r))) AS m),
cur AS (
  SELECT months.m, r.customer_id, r.r,
    (SELECT p.r FROM r p WHERE p.customer_id = r.customer_id AND p.m = months.m - 1) AS prev_r,
    EXISTS (SELECT 1 FROM r p WHERE p.customer_id = r.customer_id AND p.m < months.m) AS seen
  FROM months JOIN r ON r.m = months.m
), lost AS (
  SELECT months.m, sum(-p.r) AS churned FROM months JOIN r p ON p.m = months.m - 1
  WHERE NOT EXISTS (SELECT 1 FROM r c WHERE c.customer_id = p.customer_id AND c.m = months.m)
  GROUP BY months.m
)
SELECT {_LABEL.format(m='months.m')} AS month_year,
  CAST(coalesce((SELECT sum(r) FROM cur WHERE cur.m = months.m AND NOT seen), 0) AS DECIMAL(38,2)) AS new_eur,
  CAST(coalesce((SELECT sum(r - prev_r) FROM cur WHERE cur.m = months.m AND r > prev_r), 0) AS DECIMAL(38,2)) AS expansion_eur,
  CAST(coalesce((SELECT sum(r - prev_r) FROM cur WHERE cur.m = months.m AND r < prev_r), 0) AS DECIMAL(38,2)) AS contraction_eur,
  CAST(coalesce(lost.churned, 0) AS DECIMAL(38,2)) AS churned_eur,
  CAST(coalesce((SELECT sum(r) FROM cur WHERE cur.m = months.m AND seen AND prev_r IS NULL), 0) AS DECIMAL(38,2)) AS reactivation_eur
FROM months LEFT JOIN lost ON lost.m = months.m ORDER BY 1
"""

# Monthly quick ratio in DuckDB SQL, over the MRR bridge.
SAAS_QUICK_RATIO_SQL = f"""
WITH bridge AS ({MRR_MOVEMENTS_SQL}), sides AS (
  SELECT month_year, CAST(new_eur + expansion_eur + reactivation_eur AS DECIMAL(38,2)) AS gained_eur,
    CAST(-(contraction_eur + churned_eur) AS DECIMAL(38,2)) AS lost_eur
  FROM bridge
)
SELECT month_year, gained_eur, lost_eur, {q.round_div('gained_eur', 'lost_eur')} AS quick_ratio
FROM sides ORDER BY 1
"""

# Customer tenure in DuckDB SQL.
CUSTOMER_TENURE_SQL = f"""
WITH {_ACTIVE}
SELECT customer_id, {_LABEL.format(m='min(m)')} AS first_month, {_LABEL.format(m='max(m)')} AS last_month,
  count(*) AS paying_months, CAST(max(m) - min(m) + 1 AS BIGINT) AS span_months,
  CAST(max(m) - min(m) + 1 - count(*) AS BIGINT) AS gap_months, max(m) - min(m) + 1 - count(*) > 0 AS returned
FROM active GROUP BY customer_id ORDER BY customer_id
"""

# Coupon versus no-coupon retention in DuckDB SQL.
COUPON_CUSTOMER_RETENTION_SQL = f"""
WITH pairs AS (
  SELECT {_IDX.format(d=q.utc_day('invoice_ts'))} AS m, customer_id, bool_or(coupon IS NOT NULL) AS used_coupon
  FROM invoices WHERE {q.PAID_SUBSCRIPTION} AND customer_id IS NOT NULL GROUP BY 1, 2
), f AS (
  SELECT p.*, EXISTS (SELECT 1 FROM pairs n WHERE n.customer_id = p.customer_id AND n.m = p.m + 1) AS retained
  FROM pairs p WHERE p.m < (SELECT max(m) FROM pairs)
)
SELECT {_LABEL.format(m='m')} AS month_year, used_coupon, count(*) AS customers,
  count(*) FILTER (WHERE retained) AS retained,
  CAST({q.round_div('count(*) FILTER (WHERE retained)', 'count(*)', 4)} AS DECIMAL(10,4)) AS retention_rate
FROM f GROUP BY 1, 2 ORDER BY 1, 2
"""

# Subscriptions without a paid invoice in DuckDB SQL.
SUBSCRIPTIONS_WITHOUT_INVOICES_SQL = """
SELECT s.subscription_id, s.customer_id, s.plan, s.billing_interval, s.status, s.started_at,
  (SELECT count(*) FROM invoices i WHERE i.subscription = s.subscription_id) AS invoice_rows
FROM subscriptions s
WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.subscription = s.subscription_id
                  AND i.paid AND i.paid_at_utc IS NOT NULL)
ORDER BY s.subscription_id
"""
