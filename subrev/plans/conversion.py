"""Trial conversion: how many subscriptions pay after their trial ends.

A subscription with a ``trial_end`` converts when one of its invoices is paid
(paid, with a payment time, positive total) after the trial end and at most
one calendar month later.  Subscriptions whose first payment after the trial
comes later are counted apart, as are those never paid after it.  Results
are per UTC month of the trial end; ``window_complete`` says whether the
data reaches one month past the end of that month, so that the rate of
recent months is not read as final.

Payments are reduced to one row per (subscription, UTC payment day) with the
day's first and last payment time before they meet the trials.  A
subscription with a very large share of invoices therefore reaches the join
with at most one row per day, and the window test stays exact: a payment
lies in (trial_end, trial_end + 1 month] exactly when the day of the trial
end has a last payment after it, the day of the window end has a first
payment at or before it, or a day in between has any payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subrev.functions import month_label, rounded_share, utc_day
from subrev.plans.duckdb_sql import round_div
from subrev.session import ensure_utc
from subrev.sources import read_table


def trial_outcomes(subscriptions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per subscription with a trial: trial end, window end and whether it converted or paid later."""
    trials = (subscriptions.where(F.col("trial_end").isNotNull())
              .select("subscription_id", "trial_end",
                      (F.col("trial_end") + F.expr("INTERVAL 1 MONTH")).alias("window_end")))
    paid = invoices.where(F.col("paid") & F.col("paid_at_utc").isNotNull()
                          & F.col("subscription").isNotNull() & (F.col("total") > 0))
    days = (paid.groupBy(F.col("subscription").alias("subscription_id"), utc_day("paid_at_utc").alias("day"))
            .agg(F.min("paid_at_utc").alias("first_paid"), F.max("paid_at_utc").alias("last_paid")))
    t_day, e_day = utc_day("trial_end"), utc_day("window_end")
    # The trial-end day always precedes the window-end day (a month apart).
    in_window = (((F.col("day") > t_day) & (F.col("day") < e_day))
                 | ((F.col("day") == t_day) & (F.col("last_paid") > F.col("trial_end")))
                 | ((F.col("day") == e_day) & (F.col("first_paid") <= F.col("window_end"))))
    after_window = (F.col("day") > e_day) | ((F.col("day") == e_day) & (F.col("last_paid") > F.col("window_end")))
    joined = trials.join(days, "subscription_id", "left")
    return (joined.groupBy("subscription_id", "trial_end", "window_end")
            .agg(F.coalesce(F.max(in_window), F.lit(False)).alias("converted"),
                 F.coalesce(F.max(after_window), F.lit(False)).alias("paid_after_window")))


def trial_conversion(subscriptions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per trial-end month: trials, conversions within a month, later payers, never paid, the rate."""
    outcomes = trial_outcomes(subscriptions, invoices)
    # The last invoice time of the data, as a scalar subquery.
    data_end = invoices.select(F.max("invoice_ts")).scalar()
    per = (outcomes.groupBy(month_label(utc_day("trial_end")).alias("trial_end_month"))
           .agg(F.count(F.lit(1)).alias("trials"),
                F.count_if("converted").alias("converted"),
                F.count_if(~F.col("converted") & F.col("paid_after_window")).alias("converted_later"),
                F.count_if(~F.col("converted") & ~F.col("paid_after_window")).alias("never_paid")))
    month_end = F.add_months(F.to_date(F.concat("trial_end_month", F.lit("-01"))), 2)
    return (per
            .select("trial_end_month", F.col("trials").cast("bigint"), F.col("converted").cast("bigint"),
                    F.col("converted_later").cast("bigint"), F.col("never_paid").cast("bigint"),
                    rounded_share("converted", "trials").alias("conversion_rate"),
                    (utc_day(data_end) >= month_end).alias("window_complete"))
            .orderBy("trial_end_month"))


def run_trial_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial conversion per trial-end month from the folder's subscriptions and invoices."""
    ensure_utc(spark)
    return trial_conversion(read_table(spark, data_dir, "subscriptions"), read_table(spark, data_dir, "invoices"))


# Trial conversion in DuckDB SQL, straight from the payment times, a check of ``trial_conversion``.
TRIAL_CONVERSION_SQL = f"""
WITH t AS (
  SELECT subscription_id, trial_end, trial_end + INTERVAL 1 MONTH AS window_end
  FROM subscriptions WHERE trial_end IS NOT NULL
), p AS (
  SELECT subscription, paid_at_utc FROM invoices
  WHERE paid AND paid_at_utc IS NOT NULL AND subscription IS NOT NULL AND total > 0
), o AS (
  SELECT t.*,
         EXISTS (SELECT 1 FROM p WHERE p.subscription = t.subscription_id
                 AND p.paid_at_utc > t.trial_end AND p.paid_at_utc <= t.window_end) AS converted,
         EXISTS (SELECT 1 FROM p WHERE p.subscription = t.subscription_id
                 AND p.paid_at_utc > t.window_end) AS later
  FROM t
), per AS (
  SELECT strftime(CAST(timezone('UTC', trial_end) AS DATE), '%Y-%m') AS trial_end_month,
         count(*) AS trials, count(*) FILTER (WHERE converted) AS converted,
         count(*) FILTER (WHERE NOT converted AND later) AS converted_later,
         count(*) FILTER (WHERE NOT converted AND NOT later) AS never_paid
  FROM o GROUP BY 1
)
SELECT trial_end_month, CAST(trials AS BIGINT) AS trials, CAST(converted AS BIGINT) AS converted,
       CAST(converted_later AS BIGINT) AS converted_later, CAST(never_paid AS BIGINT) AS never_paid,
       CAST({round_div('converted', 'trials', 4)} AS DECIMAL(10,4)) AS conversion_rate,
       (SELECT CAST(timezone('UTC', max(invoice_ts)) AS DATE) FROM invoices)
         >= CAST(strptime(trial_end_month || '-01', '%Y-%m-%d') AS DATE) + INTERVAL 2 MONTH AS window_complete
FROM per ORDER BY trial_end_month
"""
