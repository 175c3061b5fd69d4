"""Churn propensity: the chance a paying customer skips next month's subscription payment.

The training grain is one row per (customer, month with a paid subscription
line).  Invoices are first reduced to revenue lines and then to that grain
by aggregation (map-side partial, shuffle on the line and then on customer
and month), so a customer with a very large share of invoices still
contributes one row per paying month; the per-customer windows that follow
then see at most one row per month of history.

Features, all known at the end of the month:

* ``log_revenue`` - log1p of the month's EUR revenue,
* ``revenue_change`` - log ratio of this month's revenue to the previous
  month's when the customer also paid then, else 0,
* ``tenure_months`` - months since the first paying month,
* ``paying_months`` - paying months so far, and ``paying_share`` of the tenure,
* ``gap_before`` - unpaid months between the previous paying month and this one,
* ``used_coupon`` - whether a paid subscription invoice of the month had a coupon.

The label ``churned_next`` is true when the customer has no paid
subscription invoice in the following calendar month.  Rows of the last
month of the data have no label yet; they are the ones scored.  The model is
MLlib's logistic regression on standardised features, so training is a
distributed tree-aggregate of gradients; only coefficients reach the driver.
``evaluate_churn_model`` holds out the latest labelled month, trains on the
months before it and reports the area under the ROC curve on the hold-out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subrev.functions import eur_value, is_paid_subscription, month_index, month_label, utc_day
from subrev.functions.calendar import month_from_index
from subrev.session import checkpoint_root, ensure_utc
from subrev.sources import read_table

FEATURES = ["log_revenue", "revenue_change", "tenure_months", "paying_months", "paying_share",
            "gap_before", "used_coupon"]


def churn_panel(invoices: DataFrame) -> DataFrame:
    """Per (customer, paying month index ``m``): the features and ``churned_next``.

    ``churned_next`` is NULL in the last month of the data, where the next
    month is not observed yet.
    """
    paying = invoices.where(is_paid_subscription() & F.col("customer_id").isNotNull())
    # The revenue lines (distinct day, customer, amount, currency) with a flag
    # of whether any invoice behind the line used a coupon.
    lines = (paying.groupBy(utc_day("invoice_ts").alias("day"), "customer_id", "total", "currency")
             .agg(F.max(F.col("coupon").isNotNull()).alias("coupon"))
             .withColumn("revenue_eur", eur_value("total", "currency")))
    months = (lines.groupBy("customer_id", month_index("day").alias("m"))
              .agg(F.coalesce(F.sum("revenue_eur"), F.lit(0)).cast("double").alias("revenue"),
                   F.max("coupon").alias("used_coupon")))
    # The last month of the data, as a scalar subquery.
    last_m = paying.select(F.max(month_index(utc_day("invoice_ts")))).scalar()

    w = Window.partitionBy("customer_id").orderBy("m")
    prev_m, prev_rev, next_m = F.lag("m").over(w), F.lag("revenue").over(w), F.lead("m").over(w)
    first_m = F.min("m").over(w.rowsBetween(Window.unboundedPreceding, 0))
    panel = months.select(
        "customer_id", "m", "revenue", F.coalesce("used_coupon", F.lit(False)).alias("used_coupon"),
        prev_m.alias("prev_m"), prev_rev.alias("prev_revenue"), next_m.alias("next_m"),
        first_m.alias("first_m"), F.row_number().over(w).alias("paying_months"))

    consecutive = F.col("prev_m") == F.col("m") - 1
    change = F.when(consecutive, F.log1p(F.greatest("revenue", F.lit(0.0)))
                    - F.log1p(F.greatest("prev_revenue", F.lit(0.0))))
    tenure = F.col("m") - F.col("first_m")
    label = F.when(F.col("m") < last_m,
                   F.coalesce(F.col("next_m") != F.col("m") + 1, F.lit(True)))
    return (panel
            .select("customer_id", "m",
                    F.log1p(F.greatest("revenue", F.lit(0.0))).alias("log_revenue"),
                    F.coalesce(change, F.lit(0.0)).alias("revenue_change"),
                    tenure.cast("double").alias("tenure_months"),
                    F.col("paying_months").cast("double").alias("paying_months"),
                    (F.col("paying_months") / (tenure + 1)).cast("double").alias("paying_share"),
                    F.coalesce(F.col("m") - F.col("prev_m") - 1, F.lit(0)).cast("double").alias("gap_before"),
                    F.col("used_coupon").cast("double").alias("used_coupon"),
                    label.alias("churned_next")))


def _pipeline(reg_param: float) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100),
    ])


def _labelled(panel: DataFrame) -> DataFrame:
    return (panel.where(F.col("churned_next").isNotNull())
            .withColumn("label", F.col("churned_next").cast("double")))


def train_churn_model(panel: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the scaler and logistic regression on every labelled row of the panel."""
    return _pipeline(reg_param).fit(_labelled(panel))


def _probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("churn_probability", vector_to_array("probability")[1])


def evaluate_churn_model(panel: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Train on labelled months before the latest one and score that held-out month.

    One row: the held-out month, its rows and churners, the base churn rate
    and the area under the ROC curve (NULL when the hold-out has one class).
    """
    labelled = _labelled(panel)
    hold_m = labelled.agg(F.max("m")).first()[0]
    if hold_m is None:
        raise ValueError("the billing history has no month with an observed next month")
    train = labelled.where(F.col("m") < hold_m)
    test = labelled.where(F.col("m") == hold_m)
    model = _pipeline(reg_param).fit(train)
    scored = _probability(model, test)
    counts = scored.agg(F.count(F.lit(1)).alias("rows"), F.count_if("churned_next").alias("churners")).first()
    auc = None
    if 0 < counts["churners"] < counts["rows"]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label",
                                            metricName="areaUnderROC").evaluate(scored)
    spark = panel.sparkSession
    return spark.createDataFrame(
        [(hold_m, counts["rows"], counts["churners"], auc)],
        "m int, rows long, churners long, auc double",
    ).select(month_label(month_from_index("m")).alias("holdout_month"), "rows", "churners",
             F.round(F.col("churners") / F.col("rows"), 4).alias("base_churn_rate"),
             F.round("auc", 4).alias("auc"))


def score_current_customers(panel: DataFrame, model: PipelineModel) -> DataFrame:
    """Customers paying in the last month with their probability of not paying next month."""
    current = panel.where(F.col("churned_next").isNull())
    return (_probability(model, current)
            .select("customer_id", month_label(month_from_index("m")).alias("month_year"),
                    F.round("churn_probability", 6).alias("churn_probability"),
                    *[F.col(c) for c in FEATURES]))


def churn_propensity(invoices: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Train on the whole labelled history and score the customers of the last month.

    The panel is read several times (scaler fit, model fit, scoring), so it is
    checkpointed once to the shared checkpoint folder, which also cuts the
    lineage back to the invoice scan.
    """
    checkpoint_root(invoices.sparkSession)
    panel = churn_panel(invoices).checkpoint(eager=True)
    model = train_churn_model(panel, reg_param)
    return score_current_customers(panel, model)


def run_churn_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return churn_propensity(read_table(spark, data_dir, "invoices")).orderBy(
        F.desc("churn_probability"), "customer_id")
