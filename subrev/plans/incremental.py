"""Daily MRR kept current as invoice exports arrive.

Each run processes only the invoice rows exported after the last processed
``exported_at``:

1. their paid subscription lines that the line store does not hold yet are
   appended to it (the store is partitioned by month, and only the months
   the new lines fall in are read for the comparison);
2. the days those lines fall on are recounted from the store;
3. the stored ``daily_mrr`` table (one row per day) takes the recounted days
   and its growth columns are recomputed, so a late row for an old day
   changes that day and the next stored day's growth;
4. the largest processed ``exported_at`` is recorded.

A run that stops before step 4 is simply repeated: the lines are already
stored, the recount gives the same values, and nothing is counted twice.
The stored table always equals ``daily_mrr`` over every row processed so far.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subrev.operators.lines import revenue_lines
from subrev.operators.periods import DAY_GROWTH, add_growth, period_metrics
from subrev.plans.mrr import DAILY_COLUMNS, DAILY_MRR_SQL, DAILY_MRR_TABLE
from subrev.plans.staging import source_root
from subrev.session import checkpoint_root, ensure_utc
from subrev.sources import load_table, read_table, save_table, table_exists, table_location

LINES_TABLE = "daily_mrr_lines"
PROGRESS_TABLE = "daily_mrr_progress"
LINE_KEYS = ["day", "customer_id", "total", "currency"]
_MONTH = "line_month"

_LINES_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("total", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("revenue_eur", T.DecimalType(18, 2)),
    T.StructField(_MONTH, T.StringType()),
])
_PROGRESS_SCHEMA = T.StructType([T.StructField("last_exported_at", T.TimestampType()),
                                 T.StructField("last_exported_micros", T.LongType())])
_DAILY_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("total_customers", T.LongType()),
    *[T.StructField(c, T.DecimalType(38, 2)) for c in DAILY_COLUMNS[2:]],
])


def _exported() -> F.Column:
    return F.unix_micros("exported_at")


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows at ``path``; only a missing path counts as empty, a damaged table is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _table_or_empty(spark: SparkSession, name: str, root: str, schema: T.StructType) -> DataFrame:
    return load_table(spark, name, root) if table_exists(spark, name, root) else spark.createDataFrame([], schema)


def last_processed(spark: SparkSession, root: str) -> int | None:
    """The largest ``exported_at`` processed so far (epoch microseconds), or None before the first run."""
    rows = (_table_or_empty(spark, PROGRESS_TABLE, root, _PROGRESS_SCHEMA)
            .select("last_exported_micros").collect())
    return rows[0][0] if rows else None


def stored_daily_mrr(spark: SparkSession, root: str) -> DataFrame:
    """The stored table (empty before any paid subscription line was processed)."""
    return _table_or_empty(spark, DAILY_MRR_TABLE, root, _DAILY_SCHEMA)


def update_daily_mrr(invoices: DataFrame, root: str) -> DataFrame:
    """Fold the rows of ``invoices`` exported since the last run into the stored daily MRR table."""
    spark = invoices.sparkSession
    checkpoint_root(spark)
    since = last_processed(spark, root)
    pending = invoices if since is None else invoices.where(F.col("exported_at") > F.timestamp_micros(F.lit(since)))
    upto = pending.agg(F.max(_exported())).first()[0]
    if upto is None:
        return stored_daily_mrr(spark, root)
    batch = pending.where(F.col("exported_at") <= F.timestamp_micros(F.lit(upto)))

    lines_path = table_location(spark, LINES_TABLE, root)
    new_lines = (revenue_lines(batch).withColumn(_MONTH, F.date_format("day", "yyyy-MM"))
                 .checkpoint(eager=True))
    months = [r[0] for r in new_lines.select(_MONTH).distinct().collect()]
    days = [r[0] for r in new_lines.select("day").distinct().collect()]
    if days:
        stored = _read_or_empty(spark, lines_path, _LINES_SCHEMA).where(F.col(_MONTH).isin(months))
        unseen = new_lines.alias("n").join(
            stored.alias("s"), [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in LINE_KEYS],
            "left_anti")
        # Spread the write by the whole line, not by month: a month holding
        # most of a batch would otherwise be written by one task.
        (unseen.select(*_LINES_SCHEMA.names).repartition(*LINE_KEYS)
         .write.mode("append").partitionBy(_MONTH).parquet(lines_path))

        day_lines = (_read_or_empty(spark, lines_path, _LINES_SCHEMA)
                     .where(F.col(_MONTH).isin(months) & F.col("day").isin(days)))
        recounted = period_metrics(day_lines, "day")
        labels = [d.isoformat() for d in days]
        kept = (stored_daily_mrr(spark, root).where(~F.col("date").isin(labels))
                .select("date", "total_customers", "arpu_eur", "mrr_eur"))
        metrics = kept.unionByName(recounted)
        table = add_growth(metrics, "date", DAY_GROWTH).select(DAILY_COLUMNS).checkpoint(eager=True)
        save_table(table.coalesce(1), DAILY_MRR_TABLE, "overwrite", root, register=False)

    progress = spark.range(1).select(F.timestamp_micros(F.lit(upto)).alias("last_exported_at"),
                                     F.lit(upto).cast("long").alias("last_exported_micros"))
    save_table(progress, PROGRESS_TABLE, "overwrite", root, register=False)
    return stored_daily_mrr(spark, root)


def export_cutoffs(invoices: DataFrame, shares=(0.25, 0.5, 0.75)) -> list[int]:
    """``exported_at`` values (epoch microseconds) splitting the export history into arrival batches."""
    micros = invoices.select(_exported().cast("double").alias("t"))
    return sorted({int(c) for c in micros.approxQuantile("t", list(shares), 0.001)})


def run_incremental_daily_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the folder's invoices as arriving exports in ``exported_at`` order, then rerun once.

    The exports are taken up to each of three cutoffs and then in full; the
    final repeated run finds nothing new.  The result is the stored table.
    """
    ensure_utc(spark)
    checkpoint_root(spark)
    root = f"{source_root(spark, data_dir)}/incremental"
    invoices = read_table(spark, data_dir, "invoices")
    for cut in export_cutoffs(invoices):
        update_daily_mrr(invoices.where(_exported() <= F.lit(cut)), root)
    update_daily_mrr(invoices, root)
    return update_daily_mrr(invoices, root).orderBy("date")


# The incremental table equals the daily report over all rows.
INCREMENTAL_DAILY_MRR_SQL = DAILY_MRR_SQL
