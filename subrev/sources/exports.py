"""Loading raw CSV exports: headers, record checks, typed rows and load reports.

Raw exports arrive as records (``file_name``, ``record_no``, ``record``),
record 0 being the header.  Files named ``invoices_*`` load into invoices
and ``customers_*`` into customers.  A file whose cleaned headers collide is
rejected whole; a record whose field count differs from its header's is
rejected alone.  All of it is column expressions, one join of records to
their file's header, and aggregates, so it scales with the number of records;
only the list of distinct column names is brought to the driver, to build
the output schema.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subrev.functions.headers import RENAMES, clean_header, null_token, renamed, split_csv_record
from subrev.sources.csv_records import csv_records
from subrev.sources.store import load_table, save_table
from subrev.sources.tables import CUSTOMERS_SCHEMA, INVOICES_SCHEMA

TARGETS = tuple(RENAMES)
#: How the exports write times, in UTC.
EXPORT_TIME = "yyyy-MM-dd HH:mm:ss"
CSV_OPTIONS = {"escape": '"', "multiLine": "true"}
DECLARED = {"customers": CUSTOMERS_SCHEMA, "invoices": INVOICES_SCHEMA}


def target_of(file_name) -> F.Column:
    base = F.regexp_extract(F.col(file_name), r"([^/]*)$", 1)
    expr = None
    for t in TARGETS:
        cond = base.startswith(f"{t}_")
        expr = F.when(cond, F.lit(t)) if expr is None else expr.when(cond, F.lit(t))
    return expr


def export_headers(records: DataFrame) -> DataFrame:
    """One row per (file, header position): raw, cleaned and final name, and collisions."""
    heads = (records.where(F.col("record_no") == 0)
             .select("file_name", target_of("file_name").alias("target_table"),
                     F.posexplode(split_csv_record("record")).alias("position", "raw_header")))
    named = (heads.withColumn("cleaned", clean_header("raw_header"))
             .withColumn("final_name", renamed("cleaned", "target_table")))
    w = Window.partitionBy("file_name", "final_name")
    return named.withColumn("collides", F.count(F.lit(1)).over(w) > 1).select(
        "file_name", "target_table", F.col("position").cast("int"), "raw_header", "cleaned",
        "final_name", "collides")


def file_headers(records: DataFrame) -> DataFrame:
    """One row per file: target, ordered final names, header width and whether names collide."""
    heads = (records.where(F.col("record_no") == 0)
             .select("file_name", target_of("file_name").alias("target_table"),
                     split_csv_record("record").alias("raw")))
    names = F.transform("raw", lambda h: renamed(clean_header(h), F.col("target_table")))
    return heads.select("file_name", "target_table", names.alias("names"),
                        F.size("raw").alias("width"),
                        (F.size(F.array_distinct(names)) < F.size(names)).alias("collided"))


def checked_records(records: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Data records with their fields and a rejection reason (NULL when accepted)."""
    data = records.where(F.col("record_no") > 0).select(
        "file_name", "record_no", "record", split_csv_record("record").alias("fields"))
    joined = data.join(file_headers(records) if heads is None else heads, "file_name", "left")
    n = F.size("fields")
    reason = (F.when(F.col("collided"), "header_collision")
              .when(F.col("names").isNull(), "missing_header")
              .when(F.col("target_table").isNull(), "unknown_target")
              .when(n < F.col("width"), "too_few_fields")
              .when(n > F.col("width"), "too_many_fields"))
    return joined.withColumn("reason", reason)


def load_report(records: DataFrame, checked: DataFrame | None = None,
                heads: DataFrame | None = None) -> DataFrame:
    """Per file: target table, ``loaded`` or ``rejected``, loaded and rejected data records."""
    checked = checked_records(records) if checked is None else checked
    counts = (checked.groupBy("file_name")
              .agg(F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
                   F.count_if(F.col("reason").isNotNull()).alias("rows_rejected")))
    files = (file_headers(records) if heads is None else heads).select("file_name", "target_table", "collided")
    status = F.when(F.col("collided") | F.col("target_table").isNull(), "rejected").otherwise("loaded")
    return (files.join(counts, "file_name", "left")
            .select("file_name", "target_table", status.alias("status"),
                    F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
                    F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"))
            .orderBy("file_name"))


def rejected_records(records: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Every rejected data record with its reason and raw text."""
    checked = checked_records(records) if checked is None else checked
    return (checked.where(F.col("reason").isNotNull())
            .select("file_name", "record_no", "reason", "record")
            .orderBy("file_name", "record_no"))


def target_columns(records: DataFrame, target: str, heads: DataFrame | None = None) -> list[str]:
    """Final column names of a target over its accepted files, by first position then name.

    ``heads`` may pass the output of ``file_headers`` when it is already stored.
    """
    heads = file_headers(records) if heads is None else heads
    heads = (heads.where(~F.col("collided") & (F.col("target_table") == target))
             .select(F.posexplode("names").alias("position", "final_name")))
    rows = (heads.groupBy("final_name").agg(F.min("position").alias("p"))
            .orderBy("p", "final_name").collect())
    return [r["final_name"] for r in rows]


def accepted_rows(records: DataFrame, target: str, columns: list[str] | None = None,
                  checked: DataFrame | None = None) -> DataFrame:
    """Accepted data records of a target as string columns (NULL for empty or ``NA``).

    ``checked`` may pass the output of ``checked_records`` when it is already
    stored, so the records are not parsed again.
    """
    columns = target_columns(records, target) if columns is None else columns
    checked = checked_records(records) if checked is None else checked
    ok = checked.where(F.col("reason").isNull() & (F.col("target_table") == target))
    m = F.map_from_arrays("names", "fields")
    return ok.select("file_name", "record_no",
                     *[null_token(F.element_at(m, F.lit(c))).alias(c) for c in columns])


_TYPE_ORDER = ("bigint", "double", "boolean", "timestamp")


def _fits(col: str, t: str):
    v = F.col(f"`{col}`")
    if t == "boolean":
        ok = F.lower(v).isin("true", "false")
    else:
        ok = F.expr(f"try_cast(`{col}` AS {t})").isNotNull()
    return F.count_if(v.isNotNull() & ~ok) == 0


def infer_types(rows: DataFrame, columns: list[str]) -> dict[str, str]:
    """Narrowest type among bigint, double, boolean, timestamp that every value casts to, else string.

    One aggregate pass computes, per column and type, whether any non-NULL
    value fails to cast; only that small table of flags reaches the driver.
    """
    if not columns:
        return {}
    flags = rows.agg(*[_fits(c, t).alias(f"{i}:{t}") for i, c in enumerate(columns) for t in _TYPE_ORDER]) \
        .first().asDict()
    out = {}
    for i, c in enumerate(columns):
        out[c] = next((t for t in _TYPE_ORDER if flags[f"{i}:{t}"]), "string")
    return out


def typed_rows(records: DataFrame, target: str, checked: DataFrame | None = None,
               columns: list[str] | None = None) -> DataFrame:
    """Accepted rows of a target with inferred column types, as the loader writes them."""
    columns = target_columns(records, target) if columns is None else columns
    rows = accepted_rows(records, target, columns, checked)
    types = infer_types(rows, columns)
    casts = []
    for c in columns:
        t = types[c]
        if t == "boolean":
            casts.append((F.lower(F.col(f"`{c}`")) == "true").alias(c))
        elif t == "string":
            casts.append(F.col(f"`{c}`"))
        else:
            casts.append(F.expr(f"try_cast(`{c}` AS {t})").alias(c))
    return rows.select("file_name", "record_no", *casts)


def declared_columns(names: list[str], target: str) -> list[Column]:
    """String columns as the types that the target table declares; unknown columns stay strings.

    Types never depend on the values of one load, so appended loads fit together.
    """
    types = {f.name: f.dataType for f in DECLARED[target]}
    values = {n: null_token(F.col(f"`{n}`")) for n in names}
    return [(values[n].try_cast(types[n]) if n in types else values[n]).alias(n) for n in names]


def strict_columns(names: list[str], target: str) -> list[Column]:
    """As ``declared_columns``, but only ``true`` and ``false`` are booleans and only ``EXPORT_TIME`` is a time.

    Anything else becomes NULL, as do the declared columns that ``names`` lack.
    """
    columns = []
    for field in DECLARED[target]:
        value = null_token(F.col(f"`{field.name}`")) if field.name in names else F.lit(None).cast("string")
        kind = field.dataType.typeName()
        if kind == "boolean":
            value = F.when(F.lower(value) == "true", True).when(F.lower(value) == "false", False)
        elif kind == "timestamp":
            value = F.try_to_timestamp(value, F.lit(EXPORT_TIME))
        columns.append(value.try_cast(field.dataType).alias(field.name))
    return columns + declared_columns([n for n in names if n not in DECLARED[target].names], target)


def ingest_export_records(records: DataFrame, mode: str = "append", root: str | None = None,
                          quarantine_table: str = "export_quarantine",
                          parsed_table: str = "export_records_parsed",
                          headers_table: str = "export_file_headers",
                          typed: Callable[[list[str], str], list[Column]] = declared_columns) -> DataFrame:
    """Load accepted rows into the target tables and set rejected records aside.

    The records are parsed and checked once and stored as ``parsed_table``,
    and the per-file headers as ``headers_table``, in the same folder; every
    later step reads those tables, which also cuts the lineage a restarted
    task would otherwise recompute.  ``mode="append"`` adds to the target
    tables, so a rerun appends again; ``mode="overwrite"`` replaces them.
    ``typed`` turns the string columns of a target into those of its table.
    Returns the per-file load report.
    """
    spark = records.sparkSession
    headers = records.where(F.col("record_no") == 0)
    save_table(file_headers(headers), headers_table, "overwrite", root, register=False)
    heads = load_table(spark, headers_table, root)
    save_table(checked_records(records, heads), parsed_table, "overwrite", root, register=False)
    checked = load_table(spark, parsed_table, root)
    for target in TARGETS:
        columns = target_columns(headers, target, heads)
        if columns:
            rows = accepted_rows(headers, target, columns, checked).select(typed(columns, target))
            save_table(rows, target, mode, root, register=False)
    save_table(rejected_records(records, checked), quarantine_table, mode, root, register=False)
    return load_report(headers, checked, heads)


def load_csv_files(spark: SparkSession, files: dict[str, list[str]], mode: str = "append",
                   root: str | None = None) -> DataFrame:
    """Load CSV files or folders from paths into their target tables.

    ``files`` maps a target table to its paths.  Headers are cleaned and
    renamed; ``NA`` and empty fields are NULL; quoted fields may hold commas,
    doubled quotes and newlines, and a large file is read by many tasks.  A missing path and a file whose headers
    collide are reported and the others still load.  All files of a target
    are written at once, so ``overwrite`` replaces the table by all of them.
    Returns per path its status, rows and non-NULL values.
    """
    heads, report = [], []
    for target, paths in files.items():
        for path in paths:
            try:
                first = spark.read.options(**CSV_OPTIONS).csv(path).first()
            except AnalysisException as err:
                if err.getCondition() != "PATH_NOT_FOUND":
                    raise
                report.append((path, target, "missing", 0, 0))
                continue
            heads += [(path, target, i, h or "") for i, h in enumerate(first or [])]
    named = spark.createDataFrame(heads, "path string, target string, i int, header string").select(
        "path", "target", "i", renamed(clean_header("header"), "target").alias("name")).orderBy("i").collect()
    for target in files:
        by_header, accepted, tables = defaultdict(list), [], []
        for path in dict.fromkeys(r["path"] for r in named if r["target"] == target):
            names = tuple(r["name"] for r in named if (r["path"], r["target"]) == (path, target))
            if len(set(names)) < len(names):
                report.append((path, target, "rejected", 0, 0))
                continue
            accepted.append(path)
            by_header[names].append(path)
        for names, paths in by_header.items():
            fields = F.from_csv("record", ", ".join(f"`{n}` string" for n in names), CSV_OPTIONS)
            owners = [(f, p) for p in paths for f in spark.read.text(p).inputFiles()]
            # Of an Arrow table Spark knows the size, so it sends a short list of files to the records instead of shuffling them.
            owners = spark.createDataFrame(pa.table([*zip(*owners)], ["file", "_path"]))
            rows = csv_records(spark, paths).where("NOT is_first").join(owners, "file").select("_path", fields.alias("fields"))
            tables.append(rows.select("_path", "fields.*").select("_path", *declared_columns(list(names), target)))
        if tables:
            # Kept on disk for this load, so that the counts need not read and parse the files again.
            loaded = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables).persist(StorageLevel.DISK_ONLY)
            try:
                columns = [c for c in loaded.columns if c != "_path"]
                save_table(loaded.select(columns), target, mode, root)
                filled = sum((F.col(f"`{c}`").isNotNull().cast("long") for c in columns), F.lit(0))
                counts = {r[0]: r[1:] for r in loaded.groupBy("_path").agg(F.count("*"), F.sum(filled)).collect()}
            finally:
                loaded.unpersist()
            report += [(path, target, "loaded", *counts.get(path, (0, 0))) for path in accepted]
    return spark.createDataFrame(report, "path string, target_table string, status string, rows_loaded long, filled_values long")
