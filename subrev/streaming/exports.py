"""Continuous load of invoice export rows into a raw invoices table.

Rows are read with the declared invoices schema (no inference) and a row
identical in every column to one already loaded is dropped, however far
apart the two arrive.  Repeats are found by Spark's streaming deduplication
on a SHA-256 digest of the whole row, so the state store holds 32 bytes per
distinct row instead of the row itself.  The sink is Spark's Parquet file
sink, whose metadata log commits each micro-batch exactly once: a restart,
or a replay of a batch, neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subrev.sources.tables import INVOICES_SCHEMA
from subrev.streaming.feed import run_available, stream_table

INVOICE_COLUMNS = [f.name for f in INVOICES_SCHEMA.fields]


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row: equal rows, NULLs included, give equal digests.

    Each value is cast to text (timestamps print in the session's UTC zone
    with microseconds) and the row is encoded as JSON with its column names,
    where a NULL value leaves its key out; the encoding is therefore
    unambiguous.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns])), 256)


def distinct_export_rows(rows: DataFrame) -> DataFrame:
    """Streaming: rows not seen before in the stream, with the invoices columns unchanged."""
    return (rows.withColumn("_digest", row_digest(INVOICE_COLUMNS))
            .dropDuplicates(["_digest"])
            .select(*INVOICE_COLUMNS))


def stream_load_invoice_exports(spark: SparkSession, source: str, table: str, checkpoint: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Append new distinct invoice export rows to the raw table; returns the table after catching up."""
    rows = stream_table(spark, source, INVOICES_SCHEMA, max_files_per_trigger)
    writer = (distinct_export_rows(rows).writeStream.outputMode("append")
              .format("parquet").option("path", table))
    run_available(writer, checkpoint)
    return spark.read.schema(INVOICES_SCHEMA).parquet(table)
