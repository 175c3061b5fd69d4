"""Streaming sources and the per-batch table layout shared by the stream jobs.

A file stream source needs a folder or a glob.  ``stream_table`` turns a
table location (a folder of export files, or a single Parquet file) into a
glob that matches exactly that location.  Files are picked up oldest first,
so a folder that receives one file per delivery streams in arrival order.

Outputs of ``foreachBatch`` jobs are written one partition per micro-batch
(``batch_id=N``) with dynamic partition overwrite: when Spark replays a batch
after a failure, the replay replaces that batch's partition instead of adding
to it, which makes every write exactly-once together with the checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

BATCH_COLUMN = "batch_id"


def exact_glob(path: str) -> str:
    """A glob pattern that matches ``path`` and nothing else."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` (searched recursively) as a stream with the declared ``schema``.

    The schema is never inferred.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exact_glob(path))


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_sec: float | None = None) -> None:
    """Start the query, process everything available now in micro-batches, and wait for it."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_sec)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream with checkpoint {checkpoint} did not catch up in {timeout_sec}s")
    error = query.exception()
    if error is not None:
        raise error


def write_batch(df: DataFrame, path: str, batch_id: int, sort_by: list[str] | None = None) -> None:
    """Write ``df`` as partition ``batch_id=N`` of ``path``, replacing that partition only."""
    out = df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 upto: int | None = None) -> DataFrame:
    """All batch partitions of ``path`` (optionally only batches ``<= upto``), with ``batch_id``.

    A job that has not written a batch yet has no folder; it reads as empty.
    """
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)
    return df if upto is None else df.where(F.col(BATCH_COLUMN) <= upto)
