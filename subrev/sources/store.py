"""Report tables written as Parquet under a shared root.

The root defaults to the session's ``spark.sql.warehouse.dir``.  A table is a
folder ``<root>/<name>`` with one sub-folder per version.  Replacing a table
writes a new version, which counts only once Spark has put its ``_SUCCESS``
marker there, so a write that fails leaves the earlier rows in place and
readers of an old version are not disturbed.  Old versions stay on disk until
someone removes them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from subrev.session import warehouse_root


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or warehouse_root(spark)).rstrip('/')}/{name}"


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a glob, in the order of their names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(f.getPath().toString() for f in found)


def _versions(spark: SparkSession, folder: str, pattern: str) -> list[int]:
    """Version numbers whose path under ``folder`` matches a glob."""
    return sorted(int(re.search(r"/version-(\d+)", p)[1]) for p in find_paths(spark, f"{folder}/{pattern}"))


def current_version(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    """The folder of the newest complete version of a table, or None."""
    folder = table_location(spark, name, root)
    complete = _versions(spark, folder, "version-*/_SUCCESS")
    return f"{folder}/version-{complete[-1]:06d}" if complete else None


def table_exists(spark: SparkSession, name: str, root: str | None = None) -> bool:
    """True when the table has a complete version."""
    return current_version(spark, name, root) is not None


def load_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The newest complete version of a table, with the columns of all its appends."""
    path = current_version(spark, name, root)
    if path is None:
        raise FileNotFoundError(f"no table at {table_location(spark, name, root)}")
    return spark.read.option("mergeSchema", True).parquet(path)


def save_table(df: DataFrame, name: str, mode: str = "overwrite",
               root: str | None = None, register: bool = True) -> str:
    """Write ``df`` as table ``name`` (``overwrite`` replaces, ``append`` adds).

    With ``register``, the session gets a temporary view of that name over the
    table, which leaves a catalog table of the same name as it is.  Returns the
    folder of the table's current version.
    """
    spark = df.sparkSession
    path = current_version(spark, name, root) if mode == "append" else None
    if path is None:
        folder = table_location(spark, name, root)
        path = f"{folder}/version-{max([0, *_versions(spark, folder, 'version-*')]) + 1:06d}"
        mode = "errorifexists"  # of two writers that start at once, one fails instead of mixing their rows
    df.write.mode(mode).parquet(path)
    if register and name.isidentifier():
        rows = load_table(spark, name, root) if mode == "append" else spark.read.schema(df.schema).parquet(path)
        rows.createOrReplaceTempView(name)
    return path
