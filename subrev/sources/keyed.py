"""Stored tables that take changes by key.

Rows are spread over a fixed number of buckets by a hash of their key.  A write
holds whole buckets, and the newest complete write that has a bucket gives its rows,
so a change reads and writes only the buckets of the keys that it names, and the
files of all others stay as they are.  As with ``subrev.sources.store``, a write counts only
once Spark has put its ``_SUCCESS`` marker there.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subrev.sources.store import find_paths, table_location

#: Buckets of a new table; one should hold some hundred MB.
BUCKETS = 64


class KeyedTable:
    """A table ``name`` whose rows are found by the column ``key``."""

    def __init__(self, spark: SparkSession, name: str, key: str, schema: StructType, root: str | None = None, buckets: int = BUCKETS):
        folder = table_location(spark, name, root)
        known = find_paths(spark, f"{folder}/buckets-*")
        self.buckets = int(known[0].rsplit("-", 1)[1]) if known else buckets
        self._folder = f"{folder}/buckets-{self.buckets}"
        self._spark, self._key, self._schema = spark, key, schema

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(self.buckets)).cast("int")

    def bucket_folders(self) -> dict[int, str]:
        """The folder that holds the current rows of each bucket."""
        complete = {p.rsplit("/", 1)[0] for p in find_paths(self._spark, f"{self._folder}/write=*/_SUCCESS")}
        found = (re.fullmatch(r"(.*/write=\d+)/bucket=(\d+)", p) for p in find_paths(self._spark, f"{self._folder}/write=*/bucket=*"))
        return {int(m[2]): m[0] for m in found if m and m[1] in complete}  # in the order of writes

    def buckets_of(self, *rows: DataFrame) -> set[int]:
        """The buckets that the keys of ``rows`` belong to."""
        return {r[0] for df in rows for r in df.select(self._bucket()).distinct().collect()}

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or of some."""
        folders = self.bucket_folders()
        paths = [folders[b] for b in (folders if buckets is None else sorted(buckets)) if b in folders]
        if not paths:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` as the whole contents of the buckets that they belong to."""
        writes = find_paths(self._spark, f"{self._folder}/write=*")
        number = int(writes[-1].rsplit("=", 1)[1]) + 1 if writes else 1
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self._schema]
        # Rebalancing keeps a bucket in few files, and adaptive execution splits a large one.
        (rows.select(*columns, self._bucket().alias("bucket")).hint("rebalance", "bucket")
         .write.mode("errorifexists").partitionBy("bucket").parquet(f"{self._folder}/write={number:09d}"))

    def upsert(self, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> set[int]:
        """Merge ``rows`` into the buckets of their keys; returns those buckets.

        ``merge`` reduces the old and new rows together.  If it gives the same
        rows when the new ones come twice, a repeated upsert changes nothing.
        """
        touched = self.buckets_of(rows)
        if touched:
            self.replace(merge(self.read(touched).unionByName(rows.select(self._schema.names))))
        return touched
