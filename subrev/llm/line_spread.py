"""Removes boilerplate lines that many sites share.

Every distinct line gets HyperLogLog sketches of the sites and of the distinct
texts it appears in; partial sketches merge in the aggregation, so a line on a
third of all pages costs two small sketches per task.  Lines with an estimate
near the limit get exact distinct counts, and the others are decided by the
sketches.

Copies of a page are one text, however many sites hold them, so they do not
make its lines shared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subrev.llm.frames import durable, stored, unused
from subrev.sources.tables import read_table

#: Sketch size (log2 of its buckets); the relative standard error is about 1.04 / sqrt(2 ** 11).
SKETCH_BITS = 11
#: Estimates within this part of the limit, about four standard errors, are counted exactly.
NEAR = 0.1


def _line_key(line: Column) -> Column:
    """96 hash bits of a line without its outer white space, or NULL for a blank line."""
    trimmed = F.btrim(line, F.lit(" \t\r\f\v\u00a0"))
    return F.when(trimmed != "", F.struct(F.xxhash64(trimmed).alias("a"), F.hash(trimmed).alias("b")))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The ``line`` keys that stand on ``min_sites`` sites or more, in as many distinct texts.

    ``lines`` has the ``line``, its ``site`` and the ``text_key`` of its text; a NULL site is none.
    """
    lines = lines.where("site IS NOT NULL").select("line", "site", F.col("text_key.a").alias("text"))
    sketched = [F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(SKETCH_BITS))) for c in ("site", "text")]
    spread = durable(lines.groupBy("line").agg(F.least(*sketched).alias("spread"))
                     .where(F.col("spread") >= min_sites * (1 - NEAR) - 1))
    sure = F.col("spread") > min_sites * (1 + NEAR) + 1
    near = (lines.join(spread.where(~sure), "line", "left_semi").groupBy("line")
            .agg(F.least(F.countDistinct("site"), F.countDistinct("text")).alias("spread")))
    return spread.where(sure).select("line").union(near.where(F.col("spread") >= min_sites).select("line"))


def drop_shared_lines(docs: DataFrame, min_sites: int = 10, text: str = "text", site: str = "source") -> DataFrame:
    """``docs`` without the lines that ``min_sites`` sites or more share.

    All columns and rows stay; only ``text`` changes.  White space around a
    line does not count, blank lines are never shared, and repeated lines go
    each time.  A text of shared lines alone becomes empty or blank.  NULL
    texts stay NULL, empty ones empty.
    """
    columns = docs.columns
    at = F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"), F.length(text).alias("n"))
    parts = F.split(F.col(text), "\n", -1)
    lines = stored(docs.select(at.alias("text_key"), F.col(site).cast("string").alias("site"), F.posexplode(parts).alias("pos", "raw"))
                   .select("text_key", "site", "pos", _line_key(F.col("raw")).alias("line"))
                   .where("line IS NOT NULL"), "lines")
    shared = durable(shared_lines(lines, min_sites))
    own, key, drop = (unused(docs, c) for c in ("own_key", "text_key", "drop"))
    found = (lines.join(shared, "line", "left_semi").select("text_key", "pos").distinct()
             .groupBy(F.col("text_key").alias(key)).agg(F.collect_list("pos").alias(drop)))
    kept = F.array_join(F.filter(parts, lambda x, i: ~F.array_contains(drop, i)), "\n")
    joined = docs.withColumn(own, at).join(found, F.col(own) == F.col(key), "left")
    return joined.withColumn(text, F.when(F.col(drop).isNull(), F.col(text)).otherwise(kept)).select(columns)


def run_line_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    return drop_shared_lines(read_table(spark, data_dir, "documents"))
