"""Resolves "not modified" revisit records of a web archive.

A revisit stands for the latest earlier full response of the same canonical
URL.  This as-of join runs over a global order of URL and time that is cut
into equal ranges, so a URL with very many captures spans many tasks: the last
response is looked up within a range, and where a range starts amid a URL, it
comes from the ranges before it, of which each gives one row per URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subrev.llm.frames import durable

#: Headers that a 304 response must not change in the stored response.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                 "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "te", "trailer",
                 "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """A URL without scheme, ``www.``, default port and fragment, with a lower-case host and sorted parameters.

    Text that is no absolute URL is only trimmed; NULL stays NULL.
    """
    trimmed = F.trim(url)
    part = lambda i: F.regexp_extract(trimmed, r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)\??([^#]*)", i)
    host = F.regexp_replace(F.regexp_replace(F.lower(part(2)), r"^www\.", ""), r":(80|443)$", "")
    path = F.when(part(3) == "", "/").otherwise(part(3))
    query = F.array_join(F.array_sort(F.filter(F.split(part(4), "&"), lambda p: p != "")), "&")
    return F.when(part(2) == "", trimmed).otherwise(F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _tag(headers: str) -> Column:
    """An entity tag for weak comparison."""
    return F.regexp_replace(F.col(headers)["etag"], r"^\s*W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Each revisit of ``records`` with the response it stands for and the merged headers.

    ``records`` holds ``record_id, kind`` (``response`` or ``revisit``),
    ``url, captured_at, status, headers`` (a map with lower-case names) and
    ``digest`` (of the payload).  Only responses with status 200 count.

    Returns ``record_id, url_key, captured_at, outcome, response_id, headers, digest``.
    ``outcome`` is ``resolved``; ``no_response`` without an earlier response;
    ``changed`` if entity tags differ, or, where one side has none, the
    modification dates; ``unverified`` if there is nothing to compare.  Only
    resolved records have headers and a digest.  A record without URL or time
    has no response.  Of responses at one time, the largest id counts last,
    and repeated records give repeated results.
    """
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    stored = F.struct("record_id", "headers", "digest")
    order = ["url_key", "captured_at", "is_response", "record_id"]
    rows = (records.where(full | (F.col("kind") == "revisit"))
            .select("record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", full.alias("is_response"),
                    F.when(~full, F.col("headers")).alias("new"), F.when(full, stored).alias("response")))
    placed = durable(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    # At equal times revisits come first, as only earlier responses count.
    earlier = Window.partitionBy("part", "url_key").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, -1)
    here = placed.withColumn("response", F.last("response", ignorenulls=True).over(earlier)).where("NOT is_response")
    latest = placed.where("is_response").groupBy("part", "url_key").agg(
        F.max_by("response", F.struct("captured_at", "record_id")).alias("latest"))
    parts = placed.select("part", "url_key").distinct().join(latest, ["part", "url_key"], "left")
    before = Window.partitionBy("url_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("part", "url_key", F.last("latest", ignorenulls=True).over(before).alias("carried")).where("carried IS NOT NULL")
    known = F.col("url_key").isNotNull() & F.col("captured_at").isNotNull()
    found = (here.join(carried, ["part", "url_key"], "left")
             .withColumn("response", F.when(known, F.coalesce("response", "carried")))
             .withColumn("old", F.col("response.headers")))
    modified = F.col("new")["last-modified"] == F.col("old")["last-modified"]
    same = F.coalesce(_tag("new") == _tag("old"), modified)
    outcome = (F.when(F.col("response").isNull(), "no_response").when(same.isNull(), "unverified")
               .when(same, "resolved").otherwise("changed"))
    updates = F.map_filter("new", lambda name, _: ~name.isin(FIXED_HEADERS))
    merged = F.map_concat(F.map_filter("old", lambda name, _: ~F.map_contains_key(updates, name)), updates)
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url_key", "captured_at", "outcome", F.col("response.record_id").alias("response_id"),
        F.when(resolved, merged).alias("headers"), F.when(resolved, F.col("response.digest")).alias("digest"))
