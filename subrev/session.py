"""Session settings and shared storage locations.

Billing days and months are defined in UTC.  The expressions in
``subrev.functions`` compute UTC days from epoch microseconds, so they do not
depend on the session time zone; the session is still pinned to UTC so that
timestamps print as UTC.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(app_name: str = "subrev", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the billing reports."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone of every billing timestamp."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def warehouse_root(spark: SparkSession) -> str:
    """The session's table location (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a folder under the warehouse is used and
    registered as the checkpoint directory, so ``DataFrame.checkpoint`` and
    streaming state always land on storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{warehouse_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def input_tag(path: str) -> str:
    """A short stable tag of an input location, used to keep job outputs apart."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]
