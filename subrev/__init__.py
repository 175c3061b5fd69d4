"""Subscription revenue analytics on Spark.

Every report is a lazy ``DataFrame -> DataFrame`` function built from
built-in Spark SQL expressions, so Catalyst can prune columns, push filters
into the Parquet scan and pre-aggregate before each shuffle.
"""

__version__ = "0.1.0"
