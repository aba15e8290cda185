"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh or streaming micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Unlike the INT96 default, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(app_name: str = "hearthbook") -> SparkSession:
    """Start a session; the master, sizing and ``spark.checkpoint.dir`` come from the cluster.

    The settings here only affect speed. Results are the same on any session, in any time zone.
    """
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG).getOrCreate()
