"""Select the latest insights for dashboards and flag those that are missing or stale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.sources.schemas import INSIGHT_TYPES


def latest_insights(
    insights: DataFrame, users: DataFrame, latest_month: Column
) -> DataFrame:
    """Return the latest insight per user and type, marked 'current' if it covers ``latest_month``."""
    display_fields = F.struct("insight_id", "period_month", "title", "created_at")
    latest_df = insights.groupBy("user_id", "insight_type").agg(
        F.count("*").alias("insight_count"),
        F.max_by(display_fields, F.struct("created_at", "insight_id")).alias("newest"),
    )
    freshness = (
        F.when(F.isnull("newest"), "missing")
        .when(F.col("newest.period_month") == latest_month, "current")
        .otherwise("stale")
    )
    expected_df = users.select(
        "user_id", F.explode(F.lit(list(INSIGHT_TYPES))).alias("insight_type")
    )
    return expected_df.join(latest_df, expected_df.columns, "left").select(
        *expected_df.columns,
        F.zeroifnull("insight_count").alias("insight_count"),
        "newest.*",
        freshness.alias("freshness"),
    )
