"""Daily history of monthly cashflow restatements caused by late-arriving and corrected deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthbook.functions.dates import utc_date
from hearthbook.marts import finance
from hearthbook.marts.history import MartHistory
from hearthbook.marts.staging import stage_transactions, staging_view
from hearthbook.sources.feed import POSTED_COLUMNS, latest_version, validate_deliveries
from hearthbook.sources.published import TableLayout
from hearthbook.sources.scratch import materialize
from hearthbook.sources.tables import Tables


def record_cashflow_history(
    spark: SparkSession, sources: Tables, target: str
) -> MartHistory:
    """Record a baseline cashflow snapshot of the stored transactions, then one per unrecorded UTC day of the feed.

    The transactions are aggregated once. Each day's snapshot is the baseline plus all deltas through that day.
    """
    history = MartHistory(spark, target, ["user_id", "txn_month"])
    feed_df = sources["transaction_feed"]
    stored = sources["bank_transactions"].select(
        *POSTED_COLUMNS, F.lit(None).cast("date").alias("day")
    )
    postings_df = stored.withColumn("sign", F.lit(1)).unionByName(
        _build_restatements(stored, feed_df, sources)
    )
    daily_sums_df = finance.sum_per_user(
        finance.with_kind_and_group(
            stage_transactions(postings_df), staging_view(sources, "stg_categories")
        ),
        staging_view(sources, "stg_accounts"),
        ["txn_month", "day"],
        finance.cashflow_amounts() | {"postings": F.col("sign")},
    )
    daily_sums_df = materialize(daily_sums_df, "cashflow-by-day")
    days = sorted(
        map(date.fromisoformat, TableLayout(utc_date("received_at")).parts_of(feed_df))
    )
    for day in [None, *days]:
        as_of_df = daily_sums_df.filter(
            F.isnull("day")
            | (F.col("day") <= F.lit(day and day.isoformat()).cast("date"))
        )
        net_postings = F.sum("postings").over(
            Window.partitionBy("user_id", "txn_month")
        )
        history.record(
            finance.cashflow_from_partial_sums(
                as_of_df.withColumn("left", net_postings).filter("left > 0")
            ),
            day,
        )
    return history


def _build_restatements(
    stored: DataFrame, feed_df: DataFrame, sources: Tables
) -> DataFrame:
    """Return signed entries that post each transaction's latest delivery per day and reverse its previous version."""
    valid_df = validate_deliveries(feed_df, sources).materialized().valid
    daily = valid_df.groupBy("transaction_id", utc_date("received_at").alias("day"))
    daily = daily.agg(latest_version(POSTED_COLUMNS).alias("newest")).select(
        "newest.*", "day"
    )
    versions_df = daily.select(*stored.columns).unionByName(
        stored.join(valid_df, "transaction_id", "semi")
    )
    replaced_on = F.lead("day").over(
        Window.partitionBy("transaction_id").orderBy("day")
    )
    entries = F.explode(F.create_map(F.lit(1), "day", F.lit(-1), "replaced_on")).alias(
        "sign", "day"
    )
    signed_df = (
        versions_df.withColumn("replaced_on", replaced_on)
        .select(*POSTED_COLUMNS, entries)
        .dropna(subset="day")
    )
    return signed_df.withColumn("amount", F.col("amount") * F.col("sign"))
