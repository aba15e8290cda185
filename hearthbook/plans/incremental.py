"""Incrementally update the spending mart from feed deliveries, without a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.money import as_money
from hearthbook.marts import finance
from hearthbook.marts.live import LiveMarts
from hearthbook.marts.staging import stage_transactions
from hearthbook.operators.ranges import build_range_filter
from hearthbook.plans.ingest import DELIVERIES, record_deliveries
from hearthbook.sources.feed import (
    POSTED_COLUMNS,
    with_null_delivery_columns,
    latest_version,
    validate_deliveries,
)
from hearthbook.sources.published import TableLayout, TableSet
from hearthbook.sources.tables import Tables

SPENDING_CHANGES = "spending_changes"


def initialize_spending(tables: TableSet, sources: Tables) -> None:
    """Build and publish the initial mart from the source transactions, unless it already exists.

    The source transactions are not copied, so they must not change while incremental batches are being applied.
    """
    if SPENDING_CHANGES not in tables:
        tables.replace(
            SPENDING_CHANGES, LiveMarts(sources).monthly_spending, _monthly_layout()
        )
        tables.publish()


def apply_batch(tables: TableSet, sources: Tables, feed: DataFrame) -> bool:
    """Apply and publish deliveries that have not been recorded yet. Return False if there are no new valid ones.

    Only transactions in the batch are processed: each one's previous version is retracted from the mart and
    its current version is added. The deltas are appended together with the deliveries that produced them.
    """
    existing_df = with_null_delivery_columns(sources["bank_transactions"])
    if DELIVERIES in tables:
        existing_df = existing_df.unionByName(tables[DELIVERIES])
    new_df = record_deliveries(
        tables, validate_deliveries(feed, sources).materialized()
    )
    range_filter = build_range_filter(new_df, "transaction_id")
    if range_filter is not None:
        signed_changes_df = stage_transactions(
            _build_signed_changes(existing_df.filter(range_filter), new_df)
        )
        deltas_df = finance.monthly_spending(
            signed_changes_df, *LiveMarts(sources).lookups, counted_by="sign"
        )
        tables.append(
            SPENDING_CHANGES, deltas_df, _monthly_layout(), _aggregate_changes
        )
    tables.publish()
    return range_filter is not None


def read_current_spending(tables: TableSet) -> DataFrame:
    """Return the spending mart as of the latest batch."""
    return _aggregate_changes(tables[SPENDING_CHANGES])


def _aggregate_changes(changes: DataFrame) -> DataFrame:
    totals = [
        as_money(F.sum("total_spend")).alias("total_spend"),
        F.sum("txn_count").alias("txn_count"),
    ]
    return changes.groupBy(*finance.SPENDING_KEY).agg(*totals).filter("txn_count > 0")


def _build_signed_changes(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each delivered transaction's previous version with ``sign`` -1 and its current version with +1."""
    previous_df = existing_df.join(
        new_df.select("transaction_id").distinct(), "transaction_id", "semi"
    )
    candidates_df = previous_df.withColumn(
        "sign", F.explode(F.lit([-1, 1]))
    ).unionByName(new_df.withColumn("sign", F.lit(1)))
    latest_df = candidates_df.groupBy("transaction_id", "sign").agg(
        latest_version(POSTED_COLUMNS).alias("newest")
    )
    return latest_df.select("newest.*", "sign").withColumn(
        "amount", F.col("amount") * F.col("sign")
    )


def _monthly_layout() -> TableLayout:
    return TableLayout(F.col("txn_month"), ["user_id"])
