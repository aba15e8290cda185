"""Entry points for the load and refresh jobs that run on a directory of source tables.

Each job writes under ``target`` and returns either its output or a report on it. Without a target, it writes
to temporary storage that lasts for the lifetime of the Spark application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.dates import utc_date, utc_midnight
from hearthbook.marts.warehouse import Warehouse
from hearthbook.plans import incremental, ingest, refresh, restatements
from hearthbook.sources.feed import TRANSACTION_COLUMNS, validate_deliveries
from hearthbook.sources.published import TableSet
from hearthbook.sources.scratch import scratch_folder
from hearthbook.sources.tables import SourceFolder


def refresh_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the warehouse, and report each object's status and row count."""
    warehouse = Warehouse(spark, target or scratch_folder(spark, "warehouse"))
    return refresh.refresh_marts(SourceFolder(spark, data_dir), warehouse).to_frame(
        spark
    )


def load_transaction_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store valid deliveries and quarantine the rest; return each one's parsed values and rejection reason."""
    sources = SourceFolder(spark, data_dir)
    tables = TableSet(spark, target or scratch_folder(spark, "feed"))
    deliveries = validate_deliveries(
        sources["transaction_feed"], sources
    ).materialized()
    ingest.record_deliveries(tables, deliveries)
    tables.publish()
    return deliveries.rows.select(
        "feed_id", "transaction_id", "txn_ts", "amount", "currency", "reason"
    )


def upsert_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the feed into a copy of the stored transactions, and return the merged table."""
    sources = SourceFolder(spark, data_dir)
    tables = TableSet(spark, target or scratch_folder(spark, "ledger"))
    ingest.merge_feed(
        tables,
        sources["transaction_feed"],
        sources,
        initial=sources["bank_transactions"],
    )
    tables.publish()
    return tables[ingest.TRANSACTIONS].select(*TRANSACTION_COLUMNS, "origin")


def incremental_spending_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the spending mart, then apply the feed in two batches: the backlog, followed by the latest day."""
    sources = SourceFolder(spark, data_dir)
    tables = TableSet(spark, target or scratch_folder(spark, "spending"))
    incremental.initialize_spending(tables, sources)
    feed_df = sources["transaction_feed"]
    (latest_day,) = feed_df.agg(F.max(utc_date("received_at"))).first()
    is_latest_day = F.col("received_at") >= utc_midnight(F.lit(latest_day).cast("date"))
    for batch_df in (feed_df.filter(~is_latest_day), feed_df.filter(is_latest_day)):
        incremental.apply_batch(tables, sources, batch_df)
    return incremental.read_current_spending(tables)


def snapshot_cashflow_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Record and return every version of each user's monthly cashflow, as restated by each day of the feed."""
    sources = SourceFolder(spark, data_dir)
    return restatements.record_cashflow_history(
        spark, sources, target or scratch_folder(spark, "history")
    ).versions()
