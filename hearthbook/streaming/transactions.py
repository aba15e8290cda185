"""Streaming jobs that keep transactions and monthly cashflow up to date.

Stored lookup tables are reloaded for each micro-batch, so a new account is picked up as soon as it is published.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthbook.marts import finance
from hearthbook.marts.live import LiveMarts
from hearthbook.marts.staging import stage_transactions
from hearthbook.plans.ingest import merge_feed
from hearthbook.sources.published import TableLayout, TableSet
from hearthbook.sources.tables import Tables, reopened
from hearthbook.streaming.runner import start_batch_updates

CASHFLOW_CHANGES = "cashflow_changes"


def stream_feed_upsert(
    feed: DataFrame, lookups: Tables, target: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid version of each transaction in the feed, and quarantine each invalid record once."""
    return start_batch_updates(
        feed,
        target,
        lambda tables, batch: merge_feed(tables, batch, reopened(lookups)),
        interval,
    )


def stream_monthly_cashflow(
    transactions: DataFrame, lookups: Tables, target: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that keeps :func:`current_cashflow` up to date.

    Each batch appends its partial sums. A late-arriving transaction counts toward the month in which it occurred.
    """

    def process_batch(tables: TableSet, batch: DataFrame) -> None:
        partial_sums = finance.monthly_cashflow(
            stage_transactions(batch), *LiveMarts(reopened(lookups)).lookups
        )
        tables.append(
            CASHFLOW_CHANGES,
            partial_sums,
            TableLayout(F.col("txn_month"), ["user_id"]),
            finance.cashflow_from_partial_sums,
        )

    return start_batch_updates(transactions, target, process_batch, interval)


def current_cashflow(tables: TableSet) -> DataFrame:
    """Return each user's monthly income, spend and net cashflow as of the last published micro-batch."""
    return finance.cashflow_from_partial_sums(tables[CASHFLOW_CHANGES])
