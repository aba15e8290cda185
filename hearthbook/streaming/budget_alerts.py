"""Streaming alerts for budgets near or over their limit, with the transaction that triggered each alert."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthbook.functions.dates import utc_month
from hearthbook.functions.money import NEAR_LIMIT_RATIO, as_money
from hearthbook.marts.finance import is_spending
from hearthbook.marts.live import LiveMarts
from hearthbook.marts.staging import stage_transactions
from hearthbook.operators.lookup import lookup_join
from hearthbook.operators.ranges import build_range_filter
from hearthbook.operators.running import with_running_total
from hearthbook.sources.published import TableLayout, TableSet
from hearthbook.sources.scratch import materialize
from hearthbook.sources.tables import Tables, read_parquet_dirs, reopened
from hearthbook.streaming.runner import start_batch_updates

CHARGES = "budget_charges"
REVISIONS = "alert_revisions"
_ALERT_SCHEMA = (
    "budget_id bigint, alert string, user_id bigint, transaction_id bigint, reached_at timestamp, "
    "spend_so_far decimal(22,2), txn_month date, revision int"
)


def stream_budget_alerts(
    transactions: DataFrame, lookups: Tables, target: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that keeps :func:`current_alerts` up to date.

    ``lookups`` provides budgets, accounts and categories, and is reloaded for each micro-batch.

    A late-arriving transaction can move an alert to an earlier transaction. Each budget's charges are
    therefore stored, and alerts for the budgets affected by a batch are recomputed and appended as a new revision.
    """

    def process_batch(tables: TableSet, batch: DataFrame) -> None:
        monthly_layout = TableLayout(F.col("txn_month"), ["budget_id"])
        months = TableLayout(utc_month("txn_ts")).parts_of(batch)
        marts = LiveMarts(reopened(lookups))
        budgets = marts.sources["budgets"].filter(
            F.col("period_month").isin([F.lit(m).cast("date") for m in months])
        )
        new_charges = tables.append(
            CHARGES,
            budget_charges(marts.enrich(stage_transactions(batch)), budgets),
            monthly_layout,
        )
        affected_ids = new_charges.select("budget_id").distinct()
        range_filter = build_range_filter(new_charges, "budget_id")
        existing_alerts = (
            tables.read(REVISIONS, months)
            if REVISIONS in tables
            else read_parquet_dirs(tables.spark, _ALERT_SCHEMA)
        )
        revised_alerts = existing_alerts.limit(0)
        if range_filter is not None:
            charges = _get_relevant_charges(
                tables.read(CHARGES, months).filter(range_filter),
                affected_ids,
                existing_alerts.filter(range_filter),
            )
            revised_alerts = budget_alerts(charges).withColumn(
                "revision", F.lit(tables.version + 1)
            )
        tables.append(REVISIONS, revised_alerts, monthly_layout, _get_latest_revisions)

    return start_batch_updates(transactions, target, process_batch, interval)


def current_alerts(tables: TableSet) -> DataFrame:
    """Return each budget's alerts as of the last published micro-batch."""
    return _get_latest_revisions(tables[REVISIONS]).drop("revision")


def budget_charges(enriched_transactions: DataFrame, budgets: DataFrame) -> DataFrame:
    """Join spending transactions with a positive amount to the budget they count toward."""
    limits = budgets.withColumnsRenamed(
        {"category_id": "group_id", "period_month": "txn_month"}
    )
    spending = enriched_transactions.filter(is_spending() & (F.col("amount") > 0))
    return lookup_join(
        spending,
        limits,
        ["user_id", "group_id", "txn_month"],
        spread_by="transaction_id",
    ).select(
        "budget_id",
        "user_id",
        "txn_month",
        "limit_amount",
        "txn_ts",
        "transaction_id",
        "amount",
    )


def budget_alerts(
    charges: DataFrame, near_ratio: Decimal = NEAR_LIMIT_RATIO
) -> DataFrame:
    """Return the first charge at which each budget's running total crosses the 'near' and 'over' thresholds."""
    total = F.col("total")
    limit = F.col("limit_amount")
    previous_total = total - F.col("amount")
    # The running total only increases, so a threshold is crossed at most once: between two charges or on the first.
    alert_conditions = {
        "near": (total >= limit * near_ratio)
        & ((previous_total < limit * near_ratio) | (previous_total == 0)),
        "over": (total > limit) & ((previous_total <= limit) | (previous_total == 0)),
    }
    triggered_alerts = F.array_compact(
        F.array(
            *[F.when(condition, alert) for alert, condition in alert_conditions.items()]
        )
    )
    return with_running_total(
        charges, ["budget_id"], ["txn_ts", "transaction_id"], "amount", "total"
    ).select(
        "budget_id",
        F.explode(triggered_alerts).alias("alert"),
        "user_id",
        "transaction_id",
        F.col("txn_ts").alias("reached_at"),
        as_money(total).alias("spend_so_far"),
        "txn_month",
    )


def _get_relevant_charges(
    charges: DataFrame, budget_ids: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return the given budgets' charges up to their 'over' alert, or all charges if there is no such alert.

    Later charges can be skipped because an alert only ever moves to an earlier charge.
    """
    over_alerts = (
        alerts.filter("alert = 'over'")
        .groupBy("budget_id")
        .agg(F.min("reached_at").alias("reached_at"))
    )
    cutoffs = materialize(
        budget_ids.join(over_alerts, "budget_id", "left"), "touched-budgets"
    )
    joined = lookup_join(charges, cutoffs, ["budget_id"], spread_by="transaction_id")
    return materialize(
        joined.filter("reached_at IS NULL OR txn_ts <= reached_at").drop("reached_at"),
        "charges",
    )


def _get_latest_revisions(revisions: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*revisions.columns), "revision").alias("newest")
    return revisions.groupBy("budget_id", "alert").agg(latest).select("newest.*")
