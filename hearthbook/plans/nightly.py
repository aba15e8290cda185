"""Nightly pipeline: merge the feed, rebuild the marts, and generate each user's monthly insight."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.insights.log import InsightLog
from hearthbook.insights.model import Model
from hearthbook.insights.runs import InsightRun
from hearthbook.marts.warehouse import MART_TABLES, Warehouse
from hearthbook.operators.compose import create_report_df
from hearthbook.plans.ingest import TRANSACTIONS, merge_feed
from hearthbook.plans.refresh import RefreshResult, refresh_marts
from hearthbook.sources.published import TableSet
from hearthbook.sources.tables import CombinedSources, Tables

_DIGEST_COLUMN_TYPES = {
    "user_id": "bigint",
    "latest_month": "date",
    "last_month_spend": "decimal(22,2)",
    "last_month_net": "decimal(22,2)",
    "top_category": "string",
    "over_budget_count": "bigint",
    "pct_of_peer": "decimal(22,1)",
}


class StageResult(NamedTuple):
    name: str
    status: str
    row_counts: dict[str, int]


@dataclass(frozen=True)
class NightlyResult:
    """Result of a nightly run. ``insights`` is None if ``user_context`` failed its checks or was skipped."""

    stages: list[StageResult]
    warehouse: Warehouse
    refresh: RefreshResult
    insights: InsightRun | None

    def digest(self) -> DataFrame:
        """Return each user's refreshed key metrics and insight status, or no rows if the insight stage was skipped."""
        if self.insights is None:
            metrics_ddl = ", ".join(
                f"{name} {data_type}"
                for name, data_type in _DIGEST_COLUMN_TYPES.items()
            )
            return create_report_df(
                self.warehouse.spark,
                [],
                f"{metrics_ddl}, insight_status string, insight_title string",
            )
        outcomes_df = self.insights.outcomes().select(
            "user_id",
            F.col("status").alias("insight_status"),
            F.col("title").alias("insight_title"),
        )
        return (
            self.warehouse["user_context"]
            .select(*_DIGEST_COLUMN_TYPES)
            .join(outcomes_df, "user_id", "left")
        )


def run_nightly(
    spark: SparkSession,
    sources: Tables,
    target: str,
    model: Model,
    run_id: str,
    num_batches: int | None = None,
) -> NightlyResult:
    """Run all three stages, writing to ``ledger``, ``warehouse`` and ``insights`` under ``target``.

    The sources are read-only; the first run seeds the ledger and the insight log with copies of the source tables.
    To resume an interrupted run, rerun with the same ``run_id``: no delivery or insight is duplicated.
    """
    ledger = TableSet(spark, f"{target}/ledger")
    merge_feed(
        ledger, sources["transaction_feed"], sources, initial=sources[TRANSACTIONS]
    )
    ledger.publish()
    stages = [StageResult("merge_feed", "ok", ledger.row_counts())]

    insight_log = InsightLog(spark, f"{target}/insights").start_from(
        sources["insights"]
    )
    warehouse = Warehouse(spark, f"{target}/warehouse")
    refresh = refresh_marts(CombinedSources(ledger, sources), warehouse, insight_log)
    mart_counts = {
        name: row_count
        for name, row_count in refresh.checks.row_counts.items()
        if name in MART_TABLES
    }
    stages.append(
        StageResult(
            "refresh_marts", "ok" if refresh.checks.passed else "failed", mart_counts
        )
    )
    if refresh.status("user_context") != "ok":
        return NightlyResult(
            [*stages, StageResult("write_insights", "skipped", {})],
            warehouse,
            refresh,
            None,
        )

    insight_run = InsightRun(insight_log, model, run_id)
    stored_count = insight_run.write_for_all(
        warehouse["user_context"], "monthly", num_batches
    )
    status = "failed" if not stored_count and insight_run.failed_throughout() else "ok"
    stages.append(
        StageResult(
            "write_insights",
            status,
            {"users": mart_counts["user_context"], "stored": stored_count},
        )
    )
    return NightlyResult(stages, warehouse, refresh, insight_run)
