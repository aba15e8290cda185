"""Test streaming jobs on out-of-order edge-case batches, restarting after crashes before and after publish."""

import os
from collections import defaultdict
from itertools import accumulate
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthbook.marts.sql import MONTHLY_CASHFLOW, PURCHASES
from hearthbook.plans import ingest
from hearthbook.plans.sql import NEWEST_DELIVERIES, QUARANTINED_DELIVERIES
from hearthbook.sources import published
from hearthbook.sources.published import TableSet
from hearthbook.sources.tables import CombinedSources, SourceFolder
from hearthbook.streaming import (
    budget_alerts,
    service_metrics,
    trace_store,
    transactions,
)
from hearthbook.streaming.runner import read_file_stream
from hearthbook.telemetry.sql import ENDPOINT_PANEL, SERVICE_OVERVIEW, SPAN_METRICS
from tests.awkward import generate_edge_case_tables
from tests.household import HOUSEHOLD_TABLES, make_account, span, make_transaction
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    index_by_key,
    records,
    run_sql,
    make_source_df,
    inject_crash,
    parse_utc,
)


class StreamHarness:
    """Manages a streaming job's input directory (one file per micro-batch) and its output location."""

    def __init__(self, spark, folder, table: str):
        self.spark = spark
        self.table = table
        self.target = str(folder / "target")
        self.folder = folder / "inbox"
        self.folder.mkdir()

    def deliver(self, rows: list[tuple]) -> None:
        """Write one input file with an mtime a month older than the previous file's, simulating a backfill."""
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.table, rows), self.folder / f"{file_index}.parquet"
        )
        os.utime(
            self.folder / f"{file_index}.parquet",
            (0, parse_utc("2026-06-01").timestamp() - file_index * 30 * 86_400),
        )

    def stream(self):
        return read_file_stream(
            self.spark, str(self.folder), self.table, files_per_batch=1
        )

    def run(self, job, *lookups) -> TableSet:
        job(self.stream(), *lookups, self.target).awaitTermination()
        return TableSet(self.spark, self.target)

    def run_with_stops(self, job, *lookups) -> TableSet:
        rows = generate_edge_case_tables()[self.table]
        Random(2).shuffle(rows)
        for batch_index, crash_after_publish in enumerate([True, False]):
            self.deliver(rows[batch_index::3])
            with inject_crash(
                TableSet, "publish", after=crash_after_publish
            ), pytest.raises(StreamingQueryException):
                self.run(job, *lookups)
        assert TableSet(self.spark, self.target).notes == {"last_batch": 0}
        self.deliver(rows[2::3])
        self.deliver([])
        return self.run(job, *lookups)


def test_streaming_service_metrics_match_batch(spark, awkward_dir, tmp_path):
    tables = StreamHarness(spark, tmp_path, "spans").run_with_stops(
        service_metrics.stream_service_metrics
    )
    assert_matches_sql(tables[service_metrics.SPAN_METRICS], awkward_dir, SPAN_METRICS)
    assert_matches_sql(
        tables[service_metrics.SERVICE_METRICS], awkward_dir, SERVICE_OVERVIEW
    )
    assert_matches_sql(
        service_metrics.endpoint_panel(tables), awkward_dir, ENDPOINT_PANEL
    )


def test_stream_fails_when_tables_are_ahead_of_checkpoint(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "spans")
    tables = TableSet(spark, harness.target)
    tables.notes["last_batch"] = 5
    tables.publish()
    harness.deliver([span("t", "1", None)])
    with pytest.raises(StreamingQueryException, match="its tables end with 5"):
        harness.run(service_metrics.stream_service_metrics)


def test_sliding_windows_are_emitted_after_watermark_passes(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "spans")

    def process_batch(*spans: tuple) -> list[tuple]:
        harness.deliver(list(spans))
        writer = service_metrics.sliding_service_metrics(
            harness.stream(), "10 minutes"
        ).writeStream
        query = writer.trigger(availableNow=True).start(
            harness.target, checkpointLocation=str(tmp_path / "state")
        )
        query.awaitTermination()
        return [
            (row["calls"], row["errors"], row["p95_ms"])
            for row in records(spark.read.parquet(harness.target))
        ]

    assert (
        process_batch(
            span("a", "1", None, 30.0), span("b", "1", None, time="2026-05-01T00:09:00")
        )
        == []
    )
    late_within_watermark = span("c", "1", None, 30.0, failed=True)
    assert (
        process_batch(
            late_within_watermark, span("d", "1", None, time="2026-05-01T00:16:00")
        )
        == [(2, 1, 48.0)] * 10
    )


def test_trace_store_deduplicates_spans(spark, awkward_dir, tmp_path):
    store = StreamHarness(spark, tmp_path, "spans").run_with_stops(
        trace_store.stream_trace_store
    )
    distinct_sql = "SELECT DISTINCT * FROM spans"
    assert_matches_sql(store[trace_store.SPANS], awkward_dir, distinct_sql)
    assert_matches_sql(
        trace_store.fetch_trace(store, "deep"),
        awkward_dir,
        f"{distinct_sql} WHERE trace_id = 'deep'",
    )
    assert trace_store.fetch_trace(store, "unheard of").isEmpty()
    span_counts_sql = (
        f"SELECT trace_id, count(*) AS span_count FROM ({distinct_sql}) GROUP BY ALL"
    )
    assert_matches_sql(
        trace_store.trace_summaries(store).select("trace_id", "span_count"),
        awkward_dir,
        span_counts_sql,
    )


def test_late_root_span_updates_trace_summary(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "spans")

    def process_batch(*spans: tuple) -> list:
        harness.deliver(list(spans))
        (summary,) = records(
            trace_store.trace_summaries(harness.run(trace_store.stream_trace_store))
        )
        return list(summary.values())

    child = span("t", "c", "a", service="db", failed=True)
    start = parse_utc("2026-05-01")
    assert process_batch(child) == ["t", 1, 1, ["db"], start, None, None, None]
    roots = [
        span("t", span_id, None, ms, "2026-05-01T03:00:00")
        for span_id, ms in [("b", 2.0), ("a", -1.0)]
    ]
    assert process_batch(child, *roots) == [
        "t",
        3,
        1,
        ["api", "db"],
        start,
        "api",
        "op a",
        -1.0,
    ]


def test_feed_upsert_keeps_latest_valid_versions(spark, awkward_dir, tmp_path):
    harness = StreamHarness(spark, tmp_path, "transaction_feed")
    tables = harness.run_with_stops(
        transactions.stream_feed_upsert, SourceFolder(spark, awkward_dir)
    )
    columns = run_sql(awkward_dir, NEWEST_DELIVERIES).column_names
    assert_matches_sql(
        tables[ingest.TRANSACTIONS].select(columns), awkward_dir, NEWEST_DELIVERIES
    )
    assert_matches_sql(tables[ingest.QUARANTINE], awkward_dir, QUARANTINED_DELIVERIES)


def test_streaming_cashflow_matches_batch_mart(spark, awkward_dir, tmp_path):
    harness = StreamHarness(spark, tmp_path, "bank_transactions")
    tables = harness.run_with_stops(
        transactions.stream_monthly_cashflow, SourceFolder(spark, awkward_dir)
    )
    assert_matches_sql(
        transactions.current_cashflow(tables), awkward_dir, MONTHLY_CASHFLOW
    )


def test_micro_batch_picks_up_new_accounts_and_writes_only_affected_users(
    spark, household_dir, tmp_path, monkeypatch
):
    def publish_accounts(rows: list[tuple]) -> None:
        core_tables = TableSet(spark, str(tmp_path / "core"))
        core_tables.replace("accounts", make_source_df(spark, "accounts", rows))
        core_tables.publish()

    def process_and_count_rows(txns: list[tuple]) -> int:
        harness.deliver(txns)
        return harness.run(transactions.stream_monthly_cashflow, lookups)[
            transactions.CASHFLOW_CHANGES
        ].count()

    harness = StreamHarness(spark, tmp_path, "bank_transactions")
    publish_accounts(HOUSEHOLD_TABLES["accounts"])
    lookups = CombinedSources(
        TableSet(spark, str(tmp_path / "core")), SourceFolder(spark, household_dir)
    )
    monkeypatch.setattr(published, "MAX_FOLDERS_PER_PART", 2)
    assert process_and_count_rows(HOUSEHOLD_TABLES["bank_transactions"]) == 5
    publish_accounts([*HOUSEHOLD_TABLES["accounts"], make_account(13, 1)])
    assert [
        process_and_count_rows([make_transaction(n, 13, "2026-05-09", "500.00", 201)])
        for n in (20, 21)
    ] == [6, 6]
    cashflow_df = transactions.current_cashflow(TableSet(spark, harness.target))
    assert (
        cashflow_df.filter("user_id = 1 AND txn_month = '2026-05-01'")
        .first()
        .total_spend
        == 1180
    )


def test_budget_alerts_match_running_total_reference(
    spark, awkward_dir, tmp_path, as_if_huge
):
    ordered_charges_sql = f"""
        SELECT budget_id, limit_amount, transaction_id, amount FROM ({PURCHASES}) spent JOIN budgets
        ON (budgets.user_id, budgets.category_id, period_month) = (spent.user_id, group_id, txn_month)
        WHERE amount > 0 ORDER BY txn_ts, transaction_id
    """
    charges_by_budget = defaultdict(list)
    expected = {}
    for row in run_sql(awkward_dir, ordered_charges_sql).to_pylist():
        charges_by_budget[row["budget_id"], row["limit_amount"]].append(row)
    for (budget_id, limit), rows in charges_by_budget.items():
        for row, running_total in zip(rows, accumulate(row["amount"] for row in rows)):
            for alert in ["near"] * (10 * running_total >= 9 * limit) + ["over"] * (
                running_total > limit
            ):
                expected.setdefault(
                    (budget_id, alert), (row["transaction_id"], running_total)
                )

    harness = StreamHarness(spark, tmp_path, "bank_transactions")
    tables = harness.run_with_stops(
        budget_alerts.stream_budget_alerts, SourceFolder(spark, awkward_dir)
    )
    alerts = index_by_key(budget_alerts.current_alerts(tables), "budget_id", "alert")
    assert {
        key: (row["transaction_id"], row["spend_so_far"]) for key, row in alerts.items()
    } == expected


def test_late_transaction_updates_existing_alert(spark, household_dir, tmp_path):
    harness = StreamHarness(spark, tmp_path, "bank_transactions")

    def process_transaction(txn: tuple) -> dict[str, int]:
        harness.deliver([txn])
        tables = harness.run(
            budget_alerts.stream_budget_alerts, SourceFolder(spark, household_dir)
        )
        return {
            row["alert"]: row["transaction_id"]
            for row in records(budget_alerts.current_alerts(tables))
        }

    assert process_transaction(
        make_transaction(1, 11, "2026-05-20", "100.00", 201)
    ) == {"near": 1}
    assert process_transaction(make_transaction(2, 11, "2026-05-02", "90.00", 201)) == {
        "near": 2,
        "over": 1,
    }
