"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest

from hearthbook.analysis import queries as analysis
from hearthbook.insights import queries as insights
from hearthbook.ledger import queries as ledger
from hearthbook.marts import finance
from hearthbook.marts import queries as marts
from hearthbook.marts.live import LiveMarts
from hearthbook.marts.staging import staging_views
from hearthbook.operators import sizing
from hearthbook.quality.constraints import check_constraints
from hearthbook.quality.suites import run_declared_checks
from hearthbook.sources.tables import SourceFolder
from tests.household import HOUSEHOLD_TABLES, MAY, make_transaction
from tests.support import (
    get_physical_plan,
    capture_plans,
    find_table_scans,
    parse_utc,
    write_sources,
)


def test_monthly_spending_pushes_down_filter_and_prunes_columns(spark, household_dir):
    plan = get_physical_plan(
        LiveMarts.from_folder(spark, household_dir).monthly_spending
    )
    (scan,) = find_table_scans("bank_transactions", [plan])
    assert "EqualTo(direction,debit)" in scan
    assert not re.search("description|currency|merchant_id|transaction_id", scan)


@pytest.mark.parametrize("mart", ["monthly_spending", "monthly_cashflow"])
def test_aggregates_before_shuffle_when_accounts_are_too_large_to_broadcast(
    spark, household_dir, mart
):
    sources = SourceFolder(spark, household_dir)
    with capture_plans(spark) as plans:
        getattr(
            LiveMarts({**sources, "accounts": sources["accounts"].hint("merge")}), mart
        ).collect()
    (scan,) = find_table_scans("bank_transactions", plans)
    pre_shuffle_plan = (
        plans[0].partition(scan)[0].rpartition("Exchange hashpartitioning")[2]
    )
    assert "partial_sum" in pre_shuffle_plan and "SortMergeJoin" in plans[0]


@pytest.mark.parametrize(
    "query",
    [
        marts.peer_comparison,
        marts.latest_peer_comparison,
        marts.spending_breakdown,
        marts.scope_to_user,
        analysis.spending_anomalies,
        insights.insight_grounding_audit,
    ],
)
def test_transactions_are_scanned_once(spark, household_dir, query):
    with capture_plans(spark) as plans:
        query(spark, household_dir).collect()
    assert len(find_table_scans("bank_transactions", plans)) == 1


def test_quality_checks_share_table_scans(spark, household_dir):
    sources = SourceFolder(spark, household_dir)
    with capture_plans(spark) as check_plans:
        run_declared_checks({**sources, **staging_views(sources)})
    with capture_plans(spark) as constraint_plans:
        check_constraints(sources, ["bank_transactions"])
    assert [
        len(find_table_scans("bank_transactions", plans))
        for plans in (check_plans, constraint_plans)
    ] == [3, 2]


def test_latest_month_filter_is_pushed_down_to_scan(spark, household_dir):
    (scan,) = find_table_scans(
        "bank_transactions",
        [get_physical_plan(marts.top_category(spark, household_dir))],
    )
    assert "GreaterThanOrEqual(txn_ts," in scan


@pytest.mark.parametrize(
    "query",
    [marts.lookup_context, ledger.allocate_budgets, analysis.portfolio_allocation],
)
def test_queries_respect_broadcast_threshold(spark, household_dir, no_broadcast, query):
    assert "Broadcast" not in get_physical_plan(query(spark, household_dir))


def test_grounding_audit_joins_at_month_grain_not_per_measure(spark, tmp_path):
    # Synthetic insight created for this test.
    insight = (
        1,
        1,
        "monthly",
        MAY,
        "May",
        "You spent $90 on Food.",
        "m",
        parse_utc("2026-05-20"),
    )
    source_dir = write_sources(tmp_path, HOUSEHOLD_TABLES | {"insights": [insight]})
    with capture_plans(spark) as plans:
        insights.insight_grounding_audit(spark, source_dir)
    (ground_truth_plan,) = [plan for plan in plans if "collect_set(value" in plan]
    join_keys = re.findall(r"Join \[(.*?)\]", ground_truth_plan)
    assert join_keys and not [keys for keys in join_keys if "measure" in keys]


@pytest.fixture
def eight_tasks_dir(spark, tmp_path, monkeypatch, settings):
    """Yield sources with 240 monthly totals, using 30 rows per task, two shuffle partitions and no broadcast joins."""
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 30)
    rows = [
        make_transaction(n, 21, f"{2006 + n // 12}-{n % 12 + 1:02}-05", "1.00", 201)
        for n in range(240)
    ]
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    ):
        yield write_sources(tmp_path, HOUSEHOLD_TABLES | {"bank_transactions": rows})


def test_spending_breakdown_join_partitions_scale_with_row_count(
    spark, eight_tasks_dir
):
    assert marts.spending_breakdown(spark, eight_tasks_dir).rdd.getNumPartitions() >= 8


def test_monthly_activity_account_join_partitions_scale_with_row_count(
    spark, eight_tasks_dir
):
    live_marts = LiveMarts.from_folder(spark, eight_tasks_dir)
    plan = get_physical_plan(
        finance.monthly_activity(
            live_marts.staged("stg_transactions"), *live_marts.lookups
        )
    )
    assert re.findall(r"hashpartitioning\(account_id#\w+, (\d+)\)", plan) == ["8", "8"]
