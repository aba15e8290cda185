from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hearthbook.marts import queries, serving, sql
from hearthbook.marts.live import LiveMarts
from hearthbook.marts.warehouse import Warehouse
from hearthbook.operators import sizing
from hearthbook.sources.tables import SourceFolder
from tests.household import HOUSEHOLD_TABLES, MAY, make_transaction
from tests.support import (
    assert_matches_sql,
    index_by_key,
    get_physical_plan,
    records,
    write_sources,
)

REFERENCE_SQL = {
    queries.publish_staging: sql.STAGING_DESCRIPTION,
    queries.stage_users: sql.STAGED_USERS,
    queries.stage_accounts: sql.STAGED_ACCOUNTS,
    queries.stage_transactions: sql.STAGED_TRANSACTIONS,
    queries.stage_budgets: sql.STAGED_BUDGETS,
    queries.stage_balances: sql.STAGED_BALANCES,
    queries.stage_holdings: sql.STAGED_HOLDINGS,
    queries.enrich_transactions: sql.ENRICHED_TRANSACTIONS,
    queries.dim_user: sql.DIM_USER,
    queries.dim_category: sql.DIM_CATEGORY,
    queries.monthly_spending: sql.MONTHLY_SPENDING,
    queries.monthly_cashflow: sql.MONTHLY_CASHFLOW,
    queries.budget_variance: sql.BUDGET_VARIANCE,
    queries.net_worth_monthly: sql.NET_WORTH_MONTHLY,
    queries.peer_comparison: sql.PEER_COMPARISON,
    queries.user_context: sql.USER_CONTEXT,
    queries.latest_month: sql.LATEST_MONTH,
    queries.user_latest_month: sql.USER_LATEST_MONTH,
    queries.top_category: sql.TOP_CATEGORY,
    queries.category_breakdown: sql.CATEGORY_BREAKDOWN,
    queries.over_budget_summary: sql.OVER_BUDGET_SUMMARY,
    queries.net_worth_change: sql.NET_WORTH_CHANGE,
    queries.spend_series: sql.SPEND_SERIES,
    queries.user_summary: sql.USER_SUMMARY,
    queries.cashflow_series: sql.CASHFLOW_SERIES,
    queries.spending_breakdown: sql.SPENDING_BREAKDOWN,
    queries.net_worth_series: sql.NET_WORTH_SERIES,
    queries.latest_peer_comparison: sql.LATEST_PEER_COMPARISON,
    queries.lookup_users: sql.REQUESTED_USERS,
    queries.lookup_context: sql.REQUESTED_CONTEXT,
    queries.scope_to_user: sql.BUSIEST_USER_DASHBOARD,
}
SINGLE_USER_QUERIES = [
    queries.user_summary,
    queries.cashflow_series,
    queries.spending_breakdown,
    queries.net_worth_series,
    queries.latest_peer_comparison,
]


def format_row(row: dict, *columns: str) -> str:
    return " ".join(str(row[column]) for column in columns)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize("query", [queries.enrich_transactions, queries.user_context])
def test_results_do_not_depend_on_broadcasts(spark, awkward_dir, as_if_huge, query):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize(
    "stray", [[], [make_transaction(99, 404, "2026-09-01", "1.00", 201)]]
)
def test_latest_month_ignores_unknown_accounts_without_broadcasts(
    spark, tmp_path, as_if_huge, stray
):
    source_dir = write_sources(
        tmp_path,
        HOUSEHOLD_TABLES
        | {"bank_transactions": HOUSEHOLD_TABLES["bank_transactions"] + stray},
    )
    assert (
        spark.range(1)
        .select(LiveMarts.from_folder(spark, source_dir).latest_month)
        .first()[0]
        == MAY
    )


def test_budget_status_uses_amounts_not_percentages(spark, household_dir):
    budgets = index_by_key(queries.budget_variance(spark, household_dir), "budget_id")
    assert {
        key: format_row(row, "variance", "pct_of_limit", "status")
        for key, row in budgets.items()
    } == {
        1: "0.00 100.0 near",
        2: "-10.00 90.0 near",
        3: "-50.00 0.0 under",
        4: "-142.50 28.8 under",
        5: "0.01 100.0 over",
        6: "-10.00 0.0 under",
    }


def test_peer_metrics_use_unrounded_mean(spark, household_dir):
    peers = index_by_key(
        queries.peer_comparison(spark, household_dir), "user_id", "txn_month"
    )
    columns = ["peer_avg_spend", "spend_vs_peer", "pct_of_peer"]
    assert format_row(peers[1, MAY], *columns) == "168.76 11.25 106.7"
    assert format_row(peers[2, MAY], *columns) == "168.76 -11.25 93.3"
    assert format_row(peers[4, MAY], *columns) == "0.00 0.00 None"


def test_user_context_for_active_inactive_and_new_users(spark, household_dir):
    context_by_user = index_by_key(
        queries.user_context(spark, household_dir), "user_id"
    )
    columns = [
        "latest_month",
        "last_month_net",
        "top_category",
        "over_budget_categories",
        "net_worth_6m_change",
    ]
    assert {
        user_id: format_row(row, *columns) for user_id, row in context_by_user.items()
    } == {
        1: "2026-05-01 820.00 Housing None 450.00",
        2: "2026-05-01 -157.51 Housing ['Housing'] None",
        3: "2026-05-01 None None None None",
        4: "2026-05-01 0.00 None None None",
        5: "2026-05-01 None None None None",
    }
    assert context_by_user[3]["monthly_spend_6m"] == [
        {"month": date(2026, 3, 1), "spend": Decimal("40.00")}
    ]
    assert context_by_user[5]["monthly_spend_6m"] is None
    assert context_by_user[5]["over_budget_count"] == 0


def test_breakdown_uses_latest_month_per_user(spark, household_dir):
    breakdown = index_by_key(
        queries.spending_breakdown(spark, household_dir), "user_id"
    )
    assert [entry["category"] for entry in breakdown[1]["categories"]] == [
        "Housing",
        "Food",
    ]
    assert breakdown[3]["month"] == date(2026, 3, 1)
    assert format_row(breakdown[4], "month", "categories") == "2026-05-01 []"
    assert format_row(breakdown[5], "month", "categories") == "None []"


def test_spending_reconciles_with_cashflow(spark, awkward_dir):
    marts = LiveMarts.from_folder(spark, awkward_dir)
    totals_df = marts.monthly_spending.groupBy("user_id", "txn_month").agg(
        F.sum("total_spend").alias("sum")
    )
    joined_df = marts.monthly_cashflow.join(totals_df, ["user_id", "txn_month"], "full")
    assert joined_df.filter("NOT total_spend <=> zeroifnull(sum)").isEmpty()


@pytest.mark.parametrize("query", SINGLE_USER_QUERIES)
def test_single_user_query_returns_row_or_raises_for_unknown_user(
    spark, household_dir, query
):
    rows_by_user = index_by_key(query(spark, household_dir), "user_id")
    for user_id in (1, 5):
        assert records(query(spark, household_dir, user_id)) == [rows_by_user[user_id]]
    with pytest.raises(serving.UnknownUserError):
        query(spark, household_dir, 999)


def test_user_filter_is_pushed_down_to_stored_marts(spark, household_dir):
    builders = [queries.dim_user, queries.monthly_cashflow, queries.net_worth_monthly]
    summary_df = serving.user_summary(
        *[build(spark, household_dir) for build in builders], user_id=2
    )
    assert get_physical_plan(summary_df).count("EqualTo(user_id,2)") == 3


@pytest.mark.parametrize("user_id", [0, -1, True, 1.0, "1", "1 OR 1=1", None])
def test_scope_to_user_rejects_invalid_ids(spark, user_id):
    with pytest.raises(ValueError, match="integer of at least 1"):
        serving.scope_to_user(spark.range(3).toDF("user_id"), user_id)


def test_scope_to_user_requires_user_id_column(spark):
    with pytest.raises(ValueError, match="user_id column"):
        serving.scope_to_user(spark.range(3), 1)


def test_publish_replaces_table_without_affecting_existing_readers(
    spark, household_dir, idle_dir, tmp_path
):
    previous_df = queries.monthly_cashflow(spark, household_dir, str(tmp_path))
    queries.monthly_cashflow(spark, idle_dir, str(tmp_path))
    warehouse = Warehouse(spark.newSession(), str(tmp_path))
    warehouse.attach(SourceFolder(warehouse.spark, household_dir))
    assert list(warehouse) == ["monthly_cashflow"]
    assert warehouse.spark.table("marts_monthly_cashflow").count() == 0
    assert warehouse.spark.table("staging_stg_transactions").count() == 10
    assert previous_df.count() == 5


@pytest.fixture
def many_months_dir(spark, tmp_path, monkeypatch):
    """Write 240 purchases, one per monthly aggregate row, and target about 30 rows per task."""
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 30)
    rows = [
        make_transaction(i, 21, f"{2006 + i // 12}-{i % 12 + 1:02}-05", "1.00", 201)
        for i in range(240)
    ]
    return write_sources(tmp_path, HOUSEHOLD_TABLES | {"bank_transactions": rows})


def test_dashboard_aggregates_are_partitioned_by_row_count(spark, many_months_dir):
    activity_df = LiveMarts.from_folder(spark, many_months_dir).stored_activity
    rows_per_file = [
        row["count"]
        for row in activity_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 240 and max(rows_per_file) <= 45
    assert_matches_sql(
        queries.scope_to_user(spark, many_months_dir),
        many_months_dir,
        sql.BUSIEST_USER_DASHBOARD,
    )


def test_breakdown_reads_aggregates_partitioned_by_row_count(spark, many_months_dir):
    breakdown_df = queries.spending_breakdown(spark, many_months_dir)
    assert (
        len(
            [
                path
                for path in breakdown_df.inputFiles()
                if "hearthbook-activity" in path
            ]
        )
        == 240 // 30
    )
    assert_matches_sql(breakdown_df, many_months_dir, sql.SPENDING_BREAKDOWN)
