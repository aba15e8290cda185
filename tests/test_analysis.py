import pytest
from pyspark.sql import functions as F

from hearthbook.analysis import payments, peers, queries, sql
from hearthbook.marts.live import LiveMarts
from tests.support import (
    assert_matches_sql,
    assert_approx_quantile,
    index_by_key,
    get_physical_plan,
    records,
    run_sql,
)

REFERENCE_SQL = {
    queries.spend_change_drivers: sql.SPEND_CHANGES,
    queries.spending_anomalies: sql.SPENDING_ANOMALIES,
    queries.budget_overrun_streaks: sql.OVERRUN_STREAKS,
    queries.peer_profile_benchmark: sql.PROFILE_BENCHMARK,
    queries.recurring_payments: sql.RECURRING_PAYMENTS,
    queries.duplicate_charges: sql.DUPLICATE_CHARGES,
    queries.top_merchants: sql.TOP_MERCHANTS,
    queries.merchants_by_category: sql.MERCHANTS_BY_CATEGORY,
    queries.net_worth_trend: sql.NET_WORTH_TREND,
    queries.cash_runway: sql.CASH_RUNWAY,
    queries.portfolio_allocation: sql.PORTFOLIO_ALLOCATION,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize(
    "query", [queries.peer_profile_benchmark, queries.portfolio_allocation]
)
def test_query_matches_sql_when_groups_span_partitions(
    spark, awkward_dir, as_if_huge, query
):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, REFERENCE_SQL[query])


def test_medians_are_exact_when_segments_span_partitions(
    spark, awkward_dir, as_if_huge
):
    marts = LiveMarts.from_folder(spark, awkward_dir)
    benchmark_df = peers.profile_benchmark(
        marts.monthly_cashflow, marts.dim_user, rows_per_task=3
    )
    assert_matches_sql(benchmark_df, awkward_dir, sql.PROFILE_BENCHMARK)


def test_top_merchants_scans_once_and_uses_window_group_limit(spark, awkward_dir):
    plan = get_physical_plan(queries.top_merchants(spark, awkward_dir))
    assert plan.count("bank_transactions.parquet") == 1
    assert "WindowGroupLimit" in plan


def test_large_burst_of_duplicate_charges_forms_single_group(spark):
    charges_df = spark.range(100_000, numPartitions=8).selectExpr(
        "id AS transaction_id",
        "1L AS account_id",
        "1L AS merchant_id",
        "2.50 AS amount",
        "'USD' AS currency",
        "'debit' AS direction",
        "timestamp_seconds(id DIV 10) AS txn_ts",
    )
    (duplicate_group,) = records(payments.duplicate_charges(charges_df))
    assert (duplicate_group["first_transaction_id"], duplicate_group["charges"]) == (
        0,
        100_000,
    )
    assert str(duplicate_group["excess_amount"]) == "249997.50"


def test_approx_spend_quantiles_are_within_rank_error(spark, data_dir):
    expected_groups = run_sql(data_dir, sql.PEER_SPEND_LISTS).to_pylist()
    actual_by_key = index_by_key(
        queries.approx_peer_spend_quantiles(spark, data_dir),
        "income_band",
        "txn_month",
        "group_id",
    )
    assert len(actual_by_key) == len(expected_groups)
    for group in expected_groups:
        row = actual_by_key[group["income_band"], group["txn_month"], group["group_id"]]
        assert row["spenders"] == len(group["spends"])
        for percentile in (25, 50, 75, 90):
            assert_approx_quantile(
                row[f"p{percentile}_spend"], group["spends"], percentile / 100, 0.01
            )


def test_active_user_counts_are_exact_at_low_cardinality(spark, data_dir):
    assert_matches_sql(
        queries.approx_active_users(spark, data_dir), data_dir, sql.EXACT_ACTIVE_USERS
    )


def test_active_user_counts_are_within_tolerance_at_high_cardinality(spark):
    month_offset = (F.col("id") % 2).cast("int")
    purchases_df = spark.range(300_000).select(
        (F.floor(F.col("id") / 2) + month_offset * 50_000).alias("user_id"),
        F.add_months(F.lit("2026-01-01"), month_offset).alias("txn_month"),
        F.lit(1).alias("group_id"),
        F.lit("debit").alias("direction"),
        F.lit("expense").alias("category_kind"),
    )
    february_row = records(peers.active_users(purchases_df).orderBy("txn_month"))[1]
    assert february_row["users_in_month"] == pytest.approx(150_000, rel=0.03)
    assert february_row["users_in_6_months"] == pytest.approx(200_000, rel=0.03)
