"""Tests for reading a warehouse from a separate Spark session that shares only the catalog and storage."""

import pytest

from hearthbook.insights.log import InsightLog
from hearthbook.marts.warehouse import LAYERS, Warehouse
from hearthbook.plans.refresh import refresh_marts
from hearthbook.quality.sql import MARTS, STAGING_VIEWS
from hearthbook.sources.published import TableSet
from hearthbook.sources.tables import CombinedSources, SourceFolder
from tests.support import assert_matches_sql, get_physical_plan, parse_utc


@pytest.fixture
def served(spark, household_dir, tmp_path):
    """Return a refreshed warehouse, its insight log, and the catalog prefix for its layers."""
    sources = SourceFolder(spark, household_dir)
    prefix = f"{tmp_path.name}_"
    log = InsightLog(spark, str(tmp_path / "the log")).start_from(sources["insights"])
    warehouse = Warehouse(spark, str(tmp_path / "it's a warehouse")).use_catalog(prefix)
    refresh_marts(sources, warehouse, log)
    return warehouse, log, prefix


def test_tables_resolve_by_name_and_month_filter_prunes_partitions(
    spark, household_dir, served
):
    (warehouse, _, prefix), reader_session = served, spark.newSession()
    for name, statement in (STAGING_VIEWS | MARTS).items():
        assert_matches_sql(
            reader_session.table(f"{prefix}{LAYERS[name]}.{name}"),
            household_dir,
            statement,
        )
    for spending_df in (
        warehouse["monthly_spending"],
        reader_session.table(f"{prefix}marts.monthly_spending"),
    ):
        plan = get_physical_plan(spending_df.filter("txn_month = DATE '2026-05-01'"))
        assert "2026-05-01" in plan.partition("PartitionFilters: ")[2].partition("]")[0]


def test_catalog_tables_reflect_appends_and_rebuilds(
    spark, household_dir, tmp_path, served
):
    (warehouse, log, prefix), reader_session = served, spark.newSession()
    Warehouse(reader_session, warehouse.location).attach()
    log.append(
        log.insights().withColumnRenamed("insight_id", "request_id"),
        parse_utc("2026-06-01"),
    )
    assert [
        session.table("ai_layer_insights_view").count()
        for session in (spark, reader_session)
    ] == [2, 2]

    sources = SourceFolder(spark, household_dir)
    updated_tables = TableSet(spark, str(tmp_path / "changed"))
    updated_tables.replace(
        "bank_transactions", sources["bank_transactions"].filter("transaction_id = 1")
    )
    updated_tables.append(
        "bank_transactions", sources["bank_transactions"].filter("transaction_id = 7")
    )
    updated_tables.replace("budgets", sources["budgets"].limit(0))
    updated_tables.publish()
    sources_without_insights = {
        name: df for name, df in sources.items() if name != "insights"
    }
    refresh_marts(
        CombinedSources(updated_tables, sources_without_insights),
        Warehouse(spark, warehouse.location),
    )
    table_names = [
        "staging.stg_transactions",
        "marts.monthly_cashflow",
        "marts.budget_variance",
        "ai_layer.insights_view",
    ]
    assert [reader_session.table(prefix + name).count() for name in table_names] == [
        2,
        2,
        0,
        2,
    ]
