"""Data quality checks on a directory of source tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.marts.build import STAGES
from hearthbook.marts.staging import STAGING_SOURCES, staging_view, staging_views
from hearthbook.marts.warehouse import MART_TABLES
from hearthbook.operators.compose import create_report_df, run_concurrently, union_all
from hearthbook.quality import constraints
from hearthbook.quality.checks import (
    AcceptedValues,
    Check,
    Relationship,
    Unique,
    find_missing_values,
    find_duplicates,
)
from hearthbook.quality.suites import run_declared_checks
from hearthbook.sources.schemas import (
    CORE_TABLES,
    DIRECTIONS,
    EMPLOYMENT_STATUSES,
    INCOME_BANDS,
)
from hearthbook.sources.scratch import materialize
from hearthbook.sources.tables import SourceFolder, Tables


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed records with nulls in required columns, by column."""
    required_columns = [
        "transaction_id",
        "account_id",
        "txn_ts",
        "amount",
        "direction",
        "category_id",
    ]
    return find_missing_values(
        SourceFolder(spark, data_dir)["transaction_feed"], "feed_id", required_columns
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs in the transaction feed, model calls and stored transactions."""
    checks = [
        Unique("transaction_feed", "transaction_id"),
        Unique("model_calls", "call_id"),
        Unique("bank_transactions", "transaction_id"),
    ]
    return _find_invalid_values(SourceFolder(spark, data_dir), checks, "repeated_value")


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report (user, insight type, month) keys that have more than one insight."""
    return find_duplicates(
        SourceFolder(spark, data_dir)["insights"],
        ["user_id", "insight_type", "period_month"],
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report directions, income bands and employment statuses that are not accepted values."""
    checks = [
        AcceptedValues("transaction_feed", "direction", DIRECTIONS),
        AcceptedValues("bank_transactions", "direction", DIRECTIONS),
        AcceptedValues("users", "income_band", INCOME_BANDS),
        AcceptedValues("users", "employment_status", EMPLOYMENT_STATUSES),
    ]
    return _find_invalid_values(SourceFolder(spark, data_dir), checks, "bad_value")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report account, category, merchant and user foreign keys that have no parent row."""
    checks = [
        Relationship("transaction_feed", "account_id", "accounts", "account_id"),
        Relationship("transaction_feed", "category_id", "categories", "category_id"),
        Relationship("transaction_feed", "merchant_id", "merchants", "merchant_id"),
        Relationship("bank_transactions", "account_id", "accounts", "account_id"),
        Relationship("insights", "user_id", "users", "user_id"),
        Relationship("model_calls", "user_id", "users", "user_id"),
    ]
    return _find_invalid_values(SourceFolder(spark, data_dir), checks, "missing_id")


def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts without validating the sources or publishing, then run the 17 mart checks."""
    return run_declared_checks(
        _build_scratch_marts(spark, SourceFolder(spark, data_dir))
    ).to_frame(spark)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 71 source, staging and mart checks. Unlike a refresh, this continues after a layer fails."""
    sources = SourceFolder(spark, data_dir)
    tables = {name: sources[name] for name in CORE_TABLES} | staging_views(sources)
    return run_declared_checks(tables | _build_scratch_marts(spark, sources)).to_frame(
        spark
    )


def constraint_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the violating rows for each table and type of database constraint."""
    schema = (
        "table_name string, rule_name string, rows_checked bigint, violations bigint"
    )
    return create_report_df(spark, constraints.check_constraints(tables), schema)


def _build_scratch_marts(spark: SparkSession, sources: Tables) -> dict[str, DataFrame]:
    """Materialize the marts in scratch storage so each is computed once and reused across checks."""
    input_names = {name for stage in STAGES for mart in stage for name in mart.inputs}
    tables = {
        view: staging_view(sources, view)
        for view in STAGING_SOURCES
        if view in input_names
    }
    for stage in STAGES:
        mart_dfs = run_concurrently(
            spark, lambda mart: materialize(mart.plan(tables), mart.name), stage
        )
        tables |= {mart.name: df for mart, df in zip(stage, mart_dfs)}
    return {name: tables[name] for name in MART_TABLES} | {
        "insights_view": sources["insights"]
    }


def _find_invalid_values(
    tables: Tables, checks: Iterable[Check], value_alias: str
) -> DataFrame:
    return union_all(
        check.violations(tables).select(
            F.lit(check.table).alias("table_name"),
            F.lit(check.column).alias("column_name"),
            F.col(check.column).alias(value_alias),
            "row_count",
        )
        for check in checks
    )
