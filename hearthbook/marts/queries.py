"""Warehouse query entry points over a directory of source tables.

Queries that build a mart publish it to ``target``, overwriting the existing table, and return the published
table. If no target is given, they publish to temporary storage that lasts for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.text import compact_json
from hearthbook.marts import context, finance, serving
from hearthbook.marts.live import LiveMarts
from hearthbook.marts.staging import staging_view, staging_views
from hearthbook.marts.warehouse import Warehouse, sql_name
from hearthbook.operators.compose import union_all
from hearthbook.sources.scratch import scratch_folder
from hearthbook.sources.tables import SourceFolder

_PERIOD_COLUMNS = {"txn_month", "balance_month", "period_month"}


def publish_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the eight staging views as temp views and return each one's columns, row count and period stats."""
    views = staging_views(SourceFolder(spark, data_dir))
    for name, df in views.items():
        df.createOrReplaceTempView(sql_name(name))
    return union_all(
        _describe_view(name, spark.table(sql_name(name))) for name in views
    )


def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged users."""
    return staging_view(SourceFolder(spark, data_dir), "stg_users")


def stage_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged accounts, including inactive ones."""
    return staging_view(SourceFolder(spark, data_dir), "stg_accounts")


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged transactions with their UTC date and month."""
    return staging_view(SourceFolder(spark, data_dir), "stg_transactions")


def stage_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged budgets. Mid-month dates are not truncated."""
    return staging_view(SourceFolder(spark, data_dir), "stg_budgets")


def stage_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged balance snapshots with their month."""
    return staging_view(SourceFolder(spark, data_dir), "stg_account_balances")


def stage_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged investment holdings."""
    return staging_view(SourceFolder(spark, data_dir), "stg_holdings")


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions enriched with their user, category and group."""
    return LiveMarts.from_folder(spark, data_dir).enriched


def dim_user(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the user dimension."""
    return _publish_table(
        "dim_user", LiveMarts.from_folder(spark, data_dir).dim_user, target
    )


def dim_category(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the category dimension, flattening the hierarchy to map each category to its group."""
    return _publish_table(
        "dim_category", LiveMarts.from_folder(spark, data_dir).dim_category, target
    )


def monthly_spending(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish spending by user, month and category group."""
    return _publish_table(
        "monthly_spending",
        LiveMarts.from_folder(spark, data_dir).monthly_spending,
        target,
    )


def monthly_cashflow(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish income, spend and net cashflow by user and month."""
    return _publish_table(
        "monthly_cashflow",
        LiveMarts.from_folder(spark, data_dir).monthly_cashflow,
        target,
    )


def budget_variance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish budget versus actual spend, with a status of over, near or under."""
    return _publish_table(
        "budget_variance",
        LiveMarts.from_folder(spark, data_dir).budget_variance,
        target,
    )


def net_worth_monthly(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish net worth by user and month."""
    return _publish_table(
        "net_worth_monthly",
        LiveMarts.from_folder(spark, data_dir).net_worth_monthly,
        target,
    )


def peer_comparison(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each user's monthly spend compared with the mean of their income band."""
    return _publish_table(
        "peer_comparison",
        LiveMarts.from_folder(spark, data_dir).peer_comparison,
        target,
    )


def user_context(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish one LLM context row per user."""
    return _publish_table(
        "user_context", LiveMarts.from_folder(spark, data_dir).user_context, target
    )


def latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month with any user activity, which is the reporting month for insights."""
    return LiveMarts.from_folder(spark, data_dir).monthly_cashflow.agg(
        F.max("txn_month").alias("latest_month")
    )


def user_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest transaction month for each account owner."""
    return serving.user_latest_month(
        LiveMarts.from_folder(spark, data_dir).monthly_cashflow
    )


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's highest-spend category group in the latest month."""
    marts = LiveMarts.from_folder(spark, data_dir)
    return context.top_category(marts.latest_spending, marts.latest_month)


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's spend by category group in the latest month, as both an array and JSON."""
    marts = LiveMarts.from_folder(spark, data_dir)
    breakdown = context.category_breakdown(marts.latest_spending, marts.latest_month)
    return breakdown.withColumn("breakdown_json", compact_json("category_breakdown"))


def over_budget_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and group names of the budgets each user exceeded in the latest month."""
    marts = LiveMarts.from_folder(spark, data_dir)
    variance = finance.budget_variance(
        marts.staged("stg_budgets"), marts.latest_spending
    )
    return context.over_budget_summary(variance, marts.dim_category, marts.latest_month)


def net_worth_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest net worth and its change over their last six monthly values."""
    return context.net_worth_change(
        LiveMarts.from_folder(spark, data_dir).net_worth_monthly
    )


def spend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's six most recent monthly spend totals."""
    return context.spend_series(LiveMarts.from_folder(spark, data_dir).monthly_cashflow)


def user_summary(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return the name, income band, latest cashflow and latest net worth for one or all users."""
    marts = LiveMarts.from_folder(spark, data_dir)
    return serving.user_summary(
        marts.dim_user, marts.monthly_cashflow, marts.net_worth_monthly, user_id
    )


def cashflow_series(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return the full monthly cashflow history for one or all users."""
    marts = LiveMarts.from_folder(spark, data_dir)
    return serving.cashflow_series(marts.dim_user, marts.monthly_cashflow, user_id)


def spending_breakdown(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return spend by category group in the user's latest active month, for one or all users."""
    marts = LiveMarts.from_folder(spark, data_dir)
    return serving.spending_breakdown(
        marts.dim_user, *marts.cashflow_and_spending(), user_id
    )


def net_worth_series(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return the full monthly net worth history for one or all users."""
    marts = LiveMarts.from_folder(spark, data_dir)
    return serving.net_worth_series(marts.dim_user, marts.net_worth_monthly, user_id)


def latest_peer_comparison(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return the latest income band peer comparison for one or all users."""
    marts = LiveMarts.from_folder(spark, data_dir)
    return serving.latest_peer_comparison(
        marts.dim_user, marts.peer_comparison, user_id
    )


def lookup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the users referenced in model calls, distinguishing unknown users from users with no data."""
    marts = LiveMarts.from_folder(spark, data_dir)
    latest_months = serving.user_latest_month(marts.stored_cashflow).toDF(
        "user_id", "own_latest_month"
    )
    metrics = marts.user_context.select(
        "user_id",
        "latest_month",
        "last_month_spend",
        "over_budget_count",
        "net_worth_latest",
    )
    profiles = (
        marts.dim_user.select("user_id", "full_name", "income_band")
        .join(latest_months, "user_id", "left")
        .join(metrics, "user_id")
    )
    return serving.lookup_by_user(marts.sources["model_calls"], profiles)


def lookup_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full context row and a ``found`` flag for each user referenced in model calls."""
    marts = LiveMarts.from_folder(spark, data_dir)
    return serving.lookup_by_user(marts.sources["model_calls"], marts.user_context)


def scope_to_user(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return one user's rows from every fact mart, defaulting to the user with the most transactions."""
    marts = LiveMarts.from_folder(spark, data_dir)
    dashboard = serving.dashboard_rows(marts.finance_marts())
    if user_id is None:
        activity_by_user = marts.stored_activity.filter(F.col("user_id") >= 1).groupBy(
            "user_id"
        )
        most_active_user = (
            activity_by_user.agg(F.sum("postings").alias("postings"))
            .orderBy(F.desc("postings"), "user_id")
            .first()
        )
        if most_active_user is None:
            return dashboard.limit(0)
        user_id = most_active_user.user_id
    return serving.scope_to_user(dashboard, user_id)


def _publish_table(name: str, df: DataFrame, target: str | None) -> DataFrame:
    spark = df.sparkSession
    return Warehouse(spark, target or scratch_folder(spark, "warehouse")).publish_table(
        name, df
    )


def _describe_view(name: str, view: DataFrame) -> DataFrame:
    metadata_cols = [
        F.lit(name).alias("view_name"),
        F.lit(sorted(view.columns)).alias("column_names"),
    ]
    period_col = next(iter(_PERIOD_COLUMNS.intersection(view.columns)), None)
    return view.agg(
        *metadata_cols,
        F.count("*").alias("row_count"),
        (F.count_distinct(period_col) if period_col else F.lit(None))
        .cast("bigint")
        .alias("period_count"),
        (F.max(period_col) if period_col else F.lit(None))
        .cast("date")
        .alias("last_period"),
    )
