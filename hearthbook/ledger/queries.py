"""Ledger queries over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from hearthbook.ledger import holdings, planning
from hearthbook.marts.live import LiveMarts
from hearthbook.sources.published import TableLayout, TableSet
from hearthbook.sources.scratch import scratch_folder
from hearthbook.sources.tables import SourceFolder

_LEDGER_TABLES = ("stg_accounts", "stg_transactions", "stg_account_balances")


def portfolio_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each investment account's balance from the market values of its positions."""
    return holdings.portfolio_balances(SourceFolder(spark, data_dir)["holdings"])


def allocate_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next month's budget limits for every user as fixed shares of their income."""
    marts = LiveMarts.from_folder(spark, data_dir)
    return planning.allocate_budgets(
        marts.monthly_cashflow, marts.staged("stg_categories")
    )


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user's net cashflow for the latest 24 months, including months with no activity."""
    marts = LiveMarts.from_folder(spark, data_dir)
    return planning.cashflow_calendar(
        marts.dim_user, marts.monthly_cashflow, marts.latest_month
    )
