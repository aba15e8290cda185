"""Spending, payment and wealth analyses over a folder of source tables."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.analysis import payments, peers, spending, wealth
from hearthbook.marts.finance import monthly_cashflow
from hearthbook.marts.live import LiveMarts
from hearthbook.sources.tables import SourceFolder


def spend_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's category groups by month-over-month spend change in the latest month."""
    marts = LiveMarts.from_folder(spark, data_dir)
    return spending.spend_changes(marts.enriched, marts.latest_month)


def spending_anomalies(
    spark: SparkSession, data_dir: str, factor: int | Decimal = 2
) -> DataFrame:
    """Find months in which a user's spending spikes relative to their own trend or their peers."""
    return spending.spending_anomalies(
        LiveMarts.from_folder(spark, data_dir).peer_comparison, factor
    )


def budget_overrun_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find budgets that users exceeded in consecutive months."""
    marts = LiveMarts.from_folder(spark, data_dir)
    return spending.overrun_streaks(marts.budget_variance, marts.latest_month)


def peer_profile_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's monthly spend with peers in the same income and age band."""
    marts = LiveMarts.from_folder(spark, data_dir)
    return peers.profile_benchmark(marts.monthly_cashflow, marts.dim_user)


def approx_peer_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate spend quantiles per income band, month and category group."""
    marts = LiveMarts.from_folder(spark, data_dir)
    return peers.spend_quantiles(marts.monthly_spending, marts.dim_user)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users spending in each category group, per month and over the trailing six months."""
    return peers.active_users(LiveMarts.from_folder(spark, data_dir).enriched)


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's subscriptions and other recurring payments."""
    return payments.recurring_payments(LiveMarts.from_folder(spark, data_dir).enriched)


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges that were probably posted more than once."""
    return payments.duplicate_charges(
        SourceFolder(spark, data_dir)["bank_transactions"]
    )


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five merchants by spend per category group and month."""
    marts = LiveMarts.from_folder(spark, data_dir)
    return payments.top_merchants(marts.enriched, marts.staged("stg_merchants"))


def merchants_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leaf category with the merchants that default to it."""
    marts = LiveMarts.from_folder(spark, data_dir)
    return payments.merchants_by_category(
        marts.staged("stg_categories"), marts.staged("stg_merchants")
    )


def net_worth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six months of each user's cash, card debt and investments, forward-filling missing snapshots."""
    marts = LiveMarts.from_folder(spark, data_dir)
    return wealth.net_worth_trend(
        marts.staged("stg_account_balances"), marts.staged("stg_accounts")
    )


def cash_runway(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """Compute each recently active user's savings rate and the months of spending that their cash covers."""
    marts = LiveMarts.from_folder(spark, data_dir)
    recent = monthly_cashflow(
        marts.transactions_since(F.add_months(marts.latest_month, 1 - months)),
        *marts.lookups
    )
    return wealth.cash_runway(
        marts.staged("stg_account_balances"), marts.staged("stg_accounts"), recent
    )


def portfolio_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's current investments by asset class."""
    sources = SourceFolder(spark, data_dir)
    return wealth.portfolio_allocation(sources["holdings"], sources["accounts"])
