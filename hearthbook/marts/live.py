"""Marts computed on demand from the source tables, for queries that cannot wait for a refresh."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.dates import utc_midnight
from hearthbook.marts import context, finance
from hearthbook.marts.staging import staging_view
from hearthbook.sources.scratch import materialize
from hearthbook.sources.tables import SourceFolder, Tables


class LiveMarts:
    """Expose each mart as a DataFrame over the source tables, loading only the sources it needs."""

    def __init__(self, sources: Tables):
        self.sources = sources

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "LiveMarts":
        return cls(SourceFolder(spark, data_dir))

    def staged(self, view_name: str) -> DataFrame:
        return staging_view(self.sources, view_name)

    @cached_property
    def dim_user(self) -> DataFrame:
        return finance.dim_user(self.staged("stg_users"))

    @cached_property
    def dim_category(self) -> DataFrame:
        return finance.dim_category(self.staged("stg_categories"))

    @cached_property
    def enriched(self) -> DataFrame:
        return self.enrich(self.staged("stg_transactions"))

    @cached_property
    def lookups(self) -> tuple[DataFrame, DataFrame]:
        """The account and category lookup tables required by every transaction query."""
        return self.staged("stg_accounts"), self.staged("stg_categories")

    def enrich(self, transactions: DataFrame) -> DataFrame:
        return finance.enrich_transactions(transactions, *self.lookups)

    def transactions_since(self, start_date: Column) -> DataFrame:
        """Return transactions on or after a UTC date, filtering on the stored ``txn_ts`` to enable data skipping."""
        return self.staged("stg_transactions").filter(
            F.col("txn_ts") >= utc_midnight(start_date)
        )

    def enriched_since(self, start_date: Column) -> DataFrame:
        return self.enrich(self.transactions_since(start_date))

    @cached_property
    def latest_month(self) -> Column:
        """The latest month containing a transaction with a known account and category."""
        accounts, categories = self.lookups
        categorized = finance.with_kind_and_group(
            self.staged("stg_transactions"), categories
        )
        latest_per_account = categorized.groupBy("account_id").agg(
            F.max("txn_month").alias("txn_month")
        )
        return context.latest_month(
            latest_per_account.join(accounts, "account_id", "semi")
        )

    @cached_property
    def monthly_spending(self) -> DataFrame:
        return finance.monthly_spending(self.staged("stg_transactions"), *self.lookups)

    @cached_property
    def latest_spending(self) -> DataFrame:
        """The ``monthly_spending`` rows for the latest month."""
        return finance.monthly_spending(
            self.transactions_since(self.latest_month), *self.lookups
        )

    @cached_property
    def monthly_cashflow(self) -> DataFrame:
        return finance.monthly_cashflow(self.staged("stg_transactions"), *self.lookups)

    @cached_property
    def budget_variance(self) -> DataFrame:
        return finance.budget_variance(
            self.staged("stg_budgets"), self.monthly_spending
        )

    @cached_property
    def net_worth_monthly(self) -> DataFrame:
        return finance.net_worth_monthly(
            self.staged("stg_account_balances"), self.staged("stg_accounts")
        )

    @cached_property
    def peer_comparison(self) -> DataFrame:
        return finance.peer_comparison(self.stored_cashflow, self.dim_user)

    @cached_property
    def stored_cashflow(self) -> DataFrame:
        """Materialized ``monthly_cashflow``, to avoid recomputation in plans that read it multiple times."""
        return materialize(self.monthly_cashflow, "cashflow")

    @cached_property
    def user_context(self) -> DataFrame:
        """Per-user context. Cashflow needs one full scan of transactions; spending reads only the latest month."""
        cashflow = self.stored_cashflow
        month = context.latest_month(cashflow)
        spending = finance.monthly_spending(
            self.transactions_since(month), *self.lookups
        )
        return context.user_context(
            self.dim_user,
            self.dim_category,
            spending,
            cashflow,
            finance.budget_variance(self.staged("stg_budgets"), spending),
            self.net_worth_monthly,
            self.peer_comparison,
            month,
        )

    @cached_property
    def stored_activity(self) -> DataFrame:
        """Materialized monthly activity, so that spending and cashflow share a single scan of transactions."""
        return materialize(
            finance.monthly_activity(self.staged("stg_transactions"), *self.lookups),
            "activity",
        )

    def cashflow_and_spending(self) -> tuple[DataFrame, DataFrame]:
        activity = self.stored_activity
        return finance.cashflow_from_partial_sums(
            activity
        ), finance.spending_from_activity(activity, self.staged("stg_categories"))

    def finance_marts(self) -> dict[str, DataFrame]:
        """Return all seven finance marts keyed by name, as in a published warehouse, scanning transactions once."""
        cashflow, spending = self.cashflow_and_spending()
        return {
            "dim_user": self.dim_user,
            "dim_category": self.dim_category,
            "monthly_spending": spending,
            "monthly_cashflow": cashflow,
            "budget_variance": finance.budget_variance(
                self.staged("stg_budgets"), spending
            ),
            "net_worth_monthly": self.net_worth_monthly,
            "peer_comparison": finance.peer_comparison(cashflow, self.dim_user),
        }
