"""Build order for the mart tables. Each stage reads staging views or marts materialized by earlier stages."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from hearthbook.marts import context, finance
from hearthbook.marts.warehouse import FINANCE_MARTS
from hearthbook.sources.tables import Tables


class MartSpec(NamedTuple):
    """A mart's name, its transformation function and its input views or marts."""

    name: str
    function: Callable[..., DataFrame]
    inputs: Sequence[str]

    def plan(self, tables: Tables) -> DataFrame:
        return self.function(*[tables[name] for name in self.inputs])


_TRANSACTION_INPUTS = ("stg_transactions", "stg_accounts", "stg_categories")

# Marts within a stage do not depend on each other, so they can be built in parallel.
STAGES = (
    (
        MartSpec("dim_user", finance.dim_user, ["stg_users"]),
        MartSpec("dim_category", finance.dim_category, ["stg_categories"]),
        MartSpec("monthly_spending", finance.monthly_spending, _TRANSACTION_INPUTS),
        MartSpec("monthly_cashflow", finance.monthly_cashflow, _TRANSACTION_INPUTS),
        MartSpec(
            "net_worth_monthly",
            finance.net_worth_monthly,
            ["stg_account_balances", "stg_accounts"],
        ),
    ),
    (
        MartSpec(
            "budget_variance",
            finance.budget_variance,
            ["stg_budgets", "monthly_spending"],
        ),
        MartSpec(
            "peer_comparison",
            finance.peer_comparison,
            ["monthly_cashflow", "stg_users"],
        ),
    ),
    (MartSpec("user_context", context.user_context, FINANCE_MARTS),),
)
