"""Data quality check suites for each warehouse layer."""

from hearthbook.marts.staging import STAGING_SOURCES
from hearthbook.quality.checks import (
    AcceptedValues,
    Check,
    Grain,
    NotNull,
    Relationship,
    Report,
    Unique,
    run_checks,
)
from hearthbook.sources.schemas import (
    ACCOUNT_TYPES,
    CATEGORY_KINDS,
    DIRECTIONS,
    INCOME_BANDS,
)
from hearthbook.sources.tables import Tables


def _key(table: str, column: str) -> list[Check]:
    return [NotNull(table, column), Unique(table, column)]


def _required_foreign_key(table: str, column: str, parent_table: str) -> list[Check]:
    return [NotNull(table, column), Relationship(table, column, parent_table, column)]


SOURCE_CHECKS = (
    *_key("users", "user_id"),
    *_key("users", "email"),
    AcceptedValues("users", "income_band", INCOME_BANDS),
    *_key("categories", "category_id"),
    AcceptedValues("categories", "kind", CATEGORY_KINDS),
    *_key("merchants", "merchant_id"),
    Relationship("merchants", "default_category_id", "categories", "category_id"),
    *_key("accounts", "account_id"),
    *_required_foreign_key("accounts", "user_id", "users"),
    AcceptedValues("accounts", "account_type", ACCOUNT_TYPES),
    *_key("bank_transactions", "transaction_id"),
    *_required_foreign_key("bank_transactions", "account_id", "accounts"),
    *_required_foreign_key("bank_transactions", "category_id", "categories"),
    AcceptedValues("bank_transactions", "direction", DIRECTIONS),
    *_key("budgets", "budget_id"),
    Relationship("budgets", "user_id", "users", "user_id"),
    *_required_foreign_key("account_balances", "account_id", "accounts"),
    *_key("holdings", "holding_id"),
    Relationship("holdings", "account_id", "accounts", "account_id"),
)

STAGING_CHECKS = (
    *_key("stg_users", "user_id"),
    *_key("stg_categories", "category_id"),
    *_key("stg_merchants", "merchant_id"),
    *_key("stg_accounts", "account_id"),
    *_required_foreign_key("stg_accounts", "user_id", "stg_users"),
    *_key("stg_transactions", "transaction_id"),
    *_required_foreign_key("stg_transactions", "account_id", "stg_accounts"),
    *_required_foreign_key("stg_transactions", "category_id", "stg_categories"),
    NotNull("stg_transactions", "amount"),
    AcceptedValues("stg_transactions", "direction", DIRECTIONS),
    *_key("stg_budgets", "budget_id"),
    Relationship("stg_account_balances", "account_id", "stg_accounts", "account_id"),
    *_key("stg_holdings", "holding_id"),
)

MART_CHECKS = (
    *_key("dim_user", "user_id"),
    *_key("dim_category", "category_id"),
    Grain("monthly_spending", "user_id,txn_month,group_id"),
    NotNull("monthly_spending", "total_spend"),
    Grain("monthly_cashflow", "user_id,txn_month"),
    *_key("budget_variance", "budget_id"),
    AcceptedValues("budget_variance", "status", ("over", "near", "under")),
    Grain("net_worth_monthly", "user_id,balance_month"),
    Grain("peer_comparison", "user_id,txn_month"),
    *_key("user_context", "user_id"),
    NotNull("user_context", "latest_month"),
    *_key("insights_view", "insight_id"),
)

ALL_CHECKS = SOURCE_CHECKS + STAGING_CHECKS + MART_CHECKS


def run_declared_checks(tables: Tables) -> Report:
    """Run all checks declared on the given sources, views and marts."""
    return run_checks(
        tables,
        [check for check in ALL_CHECKS if check.table in tables],
        STAGING_SOURCES,
    )
