"""DuckDB SQL equivalents of the data quality checks, used as a reference implementation in tests."""

from collections.abc import Iterable, Mapping

from hearthbook.marts import sql as marts
from hearthbook.quality.checks import (
    AcceptedValues,
    Check,
    Grain,
    NotNull,
    Relationship,
    Unique,
)
from hearthbook.quality.suites import ALL_CHECKS, MART_CHECKS

MISSING_FEED_VALUES = " UNION ALL ".join(
    f"""
    SELECT feed_id, '{column}' AS column_name, count(*) AS row_count
    FROM transaction_feed WHERE {column} IS NULL GROUP BY feed_id
    """
    for column in [
        "transaction_id",
        "account_id",
        "txn_ts",
        "amount",
        "direction",
        "category_id",
    ]
)

DUPLICATE_IDS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS repeated_value,
           count({column}) AS row_count
    FROM {table} GROUP BY {column} HAVING row_count > 1
    """
    for table, column in [
        ("transaction_feed", "transaction_id"),
        ("model_calls", "call_id"),
        ("bank_transactions", "transaction_id"),
    ]
)

DUPLICATE_INSIGHTS = """
SELECT user_id, insight_type, period_month, count(*) AS row_count
FROM insights GROUP BY ALL HAVING row_count > 1
"""

UNACCEPTED_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS bad_value, count(*) AS row_count
    FROM {table} WHERE {column} NOT IN {accepted_values} GROUP BY {column}
    """
    for table, column, accepted_values in [
        ("transaction_feed", "direction", ("debit", "credit")),
        ("bank_transactions", "direction", ("debit", "credit")),
        ("users", "income_band", ("low", "mid", "high")),
        (
            "users",
            "employment_status",
            ("employed", "self_employed", "student", "retired"),
        ),
    ]
)

MISSING_PARENTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(*) AS row_count
    FROM {table} ANTI JOIN {parent_table} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}
    """
    for table, column, parent_table in [
        ("transaction_feed", "account_id", "accounts"),
        ("transaction_feed", "category_id", "categories"),
        ("transaction_feed", "merchant_id", "merchants"),
        ("bank_transactions", "account_id", "accounts"),
        ("insights", "user_id", "users"),
        ("model_calls", "user_id", "users"),
    ]
)


def build_check_report_sql(
    checks: Iterable[Check], cte_queries: Mapping[str, str]
) -> str:
    """Build the report query for a check suite. ``cte_queries`` maps each derived table to its SQL."""
    ctes = ", ".join(
        f"{name} AS MATERIALIZED ({query})" for name, query in cte_queries.items()
    )
    results_sql = " UNION ALL ".join(f"""
        SELECT '{check.table}' AS table_name, '{check.column}' AS column_name, '{check.name}' AS check_name,
               (SELECT count(*) FROM {check.table}) AS rows_checked,
               (SELECT count(*) FROM ({_build_failures_sql(check)})) AS failures
        """ for check in checks)
    return f"WITH {ctes} SELECT *, failures = 0 AS passed FROM ({results_sql})"


def _build_failures_sql(check: Check) -> str:
    match check:
        case NotNull(table, column):
            return f"SELECT 1 FROM {table} WHERE {column} IS NULL"
        case Unique(table, column):
            return f"SELECT 1 FROM {table} GROUP BY {column} HAVING count({column}) > 1"
        case Grain(table, columns):
            return f"SELECT 1 FROM {table} GROUP BY {columns} HAVING count(*) > 1"
        case AcceptedValues(table, column, accepted_values):
            return f"SELECT DISTINCT {column} FROM {table} WHERE {column} NOT IN {accepted_values}"
        case Relationship(table, column, parent_table, parent_key):
            anti_join = f"{table} child ANTI JOIN {parent_table} parent ON child.{column} = parent.{parent_key}"
            return f"SELECT 1 FROM {anti_join} WHERE child.{column} IS NOT NULL"
    raise TypeError(f"no SQL for {check}")


STAGING_VIEWS = {
    "stg_users": marts.STAGED_USERS,
    "stg_categories": marts.STAGED_CATEGORIES,
    "stg_merchants": marts.STAGED_MERCHANTS,
    "stg_accounts": marts.STAGED_ACCOUNTS,
    "stg_transactions": marts.STAGED_TRANSACTIONS,
    "stg_budgets": marts.STAGED_BUDGETS,
    "stg_account_balances": marts.STAGED_BALANCES,
    "stg_holdings": marts.STAGED_HOLDINGS,
}
MARTS = {
    "dim_user": marts.DIM_USER,
    "dim_category": marts.DIM_CATEGORY,
    "monthly_spending": marts.MONTHLY_SPENDING,
    "monthly_cashflow": marts.MONTHLY_CASHFLOW,
    "budget_variance": marts.BUDGET_VARIANCE,
    "net_worth_monthly": marts.NET_WORTH_MONTHLY,
    "peer_comparison": marts.PEER_COMPARISON,
    "user_context": marts.USER_CONTEXT,
    "insights_view": "SELECT * FROM insights",
}

MART_CHECK_REPORT = build_check_report_sql(MART_CHECKS, MARTS)
FULL_CHECK_REPORT = build_check_report_sql(ALL_CHECKS, STAGING_VIEWS | MARTS)
