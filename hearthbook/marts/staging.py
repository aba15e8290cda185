"""Staging views that rename and derive source columns for the marts. No rows are filtered or cleaned here."""

from pyspark.sql import DataFrame

from hearthbook.functions.dates import month_start, utc_date, utc_month
from hearthbook.sources.schemas import SCHEMAS
from hearthbook.sources.tables import Tables, get_table_sql

# Maps each staging view to its source table.
STAGING_SOURCES = {
    "stg_users": "users",
    "stg_categories": "categories",
    "stg_merchants": "merchants",
    "stg_accounts": "accounts",
    "stg_transactions": "bank_transactions",
    "stg_budgets": "budgets",
    "stg_account_balances": "account_balances",
    "stg_holdings": "holdings",
}


def stage_categories(categories: DataFrame) -> DataFrame:
    return categories.withColumnRenamed("name", "category_name")


def stage_merchants(merchants: DataFrame) -> DataFrame:
    return merchants.withColumnRenamed("name", "merchant_name")


def stage_transactions(transactions: DataFrame) -> DataFrame:
    """Add the UTC date and month of each transaction."""
    return transactions.withColumns(
        {"txn_date": utc_date("txn_ts"), "txn_month": utc_month("txn_ts")}
    )


def stage_balances(balances: DataFrame) -> DataFrame:
    return balances.withColumn("balance_month", month_start("as_of_date"))


_TRANSFORMS = {
    "stg_categories": stage_categories,
    "stg_merchants": stage_merchants,
    "stg_transactions": stage_transactions,
    "stg_account_balances": stage_balances,
}
# SQL equivalents of the transforms above, used to define catalog views.
_UTC_DATE_SQL = "date_from_unix_date(int(floor(unix_seconds(txn_ts) / 86400)))"
_RENAMED_COLUMNS = {"stg_categories": "category_name", "stg_merchants": "merchant_name"}
_DERIVED_COLUMNS = {
    "stg_transactions": [
        f"{_UTC_DATE_SQL} AS txn_date",
        f"trunc({_UTC_DATE_SQL}, 'month') AS txn_month",
    ],
    "stg_account_balances": ["trunc(as_of_date, 'month') AS balance_month"],
}


def staging_view(sources: Tables, view: str) -> DataFrame:
    """Select the source table's schema columns and apply the view's renames and derived columns."""
    source = STAGING_SOURCES[view]
    df = sources[source].select(*SCHEMAS[source])
    return _TRANSFORMS[view](df) if view in _TRANSFORMS else df


def staging_views(sources: Tables) -> dict[str, DataFrame]:
    return {view: staging_view(sources, view) for view in STAGING_SOURCES}


def staging_query(sources: Tables, view: str) -> str | None:
    """Return session-independent SQL for :func:`staging_view`, or None if the source is not a stored table."""
    source = STAGING_SOURCES[view]
    if (source_sql := get_table_sql(sources, source)) is None:
        return None
    columns = [
        f"name AS {_RENAMED_COLUMNS[view]}" if column == "name" else column
        for column in SCHEMAS[source]
    ]
    return f"SELECT {', '.join(columns + _DERIVED_COLUMNS.get(view, []))} FROM ({source_sql})"
