"""Serving-layer queries for the app, run for all users in one pass or for a single user.

When ``user_id`` is given, the filter is pushed down to the mart scans and an unknown user raises an error.
A known user with no data gets nulls or empty arrays.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.arrays import coalesce_empty_array, collect_ordered_list
from hearthbook.marts.context import spend_desc_order, last_month_columns
from hearthbook.operators.compose import union_all
from hearthbook.operators.sizing import estimate_task_count
from hearthbook.sources.tables import Tables

# Columns plotted on the dashboard for each fact mart: (month, item ID or None, metric).
DASHBOARD_COLUMNS = {
    "monthly_spending": ("txn_month", "group_id", "total_spend"),
    "monthly_cashflow": ("txn_month", None, "net_cashflow"),
    "budget_variance": ("period_month", "budget_id", "variance"),
    "net_worth_monthly": ("balance_month", None, "net_worth"),
    "peer_comparison": ("txn_month", None, "peer_avg_spend"),
}


class UnknownUserError(LookupError):
    """Raised when the requested user ID does not exist."""


def scope_to_user(df: DataFrame, user_id: int) -> DataFrame:
    """Filter a table to one user's rows. The caller is responsible for authorization."""
    if isinstance(user_id, bool) or not isinstance(user_id, int) or user_id < 1:
        raise ValueError(f"a user id is an integer of at least 1, not {user_id!r}")
    if "user_id" not in df.columns:
        raise ValueError("a table without a user_id column cannot be scoped to a user")
    return df.filter(F.col("user_id") == user_id)


def dashboard_rows(marts: Tables) -> DataFrame:
    """Union the five fact marts into one long-format table for use with :func:`scope_to_user`."""
    return union_all(
        marts[name].select(
            F.lit(name).alias("mart"),
            "user_id",
            F.col(month_col).alias("month"),
            (F.col(item_col) if item_col else F.lit(None))
            .cast("bigint")
            .alias("item_id"),
            F.col(metric_col).alias("figure"),
        )
        for name, (month_col, item_col, metric_col) in DASHBOARD_COLUMNS.items()
    )


def user_latest_month(cashflow: DataFrame) -> DataFrame:
    """Return the latest transaction month for each user."""
    return cashflow.groupBy("user_id").agg(F.max("txn_month").alias("latest_month"))


def user_summary(
    dim_user: DataFrame,
    cashflow: DataFrame,
    net_worth: DataFrame,
    user_id: int | None = None,
) -> DataFrame:
    """Return each user's name, income band, latest cashflow and latest net worth."""
    latest_cashflow = _get_latest_per_user(
        cashflow,
        "txn_month",
        F.col("txn_month").alias("latest_month"),
        *last_month_columns(),
    )
    latest_net_worth = _get_latest_per_user(
        net_worth, "balance_month", F.col("net_worth").alias("net_worth_latest")
    )
    users = _select_users(dim_user, user_id).select(
        "user_id", "full_name", "income_band"
    )
    return users.join(latest_cashflow, "user_id", "left").join(
        latest_net_worth, "user_id", "left"
    )


def cashflow_series(
    dim_user: DataFrame, cashflow: DataFrame, user_id: int | None = None
) -> DataFrame:
    """Return each user's full history of monthly income, spend and net cashflow, oldest first."""
    field_mapping = {
        "month": "txn_month",
        "income": "total_income",
        "spend": "total_spend",
        "net": "net_cashflow",
    }
    return _collect_series(_select_users(dim_user, user_id), cashflow, field_mapping)


def net_worth_series(
    dim_user: DataFrame, net_worth: DataFrame, user_id: int | None = None
) -> DataFrame:
    """Return each user's full monthly net worth history, oldest first."""
    field_mapping = {"month": "balance_month", "net_worth": "net_worth"}
    return _collect_series(_select_users(dim_user, user_id), net_worth, field_mapping)


def spending_breakdown(
    dim_user: DataFrame,
    cashflow: DataFrame,
    spending: DataFrame,
    user_id: int | None = None,
) -> DataFrame:
    """Return spend and transaction count by group for each user's latest active month, which may have no spending.

    When run for all users, rows are counted first to bound the join's partition size, so pass materialized marts.
    """
    entry = F.struct(
        F.col("group_name").alias("category"),
        F.col("total_spend").alias("spend"),
        "txn_count",
    )
    latest_months = user_latest_month(cashflow).withColumnRenamed(
        "latest_month", "txn_month"
    )
    users = _select_users(dim_user, user_id).select("user_id")
    join_keys = ["user_id", "txn_month"]
    user_months = users.join(latest_months, "user_id", "left")
    if user_id is None:
        num_partitions = estimate_task_count(spending.select("user_id").union(users))
        user_months = user_months.repartition(num_partitions, *join_keys)
        spending = spending.repartition(num_partitions, *join_keys)
    return (
        user_months.join(spending, join_keys, "left")
        .groupBy("user_id", F.col("txn_month").alias("month"))
        .agg(
            collect_ordered_list(
                entry, spend_desc_order(), where=F.col("group_id").isNotNull()
            ).alias("categories")
        )
    )


def latest_peer_comparison(
    dim_user: DataFrame, peers: DataFrame, user_id: int | None = None
) -> DataFrame:
    """Return each user's latest peer comparison. Users without one get nulls, including for ``income_band``."""
    comparison_cols = [
        "income_band",
        "total_spend",
        "peer_avg_spend",
        "spend_vs_peer",
        "pct_of_peer",
    ]
    latest = _get_latest_per_user(
        peers, "txn_month", F.col("txn_month").alias("month"), *comparison_cols
    )
    return (
        _select_users(dim_user, user_id)
        .select("user_id")
        .join(latest, "user_id", "left")
    )


def lookup_by_user(requests: DataFrame, user_records: DataFrame) -> DataFrame:
    """Left join the distinct non-null ``user_id`` values in ``requests`` to ``user_records`` with a ``found`` flag."""
    requested_ids = requests.select("user_id").dropna().distinct()
    joined = requested_ids.join(
        user_records.withColumn("found", F.lit(True)), "user_id", "left"
    )
    value_cols = [column for column in user_records.columns if column != "user_id"]
    return joined.select(
        "user_id", F.col("found").isNotNull().alias("found"), *value_cols
    )


def _select_users(dim_user: DataFrame, user_id: int | None) -> DataFrame:
    if user_id is None:
        return dim_user
    user = dim_user.filter(F.col("user_id") == user_id)
    if user.isEmpty():
        raise UnknownUserError(f"there is no user {user_id}")
    return user


def _get_latest_per_user(
    df: DataFrame, month_col: str, *columns: Column | str
) -> DataFrame:
    latest_row = F.max_by(F.struct(*columns), month_col).alias("newest")
    return df.groupBy("user_id").agg(latest_row).select("user_id", "newest.*")


def _collect_series(
    users: DataFrame, df: DataFrame, field_mapping: dict[str, str]
) -> DataFrame:
    point = F.struct(
        *[F.col(column).alias(name) for name, column in field_mapping.items()]
    )
    series = df.groupBy("user_id").agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )
    return users.join(series, "user_id", "left").select(
        "user_id", coalesce_empty_array("points").alias("points")
    )
