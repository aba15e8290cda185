"""Build the per-user summary row that serves as the complete LLM context for that user.

Every input is a monthly mart, so a user has at most one row per month and category group regardless
of transaction volume. This bounds the size of every window partition and collected array below.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.arrays import collect_ordered_list
from hearthbook.functions.money import as_money

RECENT_ROWS = 6

CONTEXT_COLUMNS = (
    "user_id",
    "income_band",
    "latest_month",
    "last_month_income",
    "last_month_spend",
    "last_month_net",
    "top_category",
    "top_category_spend",
    "over_budget_count",
    "over_budget_categories",
    "net_worth_latest",
    "net_worth_6m_ago",
    "net_worth_6m_change",
    "peer_avg_spend",
    "pct_of_peer",
    "monthly_spend_6m",
    "category_breakdown",
)


def latest_month(df: DataFrame, month_col: str = "txn_month") -> Column:
    """Return the latest month across all users, or null if there are no rows.

    The value is computed eagerly and returned as a literal so that filters on it can be pushed down to scans.
    """
    (epoch_days,) = df.agg(F.unix_date(F.max(month_col))).first()
    return F.date_from_unix_date(F.lit(epoch_days))


def spend_desc_order() -> list[Column]:
    """Return the sort keys for a user's category groups: spend descending, then group ID."""
    return [-F.col("total_spend"), F.col("group_id")]


def last_month_columns() -> list[Column]:
    """Return the cashflow metrics aliased to the ``last_month_*`` names used in summaries."""
    return [
        F.col("total_income").alias("last_month_income"),
        F.col("total_spend").alias("last_month_spend"),
        F.col("net_cashflow").alias("last_month_net"),
    ]


def top_category(spending: DataFrame, month: Column) -> DataFrame:
    """Return each user's highest-spend category group for the given month."""
    group_struct = F.struct(
        "group_id",
        F.col("group_name").alias("top_category"),
        F.col("total_spend").alias("top_category_spend"),
    )
    return (
        spending.filter(F.col("txn_month") == month)
        .groupBy("user_id")
        .agg(F.min_by(group_struct, F.struct(*spend_desc_order())).alias("top"))
        .select("user_id", "top.*")
    )


def category_breakdown(spending: DataFrame, month: Column) -> DataFrame:
    """Return each user's spend by category group for the given month, in descending order of spend."""
    entry = F.struct(
        F.col("group_name").alias("category"), F.col("total_spend").alias("spend")
    )
    return (
        spending.filter(F.col("txn_month") == month)
        .groupBy("user_id")
        .agg(
            collect_ordered_list(entry, spend_desc_order()).alias("category_breakdown")
        )
    )


def over_budget_summary(
    variance: DataFrame, dim_category: DataFrame, month: Column
) -> DataFrame:
    """Count each user's exceeded budgets for the given month and list their group names (null if none)."""
    group_names = dim_category.select(
        F.col("category_id").alias("group_id"), "group_name"
    )
    group_name = F.col("group_name")
    is_over_budget = F.col("over_budget")
    exceeded_count = F.count_if(is_over_budget)
    exceeded_names = collect_ordered_list(
        group_name, [group_name.isNull(), group_name], where=is_over_budget
    )
    budgets = variance.filter(F.col("period_month") == month)
    return (
        budgets.join(group_names, "group_id", "left")
        .groupBy("user_id")
        .agg(
            exceeded_count.alias("over_budget_count"),
            F.when(exceeded_count > 0, exceeded_names).alias("over_budget_categories"),
        )
    )


def net_worth_change(net_worth: DataFrame, num_rows: int = RECENT_ROWS) -> DataFrame:
    """Compare each user's latest net worth with their sixth-latest by default, counting rows, not calendar months."""
    latest, baseline = (
        F.max(F.when(F.col("recency") == rank, F.col("net_worth")))
        for rank in (1, num_rows)
    )
    return (
        _get_latest_rows(net_worth, "balance_month", num_rows)
        .groupBy("user_id")
        .agg(
            latest.alias("net_worth_latest"),
            baseline.alias("net_worth_6m_ago"),
            as_money(latest - baseline).alias("net_worth_6m_change"),
        )
    )


def spend_series(cashflow: DataFrame, num_rows: int = RECENT_ROWS) -> DataFrame:
    """Return each user's latest ``num_rows`` monthly spend totals, oldest first. Missing months are skipped."""
    point = F.struct(
        F.col("txn_month").alias("month"), F.col("total_spend").alias("spend")
    )
    return (
        _get_latest_rows(cashflow, "txn_month", num_rows)
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(point)).alias("monthly_spend_6m"))
    )


def user_context(
    dim_user: DataFrame,
    dim_category: DataFrame,
    spending: DataFrame,
    cashflow: DataFrame,
    variance: DataFrame,
    net_worth: DataFrame,
    peers: DataFrame,
    month: Column | None = None,
) -> DataFrame:
    """Build one context row per user for ``month``, which defaults to the latest month with any activity.

    Users with no activity in that month get nulls for its metrics. Their net worth and spending trend
    are still populated, since those are based on each user's own latest rows.
    """
    month = latest_month(cashflow) if month is None else month
    in_month = F.col("txn_month") == month
    metric_dfs = [
        cashflow.filter(in_month).select("user_id", *last_month_columns()),
        peers.filter(in_month).select("user_id", "peer_avg_spend", "pct_of_peer"),
        category_breakdown(spending, month),
        over_budget_summary(variance, dim_category, month),
        net_worth_change(net_worth),
        spend_series(cashflow),
    ]
    context = dim_user.select("user_id", "income_band")
    for metric_df in metric_dfs:
        context = context.join(metric_df, "user_id", "left")

    top_entry = F.get("category_breakdown", 0)
    derived_cols = {
        "latest_month": month,
        "top_category": top_entry["category"],
        "top_category_spend": top_entry["spend"],
        "over_budget_count": F.coalesce("over_budget_count", F.lit(0)),
    }
    return context.withColumns(derived_cols).select(*CONTEXT_COLUMNS)


def _get_latest_rows(df: DataFrame, month: str, num_rows: int) -> DataFrame:
    recency_window = Window.partitionBy("user_id").orderBy(F.desc(month))
    return df.withColumn("recency", F.row_number().over(recency_window)).filter(
        F.col("recency") <= num_rows
    )
