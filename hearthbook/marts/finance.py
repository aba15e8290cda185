"""Dimension and monthly fact tables built from the staging views.

All metrics here ignore currency and the account ``is_active`` flag.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions import money
from hearthbook.operators.lookup import join_summaries, lookup_join
from hearthbook.operators.sizing import estimate_task_count

ENRICHED_COLUMNS = (
    "transaction_id",
    "user_id",
    "account_id",
    "merchant_id",
    "txn_ts",
    "txn_date",
    "txn_month",
    "direction",
    "amount",
    "category_id",
    "category_name",
    "category_kind",
    "group_id",
    "group_name",
)
SPENDING_KEY = ("user_id", "txn_month", "group_id", "group_name")


def is_spending() -> Column:
    """Match debits in an expense category. Refunds count as neither spending nor income."""
    return (F.col("direction") == "debit") & (F.col("category_kind") == "expense")


def is_income() -> Column:
    """Match credits in an income category."""
    return (F.col("direction") == "credit") & (F.col("category_kind") == "income")


def dim_user(users: DataFrame) -> DataFrame:
    """Build the user dimension, including the attributes that define peer segments."""
    return users.drop("created_at")


def dim_category(categories: DataFrame) -> DataFrame:
    """Build the category dimension. A category's group is its parent, or itself if it has no parent."""
    categories_with_group = categories.withColumns(
        {
            "group_id": F.coalesce("parent_category_id", "category_id"),
            "is_group": F.col("parent_category_id").isNull(),
        }
    )
    return with_group_name(categories_with_group, categories).select(
        "category_id", "category_name", "kind", "group_id", "group_name", "is_group"
    )


def with_kind_and_group(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the category name, kind and ``group_id``. Rows with an unknown category are dropped."""
    group_id = F.coalesce("parent_category_id", "category_id").alias("group_id")
    category_lookup = categories.select(
        "category_id", "category_name", F.col("kind").alias("category_kind"), group_id
    )
    return transactions.join(category_lookup, "category_id")


def with_group_name(df: DataFrame, categories: DataFrame) -> DataFrame:
    group_names = categories.select(
        F.col("category_id").alias("group_id"),
        F.col("category_name").alias("group_name"),
    )
    return df.join(group_names, "group_id", "left")


def enrich_transactions(
    transactions: DataFrame, accounts: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add the user, category and group to each transaction, dropping rows with an unknown account or category."""
    account_owners = accounts.select("account_id", "user_id")
    user_txns = lookup_join(
        transactions, account_owners, ["account_id"], spread_by="transaction_id"
    )
    return with_group_name(
        with_kind_and_group(user_txns, categories), categories
    ).select(*ENRICHED_COLUMNS)


def sum_per_user(
    df: DataFrame,
    accounts: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Sum ``measures`` by user and ``keys``. Rows with an unknown account are dropped.

    Pre-aggregating by account avoids shuffling raw rows and keeps high-volume accounts from skewing the join.
    Set ``num_partitions`` when there are nearly as many groups as input rows. The data is then repartitioned before
    each aggregation and for the join between them, which bounds the aggregation state held by each task.
    """
    amounts = df.select(
        "account_id", *keys, *[expr.alias(name) for name, expr in measures.items()]
    )
    dtypes = dict(amounts.dtypes)
    split_cols = {
        name: (f"{name}_upper", f"{name}_lower")
        for name in measures
        if dtypes[name] == money.AMOUNT_TYPE
    }
    sum_inputs = {name: F.col(name) for name in measures if name not in split_cols}
    for name, part_names in split_cols.items():
        sum_inputs.update(zip(part_names, money.split_cents(F.col(name))))

    def sum_by(
        input_df: DataFrame, id_col: str, partition_cols: Sequence[str]
    ) -> DataFrame:
        partitioned = (
            input_df.repartition(num_partitions, id_col, *partition_cols)
            if num_partitions
            else input_df
        )
        return partitioned.groupBy(id_col, *keys).agg(
            *[F.sum(name).alias(name) for name in sum_inputs]
        )

    account_owners = accounts.select("account_id", "user_id")
    if num_partitions:
        # Unless this side is broadcast, the join shuffles the account sums into at least as many partitions.
        account_owners = account_owners.repartition(num_partitions, "account_id")
    account_sums = sum_by(amounts.withColumns(sum_inputs), "account_id", keys).join(
        account_owners, "account_id"
    )
    totals = {
        name: money.combine_cents(*map(F.col, part_names))
        for name, part_names in split_cols.items()
    }
    return (
        sum_by(account_sums, "user_id", keys[:1])
        .withColumns(totals)
        .select("user_id", *keys, *measures)
    )


def cashflow_amounts() -> dict[str, Column]:
    """Return expressions for a transaction's contribution to total income and total spend."""
    return {
        "total_income": F.when(is_income(), F.col("amount")),
        "total_spend": F.when(is_spending(), F.col("amount")),
    }


def monthly_spending(
    transactions: DataFrame,
    accounts: DataFrame,
    categories: DataFrame,
    counted_by: str | None = None,
) -> DataFrame:
    """Aggregate spending by user, month and category group.

    ``counted_by`` names a column holding each row's contribution to ``txn_count``, such as -1 for a reversal.
    """
    purchases = with_kind_and_group(transactions, categories).filter(is_spending())
    measures = {
        "total_spend": F.col("amount"),
        "txn_count": F.col(counted_by) if counted_by else F.lit(1),
    }
    return _format_spending(
        sum_per_user(purchases, accounts, ["txn_month", "group_id"], measures),
        categories,
    )


def monthly_cashflow(
    transactions: DataFrame, accounts: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate income, spend and net cashflow by user and month. Months with only refunds get zeros."""
    categorized = with_kind_and_group(transactions, categories)
    return _format_cashflow(
        sum_per_user(categorized, accounts, ["txn_month"], cashflow_amounts())
    )


def monthly_activity(
    transactions: DataFrame, accounts: DataFrame, categories: DataFrame
) -> DataFrame:
    """Pre-aggregate by user, month and group, for callers that need both the spending and cashflow marts."""
    measures = cashflow_amounts() | {
        "txn_count": F.when(is_spending(), 1),
        "postings": F.lit(1),
    }
    categorized = with_kind_and_group(transactions, categories)
    return sum_per_user(
        categorized,
        accounts,
        ["txn_month", "group_id"],
        measures,
        estimate_task_count(transactions),
    )


def spending_from_activity(activity: DataFrame, categories: DataFrame) -> DataFrame:
    """Derive :func:`monthly_spending` from the output of :func:`monthly_activity`."""
    return _format_spending(activity.filter("txn_count > 0"), categories)


def cashflow_from_partial_sums(partial_sums: DataFrame) -> DataFrame:
    """Derive :func:`monthly_cashflow` from partial sums of income and spend, such as :func:`monthly_activity`."""
    totals = [F.sum(name).alias(name) for name in ("total_income", "total_spend")]
    return _format_cashflow(partial_sums.groupBy("user_id", "txn_month").agg(*totals))


def net_worth_monthly(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sum all balance snapshots by user and month. Credit card debt is negative.

    Each account has at most one snapshot per day, so no account can skew the join.
    """
    return (
        balances.join(accounts.select("account_id", "user_id"), "account_id")
        .groupBy("user_id", "balance_month")
        .agg(money.as_money(F.sum("balance")).alias("net_worth"))
    )


def budget_variance(
    budgets: DataFrame, spending: DataFrame, near: Decimal = money.NEAR_LIMIT_RATIO
) -> DataFrame:
    """Compare each budget with actual spend for the same user, group and month.

    Spending is keyed by group and month start, so budgets on a leaf category or dated mid-month get zero spend.
    """
    actuals = spending.select(
        "user_id", "group_id", F.col("txn_month").alias("period_month"), "total_spend"
    )
    joined = budgets.withColumnRenamed("category_id", "group_id").join(
        actuals, ["user_id", "group_id", "period_month"], "left"
    )
    actual = money.coalesce_zero("total_spend")
    limit = F.col("limit_amount")
    return joined.select(
        "budget_id",
        "user_id",
        "group_id",
        "period_month",
        "limit_amount",
        actual.alias("actual_spend"),
        money.as_money(actual - limit).alias("variance"),
        money.percent_of(actual, limit).alias("pct_of_limit"),
        money.budget_status(actual, limit, near).alias("status"),
        (actual > limit).alias("over_budget"),
    )


def peer_comparison(
    cashflow: DataFrame, users: DataFrame, segment: Sequence[str] = ("income_band",)
) -> DataFrame:
    """Compare each user's monthly spend with the mean of their segment, which includes the user.

    A window partitioned by segment would put a third of all users in one task. Instead, each segment is
    aggregated to a sum and a count, which are joined back. Comparing ``spend * count`` with the sum
    avoids rounding the mean first, so each metric is rounded only once.
    """
    peer_keys = [*segment, "txn_month"]
    user_spend = cashflow.select("user_id", "txn_month", "total_spend").join(
        users.select("user_id", *segment), "user_id"
    )
    peer_totals = user_spend.groupBy(*peer_keys).agg(
        F.sum("total_spend").alias("peer_sum"), F.count("*").alias("peers")
    )
    peer_sum = F.col("peer_sum")
    peer_count = F.col("peers")
    scaled_spend = F.col("total_spend") * peer_count
    return join_summaries(
        user_spend, peer_totals, peer_keys, spread_by="user_id"
    ).select(
        "user_id",
        *peer_keys,
        "total_spend",
        money.exact_ratio(peer_sum, peer_count, 2).alias("peer_avg_spend"),
        money.exact_ratio(scaled_spend - peer_sum, peer_count, 2).alias(
            "spend_vs_peer"
        ),
        money.percent_of(scaled_spend, peer_sum).alias("pct_of_peer"),
    )


def _format_spending(totals: DataFrame, categories: DataFrame) -> DataFrame:
    total_spend = money.as_money(F.col("total_spend")).alias("total_spend")
    return with_group_name(totals, categories).select(
        *SPENDING_KEY, total_spend, "txn_count"
    )


def _format_cashflow(totals: DataFrame) -> DataFrame:
    income = money.coalesce_zero("total_income")
    spend = money.coalesce_zero("total_spend")
    net = money.as_money(income - spend).alias("net_cashflow")
    return totals.select(
        "user_id",
        "txn_month",
        income.alias("total_income"),
        spend.alias("total_spend"),
        net,
    )
