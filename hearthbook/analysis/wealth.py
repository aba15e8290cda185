"""Wealth analyses: net worth, cash runway and portfolio allocation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.dates import trailing_months
from hearthbook.functions.money import as_money, exact_ratio, percent_of, sum_where
from hearthbook.ledger.balances import CASH_ACCOUNT_TYPES
from hearthbook.ledger.holdings import holdings_at
from hearthbook.marts.context import latest_month
from hearthbook.operators.lookup import lookup_join


def net_worth_trend(
    snapshots: DataFrame, accounts: DataFrame, months: int = 6
) -> DataFrame:
    """Compute each user's net worth by account type over the latest months, counting each account once per month.

    A snapshot is valid until the month of the account's next snapshot. This forward-fills missing months
    and keeps only the last snapshot within a month.
    """
    month_spine = trailing_months(latest_month(snapshots, "balance_month"), months)
    account_window = Window.partitionBy("account_id").orderBy("as_of_date")
    valid_from = F.col("since")
    valid_to = F.col("until")
    valid_months = F.filter(
        month_spine,
        lambda month: (month >= valid_from) & (valid_to.isNull() | (month < valid_to)),
    )
    account_type = F.col("account_type")
    return (
        snapshots.withColumnRenamed("balance_month", "since")
        .withColumn("until", F.lead("since").over(account_window))
        .withColumn("balance_month", F.explode(valid_months))
        .join(accounts, "account_id")
        .groupBy("user_id", "balance_month")
        .agg(
            sum_where(account_type.isin(*CASH_ACCOUNT_TYPES), "balance").alias("cash"),
            sum_where(account_type == "credit_card", "balance").alias("card_balance"),
            sum_where(account_type == "investment", "balance").alias("investments"),
            as_money(F.sum("balance")).alias("net_worth"),
            F.count_if(valid_from < F.col("balance_month")).alias("carried_accounts"),
        )
    )


def cash_runway(
    snapshots: DataFrame, accounts: DataFrame, cashflow: DataFrame
) -> DataFrame:
    """Compute the savings rate and months of cash runway for each user in ``cashflow``.

    Net cash is the sum of the latest checking and savings balances minus card debt, or null if the user has no
    such balances. Runway divides it by the user's mean spend in ``cashflow``, so pass recent months only.
    """
    liquid_accounts = accounts.filter(
        F.col("account_type").isin(*CASH_ACCOUNT_TYPES, "credit_card")
    )
    net_cash = (
        snapshots.groupBy("account_id")
        .agg(F.max_by("balance", "as_of_date").alias("balance"))
        .join(liquid_accounts, "account_id")
        .groupBy("user_id")
        .agg(as_money(F.sum("balance")).alias("net_cash"))
    )
    active_months = F.col("active_months")
    income = F.col("income")
    spend = F.col("spend")
    cashflow_totals = cashflow.groupBy("user_id").agg(
        F.count("*").alias("active_months"),
        F.sum("total_income").alias("income"),
        F.sum("total_spend").alias("spend"),
    )
    return cashflow_totals.join(net_cash, "user_id", "left").select(
        "user_id",
        active_months,
        exact_ratio(spend, active_months, 2).alias("mean_spend"),
        percent_of(income - spend, income).alias("savings_rate_pct"),
        "net_cash",
        exact_ratio(F.col("net_cash") * active_months, spend, 1).alias("runway_months"),
    )


def portfolio_allocation(holdings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate each user's latest holdings by asset class, with portfolio weights and unrealized gains."""
    account_owners = accounts.select("account_id", "user_id")
    value = F.col("market_value")
    cost = F.col("cost_basis")
    gain = F.col("gain")
    return (
        lookup_join(
            holdings_at(holdings, F.max),
            account_owners,
            ["account_id"],
            spread_by="holding_id",
        )
        .groupBy("user_id", "asset_class")
        .agg(
            F.count_distinct("symbol").alias("symbols"),
            as_money(F.sum(value)).alias("market_value"),
            as_money(F.sum(cost)).alias("cost_basis"),
        )
        .withColumns(
            {
                "gain": as_money(value - cost),
                "whole": F.sum(value).over(Window.partitionBy("user_id")),
            }
        )
        .withColumns(
            {
                "gain_pct": percent_of(gain, cost),
                "weight_pct": percent_of(value, F.col("whole")),
            }
        )
        .drop("whole")
    )
