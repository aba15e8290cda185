"""Valuation of investment positions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.money import clamp_to_min_cent
from hearthbook.operators.lookup import lookup_join
from hearthbook.sources.scratch import materialize


def portfolio_balances(holdings: DataFrame) -> DataFrame:
    """Return the total market value of holdings per account and date, clamped to a minimum of 0.01."""
    return holdings.groupBy("account_id", "as_of_date").agg(
        F.count("*").alias("positions"),
        clamp_to_min_cent(F.sum("market_value")).alias("balance"),
    )


def holdings_at(holdings: DataFrame, date_agg: Callable[[str], Column]) -> DataFrame:
    """Return each account's holdings on one date: its earliest for ``F.min``, its latest for ``F.max``."""
    dates = materialize(
        holdings.groupBy("account_id").agg(date_agg("as_of_date").alias("as_of_date")),
        "dates",
    )
    return lookup_join(
        holdings,
        dates,
        ["account_id", "as_of_date"],
        spread_by="holding_id",
        how="semi",
    )


def opening_positions(holdings: DataFrame) -> DataFrame:
    """Return the holdings with a positive quantity on each account's earliest date."""
    return holdings_at(holdings, F.min).filter(F.col("quantity") > 0)


def value_holdings(positions: DataFrame, factors: DataFrame) -> DataFrame:
    """Compound each position's opening price by monthly ``factors`` (holding_id, step, factor).

    Step n is the end of the n-th month after the position's date. Only the market value is rounded;
    the price compounds unrounded, and the cost basis is unchanged.
    """
    cumulative_window = (
        Window.partitionBy("holding_id")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    quantity = F.col("quantity").cast("double")
    price = (
        F.col("cost_basis").cast("double")
        / quantity
        * F.product("factor").over(cumulative_window)
    )
    priced = positions.join(factors, "holding_id").withColumn("price", price)
    return priced.select(
        "holding_id",
        "step",
        "account_id",
        "symbol",
        F.last_day(F.add_months("as_of_date", "step")).alias("valued_at"),
        "price",
        clamp_to_min_cent(F.col("cost_basis"))
        .cast("decimal(14,2)")
        .alias("cost_basis"),
        clamp_to_min_cent(quantity * F.col("price")).alias("market_value"),
    )
