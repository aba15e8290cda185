"""Month-over-month spending analyses per user.

All window functions run over a user's monthly aggregates, never over individual transactions.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.dates import utc_midnight
from hearthbook.functions.money import as_money, exact_ratio, sum_where
from hearthbook.marts.finance import is_spending
from hearthbook.operators.runs import LagAccessor, group_consecutive_rows

TREND_WINDOW_ROWS = 5
MIN_TREND_ROWS = 3


def spend_changes(enriched: DataFrame, month: Column) -> DataFrame:
    """Rank each user's category groups by spend increase over the previous month.

    Each group's largest purchase in ``month`` is included as the most likely single cause.
    """
    in_month = F.col("txn_month") == month
    start, end = (utc_midnight(F.add_months(month, offset)) for offset in (-1, 1))
    largest_purchase = F.min(
        F.when(
            in_month, F.struct((-F.col("amount")).alias("negated"), "transaction_id")
        )
    )
    group_spend = (
        enriched.filter(
            is_spending() & (F.col("txn_ts") >= start) & (F.col("txn_ts") < end)
        )
        .groupBy("user_id", "group_id", "group_name")
        .agg(
            sum_where(in_month, "amount").alias("spend"),
            sum_where(~in_month, "amount").alias("previous_spend"),
            largest_purchase.alias("largest"),
        )
        .withColumn("spend_change", as_money(F.col("spend") - F.col("previous_spend")))
    )
    rank_window = Window.partitionBy("user_id").orderBy(
        F.desc("spend_change"), "group_id"
    )
    driver_cols = {
        "driver_rank": F.row_number().over(rank_window),
        "largest_transaction_id": F.col("largest.transaction_id"),
        "largest_amount": -F.col("largest.negated"),
    }
    return group_spend.withColumns(driver_cols).drop("largest")


def spending_anomalies(
    peer_comparison: DataFrame, factor: int | Decimal = 2
) -> DataFrame:
    """Find months in which a user spent over ``factor`` times their own trailing mean or their peers' mean."""
    trend_window = (
        Window.partitionBy("user_id")
        .orderBy("txn_month")
        .rowsBetween(-TREND_WINDOW_ROWS, -1)
    )
    with_history = peer_comparison.withColumns(
        {
            "earlier_spend": F.sum("total_spend").over(trend_window),
            "earlier_rows": F.count("*").over(trend_window),
        }
    )
    row_count = F.col("earlier_rows")
    trend = F.col("trend_spend")
    trailing_mean = F.when(
        row_count >= MIN_TREND_ROWS, exact_ratio(F.col("earlier_spend"), row_count, 2)
    )
    above_trend = (trend > 0) & (F.col("total_spend") > trend * factor)
    flagged = with_history.withColumn("trend_spend", trailing_mean).select(
        "user_id",
        "txn_month",
        "total_spend",
        "trend_spend",
        "pct_of_peer",
        above_trend.eqNullSafe(True).alias("above_trend"),
        (F.col("pct_of_peer") > 100 * factor).eqNullSafe(True).alias("above_peers"),
    )
    return flagged.filter("above_trend OR above_peers")


def overrun_streaks(
    budget_variance: DataFrame, latest_month: Column, min_months: int = 2
) -> DataFrame:
    """Find runs of consecutive months in which a user exceeded their budget for a category group."""

    def is_next_month(lag: LagAccessor) -> Column:
        return F.col("period_month") == F.add_months(lag("period_month"), 1)

    overruns = budget_variance.filter(
        F.col("over_budget") & (F.dayofmonth("period_month") == 1)
    )
    streaks = group_consecutive_rows(
        overruns, ["user_id", "group_id"], "period_month", is_next_month
    ).agg(
        F.min("period_month").alias("first_month"),
        F.max("period_month").alias("last_month"),
        F.count("*").cast("int").alias("month_count"),
        as_money(F.sum("variance")).alias("total_overrun"),
        F.max("period_month").eqNullSafe(latest_month).alias("ongoing"),
    )
    return streaks.filter(F.col("month_count") >= min_months).drop("run_no")
