"""Spending statistics by user segment. Segments can be heavily skewed, so none is sorted in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.money import as_money, exact_ratio
from hearthbook.marts.finance import is_spending
from hearthbook.operators.lookup import join_summaries
from hearthbook.operators.oversized import ROWS_PER_TASK
from hearthbook.operators.running import with_running_total
from hearthbook.sources.scratch import materialize


def profile_benchmark(
    cashflow: DataFrame,
    users: DataFrame,
    segment_cols: Sequence[str] = ("income_band", "age_band"),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return each user's monthly spend, their segment's exact median and the share of peers who spent less.

    User rows have zero weight and are ordered by spend. The users at each distinct amount are followed by a
    subtotal row weighted by their count. The running total at a user row is therefore the number of users
    who spent strictly less, and the subtotal rows give the range of ranks for each amount.
    """
    peer_keys = ["txn_month", *segment_cols]
    spend_keys = [*peer_keys, "total_spend"]
    user_spend = cashflow.join(users, "user_id").select(*spend_keys, "user_id")
    users_and_subtotals = user_spend.groupingSets(
        [[*spend_keys, "user_id"], spend_keys], *spend_keys, "user_id"
    )
    weight = F.grouping("user_id") * F.count("*")
    weighted = materialize(users_and_subtotals.agg(weight.alias("weight")), "line-up")
    order_by = ["total_spend", "weight", "user_id"]
    ranked = with_running_total(
        weighted, peer_keys, order_by, "weight", "passed", rows_per_task
    )

    peer_count = F.col("peer_count")
    running_count = F.col("passed")
    median_low = F.min(F.when(running_count * 2 >= peer_count, F.col("total_spend")))
    median_high = F.min(F.when(running_count * 2 > peer_count, F.col("total_spend")))
    segment_sizes = weighted.groupBy(*peer_keys).agg(
        F.sum("weight").alias("peer_count")
    )
    medians = (
        join_summaries(
            ranked.filter("weight > 0"),
            segment_sizes,
            peer_keys,
            spread_by="total_spend",
        )
        .groupBy(*peer_keys, "peer_count")
        .agg(
            exact_ratio(median_low + median_high, F.lit(2), 2).alias(
                "peer_median_spend"
            )
        )
    )
    share = (running_count / peer_count).alias("share_spending_less")
    with_medians = join_summaries(
        ranked.filter("weight = 0"), medians, peer_keys, spread_by="user_id"
    )
    return with_medians.select(
        "user_id", *spend_keys, "peer_count", "peer_median_spend", share
    )


def spend_quantiles(
    spending: DataFrame, users: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate the quartiles and 90th percentile of spend per income band, month and category group.

    Each estimate is an observed spend value, with a relative rank error of at most ``1 / accuracy``.
    """
    percentiles = {
        "p25_spend": 0.25,
        "p50_spend": 0.5,
        "p75_spend": 0.75,
        "p90_spend": 0.9,
    }
    aggregated = (
        spending.join(users.select("user_id", "income_band"), "user_id")
        .groupBy("income_band", "txn_month", "group_id")
        .agg(
            F.count("*").alias("spenders"),
            F.percentile_approx(
                "total_spend", list(percentiles.values()), accuracy
            ).alias("quantiles"),
        )
    )
    quantile_cols = {
        name: as_money(F.col("quantiles")[index])
        for index, name in enumerate(percentiles)
    }
    return aggregated.withColumns(quantile_cols).drop("quantiles")


def active_users(
    enriched: DataFrame, months: int = 6, sketch_bits: int = 14
) -> DataFrame:
    """Estimate the distinct users spending in each category group, per month and over the trailing ``months``.

    Builds one HyperLogLog sketch per group and month (about 0.8% standard error at 14 bits). The trailing
    count merges these sketches, so transactions are read once and user ids are never shuffled.
    """
    monthly_sketches = (
        enriched.filter(is_spending())
        .groupBy("group_id", "txn_month")
        .agg(
            F.count("*").alias("txn_count"),
            F.hll_sketch_agg("user_id", sketch_bits).alias("users"),
        )
    )
    is_current_month = F.col("ahead") == 0
    return (
        monthly_sketches.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
        )
        .groupBy("group_id", F.add_months("txn_month", "ahead").alias("txn_month"))
        .agg(
            F.max(F.when(is_current_month, F.col("txn_count"))).alias("txn_count"),
            F.max(F.when(is_current_month, F.hll_sketch_estimate("users"))).alias(
                "users_in_month"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias(
                f"users_in_{months}_months"
            ),
        )
        .dropna(subset="txn_count")
    )
