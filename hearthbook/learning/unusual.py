"""Anomaly scoring of transactions against per-user profiles.

A user's profile is a few counts and sums, stored in tables that are joined and never collected to the
driver. The anomaly score is the sum of three surprisals, each roughly a negative log probability: 0 is
typical, and each additional point is about e times rarer.

* amount: the log-scale deviation from the user's typical amount in that category. Users with little
  history in the category are scored mostly against the global prior.
* merchant: how rarely the user visits it relative to the merchant of their typical transaction, smoothed
  by how often they try new ones. Falls back to the category when there is no merchant.
* time: how rarely the user is active in that part of the UTC day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.dates import SECONDS_PER_DAY, periods_since_epoch
from hearthbook.functions.money import as_money
from hearthbook.operators.compose import run_concurrently
from hearthbook.operators.lookup import lookup_join
from hearthbook.sources.published import TableSet
from hearthbook.sources.tables import Tables

DAY_PARTS = 8
# Weight of the global prior, as an equivalent number of the user's own transactions.
PRIOR_WEIGHT = 2
# Minimum standard deviation of log amounts, so a small increase in a fixed payment such as rent is not an anomaly.
MIN_SPREAD = 0.15
# Degrees of freedom of the Student's t-distribution used to model log amounts, chosen for its heavy tails.
STUDENT_T_DOF = 8

_CATEGORY_KEY = ["category_id", "direction"]


def train_user_profiles(history: DataFrame, profiles: TableSet) -> None:
    """Compute and publish every user's profile in a single pass over enriched transactions."""
    log_amount, n = F.col("size"), F.col("n")
    grouping_sets = [
        ["user_id", *_CATEGORY_KEY],
        ["user_id", "payee"],
        ["user_id", "day_part"],
    ]
    grouped = _with_features(history).groupingSets(
        grouping_sets, "user_id", *_CATEGORY_KEY, "payee", "day_part"
    )
    moments = [
        F.count("*").alias("n"),
        F.sum(log_amount).alias("sizes"),
        F.sum(log_amount * log_amount).alias("squares"),
    ]
    counts = profiles.replace("counts", grouped.agg(*moments))

    visits = F.when(F.isnotnull("payee"), n)
    day_part_counts = F.array(
        *[F.sum(F.when(F.col("day_part") == part, n)) for part in range(DAY_PARTS)]
    )
    mean = F.sum("sizes") / F.sum(n)
    mean_square = F.sum("squares") / F.sum(n)
    summaries = {
        "users": counts.groupBy("user_id").agg(
            F.sum(visits).alias("history"),
            F.count_if(visits == 1).alias("one_offs"),
            (F.sum(visits**2) / F.sum(visits)).alias("usual_visits"),
            day_part_counts.alias("by_part"),
        ),
        "everybody": counts.dropna(subset=_CATEGORY_KEY)
        .groupBy(*_CATEGORY_KEY)
        .agg(
            mean.alias("common_mean"),
            (mean_square - mean * mean).alias("common_variance"),
        ),
    }
    run_concurrently(
        profiles.spark, lambda name: profiles.replace(name, summaries[name]), summaries
    )
    profiles.publish()


def score_transactions(
    enriched: DataFrame, merchants: DataFrame, profiles: Tables
) -> DataFrame:
    """Return each transaction with its three surprisals, their sum as ``score`` and the largest as ``main_reason``."""
    lookups = [
        (merchants, ["merchant_id"], ["merchant_name"]),
        (profiles["everybody"], _CATEGORY_KEY, ["common_mean", "common_variance"]),
        (profiles["counts"], ["user_id", *_CATEGORY_KEY], ["n", "sizes", "squares"]),
        (profiles["counts"], ["user_id", "payee"], [F.col("n").alias("visits")]),
        (
            profiles["users"],
            ["user_id"],
            ["history", "one_offs", "usual_visits", "by_part"],
        ),
    ]
    df = features = _with_features(enriched)
    for table, keys, columns in lookups:
        lookup = table.dropna(subset=keys).select(*keys, *columns)
        df = lookup_join(
            df,
            lookup,
            keys,
            spread_by="transaction_id",
            how="left",
            skewed_like=features,
        )
    df = df.fillna(
        0, ["n", "sizes", "squares", "visits", "usual_visits", "one_offs", "history"]
    )

    txn_count = F.col("history")
    pseudocount = F.col("one_offs") + 1
    smoothed_mean = _smoothed_mean_size()
    day_part_count = F.zeroifnull(F.get("by_part", "day_part"))
    surprisals = {
        "amount": _amount_surprisal(smoothed_mean),
        "merchant": _surprisal(
            (F.col("visits") + pseudocount) / (F.col("usual_visits") + pseudocount)
        ),
        "time": _surprisal(DAY_PARTS * (day_part_count + 1) / (txn_count + DAY_PARTS)),
    }
    scores = {reason: F.col(f"{reason}_score") for reason in surprisals}
    max_score = F.greatest(*scores.values())
    return df.withColumns(
        {f"{reason}_score": value for reason, value in surprisals.items()}
    ).select(
        "transaction_id",
        "user_id",
        "txn_ts",
        "merchant_name",
        "category_name",
        "amount",
        as_money(F.expm1(smoothed_mean)).alias("usual_amount"),
        *scores.values(),
        sum(scores.values()).alias("score"),
        F.coalesce(
            *[F.when(score == max_score, reason) for reason, score in scores.items()]
        ).alias("main_reason"),
    )


def _with_features(enriched: DataFrame) -> DataFrame:
    day_part = F.pmod(
        periods_since_epoch("txn_ts", SECONDS_PER_DAY // DAY_PARTS), F.lit(DAY_PARTS)
    )
    payee = F.coalesce(
        F.col("merchant_id").cast("string"), F.concat(F.lit("category "), "category_id")
    )
    features = {
        "size": F.log1p(F.abs("amount")),
        "payee": payee,
        "day_part": day_part.cast("int"),
    }
    return enriched.withColumns(features)


def _smoothed_mean_size() -> Column:
    return (F.col("sizes") + PRIOR_WEIGHT * F.col("common_mean")) / (
        F.col("n") + PRIOR_WEIGHT
    )


def _amount_surprisal(smoothed_mean: Column) -> Column:
    """Return the amount's surprisal, or 0 if no user has history to compare with for its category and direction."""
    n, log_amount_sum = F.col("n"), F.col("sizes")
    sum_squared_deviations = (
        F.col("squares")
        - 2 * smoothed_mean * log_amount_sum
        + n * smoothed_mean * smoothed_mean
    )
    variance = (sum_squared_deviations + PRIOR_WEIGHT * F.col("common_variance")) / (
        n + PRIOR_WEIGHT
    )
    squared_z_score = (F.col("size") - smoothed_mean) ** 2 / F.greatest(
        variance, F.lit(MIN_SPREAD**2)
    )
    return F.zeroifnull(
        (STUDENT_T_DOF + 1) / 2 * F.log1p(squared_z_score / STUDENT_T_DOF)
    )


def _surprisal(likelihood: Column) -> Column:
    return F.log(1 / F.least(likelihood, F.lit(1.0)))
