"""Forecast each user's monthly spend from their spending history."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.learning.trial import ModelStore, first_held_out_month
from hearthbook.marts.context import latest_month
from hearthbook.sources.scratch import materialize

MIN_HISTORY_MONTHS = 3
MAX_HISTORY_MONTHS = 12


def train_forecaster(cashflow: DataFrame, store: ModelStore) -> DataFrame:
    """Train the forecaster, holding out the latest three months, and return the held-out forecasts.

    The features are the previous month's spend, two rolling means and the 12-month median. Per-example
    normalization and Huber loss keep large spenders and one-off purchases from dominating the fit.
    The baseline is a naive forecast that repeats the user's previous month.
    """
    features_df = materialize(_with_history_features(cashflow), "spend-history")
    is_held_out = F.col("txn_month") >= first_held_out_month(latest_month(features_df))
    examples = features_df.filter(F.col("known_months") >= MIN_HISTORY_MONTHS)
    spend = F.col("total_spend").cast("double")
    train_df = examples.filter(~is_held_out).select(
        array_to_vector(F.col("inputs")).alias("features"),
        (spend / F.col("scale")).alias("label"),
    )
    store.fit(
        LinearRegression(loss="huber", maxIter=30, tol=1e-4),
        None if train_df.isEmpty() else train_df,
    )

    forecasts = _with_forecast(examples.filter(is_held_out), store).select(
        "user_id", "txn_month", "total_spend", "naive_spend", "predicted_spend"
    )
    errors = [
        F.abs(F.col(column) - spend) for column in ("predicted_spend", "naive_spend")
    ]
    return store.publish(forecasts, "mean absolute error", *errors)


def forecast_next_month(cashflow: DataFrame, store: ModelStore) -> DataFrame:
    """Forecast the month after each user's latest with the saved model. Requires three months of history."""
    next_month_df = cashflow.groupBy("user_id").agg(
        F.add_months(F.max("txn_month"), 1).alias("txn_month")
    )
    features_df = _with_history_features(
        cashflow.unionByName(next_month_df, allowMissingColumns=True)
    )
    examples = features_df.filter(
        F.isnull("total_spend") & (F.col("known_months") >= MIN_HISTORY_MONTHS)
    )
    return _with_forecast(examples, store).select(
        "user_id", "txn_month", "predicted_spend"
    )


def _with_history_features(cashflow: DataFrame) -> DataFrame:
    """Add the ``inputs`` feature array, computed only from the user's earlier rows to avoid target leakage."""
    window = Window.partitionBy("user_id").orderBy("txn_month")
    short_window, long_window = (
        window.rowsBetween(-size, -1)
        for size in (MIN_HISTORY_MONTHS, MAX_HISTORY_MONTHS)
    )
    spend = F.col("total_spend").cast("double")
    history_df = cashflow.withColumns(
        {
            "naive_spend": F.lag("total_spend").over(window),
            "short_mean": F.avg(spend).over(short_window),
            "long_mean": F.avg(spend).over(long_window),
            "ranked": F.sort_array(F.collect_list(spend).over(long_window)),
        }
    )
    num_months = F.size("ranked")
    median = (
        F.get("ranked", F.shiftright(num_months - 1, 1))
        + F.get("ranked", F.shiftright(num_months, 1))
    ) / 2
    raw_features = [
        median,
        F.col("naive_spend").cast("double"),
        F.col("short_mean"),
        F.col("long_mean"),
    ]
    scale = F.greatest(*map(F.abs, raw_features), F.lit(1.0))
    scaled_features = F.array(*[feature / scale for feature in raw_features])
    return history_df.select(
        "user_id",
        "txn_month",
        "total_spend",
        "naive_spend",
        num_months.alias("known_months"),
        scale.alias("scale"),
        scaled_features.alias("inputs"),
    )


def _with_forecast(examples: DataFrame, store: ModelStore) -> DataFrame:
    model = store.load(LinearRegressionModel)
    if model is None:
        return examples.withColumn("predicted_spend", F.lit(None).cast("double"))
    scored_df = model.transform(
        examples.withColumn("features", array_to_vector(F.col("inputs")))
    )
    return scored_df.withColumn(
        "predicted_spend", F.greatest(F.col("prediction") * F.col("scale"), F.lit(0.0))
    )
