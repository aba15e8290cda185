"""Train and evaluate the models on a folder of source tables.

Each function saves its model under ``model_dir``. For supervised models, ``ModelStore(spark, model_dir).score``
returns the model and baseline scores. The default is scratch storage that lasts for the life of the application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.dates import utc_midnight
from hearthbook.learning import categorize, forecast, overrun, segments, unusual
from hearthbook.learning.trial import ModelStore
from hearthbook.marts.live import LiveMarts
from hearthbook.sources.published import TableSet
from hearthbook.sources.scratch import scratch_folder


def categorize_transactions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the actual and predicted category of each transaction in the latest three months."""
    marts = LiveMarts.from_folder(spark, data_dir)
    store = ModelStore(spark, model_dir or scratch_folder(spark, "categorizer"))
    return categorize.train_categorizer(
        marts.staged("stg_transactions"), marts.staged("stg_merchants"), store
    )


def forecast_monthly_spend(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each user's actual spend, naive forecast and model forecast for the latest three months."""
    store = ModelStore(spark, model_dir or scratch_folder(spark, "forecaster"))
    return forecast.train_forecaster(
        LiveMarts.from_folder(spark, data_dir).monthly_cashflow, store
    )


def forecast_next_month_spend(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Forecast spend for the month after each user's latest, training a model only if none is saved."""
    cashflow = LiveMarts.from_folder(spark, data_dir).stored_cashflow
    store = ModelStore(spark, model_dir or scratch_folder(spark, "forecaster"))
    if not store.notes.get("model"):
        forecast.train_forecaster(cashflow, store)
    return forecast.forecast_next_month(cashflow, store)


def predict_budget_overrun(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each budget in the latest three months with its overrun probability as of day 15."""
    marts = LiveMarts.from_folder(spark, data_dir)
    store = ModelStore(spark, model_dir or scratch_folder(spark, "overruns"))
    return overrun.train_overrun_model(
        marts.staged("stg_budgets"), marts.enriched, marts.latest_month, store
    )


def learn_peer_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster users with positive spend into up to five segments by spending profile."""
    tables = TableSet(spark, model_dir or scratch_folder(spark, "segments"))
    return segments.train_segments(
        LiveMarts.from_folder(spark, data_dir).monthly_spending, tables
    )


def score_unusual_transactions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute anomaly scores for the latest month's transactions using user profiles from all earlier months."""
    marts = LiveMarts.from_folder(spark, data_dir)
    profile_tables = TableSet(spark, model_dir or scratch_folder(spark, "habits"))
    in_latest_month = F.col("txn_ts") >= utc_midnight(marts.latest_month)
    unusual.train_user_profiles(marts.enriched.filter(~in_latest_month), profile_tables)
    return unusual.score_transactions(
        marts.enriched.filter(in_latest_month),
        marts.staged("stg_merchants"),
        profile_tables,
    )
