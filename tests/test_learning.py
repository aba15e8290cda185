import math
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthbook.learning import categorize, forecast, overrun, queries, segments, sql
from hearthbook.learning.trial import ModelStore
from hearthbook.marts.live import LiveMarts
from hearthbook.marts.sql import MONTHLY_SPENDING
from hearthbook.sources.published import TableSet
from tests.household import HOUSEHOLD_TABLES, MAY, make_transaction
from tests.support import (
    assert_same_rows,
    index_by_key,
    records,
    run_sql,
    get_sample_dir,
    write_sources,
)

HOLDOUT_SQL = {
    queries.categorize_transactions: sql.HELD_OUT_CATEGORIES,
    queries.forecast_monthly_spend: sql.HELD_OUT_SPEND,
    queries.forecast_next_month_spend: sql.COMING_MONTHS,
    queries.predict_budget_overrun: sql.HELD_OUT_BUDGETS,
    queries.score_unusual_transactions: sql.LATEST_TRANSACTIONS,
}
PREDICTIONS = {
    queries.categorize_transactions: ("confidence", 1),
    queries.forecast_monthly_spend: ("predicted_spend", 1e15),
    queries.forecast_next_month_spend: ("predicted_spend", 1e15),
    queries.predict_budget_overrun: ("overrun_probability", 1),
    queries.score_unusual_transactions: ("score", 1e3),
}
SUPERVISED_QUERIES = [
    queries.categorize_transactions,
    queries.forecast_monthly_spend,
    queries.predict_budget_overrun,
]


@pytest.mark.parametrize("query", HOLDOUT_SQL)
def test_every_holdout_row_has_prediction_in_range(spark, data_dir, query):
    predictions_df = query(spark, data_dir)
    expected = run_sql(data_dir, HOLDOUT_SQL[query])
    assert_same_rows(predictions_df.select(expected.column_names), expected)
    column, upper_bound = PREDICTIONS[query]
    assert all(0 <= row[column] <= upper_bound for row in records(predictions_df))


@pytest.mark.parametrize(
    ("query", "margin"), list(zip(SUPERVISED_QUERIES, [0.5, 0.9, 0.8]))
)
def test_models_outperform_baselines(spark, tmp_path, query, margin):
    holdout_count = query(spark, get_sample_dir("sf0.01"), str(tmp_path)).count()
    metrics = ModelStore(spark, str(tmp_path)).score
    assert metrics["cases"] == holdout_count >= 300
    assert metrics["model"] < margin * metrics["baseline"]


@pytest.mark.parametrize("query", SUPERVISED_QUERIES)
def test_predictions_are_null_without_training_data(spark, tmp_path, query):
    months = range(2, 6) if query is queries.forecast_monthly_spend else [5]
    transactions = [
        make_transaction(month, 11, f"2026-0{month}-02", "10.00", 201)
        for month in months
    ]
    predictions = records(
        query(
            spark,
            write_sources(
                tmp_path, HOUSEHOLD_TABLES | {"bank_transactions": transactions}
            ),
        )
    )
    assert predictions and all(
        row[PREDICTIONS[query][0]] is None for row in predictions
    )


def test_models_handle_zero_variance_data(spark, tmp_path):
    transactions = [
        make_transaction(month, 11, f"2025-{month:02}-02", "10.00", 201)
        for month in range(1, 13)
    ]
    budgets = [
        (month, 1, 2, date(2025, month, 1), Decimal(50), "USD")
        for month in range(1, 13)
    ]
    source_dir = write_sources(
        tmp_path,
        HOUSEHOLD_TABLES | {"bank_transactions": transactions, "budgets": budgets},
    )
    for query, expected in zip(SUPERVISED_QUERIES, [1, 10, 0]):
        assert [
            row[PREDICTIONS[query][0]] for row in records(query(spark, source_dir))
        ] == pytest.approx([expected] * 3)


def test_saved_categorizer_is_case_insensitive_and_handles_unseen_values(
    spark, tmp_path
):
    queries.categorize_transactions(spark, get_sample_dir(), str(tmp_path))
    marts = LiveMarts.from_folder(spark, get_sample_dir())

    def predict(**overrides):
        unlabelled_df = (
            marts.staged("stg_transactions").drop("category_id").withColumns(overrides)
        )
        predictions_df = categorize.categorize(
            unlabelled_df,
            marts.staged("stg_merchants"),
            ModelStore(spark, str(tmp_path)),
        )
        return predictions_df.select(
            "transaction_id", "predicted_category_id", "confidence"
        )

    assert_same_rows(
        predict(description=F.upper("description")),
        predict(description=F.lower("description")),
    )
    unseen_df = predict(
        description=F.lit("zzyzx"),
        merchant_id=F.lit(-1),
        amount=F.lit(None).cast("double"),
    )
    assert unseen_df.where("predicted_category_id IS NULL").isEmpty()


def test_forecast_has_no_leakage_from_target_month(spark, tmp_path):
    marts = LiveMarts.from_folder(spark, get_sample_dir())
    model_store = ModelStore(spark, str(tmp_path))
    is_latest = F.col("txn_month") == marts.latest_month
    holdout_predictions = index_by_key(
        forecast.train_forecaster(marts.stored_cashflow, model_store).where(is_latest),
        "user_id",
    )
    history_df = marts.stored_cashflow.where(~is_latest)
    forecasts = index_by_key(
        forecast.forecast_next_month(history_df, model_store).where(is_latest),
        "user_id",
    )
    assert len(forecasts) > 5
    for user_id, row in forecasts.items():
        assert row["predicted_spend"] == pytest.approx(
            holdout_predictions[user_id]["predicted_spend"]
        )


def test_overrun_features_ignore_transactions_after_day_15(spark):
    marts = LiveMarts.from_folder(spark, get_sample_dir())

    def build_features(enriched_df):
        features_df = overrun.budget_cases(marts.staged("stg_budgets"), enriched_df)
        return index_by_key(
            features_df.where("period_month = '2025-06-01'").drop("over_budget"),
            "budget_id",
        )

    assert (
        build_features(marts.enriched)
        == build_features(marts.enriched.where("txn_date <= '2025-06-15'"))
        != {}
    )


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_segments_are_compact_and_centroids_are_saved(
    spark, tmp_path, awkward_dir, folder
):
    folder = get_sample_dir("sf0.01") if folder == "sample" else awkward_dir
    spending = (
        run_sql(folder, MONTHLY_SPENDING).to_pandas().astype({"total_spend": float})
    )
    totals = spending.pivot_table("total_spend", "user_id", "group_id", "sum", 0)
    totals = totals[totals.sum(axis=1) > 0]
    profiles = totals.div(totals.sum(axis=1), axis=0)
    assignments = (
        queries.learn_peer_segments(spark, folder, str(tmp_path))
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )

    assert assignments.main_group_id.to_dict() == totals.idxmax(axis=1).to_dict()
    centroids = profiles.groupby(assignments.segment).mean()
    assert list(centroids.index) == list(range(5))
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert assignments.distance.to_numpy() == pytest.approx(
        distances[range(len(assignments)), assignments.segment], abs=1e-9
    )
    assert (distances.argmin(axis=1) == assignments.segment).mean() >= 0.95

    top_group_ids = [
        group_id for group_id, _ in Counter(assignments.main_group_id).most_common(4)
    ]
    baseline_labels = assignments.main_group_id.where(
        assignments.main_group_id.isin(top_group_ids), -1
    )
    baseline_sse = (
        ((profiles - profiles.groupby(baseline_labels).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (assignments.distance**2).sum() <= 1.4 * baseline_sse
    for row in records(TableSet(spark, str(tmp_path))["segments"]):
        assert row["size"] == (assignments.segment == row["segment"]).sum()
        assert dict(row["mean_profile"]) == pytest.approx(
            centroids.loc[row["segment"]].to_dict()
        )


@pytest.mark.parametrize("mixes", [0, 1, 3, 5])
def test_few_distinct_profiles_get_one_segment_each(spark, tmp_path, mixes):
    rare_users = [(user_id, 10**6 + user_id) for user_id in range(1, mixes)]
    common_users = [(user_id, 0) for user_id in range(100, 400)] if mixes else []
    rows = [
        (user_id, group_id, MAY, Decimal(spend * user_id))
        for user_id, group1_spend in rare_users + common_users
        for group_id, spend in [(1, group1_spend), (2, 3)]
    ]
    spending_df = spark.createDataFrame(
        rows, "user_id long, group_id long, txn_month date, total_spend decimal(22,2)"
    )
    assignments = records(
        segments.train_segments(spending_df, TableSet(spark, str(tmp_path)))
    )
    assert {row["segment"] for row in assignments} == set(range(mixes))
    assert all(math.isclose(row["distance"], 0, abs_tol=1e-12) for row in assignments)


def test_injected_anomalies_score_highest_with_correct_reason(spark, tmp_path):
    rng = Random(4)
    lunch_times = enumerate(
        f"{date(2026, 1, 1) + timedelta(i // 3)}T13:00" for i in range(450)
    )
    normal_txns = [
        make_transaction(i, 11, timestamp, f"{rng.uniform(8, 12):.2f}", 201, merchant=1)
        for i, timestamp in lunch_times
    ]
    anomalies = {
        "amount": make_transaction(
            1_001, 11, "2026-05-09T13:00", "900.00", 201, merchant=1
        ),
        "merchant": make_transaction(
            1_002, 11, "2026-05-09T13:00", "10.00", 201, merchant=77
        ),
        "time": make_transaction(
            1_003, 11, "2026-05-09T03:30", "10.00", 201, merchant=1
        ),
    }
    cold_start_txn = make_transaction(
        1_004, 21, "2026-05-09T03:30", "10.00", 201, merchant=77
    )
    source_dir = write_sources(
        tmp_path,
        HOUSEHOLD_TABLES
        | {"bank_transactions": [*normal_txns, *anomalies.values(), cold_start_txn]},
    )
    ranked = records(
        queries.score_unusual_transactions(spark, source_dir).orderBy(F.desc("score"))
    )
    assert {row["main_reason"]: row["transaction_id"] for row in ranked[:3]} == {
        reason: row[0] for reason, row in anomalies.items()
    }
    assert ranked[2]["score"] > 3 * ranked[3]["score"]
