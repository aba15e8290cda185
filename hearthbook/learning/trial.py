"""Shared utilities for supervised models: the holdout split, model persistence and evaluation."""

import logging
import uuid
from typing import TypeVar

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.sources.published import TableSet

HELD_OUT_MONTHS = 3
Fitted = TypeVar("Fitted", bound=Model)
logger = logging.getLogger(__name__)


def first_held_out_month(latest_month: Column) -> Column:
    """Return the first month of the holdout period."""
    return F.add_months(latest_month, 1 - HELD_OUT_MONTHS)


class ModelStore:
    """Versioned storage for a model, its held-out predictions and its score, which are published together.

    Retraining publishes a new version alongside the previous one.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._location = location
        self._tables = TableSet(spark, location)
        self.notes = self._tables.notes

    @property
    def score(self) -> dict:
        """The ``metric`` name, its ``model`` and ``baseline`` values, and the held-out row count (``cases``)."""
        return self.notes["score"]

    def fit(self, estimator: Estimator, train_df: DataFrame | None) -> None:
        """Fit and save a model. If ``train_df`` is None (no training data), record that there is no model."""
        self.notes["model"] = None
        if train_df is not None:
            self.notes["model"] = f"model-{uuid.uuid4().hex}"
            estimator.fit(train_df).save(f"{self._location}/{self.notes['model']}")

    def load(self, model_class: type[Fitted]) -> Fitted | None:
        return (
            model_class.load(f"{self._location}/{self.notes['model']}")
            if self.notes["model"]
            else None
        )

    def publish(
        self, predictions: DataFrame, metric: str, loss: Column, baseline_loss: Column
    ) -> DataFrame:
        """Publish the held-out predictions with the mean model and baseline losses; return the persisted rows."""
        stored_df = self._tables.replace("predictions", predictions)
        model_score, baseline_score, row_count = stored_df.agg(
            F.avg(loss), F.avg(baseline_loss), F.count("*")
        ).first()
        self.notes["score"] = {
            "metric": metric,
            "model": model_score,
            "baseline": baseline_score,
            "cases": row_count,
        }
        self._tables.publish()
        logger.info(
            "%(metric)s on %(cases)s held-out cases: %(model)s, baseline %(baseline)s",
            self.score,
        )
        return stored_df
