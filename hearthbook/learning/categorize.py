"""Classify transactions by category using their description, merchant, amount and direction.

Naive Bayes over hashed features trains in a single aggregation pass, and the model size depends on the
category taxonomy rather than the data volume.
"""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.dates import utc_midnight
from hearthbook.learning.trial import ModelStore, first_held_out_month
from hearthbook.marts.context import latest_month
from hearthbook.operators.lookup import lookup_join
from hearthbook.sources.scratch import materialize

HASH_BUCKETS = 2**14


def train_categorizer(
    transactions: DataFrame,
    merchants: DataFrame,
    store: ModelStore,
    num_buckets: int = HASH_BUCKETS,
) -> DataFrame:
    """Train on staged transactions, holding out the latest three months, and return the held-out predictions.

    The baseline is the merchant's default category, falling back to the most frequent category. Increase
    ``num_buckets`` as the number of merchants and the vocabulary grow.
    """
    is_held_out = F.col("txn_ts") >= utc_midnight(
        first_held_out_month(latest_month(transactions))
    )
    train_df = transactions.filter(~is_held_out)
    label_counts = dict(train_df.groupBy("category_id").count().collect())
    labels = sorted(label_counts, key=lambda label: (-label_counts[label], label))
    store.notes.update(labels=labels, buckets=num_buckets)

    label_array = F.lit(labels).cast("array<bigint>")
    # Descriptions repeat heavily, so aggregate identical examples into weighted rows before vectorizing.
    examples = materialize(
        _with_feature_tokens(train_df, merchants)
        .groupBy("category_id", "clues")
        .count(),
        "examples",
    )
    labelled_df = examples.withColumn(
        "label", F.array_position(label_array, F.col("category_id")) - 1
    )
    store.fit(
        NaiveBayes(smoothing=0.05, weightCol="count"),
        _hash_features(labelled_df, num_buckets) if labels else None,
    )

    predictions = categorize(transactions.filter(is_held_out), merchants, store)
    output_cols = [
        "transaction_id",
        "category_id",
        "predicted_category_id",
        "confidence",
    ]
    eval_df = predictions.select(
        *output_cols,
        F.coalesce("default_category_id", F.get(label_array, 0)).alias("baseline"),
    )
    errors = [
        (F.col(column) != F.col("category_id")).cast("int")
        for column in ("predicted_category_id", "baseline")
    ]
    return store.publish(eval_df, "error rate", *errors).select(*output_cols)


def categorize(
    transactions: DataFrame, merchants: DataFrame, store: ModelStore
) -> DataFrame:
    """Add ``predicted_category_id`` and ``confidence`` using the saved model; null if there was no training data."""
    df = _hash_features(
        _with_feature_tokens(transactions, merchants), store.notes["buckets"]
    )
    category, confidence = F.lit(None), F.lit(None)
    if model := store.load(NaiveBayesModel):
        df = model.setRawPredictionCol("").setPredictionCol("").transform(df)
        df = df.withColumn("probability", vector_to_array(F.col("probability")))
        confidence = F.array_max("probability")
        label_position = F.array_position("probability", confidence).cast("int")
        category = F.element_at(F.lit(store.notes["labels"]), label_position)
    prediction_cols = {
        "predicted_category_id": category.cast("bigint"),
        "confidence": confidence.cast("double"),
    }
    return df.withColumns(prediction_cols).drop("features", "probability")


def _with_feature_tokens(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add ``clues``: space-separated tokens for the description, merchant, default category and binned amount."""
    default_categories = merchants.select("merchant_id", "default_category_id")
    df = lookup_join(
        transactions,
        default_categories,
        ["merchant_id"],
        spread_by="transaction_id",
        how="left",
    )
    # Banks often uppercase descriptions, which turns sharp s (U+00DF) into SS. Only uppercasing matches both forms.
    words = F.regexp_extract_all(
        F.upper("description"), F.lit(r"\p{L}[\p{L}\p{N}]*"), 0
    )
    log_amount = F.log1p(F.abs("amount"))
    feature_parts = {
        "merchant": ["merchant_id"],
        "default": ["direction", "default_category_id"],
        "size": ["direction", F.floor(log_amount)],
        "fine-size": ["direction", F.floor(log_amount * 4)],
    }
    feature_tokens = [
        F.concat_ws(":", F.lit(name), *parts) for name, parts in feature_parts.items()
    ]
    return df.withColumn("clues", F.concat_ws(" ", words, *feature_tokens))


def _hash_features(df: DataFrame, num_buckets: int) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=num_buckets, binary=True, inputCol="clues", outputCol="features"
    )
    return hashing_tf.transform(df.withColumn("clues", F.split("clues", " "))).drop(
        "clues"
    )
