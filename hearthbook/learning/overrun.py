"""Predict at mid-month which budgets will be exceeded by month end."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.dates import month_index
from hearthbook.functions.money import coalesce_zero, sum_where
from hearthbook.learning.trial import ModelStore, first_held_out_month
from hearthbook.marts.finance import is_spending
from hearthbook.sources.scratch import materialize

MID_MONTH_DAY = 15
HISTORY_MONTHS = 12


def train_overrun_model(
    budgets: DataFrame, enriched: DataFrame, latest_month: Column, store: ModelStore
) -> DataFrame:
    """Train on budgets, holding out the latest three months, and return the held-out overrun probabilities.

    The baseline predicts the training set's overrun rate for every budget.
    """
    month = F.col("period_month")
    label = F.col("over_budget").cast("double")
    examples = materialize(
        budget_cases(budgets, enriched).filter(month <= latest_month), "budget-cases"
    )
    is_held_out = month >= first_held_out_month(latest_month)
    train_df = examples.filter(~is_held_out).select(
        array_to_vector(F.col("inputs")).alias("features"), label.alias("label")
    )
    (base_rate,) = train_df.agg(F.avg("label")).first()
    estimator = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=30, tol=1e-4
    )
    store.fit(estimator, None if base_rate is None else train_df)

    predictions = with_overrun_probability(examples.filter(is_held_out), store).select(
        "budget_id", "mid_month_spend", "over_budget", "overrun_probability"
    )
    errors = [
        (probability - label) ** 2
        for probability in (F.col("overrun_probability"), F.lit(base_rate))
    ]
    return store.publish(predictions, "mean squared error", *errors)


def budget_cases(budgets: DataFrame, enriched: DataFrame) -> DataFrame:
    """Build one example per full-month budget, with its outcome to date and ``inputs`` features as of day 15.

    The most predictive feature is how often, over the previous 12 months, the category group's spend in the
    second half of the month exceeded the budget's remaining amount.
    """
    join_keys = ["user_id", "group_id", "period_month"]
    is_first_half = F.dayofmonth("txn_date") <= MID_MONTH_DAY
    half_month_spend = (
        enriched.filter(is_spending())
        .withColumnRenamed("txn_month", "period_month")
        .groupBy(join_keys)
        .agg(
            sum_where(is_first_half, "amount").alias("early"),
            sum_where(~is_first_half, "amount").alias("late"),
        )
    )
    limits = budgets.filter(F.dayofmonth("period_month") == 1).withColumnRenamed(
        "category_id", "group_id"
    )

    window = Window.partitionBy("user_id", "group_id").orderBy("month_no")
    lookback_window = window.rangeBetween(-HISTORY_MONTHS, -1)
    history_cols = {
        "late_before": F.collect_list(F.col("late").cast("double")).over(
            lookback_window
        ),
        "months_known": F.least(
            F.col("month_no") - F.min("month_no").over(window), F.lit(HISTORY_MONTHS)
        ),
    }
    monthly_df = limits.join(half_month_spend, join_keys, "full").withColumn(
        "month_no", month_index("period_month")
    )
    first_half_spend = coalesce_zero("early")
    return (
        monthly_df.withColumns(history_cols)
        .dropna(subset="budget_id")
        .select(
            "budget_id",
            "period_month",
            first_half_spend.alias("mid_month_spend"),
            (first_half_spend + coalesce_zero("late") > F.col("limit_amount")).alias(
                "over_budget"
            ),
            _build_features(
                first_half_spend.cast("double"), F.col("limit_amount").cast("double")
            ).alias("inputs"),
        )
    )


def with_overrun_probability(examples: DataFrame, store: ModelStore) -> DataFrame:
    """Add ``overrun_probability`` to the output of :func:`budget_cases` using the saved model."""
    model = store.load(LogisticRegressionModel)
    if model is None:
        return examples.withColumn("overrun_probability", F.lit(None).cast("double"))
    scored_df = model.transform(
        examples.withColumn("features", array_to_vector(F.col("inputs")))
    )
    return scored_df.select(
        *examples.columns,
        vector_to_array(F.col("probability"))[1].alias("overrun_probability")
    )


def _build_features(spent: Column, limit: Column) -> Column:
    def clipped_utilization(amount: Column) -> Column:
        return F.least(F.greatest(F.try_divide(amount, limit), F.lit(0.0)), F.lit(2.0))

    num_months = F.col("months_known")
    num_overruns = F.size(
        F.filter("late_before", lambda late_spend: spent + late_spend > limit)
    )
    avg_late_spend = F.aggregate(
        "late_before", F.lit(0.0), lambda acc, x: acc + x
    ) / F.greatest(num_months, F.lit(1))
    return F.array(
        (spent > limit).cast("double"),
        clipped_utilization(spent),
        clipped_utilization(spent + avg_late_spend),
        F.log((num_overruns + 0.5) / (num_months - num_overruns + 1.5)),
        (F.size("late_before") + 0.5) / (num_months + 1),
    )
