"""Audit insights against the mart data for their user and month.

Every number in the title and body is parsed and mapped to a measure (see :mod:`~hearthbook.insights.claims`). It
must match that measure in sign and magnitude, to the precision written. Parsing is regex-based, so the audit
flags suspect insights for human review but cannot prove an insight correct.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.arrays import coalesce_empty_array, collect_ordered_list
from hearthbook.functions.dates import month_start, utc_month
from hearthbook.insights.claims import extract_claims
from hearthbook.marts.context import RECENT_ROWS
from hearthbook.operators.compose import union_all
from hearthbook.operators.lookup import lookup_join, flag_known_ids
from hearthbook.sources.scratch import materialize
from hearthbook.sources.tables import Tables

_PERIOD_KEY = ["user_id", "month"]
_TOPIC_KEY = ["measure", "group", "form"]
_FACT_KEY = _PERIOD_KEY + _TOPIC_KEY
_FLOAT_TOLERANCE = 1e-6


def audit_insights(
    insights: DataFrame, marts: Tables, tolerance: float = 0.02
) -> DataFrame:
    """Return one row per insight with its ``verdict``, unsupported claims and figures with no known measure.

    Verdicts in order of precedence are 'unknown_user', 'unsupported', 'unverified' (a figure could not be
    checked), 'supported' and 'no_claims'. A figure after "about" is allowed a relative error of ``tolerance``. An
    insight without a ``period_month`` is audited against the month in which it was created.
    """
    dated_df = insights.withColumn(
        "month", F.coalesce(month_start("period_month"), utc_month("created_at"))
    )
    group_names = [
        name
        for (name,) in marts["dim_category"].select("group_name").distinct().collect()
        if name
    ]
    claims_df = materialize(extract_claims(dated_df, group_names, tolerance), "claims")
    first_month = F.lit(claims_df.agg(F.min("month")).first()[0]).cast("date")
    topics_df = materialize(
        claims_df.groupBy(*_PERIOD_KEY).agg(
            F.collect_set(F.struct(*_TOPIC_KEY)).alias("topics")
        ),
        "asked",
    )
    facts_df = union_all(_build_facts(marts, topics_df, first_month)).filter(
        F.col("month") >= first_month
    )
    actuals_df = materialize(
        facts_df.groupBy(*_FACT_KEY).agg(F.collect_set("value").alias("truths")),
        "truths",
    )

    # A month without budgets counts as zero budgets exceeded.
    candidates = F.coalesce(
        "truths",
        F.when(F.col("measure") == "budgets exceeded", F.lit([0.0])),
        F.array(),
    )
    is_supported = F.exists(
        candidates,
        lambda actual: F.abs(actual - F.col("value"))
        <= F.col("margin") + _FLOAT_TOLERANCE,
    )
    is_unparsed = F.col("measure").isNull()
    text = F.col("text")
    sort_keys = [F.col("place")]
    findings_df = (
        lookup_join(
            claims_df, actuals_df, _FACT_KEY, spread_by="insight_id", how="left"
        )
        .groupBy("insight_id")
        .agg(
            F.count("*").cast("int").alias("claim_count"),
            F.array_distinct(
                collect_ordered_list(
                    text, sort_keys, where=~is_unparsed & ~is_supported
                )
            ).alias("unsupported_claims"),
            F.array_distinct(
                collect_ordered_list(text, sort_keys, where=is_unparsed)
            ).alias("unread_figures"),
        )
    )
    verdict = (
        F.when(~F.col("known_user_id"), "unknown_user")
        .when(F.array_size("unsupported_claims") > 0, "unsupported")
        .when(F.array_size("unread_figures") > 0, "unverified")
        .when(F.col("claim_count") > 0, "supported")
        .otherwise("no_claims")
    )
    flagged_df = flag_known_ids(
        dated_df,
        {"user_id": marts["dim_user"].select("user_id")},
        spread_by="insight_id",
    )
    return flagged_df.join(findings_df, "insight_id", "left").select(
        "insight_id",
        "user_id",
        "insight_type",
        F.col("month").alias("audited_month"),
        verdict.alias("verdict"),
        F.zeroifnull("claim_count").alias("claim_count"),
        *[
            coalesce_empty_array(name).alias(name)
            for name in ("unsupported_claims", "unread_figures")
        ],
    )


def _build_facts(
    marts: Tables, topics_df: DataFrame, first_month: Column
) -> list[DataFrame]:
    """Build each mart's facts for the ``topics`` claimed per user and month. The taxonomy bounds the topic count."""
    pct_of_peer = F.col("pct_of_peer")
    peer_forms = {
        "amount": [F.col("peer_avg_spend")],
        "percent": [pct_of_peer],
        "amount of change": [F.col("spend_vs_peer")],
        "percent of change": [pct_of_peer - 100],
    }
    return [
        _cashflow_facts(marts["monthly_cashflow"], topics_df),
        *_spending_facts(
            marts["monthly_spending"].filter(
                F.col("txn_month") >= F.add_months(first_month, -1)
            ),
            topics_df,
        ),
        *_budget_facts(marts["budget_variance"], marts["dim_category"], topics_df),
        _net_worth_facts(marts["net_worth_monthly"], topics_df),
        _unpivot_facts(
            marts["peer_comparison"], "txn_month", {"peer spend": peer_forms}, topics_df
        ),
    ]


def _cashflow_facts(cashflow: DataFrame, topics_df: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("txn_month")
    income = F.col("total_income")
    spend = F.col("total_spend")
    net = F.col("net_cashflow")
    trailing_avg = F.avg(spend).over(user_window.rowsBetween(1 - RECENT_ROWS, -1))
    measures = {
        "income": _comparison_facts(income, F.lag(income).over(user_window)),
        "spend": _comparison_facts(spend, F.lag(spend).over(user_window), trailing_avg)
        | {"percent": [_percent(spend, income)]},
        "net cashflow": _comparison_facts(net, F.lag(net).over(user_window))
        | {"percent": [_percent(net, income)]},
    }
    return _unpivot_facts(cashflow, "txn_month", measures, topics_df)


def _spending_facts(spending: DataFrame, topics_df: DataFrame) -> list[DataFrame]:
    """Build spending facts. Each row is also the next month's baseline, so groups that fell to zero are included."""
    spend = F.col("spend")
    month_window = Window.partitionBy("user_id", "txn_month")
    totals = [
        F.sum(F.when(F.col("age") == offset, F.col("total_spend")).otherwise(0))
        for offset in (0, 1)
    ]
    offsets_df = topics_df.select(*_PERIOD_KEY, F.explode(F.lit([0, 1])).alias("age"))
    comparison_df = (
        spending.join(
            offsets_df.withColumn("txn_month", F.add_months("month", -F.col("age"))),
            ["user_id", "txn_month"],
        )
        .groupBy("user_id", F.col("month").alias("txn_month"), "group_id", "group_name")
        .agg(totals[0].alias("spend"), totals[1].alias("previous"))
    )
    forms = _comparison_facts(spend, F.col("previous")) | {
        "percent": [_percent(spend, F.sum(spend).over(month_window))],
        "is largest": _boolean_fact(
            (spend > 0) & (spend == F.max(spend).over(month_window))
        ),
        "is known": _boolean_fact(F.lit(True)),
    }
    top_spend_df = spending.groupBy("user_id", "txn_month").agg(
        F.max("total_spend").alias("spend")
    )
    return [
        _unpivot_facts(comparison_df, "txn_month", {"spend": forms}, topics_df),
        _unpivot_facts(
            top_spend_df, "txn_month", {"top spend": {"amount": [spend]}}, topics_df
        ),
    ]


def _budget_facts(
    variance: DataFrame, dim_category: DataFrame, topics_df: DataFrame
) -> list[DataFrame]:
    budgets_df = variance.join(
        dim_category.select(F.col("category_id").alias("group_id"), "group_name"),
        "group_id",
    )
    is_over_budget = F.col("over_budget")
    pct_of_limit = F.col("pct_of_limit")
    statements = {
        "is over budget": is_over_budget,
        "is within budget": ~is_over_budget,
        "is known": F.lit(True),
    }
    measures = {
        "spend": {
            form: _boolean_fact(condition) for form, condition in statements.items()
        },
        "budget": {
            "amount": [F.col("limit_amount")],
            "percent": [pct_of_limit],
            "amount of change": [F.col("variance")],
            "percent of change": [pct_of_limit - 100],
        },
    }
    counts_df = variance.groupBy("user_id", "period_month").agg(
        F.count_if(is_over_budget).alias("exceeded")
    )
    return [
        _unpivot_facts(budgets_df, "period_month", measures, topics_df),
        _unpivot_facts(
            counts_df,
            "period_month",
            {"budgets exceeded": {"amount": [F.col("exceeded")]}},
            topics_df,
        ),
    ]


def _net_worth_facts(net_worth: DataFrame, topics_df: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("balance_month")
    baselines = [
        F.lag("net_worth", offset).over(user_window) for offset in (1, RECENT_ROWS - 1)
    ]
    return _unpivot_facts(
        net_worth,
        "balance_month",
        {"net worth": _comparison_facts(F.col("net_worth"), *baselines)},
        topics_df,
    )


def _comparison_facts(current: Column, *baselines: Column) -> dict[str, list[Column]]:
    """Return the current value and its change from each baseline, keyed by claim form."""
    return {
        "amount": [current],
        "amount of change": [current - baseline for baseline in baselines],
        "percent of change": [
            _percent(current - baseline, F.abs(baseline)) for baseline in baselines
        ],
        "rose": _boolean_fact(current > F.array_min(F.array(*baselines))),
        "fell": _boolean_fact(current < F.array_max(F.array(*baselines))),
    }


def _boolean_fact(condition: Column) -> list[Column]:
    """Encode a condition as 0 if true, else null. Statement claims have the value 0, so they match only if true."""
    return [F.when(condition, 0)]


def _unpivot_facts(
    df: DataFrame,
    month_col: str,
    measures: Mapping[str, Mapping[str, Sequence[Column]]],
    topics_df: DataFrame,
) -> DataFrame:
    """Unpivot to one row per non-null value of a claimed topic. Rows with a ``group_name`` yield group-level facts.

    Rows are exploded into facts only after the join, so facts that no claim references are never shuffled.
    """
    form_specs = [
        (measure, form, values)
        for measure, forms in measures.items()
        for form, values in forms.items()
    ]
    fact_specs = [
        (measure, form, value.cast("double"))
        for measure, form, values in form_specs
        for value in values
    ]
    value_cols = [
        value.alias(f"value_{index}") for index, (_, _, value) in enumerate(fact_specs)
    ]
    fact_structs = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.lit(form).alias("form"),
            F.col(f"value_{index}").alias("value"),
        )
        for index, (measure, form, _) in enumerate(fact_specs)
    ]
    group = F.upper("group_name") if "group_name" in df.columns else F.lit("")
    joined_df = df.select(
        "user_id", F.col(month_col).alias("month"), group.alias("group"), *value_cols
    ).join(topics_df, _PERIOD_KEY)
    facts_df = joined_df.select(
        *_PERIOD_KEY, "group", "topics", F.inline(F.array(*fact_structs))
    ).dropna(subset="value")
    return facts_df.filter(F.array_contains("topics", F.struct(*_TOPIC_KEY))).drop(
        "topics"
    )


def _percent(part: Column, total: Column) -> Column:
    return 100 * F.try_divide(part.cast("double"), total.cast("double"))
