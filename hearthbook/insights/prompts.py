"""Render prompts using only a user's context row.

Prompt text is defined in templates that the caller can override. Each template has a ``{facts}`` placeholder
for the user's figures; the chat template also has ``{question}``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.text import compact_json, fill_template
from hearthbook.marts.context import CONTEXT_COLUMNS
from hearthbook.sources.schemas import INSIGHT_TYPES

Templates = Mapping[str, str]

TEMPLATES: Templates = {
    "monthly": (
        "Below is one household's month in figures.\n\n{facts}\n\n"
        "Describe the main pattern in these figures, then make one suggestion that follows from it."
    ),
    "anomaly": (
        "Below is one household's recent spending.\n\n{facts}\n\n"
        "Point out any spike against its own trend or against its peers. If there is none, say so."
    ),
    "recommendation": (
        "Below are one household's income, spending and exceeded budgets.\n\n{facts}\n\n"
        "Give one piece of budgeting advice that it could act on next month."
    ),
    "chat": (
        "Below are one household's figures, followed by its question.\n\n{facts}\n\n"
        "Question: {question}\n\nAnswer concisely, from these figures alone."
    ),
}

# Context columns included in each prompt type.
_SPENDING_FIELDS = {
    "user_id",
    "last_month_spend",
    "over_budget_count",
    "over_budget_categories",
    "category_breakdown",
}
FIELDS_BY_INSIGHT_TYPE = {
    "monthly": set(CONTEXT_COLUMNS) - {"net_worth_6m_ago"},
    "anomaly": _SPENDING_FIELDS | {"peer_avg_spend", "pct_of_peer", "monthly_spend_6m"},
    "recommendation": _SPENDING_FIELDS | {"last_month_income"},
    "chat": set(CONTEXT_COLUMNS)
    - {"income_band", "net_worth_6m_ago", "peer_avg_spend"},
}
_LIST_FIELDS = {"over_budget_categories", "monthly_spend_6m", "category_breakdown"}


def facts(prompt_type: str) -> Column:
    """Format each field of the prompt type as a ``column: value`` line, rendering lists as JSON and null as None."""
    columns = [
        column
        for column in CONTEXT_COLUMNS
        if column in FIELDS_BY_INSIGHT_TYPE[prompt_type]
    ]
    values = [
        compact_json(column) if column in _LIST_FIELDS else F.col(column).cast("string")
        for column in columns
    ]
    format_str = "\n".join(f"{column}: %s" for column in columns)
    return F.format_string(
        format_str, *[F.coalesce(value, F.lit("None")) for value in values]
    )


def with_insight_prompt(
    requests: DataFrame, templates: Templates = TEMPLATES
) -> DataFrame:
    """Add ``facts`` and ``prompt`` to context rows that each have an ``insight_type``."""
    templates = {**TEMPLATES, **templates}
    prompts = {
        insight_type: fill_template(templates[insight_type], {"facts": F.col("facts")})
        for insight_type in INSIGHT_TYPES
    }
    facts_df = requests.withColumn(
        "facts",
        _select_by_insight_type(
            {insight_type: facts(insight_type) for insight_type in INSIGHT_TYPES}
        ),
    )
    return facts_df.withColumn("prompt", _select_by_insight_type(prompts))


def with_chat_prompt(
    questions: DataFrame, templates: Templates = TEMPLATES
) -> DataFrame:
    """Add ``facts`` and ``prompt`` to context rows that each have a ``question``."""
    template = templates.get("chat", TEMPLATES["chat"])
    prompt = fill_template(
        template, {"facts": F.col("facts"), "question": F.col("question")}
    )
    return questions.withColumn("facts", facts("chat")).withColumn("prompt", prompt)


def insight_prompts(context: DataFrame, templates: Templates = TEMPLATES) -> DataFrame:
    """Return one prompt per user and insight type."""
    requests = context.withColumn("insight_type", F.explode(F.lit(list(INSIGHT_TYPES))))
    return with_insight_prompt(requests, templates).select(
        "user_id", "insight_type", "facts", "prompt"
    )


def _select_by_insight_type(values_by_type: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("insight_type") == insight_type, value)
            for insight_type, value in values_by_type.items()
        ]
    )
