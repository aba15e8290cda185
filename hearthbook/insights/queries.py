"""Insight queries over a folder of source tables.

Insight requests and chat questions are read from ``model_calls``. Unless a model is provided, each request
replays the response recorded in its row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.insights import chat, freshness, grounding, prompts, replies
from hearthbook.insights.log import InsightLog
from hearthbook.insights.model import REPLAY_MODEL, REPLY_COLUMNS, Model
from hearthbook.insights.runs import InsightRun
from hearthbook.marts.live import LiveMarts
from hearthbook.marts.warehouse import Warehouse, sql_name
from hearthbook.sources.schemas import INSIGHT_TYPES
from hearthbook.sources.scratch import scratch_folder
from hearthbook.sources.tables import SourceFolder, Tables


def distinct_calls(sources: Tables, *call_types: str) -> DataFrame:
    """Return model calls of the given types, deduplicated by ``call_id``."""
    return (
        sources["model_calls"]
        .filter(F.col("call_type").isin(*call_types))
        .dropDuplicates(["call_id"])
    )


def insights_view(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Publish and read a live view of the log at ``log_dir``, defaulting to the source ``insights`` table."""
    query = (
        InsightLog(spark, log_dir).query()
        if log_dir
        else SourceFolder(spark, data_dir).query("insights")
    )
    Warehouse(spark, scratch_folder(spark, "warehouse")).publish_insights(query)
    return spark.table(sql_name("insights_view"))


def insight_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly, anomaly and recommendation prompts for each user."""
    return prompts.insight_prompts(LiveMarts.from_folder(spark, data_dir).user_context)


def validate_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chat request with the validation error, if any, that blocks it from being sent to a model."""
    questions = distinct_calls(SourceFolder(spark, data_dir), "chat")
    return chat.validate_questions(questions).select(
        "call_id", "user_id", "question_length", "error"
    )


def chat_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt for each valid question from a known user."""
    marts = LiveMarts.from_folder(spark, data_dir)
    questions = distinct_calls(marts.sources, "chat").select(
        "call_id", "user_id", "question"
    )
    return (
        chat.prepare_questions(questions, marts.user_context)
        .filter(F.isnull("refusal"))
        .drop("refusal")
    )


def answer_questions(
    spark: SparkSession, data_dir: str, model: Model = REPLAY_MODEL
) -> DataFrame:
    """Return each chat request with its answer or failure status."""
    marts = LiveMarts.from_folder(spark, data_dir)
    recorded_reply = F.struct(*REPLY_COLUMNS).alias("recorded")
    questions = distinct_calls(marts.sources, "chat").select(
        "call_id", "user_id", "question", recorded_reply
    )
    return chat.answer_questions(questions, marts.user_context, model)


def parse_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each recorded insight reply into a title and body, or a failure status."""
    calls = distinct_calls(SourceFolder(spark, data_dir), *INSIGHT_TYPES)
    return replies.with_parsed_insight(calls).select(
        "call_id", "status", "title", "body"
    )


def run_requested_insights(
    spark: SparkSession,
    data_dir: str,
    log_dir: str | None = None,
    model: Model = REPLAY_MODEL,
) -> DataFrame:
    """Generate on-demand insights, append them to the log at ``log_dir`` and return each request's outcome."""
    marts = LiveMarts.from_folder(spark, data_dir)
    log = InsightLog(spark, log_dir or scratch_folder(spark, "insights")).start_from(
        marts.sources["insights"]
    )
    requests = distinct_calls(marts.sources, *INSIGHT_TYPES).select(
        F.col("call_id").alias("request_id"),
        "user_id",
        F.col("call_type").alias("insight_type"),
        F.struct(*REPLY_COLUMNS).alias("recorded"),
    )
    run = InsightRun(log, model)
    run.write_requested(requests, marts.user_context)
    return requests.join(
        run.outcomes().drop("user_id", "insight_type"), "request_id", "left"
    ).select(
        F.col("request_id").alias("call_id"),
        "user_id",
        "insight_type",
        F.coalesce("status", F.lit("unknown_user")).alias("status"),
        "insight_id",
        "period_month",
        "title",
        "body",
    )


def generation_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call and token counts by day, model, call type and stop reason."""
    return replies.daily_usage(
        SourceFolder(spark, data_dir)["model_calls"].dropDuplicates(["call_id"])
    )


def latest_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest insight per user and type, with its freshness: current, stale or missing."""
    marts = LiveMarts.from_folder(spark, data_dir)
    return freshness.latest_insights(
        marts.sources["insights"], marts.dim_user, marts.latest_month
    )


def insight_grounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each stored insight for figures and claims that the user's data does not support."""
    marts = LiveMarts.from_folder(spark, data_dir)
    return grounding.audit_insights(marts.sources["insights"], marts.finance_marts())


def draft_grounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the grounding audit on drafts to catch hallucinated figures before they are stored."""
    marts = LiveMarts.from_folder(spark, data_dir)
    return grounding.audit_insights(
        marts.sources["insight_drafts"], marts.finance_marts()
    )
