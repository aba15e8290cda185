"""Answer each question independently, using only that user's context row. Nothing is logged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.insights.model import Model, call_model
from hearthbook.insights.prompts import TEMPLATES, Templates, with_chat_prompt
from hearthbook.insights.replies import answer_text, call_failure
from hearthbook.marts.serving import UnknownUserError
from hearthbook.operators.compose import create_report_df
from hearthbook.operators.lookup import lookup_join
from hearthbook.sources.scratch import materialize, scratch_scope

MAX_QUESTION_LENGTH = 2_000


class InvalidQuestion(ValueError):
    """The request failed a :func:`validate_questions` check. The message identifies which one."""


class ModelFailed(RuntimeError):
    """The model did not return an answer."""


class RateLimited(ModelFailed):
    """The model provider rate-limited the request. Retry later."""


def validate_questions(questions: DataFrame) -> DataFrame:
    """Add ``question_length``, in code points, and ``error``, which is null for a valid request."""
    user_id = F.col("user_id")
    length = F.length("question")
    error = (
        F.when(user_id.isNull() | (user_id < 1), "bad_user_id")
        .when(length.isNull() | (length == 0), "no_question")
        .when(length > MAX_QUESTION_LENGTH, "too_long")
    )
    return questions.withColumns({"question_length": length, "error": error})


def prepare_questions(
    questions: DataFrame, context: DataFrame, templates: Templates = TEMPLATES
) -> DataFrame:
    """Add ``facts`` and ``prompt``, or a ``refusal`` reason, to rows of ``call_id``, ``user_id`` and ``question``."""
    context_df = materialize(context, "context").withColumn("is_known", F.lit(True))
    joined_df = lookup_join(
        validate_questions(questions),
        context_df,
        ["user_id"],
        spread_by="call_id",
        how="left",
    )
    refusal = F.when(F.isnotnull("error"), "invalid").when(
        F.isnull("is_known"), "unknown_user"
    )
    prompt_cols = [
        F.when(refusal.isNull(), F.col(column)).alias(column)
        for column in ("facts", "prompt")
    ]
    return with_chat_prompt(joined_df, templates).select(
        *questions.columns, *prompt_cols, refusal.alias("refusal")
    )


def answer_questions(
    questions: DataFrame,
    context: DataFrame,
    model: Model,
    templates: Templates = TEMPLATES,
) -> DataFrame:
    """Return each question with its status and answer. Calls the model eagerly, once per accepted question."""
    prepared_df = materialize(
        prepare_questions(questions, context, templates).drop("facts"), "questions"
    )
    status = F.coalesce("refusal", call_failure(), F.lit("answered"))
    answers_df = call_model(prepared_df, model).select(
        "call_id",
        "user_id",
        "question",
        status.alias("status"),
        F.when(status == "answered", answer_text()).alias("answer"),
        F.when(status == "answered", F.col("model")).alias("model"),
    )
    return materialize(answers_df, "answers")


def answer_question(
    context: DataFrame,
    user_id: int,
    question: str,
    model: Model,
    templates: Templates = TEMPLATES,
) -> str:
    """Answer one question. Raises ``InvalidQuestion``, ``UnknownUserError``, ``RateLimited`` or ``ModelFailed``."""
    if (
        isinstance(user_id, bool)
        or not isinstance(user_id, int)
        or not isinstance(question, str)
    ):
        raise InvalidQuestion("a request has an integer user id and a text")
    question_df = create_report_df(
        context.sparkSession,
        [(0, user_id, question)],
        "call_id long, user_id long, question string",
    )
    if error := validate_questions(question_df).first().error:
        raise InvalidQuestion(error)
    with scratch_scope():
        result = answer_questions(
            question_df, context.filter(F.col("user_id") == user_id), model, templates
        ).first()
    if result.status == "unknown_user":
        raise UnknownUserError(f"there is no user {user_id}")
    if result.status != "answered":
        error_cls = RateLimited if result.status == "rate_limited" else ModelFailed
        raise error_cls(f"no answer for user {user_id}: {result.status}")
    return result.answer
