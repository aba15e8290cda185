"""All questions, replies and insight texts in this module are synthetic test data."""

import json
from collections import Counter
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from hearthbook.insights import chat, prompts, queries, sql
from hearthbook.insights.grounding import audit_insights
from hearthbook.insights.log import InsightLog, InvalidInsights
from hearthbook.insights.model import GROUNDING_PROMPT, Model, Reply, text_reply
from hearthbook.insights.replies import with_parsed_insight
from hearthbook.insights.runs import InsightFailed, InsightRun
from hearthbook.marts.live import LiveMarts
from hearthbook.marts.serving import UnknownUserError
from hearthbook.marts.sql import USER_CONTEXT
from hearthbook.sources.journal import Journal
from hearthbook.sources.scratch import materialize
from tests.household import HOUSEHOLD_TABLES, MAY
from tests.models import ECHO, RateLimitError, count_calls_per_user, make_echo_model
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    index_by_key,
    records,
    run_sql,
    make_source_df,
    inject_crash,
    parse_utc,
)

NOW = parse_utc("2026-06-01")
PROMPT_FIELDS = {
    "monthly": """user_id income_band latest_month last_month_income last_month_spend last_month_net top_category
        top_category_spend over_budget_count over_budget_categories net_worth_latest net_worth_6m_change
        peer_avg_spend pct_of_peer monthly_spend_6m category_breakdown""",
    "anomaly": """user_id last_month_spend over_budget_count over_budget_categories peer_avg_spend pct_of_peer
        monthly_spend_6m category_breakdown""",
    "recommendation": """user_id last_month_income last_month_spend over_budget_count over_budget_categories
        category_breakdown""",
    "chat": """user_id latest_month last_month_income last_month_spend last_month_net top_category top_category_spend
        over_budget_count over_budget_categories net_worth_latest net_worth_6m_change pct_of_peer monthly_spend_6m
        category_breakdown""",
}
REFERENCE_SQL = {
    queries.insights_view: sql.INSIGHT_LOG,
    queries.validate_questions: sql.VALIDATED_QUESTIONS,
    queries.answer_questions: sql.ANSWERED_QUESTIONS,
    queries.parse_insights: sql.PARSED_INSIGHTS,
    queries.generation_usage: sql.DAILY_USAGE,
    queries.latest_insights: sql.LATEST_INSIGHTS,
}


@pytest.fixture(scope="module")
def context(spark, household_dir):
    return materialize(
        LiveMarts.from_folder(spark, household_dir).user_context, "context"
    )


@pytest.fixture
def log(spark, tmp_path):
    return InsightLog(spark, str(tmp_path / "log")).start_from(
        make_source_df(spark, "insights", HOUSEHOLD_TABLES["insights"])
    )


def make_insights_df(spark, num_rows: int):
    columns = [
        "id AS request_id",
        "1L AS user_id",
        "'anomaly' AS insight_type",
        "'t' AS title",
        "'b' AS body",
    ]
    return spark.range(num_rows, numPartitions=3).selectExpr(*columns, "'m' AS model")


def format_as_json(value: object) -> str:
    if isinstance(value, list):
        return "[" + ",".join(map(format_as_json, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f'"{key}":{format_as_json(item)}' for key, item in value.items())
            + "}"
        )
    return (
        str(value)
        if isinstance(value, Decimal)
        else json.dumps(value, ensure_ascii=False, default=str)
    )


def expected_facts(row: dict, prompt_type: str) -> str:
    fields = {
        name: value
        for name, value in row.items()
        if name in PROMPT_FIELDS[prompt_type].split()
    }
    return "\n".join(
        f"{name}: {format_as_json(value) if isinstance(value, list) else value}"
        for name, value in fields.items()
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


def test_requested_insights_replay_recorded_replies(spark, data_dir):
    outcomes_df = queries.run_requested_insights(spark, data_dir)
    assert_matches_sql(outcomes_df.drop("insight_id"), data_dir, sql.REQUEST_OUTCOMES)
    new_ids = list(index_by_key(outcomes_df.filter("status = 'stored'"), "insight_id"))
    existing_ids = run_sql(data_dir, sql.INSIGHT_LOG)["insight_id"].to_pylist()
    assert min(new_ids, default=1) > max(existing_ids, default=0)


def test_prompts_render_user_context(spark, data_dir):
    context_by_user = {
        row["user_id"]: row for row in run_sql(data_dir, USER_CONTEXT).to_pylist()
    }
    insight_prompts = index_by_key(
        queries.insight_prompts(spark, data_dir), "user_id", "insight_type"
    )
    assert len(insight_prompts) == 3 * len(context_by_user)
    for (user_id, insight_type), row in insight_prompts.items():
        assert row["facts"] == expected_facts(context_by_user[user_id], insight_type)
        assert row["prompt"] == prompts.TEMPLATES[insight_type].format(**row)

    questions = run_sql(data_dir, sql.VALIDATED_QUESTIONS).to_pylist()
    chat_prompts = index_by_key(queries.chat_prompts(spark, data_dir), "call_id")
    assert set(chat_prompts) == {
        row["call_id"]
        for row in questions
        if not row["error"] and row["user_id"] in context_by_user
    }
    for row in chat_prompts.values():
        assert row["facts"] == expected_facts(context_by_user[row["user_id"]], "chat")
        assert row["prompt"] == prompts.TEMPLATES["chat"].format(**row)


def test_custom_template_overrides_default(context):
    prompts_df = prompts.insight_prompts(context, {"recommendation": "Advise: {facts}"})
    assert index_by_key(prompts_df, "user_id", "insight_type")[2, "recommendation"][
        "prompt"
    ].splitlines() == [
        "Advise: user_id: 2",
        "last_month_income: 0.00",
        "last_month_spend: 157.51",
        "over_budget_count: 1",
        'over_budget_categories: ["Housing"]',
        'category_breakdown: [{"category":"Housing","spend":100.01},{"category":"Food","spend":57.50}]',
    ]


def test_reply_parsing_matches_strict_json_parser(spark):
    def reject_constant(constant: str):
        raise ValueError(constant)

    def parse_expected(text: str) -> tuple:
        try:
            value = json.loads(text, parse_constant=reject_constant)
        except ValueError:
            return "bad_json", None, None
        fields = (
            [value.get("title"), value.get("body")]
            if isinstance(value, dict)
            else [None]
        )
        return (
            ("ok", *fields)
            if all(isinstance(field, str) for field in fields)
            else ("bad_fields", None, None)
        )

    # Fuzz the parser by corrupting a valid reply at random positions.
    rng = Random(5)
    valid_json = '{"title": "a\\n\\u00e9", "n": [1.5e3, -0, null, {"title": true}], "body": "b", "body": "💸"}'
    fuzz_tokens = [
        *"{}[],:\"\\ \t\n\x0c\xa0\0/#+-.0e'",
        "",
        "NaN",
        "Infinity",
        "null",
        "/**/",
        '"title":',
    ]
    texts = set()
    while len(texts) < 6_000:
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(fuzz_tokens)
                + text[position + rng.choice([0, 0, 1, 5]) :]
            )
        texts.add(text)
    calls_df = spark.createDataFrame(
        [(text, 200, [("text", text)]) for text in texts],
        "text string, http_status int, blocks array<struct<block_type:string,text:string>>",
    )
    for row in records(with_parsed_insight(calls_df)):
        assert (row["status"], row["title"], row["body"]) == parse_expected(
            row["text"]
        ), row["text"]


def test_reply_parsing_handles_deeply_nested_json(spark):
    nested_array = "[" * 2_400 + "]" * 2_400
    texts = [
        f'{{"extra": {nested_array}, "title": "t", "body": "b"}}',
        f'{{"title": {nested_array}, "body": "b"}}',
    ]
    schema = "http_status int, blocks array<struct<block_type:string,text:string>>"
    calls_df = spark.createDataFrame(
        [(200, [("text", text)]) for text in texts], schema
    )
    assert [row.status for row in with_parsed_insight(calls_df).collect()] == [
        "ok",
        "bad_fields",
    ]


def test_append_assigns_increasing_unique_ids_and_updates_existing_view(spark, log):
    log.create_view("insights_so_far")
    initial_files = set(log.insights().inputFiles())
    assert [
        log.append(make_insights_df(spark, count), NOW, f"run-{count}")
        for count in (10_000, 0, 2)
    ] == [10_000, 0, 2]
    first_ids, second_ids = (
        sorted(index_by_key(log.stored_by(run_id), "insight_id"))
        for run_id in ("run-10000", "run-2")
    )
    assert 7 < first_ids[0] and first_ids[-1] < second_ids[0]
    assert spark.table("insights_so_far").count() == 10_003
    assert initial_files < set(log.insights().inputFiles())


def test_snapshots_before_and_after_append_are_isolated_in_one_query(spark, log):
    before_df = log.insights().groupBy("user_id").count()
    log.append(make_insights_df(spark, 2), NOW)
    after_df = log.insights().groupBy("user_id").count()
    assert sorted(row["count"] for row in before_df.union(after_df).collect()) == [1, 3]


@pytest.mark.parametrize(
    ("column", "value"),
    [("insight_type", "weekly"), ("title", None), ("user_id", None)],
)
def test_append_rejects_batch_with_invalid_row(spark, log, column, value):
    corrupted_col = F.when(F.col("request_id") == 1, value).otherwise(F.col(column))
    with pytest.raises(InvalidInsights, match="1 of 3"):
        log.append(make_insights_df(spark, 3).withColumn(column, corrupted_col), NOW)
    assert log.insights().count() == 1


def test_uncommitted_append_is_not_visible(spark, log):
    with inject_crash(Journal, "commit"), pytest.raises(SimulatedCrash):
        log.append(make_insights_df(spark, 3), NOW)
    assert log.insights().count() == 1


def test_failures_are_isolated_per_user(context, log):
    faults = {
        1: RateLimitError(),
        2: KeyError("bug"),
        3: Reply(200, blocks=7),
        4: text_reply("{", "echo"),
    }
    run = InsightRun(
        log, make_echo_model(faults=faults, calls_per_task=4, tasks=2), created_at=NOW
    )
    assert run.write_for_all(context, "anomaly") == 1
    outcomes = index_by_key(run.outcomes(), "user_id")
    statuses = [outcomes[user_id]["status"] for user_id in range(1, 6)]
    assert statuses == ["rate_limited", "api_error", "api_error", "bad_json", "stored"]
    stored_values = [
        outcomes[5][name]
        for name in ("insight_type", "period_month", "title", "model", "created_at")
    ]
    assert stored_values == ["anomaly", MAY, GROUNDING_PROMPT, "echo", NOW]
    (usage,) = records(run.usage())
    assert (usage["calls"], usage["input_tokens"], usage["calls_without_usage"]) == (
        2,
        10,
        1,
    )


def test_resumed_run_retries_only_failed_requests(context, log, tmp_path):
    failing_run = InsightRun(
        log, make_echo_model(tmp_path, {2: RateLimitError()}), "june"
    )
    first_batch_count = next(failing_run.in_installments(context, "monthly", 2))
    assert 0 < first_batch_count < 4
    assert failing_run.write_for_all(context, "monthly", 3) == 4 - first_batch_count
    failed_attempts = count_calls_per_user(tmp_path)[2]

    resumed_run = InsightRun(log, make_echo_model(tmp_path), "june")
    assert [resumed_run.write_for_all(context, "monthly") for _ in range(2)] == [1, 0]
    assert count_calls_per_user(tmp_path) == {
        1: 1,
        2: failed_attempts + 1,
        3: 1,
        4: 1,
        5: 1,
    }
    assert {
        row["status"]
        for row in index_by_key(resumed_run.outcomes(), "insight_id").values()
    } == {"stored"}
    with pytest.raises(ValueError, match="monthly"):
        resumed_run.write_for_all(context, "anomaly")
    assert InsightRun(log, ECHO, "007").write_for_all(context, "monthly") == 5
    assert [log.stored_by(run_id).count() for run_id in ("june", "007", "7")] == [
        5,
        5,
        0,
    ]


def test_resumed_run_reuses_replies_received_before_crash(context, log, tmp_path):
    run = InsightRun(log, make_echo_model(tmp_path), "june")
    with inject_crash(InsightLog, "append"), pytest.raises(SimulatedCrash):
        run.write_for_all(context, "monthly")
    assert run.write_for_all(context, "monthly") == 5
    assert set(count_calls_per_user(tmp_path).values()) == {1}


def test_calls_are_partitioned_and_batched_by_request_count_by_default(
    spark, context, log
):
    def reply_with_task_id(request):
        return text_reply(
            json.dumps({"title": str(TaskContext.get().taskAttemptId()), "body": ""}),
            "m",
        )

    model = Model("m", reply_with_task_id)
    num_users = 2 * spark.sparkContext.defaultParallelism * model.requests_per_task
    large_context_df = (
        context.filter("user_id = 1")
        .withColumn("user_id", F.explode(F.expr(f"sequence(1L, {num_users}L)")))
        .coalesce(1)
    )
    run = InsightRun(log, model)
    batch_sizes = list(run.in_installments(large_context_df, "monthly"))
    assert len(batch_sizes) == 2 and sum(batch_sizes) == num_users
    questions_df = large_context_df.selectExpr(
        "user_id AS call_id", "user_id", "'Why?' AS question"
    )
    answers_df = chat.answer_questions(questions_df, large_context_df, model)
    for replies_df in (run.outcomes().select("title"), answers_df.select("answer")):
        assert (
            max(Counter(replies_df.collect()).values()) <= 1.1 * model.requests_per_task
        )


def test_answer_question_returns_answer_or_raises_specific_error(context):
    model = make_echo_model(faults={2: RateLimitError(), 3: KeyError("bug")})
    assert "Question: Why?" in chat.answer_question(context, 1, "Why?", model)
    expected_errors = {
        (1, ""): chat.InvalidQuestion,
        (0, "Why?"): chat.InvalidQuestion,
        (None, "Why?"): chat.InvalidQuestion,
        (999, "Why?"): UnknownUserError,
        (2, "Why?"): chat.RateLimited,
        (3, "Why?"): chat.ModelFailed,
    }
    for request, error_type in expected_errors.items():
        with pytest.raises(error_type) as exc_info:
            chat.answer_question(context, *request, model)
        assert exc_info.type is error_type


def test_write_for_user_stores_insight_or_raises(context, log):
    model = make_echo_model(faults={2: RateLimitError()})
    insight_id = InsightRun(log, model).write_for_user(context, 1, "recommendation")
    assert index_by_key(log.insights(), "insight_id")[insight_id]["user_id"] == 1
    with pytest.raises(InsightFailed, match="rate_limited"):
        InsightRun(log, model).write_for_user(context, 2, "monthly")
    with pytest.raises(UnknownUserError):
        InsightRun(log, model).write_for_user(context, 999, "monthly")


def test_model_is_called_once_and_only_for_valid_questions_from_known_users(
    spark, context, tmp_path
):
    rows = [(1, 2, "Why?"), (2, 999, "Why?"), (3, 0, "Why?"), (4, 1, "")]
    questions_df = spark.createDataFrame(
        rows, "call_id long, user_id long, question string"
    )
    answers_df = chat.answer_questions(questions_df, context, make_echo_model(tmp_path))
    statuses = [row.status for row in answers_df.orderBy("call_id").collect()]
    assert statuses == ["answered", "unknown_user", "invalid", "invalid"]
    echo_reply = json.loads(index_by_key(answers_df, "call_id")[1]["answer"])
    assert (
        echo_reply["title"] == GROUNDING_PROMPT and "user_id: 2\n" in echo_reply["body"]
    )
    assert count_calls_per_user(tmp_path) == {2: 1}


def test_audit_distinguishes_supported_from_unsupported_claims(spark, household_dir):
    cases = [
        (
            1,
            MAY,
            "You earned $1,000.00, spent $180 and kept 82%. Peers spend $169.",
            "supported",
            [],
        ),
        (
            1,
            MAY,
            "Food fell by 10 percent to $90. Your net worth grew to $0.65k.",
            "supported",
            [],
        ),
        (2, MAY, "Housing is over budget.", "supported", []),
        (1, date(2026, 4, 15), "You spent $100 on Food.", "supported", []),
        (1, None, "You kept $820.", "supported", []),
        (1, MAY, "Food is not over budget.", "supported", []),
        (
            1,
            MAY,
            "You spent $4,321 on Housing, up 37%.",
            "unsupported",
            ["$4,321", "37%"],
        ),
        (
            1,
            MAY,
            "Food rose. Housing exceeded its limit.",
            "unsupported",
            ["Food rose", "Housing is over budget"],
        ),
        (2, MAY, "You put $57.50 toward Housing.", "unsupported", ["$57.50"]),
        (
            2,
            MAY,
            "You kept $820, thanks to Transport.",
            "unsupported",
            ["$820", "Transport"],
        ),
        (
            5,
            MAY,
            "Calm. " * 5_000 + "Your savings grew by $9.",
            "unsupported",
            ["$9", "net worth rose"],
        ),
        (1, MAY, "Foodies rejoice: a calm month in 2026.", "no_claims", []),
        (999, MAY, "You spent $1.", "unknown_user", ["$1"]),
        (1, MAY, "You spent 4321.00 this month.", "unsupported", ["4321.00"]),
        (1, MAY, "You spent 180.01 this month.", "unsupported", ["180.01"]),
        (1, MAY, "You spent 180.00 in the month from 2026-05-01.", "supported", []),
        (
            1,
            MAY,
            "The month from 2026-04-01 closed with outgoings of $100, not $180.",
            "unsupported",
            ["$180"],
        ),
        (1, MAY, "You spent 4,321 USD on Food.", "unsupported", ["4,321 USD"]),
        (1, MAY, "YOU SPENT 90 USD ON FOOD.", "supported", []),
        (
            1,
            MAY,
            "You spent $180 million. You spent $180K.",
            "unsupported",
            ["$180 million", "$180K"],
        ),
        (1, MAY, "You spent $0.18K and earned $1 thousand.", "supported", []),
        (
            1,
            MAY,
            "You earned $180 and spent $1,000.",
            "unsupported",
            ["$180", "$1,000"],
        ),
        (1, MAY, "Your net cashflow was -$820.", "unsupported", ["-$820"]),
        (2, MAY, "Your net cashflow was −$157.51.", "supported", []),
        (2, MAY, "On Food you spent 57.50, and on Housing about $99.", "supported", []),
        (
            1,
            MAY,
            "Food and Housing are over budget.",
            "unsupported",
            ["Food is over budget", "Housing is over budget"],
        ),
        (1, MAY, "You exceeded 9 budgets.", "unsupported", ["9"]),
        (2, MAY, "You exceeded 1 of your budgets.", "supported", []),
        (2, MAY, "Nothing is over budget.", "unsupported", ["no budget is exceeded"]),
        (1, MAY, "Wondering what you earned? It was 1000.00.", "supported", []),
        (1, MAY, "You spent 106.7% of what similar households did.", "supported", []),
        (
            1,
            MAY,
            "last_month_net: 820.00\npct_of_peer: 106.7\nnet_worth_6m_change: 450.00",
            "supported",
            [],
        ),
        (
            1,
            MAY,
            "last_month_spend: 820.00\nover_budget_count: 0",
            "unsupported",
            ["820.00"],
        ),
        (1, MAY, "You spent $180. Reference 4711.", "unverified", []),
        (1, MAY, "Food: １２３４.", "unverified", []),
    ]
    rows = [
        (i, case[0], "monthly", case[1], "", case[2], "m", parse_utc("2026-05-20"))
        for i, case in enumerate(cases)
    ]
    marts = LiveMarts.from_folder(spark, household_dir).finance_marts()
    audit_results = records(
        audit_insights(make_source_df(spark, "insights", rows), marts).orderBy(
            "insight_id"
        )
    )
    assert [(row["verdict"], row["unsupported_claims"]) for row in audit_results] == [
        case[3:] for case in cases
    ]


def test_audit_covers_every_insight(spark, data_dir):
    audit_results = index_by_key(
        queries.insight_grounding_audit(spark, data_dir), "insight_id"
    )
    assert set(audit_results) == set(
        run_sql(data_dir, sql.INSIGHT_LOG)["insight_id"].to_pylist()
    )
    assert all(
        len(row["unsupported_claims"]) <= row["claim_count"]
        for row in audit_results.values()
    )


def test_sixteen_task_waves_are_committed_in_five_batches(context, log):
    large_context_df = context.filter("user_id = 1").withColumn(
        "user_id", F.explode(F.expr("sequence(1L, 160L)"))
    )
    run = InsightRun(log, make_echo_model(tasks=1, requests_per_task=10))
    batch_sizes = list(run.in_installments(large_context_df, "anomaly"))
    assert len(batch_sizes) == 5 and sum(batch_sizes) == 160
    assert sorted(
        row["user_id"] for row in index_by_key(run.outcomes(), "insight_id").values()
    ) == list(range(1, 161))
