"""All prompts in this module are synthetic test data."""

from hearthbook.insights.model import call_model
from tests.models import make_echo_model
from tests.support import index_by_key


def test_task_count_is_capped_for_large_request_volumes(spark):
    cores = spark.sparkContext.defaultParallelism
    requests_df = spark.range(20 * cores, numPartitions=1).selectExpr(
        "id AS user_id", "'Why?' AS prompt"
    )
    replies_df = call_model(requests_df, make_echo_model(requests_per_task=1))
    replies = index_by_key(
        replies_df.selectExpr("user_id", "http_status", "spark_partition_id() AS task"),
        "user_id",
    )
    assert {
        user_id: row["http_status"] for user_id, row in replies.items()
    } == dict.fromkeys(range(20 * cores), 200)
    assert len({row["task"] for row in replies.values()}) == 4 * cores


def test_explicit_task_limits_override_defaults():
    assert make_echo_model(tasks=100).tasks_for(1_000_000, cores=2) == 100
    assert make_echo_model(tasks_per_core=10_000).tasks_for(1_000_000, cores=2) == 4_000
