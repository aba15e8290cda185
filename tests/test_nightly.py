from decimal import Decimal
from unittest.mock import patch

from pyspark.sql import functions as F

from hearthbook.insights.log import InsightLog
from hearthbook.marts import finance, warehouse
from hearthbook.plans.nightly import run_nightly
from hearthbook.sources.tables import SourceFolder
from tests.models import make_echo_model
from tests.support import get_physical_plan, capture_plans


def test_nightly_run_batches_commits_across_task_waves(spark, household_dir, tmp_path):
    sequential_model = make_echo_model(tasks=1, requests_per_task=1)
    batch_sizes = []

    def spy_append(log, *args, original_append=InsightLog.append, **kwargs):
        batch_sizes.append(original_append(log, *args, **kwargs))
        return batch_sizes[-1]

    with patch.object(InsightLog, "append", spy_append):
        run_nightly(
            spark,
            SourceFolder(spark, household_dir),
            str(tmp_path),
            sequential_model,
            "june-1",
        )
    assert (len(batch_sizes), sum(batch_sizes)) == (3, 5)


def test_nightly_run_avoids_recomputation_from_range_partitioning(
    spark, household_dir, tmp_path
):
    with capture_plans(spark) as plans:
        result = run_nightly(
            spark,
            SourceFolder(spark, household_dir),
            str(tmp_path),
            make_echo_model(),
            "june-1",
        )
    assert [stage.status for stage in result.stages] == ["ok"] * 3
    assert not [plan for plan in plans if "rangepartitioning" in plan]


def test_fact_files_are_partitioned_by_month_and_user_range(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse, "USERS_PER_FILE", 10)
    users_df = spark.range(-20, 20).selectExpr(
        "id * id * id * 1000000000000000 AS user_id"
    )
    unknown_users_df = spark.sql(f"VALUES (NULL), ({2**63 - 1}) AS t(user_id)")
    facts_df = users_df.union(unknown_users_df).withColumn(
        "txn_month", F.expr("explode(array(DATE'2025-05-01', DATE'2026-05-01'))")
    )
    ranges = warehouse.user_ranges(users_df)
    published_df = warehouse.Warehouse(spark, str(tmp_path)).publish_table(
        "monthly_cashflow", facts_df, ranges
    )
    assert sorted(published_df.collect(), key=repr) == sorted(
        facts_df.collect(), key=repr
    )
    ids_per_file = (
        published_df.groupBy(F.input_file_name())
        .agg(F.sort_array(F.collect_list("user_id")))
        .collect()
    )
    user_ids = sorted(row.user_id for row in users_df.collect())
    expected = [
        user_ids[:10],
        user_ids[10:20],
        user_ids[20:30],
        [*user_ids[30:], 2**63 - 1],
    ]
    assert sorted(ids for _, ids in ids_per_file) == sorted(expected * 2)


def test_amounts_are_summed_exactly_without_wide_decimals(spark):
    amounts_by_account = {
        1: ["9999999999.99"] * 3,
        2: ["-9999999999.99", "0.01", None],
        3: ["-0.01", "0.01"],
        4: [None],
    }
    rows = [
        (account_id, amount and Decimal(amount))
        for account_id, amounts in amounts_by_account.items()
        for amount in amounts
    ]
    postings_df = spark.createDataFrame(rows, "account_id bigint, amount decimal(12,2)")
    accounts_df = spark.range(1, 5).selectExpr("id AS account_id", "id AS user_id")
    totals_df = finance.sum_per_user(
        postings_df, accounts_df, [], {"total": F.col("amount")}
    )
    assert (
        totals_df.schema.simpleString() == "struct<user_id:bigint,total:decimal(32,2)>"
    )
    assert "sum(total#" not in get_physical_plan(totals_df)
    assert dict(totals_df.collect()) == {
        1: Decimal("29999999999.97"),
        2: Decimal("-9999999999.98"),
        3: 0,
        4: None,
    }
