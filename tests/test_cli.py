import json

import pyarrow.parquet as pq
import pytest

from hearthbook import cli
from hearthbook.insights.log import InsightLog
from hearthbook.sources.delimited import write_delimited
from hearthbook.sources.published import TableSet
from hearthbook.sources.schemas import CORE_TABLES
from hearthbook.sources.tables import SourceFolder
from tests.household import HOUSEHOLD_TABLES
from tests.support import make_arrow_table


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and combined stdout and stderr."""

    def run_command(command: str) -> tuple[int, str]:
        exit_code = cli.main(command.split(), spark)
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_end_to_end_from_csv_exports_to_stored_insights(
    spark, run, household_dir, tmp_path
):
    for name in CORE_TABLES:
        write_delimited(
            SourceFolder(spark, household_dir)[name], f"{tmp_path}/exports/{name}.csv"
        )
    for subcommand in ("load-taxonomy", "reload"):
        assert (
            run(f"{subcommand} --exports {tmp_path}/exports --target {tmp_path}/core")[
                0
            ]
            == 0
        )
    serving_args = f"--log {tmp_path}/log --catalog command_line_"
    assert (
        run(
            f"refresh --source {tmp_path}/core --target {tmp_path}/warehouse {serving_args}"
        )[0]
        == 0
    )

    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    assert (
        json.loads(run(f"user 1 summary {warehouse_arg}")[1])["last_month_net"]
        == "820.00"
    )
    assert run(f"user 999 peers {warehouse_arg}") == (
        1,
        "failed: there is no user 999\n",
    )

    exit_code, output = run(
        f"insights {warehouse_arg} --log {tmp_path}/log --model tests.models:ECHO --type anomaly"
    )
    assert exit_code == 0 and "stored 5 insights" in output
    assert InsightLog(spark, f"{tmp_path}/log").insights().count() == 5
    assert spark.newSession().table("command_line_ai_layer.insights_view").count() == 5
    exit_code, output = run(
        f"insights {warehouse_arg} --log {tmp_path}/log --model tests.models:OVERLOADED"
    )
    assert exit_code == 1 and "no usable reply" in output

    # The question is synthetic test data.
    spark.sql("SELECT 1L AS call_id, 2L AS user_id, 'Why?' AS question").write.parquet(
        f"{tmp_path}/questions"
    )
    exit_code, output = run(
        f"answer {warehouse_arg} --questions {tmp_path}/questions --model tests.models:ECHO"
    )
    assert exit_code == 0 and "answered" in output
    assert (
        "Question: Why?"
        in run(f"ask 2 Why? {warehouse_arg} --model tests.models:ECHO")[1]
    )
    assert run(f"ask 0 Why? {warehouse_arg} --model tests.models:ECHO") == (
        1,
        "failed: bad_user_id\n",
    )


def test_failed_checks_return_nonzero_exit_code(run, awkward_dir):
    exit_code, output = run(f"check --source {awkward_dir}")
    assert exit_code == 1
    assert "failed: unique on users.email: 5 failures" in output
    assert "failed: key rules of users: 10 of 28 rows" in output


def test_missing_table_error_includes_table_name(run, tmp_path):
    expected = "failed: no source has the table 'categories'\n"
    assert run(f"refresh --source {tmp_path} --target {tmp_path}/warehouse") == (
        1,
        expected,
    )


def test_jdbc_options_set_table_mapping_and_connection_count(run, monkeypatch):
    mounted_databases = []
    monkeypatch.setattr(
        cli,
        "mount_database",
        lambda spark, database: mounted_databases.append(database) or {},
    )
    run(
        "check --source jdbc:any --jdbc-schema core --jdbc-table bank_transactions=transactions --connections 3"
    )
    assert [
        (db.table_name("bank_transactions"), db.connections) for db in mounted_databases
    ] == [("core.transactions", 3)]


def test_merge_feed_and_refresh_spending_are_idempotent(run, awkward_dir, tmp_path):
    merge_results = [
        run(f"merge-feed --source {awkward_dir} --target {tmp_path}/ledger")
        for _ in range(2)
    ]
    assert (
        json.loads(merge_results[0][1]) == json.loads(merge_results[1][1])
        and json.loads(merge_results[0][1])["quarantine"] > 0
    )
    refresh_results = [
        run(f"refresh-spending --source {awkward_dir} --target {tmp_path}/mart")
        for _ in range(2)
    ]
    assert refresh_results == [(0, "applied\n"), (0, "nothing new\n")]


def test_stream_processes_available_input_files(spark, run, household_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("bank_transactions", HOUSEHOLD_TABLES["bank_transactions"]),
        tmp_path / "inbox/0.parquet",
    )
    assert (
        run(
            f"stream cashflow --inbox {tmp_path}/inbox --source {household_dir} --target {tmp_path}/live"
        )[0]
        == 0
    )
    assert TableSet(spark, f"{tmp_path}/live").row_counts() == {"cashflow_changes": 5}


def test_runs_query_by_name_and_rejects_unknown_name(
    spark, run, household_dir, tmp_path
):
    assert (
        run(f"query marts.top_category {household_dir} --output {tmp_path}/top")[0] == 0
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 2
    with pytest.raises(SystemExit):
        run(f"query marts.nothing {household_dir}")
