from datetime import date
from decimal import Decimal

import pytest

from hearthbook.marts.history import MartHistory
from hearthbook.marts.warehouse import MART_TABLES, Warehouse
from hearthbook.operators import sizing
from hearthbook.plans import incremental, ingest, queries, reload, sql
from hearthbook.plans.nightly import run_nightly
from hearthbook.plans.refresh import refresh_marts
from hearthbook.quality.checks import ChecksFailedError
from hearthbook.quality.sql import MARTS, STAGING_VIEWS
from hearthbook.sources.delimited import write_delimited
from hearthbook.sources.published import TableSet
from hearthbook.sources.schemas import CORE_TABLES
from hearthbook.sources.tables import SourceFolder
from tests.household import HOUSEHOLD_TABLES, make_delivery, make_transaction
from tests.models import count_calls_per_user, make_echo_model
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    capture_plans,
    run_sql,
    get_sample_dir,
    find_table_scans,
    make_source_df,
    inject_crash,
    parse_utc,
    write_sources,
)

REFERENCE_SQL = {
    queries.load_transaction_feed: sql.VALIDATED_DELIVERIES,
    queries.upsert_transactions: sql.MERGED_TRANSACTIONS,
    queries.incremental_spending_refresh: sql.MERGED_SPENDING,
    queries.snapshot_cashflow_history: sql.CASHFLOW_HISTORY,
}
LOAD_TIME = parse_utc("2026-06-01")
TXN_9_MOVED_TO_APRIL = make_delivery(
    1, "2026-06-02", 9, 21, "2026-04-10T00:00:00", "7", 101
)
TXN_9_STALE_VERSION = make_delivery(
    2, "2026-06-01", 9, 31, "2026-01-10T00:00:00", "8", 201
)
NEW_PURCHASE = make_delivery(
    3, "2026-06-01", 11, 21, "2026-05-31T23:00:00Z", "42.495", 201
)
BAD_AMOUNT = make_delivery(4, "2026-06-03", 11, 21, "2026-05-31T23:00:00Z", "lots", 201)


def export(spark, output_dir, tables: dict[str, list[tuple]]) -> str:
    for name in CORE_TABLES:
        df = make_source_df(spark, name, tables[name]).drop("created_at", "currency")
        write_delimited(df.coalesce(2), f"{output_dir}/{name}.csv")
    return str(output_dir)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


def test_quarantine_stores_raw_invalid_deliveries_without_duplicates(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        queries.load_transaction_feed(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        TableSet(spark, str(tmp_path))[ingest.QUARANTINE],
        awkward_dir,
        sql.QUARANTINED_DELIVERIES,
    )


def test_upsert_handles_extreme_timestamps(spark, tmp_path):
    timestamps = [
        "0001-01-01T00:00:00+18:00",
        "1582-10-10T12:00:00",
        "9999-12-31T23:59:59-18:00",
    ]
    feed = [
        make_delivery(n, "2026-06-01", 20 + n, 21, ts, "1", 201)
        for n, ts in enumerate(timestamps)
    ]
    feed += [
        make_delivery(9 + n, "2026-06-02", 20 + n, 21, ts, "2", 201)
        for n, ts in enumerate(timestamps)
    ]
    source_dir = write_sources(tmp_path, HOUSEHOLD_TABLES | {"transaction_feed": feed})
    assert (
        queries.upsert_transactions(spark, source_dir)
        .filter("origin = 'inserted'")
        .count()
        == 3
    )
    spending_df = queries.incremental_spending_refresh(spark, source_dir).filter(
        "total_spend < 5"
    )
    assert [row.total_spend for row in spending_df.select("total_spend").collect()] == [
        2,
        2,
        2,
    ]


def test_upsert_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    with inject_crash(TableSet, "publish"), pytest.raises(SimulatedCrash):
        queries.upsert_transactions(spark, awkward_dir, str(tmp_path))
    assert not TableSet(spark, str(tmp_path))
    for _ in range(2):
        merged_df = queries.upsert_transactions(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(merged_df, awkward_dir, sql.MERGED_TRANSACTIONS)


def test_merges_keep_latest_version_and_skip_unaffected_partitions(
    spark, household_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "IDS_PER_TURN", 10)
    sources = SourceFolder(spark, household_dir)
    tables = TableSet(spark, str(tmp_path))

    def merge(*deliveries: tuple) -> None:
        feed_df = make_source_df(spark, "transaction_feed", deliveries)
        ingest.merge_feed(tables, feed_df, sources, sources["bank_transactions"])

    merge(NEW_PURCHASE)
    may_dirs = tables.folders(ingest.TRANSACTIONS, ["2026-05-01_0"])
    with capture_plans(spark) as plans:
        merge(TXN_9_MOVED_TO_APRIL, BAD_AMOUNT)
    (lookup_scan,) = [
        scan
        for scan in find_table_scans("bank_transactions", plans)
        if "part=2026-05-01" in scan
    ]
    assert (
        "GreaterThanOrEqual(transaction_id,9), LessThanOrEqual(transaction_id,9)"
        in lookup_scan
    )
    merge(TXN_9_STALE_VERSION, TXN_9_MOVED_TO_APRIL)
    merged = index_by_key(tables[ingest.TRANSACTIONS], "transaction_id")
    actual = {
        n: (str(merged[n]["amount"]), merged[n]["origin"], merged[n]["versions"])
        for n in (1, 9, 11)
    }
    assert actual == {
        1: ("100.00", "kept", 0),
        9: ("7.00", "updated", 2),
        11: ("42.50", "inserted", 1),
    }
    merge(make_delivery(5, "2026-06-04", 10, 41, "2026-05-08T00:00:00", "1", 5001))
    assert (
        may_dirs and tables.folders(ingest.TRANSACTIONS, ["2026-05-01_0"]) == may_dirs
    )


def test_correction_moves_spending_and_updates_only_affected_months(
    spark, household_dir, tmp_path
):
    sources = SourceFolder(spark, household_dir)
    feed_df = make_source_df(spark, "transaction_feed", [TXN_9_MOVED_TO_APRIL])

    def open_tables() -> TableSet:
        return TableSet(spark, str(tmp_path))

    incremental.initialize_spending(open_tables(), sources)
    initial_dirs = open_tables().folders(incremental.SPENDING_CHANGES)
    with inject_crash(TableSet, "publish"), pytest.raises(SimulatedCrash):
        incremental.apply_batch(open_tables(), sources, feed_df)
    with capture_plans(spark) as plans:
        assert [
            incremental.apply_batch(open_tables(), sources, feed_df) for _ in range(2)
        ] == [True, False]
    assert [
        "LessThanOrEqual(transaction_id,9)" in scan
        for scan in find_table_scans("bank_transactions", plans)
    ] == [True]

    rows = index_by_key(
        incremental.read_current_spending(open_tables()).filter(
            "txn_month < '2026-05-01'"
        ),
        "user_id",
        "group_id",
    )
    assert {key: str(row["total_spend"]) for key, row in rows.items()} == {
        (1, 2): "100.00",
        (2, 1): "7.00",
    }
    current_dirs = open_tables().folders(incremental.SPENDING_CHANGES)
    assert (
        set(initial_dirs) < set(current_dirs)
        and len(current_dirs) == len(initial_dirs) + 2
    )


def test_distinct_feeds_with_same_size_and_date_are_both_applied(spark, tmp_path):
    for i, amount in enumerate(["7", "1000"]):
        feed = [
            make_delivery(
                i, "2026-06-01", 20 + i, 21, "2026-05-09T00:00:00", amount, 201
            )
        ]
        source_dir = write_sources(
            tmp_path / amount, HOUSEHOLD_TABLES | {"transaction_feed": feed}
        )
        mart_df = queries.incremental_spending_refresh(
            spark, source_dir, str(tmp_path / "mart")
        )
    assert mart_df.filter(
        "user_id = 2 AND group_id = 2"
    ).first().total_spend == Decimal("1064.50")


def test_history_tracks_versions_across_gaps_crashes_and_reruns(spark, tmp_path):
    def record_snapshot(snapshot_date: date | None, *rows: tuple) -> bool:
        return history.record(
            spark.createDataFrame(rows, "key string, figure int"), snapshot_date
        )

    history, (june_1, june_2, june_4) = MartHistory(spark, str(tmp_path), ["key"]), [
        date(2026, 6, n) for n in (1, 2, 4)
    ]
    assert record_snapshot(None, ("a", 1), ("b", None), (None, 3)) and record_snapshot(
        june_1, ("a", 2), (None, 3)
    )
    with inject_crash(TableSet, "publish"), pytest.raises(SimulatedCrash):
        record_snapshot(june_2, ("a", 9))
    assert [
        record_snapshot(june_4, ("a", 2), ("b", None), (None, 3)) for _ in range(2)
    ] == [True, False]
    assert sorted(map(tuple, history.versions().collect()), key=str) == [
        ("a", 1, None, june_1, 1),
        ("a", 2, june_1, None, 2),
        ("b", 1, None, june_1, None),
        ("b", 2, june_4, None, None),
        (None, 1, None, None, 3),
    ]
    assert dict(history.as_of(june_2).collect()) == {"a": 2, None: 3}


def test_refresh_publishes_all_tables_and_views(spark, tmp_path):
    report = index_by_key(
        queries.refresh_marts(spark, get_sample_dir(), str(tmp_path)), "object_name"
    )
    definitions = STAGING_VIEWS | MARTS
    assert set(report) == set(definitions)
    for name, row in report.items():
        expected = run_sql(get_sample_dir(), definitions[name])
        assert (row["status"], row["row_count"]) == ("ok", expected.num_rows)
        assert row["stored_as"] == ("table" if name in MART_TABLES else "view")
        assert_same_rows(spark.table(f"{row['layer']}_{name}"), expected)


def test_failed_check_skips_only_downstream_objects(spark, household_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    refresh_marts(
        SourceFolder(spark, household_dir), warehouse
    ).checks.raise_if_failed()
    overrides = {
        "bank_transactions": [make_transaction(1, 404, "2026-05-01", "1.00", 201)],
        "account_balances": HOUSEHOLD_TABLES["account_balances"][:1],
    }
    result = refresh_marts(
        SourceFolder(
            spark, write_sources(tmp_path / "bad", HOUSEHOLD_TABLES | overrides)
        ),
        warehouse,
    )

    refreshed = {"dim_user", "dim_category", "net_worth_monthly"}
    assert result.skipped == {"stg_transactions", *MART_TABLES} - refreshed
    assert warehouse["net_worth_monthly"].count() == 1
    assert_matches_sql(warehouse["user_context"], household_dir, MARTS["user_context"])
    with pytest.raises(
        ChecksFailedError,
        match="relationships on bank_transactions.account_id: 1 failures",
    ):
        result.checks.raise_if_failed()


def test_refresh_reports_mart_with_failed_check(spark, idle_dir):
    report = index_by_key(queries.refresh_marts(spark, idle_dir), "object_name")
    assert {
        name: row["row_count"] for name, row in report.items() if row["status"] != "ok"
    } == {"user_context": 5}
    assert report["user_context"]["status"] == "failed"


def test_reload_fills_defaults_and_is_atomic(spark, household_dir, tmp_path):
    target = TableSet(spark, str(tmp_path / "target"))
    valid_dir = export(spark, tmp_path / "good", HOUSEHOLD_TABLES)
    assert reload.load_taxonomy(valid_dir, target).published
    taxonomy_dirs = target.folders("categories")
    assert reload.reload_sources(valid_dir, target, LOAD_TIME) == []

    overrides = {
        "budgets": [],
        "bank_transactions": [make_transaction(1, 11, "2026-05-01", "-1.00", 201)],
    }
    violations = reload.reload_sources(
        export(spark, tmp_path / "bad", HOUSEHOLD_TABLES | overrides),
        target,
        parse_utc("2026-07-01"),
    )
    assert violations == [("bank_transactions", "value", 1, 1)]

    for tables in (target, TableSet(spark, str(tmp_path / "target"))):
        assert tables.folders("categories") == taxonomy_dirs
        for name in set(CORE_TABLES) - {"users"}:
            assert_matches_sql(tables[name], household_dir, f"SELECT * FROM {name}")
    totals = index_by_key(reload.control_totals(target), "table_name")
    assert totals["users"]["loaded_at"] == LOAD_TIME
    assert list(totals["bank_transactions"].values())[1:] == [
        10,
        20,
        82,
        Decimal("1512.51"),
        None,
    ]


def test_invalid_record_blocks_publishing_both_lookup_tables(spark, tmp_path):
    (tmp_path / "categories.csv").write_text(
        'category_id,name,parent_category_id,kind\n2,Child first,1,expense\n1,"",,expense\n3,Odd,404,Expense\n'
    )
    (tmp_path / "merchants.csv").write_text(
        "merchant_id,name,default_category_id\n1,A,404\n2,,2\n3,B,2\n3,C,2\n"
    )
    result = reload.load_taxonomy(
        str(tmp_path), TableSet(spark, str(tmp_path / "target"))
    )
    errors = [
        row.error for row in result.records.orderBy("entity", "entity_id").collect()
    ]
    assert errors == [
        None,
        None,
        "bad_kind",
        "unknown_category",
        "missing_value",
        "repeated_id",
        "repeated_id",
    ]
    assert not result.published and not TableSet(spark, str(tmp_path / "target"))


def test_nightly_pipeline_runs_end_to_end_and_is_idempotent(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "sources",
        HOUSEHOLD_TABLES | {"transaction_feed": [NEW_PURCHASE, BAD_AMOUNT]},
    )
    args = (
        spark,
        SourceFolder(spark, source_dir),
        str(tmp_path / "night"),
        make_echo_model(tmp_path),
        "june-1",
    )
    first_run = run_nightly(*args)
    rerun = run_nightly(*args)

    assert [stage.status for stage in first_run.stages] == ["ok", "ok", "ok"]
    assert first_run.stages[0].row_counts == {
        "deliveries": 1,
        "quarantine": 1,
        "bank_transactions": 11,
    }
    assert rerun.stages[:2] == first_run.stages[:2]
    assert [run.stages[2].row_counts["stored"] for run in (first_run, rerun)] == [5, 0]
    assert count_calls_per_user(tmp_path) == dict.fromkeys(range(1, 6), 1)
    digest = index_by_key(rerun.digest(), "user_id")
    assert (digest[2]["last_month_spend"], digest[2]["insight_status"]) == (
        Decimal("200.01"),
        "stored",
    )


def test_nightly_pipeline_skips_model_calls_when_build_fails(
    spark, awkward_dir, tmp_path
):
    run = run_nightly(
        spark,
        SourceFolder(spark, awkward_dir),
        str(tmp_path / "night"),
        make_echo_model(tmp_path),
        "x",
    )
    assert [stage.status for stage in run.stages] == ["ok", "failed", "skipped"]
    assert run.digest().isEmpty() and not count_calls_per_user(tmp_path)


def test_upsert_limits_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 50)
    existing_rows = [
        make_transaction(txn_id, 21, "2026-05-01", "1.00", 201)
        for txn_id in [*range(300), 9, 10]
    ]
    tables = {
        "bank_transactions": existing_rows,
        "transaction_feed": [TXN_9_MOVED_TO_APRIL, TXN_9_STALE_VERSION],
    }
    merged_df = queries.upsert_transactions(
        spark, write_sources(tmp_path, HOUSEHOLD_TABLES | tables)
    )
    rows_per_file = [
        row["count"]
        for row in merged_df.selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 301 and max(rows_per_file) <= 60
    duplicate_ids_df = merged_df.filter("transaction_id IN (9, 10)").select(
        "transaction_id", "amount", "origin"
    )
    assert sorted(map(tuple, duplicate_ids_df.collect())) == [
        (9, 7, "updated"),
        (10, 1, "kept"),
        (10, 1, "kept"),
    ]
