from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from hearthbook.marts.sql import MONTHLY_CASHFLOW
from hearthbook.sources import published
from hearthbook.sources.delimited import read_delimited, write_delimited
from hearthbook.sources.files import Location
from hearthbook.sources.journal import WriteConflictError
from hearthbook.sources.published import TableLayout, TableSet
from hearthbook.sources.scratch import scratch_folder, scratch_scope
from hearthbook.sources.tables import SchemaMismatchError, SourceFolder
from tests.household import make_transaction
from tests.support import assert_same_rows, records, make_source_df, parse_utc


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_schema_mismatch_reports_missing_and_mistyped_columns(spark, tmp_path):
    spark.sql("SELECT 'one' AS merchant_id, 'Shop' AS name").write.parquet(
        str(tmp_path / "merchants.parquet")
    )
    sources = SourceFolder(spark, str(tmp_path))
    assert list(sources) == ["merchants"]
    with pytest.raises(
        SchemaMismatchError,
        match="merchant_id is string, not bigint; default_category_id is missing",
    ):
        sources["merchants"]
    with pytest.raises(KeyError, match="no source table 'users'"):
        sources["users"]


def test_int_ids_are_upcast_and_extra_columns_ignored(spark, tmp_path):
    source_df = spark.sql(
        "SELECT 'x' AS extra, 2 AS default_category_id, 1 AS merchant_id, 'Shop' AS name"
    )
    source_df.write.parquet(str(tmp_path / "merchants.parquet"))
    expected_df = make_source_df(spark, "merchants", [(1, "Shop", 2)])
    assert_same_rows(SourceFolder(spark, str(tmp_path))["merchants"], expected_df)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(scratch_folder(spark, "test")).parent == Path(checkpoint_dir)


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    before = scratch_folder(spark, "test")
    with scratch_scope():
        inside = scratch_folder(spark, "test")
    after = scratch_folder(spark, "test")
    assert [Location(spark, folder).exists() for folder in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "test")


def test_multi_table_publish_is_atomic(spark, tmp_path):
    writer = TableSet(spark, str(tmp_path))
    writer.replace("a", spark.range(2))
    writer.append("b", spark.range(3))
    writer.notes["batch"] = 4
    assert not TableSet(spark, str(tmp_path))
    writer.publish()
    reader = TableSet(spark, str(tmp_path))
    assert (reader.row_counts(), reader.notes) == ({"a": 2, "b": 3}, {"batch": 4})


def test_second_concurrent_writer_fails_with_write_conflict(spark, tmp_path):
    first_writer = TableSet(spark, str(tmp_path))
    second_writer = TableSet(spark, str(tmp_path))
    first_writer.replace("a", spark.range(1))
    second_writer.replace("a", spark.range(9))
    first_writer.publish()
    with pytest.raises(WriteConflictError):
        second_writer.publish()
    assert ids(TableSet(spark, str(tmp_path))["a"]) == [0]


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    layout = TableLayout(F.floor(F.col("id") / 10))
    tables.replace("a", spark.range(-5, 30, 10), layout)
    untouched_dirs = tables.folders("a", ["-1"])
    tables.replace("a", spark.range(11, 30, 10), layout, parts=["0", "1"])
    assert ids(tables["a"]) == [-5, 11, 21, 25]
    assert ids(tables.read("a", ["0"])) == []
    assert tables.folders("a", ["-1"]) == untouched_dirs


def test_superseded_folders_exclude_current_and_uncommitted_data(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    versions = []
    for size in (1, 2):
        tables.replace("a", spark.range(size))
        tables.append("b", spark.range(size), TableLayout(F.col("id")))
        tables.publish()
        versions.append(tables.folders("a"))
    tables.replace("a", spark.range(3))
    assert TableSet(spark, str(tmp_path)).superseded_folders() == versions[0]


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(published, "MAX_FOLDERS_PER_PART", 3)
    tables = TableSet(spark, str(tmp_path))
    for i in range(7):
        assert ids(tables.append("a", spark.range(i, i + 1))) == [i]
        assert len(tables.folders("a")) <= 3
    assert ids(tables["a"]) == list(range(7))


def test_delimited_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = Random(3)
    tokens = [*'",\t\n\r \\#é💸\0\ufeff\u2028\x85', "\r\n", "\\N", "null"]
    texts = [None, "", *tokens, "long " * 30_000]
    texts += ["".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(3_000)]
    timestamp = parse_utc("2025-11-02T04:15:00.000001")
    rows = [
        (n, text, *rng.choices(texts, k=5), date(2024, 2, 29), timestamp)
        for n, text in enumerate(texts)
    ]
    users_df = make_source_df(spark, "users", rows)
    text_first_and_last_df = users_df.select(
        "full_name", *users_df.drop("full_name", "email").columns, "email"
    )
    write_delimited(text_first_and_last_df.repartition(3), str(tmp_path / "users"))
    assert_same_rows(read_delimited(spark, str(tmp_path / "users"), "users"), users_df)


def test_read_delimited_fills_defaults_and_rejects_unknown_columns(spark, tmp_path):
    path = tmp_path / "accounts.csv"
    path.write_text("user_id,account_id\n1,11\n")
    (row,) = records(
        read_delimited(
            spark, str(path), "accounts", {"currency": "USD", "is_active": True}
        )
    )
    assert list(row.values()) == [11, 1, None, None, "USD", None, True]
    with pytest.raises(SchemaMismatchError, match="account_id"):
        read_delimited(spark, str(path), "users")


def test_read_delimited_supports_crlf_line_endings(spark, tmp_path):
    (tmp_path / "m.csv").write_bytes(
        b'merchant_id,name,default_category_id\r\n1,"Two\r\nlines\n",7\r\n2,B,\r\n'
    )
    rows = read_delimited(spark, str(tmp_path / "m.csv"), "merchants").collect()
    assert list(map(tuple, rows)) == [(1, "Two\r\nlines\n", 7), (2, "B", None)]


@pytest.mark.parametrize("compression", ["gzip", "snappy"])
def test_compressed_export_round_trips(spark, tmp_path, compression):
    descriptions = [None, "", ' "two"\nlines\t💸 ', "long " * 100_000]
    rows = [
        make_transaction(n, 21, "2026-05-01", "1.00", 201, line=text)
        for n, text in enumerate(descriptions)
    ]
    transactions_df = make_source_df(spark, "bank_transactions", rows)
    export_dir = tmp_path / "export"
    write_delimited(transactions_df, str(export_dir), compression=compression)
    assert sum(path.stat().st_size for path in export_dir.iterdir()) < 100_000
    assert_same_rows(
        read_delimited(spark, str(export_dir), "bank_transactions"), transactions_df
    )
