from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from hearthbook.operators import lookup
from tests.awkward import generate_edge_case_tables
from tests.household import HOUSEHOLD_TABLES
from tests.support import get_sample_dir, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with a half-hour UTC offset and DST to expose time zone bugs."""
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def settings(spark):
    """Return a context manager that temporarily overrides Spark session config."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def no_broadcast(settings):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic query plans for large tables."""
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        yield


@pytest.fixture
def as_if_huge(no_broadcast, monkeypatch):
    """Extend ``no_broadcast`` by lowering the hot key thresholds so that small tables use salted joins."""
    monkeypatch.setattr(lookup, "SMALL_TABLE_ROWS", 0)
    monkeypatch.setattr(lookup, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(lookup, "HOT_ROWS", 10)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def household_dir(spark, tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("household"), HOUSEHOLD_TABLES)


@pytest.fixture(scope="session")
def idle_dir(spark, tmp_path_factory):
    """Write a source directory with users, accounts and budgets but no activity data."""
    table_names = ["users", "categories", "merchants", "accounts", "budgets"]
    return write_sources(
        tmp_path_factory.mktemp("idle"),
        {name: HOUSEHOLD_TABLES[name] for name in table_names},
    )


@pytest.fixture(params=["sample", "awkward", "idle"])
def data_dir(request):
    """Parametrize a test over the three source directories that every query must handle."""
    return (
        get_sample_dir()
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )
