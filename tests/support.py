"""Test helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from hearthbook.sources.schemas import SCHEMAS, schema_ddl


class SimulatedCrash(Exception):
    """Simulates a crash of the entire application."""


def inject_crash(
    target_cls: type, method_name: str, after: bool = False
) -> AbstractContextManager:
    """Patch a method to raise :class:`SimulatedCrash` instead of running, or after running if ``after`` is set."""
    original = getattr(target_cls, method_name)

    def crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    return patch.object(target_cls, method_name, crash)


def get_sample_dir(scale: str = "sf0.001") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in the source table's column order. Requires an active Spark session."""
    records = [dict(zip(SCHEMAS[table_name], row, strict=True)) for row in rows]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(schema_ddl(table_name)))
    )


def make_source_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schema_ddl(table_name)
    )


def write_sources(output_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write every source table as Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in statement:
                connection.sql(
                    f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
                )
        return connection.sql(statement).to_arrow_table()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict keyed by ``key_cols``, asserting that the key is unique."""
    rows = records(df)
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[column] for column in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame collected or written within the context."""
    df_cls, plans = type(spark.range(0)), []
    original_collect = df_cls.collect
    original_write = df_cls.write.fget

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return df

    with (
        patch.object(df_cls, "collect", lambda df: original_collect(record_plan(df))),
        patch.object(
            df_cls, "write", property(lambda df: original_write(record_plan(df)))
        ),
    ):
        yield plans


def find_table_scans(table_name: str, plans: Iterable[str]) -> list[str]:
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table_name}" in line
    ]


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    assert_same_rows(df, run_sql(data_dir, statement))


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a tolerance of 1e-9."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (records(actual), expected.to_pylist())
    )
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            _values_match(left[column], right[column]) for column in left
        ), f"\n{left}\n!=\n{right}"
    assert len(actual_rows) == len(expected_rows)


def assert_approx_quantile(
    estimate: object, values: Collection, probability: float, relative_error: float
) -> None:
    """Assert that the estimate's rank is within ``relative_error * len(values) + 1`` of the exact quantile's rank."""
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values)
        <= (probability + relative_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (probability - relative_error) * len(values) - 1
    )


def _sort_key(row: dict) -> tuple:
    non_floats = [
        v.timestamp() if isinstance(v, datetime) else v
        for v in row.values()
        if not isinstance(v, float)
    ]
    return repr(non_floats), [
        f"{value:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
