"""Helpers for combining DataFrames and running Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to limit repeated plan analysis."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("a union needs at least one frame")
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:])) if mid else dfs[0]


def collect_counts(count_dfs: Mapping[Item, DataFrame]) -> dict[Item, int]:
    """Sum each single-column DataFrame in one Spark job. Each DataFrame still scans its own input."""
    if not count_dfs:
        return {}
    indexed_df = union_all(
        df.selectExpr(f"{index} AS slot", f"bigint(`{df.columns[0]}`) AS n")
        for index, df in enumerate(count_dfs.values())
    )
    sums = dict(indexed_df.groupBy("slot").sum("n").collect())
    return {key: sums.get(index) or 0 for index, key in enumerate(count_dfs)}


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a lazy DataFrame, for use with :func:`collect_counts`."""
    return df.selectExpr("count(*) AS n")


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so small jobs can use task slots that a large one leaves idle.

    Jobs inherit the caller's job group and scheduler pool. All jobs finish before any error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def create_report_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small job report DataFrame, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
