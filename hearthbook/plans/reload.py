"""Atomic full reload of the source tables from export files."""

import operator
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.money import coalesce_zero
from hearthbook.operators.compose import run_concurrently, union_all
from hearthbook.operators.lookup import flag_known_ids
from hearthbook.quality.checks import find_duplicates
from hearthbook.quality.constraints import (
    ConstraintResult,
    check_constraints,
    has_missing_required_value,
)
from hearthbook.sources import schemas
from hearthbook.sources.delimited import read_delimited
from hearthbook.sources.published import TableSet
from hearthbook.sources.tables import CombinedSources, Tables, read_parquet_dirs

_MONEY_COLUMNS = {"amount", "limit_amount", "balance", "market_value"}


class TaxonomyLoad(NamedTuple):
    """All category and merchant records with their validation ``error``, if any, and whether they were published."""

    records: DataFrame
    published: bool


def reload_sources(
    export_dir: str,
    target: TableSet,
    loaded_at: datetime,
    taxonomy: Tables | None = None,
) -> list[ConstraintResult]:
    """Overwrite the six operational tables from ``<export_dir>/<table>.csv``, unless a row violates a constraint.

    Returns the violated constraints; an empty list means the load was published. Each file is parsed once and
    staged as unpublished Parquet, which the checks then read. Categories and merchants are used only as lookup
    tables, read from ``taxonomy`` if given and otherwise from ``target``.
    """
    defaults = {
        "currency": schemas.DEFAULT_CURRENCY,
        "is_active": True,
        "created_at": loaded_at,
    }
    _stage_exports(export_dir, target, schemas.OPERATIONAL_TABLES, defaults)
    lookups = {
        name: (target if taxonomy is None else taxonomy)[name]
        for name in schemas.TAXONOMY_TABLES
    }
    results = check_constraints(
        CombinedSources(lookups, target), schemas.OPERATIONAL_TABLES
    )
    failures = [result for result in results if result.violations]
    if failures:
        target.discard()
    else:
        target.publish()
    return failures


def load_taxonomy(export_dir: str, target: TableSet) -> TaxonomyLoad:
    """Overwrite categories and merchants from ``<export_dir>/<table>.csv``, unless a record is invalid."""
    _stage_exports(export_dir, target, schemas.TAXONOMY_TABLES, {})
    records_df = _validate_taxonomy(target["categories"], target["merchants"])
    is_valid = records_df.filter(F.isnotnull("error")).isEmpty()
    if is_valid:
        target.publish()
    else:
        target.discard()
    return TaxonomyLoad(records_df, is_valid)


def control_totals(target: TableSet) -> DataFrame:
    """Return counts and sums for each operational table, for reconciliation with the source system."""
    return union_all(
        _compute_table_totals(target, table) for table in schemas.OPERATIONAL_TABLES
    )


def _stage_exports(
    export_dir: str,
    target: TableSet,
    table_names: tuple[str, ...],
    defaults: dict[str, object],
) -> None:
    def stage_table(table: str) -> None:
        target.replace(
            table,
            read_delimited(target.spark, f"{export_dir}/{table}.csv", table, defaults),
        )

    run_concurrently(target.spark, stage_table, table_names)


def _validate_taxonomy(categories_df: DataFrame, merchants_df: DataFrame) -> DataFrame:
    columns = ["entity", "entity_id", "name", "refers_to", "kind"]
    entity_dfs = [
        categories_df.select(
            F.lit("category"), "*", has_missing_required_value("categories")
        ),
        merchants_df.select(
            F.lit("merchant"), "*", F.lit(None), has_missing_required_value("merchants")
        ),
    ]
    records_df = union_all(df.toDF(*columns, "incomplete") for df in entity_dfs)
    records_df = records_df.join(
        find_duplicates(records_df, columns[:2]), columns[:2], "left"
    )
    records_df = flag_known_ids(
        records_df,
        {"refers_to": categories_df.select("category_id").distinct()},
        spread_by="entity_id",
    )
    has_valid_kind = F.col("kind").isin(*schemas.CATEGORY_KINDS).eqNullSafe(True)
    error = (
        F.when((F.col("entity") == "category") & ~has_valid_kind, "bad_kind")
        .when(F.isnotnull("refers_to") & ~F.col("known_refers_to"), "unknown_category")
        .when(F.col("incomplete"), "missing_value")
        .when(F.isnotnull("row_count"), "repeated_id")
    )
    return records_df.select(*columns, error.alias("error"))


def _compute_table_totals(target: TableSet, table: str) -> DataFrame:
    column_types = schemas.SCHEMAS[table]
    df = (
        target[table]
        if table in target
        else read_parquet_dirs(target.spark, schemas.schema_ddl(table))
    )
    null_flags = [F.isnull(column).cast("int") for column in column_types]
    lengths = [
        F.zeroifnull(F.length(column))
        for column, data_type in column_types.items()
        if data_type == "string"
    ]
    money_column = next(iter(_MONEY_COLUMNS.intersection(column_types)), F.lit(0))
    return df.agg(
        F.lit(table).alias("table_name"),
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum(reduce(operator.add, null_flags))).alias("null_count"),
        F.zeroifnull(F.sum(reduce(operator.add, lengths, F.lit(0)))).alias(
            "text_chars"
        ),
        coalesce_zero(F.sum(money_column)).alias("money_total"),
        (
            F.max("created_at")
            if "created_at" in column_types
            else F.lit(None).cast("timestamp")
        ).alias("loaded_at"),
    )
