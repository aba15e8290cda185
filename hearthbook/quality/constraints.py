"""Validation of the integrity constraints that the operational database enforces but files cannot."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.compose import run_concurrently, collect_counts, union_all
from hearthbook.operators.lookup import is_small
from hearthbook.operators.repeats import surplus_rows
from hearthbook.quality.checks import find_duplicates
from hearthbook.sources import schemas
from hearthbook.sources.tables import Tables


@dataclass(frozen=True)
class Constraints:
    """Constraints on one table. ``links`` maps a foreign key column to the table whose primary key it references."""

    keys: Sequence[Sequence[str]]
    optional: Sequence[str] = ()
    links: Mapping[str, str] = field(default_factory=dict)
    lists: Mapping[str, Sequence[str]] = field(default_factory=dict)
    positive: Sequence[str] = ()


CONSTRAINTS = {
    "users": Constraints(
        keys=[["user_id"], ["email"]],
        lists={"age_band": schemas.AGE_BANDS, "income_band": schemas.INCOME_BANDS},
    ),
    "categories": Constraints(
        keys=[["category_id"]],
        optional=["parent_category_id"],
        links={"parent_category_id": "categories"},
        lists={"kind": schemas.CATEGORY_KINDS},
    ),
    "merchants": Constraints(
        keys=[["merchant_id"]], links={"default_category_id": "categories"}
    ),
    "accounts": Constraints(
        keys=[["account_id"]],
        links={"user_id": "users"},
        lists={"account_type": schemas.ACCOUNT_TYPES},
    ),
    "bank_transactions": Constraints(
        keys=[["transaction_id"]],
        optional=["merchant_id", "description"],
        links={
            "account_id": "accounts",
            "category_id": "categories",
            "merchant_id": "merchants",
        },
        lists={"direction": schemas.DIRECTIONS},
        positive=["amount"],
    ),
    "budgets": Constraints(
        keys=[["budget_id"], ["user_id", "category_id", "period_month"]],
        links={"user_id": "users", "category_id": "categories"},
        positive=["limit_amount"],
    ),
    "account_balances": Constraints(
        keys=[["account_id", "as_of_date"]], links={"account_id": "accounts"}
    ),
    "holdings": Constraints(
        keys=[["holding_id"]],
        links={"account_id": "accounts"},
        lists={"asset_class": schemas.ASSET_CLASSES},
    ),
    "insights": Constraints(
        keys=[["insight_id"]],
        optional=["period_month"],
        lists={"insight_type": schemas.INSIGHT_TYPES},
    ),
}


class ConstraintResult(NamedTuple):
    table_name: str
    rule_name: str
    rows_checked: int
    violations: int

    def __str__(self) -> str:
        return f"{self.rule_name} rules of {self.table_name}: {self.violations} of {self.rows_checked} rows"


def has_missing_required_value(table: str) -> Column:
    """Return a predicate matching rows with a null in a required column."""
    return _any_of(
        F.isnull(name)
        for name in schemas.SCHEMAS[table]
        if name not in CONSTRAINTS[table].optional
    )


def has_invalid_value(table: str) -> Column:
    """Return a predicate matching rows with a disallowed value or a non-positive amount. Nulls are ignored."""
    constraints = CONSTRAINTS[table]
    not_accepted = [
        ~F.col(column).isin(*values) for column, values in constraints.lists.items()
    ]
    return _any_of(
        [*not_accepted, *[F.col(column) <= 0 for column in constraints.positive]]
    )


def check_constraints(
    tables: Tables, table_names: Iterable[str] = tuple(CONSTRAINTS)
) -> list[ConstraintResult]:
    """Count the violating rows for each table and constraint type. A row counts at most once per type.

    A single scan of each table covers all constraints except unique keys. The rows that share a key are
    counted only if that key is found to have duplicates.
    """

    def check_table(name: str) -> list[ConstraintResult]:
        df, constraints = tables[name], CONSTRAINTS[name]
        parent_ids = {
            column: _ids(tables, parent) for column, parent in constraints.links.items()
        }
        row_count, missing_count, orphan_count, invalid_count = _count_row_violations(
            df, name, parent_ids
        ).first()
        surplus_counts = collect_counts(
            {
                tuple(key): surplus_rows(df.dropna(subset=list(key)), key)
                for key in constraints.keys
            }
        )
        violated_keys = [key for key, count in surplus_counts.items() if count]
        duplicate_count = (
            _count_duplicate_key_rows(df, violated_keys)
            .agg(F.zeroifnull(F.sum("row_count")))
            .first()[0]
            if violated_keys
            else 0
        )
        counts = {
            "required": missing_count,
            "key": duplicate_count,
            "reference": orphan_count,
            "value": invalid_count,
        }
        return [
            ConstraintResult(name, rule, row_count, count)
            for rule, count in counts.items()
        ]

    return list(
        chain.from_iterable(
            run_concurrently(SparkSession.active(), check_table, table_names)
        )
    )


def _count_row_violations(
    df: DataFrame, table: str, parent_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row of counts: all rows, then rows with a missing value, an orphaned foreign key and an invalid value.

    Small parent tables are joined directly. The rows are then pre-aggregated by the remaining foreign keys, so
    only counts are shuffled for joins with large parent tables, and hot keys cause no skew.
    """

    def flag_orphans(df: DataFrame, column: str) -> DataFrame:
        joined_df = df.join(
            parent_ids[column].toDF(column).withColumn("known", F.lit(True)),
            column,
            "left",
        )
        return joined_df.withColumn(
            "orphan", F.col("orphan") | (F.isnotnull(column) & F.isnull("known"))
        ).drop("known")

    small_parent_fks = [
        column for column, ids_df in parent_ids.items() if is_small(ids_df)
    ]
    large_parent_fks = [
        column for column in parent_ids if column not in small_parent_fks
    ]
    flags = {
        "incomplete": has_missing_required_value(table),
        "orphan": F.lit(False),
        "bad": has_invalid_value(table),
    }
    flagged_df = reduce(
        flag_orphans,
        small_parent_fks,
        df.select(*parent_ids, *[flag.alias(name) for name, flag in flags.items()]),
    )
    counts_df = reduce(
        flag_orphans,
        large_parent_fks,
        flagged_df.groupBy(*large_parent_fks, *flags).count(),
    )
    count_exprs = [
        F.col("count"),
        *[F.when(F.col(name), F.col("count")) for name in flags],
    ]
    return counts_df.agg(*[F.zeroifnull(F.sum(expr)) for expr in count_exprs])


def _count_duplicate_key_rows(
    df: DataFrame, keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Return counts that sum to the number of rows with any duplicate key, counting each under its first such key."""
    count_dfs, remaining_df = [], df
    for key in map(list, keys):
        duplicates_df = find_duplicates(df.dropna(subset=key), key)
        if count_dfs:
            count_dfs.append(
                remaining_df.groupBy(key)
                .agg(F.count("*").alias("row_count"))
                .join(duplicates_df, key, "semi")
            )
        else:
            count_dfs.append(duplicates_df)
        remaining_df = remaining_df.join(duplicates_df, key, "anti")
    return union_all(count_df.select("row_count") for count_df in count_dfs)


def _ids(tables: Tables, name: str) -> DataFrame:
    return tables[name].select(CONSTRAINTS[name].keys[0]).distinct()


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))
