"""Five generic data quality checks for any table and column, and a report of their results.

Each check reads only the columns it needs and pre-aggregates by value before shuffling or joining, so a
skewed value, even one that fills a third of the table, costs no more than any other.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.compose import create_report_df, run_concurrently, union_all
from hearthbook.operators.repeats import surplus_rows
from hearthbook.sources.tables import Tables


def find_missing_values(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Count nulls per ``key`` value and column, omitting combinations that have none."""
    null_columns = F.array_compact(
        F.array(*[F.when(F.col(column).isNull(), column) for column in columns])
    )
    return _count_by(
        df.select(key, F.explode(null_columns).alias("column_name")),
        [key, "column_name"],
    )


def find_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the value combinations that occur in more than one row, treating nulls as equal."""
    return _count_by(df, columns).filter("row_count > 1")


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on one column of a table."""

    table: str
    column: str
    name: ClassVar[str]

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return the violations; an empty DataFrame means the check passes."""


class NotNull(Check):
    """Reports one failure per row with a null value."""

    name = "not_null"

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(F.isnull(self.column))


class Unique(Check):
    """Reports one failure per duplicated value. Nulls are ignored."""

    name = "unique"

    def violations(self, tables: Tables) -> DataFrame:
        return find_duplicates(
            tables[self.table].filter(F.isnotnull(self.column)), [self.column]
        )


class Grain(Check):
    """Reports one failure per duplicated composite key. ``column`` is a comma-separated list of key columns."""

    name = "grain"

    def violations(self, tables: Tables) -> DataFrame:
        return find_duplicates(tables[self.table], self.column.split(","))


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Reports one failure per distinct value not in ``accepted``. Nulls are ignored."""

    accepted: tuple[str, ...]
    name = "accepted_values"

    def violations(self, tables: Tables) -> DataFrame:
        return _count_by(
            tables[self.table].filter(~F.col(self.column).isin(*self.accepted)),
            [self.column],
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Reports one failure per row whose foreign key is missing from the parent table. Nulls are ignored."""

    parent: str
    key: str
    name = "relationships"

    def violations(self, tables: Tables) -> DataFrame:
        key_counts_df = _count_by(
            tables[self.table].filter(F.isnotnull(self.column)), [self.column]
        )
        return key_counts_df.join(
            tables[self.parent].select(self.key).toDF(self.column),
            self.column,
            "left_anti",
        )


class Result(NamedTuple):
    check: Check
    rows_checked: int
    failures: int

    def __str__(self) -> str:
        return f"{self.check.name} on {self.check.table}.{self.check.column}: {self.failures} failures"


class ChecksFailedError(RuntimeError):
    """Raised when checks fail. The message lists each failed check with its failure count."""


@dataclass(frozen=True)
class Report:
    """The results of running a list of checks."""

    results: Sequence[Result] = ()

    def __add__(self, other: "Report") -> "Report":
        return Report([*self.results, *other.results])

    @property
    def failed(self) -> list[Result]:
        return [result for result in self.results if result.failures]

    @property
    def passed(self) -> bool:
        return not self.failed

    @property
    def row_counts(self) -> dict[str, int]:
        return {result.check.table: result.rows_checked for result in self.results}

    def raise_if_failed(self) -> None:
        if self.failed:
            raise ChecksFailedError("; ".join(map(str, self.failed)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_report_df(
            spark,
            [
                (check.table, check.column, check.name, total, failures, not failures)
                for check, total, failures in self.results
            ],
            "table_name string, column_name string, check_name string, "
            "rows_checked bigint, failures bigint, passed boolean",
        )


def run_checks(
    tables: Tables,
    checks: Iterable[Check],
    view_sources: Mapping[str, str] | None = None,
) -> Report:
    """Run all checks as concurrent queries, one per table, without stopping at the first failure.

    A table is scanned once for null checks, once for all accepted-value and relationship checks, and once per
    unique key. Only a key with duplicates is scanned again, to count its failures.
    ``view_sources`` maps a view to its underlying table; a column they share is checked once for both.
    """
    resolved_checks = {
        check: _resolve_underlying_tables(check, tables, view_sources or {})
        for check in checks
    }
    checks_by_table: dict[str, list[Check]] = {}
    for check in dict.fromkeys(resolved_checks.values()):
        checks_by_table.setdefault(check.table, []).append(check)
    table_results = run_concurrently(
        SparkSession.active(),
        lambda batch: _run_table_checks(tables, batch),
        checks_by_table.values(),
    )
    results = {
        result.check: result
        for batch_results in table_results
        for result in batch_results
    }
    return Report(
        [
            results[resolved]._replace(check=check)
            for check, resolved in resolved_checks.items()
        ]
    )


def _resolve_underlying_tables(
    check: Check, tables: Tables, view_sources: Mapping[str, str]
) -> Check:
    def resolve_table(view: str, columns: str) -> str:
        source = view_sources.get(view)
        return (
            source
            if source
            and source in tables
            and set(columns.split(",")) <= set(tables[source].columns)
            else view
        )

    check = replace(check, table=resolve_table(check.table, check.column))
    return (
        replace(check, parent=resolve_table(check.parent, check.key))
        if isinstance(check, Relationship)
        else check
    )


def _run_table_checks(tables: Tables, checks: Sequence[Check]) -> list[Result]:
    """Run one table's checks as a union of subqueries.

    Each subquery returns ``slot`` (the check's index) and ``n`` (a failure count). Slot -1 holds the table's row count.
    """
    df = tables[checks[0].table]
    checks_by_slot = dict(enumerate(checks))
    null_exprs = [
        f"{slot}, count_if(`{c.column}` IS NULL)"
        for slot, c in checks_by_slot.items()
        if isinstance(c, NotNull)
    ]
    subqueries = [
        df.selectExpr(
            f"explode(map({', '.join(['-1, count(*)', *null_exprs])})) AS (slot, n)"
        )
    ]
    value_checks = {
        slot: check
        for slot, check in checks_by_slot.items()
        if isinstance(check, (AcceptedValues, Relationship))
    }
    if value_checks:
        subqueries.append(_count_value_failures(tables, df, value_checks))
    key_checks = {
        slot: check
        for slot, check in checks_by_slot.items()
        if isinstance(check, (Unique, Grain))
    }
    for slot, check in checks_by_slot.items():
        if slot in key_checks:
            key_columns = (
                check.column.split(",") if isinstance(check, Grain) else [check.column]
            )
            subqueries.append(
                surplus_rows(df, key_columns).selectExpr(f"{slot} AS slot", "n")
            )
        elif slot not in value_checks and not isinstance(check, NotNull):
            subqueries.append(
                check.violations(tables).selectExpr(f"{slot} AS slot", "1L AS n")
            )
    counts = dict(union_all(subqueries).groupBy("slot").sum("n").collect())
    counts |= {
        slot: check.violations(tables).count()
        for slot, check in key_checks.items()
        if slot in counts
    }
    return [
        Result(check, counts[-1], counts.get(slot, 0))
        for slot, check in checks_by_slot.items()
    ]


def _count_value_failures(
    tables: Tables, df: DataFrame, checks: Mapping[int, AcceptedValues | Relationship]
) -> DataFrame:
    """Count the values of all checked columns in one pass, then validate all foreign keys with one anti join."""
    columns = sorted({check.column for check in checks.values()})
    counts_df = df.groupingSets([[column] for column in columns], *columns).agg(
        F.count("*").alias("row_count")
    )
    candidates, parent_dfs = [], []
    for slot, check in checks.items():
        value = F.col(check.column)
        count = F.col("row_count")
        if isinstance(check, Relationship):
            key = F.col(check.key).try_cast(df.schema[check.column].dataType)
            parent_dfs.append(
                tables[check.parent].select(
                    F.lit(slot).alias("slot"), key.cast("string").alias("value")
                )
            )
        else:
            value = F.when(~value.isin(*check.accepted), value)
            count = F.lit(1).cast("bigint")
        candidates.append(
            F.struct(
                F.lit(slot).alias("slot"),
                value.cast("string").alias("value"),
                count.alias("n"),
            )
        )
    candidates_df = counts_df.select(F.inline(F.array(*candidates))).filter(
        F.isnotnull("value")
    )
    return (
        candidates_df.join(union_all(parent_dfs), ["slot", "value"], "anti")
        if parent_dfs
        else candidates_df
    ).drop("value")


def _count_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))
