"""Publish the warehouse's three layers of views and tables under a single root location."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.dates import month_index
from hearthbook.marts.staging import STAGING_SOURCES, staging_query, staging_view
from hearthbook.operators.ranges import EvenRanges
from hearthbook.sources.catalog import (
    create_or_alter_view,
    quote_literal,
    quote_identifier,
    build_empty_query,
)
from hearthbook.sources.files import Location
from hearthbook.sources.published import TableLayout, TableSet
from hearthbook.sources.tables import Tables

FINANCE_MARTS = (
    "dim_user",
    "dim_category",
    "monthly_spending",
    "monthly_cashflow",
    "budget_variance",
    "net_worth_monthly",
    "peer_comparison",
)
MART_TABLES = (*FINANCE_MARTS, "user_context")
LAYERS = {
    **dict.fromkeys(STAGING_SOURCES, "staging"),
    **dict.fromkeys(FINANCE_MARTS, "marts"),
    "user_context": "ai_layer",
    "insights_view": "ai_layer",
}
MONTH_COLUMNS = {
    "monthly_spending": "txn_month",
    "monthly_cashflow": "txn_month",
    "budget_variance": "period_month",
    "net_worth_monthly": "balance_month",
    "peer_comparison": "txn_month",
}
# Each fact table file holds one month of data for a range of about USERS_PER_FILE users.
# A range's months are distributed round-robin across TASKS_PER_USER_RANGE write tasks.
USERS_PER_FILE = 50_000
TASKS_PER_USER_RANGE = 12


def sql_name(name: str) -> str:
    """Return the temp view name of a published table or view, such as ``marts_dim_user``."""
    return f"{LAYERS[name]}_{name}"


def user_ranges(users: DataFrame) -> EvenRanges:
    """Compute the user ID ranges used to split fact tables into files.

    Triggers a count, so ``users`` should be materialized.
    """
    return EvenRanges.of(
        users.select("user_id"), math.ceil(users.count() / USERS_PER_FILE)
    )


class Warehouse(Tables):
    """Published mart tables, keyed by name.

    Each table is stored in ``<location>/<layer>/<name>`` and versioned independently.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._settings = TableSet(spark, f"{location}/_settings")

    def __getitem__(self, name: str) -> DataFrame:
        return self._opened(name, self._versions(name))[0]

    def __iter__(self) -> Iterator[str]:
        return (name for name in MART_TABLES if name in self._versions(name))

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def use_catalog(self, prefix: str = "") -> "Warehouse":
        """Enable catalog registration as ``<prefix><layer>.<name>``.

        The setting is persisted, so it applies to anything that any job publishes or attaches afterwards.
        """
        self._remember(catalog_prefix=prefix)
        return self

    def publish_table(
        self, name: str, rows: DataFrame, users: EvenRanges | None = None
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame over the published data.

        Fact tables are partitioned by month and clustered by user ID range, so filtering on either reads few files.
        Without ``users`` (see :func:`user_ranges`), computing the ranges takes an extra pass over the rows.
        """
        user_cols = ["user_id"] if "user_id" in rows.columns else []
        month_col = MONTH_COLUMNS.get(name)
        versions = self._versions(name)
        if month_col and users:
            month_bucket = F.pmod(
                F.zeroifnull(month_index(month_col)), F.lit(TASKS_PER_USER_RANGE)
            )
            partition_id = F.col("user_range") * TASKS_PER_USER_RANGE + month_bucket
            bucketed_df = users.numbered(rows, "user_id", "user_range")
            repartitioned_df = bucketed_df.repartitionById(
                users.count * TASKS_PER_USER_RANGE, partition_id
            ).drop("user_range")
            versions.replace(
                name, repartitioned_df, TableLayout(F.col(month_col), user_cols)
            )
        elif month_col:
            # Pin the partition count if each partition has a core: coalescing would only write the months serially.
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            partition_args = (
                [num_partitions]
                if num_partitions <= self.spark.sparkContext.defaultParallelism
                else []
            )
            versions.replace(
                name,
                rows.repartitionByRange(*partition_args, month_col, *user_cols),
                TableLayout(F.col(month_col), user_cols),
            )
        else:
            versions.replace(name, rows, TableLayout(sort_by=user_cols))
        versions.publish()
        return self._name(name, *self._opened(name, versions))

    def publish_staging(self, view: str, sources: Tables) -> None:
        """Register a staging view without copying data. It is added to the catalog only if its source is stored."""
        self._name(view, staging_view(sources, view), staging_query(sources, view))

    def publish_insights(self, query: str) -> None:
        """Define the insights view. The query runs on every read, so appended rows appear without a rebuild."""
        self._remember(insights_query=query)
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {sql_name('insights_view')} AS {query}"
        )
        self._register("insights_view", query)

    @property
    def insights_query(self) -> str | None:
        """The most recently published query for the insights view."""
        return self._settings.notes.get("insights_query")

    def attach(self, sources: Tables | None = None) -> None:
        """Register the published tables and the insights view in a session that did not build them.

        Also registers the staging views if ``sources`` is given.
        """
        for name in self:
            self._name(name, *self._opened(name, self._versions(name)))
        if self.insights_query:
            self.publish_insights(self.insights_query)
        for view in () if sources is None else STAGING_SOURCES:
            self.publish_staging(view, sources)

    def _opened(self, name: str, versions: TableSet) -> tuple[DataFrame, str]:
        """Return a table as both a DataFrame and a SQL query.

        A fact table's month column is read from the partition directory name to enable partition pruning.
        """
        empty_df = versions.read(name, parts=[])
        if not (paths := versions.folders(name)):
            return empty_df, build_empty_query(empty_df.schema)
        base_path, partition_marker, _ = paths[0].rpartition("/part=")
        if not partition_marker:
            return versions[name], versions.query(name)
        columns = [
            f"date(part) AS {column}" if column == MONTH_COLUMNS[name] else column
            for column in empty_df.columns
        ]
        df = (
            self.spark.read.schema(f"{empty_df.schema.toDDL()}, part date")
            .parquet(base_path)
            .selectExpr(*columns)
        )
        return (
            df,
            f"SELECT {', '.join(columns)} FROM parquet.{quote_identifier(Location(self.spark, base_path).uri)}",
        )

    def _name(self, name: str, rows: DataFrame, query: str | None) -> DataFrame:
        rows.createOrReplaceTempView(sql_name(name))
        if query:
            self._register(name, query)
        return rows

    def _register(self, name: str, query: str) -> None:
        if (prefix := self._settings.notes.get("catalog_prefix")) is not None:
            database = prefix + LAYERS[name]
            db_location = Location(
                self.spark, f"{self.location}/_catalog/{LAYERS[name]}"
            )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {quote_literal(db_location.uri)}"
            )
            create_or_alter_view(self.spark, database, name, query)

    def _remember(self, **settings: str) -> None:
        if not settings.items() <= self._settings.notes.items():
            self._settings.discard()
            self._settings.notes.update(settings)
            self._settings.publish()

    def _versions(self, name: str) -> TableSet:
        return TableSet(self.spark, f"{self.location}/{LAYERS[name]}/{name}")
