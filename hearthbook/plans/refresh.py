"""Full warehouse refresh, validating each object before its downstream objects are built."""

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthbook.insights.log import InsightLog
from hearthbook.marts.build import STAGES, MartSpec
from hearthbook.marts.staging import STAGING_SOURCES, staging_views
from hearthbook.marts.warehouse import (
    LAYERS,
    MART_TABLES,
    Warehouse,
    sql_name,
    user_ranges,
)
from hearthbook.operators.compose import create_report_df, run_concurrently
from hearthbook.quality.checks import Report
from hearthbook.quality.suites import run_declared_checks
from hearthbook.sources.catalog import build_empty_query
from hearthbook.sources.schemas import CORE_TABLES, SCHEMAS, schema_ddl
from hearthbook.sources.tables import Tables, get_table_sql


@dataclass
class RefreshResult:
    """Result of a refresh: the data quality report and the names of the skipped objects."""

    checks: Report = Report()
    skipped: set[str] = field(default_factory=set)

    def status(self, name: str) -> str:
        if name in self.skipped:
            return "skipped"
        return (
            "failed"
            if any(result.check.table == name for result in self.checks.failed)
            else "ok"
        )

    def admit(self, name: str, inputs: Iterable[str]) -> bool:
        """Return whether an object can be built, marking it as skipped if any input failed or was skipped."""
        if any(self.status(upstream) != "ok" for upstream in inputs):
            self.skipped.add(name)
        return name not in self.skipped

    def to_frame(self, spark: SparkSession) -> DataFrame:
        row_counts = {
            name: count
            for name, count in self.checks.row_counts.items()
            if name not in self.skipped
        }
        rows = [
            (
                name,
                layer,
                "table" if name in MART_TABLES else "view",
                self.status(name),
                row_counts.get(name),
            )
            for name, layer in LAYERS.items()
        ]
        schema = "object_name string, layer string, stored_as string, status string, row_count bigint"
        return create_report_df(spark, rows, schema)


def refresh_marts(
    sources: Tables, warehouse: Warehouse, insight_log: InsightLog | None = None
) -> RefreshResult:
    """Publish the staging views, the eight mart tables and the insight view.

    A failed check blocks only downstream objects: direct and transitive dependents of the failed object keep
    their existing rows, and the rest are refreshed. Call ``checks.raise_if_failed()`` on the result to turn a
    failure into an error. The insight view reads from ``insight_log``, falling back to the source insights
    table and then to its previous query; no insight is modified.
    """
    tables = {name: sources[name] for name in CORE_TABLES} | staging_views(sources)
    tables["insights_view"] = _publish_insights(sources, warehouse, insight_log)
    result = RefreshResult(run_declared_checks(tables))
    for view, source in STAGING_SOURCES.items():
        if result.admit(view, [source]):
            warehouse.publish_staging(view, sources)
    user_id_ranges = user_ranges(tables["users"])

    def publish_and_check(spec: MartSpec) -> Report:
        tables[spec.name] = warehouse.publish_table(
            spec.name, spec.plan(tables), user_id_ranges
        )
        return run_declared_checks({spec.name: tables[spec.name]})

    for stage in STAGES:
        ready_specs = [spec for spec in stage if result.admit(spec.name, spec.inputs)]
        result.checks = sum(
            run_concurrently(warehouse.spark, publish_and_check, ready_specs),
            result.checks,
        )
    return result


def _publish_insights(
    sources: Tables, warehouse: Warehouse, insight_log: InsightLog | None
) -> DataFrame:
    if insight_log is not None:
        warehouse.publish_insights(insight_log.query())
    elif "insights" not in sources:
        warehouse.publish_insights(
            warehouse.insights_query
            or build_empty_query(StructType.fromDDL(schema_ddl("insights")))
        )
    elif query := get_table_sql(sources, "insights"):
        warehouse.publish_insights(query)
    else:
        sources["insights"].select(*SCHEMAS["insights"]).createOrReplaceTempView(
            sql_name("insights_view")
        )
    return warehouse.spark.table(sql_name("insights_view"))
