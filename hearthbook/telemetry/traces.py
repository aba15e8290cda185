"""Call tree analysis for traces. Duplicate spans are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.arrays import collect_ordered_list
from hearthbook.operators.forest import HierarchyColumns, resolve_hierarchy
from hearthbook.operators.oversized import ROWS_PER_TASK
from hearthbook.sources.scratch import materialize
from hearthbook.telemetry.metrics import duration_ms, is_error

SPAN_LINKS = HierarchyColumns(tree="trace_id", node="span_id", parent="parent_span_id")


def span_tree(spans: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Return each span's depth and top-level ancestor.

    ``rooted`` is false if the span's ancestor chain has a missing parent or a cycle.
    """
    ancestor_columns = ["span_id", "span_name", "parent_span_id"]
    return resolve_hierarchy(
        spans.select(*SPAN_LINKS, "span_name"),
        SPAN_LINKS,
        ancestor_columns,
        rows_per_task,
    ).select(
        "trace_id",
        "span_id",
        "depth",
        "top_span_id",
        "top_span_name",
        _is_rooted().alias("rooted"),
        "child_count",
    )


def slowest_paths(spans: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Return the path from each root span to a leaf, following the slowest child at every level.

    Keeping only the slowest child of each span reduces even a high-fan-out trace to linear chains
    before the hierarchy is traversed. The chain starting at a root is then its slowest path.
    """
    span_struct = F.struct(
        *SPAN_LINKS, "span_name", "service_name", duration_ms().alias("ms")
    )
    root_id = F.when(F.isnull("parent_span_id"), F.col("span_id"))
    chains = (
        spans.groupBy("trace_id", "parent_span_id", root_id)
        .agg(
            F.min_by(span_struct, F.struct(-duration_ms(), "span_id")).alias("slowest")
        )
        .select("slowest.*")
    )
    hierarchy = resolve_hierarchy(
        materialize(chains, "chains"),
        SPAN_LINKS,
        ["span_id", "parent_span_id"],
        rows_per_task,
    )
    path_spans = hierarchy.filter(_is_rooted())
    return path_spans.groupBy(
        "trace_id", F.col("top_span_id").alias("root_span_id")
    ).agg(
        collect_ordered_list(F.col("span_name"), ["depth"]).alias("span_names"),
        F.max_by("span_id", "depth").alias("last_span_id"),
        F.max_by("service_name", "depth").alias("last_service"),
        F.min_by("ms", "depth").alias("root_ms"),
        F.max_by("ms", "depth").alias("last_ms"),
    )


def service_call_graph(spans: DataFrame) -> DataFrame:
    """Return the call count, error count and callee latency for each caller/callee pair of services.

    A call is a span whose parent is in another service. Child spans are pre-aggregated per parent to avoid
    join skew, so a parent with millions of children joins to only one row per service.
    """
    distinct_spans = spans.select(
        *SPAN_LINKS, "service_name", "status_code", "duration_ms"
    ).distinct()
    per_parent = distinct_spans.groupBy(
        "trace_id", "parent_span_id", F.col("service_name").alias("callee")
    ).agg(
        F.count("*").alias("calls"),
        F.count_if(is_error()).alias("errors"),
        F.sum(duration_ms()).alias("total_ms"),
        F.max(duration_ms()).alias("max_ms"),
    )
    parents = spans.select("trace_id", "span_id", "service_name").toDF(
        "trace_id", "parent_span_id", "caller"
    )
    return (
        per_parent.join(parents.distinct(), ["trace_id", "parent_span_id"])
        .filter("caller != callee")
        .groupBy("caller", "callee")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("errors").alias("errors"),
            (F.sum("total_ms") / F.sum("calls")).alias("mean_ms"),
            F.max("max_ms").alias("max_ms"),
        )
    )


def _is_rooted() -> Column:
    return F.isnotnull("depth") & F.isnull("top_parent_span_id")
