"""A deduplicated span store with per-trace summaries.

Spans are partitioned by start hour. Duplicates fall in the same partition, so each batch is deduplicated
against only the affected partitions rather than the whole store. Each batch also appends one small index row
per trace and hour. These rows are aggregated into the summaries and used for partition pruning in trace lookups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthbook.functions.dates import SECONDS_PER_HOUR, periods_since_epoch
from hearthbook.sources.published import TableLayout, TableSet
from hearthbook.streaming.runner import start_batch_updates
from hearthbook.telemetry.metrics import is_error

SPANS = "spans"
TRACE_INDEX = "trace_index"
_SPAN_KEY = ["trace_id", "span_id"]


def stream_trace_store(
    spans: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that writes spans to ``target`` for :func:`fetch_trace` and :func:`trace_summaries`."""
    return start_batch_updates(spans, target, _process_batch, interval)


def fetch_trace(tables: TableSet, trace_id: str) -> DataFrame:
    """Return all stored spans for the given trace."""
    trace_filter = F.col("trace_id") == trace_id
    hours = TableLayout(_epoch_hour("started_at")).parts_of(
        tables[TRACE_INDEX].filter(trace_filter)
    )
    return tables.read(SPANS, hours).filter(trace_filter)


def trace_summaries(tables: TableSet) -> DataFrame:
    """Return one row per trace with its span count, error count, services, start time and root span.

    If a trace has multiple root spans, the earliest is used.
    """
    root = F.min("root")
    return (
        tables[TRACE_INDEX]
        .groupBy("trace_id")
        .agg(
            F.sum("span_count").alias("span_count"),
            F.sum("error_count").alias("error_count"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("services")))).alias(
                "services"
            ),
            F.min("started_at").alias("started_at"),
            root["service_name"].alias("root_service"),
            root["span_name"].alias("root_name"),
            root["duration_ms"].alias("root_duration_ms"),
        )
    )


def _process_batch(tables: TableSet, spans: DataFrame) -> None:
    hourly_layout = TableLayout(_epoch_hour("ts"), ["trace_id"])
    new_spans = tables.unseen(
        SPANS, spans.dropDuplicates(_SPAN_KEY), _SPAN_KEY, hourly_layout.parts_of(spans)
    )
    appended_spans = tables.append(SPANS, new_spans, hourly_layout)
    root = F.when(
        F.isnull("parent_span_id"),
        F.struct("ts", "span_id", "service_name", "span_name", "duration_ms"),
    )
    index_entries = appended_spans.groupBy(
        "trace_id", _epoch_hour("ts").alias("hour")
    ).agg(
        F.count("*").alias("span_count"),
        F.count_if(is_error()).alias("error_count"),
        F.collect_set("service_name").alias("services"),
        F.min("ts").alias("started_at"),
        F.min(root).alias("root"),
    )
    tables.append(
        TRACE_INDEX,
        index_entries.drop("hour"),
        TableLayout(_epoch_hour("started_at"), ["trace_id"]),
    )


def _epoch_hour(timestamp_col: str) -> Column:
    return periods_since_epoch(timestamp_col, SECONDS_PER_HOUR)
