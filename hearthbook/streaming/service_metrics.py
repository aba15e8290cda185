"""Streaming metrics for the live service dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthbook.functions.dates import SECONDS_PER_HOUR, periods_since_epoch
from hearthbook.functions.histogram import cumulative_counts
from hearthbook.sources.published import TableLayout, TableSet
from hearthbook.streaming.runner import start_batch_updates
from hearthbook.telemetry import metrics

SPAN_METRICS = "span_metrics"
SERVICE_METRICS = "service_metrics"


def stream_service_metrics(
    spans: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains two tables: histograms per endpoint, and rates and latency per service.

    Late spans are never dropped. Histograms are additive, so each batch is merged into the stored
    histograms of the affected hourly partitions and no raw spans are retained.
    """
    return start_batch_updates(spans, target, _process_batch, interval)


def endpoint_panel(tables: TableSet) -> DataFrame:
    """Return the call count and p95 latency per endpoint and window, from the stream's published histograms."""
    return metrics.endpoint_latency(tables[SPAN_METRICS])


def sliding_service_metrics(
    spans: DataFrame,
    watermark_delay: str = "10 minutes",
    window: metrics.SlidingWindow = metrics.SlidingWindow(),
) -> DataFrame:
    """Compute per-service rates and latency over a sliding window, for any streaming sink such as an alerting system.

    This aggregation uses Spark's state store. In append mode each window is emitted once, when the
    watermark passes its end, and spans more than ``watermark_delay`` late may be dropped.
    """
    time_window = F.window("ts", f"{window.seconds} seconds", f"{window.step} seconds")
    totals = (
        spans.withWatermark("ts", watermark_delay)
        .groupBy(time_window, "service_name")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(metrics.is_error()).alias("errors"),
            cumulative_counts(metrics.duration_ms(), metrics.BUCKET_BOUNDS_MS).alias(
                "bucket_counts"
            ),
        )
    )
    window_totals = totals.select(
        F.col("window.start").alias("window_start"), *totals.columns[1:]
    )
    return metrics.with_rates_and_p95(
        window_totals, window.seconds, metrics.BUCKET_BOUNDS_MS
    )


def _process_batch(tables: TableSet, spans: DataFrame) -> None:
    hours = TableLayout(periods_since_epoch("ts", SECONDS_PER_HOUR)).parts_of(spans)
    hourly_layout = TableLayout(
        periods_since_epoch("window_start", SECONDS_PER_HOUR), ["window_start"]
    )
    histograms = metrics.span_metrics(spans)
    if SPAN_METRICS in tables:
        histograms = metrics.merge_span_metrics(
            tables.read(SPAN_METRICS, hours).unionByName(histograms)
        )
    tables.replace(SPAN_METRICS, histograms, hourly_layout, hours)
    tables.replace(
        SERVICE_METRICS,
        metrics.service_overview(tables.read(SPAN_METRICS, hours)),
        hourly_layout,
        hours,
    )
