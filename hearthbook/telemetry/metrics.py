"""Call counts, error rates and latencies computed from spans.

Spans are assigned to windows by start time. Late and duplicate spans are included.

With the default settings, each span falls in ten overlapping sliding windows. Spans are therefore
pre-aggregated per slide step, and only those partial aggregates are expanded into the windows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hearthbook.functions.dates import SECONDS_PER_HOUR, period_start
from hearthbook.functions.histogram import (
    merge_histograms,
    cumulative_counts,
    histogram_percentile,
)

# Upper bounds of the duration histogram buckets, in milliseconds.
BUCKET_BOUNDS_MS = (
    2,
    4,
    6,
    8,
    10,
    50,
    100,
    200,
    400,
    800,
    1_000,
    1_400,
    2_000,
    5_000,
    10_000,
    15_000,
)
WINDOW_SECONDS = 300
SERIES_KEY = ("service_name", "span_name", "span_kind", "status_code")


@dataclass(frozen=True)
class SlidingWindow:
    """A window of length ``seconds`` that slides every ``step`` seconds, aligned to the UTC epoch."""

    seconds: int = WINDOW_SECONDS
    step: int = 30

    def __post_init__(self):
        if self.step < 1 or self.seconds < 1 or self.seconds % self.step:
            raise ValueError("a window must last a whole number of steps")

    def steps(self, spans: DataFrame, key: str) -> GroupedData:
        return spans.groupBy(period_start("ts", self.step).alias("step_start"), key)

    def windows(self, per_step: DataFrame, key: str) -> GroupedData:
        window = F.window(
            "step_start", f"{self.seconds} seconds", f"{self.step} seconds"
        )
        return per_step.withColumn("window_start", window["start"]).groupBy(
            "window_start", key
        )


def duration_ms() -> Column:
    """Return the span duration, replacing null, negative and non-finite values with 0."""
    duration = F.col("duration_ms")
    return F.when((duration > 0) & (duration < float("inf")), duration).otherwise(0.0)


def is_error() -> Column:
    return F.col("status_code") == "STATUS_CODE_ERROR"


def span_metrics(
    spans: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    bounds: Sequence[float] = BUCKET_BOUNDS_MS,
) -> DataFrame:
    """Compute the call count and cumulative duration histogram per window, service, span name, kind and status."""
    cleaned_spans = spans.withColumn("duration_ms", duration_ms())
    return cleaned_spans.groupBy(
        period_start("ts", window_seconds).alias("window_start"), *SERIES_KEY
    ).agg(
        F.count("*").alias("calls"),
        F.sum("duration_ms").alias("duration_sum_ms"),
        cumulative_counts(F.col("duration_ms"), bounds).alias("bucket_counts"),
    )


def merge_span_metrics(
    metrics: DataFrame, bounds: Sequence[float] = BUCKET_BOUNDS_MS
) -> DataFrame:
    """Merge partial :func:`span_metrics` aggregates computed from disjoint sets of spans."""
    return metrics.groupBy("window_start", *SERIES_KEY).agg(
        F.sum("calls").alias("calls"),
        F.sum("duration_sum_ms").alias("duration_sum_ms"),
        merge_histograms(F.col("bucket_counts"), bounds).alias("bucket_counts"),
    )


def service_overview(
    metrics: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    bounds: Sequence[float] = BUCKET_BOUNDS_MS,
) -> DataFrame:
    """Compute request rate, error rate and p95 latency per window and service from :func:`span_metrics`."""
    totals = metrics.groupBy("window_start", "service_name").agg(
        F.sum("calls").alias("calls"),
        F.sum(F.when(is_error(), F.col("calls")).otherwise(0)).alias("errors"),
        merge_histograms(F.col("bucket_counts"), bounds).alias("bucket_counts"),
    )
    return with_rates_and_p95(totals, window_seconds, bounds)


def endpoint_latency(
    metrics: DataFrame, bounds: Sequence[float] = BUCKET_BOUNDS_MS
) -> DataFrame:
    """Compute the call count and p95 latency of server spans per window and span name from :func:`span_metrics`."""
    by_endpoint = metrics.filter(F.col("span_kind") == "SPAN_KIND_SERVER").groupBy(
        "window_start", "span_name"
    )
    totals = by_endpoint.agg(
        F.sum("calls").alias("calls"),
        merge_histograms(F.col("bucket_counts"), bounds).alias("counts"),
    )
    return totals.withColumn(
        "p95_ms", histogram_percentile(F.col("counts"), bounds, 95)
    ).drop("counts")


def with_rates_and_p95(
    totals: DataFrame, window_seconds: int, bounds: Sequence[float]
) -> DataFrame:
    """Add per-second rates for ``calls`` and ``errors``, and replace ``bucket_counts`` with the p95 latency."""
    metric_columns = {
        "calls_per_second": F.col("calls") / window_seconds,
        "errors_per_second": F.col("errors") / window_seconds,
        "p95_ms": histogram_percentile(F.col("bucket_counts"), bounds, 95),
    }
    return totals.withColumns(metric_columns).drop("bucket_counts")


def request_rate(
    spans: DataFrame, window: SlidingWindow = SlidingWindow()
) -> DataFrame:
    """Compute spans per second for each service, counting all span kinds."""
    return _compute_rate(spans, "calls", window)


def error_rate(spans: DataFrame, window: SlidingWindow = SlidingWindow()) -> DataFrame:
    """Compute failed spans per second for each service. This is an absolute rate, not a fraction of calls."""
    return _compute_rate(spans.filter(is_error()), "errors", window)


def latency_p95(
    spans: DataFrame,
    key: str,
    window: SlidingWindow = SlidingWindow(),
    bounds: Sequence[float] = BUCKET_BOUNDS_MS,
) -> DataFrame:
    """Compute p95 latency per window and ``key``, interpolated from the duration histogram."""
    counts = F.col("counts")
    cleaned_spans = spans.withColumn("duration_ms", duration_ms())
    per_step = window.steps(cleaned_spans, key).agg(
        cumulative_counts(F.col("duration_ms"), bounds).alias("counts")
    )
    per_window = window.windows(per_step, key).agg(
        merge_histograms(counts, bounds).alias("counts")
    )
    return per_window.select(
        "window_start",
        key,
        counts[len(bounds)].alias("calls"),
        histogram_percentile(counts, bounds, 95).alias("p95_ms"),
    )


def hourly_latency_percentiles(spans: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute approximate median and tail latency per operation and hour, with relative rank error ``1 / accuracy``.

    Quantile sketches are mergeable, so a high-volume operation is partially aggregated in every task that reads it.
    """
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    group_keys = ["hour_start", "service_name", "span_name"]
    aggregated = (
        spans.withColumns(
            {
                "hour_start": period_start("ts", SECONDS_PER_HOUR),
                "duration_ms": duration_ms(),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("calls"),
            F.percentile_approx(
                "duration_ms", list(percentiles.values()), accuracy
            ).alias("quantiles"),
            F.max("duration_ms").alias("max_ms"),
        )
    )
    quantiles = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(percentiles)
    ]
    return aggregated.select(*group_keys, "calls", *quantiles, "max_ms")


def _compute_rate(
    spans: DataFrame, metric_name: str, window: SlidingWindow
) -> DataFrame:
    per_step = window.steps(spans, "service_name").count()
    per_window = window.windows(per_step, "service_name").agg(
        F.sum("count").alias(metric_name)
    )
    return per_window.withColumn(
        f"{metric_name}_per_second", F.col(metric_name) / window.seconds
    )
