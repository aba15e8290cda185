"""Service telemetry queries over the spans table in a source data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.sources.tables import SourceFolder
from hearthbook.telemetry import metrics, traces


def span_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call counts and cumulative duration histograms per five-minute window, service, span name, kind and status."""
    return metrics.span_metrics(SourceFolder(spark, data_dir)["spans"])


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls per second for each service over a five-minute sliding window."""
    return metrics.request_rate(SourceFolder(spark, data_dir)["spans"])


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed calls per second for each service over a five-minute sliding window."""
    return metrics.error_rate(SourceFolder(spark, data_dir)["spans"])


def latency_p95_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's p95 latency over a five-minute sliding window."""
    return metrics.latency_p95(SourceFolder(spark, data_dir)["spans"], "service_name")


def latency_p95_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's p95 latency over a five-minute sliding window, using server spans only."""
    server_spans = SourceFolder(spark, data_dir)["spans"].filter(
        F.col("span_kind") == "SPAN_KIND_SERVER"
    )
    return metrics.latency_p95(server_spans, "span_name")


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail latency per operation and hour, from raw durations rather than histograms."""
    return metrics.hourly_latency_percentiles(SourceFolder(spark, data_dir)["spans"])


def span_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each span's depth, its top-level ancestor and whether it is connected to a root span."""
    return traces.span_tree(SourceFolder(spark, data_dir)["spans"])


def trace_slowest_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's slowest path, following the slowest child span at every level."""
    return traces.slowest_paths(SourceFolder(spark, data_dir)["spans"])


def service_call_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service call graph, for identifying slow or failing dependencies."""
    return traces.service_call_graph(SourceFolder(spark, data_dir)["spans"])
