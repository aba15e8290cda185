import pytest
from pyspark.sql import functions as F

from hearthbook.sources.tables import SourceFolder
from hearthbook.telemetry import metrics, queries, sql, traces
from tests.household import span
from tests.support import (
    assert_matches_sql,
    assert_approx_quantile,
    index_by_key,
    records,
    run_sql,
    make_source_df,
)

REFERENCE_SQL = {
    queries.span_metrics: sql.SPAN_METRICS,
    queries.request_rate: sql.REQUEST_RATE,
    queries.error_rate: sql.ERROR_RATE,
    queries.latency_p95_by_service: sql.LATENCY_P95_BY_SERVICE,
    queries.latency_p95_by_endpoint: sql.LATENCY_P95_BY_ENDPOINT,
    queries.span_tree: sql.SPAN_TREE,
    queries.trace_slowest_path: sql.SLOWEST_PATHS,
    queries.service_call_graph: sql.SERVICE_CALL_GRAPH,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize(
    ("job", "statement"),
    [(traces.span_tree, sql.SPAN_TREE), (traces.slowest_paths, sql.SLOWEST_PATHS)],
    ids=["tree", "path"],
)
def test_traces_exceeding_task_row_limit_match_sql(
    spark, awkward_dir, as_if_huge, job, statement
):
    spans_df = SourceFolder(spark, awkward_dir)["spans"]
    assert_matches_sql(job(spans_df, rows_per_task=4), awkward_dir, statement)


@pytest.mark.parametrize(
    ("durations", "p95"),
    [
        ([30.0], 48.0),
        ([None], 1.9),
        ([20_000.0], 15_000.0),
        ([10.0] * 19 + [9_000.0], 10.0),
    ],
)
def test_p95_is_interpolated_within_histogram_bucket(spark, durations, p95):
    spans_df = make_source_df(
        spark, "spans", [span("t", str(n), None, ms) for n, ms in enumerate(durations)]
    )
    windows = records(metrics.latency_p95(spans_df, "service_name"))
    assert [row["p95_ms"] for row in windows] == pytest.approx([p95] * 10)


def test_window_duration_must_be_multiple_of_slide_interval():
    with pytest.raises(ValueError, match="whole number of steps"):
        metrics.SlidingWindow(300, 7)


def test_hourly_percentiles_are_within_rank_error_tolerance(spark, data_dir):
    expected = run_sql(data_dir, sql.HOURLY_DURATION_LISTS).to_pylist()
    actual = index_by_key(
        queries.approx_latency_percentiles(spark, data_dir),
        "hour_start",
        "service_name",
        "span_name",
    )
    assert len(actual) == len(expected)
    for group in expected:
        row = actual[group["hour"], group["service_name"], group["span_name"]]
        durations = group["durations"]
        assert (row["calls"], row["max_ms"]) == (len(durations), max(durations))
        for percentile in (50, 95, 99):
            assert_approx_quantile(
                row[f"p{percentile}_ms"], durations, percentile / 100, 0.002
            )


def test_high_volume_percentiles_stay_accurate_when_merged_across_partitions(spark):
    num_spans = 200_000
    spans_df = spark.range(num_spans, numPartitions=16).select(
        F.timestamp_seconds(F.lit(0)).alias("ts"),
        F.lit("api").alias("service_name"),
        F.lit("GET").alias("span_name"),
        (F.col("id") * 7_919 % num_spans).cast("double").alias("duration_ms"),
    )
    (row,) = records(metrics.hourly_latency_percentiles(spans_df))
    for percentile in (50, 95, 99):
        assert_approx_quantile(
            row[f"p{percentile}_ms"], range(num_spans), percentile / 100, 0.002
        )
