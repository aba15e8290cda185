"""The telemetry queries restated in DuckDB SQL, which the tests compare them with."""

_BUCKET_BOUNDS_MS = [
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
    1000,
    1400,
    2000,
    5000,
    10000,
    15000,
]

SPANS_WITH_DURATION = """
SELECT *, if(isfinite(duration_ms) AND duration_ms > 0, duration_ms, 0) AS ms FROM spans
"""

_TUMBLING_WINDOW_SPANS = f"SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start FROM ({SPANS_WITH_DURATION})"

_SLIDING_WINDOW_SPANS = f"""
SELECT *, time_bucket(INTERVAL 30 SECOND, ts) - to_seconds(30 * unnest(range(10))) AS window_start
FROM ({SPANS_WITH_DURATION})
"""

_P95 = (
    "CASE "
    + " ".join(f"""
        WHEN 20 * count_if(ms <= {upper}) >= 19 * count(*)
        THEN {max(lower, 0)} + {upper - max(lower, 0)} * (0.95 * count(*) - count_if(ms <= {lower}))
             / count_if(ms > {lower} AND ms <= {upper})
        """ for lower, upper in zip([-1, *_BUCKET_BOUNDS_MS], _BUCKET_BOUNDS_MS))
    + " ELSE 15000 END::DOUBLE"
)

SPAN_METRICS = f"""
SELECT window_start, service_name, span_name, span_kind, status_code,
       count(*) AS calls, sum(ms) AS duration_sum_ms,
       [{", ".join(f"count(*) FILTER (ms <= {bound})" for bound in _BUCKET_BOUNDS_MS)}, count(*)] AS bucket_counts
FROM ({_TUMBLING_WINDOW_SPANS}) GROUP BY ALL
"""

SERVICE_OVERVIEW = f"""
SELECT window_start, service_name, count(*) AS calls,
       count(*) FILTER (status_code = 'STATUS_CODE_ERROR') AS errors,
       calls / 300 AS calls_per_second, errors / 300 AS errors_per_second, {_P95} AS p95_ms
FROM ({_TUMBLING_WINDOW_SPANS}) GROUP BY window_start, service_name
"""

ENDPOINT_PANEL = f"""
SELECT window_start, span_name, count(*) AS calls, {_P95} AS p95_ms
FROM ({_TUMBLING_WINDOW_SPANS}) WHERE span_kind = 'SPAN_KIND_SERVER' GROUP BY window_start, span_name
"""

REQUEST_RATE = f"""
SELECT window_start, service_name, count(*) AS calls, count(*) / 300 AS calls_per_second
FROM ({_SLIDING_WINDOW_SPANS}) GROUP BY ALL
"""

ERROR_RATE = f"""
SELECT window_start, service_name, count(*) AS errors, count(*) / 300 AS errors_per_second
FROM ({_SLIDING_WINDOW_SPANS}) WHERE status_code = 'STATUS_CODE_ERROR' GROUP BY ALL
"""

LATENCY_P95_BY_SERVICE = f"""
SELECT window_start, service_name, count(*) AS calls, {_P95} AS p95_ms
FROM ({_SLIDING_WINDOW_SPANS}) GROUP BY ALL
"""

LATENCY_P95_BY_ENDPOINT = f"""
SELECT window_start, span_name, count(*) AS calls, {_P95} AS p95_ms
FROM ({_SLIDING_WINDOW_SPANS}) WHERE span_kind = 'SPAN_KIND_SERVER' GROUP BY ALL
"""

HOURLY_DURATION_LISTS = f"""
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour, service_name, span_name, list(ms) AS durations
FROM ({SPANS_WITH_DURATION}) GROUP BY ALL
"""

SPAN_TREE = """
WITH RECURSIVE span AS (SELECT DISTINCT trace_id, span_id, parent_span_id, span_name FROM spans),
reached AS (
    SELECT trace_id, span_id, 0 AS depth, span_id AS top_span_id, span_name AS top_span_name,
           parent_span_id IS NULL AS rooted
    FROM span top ANTI JOIN span above
        ON above.trace_id = top.trace_id AND above.span_id = top.parent_span_id
    UNION ALL
    SELECT child.trace_id, child.span_id, depth + 1, top_span_id, top_span_name, rooted
    FROM reached JOIN span child
        ON child.trace_id = reached.trace_id AND child.parent_span_id = reached.span_id
)
SELECT trace_id, span_id, depth, top_span_id, top_span_name, ifnull(rooted, false) AS rooted,
       (SELECT count(*) FROM span child
        WHERE child.trace_id = span.trace_id AND child.parent_span_id = span.span_id) AS child_count
FROM span LEFT JOIN reached USING (trace_id, span_id)
"""

SLOWEST_PATHS = f"""
WITH RECURSIVE span AS (
    SELECT *, row_number() OVER (PARTITION BY trace_id, parent_span_id ORDER BY ms DESC, span_id) AS place
    FROM (SELECT DISTINCT * FROM ({SPANS_WITH_DURATION}))
),
walk AS (
    SELECT trace_id, span_id AS root_span_id, [span_name] AS span_names, span_id AS last_span_id,
           service_name AS last_service, ms AS root_ms, ms AS last_ms
    FROM span WHERE parent_span_id IS NULL
    UNION ALL
    SELECT walk.trace_id, root_span_id, list_append(span_names, span_name), span_id, service_name, root_ms, ms
    FROM walk JOIN span ON span.trace_id = walk.trace_id AND parent_span_id = last_span_id AND place = 1
)
SELECT * FROM walk QUALIFY len(span_names) = max(len(span_names)) OVER (PARTITION BY trace_id, root_span_id)
"""

SERVICE_CALL_GRAPH = f"""
WITH span AS (SELECT DISTINCT * FROM ({SPANS_WITH_DURATION}))
SELECT parent.service_name AS caller, child.service_name AS callee, count(*) AS calls,
       count(*) FILTER (child.status_code = 'STATUS_CODE_ERROR') AS errors,
       avg(child.ms) AS mean_ms, max(child.ms) AS max_ms
FROM span child JOIN span parent ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
WHERE caller <> callee GROUP BY ALL
"""
