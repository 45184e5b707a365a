"""DuckDB SQL equivalents of the plans in :mod:`moodmill.plans.service`."""

from moodmill.plans.inputs_sql import to_utc

SERIES = "instance, metric, handler, status, le, label"

CALLS = f"""(
    SELECT DISTINCT call_id, {to_utc("ts")} AS ts, {to_utc("received_at")} AS received_at, instance, handler, status,
           CASE WHEN isfinite(duration_s) THEN duration_s END AS duration_s,
           coalesce(status NOT BETWEEN 200 AND 299, true) AS failed,
           CASE WHEN status BETWEEN 100 AND 599 THEN status // 100 || 'xx' ELSE 'unknown' END AS status_class
    FROM request_log
)"""

WINDOWED_CALLS = f"""(
    SELECT *, time_bucket(INTERVAL 15 SECONDS, ts) - to_seconds(15 * back) AS window_start
    FROM {CALLS}, range(20) AS steps(back) WHERE handler = '/predict'
)"""

BUCKETS = """count(*) FILTER (duration_s <= 0.1) AS b1, count(*) FILTER (duration_s <= 0.5) AS b2,
    count(*) FILTER (duration_s <= 1) AS b3, count(duration_s) AS b4"""

SAMPLES = f"(SELECT DISTINCT * REPLACE ({to_utc('ts')} AS ts) FROM metric_samples)"

_LAGGED_COUNTERS = f"""(
    SELECT *, lag(reading) OVER series AS before, lag(ts) OVER series AS before_ts
    FROM {SAMPLES} WHERE metric <> 'up' AND isfinite(reading)
    WINDOW series AS (PARTITION BY {SERIES} ORDER BY ts)
)"""

SERIES_COUNTS = f"""(
    SELECT {SERIES}, count(*) FILTER (reading < before) AS n_resets, arg_max(reading, ts) AS latest,
           latest + sum(if(reading < before, before, 0)) AS total
    FROM {_LAGGED_COUNTERS} GROUP BY {SERIES}
)"""

_WINDOW_BUCKETS = f"(SELECT window_start, {BUCKETS} FROM {WINDOWED_CALLS} GROUP BY window_start HAVING b4 > 0)"


def interpolate_quantile(quantile: float) -> str:
    """Build SQL that interpolates a latency quantile from the cumulative bucket counts ``b1`` to ``b4``."""
    rank = f"{quantile}::DOUBLE * b4"
    return f"""CASE WHEN b4 = 0 THEN NULL
        WHEN b1 >= {rank} THEN 0.1 * {rank} / b1
        WHEN b2 >= {rank} THEN 0.1 + 0.4 * ({rank} - b1) / (b2 - b1)
        WHEN b3 >= {rank} THEN 0.5 + 0.5 * ({rank} - b2) / (b3 - b2)
        ELSE 1 END"""


FAILED_REQUESTS = f"""
SELECT call_id, ts, instance, status, status_class, duration_s * 1000 AS latency_ms
FROM {CALLS} WHERE handler = '/predict' AND failed
"""

REQUEST_THROUGHPUT = f"""
SELECT window_start, status_class, count(*) AS n_requests, count(*) / 300 AS requests_per_s
FROM {WINDOWED_CALLS} GROUP BY ALL
"""

REQUEST_ERROR_RATE = f"""
SELECT window_start, count(*) AS n_requests, count(*) FILTER (failed) AS n_errors, n_errors / n_requests AS error_rate
FROM {WINDOWED_CALLS} GROUP BY window_start
"""

LATENCY_HISTOGRAM = f"""
SELECT *, n_requests / 300 AS requests_per_s
FROM (
    SELECT window_start, unnest(['0.1', '0.5', '1.0', '+Inf']) AS le, unnest([b1, b2, b3, b4]) AS n_requests
    FROM {_WINDOW_BUCKETS}
)
"""

LATENCY_QUANTILES = f"""
SELECT window_start, b4 AS n_requests, {interpolate_quantile(0.5)} AS p50_s, {interpolate_quantile(0.95)} AS p95_s
FROM {_WINDOW_BUCKETS}
"""

ERROR_INCIDENTS = f"""
WITH bad AS (
    SELECT *, window_start - to_seconds(15) IS DISTINCT FROM lag(window_start) OVER (ORDER BY window_start) AS opens
    FROM ({REQUEST_ERROR_RATE}) WHERE 5 * n_errors >= n_requests
)
SELECT min(window_start) AS first_window, max(window_start) AS last_window, count(*) AS n_windows,
       max(error_rate) AS peak_error_rate
FROM (SELECT *, sum(opens::INTEGER) OVER (ORDER BY window_start) AS incident FROM bad)
GROUP BY incident
HAVING count(*) > 20
"""

COUNTER_INCREASES = f"""
SELECT {SERIES}, ts, if(reading < before, reading, reading - before) AS increase, reading < before AS was_reset,
       (epoch_us(ts) - epoch_us(before_ts)) / 1e6 AS gap_s
FROM {_LAGGED_COUNTERS} WHERE before IS NOT NULL
"""

SCRAPED_PREDICTION_TOTALS = f"""
SELECT label, count(*) AS n_series, sum(n_resets)::BIGINT AS n_resets, sum(latest) AS latest_sum,
       sum(total) AS corrected_total, sum(total) / nullif(sum(sum(total)) OVER (), 0) AS share
FROM {SERIES_COUNTS} WHERE metric = 'predictions_by_label_total'
GROUP BY label
"""

INSTANCE_OUTAGES = f"""
WITH checks AS (
    SELECT instance, ts, bool_or(reading = 0) AS is_down
    FROM {SAMPLES} WHERE metric = 'up' AND reading IN (0, 1) GROUP BY ALL
)
SELECT instance, min(ts) AS down_from, max(ts) AS last_down, count(*) AS n_checks, recovered_at,
       (epoch_us(recovered_at) - epoch_us(min(ts))) / 1e6 AS outage_s
FROM (SELECT *, min(if(is_down, NULL, ts)) OVER (PARTITION BY instance ORDER BY ts DESC) AS recovered_at FROM checks)
WHERE is_down
GROUP BY instance, recovered_at
"""

_EVAL_TS = "time_bucket(INTERVAL 15 SECONDS, ts - INTERVAL 1 MICROSECOND) + to_seconds(15 * ahead)"

SERVICE_DASHBOARD = f"""
WITH rises AS (
    SELECT *, {_EVAL_TS} AS eval_ts FROM ({COUNTER_INCREASES}), range(1, 21) AS steps(ahead) WHERE handler = '/predict'
),
requests AS (SELECT * FROM rises WHERE metric = 'http_requests_total'),
buckets AS (
    SELECT eval_ts, sum(if(le = '0.1', increase, 0)) AS b1, sum(if(le = '0.5', increase, 0)) AS b2,
           sum(if(le = '1.0', increase, 0)) AS b3, sum(if(le = '+Inf', increase, 0)) AS b4
    FROM rises WHERE metric = 'http_request_duration_seconds_bucket' GROUP BY eval_ts HAVING b4 <> 0
),
latest AS (
    SELECT *, {_EVAL_TS} AS eval_ts FROM {SAMPLES}, range(1, 21) AS steps(ahead)
    QUALIFY ts = max(ts) OVER (PARTITION BY eval_ts, {SERIES}) AND isfinite(reading)
),
predictions AS (SELECT * FROM latest WHERE metric = 'predictions_by_label_total')
SELECT eval_ts, 'throughput' AS panel, status AS series, sum(increase) / 300 AS value FROM requests GROUP BY ALL
UNION ALL
SELECT eval_ts, 'error_rate', 'all', sum(if(status LIKE '2__', 0, increase)) / sum(increase)
FROM requests GROUP BY eval_ts HAVING sum(increase) <> 0
UNION ALL SELECT eval_ts, 'latency', 'p50', {interpolate_quantile(0.5)} FROM buckets
UNION ALL SELECT eval_ts, 'latency', 'p95', {interpolate_quantile(0.95)} FROM buckets
UNION ALL SELECT eval_ts, 'predictions', label, sum(reading) FROM predictions GROUP BY ALL
UNION ALL SELECT eval_ts, 'predictions_total', 'all', sum(reading) FROM predictions GROUP BY ALL
UNION ALL SELECT eval_ts, 'up', instance, sum(reading) FROM latest WHERE metric = 'up' GROUP BY ALL
"""
