"""DuckDB SQL equivalents of the plans in :mod:`moodmill.plans.live`."""

from moodmill.plans import inputs_sql as sql
from moodmill.plans.drift_sql import (
    BASELINE_LABELS,
    compare_distributions,
    label_drift_test,
)
from moodmill.plans.scoring_sql import SERVED_LOG_ENTRIES
from moodmill.plans.service_sql import (
    BUCKETS,
    CALLS,
    SAMPLES,
    SERIES,
    SERIES_COUNTS,
    WINDOWED_CALLS,
    interpolate_quantile,
)

STREAM_SCORE_REQUESTS = f"""
WITH requests AS (SELECT request_id AS id, * FROM {sql.REQUESTS})
SELECT request_id, ts, {sql.TEXT_HASH} AS text_hash, {sql.class_name("label_id")} AS label, label_id, model_version
FROM requests JOIN {sql.linear_scores("requests")} USING (id)
"""

SERVE_LIVE_AND_CHECK_DRIFT = f"""
WITH grown AS (
    SELECT id, label, label_id, latency_ms IS NOT NULL AS is_timed, false AS is_live FROM prediction_log
    UNION ALL
    SELECT id, label, label_id, true, true FROM ({SERVED_LOG_ENTRIES})
),
newest AS (SELECT id, 'label_id' AS part, label_id AS value FROM grown ORDER BY id DESC LIMIT 1000),
counts AS (
    SELECT coalesce(label, 'unknown') AS label, count(*) AS n_predictions, count(*) FILTER (is_live) AS n_live,
           count(*) FILTER (is_timed) AS n_timed, count(part) AS n_latest, max(id) AS last_id
    FROM grown LEFT JOIN newest USING (id) GROUP BY 1
)
SELECT counts.*, method, score, coalesce(drifted, false) AS drift_detected
FROM counts LEFT JOIN {label_drift_test("newest")} ON true
"""

STREAM_LABEL_COUNTS = """
SELECT coalesce(label, 'unknown') AS label, count(*) AS n_predictions, max(id) AS last_id FROM prediction_log GROUP BY 1
"""

STREAM_DRIFT_MONITOR = f"""
WITH windowed AS (
    SELECT date_trunc('hour', ts) - to_hours(back) AS part, label_id AS value
    FROM {sql.TIMED_LOG}, range(24) AS steps(back)
)
SELECT part AS window_start, n_current, wasserstein AS score, wasserstein >= 0.1 AS drifted
FROM {compare_distributions(BASELINE_LABELS, "windowed")}
"""

STREAM_TRAFFIC_WINDOWS = f"""
SELECT window_start, n_requests, n_requests / 300 AS requests_per_s, error_rate,
       {interpolate_quantile(0.5)} AS p50_s, {interpolate_quantile(0.95)} AS p95_s
FROM (
    SELECT window_start, count(*) AS n_requests, avg(failed::INTEGER) AS error_rate, {BUCKETS}
    FROM {WINDOWED_CALLS} WHERE received_at <= ts + INTERVAL 10 MINUTES GROUP BY window_start
)
"""

STREAM_HOURLY_UPSERT = f"""
SELECT date_trunc('hour', ts) AS hour_start, instance, coalesce(handler, 'unknown') AS handler, count(*) AS n_requests,
       count(*) FILTER (failed) AS n_errors, sum(duration_s) AS total_duration_s, max(duration_s) AS max_duration_s
FROM {CALLS}
GROUP BY 1, 2, 3
"""

STREAM_LATEST_READINGS = f"""
SELECT {SERIES}, max(ts) AS last_ts, arg_max(NOT coalesce(isfinite(reading), false), ts) AS is_stale,
       arg_max(reading, ts) FILTER (isfinite(reading)) AS reading, max(ts) FILTER (isfinite(reading)) AS reading_ts
FROM {SAMPLES}
GROUP BY {SERIES}
"""

STREAM_COUNTER_TOTALS = f"""
SELECT metric, handler, status, le, label, count(*) AS n_instances, sum(n_resets)::BIGINT AS n_resets,
       sum(total) AS total
FROM {SERIES_COUNTS}
GROUP BY ALL
"""

STREAM_MODEL_ACCURACY = f"""
WITH posts AS (SELECT msg_partition || ':' || msg_offset AS id, * FROM {sql.STREAMED} WHERE label BETWEEN 0 AND 5),
predictions AS (
    SELECT date_trunc('hour', msg_ts) AS hour_start, label, label_id AS prediction
    FROM posts JOIN {sql.linear_scores("posts")} USING (id)
)
SELECT * FROM {sql.quality("predictions", "hour_start")}
"""
