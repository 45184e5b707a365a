"""DuckDB SQL equivalents of the plans in :mod:`moodmill.plans.prediction_log`."""

from moodmill.plans.inputs_sql import (
    TEXT_HASH,
    TIMED_LOG,
    nearest_rank_percentile,
    to_utc,
)

LATEST_PREDICTIONS = """
SELECT id, row_number() OVER (ORDER BY id DESC)::INTEGER AS recency, ts, text_hash, label_id
FROM prediction_log
QUALIFY recency <= 1000
"""

PREDICTIONS_BY_LABEL = """
SELECT coalesce(label, 'unknown') AS label, count(*) AS n_predictions,
       sum(count(*)) OVER ()::BIGINT AS total_predictions, count(*) / sum(count(*)) OVER () AS share
FROM prediction_log
GROUP BY 1
"""

PREDICTION_LOG_ARCHIVE = f"""
SELECT coalesce(log_day::VARCHAR, 'quarantine') AS log_day, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT id FROM prediction_log) LEFT JOIN {TIMED_LOG} USING (id)
GROUP BY 1
"""

SERVED_ACCURACY = f"""
WITH truth AS (
    SELECT {TEXT_HASH} AS text_hash, label AS true_class
    FROM raw_posts WHERE text IS NOT NULL AND label BETWEEN 0 AND 5
    GROUP BY text_hash, label
    QUALIFY row_number() OVER (PARTITION BY text_hash ORDER BY count(*) DESC, label) = 1
)
SELECT log_day, count(*) AS n_predictions, count(true_class) AS n_matched,
       count(*) FILTER (true_class = label_id) AS n_correct, n_correct / nullif(n_matched, 0) AS accuracy
FROM {TIMED_LOG} LEFT JOIN truth USING (text_hash)
WHERE label_id IS NOT NULL
GROUP BY log_day
"""

PREDICTION_FLIPS = """
SELECT text_hash, count(*) AS n_predictions, count(DISTINCT label_id)::INTEGER AS n_classes,
       count(*) FILTER (flipped) AS n_flips, arg_min(label_id, id) AS first_label_id,
       arg_max(label_id, id) AS last_label_id, max(id) FILTER (flipped) AS last_flip_id
FROM (
    SELECT *, label_id <> lag(label_id) OVER (PARTITION BY text_hash ORDER BY id) AS flipped
    FROM prediction_log WHERE text_hash IS NOT NULL AND label_id IS NOT NULL
)
GROUP BY text_hash
HAVING n_classes > 1
"""

MODEL_VERSION_LATENCY = f"""
SELECT model_version, count(*) AS n_predictions, count(latency) AS n_timed, avg(latency) AS mean_ms,
       {nearest_rank_percentile("latency", "0.5")} AS p50_ms, {nearest_rank_percentile("latency", "0.95")} AS p95_ms
FROM (
    SELECT CASE WHEN isfinite(latency_ms) THEN latency_ms END AS latency,
           (SELECT coalesce(max(model_version), 0) FROM model_versions
            WHERE model_name = 'encoder' AND {to_utc("promoted_at")} <= ts) AS model_version
    FROM {TIMED_LOG}
)
GROUP BY model_version
"""
