"""DuckDB SQL equivalents of the queries in :mod:`moodmill.plans.corpus`."""

from moodmill.plans.inputs_sql import (
    CLEANED,
    PROCESSED,
    STREAMED,
    class_name,
    nearest_rank_percentile,
)

_SPLITS = "(SELECT unnest(['train', 'test', 'validation']) AS split)"

RAW_SPLIT_EXPORT = f"""
SELECT split, count(post_id) AS n_rows, count(text) AS n_texts, count(label) AS n_labels,
       coalesce(sum(length(text)), 0)::BIGINT AS total_chars
FROM {_SPLITS} LEFT JOIN raw_posts USING (split)
GROUP BY split
"""

CHECK_RAW_SPLITS = f"""
SELECT split, label, label_name, label_position, coalesce(n_rows, 0) AS n_rows, coalesce(split_rows, 0) AS split_rows
FROM {_SPLITS}
LEFT JOIN (SELECT split, count(*) AS split_rows FROM raw_posts GROUP BY split) USING (split)
LEFT JOIN (
    SELECT split, label, {class_name("label")} AS label_name, count(*) AS n_rows,
           row_number() OVER (PARTITION BY split ORDER BY label)::INTEGER AS label_position
    FROM raw_posts WHERE label IS NOT NULL GROUP BY split, label
) USING (split)
"""

PREPROCESS_POSTS = f"SELECT * FROM {PROCESSED}"

PREPROCESS_INCREMENTAL = f"""
WITH delivered AS (
    SELECT post_id, text_length, coalesce(list_position(['train', 'test', 'validation'], split), 4) AS first_delivery
    FROM raw_posts LEFT JOIN (SELECT post_id, text_length FROM {PROCESSED}) USING (post_id)
)
SELECT delivery::INTEGER AS delivery,
       count(post_id) FILTER (delivery IN (first_delivery, 4)) AS n_read,
       count(text_length) FILTER (first_delivery = delivery) AS n_inserted,
       count(text_length) FILTER (delivery = 4 AND first_delivery < 4) AS n_matched,
       count(text_length) AS table_rows,
       coalesce(sum(text_length), 0)::BIGINT AS table_chars
FROM range(1, 5) AS deliveries(delivery) LEFT JOIN delivered ON first_delivery <= delivery
GROUP BY delivery
"""

CLEANING_COUNTS = f"""
SELECT split, count(*) AS n_raw, count(*) FILTER (n IS NULL) AS n_null, count(*) FILTER (n = 0) AS n_empty,
       count(*) FILTER (n BETWEEN 1 AND 3) AS n_short, count(*) FILTER (n > 3) AS n_kept,
       n_short + n_kept AS n_kept_by_stream
FROM (SELECT split, CASE WHEN label IS NOT NULL THEN length({CLEANED}) END AS n FROM raw_posts)
GROUP BY split
"""

PROCESSED_CLASS_PROFILE = f"""
SELECT label, {class_name("label")} AS label_name, count(*) AS n_posts, count(*) / sum(count(*)) OVER () AS share,
       sum(text_length)::BIGINT AS total_chars, {nearest_rank_percentile("text_length", "0.5")} AS median_chars,
       max(text_length) AS max_chars
FROM {PROCESSED}
GROUP BY label
"""

TRAINING_CORPUS_UNION = f"""
SELECT 'batch' AS origin, post_id, text, label, text_length FROM {PROCESSED}
UNION ALL
SELECT 'stream', NULL, text, label, NULL FROM {STREAMED}
"""
