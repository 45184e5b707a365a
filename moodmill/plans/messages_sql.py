"""DuckDB SQL equivalents of the plans in :mod:`moodmill.plans.messages`."""

from moodmill.plans.inputs_sql import CLEANED, DECODED, STREAMED, to_utc

PUBLISH_POST_MESSAGES = "SELECT text, label FROM raw_posts WHERE label IS NOT NULL"

STREAM_INGEST_POSTS = f"SELECT text, label FROM {STREAMED}"

REPLAY_AND_INGEST = f"""
SELECT label, count(*) AS n_published, count(*) FILTER (n > 0) AS n_streamed,
       count(*) FILTER (n BETWEEN 1 AND 3) AS n_short, coalesce(sum(n), 0)::BIGINT AS total_chars
FROM (SELECT label, CASE WHEN try_cast(label AS INTEGER) IS NOT NULL THEN length({CLEANED}) END AS n FROM raw_posts)
WHERE label IS NOT NULL
GROUP BY label
"""

DECODE_POST_MESSAGES = f"""
SELECT msg_partition, msg_offset, text, label,
       CASE WHEN is_malformed THEN 'malformed' WHEN text IS NULL THEN 'no_text' WHEN label IS NULL THEN 'no_label'
            WHEN {CLEANED} = '' THEN 'empty_text' ELSE 'ok' END AS verdict
FROM {DECODED}
"""

TOPIC_OFFSET_GAPS = f"""
SELECT msg_partition, lag(msg_offset) OVER topic + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER topic - 1 AS n_missing,
       lag({to_utc("msg_ts")}) OVER topic AS before_ts, {to_utc("msg_ts")} AS after_ts
FROM post_messages
WINDOW topic AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY n_missing > 0
"""

INGEST_RECONCILIATION = f"""
WITH corpus AS (SELECT text, label, count(*) AS a FROM raw_posts GROUP BY ALL),
     topic AS (SELECT text, label::BIGINT AS label, count(*) AS b FROM {DECODED} GROUP BY ALL)
SELECT label, sum(coalesce(a, 0))::BIGINT AS n_corpus, sum(coalesce(b, 0))::BIGINT AS n_topic,
       sum(least(coalesce(a, 0), coalesce(b, 0)))::BIGINT AS n_matched,
       n_corpus - n_matched AS n_missing, n_topic - n_matched AS n_surplus
FROM corpus FULL JOIN topic USING (text, label)
WHERE text IS NOT NULL AND label IS NOT NULL
GROUP BY label
"""
