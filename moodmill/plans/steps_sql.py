"""DuckDB SQL equivalents of the plans in :mod:`moodmill.plans.steps`."""

from moodmill.plans import drift_sql
from moodmill.plans import inputs_sql as sql
from moodmill.plans.evaluation_sql import USABLE_LOGITS
from moodmill.plans.service_sql import CALLS

RAW_POSTS = "SELECT post_id, split, text, label FROM raw_posts"
POSTS_OF_NAMED_SPLITS = f"{RAW_POSTS} WHERE split IN ('train', 'test', 'validation')"
COMPLETE_POSTS = f"{RAW_POSTS} WHERE text IS NOT NULL AND label IS NOT NULL"
NAMED_LABELS = f"SELECT post_id, label, {sql.class_name('label')} AS label_name FROM raw_posts WHERE label IS NOT NULL"

SPLIT_SIZES = """
SELECT split, count(*) AS n_rows, 'post_id, split, text, label' AS column_names FROM raw_posts GROUP BY split
"""

LOWERED_TEXTS = f"SELECT post_id, {sql.LOWERED} AS text FROM raw_posts"
TEXTS_WITHOUT_LINKS = f"SELECT post_id, {sql.WITHOUT_LINKS} AS text FROM raw_posts"
TEXTS_WITHOUT_SYMBOLS = f"SELECT post_id, {sql.WITHOUT_SYMBOLS} AS text FROM raw_posts"
TRIMMED_TEXTS = f"SELECT post_id, {sql.CLEANED} AS text FROM raw_posts"
CLEANED_LENGTHS = (
    f"SELECT post_id, length(text)::INTEGER AS text_length FROM ({TRIMMED_TEXTS})"
)
NONEMPTY_TEXTS = f"SELECT * FROM ({TRIMMED_TEXTS}) WHERE text <> ''"
LONG_ENOUGH_TEXTS = f"SELECT * FROM ({TRIMMED_TEXTS}) WHERE length(text) > 3"
POSTS_AS_STREAMED = f"SELECT * FROM (SELECT * REPLACE ({sql.CLEANED} AS text) FROM ({COMPLETE_POSTS})) WHERE text <> ''"

POST_TOKENS = f"""
SELECT post_id, (generate_subscripts(words, 1) - 1)::INTEGER AS position, unnest(words) AS token
FROM (SELECT post_id, {sql.TOKENS} AS words FROM {sql.PROCESSED})
"""

DECODED_RECORDS = (
    f"SELECT msg_offset, msg_partition, text, label, is_malformed FROM {sql.DECODED}"
)
MESSAGE_FIELDS = f"SELECT text, label FROM {sql.DECODED} WHERE NOT is_malformed"

REQUEST_HASHES = f"SELECT request_id, {sql.TEXT_HASH} AS text_hash FROM {sql.REQUESTS}"
REQUEST_TIMES = (
    f"SELECT request_id, {sql.format_log_time('ts')} AS ts FROM {sql.REQUESTS}"
)

CALL_LATENCIES = f"""
SELECT call_id, round((duration_s * 1000)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS latency_ms
FROM {CALLS} WHERE handler = '/predict'
"""

RECORDED_PREDICTIONS = (
    f"SELECT run_id, epoch, post_id, label, prediction FROM {USABLE_LOGITS}"
)
RECORDED_ACCURACY = (
    f"SELECT run_id, epoch, accuracy FROM {sql.quality(USABLE_LOGITS, 'run_id, epoch')}"
)
RECORDED_MACRO_F1 = (
    f"SELECT run_id, epoch, macro_f1 FROM {sql.quality(USABLE_LOGITS, 'run_id, epoch')}"
)

PREDICTIONS_AFTER_RELOAD = f"""
WITH posts AS (SELECT post_id AS id, * FROM {sql.PROCESSED})
SELECT post_id, label, label_id AS prediction FROM posts JOIN {sql.linear_scores("posts")} USING (id)
"""

TOTAL_PREDICTIONS = "SELECT count(*) AS total_predictions FROM prediction_log"
BASELINE_LABELS = f"SELECT label AS label_id FROM {sql.PROCESSED}"

LATEST_LABEL_COMPARISON = f"""
SELECT * RENAME (part AS column_name) FROM {drift_sql.compare_distributions(drift_sql.BASELINE_LABELS, drift_sql.LATEST_LABELS)}
"""
