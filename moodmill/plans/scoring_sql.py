"""DuckDB SQL equivalents of the plans in :mod:`moodmill.plans.scoring`."""

from moodmill.plans import inputs_sql as sql
from moodmill.plans.inputs_sql import (
    PROCESSED,
    REQUESTS,
    class_name,
    encoder_scores,
    linear_scores,
)

_REQUESTS = f"(SELECT request_id AS id, * FROM {REQUESTS})"
_CLEANED_REQUESTS = f"(SELECT request_id AS id, {sql.CLEANED} AS text FROM {REQUESTS})"
_POSTS = f"(SELECT post_id AS id, * FROM {PROCESSED})"
_TEST_POSTS = f"(SELECT * FROM {_POSTS} WHERE split = 'test' AND label BETWEEN 0 AND 5)"

VALIDATE_REQUESTS = f"""
SELECT request_id, if({sql.IS_NON_BLANK}, 200, 422) AS status,
       CASE WHEN text IS NULL THEN 'missing' WHEN NOT {sql.IS_NON_BLANK} THEN 'blank' END AS reason,
       count(*) AS n_deliveries
FROM predict_requests
GROUP BY request_id, text
"""

LINEAR_SCORE = f"""
SELECT id AS request_id, label_id, {class_name("label_id")} AS label,
       1 / list_sum([exp(x - list_max(logits)) FOR x IN logits]) AS probability, n_known
FROM {linear_scores(_REQUESTS)}
"""

NEURAL_SCORE = f"""
SELECT id AS post_id, logits, label_id, {class_name("label_id")} AS label FROM {encoder_scores(_POSTS)}
"""

# Expected log entries, excluding the measured latency.
SERVED_LOG_ENTRIES = f"""
SELECT request_id, (SELECT coalesce(max(id), 0) FROM prediction_log) + row_number() OVER (ORDER BY request_id) AS id,
       {sql.format_log_time("ts")} AS ts, {sql.TEXT_HASH} AS text_hash, {class_name("label_id")} AS label, label_id
FROM {_REQUESTS} JOIN {encoder_scores(_REQUESTS)} USING (id)
"""

PROMOTE_AND_RESCORE = f"""
SELECT id AS request_id, later.model_version, later.label_id, earlier.label_id AS previous_label_id,
       later.label_id <> earlier.label_id AS changed
FROM {linear_scores(_REQUESTS)} AS earlier
JOIN {linear_scores(_REQUESTS, sql.serving_version("linear", "'Production', 'Staging'"))} AS later USING (id)
"""

EXPLAIN_PREDICTIONS = f"""
SELECT id AS request_id,
       row_number() OVER (PARTITION BY id ORDER BY round(contribution, 9) DESC, term)::INTEGER AS term_rank,
       label_id, term, contribution
FROM (
    SELECT id, label_id, term, term_count * idf / norm * weights[label_id + 1] AS contribution
    FROM {linear_scores(_REQUESTS)} JOIN {sql.term_counts(_REQUESTS)} USING (id)
    JOIN linear_terms USING (model_id, term)
)
QUALIFY term_rank <= 3
"""

VOCABULARY_COVERAGE = f"""
WITH requests AS (SELECT request_id, ts, {sql.TOKENS} AS words FROM {REQUESTS}),
known AS (
    SELECT request_id, count(*) AS n_known
    FROM (SELECT request_id, unnest(words) AS term FROM requests)
    JOIN linear_terms USING (term) JOIN {sql.serving_version("linear")} USING (model_id)
    GROUP BY request_id
)
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n_requests, sum(len(words))::BIGINT AS n_tokens,
       sum(len(words) - coalesce(n_known, 0))::BIGINT AS n_unknown, n_unknown / nullif(n_tokens, 0) AS unknown_share,
       count(*) - count(n_known) AS n_blind
FROM requests LEFT JOIN known USING (request_id)
GROUP BY hour_start
"""


def _class_pairs(name: str, raw_scores: str, cleaned_scores: str) -> str:
    return f"""
        SELECT '{name}' AS model_name, raw.label_id AS raw_label_id, cleaned.label_id AS clean_label_id,
               count(*) AS n_requests, count(*) / sum(count(*)) OVER () AS share
        FROM {raw_scores} AS raw JOIN {cleaned_scores} AS cleaned USING (id)
        GROUP BY raw.label_id, cleaned.label_id
    """


TRAIN_SERVE_SKEW = f"""
{_class_pairs("linear", linear_scores(_REQUESTS), linear_scores(_CLEANED_REQUESTS))}
UNION ALL
{_class_pairs("encoder", encoder_scores(_REQUESTS), encoder_scores(_CLEANED_REQUESTS))}
"""

MODEL_AGREEMENT = f"""
WITH answers AS (
    SELECT ts::DATE AS request_day, linear.label_id AS a, encoder.label_id AS b
    FROM {_REQUESTS} JOIN {linear_scores(_REQUESTS)} AS linear USING (id)
    JOIN {encoder_scores(_REQUESTS)} AS encoder USING (id)
),
chance AS (
    SELECT request_day, sum(product) AS e
    FROM (
        SELECT request_day, avg((a = k)::INTEGER) * avg((b = k)::INTEGER) AS product
        FROM answers, range(6) AS classes(k) GROUP BY request_day, k
    )
    GROUP BY request_day
)
SELECT request_day, count(*) AS n_requests, count(*) FILTER (a = b) AS n_agree, n_agree / n_requests AS agreement,
       (agreement - e) / nullif(1 - e, 0) AS kappa
FROM answers JOIN chance USING (request_day)
GROUP BY request_day, e
"""

REGISTERED_MODEL_METRICS = f"""
WITH linear AS (SELECT * FROM model_versions WHERE model_name = 'linear'),
encoder AS (SELECT * FROM model_versions WHERE model_name = 'encoder'),
predictions AS (
    SELECT model_id, label, label_id AS prediction
    FROM {_TEST_POSTS} JOIN (
        SELECT id, model_id, label_id FROM {linear_scores(_TEST_POSTS, "linear")}
        UNION ALL
        SELECT id, model_id, label_id FROM {encoder_scores(_TEST_POSTS, "encoder")}
    ) USING (id)
)
SELECT model_name, model_version, stage,
       model_version IS NOT DISTINCT FROM max(if(stage = 'Production', model_version, NULL))
           OVER (PARTITION BY model_name) AS is_serving,
       coalesce(n_posts, 0) AS n_posts, accuracy, macro_f1
FROM model_versions LEFT JOIN {sql.quality("predictions", "model_id")} USING (model_id)
WHERE model_name IN ('linear', 'encoder')
"""
