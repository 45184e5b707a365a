"""DuckDB SQL equivalents of the queries in :mod:`moodmill.plans.features`."""

from moodmill.plans.inputs_sql import (
    PROCESSED,
    REQUESTS,
    nearest_rank_percentile,
    subwords,
    term_counts,
)

_POSTS = f"(SELECT post_id AS id, * FROM {PROCESSED})"
_TRAINING_POSTS = f"(SELECT * FROM {_POSTS} WHERE split = 'train')"

WORD_NGRAMS = f"""
SELECT id AS post_id, term, len(string_split(term, ' '))::INTEGER AS n_words, term_count FROM {term_counts(_POSTS)}
"""

VOCABULARY_TOPK = f"""
SELECT term, row_number() OVER (ORDER BY total_count DESC, term)::INTEGER AS term_rank, total_count, doc_count,
       ln((1 + (SELECT count(*) FROM {_TRAINING_POSTS})) / (1 + doc_count)) + 1 AS idf
FROM (
    SELECT term, sum(term_count)::BIGINT AS total_count, count(*) AS doc_count
    FROM {term_counts(_TRAINING_POSTS)} GROUP BY term
)
QUALIFY term_rank <= 50000
"""

TFIDF_WEIGHTS = f"""
SELECT post_id, coalesce(term, '') AS term, coalesce(weight, 0) AS weight
FROM {_POSTS} LEFT JOIN (
    SELECT id, term, term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY id)) AS weight
    FROM {term_counts(_POSTS)} JOIN ({VOCABULARY_TOPK}) USING (term)
) USING (id)
"""

CLASS_TOP_TERMS = f"""
WITH posts AS (SELECT post_id, label::INTEGER AS label FROM {_TRAINING_POSTS} WHERE label BETWEEN 0 AND 5),
sizes AS (SELECT label, count(*) AS n_inside, sum(count(*)) OVER () - count(*) AS n_outside FROM posts GROUP BY label),
sums AS (
    SELECT label, term, sum(weight) AS inside, sum(sum(weight)) OVER (PARTITION BY term) - sum(weight) AS outside
    FROM posts JOIN ({TFIDF_WEIGHTS}) USING (post_id) WHERE term <> '' GROUP BY label, term
),
means AS (
    SELECT label, term, inside / n_inside AS mean_inside, if(n_outside = 0, 0, outside / n_outside) AS mean_outside
    FROM sums JOIN sizes USING (label)
)
SELECT label,
       row_number() OVER (PARTITION BY label ORDER BY round(mean_inside - mean_outside, 9) DESC, term)::INTEGER
           AS term_rank,
       term, mean_inside, mean_outside
FROM means
QUALIFY term_rank <= 20
"""

SUBWORD_TOKENIZE = f"""
SELECT 'post' AS origin, id AS text_id, * EXCLUDE (id) FROM {subwords(_POSTS)}
UNION ALL
SELECT 'request', * FROM {subwords(f"(SELECT request_id AS id, text FROM {REQUESTS})")}
"""

PADDED_TOKEN_BATCHES = f"""
WITH batched AS (SELECT *, (row_number() OVER (ORDER BY id) - 1) // 32 AS batch_no FROM {subwords(_POSTS)}),
padded AS (
    SELECT *, range(1, max(len(token_ids)) OVER (PARTITION BY batch_no) + 1) AS places,
           (SELECT token_id FROM subword_vocab WHERE token = '[PAD]') AS pad
    FROM batched
)
SELECT id AS post_id, batch_no, [coalesce(token_ids[i], pad) FOR i IN places] AS input_ids,
       [(i <= len(token_ids))::INTEGER FOR i IN places] AS attention_mask
FROM padded
"""

SUBWORD_LENGTH_PROFILE = f"""
SELECT label, count(*) AS n_posts, sum(n_pieces)::BIGINT AS total_pieces,
       count(*) FILTER (n_pieces > 126) AS n_truncated, sum(greatest(n_pieces - 126, 0))::BIGINT AS lost_pieces,
       {nearest_rank_percentile("n_pieces", "0.5")} AS p50_pieces, {nearest_rank_percentile("n_pieces", "0.99")} AS p99_pieces
FROM {subwords(_POSTS)} JOIN {_POSTS} USING (id)
GROUP BY label
"""
