"""DuckDB versions of the corpus queries that plain SQL can express. They compare all pairs, so keep tables small."""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE directed AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM directed AS a JOIN directed AS b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) END >= 0.93
), reachable AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reachable.vec_id, links.other FROM reachable JOIN links ON links.vec_id = reachable.other
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(other) AS component_id,
    min(other) = vec_id AS kept
FROM reachable
GROUP BY vec_id
"""

# Every five hex digits of the digest are encoded as four base32 characters.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS digest, min(page_id) OVER (PARTITION BY html) AS first
    FROM (SELECT page_id, coalesce(html, '') AS html FROM pages)
), digits AS (
    SELECT *, [
        (('0x' || substr(digest, 1 + 5 * (i // 4), 5))::BIGINT >> (15 - 5 * (i % 4))) & 31 FOR i IN range(32)
    ] AS digits
    FROM payloads
)
SELECT
    page_id,
    payload_bytes,
    array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 1 + d, 1) FOR d IN digits], '') AS payload_digest,
    CASE WHEN page_id = first THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(first, page_id) AS refers_to
FROM digits
"""
