"""DuckDB SQL for the inputs and expressions shared across queries.

The ``*_sql`` modules favour readability over performance and share no logic with the
Spark code. Timestamps are returned in UTC without a time zone.
"""

CLASS_NAMES = "['sadness', 'joy', 'love', 'anger', 'fear', 'surprise']"

# DuckDB lowercases one-to-one, whereas full Unicode case mapping expands dotted capital I (U+0130) to two code points.
LOWERED = "lower(replace(text, chr(304), 'i' || chr(775)))"
WITHOUT_LINKS = rf"regexp_replace({LOWERED}, 'http[^ \t\n\x0B\f\r]+', '', 'g')"
WITHOUT_SYMBOLS = rf"regexp_replace({WITHOUT_LINKS}, '[^a-z0-9 \t\n\x0B\f\r]', '', 'g')"
CLEANED = f"trim({WITHOUT_SYMBOLS}, ' ')"
TOKENS = rf"regexp_extract_all({LOWERED}, '[\pL\pN_]{{2,}}')"
IS_NON_BLANK = r"regexp_matches(text, '[^\pZ\t-\r\x1C-\x1F\x85]')"
TEXT_HASH = "left(sha256(text), 16)"


def class_name(label: str) -> str:
    return f"CASE WHEN {label} BETWEEN 0 AND 5 THEN {CLASS_NAMES}[{label} + 1] ELSE 'empty' END"


def to_utc(ts: str) -> str:
    return f"make_timestamp(epoch_us({ts}))"


def format_log_time(ts: str) -> str:
    return f"replace(strftime({ts}, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')"


PROCESSED = f"""(
    SELECT *, length(text)::INTEGER AS text_length
    FROM (SELECT post_id, split, {CLEANED} AS text, label FROM raw_posts WHERE label IS NOT NULL)
    WHERE length(text) > 3
)"""

REQUESTS = f"(SELECT DISTINCT request_id, {to_utc('ts')} AS ts, text FROM predict_requests WHERE {IS_NON_BLANK})"

_TIME_PARTS = r"""regexp_extract(
    regexp_replace(upper(ts), ':60(\.\d+)?([Z+-])', ':59.999999\2'),
    '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))$',
    ['clock', 'sign', 'hours', 'minutes']
)"""
_OFFSET = "to_minutes((part.sign || '1')::INT * (('0' || part.hours)::INT * 60 + ('0' || part.minutes)::INT))"

TIMED_LOG = f"""(
    SELECT *, ts::DATE AS log_day
    FROM (
        SELECT * EXCLUDE (part) REPLACE (try_cast(part.clock AS TIMESTAMP) - {_OFFSET} AS ts)
        FROM (SELECT *, {_TIME_PARTS} AS part FROM prediction_log)
    )
    WHERE ts IS NOT NULL
)"""

# Decode the payload via hex, keeping well-formed UTF-8 sequences and replacing each invalid byte with U+FFFD.
_CONTENT = """decode(unhex(array_to_string([
    if(length(run) = 2 AND run >= '80', 'EFBFBD', run) FOR run IN regexp_extract_all(
        hex(msg_value), '([0-7].|(C[2-9A-F]|D.)[89AB].|E.([89AB].){2}|F[0-4]([89AB].){3})+|..')
], '')), 'replace')"""

DECODED = f"""(
    SELECT msg_partition, msg_offset, {to_utc("msg_ts")} AS msg_ts, body IS NULL AS is_malformed, body ->> 'text' AS text,
           CASE WHEN json_type(body, 'label') IN ('BIGINT', 'UBIGINT') THEN try_cast(body ->> 'label' AS INTEGER) END
               AS label
    FROM (
        SELECT *, if(json_valid(content), if(json_type(content) = 'OBJECT', content, NULL), NULL) AS body
        FROM (SELECT *, {_CONTENT} AS content FROM post_messages)
    )
)"""

STREAMED = f"""(
    SELECT * FROM (SELECT msg_partition, msg_offset, msg_ts, {CLEANED} AS text, label FROM {DECODED})
    WHERE text <> '' AND label IS NOT NULL
)"""


def term_counts(texts: str) -> str:
    """Build SQL returning ``id``, ``term`` and ``term_count`` from a table with ``id`` and ``text`` columns."""
    return f"""(
        SELECT id, term, count(*) AS term_count
        FROM (
            SELECT id, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
            FROM (SELECT id, {TOKENS} AS words FROM {texts})
        )
        GROUP BY ALL
    )"""


def subwords(texts: str) -> str:
    """Build SQL that tokenizes ``texts(id, text)`` into ``id``, ``token_ids``, ``n_pieces`` and ``n_unknown``."""
    return rf"""(
        WITH RECURSIVE
        source AS (SELECT * FROM {texts}),
        normalized AS (
            SELECT id, lower(strip_accents(regexp_replace(
                regexp_replace(text, '[\t\r\n]', ' ', 'g'), '[\p{{Cc}}\p{{Cf}}\p{{Co}}\x{{FFFD}}]', '', 'g'))) AS text
            FROM source
        ),
        listed AS (
            SELECT id, regexp_extract_all(regexp_replace(text, '[\pP[:punct:]\p{{Han}}]', ' \0 ', 'g'), '\PZ+') AS words
            FROM normalized
        ),
        words AS (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM listed),
        cuts(word, done, ids) AS (
            SELECT DISTINCT word, 0::BIGINT, []::BIGINT[] FROM words WHERE length(word) <= 100
            UNION ALL
            SELECT word, done + max(size), ids || [arg_max(token_id, size)]
            FROM (SELECT *, unnest(range(1, length(word) - done + 1)) AS size FROM cuts)
            JOIN subword_vocab ON token = if(done = 0, '', '##') || substr(word, done + 1, size)
            GROUP BY word, done, ids
        ),
        special AS (SELECT map(list(token), list(token_id)) AS named FROM subword_vocab WHERE token LIKE '[%]'),
        pieces AS (
            SELECT id, flatten(list(coalesce(ids, [named['[UNK]']]) ORDER BY place)) AS ids
            FROM words LEFT JOIN (SELECT * FROM cuts WHERE done = length(word)) USING (word), special
            GROUP BY id
        )
        SELECT id, [named['[CLS]']] || ids[1:126] || [named['[SEP]']] AS token_ids, len(ids)::INTEGER AS n_pieces,
               len([x FOR x IN ids IF x = named['[UNK]']])::INTEGER AS n_unknown
        FROM (SELECT id, coalesce(ids, []) AS ids FROM source LEFT JOIN pieces USING (id)), special
    )"""


def serving_version(name: str, stages: str = "'Production'") -> str:
    """Build SQL selecting the ``model_versions`` row with the named model's highest version in the given stages."""
    return f"""(
        SELECT * FROM model_versions WHERE model_name = '{name}' AND stage IN ({stages})
        ORDER BY model_version DESC LIMIT 1
    )"""


def _with_predicted_label(scores: str) -> str:
    return f"(SELECT *, (list_position(logits, list_max(logits)) - 1)::INTEGER AS label_id FROM ({scores}))"


def linear_scores(texts: str, models: str = serving_version("linear")) -> str:
    """Build SQL returning ``logits``, ``label_id``, ``norm`` and ``n_known`` per text ``id`` and ``model_id``."""
    dot_products = ", ".join(
        f"sum(term_count * idf * weights[{k}])" for k in range(1, 7)
    )
    return _with_predicted_label(f"""
        SELECT id, model_id, model_version, norm, coalesce(n_known, 0)::INTEGER AS n_known,
               [intercepts[k] + coalesce(dots[k] / norm, 0) FOR k IN range(1, 7)] AS logits
        FROM {texts} CROSS JOIN {models} LEFT JOIN (
            SELECT id, model_id, [{dot_products}] AS dots, sqrt(sum(pow(term_count * idf, 2))) AS norm, count(*) AS n_known
            FROM {term_counts(texts)} JOIN linear_terms USING (term)
            GROUP BY id, model_id
        ) USING (id, model_id)
    """)


def encoder_scores(texts: str, models: str = serving_version("encoder")) -> str:
    """Build SQL returning ``logits`` and ``label_id`` per text ``id`` and ``model_id``."""
    mean_embedding = ", ".join(f"avg(token_vector[{i}])" for i in range(1, 17))
    logits = ", ".join(
        f"any_value(intercepts[{k}]) + sum(activation * out_weights[{k}])"
        for k in range(1, 7)
    )
    return _with_predicted_label(f"""
        SELECT id, model_id, [{logits}] AS logits
        FROM (
            SELECT *, greatest(0, bias + list_dot_product(in_weights, mean)) AS activation
            FROM (
                SELECT id, [{mean_embedding}] AS mean
                FROM (SELECT id, unnest(token_ids) AS token_id FROM {subwords(texts)})
                JOIN subword_vocab USING (token_id)
                GROUP BY id
            ) CROSS JOIN {models} JOIN encoder_units USING (model_id)
        )
        GROUP BY id, model_id
    """)


def class_counts(predictions: str, group_keys: str) -> str:
    """Build SQL counting true positives (``hits``), ``support`` and ``predicted`` per group and observed class."""
    return f"""(
        SELECT {group_keys}, class_id, count_if(label = prediction)::BIGINT AS hits,
               count_if(label = class_id)::BIGINT AS support, count_if(prediction = class_id)::BIGINT AS predicted
        FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class_id FROM {predictions})
        GROUP BY ALL
    )"""


def quality(predictions: str, group_keys: str) -> str:
    """Build SQL returning ``n_posts``, ``n_correct``, ``accuracy`` and ``macro_f1`` per group."""
    return f"""(
        SELECT {group_keys}, sum(support)::BIGINT AS n_posts, sum(hits)::BIGINT AS n_correct,
               sum(hits) / sum(support) AS accuracy, avg(2 * hits / (support + predicted)) AS macro_f1
        FROM {class_counts(predictions, group_keys)}
        GROUP BY ALL
    )"""


def nearest_rank_percentile(value_expr: str, quantile: str) -> str:
    """Build a SQL aggregate returning the non-null value at rank ceil(quantile * n) in ascending order."""
    return f"list({value_expr} ORDER BY {value_expr} NULLS LAST)[ceil({quantile} * count({value_expr}))::BIGINT]"
