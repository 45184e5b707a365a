"""DuckDB SQL equivalents of the queries in :mod:`moodmill.plans.drift`."""

from moodmill.plans.inputs_sql import CLEANED, PROCESSED, REQUESTS, TIMED_LOG, TOKENS

BASELINE_LABELS = f"(SELECT label AS value FROM {PROCESSED})"
LATEST_LABELS = "(SELECT 'label_id' AS part, label_id AS value FROM prediction_log ORDER BY id DESC LIMIT 1000)"

_DIVERGENCE = "(if(p > 0, p * ln(2 * p / (p + q)), 0) + if(q > 0, q * ln(2 * q / (p + q)), 0)) / 2"


def compare_distributions(baseline: str, current: str) -> str:
    """Build SQL for all drift metrics per ``part``, given ``baseline(value)`` and ``current(part, value)``."""
    return f"""(
        WITH base AS (SELECT value::DOUBLE AS value FROM {baseline}),
        now AS (SELECT part, value::DOUBLE AS value, count(*) AS c FROM {current} WHERE value IS NOT NULL GROUP BY ALL),
        merged AS (
            SELECT part, value, coalesce(b, 0) AS b, coalesce(c, 0) AS c
            FROM (SELECT * FROM (SELECT DISTINCT part FROM now), (SELECT value, count(*) AS b FROM base GROUP BY value))
            FULL JOIN now USING (part, value)
        ),
        steps AS (
            SELECT *, sum(c) OVER whole AS size, b / sum(b) OVER whole AS p, c / sum(c) OVER whole AS q,
                   abs(sum(b) OVER rising / sum(b) OVER whole - sum(c) OVER rising / sum(c) OVER whole) AS gap,
                   lead(value, 1, value) OVER rising - value AS width
            FROM merged WINDOW whole AS (PARTITION BY part), rising AS (PARTITION BY part ORDER BY value)
        ),
        sums AS (
            SELECT part, sum(b)::BIGINT AS n_baseline, sum(c)::BIGINT AS n_current,
                   count(*) FILTER (b > 0) AS n_baseline_values, count(*) AS n_values,
                   sum(gap * width) / greatest(0.001, (SELECT stddev_pop(value) FROM base)) AS wasserstein,
                   sqrt(greatest(0, sum({_DIVERGENCE}))) AS jensen_shannon, max(gap) AS ks,
                   CASE WHEN min(b) > 0 THEN sum(size * pow(q - p, 2) / nullif(p, 0)) END AS chi_square,
                   first(b ORDER BY b DESC, value) AS mode_b, first(c ORDER BY b DESC, value) AS mode_c
            FROM steps GROUP BY part
        )
        SELECT * EXCLUDE (mode_b, mode_c, pooled),
               if(pooled = 1, 0, abs(mode_b / n_baseline - mode_c / n_current)
                                 / sqrt(pooled * (1 - pooled) * (1 / n_baseline + 1 / n_current))) AS z
        FROM (SELECT *, (mode_b + mode_c) / (n_baseline + n_current) AS pooled FROM sums)
    )"""


def _gamma_tail(shape: str, x: str) -> str:
    """Build SQL for the regularised upper incomplete gamma function, using the lower function's power series."""
    return f"""CASE WHEN {x} = 0 THEN 1 WHEN {x} IS NULL OR {x} > 500 THEN 0
        ELSE 1 - list_sum([exp(({shape} + i) * ln({x}) - {x} - lgamma({shape} + i + 1)) FOR i IN range(1000)]) END"""


_KS_SQUARED = "(ks * ks * n_baseline * n_current / (n_baseline + n_current))"
_TAILS = {
    "ks": f"""if({_KS_SQUARED} < 0.01, 1,
        2 * list_sum([pow(-1, i - 1) * exp(-2 * i * i * {_KS_SQUARED}) FOR i IN range(1, 100)]))""",
    "chi_square": _gamma_tail("(n_baseline_values - 1) / 2", "(chi_square / 2)"),
    "z": _gamma_tail("0.5", "(z * z / 2)"),
}
_P_VALUES = {method: f"if({tail} < 1e-9, 0, {tail})" for method, tail in _TAILS.items()}


def label_drift_test(current: str) -> str:
    """Build SQL that selects and runs a drift test for each ``part`` of ``current`` against the training labels."""
    return f"""(
        SELECT *, if(n_baseline > 1000, score >= 0.1, score < 0.05) AS drifted
        FROM (
            SELECT part, n_current, n_baseline,
                   CASE WHEN n_baseline > 1000 THEN if(n_values > 5, 'wasserstein', 'jensen_shannon')
                        WHEN n_values > 5 THEN 'ks' WHEN n_values > 2 THEN 'chi_square' ELSE 'z' END AS method,
                   CASE method WHEN 'wasserstein' THEN wasserstein WHEN 'jensen_shannon' THEN jensen_shannon
                        WHEN 'ks' THEN {_P_VALUES["ks"]} WHEN 'z' THEN {_P_VALUES["z"]}
                        ELSE {_P_VALUES["chi_square"]} END AS score
            FROM {compare_distributions(BASELINE_LABELS, current)}
        )
    )"""


_DAILY_LABEL_COMPARISON = compare_distributions(
    BASELINE_LABELS, f"(SELECT log_day AS part, label_id AS value FROM {TIMED_LOG})"
)

DRIFT_REPORT = f"""
SELECT coalesce(drifted, false) AS drift_detected, drifted::DOUBLE AS drift_share,
       if(drifted IS NULL, NULL, 0.3::DOUBLE) AS threshold, if(drifted IS NULL, 'no_predictions', NULL) AS reason,
       method, score, size AS n_baseline, coalesce(n_current, 0) AS n_current
FROM (SELECT count(*) AS size FROM {BASELINE_LABELS}) LEFT JOIN {label_drift_test(LATEST_LABELS)} ON true
"""

DAILY_DRIFT_BACKFILL = f"""
WITH timed AS {TIMED_LOG},
days AS (SELECT unnest(generate_series(min(log_day), max(log_day) + 1, INTERVAL 1 DAY))::DATE AS part FROM timed),
newest AS (
    SELECT part, label_id AS value FROM days JOIN timed ON log_day < part
    QUALIFY row_number() OVER (PARTITION BY part ORDER BY id DESC) <= 1000
)
SELECT part AS run_day, coalesce(n_current, 0) AS n_current, method, score, coalesce(drifted, false) AS drift_detected,
       if(drifted IS NULL, 'no_predictions', NULL) AS reason
FROM days LEFT JOIN {label_drift_test("newest")} USING (part)
"""

LABEL_DRIFT_DISTANCES = f"""
SELECT part AS log_day, n_current, wasserstein, jensen_shannon, wasserstein >= 0.1 AS wasserstein_drifted,
       jensen_shannon >= 0.1 AS jensen_shannon_drifted
FROM {_DAILY_LABEL_COMPARISON}
"""

LABEL_DRIFT_SIGNIFICANCE = f"""
SELECT *, p_value < 0.05 AS drifted
FROM (
    SELECT part AS log_day, unnest(['ks', 'chi_square', 'z']) AS method, unnest([ks, chi_square, z]) AS statistic,
           unnest([{", ".join(_P_VALUES.values())}]) AS p_value
    FROM {_DAILY_LABEL_COMPARISON}
)
"""

LATENCY_DRIFT = f"""
WITH timed AS (
    SELECT log_day AS part, latency_ms AS value, log_day < min(log_day) OVER () + 7 AS is_early
    FROM {TIMED_LOG} WHERE isfinite(latency_ms)
)
SELECT part AS log_day, n_baseline, n_current, ks, wasserstein, wasserstein >= 0.1 AS drifted
FROM {compare_distributions("(FROM timed WHERE is_early)", "(FROM timed WHERE NOT is_early)")}
"""


def _text_column_drift(name: str, value_expr: str, distance_col: str) -> str:
    baseline = f"(SELECT {value_expr} AS value FROM raw_posts WHERE text IS NOT NULL)"
    current = f"(SELECT ts::DATE AS part, {value_expr} AS value FROM {REQUESTS})"
    return f"""
        SELECT part AS request_day, '{name}' AS column_name, {distance_col} AS score FROM {compare_distributions(baseline, current)}
    """


TEXT_COLUMN_DRIFT = rf"""
WITH scores AS (
    {_text_column_drift("n_chars", "length(text)", "wasserstein")}
    UNION ALL {_text_column_drift("n_words", "len(regexp_extract_all(text, '[^[:space:]]+'))", "wasserstein")}
    UNION ALL {_text_column_drift("has_link", "regexp_matches(text, '[Hh][Tt][Tt][Pp]')", "jensen_shannon")}
    UNION ALL {_text_column_drift("has_upper", "regexp_matches(text, '[A-Z]')", "jensen_shannon")}
    UNION ALL {_text_column_drift("has_non_ascii", "regexp_matches(text, '[^[:ascii:]]')", "jensen_shannon")}
)
SELECT *, score >= 0.1 AS drifted, avg((score >= 0.1)::INTEGER) OVER (PARTITION BY request_day) AS drift_share,
       drift_share >= 0.3 AS drift_detected
FROM scores
"""

TERM_DRIFT = f"""
WITH counts AS (
    SELECT token, count(*) FILTER (NOT is_current) AS n_baseline, count(*) FILTER (is_current) AS n_current
    FROM (
        SELECT unnest({TOKENS}) AS token, false AS is_current FROM {PROCESSED}
        UNION ALL SELECT unnest({TOKENS}), true FROM (SELECT {CLEANED} AS text FROM {REQUESTS})
    )
    GROUP BY token
),
shares AS (
    SELECT *, n_baseline / nullif(sum(n_baseline) OVER (), 0) AS p, n_current / nullif(sum(n_current) OVER (), 0) AS q
    FROM counts
)
SELECT token, row_number() OVER (ORDER BY round(contribution, 12) DESC, token)::INTEGER AS token_rank,
       n_baseline, n_current, contribution
FROM (SELECT *, {_DIVERGENCE} AS contribution FROM shares WHERE p + q IS NOT NULL)
QUALIFY token_rank <= 100
"""
