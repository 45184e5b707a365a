"""Drift detection built on the metrics in :mod:`moodmill.operators.distributions`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
)

from moodmill.functions.columns import is_finite, lookup, to_fixed_point
from moodmill.functions.significance import (
    chi_square_tail,
    jensen_shannon_term,
    kolmogorov_tail,
    normal_two_sided_p_value,
)
from moodmill.functions.text import tokens
from moodmill.operators.bounded import coalesce_scan
from moodmill.operators.distributions import Baseline, compare_continuous
from moodmill.operators.ordering import top_n_per_group
from moodmill.operators.prediction_log import DRIFT_WINDOW, parse_log_timestamps
from moodmill.sources.scratch import checkpoint_dataframe

# A column has drifted if its distance reaches the threshold or its p-value is below the significance level.
DISTANCE_THRESHOLD = 0.1
SIGNIFICANCE_LEVEL = 0.05
# A dataset has drifted when at least this share of its columns has drifted.
DRIFT_SHARE_THRESHOLD = 0.3

# Above this many baseline rows even tiny differences are significant, so distances are used instead of tests.
LARGE_BASELINE_THRESHOLD = 1000
# Columns with more distinct values than this are treated as numeric, the rest as categorical.
MAX_CATEGORIES = 5

NO_PREDICTIONS = "no_predictions"

_MIN_P_VALUE = 1e-9
_TEXT_LENGTH_COLUMNS = ("n_chars", "n_words")


def select_baseline_labels(processed_df: DataFrame) -> DataFrame:
    """Select the training labels, aliased to ``label_id`` to match the prediction log."""
    return processed_df.select(col("label").alias("label_id"))


def build_label_baseline(processed_df: DataFrame) -> Baseline:
    return Baseline(select_baseline_labels(processed_df), ["label_id"])


def _p_value_exprs() -> dict[str, Column]:
    """Return a p-value expression for each significance test, based on the comparison columns."""
    n = col("n_baseline").cast("double")
    m = col("n_current")
    p_values = {
        "ks": kolmogorov_tail(col("ks") * sqrt(n * m / (n + m))),
        "chi_square": chi_square_tail(col("chi_square"), col("n_baseline_values") - 1),
        "z": normal_two_sided_p_value(col("z")),
    }
    return {
        name: when(p_value >= _MIN_P_VALUE, p_value).otherwise(0.0)
        for name, p_value in p_values.items()
    }


def run_significance_tests(comparison_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and test, with its ``statistic``, ``p_value`` and ``drifted`` flag."""
    test_structs = [
        struct(
            lit(name).alias("method"),
            col(name).alias("statistic"),
            p_value.alias("p_value"),
        )
        for name, p_value in _p_value_exprs().items()
    ]
    results_df = comparison_df.select(*keys, inline(array(*test_structs)))
    return results_df.withColumn("drifted", col("p_value") < SIGNIFICANCE_LEVEL)


def with_drift_test(comparison_df: DataFrame) -> DataFrame:
    """Add ``method``, ``score`` and ``drifted``, choosing the test by baseline size and cardinality.

    All three are null for rows without comparison metrics, such as unmatched rows from an outer join.
    """
    is_large = col("n_baseline") > LARGE_BASELINE_THRESHOLD
    is_numeric = col("n_values") > MAX_CATEGORIES
    method = (
        when(is_large, when(is_numeric, "wasserstein").otherwise("jensen_shannon"))
        .when(is_numeric, "ks")
        .when(col("n_values") > 2, "chi_square")
        .when(col("n_values") > 0, "z")
    )
    scores = {
        "wasserstein": col("wasserstein"),
        "jensen_shannon": col("jensen_shannon"),
        **_p_value_exprs(),
    }
    drifted = when(is_large, col("score") >= DISTANCE_THRESHOLD).otherwise(
        col("score") < SIGNIFICANCE_LEVEL
    )
    return (
        comparison_df.withColumn("method", method)
        .withColumn("score", lookup(col("method"), scores))
        .withColumn("drifted", drifted)
    )


def with_dataset_drift(
    column_drift_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add group-level ``drift_share`` and ``drift_detected`` to per-column drift results."""
    drift_share = avg(col("drifted").cast("double")).over(Window.partitionBy(*keys))
    return column_drift_df.withColumns(
        {
            "drift_share": drift_share,
            "drift_detected": drift_share >= DRIFT_SHARE_THRESHOLD,
        }
    )


def compute_daily_drift(
    log_df: DataFrame, baseline: Baseline, window_size: int = DRIFT_WINDOW
) -> DataFrame:
    """Test the latest ``window_size`` predictions for drift as of each midnight in the log's date range.

    Only each day's latest ``window_size`` rows can appear in any window. They are replicated only to the
    later days whose windows may still include them, which is usually none.
    """

    def get_latest_per_day(df: DataFrame) -> DataFrame:
        return top_n_per_group(df, ["log_day"], [desc("id")], window_size, "recency")

    candidates_df = checkpoint_dataframe(
        get_latest_per_day(
            parse_log_timestamps(coalesce_scan(log_df)).select(
                "log_day", "id", "label_id"
            )
        )
    )
    days_df = checkpoint_dataframe(_summarize_log_days(candidates_df, window_size))
    target_days_df = days_df.select("log_day", explode("counts_on").alias("number"))
    replicated_df = candidates_df.join(
        target_days_df.join(
            days_df.selectExpr("number", "log_day AS later_day"), "number"
        ),
        "log_day",
    )
    windows_df = get_latest_per_day(
        replicated_df.select(col("later_day").alias("log_day"), "id", "label_id")
    )

    calendar_df = days_df.select(explode("run_days").alias("run_day"), "log_day")
    calendar_df = calendar_df.withColumn(
        "log_day", when(col("log_day") < col("run_day"), col("log_day"))
    )
    results_df = with_drift_test(
        calendar_df.join(baseline.compare(windows_df, ["log_day"]), "log_day", "left")
    )
    return results_df.select(
        "run_day",
        coalesce("n_current", lit(0)).alias("n_current"),
        "method",
        "score",
        coalesce("drifted", lit(False)).alias("drift_detected"),
        when(col("n_current").isNull(), NO_PREDICTIONS).alias("reason"),
    )


def _summarize_log_days(candidates_df: DataFrame, window_size: int) -> DataFrame:
    """Return one row per logged day, with its sequence ``number``, ``counts_on`` and ``run_days``.

    ``counts_on`` lists the numbers of the days whose drift windows may include this day's rows. ``run_days``
    lists the midnight runs for which this is the latest logged day. The unpartitioned window functions
    here sort only daily aggregates.
    """
    days_df = candidates_df.groupBy("log_day").agg(
        count("*").alias("n"), F.min("id").alias("min_id"), F.max("id").alias("max_id")
    )
    day = col("log_day")
    day_window = Window.orderBy("log_day")
    # Minimum id of the trailing days that fill a drift window; lower ids cannot appear in any later window.
    id_lower_bound = F.min("min_id").over(
        Window.orderBy("n_so_far").rangeBetween(1 - window_size, 0)
    )
    first_run_day = when(lag(day).over(day_window).isNull(), day).otherwise(
        date_add(day, 1)
    )
    last_run_day = coalesce(lead(day).over(day_window), date_add(day, 1))
    days_df = (
        days_df.withColumns(
            {
                "n_so_far": F.sum("n").over(day_window),
                "number": row_number().over(day_window),
            }
        )
        .withColumn("floor", when(col("n_so_far") >= window_size, id_lower_bound))
        .withColumns(
            {
                "floor": F.max("floor").over(day_window),
                "run_days": sequence(first_run_day, last_run_day),
            }
        )
    )
    # The lower bound never decreases, so the last bound at or below a day's max id gives its last target day.
    id_bounds_df = days_df.select(
        "*", posexplode(array("floor", "max_id")).alias("is_top", "id")
    )
    last_day_number = F.max(when(col("is_top") == 0, col("number"))).over(
        Window.orderBy("id")
    )
    max_ids_df = id_bounds_df.withColumn("last", last_day_number).filter("is_top = 1")
    return max_ids_df.select(
        day,
        "number",
        sequence("number", greatest("number", "last")).alias("counts_on"),
        "run_days",
    )


def _text_property_exprs() -> dict[str, Column]:
    text = col("text")
    return {
        "n_chars": length(text),
        "n_words": regexp_count(text, lit(r"\S+")),
        "has_link": text.rlike("(?i)http"),
        "has_upper": text.rlike("[A-Z]"),
        "has_non_ascii": octet_length(text) > length(text),
    }


def compute_text_property_drift(
    corpus_df: DataFrame, current_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute per-group drift in text length and in the use of links, uppercase and non-ASCII characters."""
    properties = _text_property_exprs()
    baseline = Baseline(
        corpus_df.filter(col("text").isNotNull()).withColumns(properties),
        list(properties),
    )
    is_length = col("column_name").isin(*_TEXT_LENGTH_COLUMNS)
    score = when(is_length, col("wasserstein")).otherwise(col("jensen_shannon"))
    comparison_df = baseline.required().compare(
        current_df.withColumns(properties), keys
    )
    scores_df = comparison_df.select(
        *keys,
        "column_name",
        score.alias("score"),
        (score >= DISTANCE_THRESHOLD).alias("drifted"),
    )
    return with_dataset_drift(scores_df, keys)


def compute_latency_drift(log_df: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute daily model latency drift, using the log's first ``baseline_days`` days as the baseline."""
    latency_df = parse_log_timestamps(log_df.filter(is_finite(col("latency_ms"))))
    counts_df = checkpoint_dataframe(
        latency_df.groupBy("log_day", col("latency_ms").alias("value")).agg(
            count("*").alias("n")
        )
    )
    first_day = counts_df.agg(F.min("log_day")).first()[0]
    is_baseline_day = col("log_day") < date_add(
        lit(first_day).cast("date"), baseline_days
    )
    baseline_df = (
        counts_df.filter(is_baseline_day).groupBy("value").agg(F.sum("n").alias("n"))
    )
    return compare_continuous(
        baseline_df, counts_df.filter(~is_baseline_day), ["log_day"]
    ).select(
        "log_day",
        "n_baseline",
        "n_current",
        "ks",
        "wasserstein",
        (col("wasserstein") >= DISTANCE_THRESHOLD).alias("drifted"),
    )


def get_top_drifting_tokens(
    corpus_df: DataFrame, current_df: DataFrame, n_tokens: int = 100
) -> DataFrame:
    """Return the tokens that contribute most to the Jensen-Shannon divergence between two sets of texts."""

    def explode_tokens(texts_df: DataFrame, is_current: bool) -> DataFrame:
        return texts_df.select(
            explode(tokens(col("text"))).alias("token"),
            lit(is_current).alias("is_current"),
        )

    counts_df = checkpoint_dataframe(
        explode_tokens(corpus_df, False)
        .unionByName(explode_tokens(current_df, True))
        .groupBy("token")
        .agg(
            count_if(~col("is_current")).alias("n_baseline"),
            count_if("is_current").alias("n_current"),
        )
    )
    baseline_total, current_total = counts_df.agg(
        F.sum("n_baseline"), F.sum("n_current")
    ).first()
    p = col("n_baseline") / (baseline_total or 1)
    q = col("n_current") / (current_total or 1)
    order_by = [to_fixed_point(col("contribution"), 12).desc(), "token"]
    top_tokens_df = (
        counts_df.withColumn("contribution", jensen_shannon_term(p, q))
        .orderBy(*order_by)
        .limit(n_tokens if baseline_total and current_total else 0)
    )
    rank = row_number().over(Window.orderBy(*order_by)).alias("token_rank")
    return top_tokens_df.select(
        "token", rank, "n_baseline", "n_current", "contribution"
    )
