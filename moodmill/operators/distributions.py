"""Exact distances and test statistics between a baseline distribution and many current distributions.

Both sides are first aggregated to counts per value. A comparison has one row per group of the current
side, with ``n_baseline``, ``n_current``, ``n_baseline_values``, ``n_values`` (distinct across both sides)
and these metrics:

``wasserstein``     the area between the CDFs, in baseline standard deviations
``jensen_shannon``  the Jensen-Shannon distance with natural logs
``ks``              the Kolmogorov-Smirnov statistic, the largest gap between the CDFs
``chi_square``      Pearson's statistic; null if a value is missing from the baseline
``z``               the pooled two-proportion z-statistic for the baseline's mode
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    from_json,
    greatest,
    inline,
    lead,
    lit,
    log,
    raise_error,
    row_number,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from moodmill.functions.columns import is_finite
from moodmill.functions.significance import jensen_shannon_term
from moodmill.operators.ordering import (
    as_of_join,
    compute_slice_boundaries,
    with_running_totals,
    with_slices,
)
from moodmill.sources.scratch import checkpoint_dataframe

# Lower bound on the standard deviation, used when the baseline is nearly constant.
MIN_DEVIATION = 0.001

# Maximum number of distinct values for which a baseline is collected and replicated to every group.
MAX_LISTED_VALUES = 20_000

EMPTY_BASELINE_MESSAGE = "the baseline is empty, so drift cannot be measured"


def value_counts(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count finite values of numeric or boolean columns, returning keys, ``column_name``, ``value`` and ``n``."""
    structs = [
        struct(lit(name).alias("column_name"), col(name).cast("double").alias("value"))
        for name in columns
    ]
    unpivoted_df = rows.select(*keys, inline(array(*structs))).filter(
        is_finite(col("value"))
    )
    return unpivoted_df.groupBy(*keys, "column_name", "value").agg(
        count("*").alias("n")
    )


def _mode_with_count(count_col: str) -> Column:
    """Return an aggregate expression for the mode and its count, breaking ties by lowest value."""
    return F.max(
        struct(col(count_col).alias("n"), (-col("value")).alias("order"), "value")
    )


def _aggregate_drift_metrics(cdf_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate drift metrics from one row per group and value. The input must cover all current values.

    Each row has the value's counts (``n``, ``base``), their running and overall totals, its contribution to
    the ``area``, and the baseline's ``deviation``, ``base_values`` and ``mode``.
    """
    n, base, n_total, base_total = (
        col(name) for name in ("n", "base", "n_total", "base_total")
    )
    cdf_gap_at = F.abs(col("n_so_far") / n_total - col("base_so_far") / base_total)
    cdf_gap_before = F.abs(
        (col("n_so_far") - n) / n_total - (col("base_so_far") - base) / base_total
    )
    expected = base.cast("double") * n_total / base_total

    n_current = F.sum(n)
    n_baseline = F.max(base_total)
    n_unseen = count_if((base == 0) & (n > 0))
    # Baseline values with no row in the group are accounted for in closed form, using their combined share.
    missing_share = (n_baseline - F.sum(base)) / n_baseline
    divergence = (
        F.sum(jensen_shannon_term(base / base_total, n / n_total))
        + missing_share * log(lit(2.0)) / 2
    )
    chi_square = (
        F.sum(try_divide(F.pow(n - expected, 2), expected)) + missing_share * n_current
    )
    n_mode_current = F.sum(when(col("value") == col("mode.value"), n).otherwise(0))
    n_mode_baseline = F.max("mode.n")
    pooled = (n_mode_current + n_mode_baseline) / (n_current + n_baseline)
    std_error = sqrt(pooled * (1 - pooled) * (1 / n_current + 1 / n_baseline))
    z = try_divide(
        F.abs(n_mode_current / n_current - n_mode_baseline / n_baseline), std_error
    )
    stddev = greatest(F.max("deviation"), lit(MIN_DEVIATION))

    return cdf_df.groupBy(*keys).agg(
        n_baseline.alias("n_baseline"),
        n_current.alias("n_current"),
        F.max("base_values").alias("n_baseline_values"),
        (F.max("base_values") + n_unseen).alias("n_values"),
        (greatest(F.sum("area"), lit(0.0)) / stddev).alias("wasserstein"),
        sqrt(greatest(divergence, lit(0.0))).alias("jensen_shannon"),
        F.max(when(n > 0, greatest(cdf_gap_at, cdf_gap_before))).alias("ks"),
        when(n_unseen == 0, chi_square).alias("chi_square"),
        coalesce(z, lit(0.0)).alias("z"),
    )


class Baseline:
    """Reference distributions for a set of columns, computed once and reused across comparisons.

    A low-cardinality baseline is collected and embedded in the query plan. A high-cardinality one is checkpointed.
    """

    def __init__(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        max_collected_values: int = MAX_LISTED_VALUES,
    ):
        counts_df = value_counts(rows, columns)
        collected_rows = counts_df.limit(max_collected_values + 1).collect()
        self.columns = columns
        self.is_empty = not collected_rows
        self._counts = (
            checkpoint_dataframe(counts_df)
            if len(collected_rows) > max_collected_values
            else None
        )
        self._histograms = defaultdict(list)
        for name, value, n in collected_rows if self._counts is None else ():
            self._histograms[name].append({"value": value, "base": n})

    def required(self) -> Baseline:
        """Return this baseline, raising ``ValueError`` if it is empty."""
        if self.is_empty:
            raise ValueError(EMPTY_BASELINE_MESSAGE)
        return self

    def size(self, column: str) -> int:
        """Return the number of values in a baseline column, including duplicates."""
        if self._counts is None:
            return sum(entry["base"] for entry in self._histograms.get(column, []))
        return (
            self._counts.filter(col("column_name") == column).agg(F.sum("n")).first()[0]
            or 0
        )

    def compare(self, current_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Compare ``current_df`` with the baseline, returning one row per group and ``column_name``."""
        return self.compare_counts(value_counts(current_df, self.columns, keys), keys)

    def compare_counts(
        self, counts_df: DataFrame, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Like :meth:`compare`, for pre-aggregated input with the schema returned by :func:`value_counts`."""
        group_keys = [*keys, "column_name"]
        if self._counts is None:
            return _aggregate_drift_metrics(
                self._listed_steps(counts_df, group_keys), group_keys
            )
        column_filters = [col("column_name") == name for name in self.columns]
        comparisons = [
            compare_continuous(
                self._counts.filter(cond), counts_df.filter(cond), group_keys
            )
            for cond in column_filters
        ]
        return reduce(DataFrame.unionByName, comparisons)

    def _listed_steps(
        self, counts_df: DataFrame, group_keys: Sequence[str]
    ) -> DataFrame:
        """Replicate the collected baseline histogram to each group and compute both cumulative distributions."""
        histograms = from_json(
            lit(json.dumps(self._histograms)),
            "map<string, array<struct<value: double, base: long>>>",
        )
        histogram = coalesce(
            histograms[col("column_name")], raise_error(lit(EMPTY_BASELINE_MESSAGE))
        )
        current_entry = array(struct("value", lit(0).cast("long").alias("base")))
        group_window = Window.partitionBy(*group_keys)
        ordered_window = group_window.orderBy("value")
        merged_df = (
            counts_df.withColumn("is_first", row_number().over(ordered_window) == 1)
            .select(
                *group_keys,
                "n",
                inline(
                    when(col("is_first"), concat(current_entry, histogram)).otherwise(
                        current_entry
                    )
                ),
            )
            .groupBy(*group_keys, "value")
            .agg(
                F.sum(when(col("base") == 0, col("n")).otherwise(0)).alias("n"),
                F.sum("base").alias("base"),
            )
        )
        base, value = col("base"), col("value")
        cdf_df = merged_df.withColumns(
            {
                "n_so_far": F.sum("n").over(ordered_window),
                "base_so_far": F.sum(base).over(ordered_window),
                "width": lead(value).over(ordered_window) - value,
                "n_total": F.sum("n").over(group_window),
                "base_total": F.sum(base).over(group_window),
                "base_values": count_if(base > 0).over(group_window),
                "mode": _mode_with_count("base").over(group_window),
                "mean": F.sum(base * value).over(group_window)
                / F.sum(base).over(group_window),
            }
        )
        cdf_gap = col("n_so_far") / col("n_total") - col("base_so_far") / col(
            "base_total"
        )
        variance = F.sum(base * F.pow(value - col("mean"), 2)).over(group_window) / col(
            "base_total"
        )
        return cdf_df.withColumns(
            {"area": F.abs(cdf_gap) * col("width"), "deviation": sqrt(variance)}
        )


def compare_continuous(
    baseline_df: DataFrame, current_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare value counts (``value``, ``n``) whose cardinality is too high to replicate to each group.

    The baseline is sorted once, and each current value is matched to it with two as-of joins: by value for
    the cumulative count, and by rank for the cumulative sum up to the same quantile. The cost is
    proportional to the number of distinct values, regardless of the number of groups. Keys must not be null.
    """
    baseline_df = checkpoint_dataframe(
        baseline_df.select("value", col("n").alias("base"))
    )
    base, value = col("base"), col("value")
    n_baseline, n_baseline_values, mean, mode = baseline_df.agg(
        F.sum(base),
        count("*"),
        F.sum(base * value) / F.sum(base),
        _mode_with_count("base"),
    ).first()
    if not n_baseline:
        if not current_df.isEmpty():
            raise ValueError(EMPTY_BASELINE_MESSAGE)
        n_baseline = 1
        mean = 0.0
        mode = {"n": 0, "value": 0.0}

    boundaries = compute_slice_boundaries(
        baseline_df.select("value").union(current_df.select("value")), "value"
    )
    centred = value - mean
    sum_exprs = {
        "base": base,
        "mass": base * centred,
        "squares": base * centred * centred,
    }
    cumulative_df = checkpoint_dataframe(
        with_running_totals(
            with_slices(baseline_df, "value", boundaries), [], "value", sum_exprs
        )
    )
    sum_squares_row = cumulative_df.select("squares_total").first()

    cdf_df = with_running_totals(
        with_slices(current_df, "value", boundaries), keys, "value", {"n": col("n")}
    )
    cdf_df = _with_cdf_area(
        _with_baseline_cumulative(cdf_df, cumulative_df, boundaries),
        cumulative_df,
        n_baseline,
        mean,
        len(boundaries),
    )
    baseline_stats = {
        "base_total": lit(n_baseline).cast("long"),
        "base_values": lit(n_baseline_values).cast("long"),
        "deviation": sqrt(
            lit(sum_squares_row[0] / n_baseline if sum_squares_row else 0.0)
        ),
        "mode": struct(lit(mode["n"]).alias("n"), lit(mode["value"]).alias("value")),
    }
    return _aggregate_drift_metrics(cdf_df.withColumns(baseline_stats), keys)


def _with_baseline_cumulative(
    current_df: DataFrame, cumulative_df: DataFrame, boundaries: Sequence[float]
) -> DataFrame:
    """Add the baseline's count, cumulative count and cumulative ``mass`` (centred sum) at each current value."""
    joined_df = as_of_join(
        current_df,
        cumulative_df.select("value", "base", "base_so_far", "mass_so_far"),
        "value",
        boundaries,
    )
    return joined_df.select(
        *current_df.columns,
        when(col("match.value") == col("value"), col("match.base"))
        .otherwise(0)
        .alias("base"),
        coalesce("match.base_so_far", lit(0)).alias("base_so_far"),
        coalesce("match.mass_so_far", lit(0.0)).alias("mass_so_far"),
    )


def _with_cdf_area(
    current_df: DataFrame,
    cumulative_df: DataFrame,
    n_baseline: int,
    mean: float,
    n_slices: int,
) -> DataFrame:
    """Add ``area``, exploding each current value into two rows, for its lower and upper rank bounds.

    The area between two CDFs equals the area between their quantile functions. Each current value
    covers a range of ranks. Over that range, its distance to the baseline's quantiles is the
    difference of two integrals that both start at the rank where the baseline crosses the value. The
    lower-bound row has its counts set to zero so that it contributes only to the area.
    """
    is_upper, rank = col("side") > 0, col("rank")
    bounds_df = (
        current_df.withColumn("side", explode(lit([-1, 1])))
        .withColumn(
            "rank",
            (col("n_so_far") - when(is_upper, 0).otherwise(col("n")))
            / col("n_total")
            * n_baseline,
        )
        .withColumns(
            {name: when(is_upper, col(name)).otherwise(0) for name in ("n", "base")}
        )
    )
    quantiles_df = cumulative_df.selectExpr(
        "double(base_so_far - base) AS rank", "value", "base_so_far", "mass_so_far"
    )
    joined_df = as_of_join(
        bounds_df,
        quantiles_df,
        "rank",
        [n_baseline * i / n_slices for i in range(1, n_slices)],
    )

    mass_at_rank = col("match.mass_so_far") - (col("match.base_so_far") - rank) * (
        col("match.value") - mean
    )
    rank_offset = rank - col("base_so_far")
    integral = signum(rank_offset) * (
        mass_at_rank - col("mass_so_far") - rank_offset * (col("value") - mean)
    )
    return joined_df.withColumn("area", col("side") * integral / n_baseline)
