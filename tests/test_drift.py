import math
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from moodmill.functions import significance
from moodmill.operators import drift
from moodmill.operators.distributions import Baseline, compare_continuous
from tests.support import assert_tables_equal, at, frame


def values(spark, counts):
    return frame(
        spark, "x int", [(value,) for value, n in enumerate(counts) for _ in range(n)]
    )


@pytest.mark.parametrize(
    ("current", "wasserstein", "jensen_shannon"),
    [
        ([300, 350, 75, 125, 110, 40], 0, 0),
        ([280, 370, 75, 125, 110, 40], 0.013364, 0.017645),
        ([0, 1000], 0.745028, 0.553947),
    ],
)
def test_distances_match_hand_computed_values(
    spark, current, wasserstein, jensen_shannon
):
    result = (
        Baseline(values(spark, [600, 700, 150, 250, 220, 80]), ["x"])
        .compare(values(spark, current))
        .first()
    )
    tolerance = 1e-6 if wasserstein else 0
    assert (result.wasserstein, result.jensen_shannon) == pytest.approx(
        (wasserstein, jensen_shannon), abs=tolerance
    )


@pytest.mark.parametrize(
    ("baseline", "current", "method", "drifted"),
    [
        ([200] * 4 + [201], [20] * 5, "jensen_shannon", False),
        ([200] * 4 + [201], [20] * 6, "wasserstein", True),
        ([200] * 5, [20] * 5 + [1], "ks", False),
        ([200] * 5, [20] * 5, "chi_square", False),
        ([50, 50], [50, 50, 1], "chi_square", True),
        ([50, 50], [20, 80], "z", True),
        ([50], [20], "z", False),
    ],
)
def test_drift_method_depends_on_baseline_size_and_cardinality(
    spark, baseline, current, method, drifted
):
    result = drift.with_drift_test(
        Baseline(values(spark, baseline), ["x"]).compare(values(spark, current))
    ).first()
    assert (result.method, result.drifted) == (method, drifted)


def test_tail_probabilities(spark):
    points = [0.0, 1e-9, 0.3, 1.0, 1.96, 2.8, 2.9, 6.0, 40.0]
    x = col("x")
    points_df = frame(spark, "x double", [(p,) for p in points])
    for z, p_value in points_df.select(
        x, significance.normal_two_sided_p_value(x)
    ).collect():
        assert p_value == pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-11, abs=0)
    for t, p_value in (
        points_df.filter(x > 0.1).select(x, significance.kolmogorov_tail(x)).collect()
    ):
        assert p_value == pytest.approx(
            2 * sum((-1) ** (k - 1) * math.exp(-2 * (k * t) ** 2) for k in range(1, 99))
        )

    critical_values = [
        (1, 3.841459),
        (2, 5.991465),
        (5, 11.070498),
        (8, 15.507313),
        (2000, 2105.154236),
    ]
    critical_df = frame(spark, "degrees long, x double", critical_values)
    p_values = critical_df.select(
        significance.chi_square_tail(x, col("degrees"))
    ).collect()
    assert [p_value for (p_value,) in p_values] == pytest.approx([0.05] * 5, abs=1e-6)


def test_baseline_too_large_to_replicate_gives_same_metrics(spark):
    rng = random.Random(5)
    schema = "day int, x double, y int"
    baseline_df = frame(
        spark,
        schema,
        [(0, round(rng.gauss(0, 2), 1), rng.randint(0, 9)) for _ in range(400)],
    )
    rows = [
        (day, round(rng.gauss(day, 1), 2), rng.randint(0, 2 + day))
        for day in range(4)
        for _ in range(99)
    ]
    current_df = frame(
        spark,
        schema,
        [*rows, (7, -99.0, None), (8, 99.0, 3), (8, math.nan, 3), (9, -0.0, 0)],
    )
    replicated_result, lookup_result = (
        Baseline(baseline_df, ["x", "y"], limit).compare(current_df, ["day"])
        for limit in (1000, 3)
    )
    assert_tables_equal(lookup_result, replicated_result)


def test_compare_continuous_handles_heavily_tied_values(spark):
    baseline_df = frame(
        spark, "value double, n long", [(0.0, 3 * 2**20), (10.0, 2**20)]
    )
    current_df = frame(
        spark, "day int, value double, n long", [(1, 0.0, 5), (1, 4.0, 3), (1, 10.0, 2)]
    )
    result = compare_continuous(baseline_df, current_df, ["day"]).first()
    assert (result.ks, result.wasserstein) == pytest.approx(
        (0.25, (0.25 * 4 + 0.05 * 6) / math.sqrt(18.75))
    )


def test_empty_baseline_raises_only_for_nonempty_input(spark):
    baseline = Baseline(values(spark, []), ["x"])
    assert baseline.compare(values(spark, [])).isEmpty()
    with pytest.raises(Exception, match="baseline is empty"):
        baseline.compare(values(spark, [1])).collect()


@pytest.mark.parametrize("window", [1, 7, 40])
@pytest.mark.parametrize("disorder", [0, 30, 10_000])
def test_backfill_selects_latest_rows_with_out_of_order_timestamps(
    spark, window, disorder
):
    rng = random.Random(window + disorder)
    days = sorted(rng.choices([0, 1, 2, 5, 6, 7, 9], [9, 1, 1, 9, 1, 3, 1], k=120))
    arrival_order = sorted(range(120), key=lambda i: i + rng.uniform(0, disorder))
    rows = [
        (n, at(days=days[i], hours=3), rng.choice([None, *range(9)]))
        for n, i in enumerate(arrival_order)
    ]
    log_df = frame(
        spark,
        "id long, ts string, label_id int",
        [(n, ts.isoformat(), label) for n, ts, label in rows],
    )
    baseline = Baseline(
        spark.range(1200).select((col("id") % 6 - 9).alias("label_id")), ["label_id"]
    )

    results = sorted(drift.compute_daily_drift(log_df, baseline, window).collect())
    assert [result.run_day for result in results] == [
        at().date() + timedelta(d) for d in range(max(days) + 2)
    ]
    for result in results:
        window_labels = [label for _, ts, label in rows if ts.date() < result.run_day][
            -window:
        ]
        labels = [label for label in window_labels if label is not None]
        # Every prediction exceeds every baseline value, so the Wasserstein distance reduces to the difference in means.
        distance = (
            (sum(labels) / len(labels) + 6.5) / math.sqrt(35 / 12) if labels else None
        )
        assert (result.n_current, result.score) == (
            len(labels),
            pytest.approx(distance),
        )
