"""Approximate and iterative algorithms match brute-force results within their documented error bounds."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from moodmill.operators import calibration, sketches
from moodmill.plans import (
    drift,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    inputs_sql,
    prediction_log,
)
from tests.support import frame, run_sql


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_pandas_table(tables_dir, table):
    return run_sql(tables_dir, f"SELECT * FROM {table}").to_pandas()


def test_approx_latency_percentiles(spark, folder):
    log_pdf = read_pandas_table(
        folder, f"{inputs_sql.TIMED_LOG} WHERE isfinite(latency_ms)"
    )
    groups = {
        key: sorted(group)
        for key, group in log_pdf.groupby(["log_day", "label_id"]).latency_ms
    }
    rows = prediction_log.approx_latency_percentiles(spark, folder).collect()
    assert {row[:2]: row.n_timed for row in rows} == {
        key: len(group) for key, group in groups.items()
    }
    for row in rows:
        group, n = groups[row[:2]], row.n_timed
        for q, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            assert (
                group[max(math.floor((q - 0.002) * n), 1) - 1]
                <= estimate
                <= group[math.ceil((q + 0.002) * n) - 1]
            )


def test_approx_distinct_texts(spark, folder):
    log_pdf = read_pandas_table(
        folder, f"{inputs_sql.TIMED_LOG} WHERE text_hash IS NOT NULL"
    )
    rows = prediction_log.approx_distinct_texts(spark, folder).collect()
    assert {row.log_day: row.n_predictions for row in rows} == Counter(log_pdf.log_day)
    for day, _, *estimates in rows:
        exact_counts = [
            log_pdf.text_hash[
                log_pdf.log_day.between(day - timedelta(lookback), day)
            ].nunique()
            for lookback in (0, 6, 999)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.03)


def test_approx_frequent_texts(spark, folder):
    counts = Counter(read_pandas_table(folder, "prediction_log").text_hash.dropna())
    n = counts.total()
    rows = prediction_log.approx_frequent_texts(spark, folder).collect()
    assert {row.text_hash for row in rows} >= {
        text_hash for text_hash, count in counts.items() if count >= 0.002 * n
    }
    for text_hash, estimate, n_total in rows:
        assert (
            n_total == n
            and counts[text_hash] >= 0.001 * n
            and abs(estimate - counts[text_hash]) <= 0.001 * n
        )


def test_low_capacity_sketch_stays_within_error_bound(spark):
    rng = random.Random(2)
    counts = Counter(str(int(rng.paretovariate(0.3))) for _ in range(90_000))
    items_df = frame(
        spark, "item string", [(item,) for item in counts.elements()]
    ).repartition(3)
    estimates = dict(sketches.estimate_frequent_items(items_df, capacity=99).collect())
    assert estimates.pop(None) == 90_000 and 99 <= len(estimates) <= 3 * 99
    assert all(
        0 <= count - estimates.get(item, 0) <= 900 for item, count in counts.items()
    )


def test_approx_vocabulary_topk_and_size(spark, folder):
    terms_pdf = read_pandas_table(
        folder,
        f"({features_sql.WORD_NGRAMS}) JOIN {inputs_sql.PROCESSED} USING (post_id)",
    )
    exact_counts = (
        terms_pdf[terms_pdf.split == "train"].groupby("term").term_count.sum()
    )
    top_terms = dict(features.approx_vocabulary_topk(spark, folder).collect())
    assert (
        top_terms
        == exact_counts.sort_values(ascending=False, kind="stable")
        .head(50_000)
        .to_dict()
    )

    groups = {
        (str(label), n): group
        for (label, n), group in terms_pdf.groupby(["label", "n_words"])
    }
    groups |= {("all", n): group for n, group in terms_pdf.groupby("n_words")}
    sizes = {
        row[:2]: row[2:]
        for row in features.approx_vocabulary_size(spark, folder).collect()
    }
    assert sizes == {
        key: (g.term_count.sum(), pytest.approx(g.term.nunique(), rel=0.03))
        for key, g in groups.items()
    }


def test_bootstrap_matches_row_resampling(spark, folder):
    def compute_metrics(label, prediction):
        f1 = [
            2
            * np.sum((label == k) & (prediction == k))
            / (np.sum(label == k) + np.sum(prediction == k))
            for k in np.union1d(label, prediction)
        ]
        return np.mean(label == prediction), np.mean(f1)

    runs = read_pandas_table(folder, evaluation_sql.FINAL_LOGITS).groupby("run_id")
    rng = np.random.default_rng(0)
    rows = sorted(evaluation.bootstrap_metric_intervals(spark, folder).collect())
    assert rows == sorted(
        evaluation.bootstrap_metric_intervals(spark, folder).collect()
    ) and len(rows) == len(runs)
    for row in rows:
        pairs = runs.get_group(row.run_id)[["label", "prediction"]].to_numpy()
        assert (row.n_posts, row.accuracy, row.macro_f1) == pytest.approx(
            (len(pairs), *compute_metrics(*pairs.T))
        )
        resampled = np.array(
            [compute_metrics(*rng.choice(pairs, len(pairs)).T) for _ in range(2000)]
        )
        for interval, (low, high) in zip(
            (row[3:5], row[6:8]), np.percentile(resampled, [2.5, 97.5], axis=0).T
        ):
            assert interval == pytest.approx(
                (low, high), abs=(high - low) / 10 + 1 / len(pairs)
            )


def test_temperatures_match_grid_search(spark, folder):
    epochs = read_pandas_table(folder, evaluation_sql.USABLE_LOGITS).groupby(
        ["run_id", "epoch"]
    )
    rows = evaluation.temperature_calibration(spark, folder).collect()
    assert len(rows) == len(epochs)
    for row in rows:
        group = epochs.get_group(row[:2])
        logits = np.stack(group.logits)
        logit_diffs = logits - logits[np.arange(len(group)), group.label][:, None]
        grid = np.array([0.05, 20])
        for _ in range(4):
            grid = np.geomspace(grid[0], grid[-1], 101)
            losses = np.logaddexp.reduce(
                logit_diffs / grid[:, None, None], axis=2
            ).mean(axis=1)
            grid = grid[max(losses.argmin() - 1, 0) : losses.argmin() + 2]
        assert row.temperature == pytest.approx(grid.mean(), rel=1e-4)
        assert row[-2:] == pytest.approx(
            (np.logaddexp.reduce(logit_diffs, axis=1).mean(), losses.min()), rel=1e-8
        )


def test_temperature_boundary_cases(spark):
    cases = {
        "right": (0, 1.0),
        "far right": (0, 1e4),
        "wrong": (1, 1.0),
        "flat": (0, 0.0),
    }
    rows = [
        (name, label, [max_logit, *[0.0] * 5])
        for name, (label, max_logit) in cases.items()
    ]
    fitted_df = calibration.fit_temperatures(
        frame(spark, "run string, label int, logits array<double>", rows), ["run"]
    )
    temperatures = dict(fitted_df.select("run", "temperature").collect())
    assert temperatures == pytest.approx(
        {"right": 0.05, "far right": 0.05, "wrong": 20, "flat": 1}
    )


def estimate_priors_with_em(logits, priors):
    """Estimate class priors with a large, fixed number of standard expectation-maximisation iterations."""
    ratios = np.exp(logits - logits.max(axis=1, keepdims=True)) / priors
    class_mix = priors
    for _ in range(20_000):
        class_mix = class_mix * (1 / (ratios @ class_mix) @ ratios) / len(ratios)
    return class_mix


def test_class_mix_matches_expectation_maximisation(spark, folder):
    requests_sql = (
        f"(SELECT request_id AS id, ts::DATE AS day, text FROM {inputs_sql.REQUESTS})"
    )
    scores_by_day = read_pandas_table(
        folder,
        f"{requests_sql} JOIN {inputs_sql.linear_scores(requests_sql)} USING (id)",
    ).groupby("day")
    labels = read_pandas_table(
        folder, f"{inputs_sql.PROCESSED} WHERE label BETWEEN 0 AND 5"
    ).label
    result_pdf = drift.class_mix_estimate(spark, folder).orderBy("label_id").toPandas()
    assert len(result_pdf) == 6 * len(scores_by_day)
    for day, group in scores_by_day:
        day_pdf = result_pdf[result_pdf.request_day == day]
        assert day_pdf.predicted_share.tolist() == pytest.approx(
            np.bincount(group.label_id, minlength=6) / len(group)
        )
        expected = estimate_priors_with_em(
            np.stack(group.logits), np.bincount(labels) / len(labels)
        )
        assert day_pdf.estimated_share.tolist() == pytest.approx(expected, abs=3e-4)


def test_class_mix_with_absent_or_rare_classes_and_extreme_logits(spark):
    rng = np.random.default_rng(4)
    priors = {0: 0.6, 2: 0.39, 5: 0.01}
    logits_by_day = {
        1: rng.normal(size=(300, 6)) + [2, 0, 2, 0, 0, -9],
        2: 2000.0 * np.eye(6)[[0] * 298 + [2, 5]],
        3: np.array([[0.0, 900, 1, 0, 0, -5]]),
    }
    rows = [
        (day, row.tolist(), int(row.argmax()))
        for day, logits in logits_by_day.items()
        for row in logits
    ]
    scored_df = frame(spark, "day int, logits array<double>, label_id int", rows)
    result_pdf = calibration.estimate_class_mix(scored_df, "day", priors).toPandas()
    for day, logits in logits_by_day.items():
        expected = estimate_priors_with_em(
            logits[:, list(priors)], np.array(list(priors.values()))
        )
        assert result_pdf.estimated_share[
            result_pdf.day == day
        ].tolist() == pytest.approx(expected, abs=3e-4)
