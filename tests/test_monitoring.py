import json

import pytest

from moodmill.functions.metrics import accuracy, macro_f1
from moodmill.jobs import monitoring
from moodmill.operators import counters, evaluation, traffic
from moodmill.sources import files
from tests.support import at, frame, collect_sorted_rows, write_parquet_file


def test_traffic_metrics_match_hand_computed_values(spark):
    durations = [0.05, 0.08, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9, 2.0]
    requests = [
        (i, at(i), at(i), "a", "/predict", *response)
        for i, response in enumerate(zip([200] * 8 + [422, 500], durations))
    ]
    log = frame(spark, "request_log", requests * 2)
    tumbling_windows = traffic.SlidingWindows(300, 300)
    assert traffic.compute_latency_quantiles(log, tumbling_windows).first()[
        1:
    ] == pytest.approx((10, 0.3, 1.0))
    assert traffic.compute_error_rates(log, tumbling_windows).first()[1:] == (
        10,
        2,
        0.2,
    )
    assert sorted(
        row.n_requests
        for row in traffic.compute_latency_histogram(log, tumbling_windows).collect()
    ) == [3, 7, 9, 10]
    assert (
        traffic.throughput(log, tumbling_windows)
        .filter("status_class = '2xx'")
        .first()
        .requests_per_s
        == 8 / 300
    )
    assert (
        traffic.compute_error_rates(log).count() == 20
        and traffic.detect_incidents(log).isEmpty()
    )


def test_classification_metrics_match_hand_computed_values(spark):
    predictions = frame(
        spark,
        "label int, prediction int",
        [(0, 0), (0, 0), (0, 1), (1, 1), (1, 3), (2, 0)],
    )
    assert predictions.agg(accuracy(), macro_f1()).first() == pytest.approx(
        (0.5, 0.291667), abs=1e-6
    )
    report = evaluation.build_classification_report(
        predictions.selectExpr("*", "1 AS run"), ["run"]
    ).collect()
    expected = {
        "sadness": 2 / 3,
        "joy": 0.5,
        "love": 0,
        "anger": 0,
        "macro avg": 7 / 24,
        "weighted avg": 0.5,
    }
    assert {row.line: row.f1 for row in report} == pytest.approx(
        {**expected, "accuracy": 0.5}
    )


def test_dashboard_range_need_not_be_a_multiple_of_its_step(spark):
    series_key = "a", "http_requests_total", "/predict", "5xx", "", ""
    samples = [
        (at(0), *series_key, 5.0),
        (at(10), *series_key, 30.0),
        (at(16), *series_key, 50.0),
        (at(7), "a", "up", *[""] * 4, 1.0),
    ]
    panels = counters.dashboard_panels(
        frame(spark, "metric_samples", samples), range_s=25, step_s=10
    )
    values = {
        (panel, ts.second): value
        for ts, panel, _, value in collect_sorted_rows(panels)
        if panel != "error_rate"
    }
    throughput = {
        ("throughput", second): increase / 25
        for second, increase in [(10, 25), (20, 45), (30, 45), (40, 20)]
    }
    assert values == {**throughput, ("up", 10): 1, ("up", 20): 1, ("up", 30): 1}


def test_archives_each_row_exactly_once_after_interrupted_run(
    spark, tmp_path, monkeypatch
):
    def write_log_file(name, *rows):
        write_parquet_file(tmp_path / f"log/{name}.parquet", "prediction_log", rows)

    def run_archive():
        archived_df = monitoring.archive_log(
            spark, str(tmp_path / "log"), str(tmp_path / "archive")
        )
        return collect_sorted_rows(archived_df.select("id", "log_day"))

    def raise_connection_error(*_):
        raise OSError("lost the connection")

    write_log_file("a", (-1, "2025-03-02T00:00:00+01:00"), (2, "soon"))
    assert run_archive() == run_archive() == [(-1, "2025-03-01"), (2, "quarantine")]

    write_log_file("b", (5, "2025-03-01T09:00:00Z"), (6, None))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_json", raise_connection_error)
        run_archive()
    write_log_file("c", (4, "2025-03-03T09:00:00Z"))
    assert [row[0] for row in run_archive()] == [-1, 2, 4, 5, 6]
    assert spark.read.parquet(f"{tmp_path}/archive/log_day=2025-03-01").count() == 2


def test_backfill_rerun_overwrites_verdicts(spark, tmp_path):
    write_parquet_file(tmp_path / "processed/1.parquet", "label long", [(0,), (1,)])
    paths = [str(tmp_path / name) for name in ("processed", "log", "verdicts")]
    for day, expected in [(1, [0, 1]), (3, [0, 1, 1, 2])]:
        write_parquet_file(
            tmp_path / f"log/{day}.parquet",
            "prediction_log",
            [(day, f"2025-03-0{day}T12:00:00Z", "", "", 1)],
        )
        assert [
            row.n_current
            for row in sorted(monitoring.backfill_verdicts(spark, *paths).collect())
        ] == expected


def test_drift_verdict_is_overwritten_and_read_back(spark, tmp_path):
    def write_log_file(name, labels_by_id):
        write_parquet_file(
            tmp_path / f"log/{name}.parquet",
            "id long, label_id int",
            labels_by_id.items(),
        )

    write_parquet_file(
        tmp_path / "processed/1.parquet", "label long", [(i % 6,) for i in range(1200)]
    )
    paths = (str(tmp_path / "processed"), str(tmp_path / "log"))
    verdict_path = tmp_path / "verdict.json"
    assert not monitoring.drift_was_detected(spark, str(verdict_path))

    write_log_file("old", {i: 1 for i in range(2000)})
    assert (
        monitoring.report_drift(spark, *paths, str(verdict_path)).method
        == "wasserstein"
    )
    assert json.loads(verdict_path.read_text()) == {
        "drift_detected": True,
        "drift_share": 1.0,
        "threshold": 0.3,
    }
    assert monitoring.drift_was_detected(spark, str(verdict_path))

    write_log_file("new", {i: i % 6 for i in range(2000, 3000)})
    assert monitoring.report_drift(spark, *paths, str(verdict_path)).drift_share == 0
    assert not monitoring.drift_was_detected(spark, str(verdict_path))

    (tmp_path / "other.json").write_text("{}")
    assert not monitoring.drift_was_detected(spark, str(tmp_path / "other.json"))
