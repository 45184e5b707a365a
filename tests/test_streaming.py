"""Streaming results match the batch results, regardless of micro-batch boundaries and restarts."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col

from moodmill.functions.times import parse_rfc3339
from moodmill.jobs import monitoring, serving
from moodmill.jobs.corpus import preprocess
from moodmill.models.registry import ModelRegistry
from moodmill.plans import live_sql, messages_sql, scoring_sql
from moodmill.sources import files
from moodmill.sources.tables import table_path
from moodmill.streaming import counters, posts, predictions, requests, runner, traffic
from moodmill.streaming.runner import AVAILABLE_NOW_SCHEDULE, StreamSchedule
from tests.support import (
    assert_tables_equal,
    at,
    collect_sorted_rows,
    run_sql,
    session_settings,
    write_parquet_file,
)

SINGLE_FILE_SCHEDULE = StreamSchedule(interval_s=None, time_limit_s=None, batch_limit=1)
N_FILES = 4


class FileStreamFeeder:
    """Feeds an edge-case table to a file stream source as several Parquet files."""

    def __init__(self, spark, odd_dir, base_dir, table, order=None):
        self.rows = pq.read_table(table_path(odd_dir, table))
        self.rows = self.rows.sort_by(order) if order else self.rows
        self.folder = base_dir
        self.source = base_dir / f"{table}.parquet"
        self.registry = ModelRegistry(spark, str(base_dir / "registry"), odd_dir)
        self.paths = (
            str(self.source),
            str(base_dir / "output"),
            str(base_dir / "progress"),
        )
        self.source.mkdir()

    def deliver(self, file_indices):
        rows_per_file = len(self.rows) // N_FILES + 1
        for n in file_indices:
            pq.write_table(
                self.rows.slice(n * rows_per_file, rows_per_file),
                self.source / f"{n}.parquet",
            )
            os.utime(self.source / f"{n}.parquet", (1000 + n, 1000 + n))

    def add(self, n, rows):
        """Write the given rows as the ``n``-th source file."""
        os.utime(
            write_parquet_file(self.source / f"{n}.parquet", self.source.stem, rows),
            (1000 + n, 1000 + n),
        )

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash after a batch's output is written, forcing a replay."""
        commits_dir = self.folder / "progress/commits"
        last_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            *commits_dir.glob(f"{last_id}"),
            *commits_dir.glob(f"{last_id}.*"),
            *commits_dir.glob(f".{last_id}.*"),
        ]:
            path.unlink()

    def run(self, job):
        """Run the job on half of the input, delete the last commit, then restart it with the remaining input."""
        self.deliver(range(N_FILES // 2))
        assert not job().isEmpty()
        self.forget_last_commit()
        self.deliver(range(N_FILES // 2, N_FILES))
        return job()


@pytest.fixture
def feed(spark, odd_dir, tmp_path):
    return lambda table, order=None: FileStreamFeeder(
        spark, odd_dir, tmp_path, table, order
    )


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (posts.ingest_posts, "post_messages", messages_sql.STREAM_INGEST_POSTS),
        (predictions.count_labels, "prediction_log", live_sql.STREAM_LABEL_COUNTS),
        (traffic.maintain_hourly_traffic, "request_log", live_sql.STREAM_HOURLY_UPSERT),
        (
            counters.keep_latest_readings,
            "metric_samples",
            live_sql.STREAM_LATEST_READINGS,
        ),
        (
            counters.keep_counter_totals,
            "metric_samples",
            live_sql.STREAM_COUNTER_TOTALS,
        ),
    ],
    ids=[
        "ingest",
        "label counts",
        "hourly traffic",
        "latest readings",
        "counter totals",
    ],
)
def test_out_of_order_input_matches_batch_result(
    spark, odd_dir, feed, job, table, expected
):
    feeder = feed(table)
    assert_tables_equal(
        feeder.run(lambda: job(spark, *feeder.paths, schedule=SINGLE_FILE_SCHEDULE)),
        run_sql(odd_dir, expected),
    )
    assert_tables_equal(
        job(spark, *feeder.paths, schedule=AVAILABLE_NOW_SCHEDULE),
        run_sql(odd_dir, expected),
    )


@pytest.mark.parametrize(
    ("job", "table", "order", "second_table", "expected"),
    [
        (
            counters.keep_counter_totals,
            "metric_samples",
            None,
            "hours",
            live_sql.STREAM_COUNTER_TOTALS,
        ),
        (
            traffic.monitor_traffic,
            "request_log",
            "received_at",
            "windows",
            live_sql.STREAM_TRAFFIC_WINDOWS,
        ),
    ],
    ids=["counter totals", "traffic windows"],
)
def test_recovers_from_failure_between_table_commits(
    spark, odd_dir, feed, monkeypatch, job, table, order, second_table, expected
):
    def write_or_fail(session, path, document, write=files.write_json):
        if f"/{second_table}/" in path and document["version"] == 2:
            raise OSError("lost the connection")
        write(session, path, document)

    feeder = feed(table, order)
    feeder.deliver(range(N_FILES))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost the connection"
    ):
        patch.setattr(files, "write_json", write_or_fail)
        job(spark, *feeder.paths, schedule=SINGLE_FILE_SCHEDULE)
    assert_tables_equal(
        job(spark, *feeder.paths, schedule=SINGLE_FILE_SCHEDULE),
        run_sql(odd_dir, expected),
    )


@pytest.mark.parametrize(
    "order", ["received_at", [("instance", "descending"), ("received_at", "ascending")]]
)
def test_calls_are_windowed_or_routed_to_late_output_in_any_file_order(
    spark, odd_dir, feed, order
):
    feeder = feed("request_log", order)
    feeder.rows = pa.concat_tables(
        [feeder.rows, feeder.rows.slice(0, len(feeder.rows) // 3)]
    )
    windows_df = feeder.run(
        lambda: traffic.monitor_traffic(
            spark, *feeder.paths, schedule=SINGLE_FILE_SCHEDULE
        )
    )
    assert_tables_equal(windows_df, run_sql(odd_dir, live_sql.STREAM_TRAFFIC_WINDOWS))
    late_calls_sql = """SELECT DISTINCT call_id FROM request_log
              WHERE handler = '/predict' AND received_at > ts + INTERVAL 10 MINUTES"""
    assert_tables_equal(
        spark.read.parquet(f"{feeder.paths[1]}/late").select("call_id"),
        run_sql(odd_dir, late_calls_sql),
    )
    assert not (feeder.folder / "progress/state").exists()


def test_hourly_traffic_counts_and_deduplicates_arbitrarily_late_calls(spark, feed):
    feeder = feed("request_log")
    arrivals = [
        (1, at(hours=1)),
        (2, at(days=400, hours=9)),
        (1, at(hours=1)),
        (3, at(hours=1)),
    ]
    for n, (call_id, ts) in enumerate(arrivals):
        feeder.add(n, [(call_id, ts, ts, "a", "/predict", 200, 0.1)])
    hourly_df = traffic.maintain_hourly_traffic(
        spark, *feeder.paths, schedule=SINGLE_FILE_SCHEDULE
    )
    assert sorted(
        (hour_start.hour, n)
        for hour_start, n in collect_sorted_rows(
            hourly_df.select("hour_start", "n_requests")
        )
    ) == [(1, 2), (9, 1)]


def test_incremental_batch_reads_only_affected_partitions(spark, feed, monkeypatch):
    def make_samples(n):
        """Build the samples for batch ``n``. Each replica spans three six-hour batches and restarts in the second."""
        series = f"replica-{n // 3}", "http_requests_total", "/predict", "2xx", "", ""
        return [
            (
                at(hours=6 * n, minutes=minute),
                *series,
                float(minute + (50, 0, 70)[n % 3]),
            )
            for minute in (1, 9)
        ]

    feeder = feed("metric_samples")
    scanned_paths = []
    read_parquet = DataFrameReader.parquet
    for n in range(40):
        feeder.add(n, make_samples(n))
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"},
    ):
        counters.keep_counter_totals(spark, *feeder.paths, SINGLE_FILE_SCHEDULE)
    assert len(list(feeder.folder.glob("output/totals/rows/*"))) < 25

    feeder.add(40, make_samples(40))
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda self, *paths: scanned_paths.extend(paths) or read_parquet(self, *paths),
    )
    totals_df = counters.keep_counter_totals(spark, *feeder.paths, SINGLE_FILE_SCHEDULE)
    assert_tables_equal(
        totals_df, run_sql(feeder.folder, live_sql.STREAM_COUNTER_TOTALS)
    )
    periods = {
        int(path.rpartition("=")[2]) for path in scanned_paths if "/period=" in path
    }
    assert periods == {at(days=9).timestamp(), at(days=10).timestamp()}


def test_drift_windows_are_corrected_by_late_rows(spark, odd_dir, feed, tmp_path):
    feeder = feed("prediction_log")
    processed_path = str(tmp_path / "processed")
    preprocess(spark, table_path(odd_dir, "raw_posts"), processed_path)
    windows_df = feeder.run(
        lambda: predictions.monitor_drift(
            spark, processed_path, *feeder.paths, SINGLE_FILE_SCHEDULE
        )
    )
    assert_tables_equal(windows_df, run_sql(odd_dir, live_sql.STREAM_DRIFT_MONITOR))


def test_hourly_quality_is_corrected_by_late_posts(odd_dir, feed):
    feeder = feed("post_messages")
    hourly_df = feeder.run(
        lambda: posts.track_model_quality(
            feeder.registry, *feeder.paths, schedule=SINGLE_FILE_SCHEDULE
        )
    )
    assert_tables_equal(hourly_df, run_sql(odd_dir, live_sql.STREAM_MODEL_ACCURACY))


def test_request_stream_pins_model_version_across_promotion(
    spark, odd_dir, feed, tmp_path
):
    feeder = feed("predict_requests")
    rejects_path = str(tmp_path / "rejects")

    def serve_and_promote():
        source_path, log_path, checkpoint_path = feeder.paths
        log_df = requests.answer_requests(
            feeder.registry,
            source_path,
            log_path,
            rejects_path,
            checkpoint_path,
            schedule=SINGLE_FILE_SCHEDULE,
        )
        feeder.registry.promote("linear", 4)
        return log_df

    log_df = feeder.run(serve_and_promote).withColumn("ts", parse_rfc3339(col("ts")))
    assert_tables_equal(
        log_df.drop("id", "latency_ms"),
        run_sql(odd_dir, live_sql.STREAM_SCORE_REQUESTS),
    )
    assert sorted(row.id for row in log_df.filter("latency_ms >= 0").collect()) == list(
        range(1, log_df.count() + 1)
    )
    assert "text" not in spark.read.parquet(feeder.paths[1]).columns
    assert collect_sorted_rows(
        spark.read.parquet(rejects_path).select("status", "reason")
    ) == [(422, "blank")] * 4 + [(422, "missing")]


def test_streamed_predictions_feed_drift_check_archive_and_label_counts(
    spark, odd_dir, feed, tmp_path
):
    feeder = feed("predict_requests", "request_id")
    source_path, log_path, checkpoint_path = feeder.paths
    processed_path, verdict_path, rejects_path = (
        str(tmp_path / name) for name in ("processed", "verdict.json", "rejects")
    )
    preprocess(spark, table_path(odd_dir, "raw_posts"), processed_path)
    existing_log_df = spark.read.parquet(table_path(odd_dir, "prediction_log"))
    existing_log_df.write.parquet(log_path)

    def serve():
        paths = (
            source_path,
            processed_path,
            log_path,
            verdict_path,
            rejects_path,
            checkpoint_path,
        )
        return requests.serve_and_check_drift(
            feeder.registry, *paths, schedule=SINGLE_FILE_SCHEDULE
        )

    feeder.deliver(range(2))
    serve()
    # Simulate a crash that leaves the second batch only partially written to the log.
    latest_file = max(tmp_path.glob("output/part-*"), key=os.path.getmtime)
    pq.write_table(pq.read_table(latest_file).sort_by("id")[1::2], latest_file)
    latest_file.with_name(f".{latest_file.name}.crc").unlink()
    feeder.forget_last_commit()
    feeder.deliver(range(2, N_FILES))
    report = serve()
    log_df = spark.read.parquet(log_path, mergeSchema=True)

    streamed_df = log_df.filter("request_id IS NOT NULL")
    expected = run_sql(odd_dir, scoring_sql.SERVED_LOG_ENTRIES)
    assert_tables_equal(
        streamed_df.filter("latency_ms >= 0").select(expected.column_names), expected
    )
    assert_tables_equal(
        log_df.filter("request_id IS NULL").select(existing_log_df.columns),
        existing_log_df,
    )
    summary = run_sql(odd_dir, live_sql.SERVE_LIVE_AND_CHECK_DRIFT)
    assert report.score == pytest.approx(summary["score"][0].as_py())
    assert (
        monitoring.drift_was_detected(spark, verdict_path)
        == summary["drift_detected"][0].as_py()
    )
    archive_df = monitoring.archive_log(spark, log_path, str(tmp_path / "archive"))
    assert archive_df.join(streamed_df, "id").filter(
        "log_day <> 'quarantine'"
    ).count() == len(expected)
    counts_df = predictions.count_labels(
        spark,
        log_path,
        f"{tmp_path}/counts",
        f"{tmp_path}/counted",
        AVAILABLE_NOW_SCHEDULE,
    )
    assert_tables_equal(counts_df, summary.select(counts_df.columns))


def test_replay_skips_ids_allocated_by_another_job(spark, feed, tmp_path):
    feeder = feed("predict_requests")
    source_path, log_path, checkpoint_path = feeder.paths

    def run_stream():
        paths = source_path, log_path, f"{tmp_path}/rejects", checkpoint_path
        return requests.answer_requests(
            feeder.registry, *paths, schedule=SINGLE_FILE_SCHEDULE
        )

    feeder.add(0, [(1, at(), "wow"), (2, at(), "eek")])
    run_stream()
    feeder.forget_last_commit()
    batch_requests_path = write_parquet_file(
        tmp_path / "other.parquet", "predict_requests", [(9, at(), "so glum")]
    )
    serving.serve(
        feeder.registry, batch_requests_path, log_path, f"{tmp_path}/responses"
    )
    feeder.add(1, [(3, at(), "sunny")])
    log_df = run_stream().filter("latency_ms >= 0")
    assert collect_sorted_rows(log_df.select("id", "request_id")) == [
        (1, 1),
        (2, 2),
        (3, 9),
        (4, 3),
    ]


def test_restart_processes_remaining_messages(spark, odd_dir, feed):
    feeder = feed("post_messages")
    feeder.deliver(range(N_FILES))
    first_run_count = posts.ingest_posts(
        spark, *feeder.paths, StreamSchedule(3600, single_batch=True, batch_limit=1)
    ).count()
    all_posts_df = posts.ingest_posts(spark, *feeder.paths, AVAILABLE_NOW_SCHEDULE)
    assert 0 < first_run_count < all_posts_df.count()
    assert_tables_equal(
        all_posts_df, run_sql(odd_dir, messages_sql.STREAM_INGEST_POSTS)
    )


def test_time_limit_stops_idle_stream(spark, feed):
    feeder = feed("post_messages")
    start_time = time.monotonic()
    assert posts.ingest_posts(
        spark, *feeder.paths, StreamSchedule(interval_s=0, time_limit_s=1)
    ).isEmpty()
    assert 1 <= time.monotonic() - start_time < 20 and not spark.streams.active


def test_batch_failure_propagates_and_stops_stream(spark, tmp_path):
    def fail(*_):
        raise OSError("lost the connection")

    write_parquet_file(tmp_path / "in/1.parquet", "ts timestamp", [(at(),)])
    stream_df = spark.readStream.schema("ts timestamp").parquet(str(tmp_path / "in"))
    with pytest.raises(Exception, match="lost the connection"):
        runner.run_foreach_batch(
            stream_df, fail, str(tmp_path / "progress"), StreamSchedule()
        )
    assert not spark.streams.active
