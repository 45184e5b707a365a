import os
import random
from types import SimpleNamespace

import pytest

from moodmill.sources import files, keyed_table, scratch
from moodmill.sources.keyed_table import KeyedTable
from moodmill.sources.served_log import ServedLog
from moodmill.sources.tables import overwrite_table, repartition_if_needed
from moodmill.sources.topics import ArchivedTopic, FolderTopic, KafkaTopic, open_topic
from tests.support import at, frame, get_physical_plan, write_parquet_file

SCHEMA = "k int, v bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["k"], max_changes=2)


def test_upserts_keep_latest_value_per_key_across_compactions(spark, table):
    rng, expected = random.Random(3), {}
    assert table.read().isEmpty()
    for version in range(11):
        changes = {k: version for k in rng.sample(range(12), 3)}
        table.upsert(
            frame(spark, SCHEMA, changes.items()),
            version,
            all_new=not changes.keys() & expected.keys(),
        )
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 4


def test_insert_only_upserts_do_not_rewrite_table(spark, table):
    table.upsert(frame(spark, SCHEMA, [(0, 0)]), 0)
    initial_files = set(table.read().inputFiles())
    for version in range(1, 5):
        table.upsert(frame(spark, SCHEMA, [(version, 0)]), version, all_new=True)
    assert initial_files < set(table.read().inputFiles()) and table.read().count() == 5


def test_add_is_idempotent_and_rejects_out_of_order_versions(spark, table):
    for version in (0, 0, 3, 3):
        table.add(frame(spark, SCHEMA, [(1, 10), (version, 1)]), version)
    with pytest.raises(ValueError, match="lost its progress"):
        table.add(frame(spark, SCHEMA, [(1, 10)]), 2)
    assert sorted(table.read().collect()) == [(0, 1), (1, 20), (3, 1)]


def test_failed_upsert_leaves_table_unchanged(spark, table):
    table.upsert(frame(spark, SCHEMA, [(1, 1)]), 0)
    with pytest.raises(Exception, match="disk full"):
        table.upsert(
            spark.range(9).selectExpr(
                "int(id) AS k", "if(id < 8, id, raise_error('disk full')) AS v"
            ),
            1,
        )
    assert table.read().collect() == [(1, 1)]
    table.upsert(frame(spark, SCHEMA, [(1, 2)]), 1)
    assert table.read().collect() == [(1, 2)]


def test_upsert_rewrites_only_affected_day_partitions(spark, tmp_path):
    schema = "ts timestamp, n bigint, most bigint"
    table = KeyedTable(spark, str(tmp_path / "table"), schema, ["ts"], by_day="ts")
    table.add(
        frame(
            spark,
            schema,
            [(at(days=day, hours=hour), 1, 5) for day in (0, 1) for hour in (0, 23)],
        ),
        0,
    )
    initial_files = set(table.read().inputFiles())
    table.add(
        frame(spark, schema, [(at(days=1), 2, 3), (at(days=2), 7, 7)]),
        1,
        maxima=["most"],
    )
    assert [row[1:] for row in sorted(table.read().collect())] == [
        (1, 5),
        (1, 5),
        (3, 5),
        (1, 5),
        (7, 7),
    ]
    assert (
        initial_files & set(table.read().inputFiles())
        == set(table.read({int(at().timestamp())}).inputFiles())
        != set()
    )


def test_writer_removes_only_its_own_superseded_directories(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_GRACE_VERSIONS", 1)
    KeyedTable(spark, table.path, SCHEMA, ["k"]).replace(
        frame(spark, SCHEMA, [(0, 0)]), 0
    )
    for version in range(1, 5):
        table.replace(frame(spark, SCHEMA, [(0, version)]), version)
    assert sorted(int(path.name[:12]) for path in tmp_path.glob("table/rows/*")) == [
        0,
        3,
        4,
    ]
    (tmp_path / "table/latest.json").unlink()
    assert table.read().collect() == [(0, 4)]


@pytest.mark.parametrize("newest_file", [0, 2])
def test_log_returns_latest_rows_despite_id_gaps(spark, tmp_path, newest_file):
    ids_per_file = (
        [-(2**63), -5, 3],
        range(10**6, 10**6 + 700),
        range(2**62, 2**63, 2**53),
    )
    log = ServedLog(spark, str(tmp_path))
    assert log.last_id() == 0 and log.newest(5).isEmpty()
    for file_index, ids in enumerate(ids_per_file):
        path = write_parquet_file(
            tmp_path / f"{file_index}.parquet", "id long", [(i,) for i in ids]
        )
        os.utime(path, (1000, 1000 + (file_index == newest_file)))
    ids = sorted((i for file_ids in ids_per_file for i in file_ids), reverse=True)
    assert [[row.id for row in log.newest(n).collect()] for n in (1000, 5000)] == [
        ids[:1000],
        ids,
    ]
    assert log.last_id() == ids[0]


def test_log_read_pushes_down_id_lower_bound_and_rejects_missing_ids(spark, tmp_path):
    write_parquet_file(tmp_path / "a.parquet", "id long", [(i,) for i in range(50_000)])
    assert "GreaterThanOrEqual(id,45999)" in get_physical_plan(
        ServedLog(spark, str(tmp_path)).newest(1000)
    )
    write_parquet_file(tmp_path / "b.parquet", "label_id int", [(1,)])
    with pytest.raises(ValueError, match="without an id"):
        ServedLog(spark, str(tmp_path)).newest(1000)


def test_overwrite_table_replaces_only_previous_outputs(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            overwrite_table(spark.range(3), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    assert [
        overwrite_table(spark.range(n), str(tmp_path / "table")).count()
        for n in (3, 0, 2)
    ] == [3, 0, 2]


def test_write_json_overwrites_entire_document(spark, tmp_path):
    path = str(tmp_path / "new folder/document.json")
    assert files.read_json(spark, path) is None
    for document in ({"a": "x" * 100}, {"b": 1}):
        files.write_json(spark, path, document)
        assert files.read_json(spark, path) == document


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert (
        scratch.new_scratch_path(spark, "x").startswith(shared_dir)
        and shared_dir in spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    partitioned_df = spark.range(0, 100, 1, 50)
    assert repartition_if_needed(partitioned_df) is partitioned_df
    assert (
        repartition_if_needed(spark.range(0, 100, 1, 1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_open_topic_resolves_source_from_location(spark):
    assert open_topic("/a/topic") == FolderTopic("/a/topic")
    assert open_topic("/a/records.parquet") == ArchivedTopic("/a/records.parquet")
    # The broker addresses are placeholders.
    kafka_topic = open_topic("kafka://one.example:9092,two.example:9092/posts")
    assert kafka_topic == KafkaTopic("one.example:9092,two.example:9092", "posts")
    assert (
        kafka_topic.reader_options().items()
        >= {"startingOffsets": "earliest", "failOnDataLoss": "false"}.items()
    )
    source_df = frame(
        spark,
        "value binary, partition int, offset long, timestamp timestamp",
        [(b"{}", 1, 2, at())],
    )
    assert (
        kafka_topic.records(source_df).dtypes
        == frame(spark, "post_messages", []).dtypes
    )
