import pytest

from moodmill import cli
from moodmill.models.registry import ModelRegistry
from moodmill.sources.tables import SCHEMAS, table_path


def test_every_command_has_help(capsys):
    for command in cli.COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([command.__name__.replace("_", "-"), "--help"])
        assert "usage: moodmill" in capsys.readouterr().out


def test_end_to_end_from_raw_posts_to_refitted_model(spark, odd_dir, tmp_path, capsys):
    def run_cli(command_line):
        paths = {
            "out": tmp_path,
            **{name: table_path(odd_dir, name) for name in SCHEMAS},
        }
        cli.main([arg.format(**paths) for arg in command_line.split()], spark)
        return capsys.readouterr().out

    assert "n_processed" in run_cli("preprocess {raw_posts} {out}/processed")
    assert "model_version: 1" in run_cli(
        "train-linear {out}/processed {out}/model --c 2.5 --registry {out}/registry"
    )
    run_cli("promote linear 1 --registry {out}/registry")
    run_cli(
        "serve {predict_requests} {out}/log {out}/responses --model-name linear --registry {out}/registry"
    )
    assert "drift_detected" in run_cli(
        "report-drift {out}/processed {out}/log {out}/verdict.json"
    )
    assert "joy" in run_cli(
        "count-labels {out}/log {out}/counts {out}/progress --interval-s none"
    )
    assert (
        ModelRegistry(spark, f"{tmp_path}/registry").runs().first().params["c"] == "2.5"
    )

    run_cli(
        "ingest-posts {post_messages} {out}/streamed {out}/ingest-progress --single-batch"
    )
    assert "new_prediction" in run_cli(
        "refit-with-streamed {out}/processed {out}/streamed --registry {out}/registry"
    )
    versions = ModelRegistry(spark, f"{tmp_path}/registry").versions("linear")
    assert [(version.model_version, version.stage) for version in versions] == [
        (1, "Production"),
        (2, "None"),
    ]


def test_runs_named_query_and_rejects_unknown_name(spark, odd_dir, tmp_path):
    cli.main(
        ["query", "cleaning_counts", odd_dir, "--output-path", f"{tmp_path}/counts"],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 4
    with pytest.raises(SystemExit, match="unknown query"):
        cli.main(["query", "nothing", odd_dir], spark)
