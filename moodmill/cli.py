"""Command-line interface: one subcommand per job, with arguments derived from the job function's signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moodmill.jobs import (
    corpus,
    experiments,
    messages,
    monitoring,
    serving,
    training,
    workflows,
)
from moodmill.models.registry import PRODUCTION, ModelRegistry, ModelVersion
from moodmill.plans.catalog import discover_queries
from moodmill.session import build_session
from moodmill.sources.tables import read_as, read_raw_posts, read_tree
from moodmill.streaming import counters, posts, predictions, requests, traffic

# DataFrame parameters that the CLI accepts as paths, mapped to their readers.
_DATASET_READERS = {
    "raw": read_raw_posts,
    "processed": corpus.read_processed,
    "streamed": partial(read_tree, name="streamed_posts"),
    "embeddings": partial(read_as, name="post_embeddings"),
    "requests": serving.read_requests,
}


def query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame | None:
    """Run a named query on a data directory, and preview the result or write it to a new directory."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(f"unknown query {name!r}; choose from: {', '.join(queries)}")
    result_df = queries[name](spark, data_dir)
    return result_df.write.parquet(output_path) if output_path else result_df


def promote(
    registry: ModelRegistry, model_name: str, version: int, stage: str = PRODUCTION
) -> ModelVersion:
    """Promote a model version to the given stage."""
    return registry.promote(model_name, version, stage)


COMMANDS: tuple[Callable, ...] = (
    corpus.export_splits,
    corpus.check_splits,
    corpus.preprocess,
    corpus.merge_deliveries,
    messages.publish_posts,
    messages.quarantine_records,
    posts.ingest_posts,
    training.train_linear,
    training.train_encoder,
    workflows.train_and_score,
    workflows.train_all,
    workflows.retrain_on_drift,
    experiments.search_regularization,
    experiments.refit_with_streamed,
    experiments.train_embedding_head,
    experiments.detect_text_drift,
    promote,
    serving.separate_requests,
    serving.serve,
    serving.score_requests,
    serving.score_posts,
    serving.promote_and_rescore,
    requests.answer_requests,
    requests.serve_and_check_drift,
    monitoring.build_dashboard,
    monitoring.archive_log,
    monitoring.report_drift,
    monitoring.backfill_verdicts,
    predictions.count_labels,
    predictions.monitor_drift,
    posts.track_model_quality,
    traffic.monitor_traffic,
    traffic.maintain_hourly_traffic,
    counters.keep_latest_readings,
    counters.keep_counter_totals,
    query,
)


def _add_argument(
    parser: argparse.ArgumentParser, name: str, annotation: str, default: object
) -> None:
    """Add a CLI argument, positional if it has no default. Nullable arguments parse ``none`` as ``None``."""
    element_type = (
        annotation.removesuffix(" | None").removeprefix("Sequence[").removesuffix("]")
    )
    convert = {"int": int, "float": float}.get(element_type, str)

    def parse_value(text: str) -> object:
        return None if text == "none" and annotation.endswith("None") else convert(text)

    options = {
        "type": parse_value,
        "nargs": "+" if annotation.startswith("Sequence") else None,
    }
    if annotation == "bool":
        options = {"action": argparse.BooleanOptionalAction}
    if default is inspect.Parameter.empty:
        parser.add_argument(name, **options)
    else:
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help="default: %(default)s",
            **options,
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "moodmill", description="Emotion classification of short texts on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in COMMANDS:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(job=job)
        for name, parameter in inspect.signature(job).parameters.items():
            if name == "registry":
                subparser.add_argument(
                    "--registry", required=True, help="the folder of the model registry"
                )
                subparser.add_argument(
                    "--catalog", help="a data folder with existing models to start from"
                )
            elif dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_argument(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            elif name != "spark":
                _add_argument(subparser, name, parameter.annotation, parameter.default)
    return parser


def _run_job(spark: SparkSession, options: dict) -> object:
    job_kwargs = {}
    for name, parameter in inspect.signature(options["job"]).parameters.items():
        if name == "spark":
            job_kwargs[name] = spark
        elif name == "registry":
            job_kwargs[name] = ModelRegistry(
                spark, options["registry"], options["catalog"]
            )
        elif dataclasses.is_dataclass(parameter.default):
            fields = {
                field.name: options[field.name]
                for field in dataclasses.fields(parameter.default)
            }
            job_kwargs[name] = dataclasses.replace(parameter.default, **fields)
        elif name in _DATASET_READERS:
            job_kwargs[name] = _DATASET_READERS[name](spark, options[name])
        else:
            job_kwargs[name] = options[name]
    return options["job"](**job_kwargs)


def _show_result(result: object) -> None:
    if isinstance(result, DataFrame):
        result.show(50, truncate=60)
    elif dataclasses.is_dataclass(result):
        for name, value in vars(result).items():
            _show_result(value if isinstance(value, DataFrame) else f"{name}: {value}")
    elif type(result) in (list, tuple):
        for value in result:
            _show_result(value)
    elif result is not None:
        print(result)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("moodmill").setLevel(logging.INFO)
    _show_result(_run_job(spark or build_session(), options))
