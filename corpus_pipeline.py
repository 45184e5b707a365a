"""Pipeline that converts raw documents into token shards for language-model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
data directory. All stages except the last preserve the input columns. Every stage accepts an empty DataFrame; null
and duplicate handling is documented on the operator it calls.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moodmill.llm.decontamination import drop_contaminated
from moodmill.llm.mixing import mix_documents
from moodmill.llm.passes import resumable_pass
from moodmill.llm.quality import drop_low_quality
from moodmill.llm.queries import END_ID, document_checksums, word_tokenizer_path
from moodmill.llm.simhash import drop_near_duplicates
from moodmill.llm.tables import read_table
from moodmill.llm.token_shards import write_token_shards
from moodmill.session import build_session
from moodmill.sources.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the documents and drop those it rejects, including null and empty texts."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates. Rows with a null id are dropped."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a test item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, flattening the source, language and topic distributions."""
    return mix_documents(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token shards (to shared scratch storage by default) and return each document's location and checksum."""
    return document_checksums(
        write_token_shards(
            docs,
            folder or new_scratch_path(spark, "shards"),
            word_tokenizer_path(),
            END_ID,
        )
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    shard_folder: str | None = None,
    work_folder: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each intermediate result as Parquet.

    A rerun with the same ``work_folder`` resumes after the last completed stage, so use a separate work folder
    for each corpus. The shard folder must always be empty.
    """
    *filter_stages, (_, output_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    work_folder = work_folder or new_scratch_path(spark, "stages")
    for name, stage in filter_stages:
        docs = resumable_pass(
            spark, f"{work_folder}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return output_stage(spark, docs, sf_dir, shard_folder)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to token shards for language-model training."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds the tables documents and benchmark"
    )
    parser.add_argument("shard_folder", help="an empty folder for the token shards")
    parser.add_argument(
        "--work-folder",
        help="where each stage's result is kept, so that a second run can resume",
    )
    options = parser.parse_args(argv)
    run(build_session(), options.data_dir, options.shard_folder, options.work_folder)


if __name__ == "__main__":
    main()
