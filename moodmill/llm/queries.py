"""Queries that run each corpus operator on its full input table with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    collect_set,
    concat_ws,
    crc32,
    ifnull,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    struct,
    substring_index,
    transform,
)

from moodmill.llm.decontamination import flag_contaminated
from moodmill.llm.embedding_dedup import find_near_duplicate_vectors
from moodmill.llm.language_model import score_documents
from moodmill.llm.line_dedup import remove_repeated_runs
from moodmill.llm.mixing import compute_sampling_decisions
from moodmill.llm.quality import classify_documents
from moodmill.llm.secret_scan import BASE_RULES, RULES, find_secrets
from moodmill.llm.simhash import find_near_duplicate_groups
from moodmill.llm.tables import read_table
from moodmill.llm.token_shards import TokenShards, write_token_shards
from moodmill.llm.warc import read_archives, write_archives
from moodmill.sources.scratch import new_scratch_path

END_ID = 2


def word_tokenizer_path(folder: str | None = None) -> str:
    """Return the URI of the word-level BPE file in a local folder, which defaults to ``$TOKENIZER_DIR``."""
    return f"file://{Path(folder or os.environ['TOKENIZER_DIR'], 'word_bpe_49k.json').absolute()}"


def document_checksums(shards: TokenShards) -> DataFrame:
    """Return each stored document's start offset, token count, and the CRC-32 of its token ids."""
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good prose and flag whether it is kept."""
    return classify_documents(read_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with the same label and cosine similarity >= 0.93, and pick a representative per group."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occurred earlier in the corpus."""
    return remove_repeated_runs(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose documents for a sample of half the tokens, with a more even mix of sources, languages and topics."""
    return compute_sampling_decisions(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on six sevenths of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, data_dir, "documents"), held_out)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's record metadata."""
    folder = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    unprefixed_digest = substring_index("payload_digest", ":", -1).alias(
        "payload_digest"
    )
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", unprefixed_digest, "record_type", "refers_to"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read back each document's offset, length and checksum."""
    documents = read_table(spark, data_dir, "documents")
    return document_checksums(
        write_token_shards(
            documents, new_scratch_path(spark, "shards"), word_tokenizer_path(), END_ID
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark test item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base kind, a digest of those spans, and the spans of all kinds."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    documents = read_table(spark, data_dir, "documents")
    base_kinds = [rule.kind for rule in BASE_RULES]
    rank = array_position(lit([rule.kind for rule in RULES]), col("kind")).alias("rank")
    spans_by_doc = (
        find_secrets(documents)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set(struct("start", rank, "kind", "end"))).alias("found")
        )
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    return (
        documents.select("doc_id")
        .join(spans_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            *(
                ifnull(array_size(filter_spans(kind)), lit(0))
                .cast("long")
                .alias(f"n_{kind}")
                for kind in base_kinds
            ),
            sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
            format_spans(col("found")).alias("spans"),
        )
    )
