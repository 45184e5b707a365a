"""Scan a corpus for credentials, using a trigram index to skip most rules for most documents."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, make_valid_utf8, sequence, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.llm.trigram_index import build_index, search
from moodmill.llm.trigram_queries import MATCH_ALL, build_trigram_query
from moodmill.llm.words import chunk_batches
from moodmill.operators.bounded import broadcast_if_small
from moodmill.sources.scratch import new_scratch_path, stored

SPANS_SCHEMA = "doc_id long, kind string, start int, end int"


@dataclass(frozen=True)
class Rule:
    """A rule that detects one kind of secret as the leftmost non-overlapping ``re.ASCII`` matches of ``pattern``.

    Matches whose ``group`` has fewer than ``min_length`` characters are dropped.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        )


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus the documented formats of private keys and widely used tokens.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bbearer [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Scan ``doc_id, text`` rows and return one row per secret: ``doc_id``, ``kind``, ``start`` and ``end``.

    A span covers a rule's full match, in code points, with an exclusive end. A rule runs only on documents whose
    trigrams allow a match; a rule with no required trigrams runs on all documents. To try new rules without
    reindexing, pass an ``index`` built from the same documents by :func:`build_index`.

    Null and empty texts have no secrets. Spans of different kinds may overlap. Duplicate rows produce duplicate
    spans. Rows with a null id are not indexed, so every rule runs on them. Other columns are ignored.
    """
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule, query in queries.items() if query != MATCH_ALL]
    ordered_rules = indexed_rules + [
        rule for rule in queries if rule not in indexed_rules
    ]
    if index is None:
        index = build_index(
            documents, new_scratch_path(documents.sparkSession, "trigrams")
        )

    hits = search(index, [queries[rule] for rule in indexed_rules])
    candidates = stored(hits.groupBy("doc_id").agg(collect_set("query").alias("rules")))
    texts = documents.select(col("doc_id").cast("long"), "text").where(
        col("text").isNotNull()
    )
    first_unindexed = when(col("doc_id").isNull(), 0).otherwise(len(indexed_rules))
    full_scan_rows = texts.where(first_unindexed < len(ordered_rules)).withColumn(
        "rules", sequence(first_unindexed, lit(len(ordered_rules) - 1))
    )
    schema = to_arrow_schema(StructType.fromDDL(SPANS_SCHEMA))

    def apply_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            spans = [
                {
                    "doc_id": row["doc_id"],
                    "kind": ordered_rules[rule_index].kind,
                    "start": start,
                    "end": end,
                }
                for row in chunk.to_pylist()
                for rule_index in row["rules"]
                for start, end in ordered_rules[rule_index].spans(row["text"])
            ]
            yield pa.RecordBatch.from_pylist(spans, schema)

    rows_to_scan = texts.join(broadcast_if_small(candidates), "doc_id").unionByName(
        full_scan_rows
    )
    return rows_to_scan.withColumn("text", make_valid_utf8("text")).mapInArrow(
        apply_rules, SPANS_SCHEMA
    )
