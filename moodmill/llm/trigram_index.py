"""An inverted index from trigrams to the documents that contain them, stored as a Parquet table.

The index is split into segments of a few megabytes of text. Each row is one trigram's posting list in one segment,
so indexing needs no shuffle, and posting lists stay short even for trigrams that occur in every document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from moodmill.llm.packing import pack_fixed, pack_varints, unpack_fixed, unpack_varints
from moodmill.llm.trigram_queries import AllOf, Query, trigrams_in
from moodmill.llm.words import chunk_batches

# Postings are delta-encoded document indices within a segment. This sentinel trigram's row stores the document ids.
_DOCUMENT_IDS_KEY = -1
_SORT_BATCH_SIZE = 1 << 18


def _build_postings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (trigram, document index) pairs as two parallel arrays."""

    def sort_and_deduplicate(values: np.ndarray) -> np.ndarray:
        values.sort()
        return values[np.diff(values, prepend=-1) != 0]

    data = np.frombuffer(b"".join(texts).lower(), np.uint8)
    byte_to_doc = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in texts]
    )
    key_batches = [np.empty(0, np.int64)]
    for start in range(0, len(data), _SORT_BATCH_SIZE):
        chunk, doc_indices = (
            values[start : start + _SORT_BATCH_SIZE + 2]
            for values in (data, byte_to_doc)
        )
        chunk = chunk.astype(np.int64)
        keys = chunk[:-2] << 48 | chunk[1:-1] << 40 | chunk[2:] << 32 | doc_indices[2:]
        key_batches.append(
            sort_and_deduplicate(keys[doc_indices[:-2] == doc_indices[2:]])
        )
    keys = sort_and_deduplicate(np.concatenate(key_batches))
    return keys >> 32, keys & 0xFFFFFFFF


def _build_segment(piece: pa.RecordBatch) -> pa.RecordBatch:
    trigrams, doc_indices = _build_postings(
        piece["text"].cast(pa.large_binary()).to_pylist()
    )
    list_starts = np.flatnonzero(np.diff(trigrams, prepend=-1))
    deltas = np.diff(doc_indices, prepend=0)
    deltas[list_starts] = doc_indices[list_starts]
    doc_ids = pack_fixed(piece["doc_id"].to_numpy(), [0, piece.num_rows])
    return pa.record_batch(
        {
            "segment": pa.repeat(piece["row"][0], len(list_starts) + 1),
            "trigram": np.append(_DOCUMENT_IDS_KEY, trigrams[list_starts]).astype(
                np.int32
            ),
            "postings": pa.concat_arrays(
                [doc_ids, pack_varints(deltas, np.append(list_starts, len(deltas)))]
            ),
        }
    )


def build_index(
    documents: DataFrame, path: str, segment_bytes: int = 4 << 20
) -> DataFrame:
    """Index the full text of ``doc_id, text`` rows into a new table at ``path``, skipping rows where either is null."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_segment, chunk_batches(batches, segment_bytes))

    valid_df = documents.select(
        col("doc_id").cast("long"), "text", monotonically_increasing_id().alias("row")
    ).dropna()
    valid_df.mapInArrow(
        index_partition, "segment long, trigram int, postings binary"
    ).write.parquet(path, compression="zstd")
    return documents.sparkSession.read.parquet(path)


def search(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``doc_id`` and ``query`` (an index into ``queries``) for each matching document-query pair.

    The scan is filtered to the posting lists that the queries reference.
    """

    def search_segment(segment: pa.Table) -> pa.Table:
        postings = {
            trigram: segment["postings"][i : i + 1]
            for i, trigram in enumerate(segment["trigram"].to_pylist())
        }
        doc_ids = unpack_fixed(postings[_DOCUMENT_IDS_KEY], np.int64)

        def evaluate(query: Query) -> np.ndarray:
            if isinstance(query, bytes):
                mask = np.zeros(len(doc_ids), bool)
                if int.from_bytes(query) in postings:
                    mask[np.cumsum(unpack_varints(postings[int.from_bytes(query)]))] = (
                        True
                    )
                return mask
            masks = np.array([evaluate(part) for part in query.parts], bool).reshape(
                -1, len(doc_ids)
            )
            return masks.all(axis=0) if isinstance(query, AllOf) else masks.any(axis=0)

        query_indices, doc_indices = np.nonzero(
            np.array([evaluate(query) for query in queries]).reshape(-1, len(doc_ids))
        )
        return pa.table(
            {"doc_id": doc_ids[doc_indices], "query": query_indices.astype(np.int32)}
        )

    query_trigrams = sorted(
        {int.from_bytes(trigram) for query in queries for trigram in trigrams_in(query)}
    )
    postings_df = index.filter(
        col("trigram").isin([_DOCUMENT_IDS_KEY, *query_trigrams])
    )
    return postings_df.groupBy("segment").applyInArrow(
        search_segment, "doc_id long, query int"
    )
