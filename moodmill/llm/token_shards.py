"""Store a corpus as one stream of token ids, in wavelet-matrix shards that can be searched without decoding."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moodmill.llm.packing import pack_fixed
from moodmill.llm.task_files import create_file, new_output_folder, open_file
from moodmill.llm.tokenizing import TextEncoder
from moodmill.llm.wavelet import Shard, write_shard
from moodmill.llm.words import chunk_batches
from moodmill.operators.ordering import SLICE, with_running_totals
from moodmill.session import shuffle_width
from moodmill.sources import files
from moodmill.sources.scratch import stored

_MANIFEST = "manifest.parquet"
_DOCUMENTS_PER_BATCH = 1024


class TokenShards:
    """Reader for a folder of token shards.

    ``manifest`` lists each ``file`` with its ``start``, ``n_documents`` and ``n_tokens``. Token positions are
    zero-based and global across shards.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = files.qualify_path(spark, folder)
        self.manifest = spark.read.parquet(f"{self._folder}/{_MANIFEST}")

    def _map(
        self,
        shards: DataFrame,
        shard_fn: Callable[[Shard, int], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        folder = self._folder

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with open_file(f"{folder}/{entry['file']}") as file:
                    yield from map(
                        pa.record_batch, shard_fn(Shard(file), entry["start"])
                    )

        return (
            shards.select("file", "start")
            .repartition(shuffle_width(shards.sparkSession))
            .mapInArrow(map_partition, schema)
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""

        def decode_shard(shard: Shard, start: int) -> Iterator[dict]:
            tokens = shard.tokens()
            doc_offsets = np.append(0, shard.doc_ends)
            for batch_start in range(0, len(shard.doc_ids), _DOCUMENTS_PER_BATCH):
                offsets = doc_offsets[
                    batch_start : batch_start + _DOCUMENTS_PER_BATCH + 1
                ]
                yield {
                    "doc_id": pa.array(
                        shard.doc_ids[batch_start : batch_start + _DOCUMENTS_PER_BATCH],
                        pa.int64(),
                    ),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack_fixed(
                        tokens[offsets[0] : offsets[-1]], offsets - offsets[0]
                    ),
                }

        return self._map(
            self.manifest,
            decode_shard,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``position`` and ``token_id`` from ``start`` (inclusive) to ``end`` (exclusive)."""

        def read_range(shard: Shard, shard_start: int) -> Iterator[dict]:
            positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, shard.n_tokens)
            )
            yield {
                "position": shard_start + positions,
                "token_id": shard.access(positions),
            }

        overlapping_shards = self.manifest.filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        return self._map(overlapping_shards, read_range, "position long, token_id long")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the occurrence count ``n`` for each requested ``token_id``."""
        unique_ids = np.unique(np.asarray(token_ids, np.int64))

        def count_tokens(shard: Shard, _: int) -> Iterator[dict]:
            yield {
                "token_id": unique_ids,
                "n": np.array([shard.count(token) for token in unique_ids], np.int64),
            }

        return (
            self._map(self.manifest, count_tokens, "token_id long, n long")
            .groupBy("token_id")
            .agg(F.sum("n").alias("n"))
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the ``position``, ``doc_id`` and in-document ``offset`` of every occurrence of a token."""

        def locate_token(shard: Shard, start: int) -> Iterator[dict]:
            positions = shard.positions(token_id)
            doc_indices = np.searchsorted(shard.doc_ends, positions, "right")
            yield {
                "position": start + positions,
                "doc_id": pa.array(shard.doc_ids, pa.int64()).take(doc_indices),
                "offset": positions - np.append(0, shard.doc_ends)[doc_indices],
            }

        return self._map(
            self.manifest, locate_token, "position long, doc_id long, offset long"
        )


def _fill_shards(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, shard_tokens: int
) -> Iterator[tuple[np.ndarray, list[int | None], list[int]]]:
    """Yield the tokens, document ids and document lengths of each shard. Documents never span shards."""
    bytes_per_token = np.dtype(encoder.typecode).itemsize
    packed, doc_ids, lengths = bytearray(), [], []
    for chunk in chunk_batches(batches):
        texts = chunk["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        for doc_id, ids in zip(chunk["doc_id"].to_pylist(), encoder.encode(texts)):
            packed += ids
            doc_ids.append(doc_id)
            lengths.append(len(ids) // bytes_per_token)
            if len(packed) >= shard_tokens * bytes_per_token:
                yield np.frombuffer(packed, encoder.typecode), doc_ids, lengths
                packed, doc_ids, lengths = bytearray(), [], []
    if doc_ids:
        yield np.frombuffer(packed, encoder.typecode), doc_ids, lengths


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 24,
) -> TokenShards:
    """Tokenize ``doc_id, text`` rows and write the token ids to an empty folder in ascending ``doc_id`` order.

    Each document is followed by ``end_id``, and a shard is closed once it reaches ``shard_tokens`` ids. The
    manifest is written last, so its presence marks the output as complete.

    Null or empty text produces only ``end_id``. Duplicate rows are kept; rows with the same id are ordered by
    text, and null ids sort first. Other columns are ignored, and empty input produces no shards.
    """
    spark = documents.sparkSession
    folder = new_output_folder(spark, folder)
    broadcast = spark.sparkContext.broadcast(
        {"tokenizer": files.read_bytes(spark, tokenizer_path).decode()}
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse the broadcast value across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(
                broadcast.value["tokenizer"], end_id
            )
        partition_id = TaskContext.get().partitionId()
        shards = _fill_shards(batches, broadcast.value["encoder"], shard_tokens)
        for shard_index, (tokens, doc_ids, lengths) in enumerate(shards):
            filename = f"part-{partition_id:06}-{shard_index:06}.wavelet"
            with create_file(f"{folder}/{filename}") as file:
                write_shard(file, tokens, doc_ids, lengths)
            entry = {
                SLICE: partition_id,
                "file": filename,
                "n_documents": len(doc_ids),
                "n_tokens": len(tokens),
            }
            yield pa.RecordBatch.from_pylist([entry])

    input_df = documents.select(col("doc_id").cast("long"), "text")
    sorted_df = input_df.repartitionByRange(
        shuffle_width(spark), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    shards_df = stored(
        sorted_df.mapInArrow(
            write_partition,
            f"{SLICE} long, file string, n_documents long, n_tokens long",
        )
    )
    broadcast.destroy()
    totals_df = with_running_totals(shards_df, [], "file", {"tokens": col("n_tokens")})
    start = (col("tokens_so_far") - col("n_tokens")).alias("start")
    totals_df.select("file", start, "n_documents", "n_tokens").write.parquet(
        f"{folder}/{_MANIFEST}"
    )
    return TokenShards(spark, folder)
