"""Read and write WARC 1.1 archives with one Zstandard frame per record, compressed with a shared dictionary.

Per-record compression allows random access, and the dictionary offsets the poor compression ratio of small frames.
As specified in "Zstandard Compression for WARC Files", the dictionary is stored in a skippable frame at the start of
each file. A sidecar index stores the location of each record.
"""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import struct
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.llm.salting import salted_join
from moodmill.llm.task_files import create_file, new_output_folder, open_file
from moodmill.session import shuffle_width
from moodmill.sources import files
from moodmill.sources.scratch import stored

RECORDS_SCHEMA = (
    "page_id long, record_type string, url string, payload_digest string, payload_bytes long, refers_to long, "
    "payload binary"
)

_INDEX = "index.parquet"
_MANIFEST = "manifest.parquet"
_INDEX_SCHEMA = "page_id long, file string, offset long, length long"

# Constants required by the WARC and Zstandard formats: the dictionary and data frame magic numbers, the
# identical-payload revisit profile, and the characters allowed unescaped in a URI.
_DICTIONARY_FRAME = struct.pack("<I", 0x184D2A5D)
_DATA_FRAME = struct.pack("<I", 0xFD2FB528)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"

_LEVEL = 3
_DICTIONARY_BYTES = 110 << 10
_SAMPLE_BYTES = 8 << 10
_READ_BYTES = 16 << 10
_BATCH_BYTES, _BATCH_RECORDS = 8 << 20, 2000


def _encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _encode_record(page: Mapping, date: str) -> bytes:
    """Serialize a WARC record. A revisit contains only the HTTP header and references the response with its payload."""

    def escape_uri(url: str | None) -> str:
        return quote(url or "about:blank", safe=_URI_CHARACTERS)

    def make_record_id(page_id: int | None, url: str | None, record_type: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {digest} {record_type}').urn}>"

    payload = page["payload"]
    original = page.get("original")
    digest = _format_digest(hashlib.sha1(payload).digest())
    record_type = "revisit" if original else "response"
    block = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": make_record_id(page["page_id"], page["url"], record_type),
        "WARC-Date": date,
        "WARC-Target-URI": escape_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(
                original["page_id"], original["url"], "response"
            ),
            "WARC-Refers-To-Target-URI": escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _train_dictionary(
    pages: DataFrame, n_pages: int, n_samples: int, date: str
) -> bytes:
    """Train a dictionary on the prefixes of up to ``n_samples`` records, since pages are most similar at the start."""
    hash_bucket = pmod(xxhash64("page_id", "url"), lit(max(n_pages, 1)))
    sample_df = pages.where(hash_bucket < n_samples).select(
        "page_id",
        *(substring(name, 1, _SAMPLE_BYTES).alias(name) for name in ("url", "payload")),
    )
    records = [
        _encode_record(page, date)
        for page in sample_df.orderBy("page_id", "url")
        .limit(n_samples)
        .toArrow()
        .to_pylist()
    ]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=512, d=8, level=_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples. The format allows omitting the dictionary.
        return b""


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> tuple[DataFrame, int]:
    """Return the deduplicated pages, each with the ``original`` it revisits (if any), and the input row count."""
    hashed_df = pages.withColumn("digest", unhex(sha2("payload", 256)))
    digests_df = stored(
        hashed_df.select("page_id", "url", "digest", F.length("payload").alias("size"))
    )
    eligible_df = digests_df.where(
        (col("size") >= min_revisit_bytes) & col("page_id").isNotNull()
    )
    page_key = F.struct("page_id", "url")
    groups_df = eligible_df.groupBy("digest").agg(
        F.min(page_key).alias("original"), count("*").alias("count")
    )
    originals_df = stored(groups_df.where("count > 1"))
    revisits_df = salted_join(
        eligible_df.drop("url", "size"),
        originals_df.drop("count"),
        ["digest"],
        ["page_id"],
        originals_df,
    )
    # Shuffle payloads once, by page rather than by digest alone, to avoid skew when many pages share a payload.
    planned_df = (
        hashed_df.repartition("page_id", "digest")
        .dropDuplicates(["page_id", "digest", "url"])
        .join(
            revisits_df.dropDuplicates(["page_id", "digest"]),
            ["page_id", "digest"],
            "left",
        )
        .withColumn("original", when(page_key != col("original"), col("original")))
    )
    return (
        planned_df.sortWithinPartitions("page_id", "digest", "url").drop("digest"),
        digests_df.count(),
    )


def _write_files(
    pages: Iterator[dict], folder: str, dictionary: bytes, date: str, file_bytes: int
) -> Iterator[dict]:
    """Write a partition's pages to archive files and yield an index entry for each record."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(_LEVEL, compression_dict, write_checksum=True)
    frame_payload = zstandard.compress(dictionary)
    dictionary_frame = (
        _DICTIONARY_FRAME + struct.pack("<I", len(frame_payload)) + frame_payload
        if dictionary
        else b""
    )
    for file_index, first_page in enumerate(pages):
        filename = f"part-{TaskContext.get().partitionId():06}-{file_index:04}.warc.zst"
        with create_file(f"{folder}/{filename}") as archive:
            offset = archive.write(dictionary_frame)
            for page in itertools.chain([first_page], pages):
                length = archive.write(compressor.compress(_encode_record(page, date)))
                yield {
                    "page_id": page["page_id"],
                    "file": filename,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= file_bytes:
                    break


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    dictionary_samples: int = 2000,
) -> DataFrame:
    """Archive ``page_id, url, html`` rows to an empty folder; return ``file``, ``n_records`` and ``n_bytes``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id (then URL)
    is written as a response and the rest as revisits. The dictionary is trained on at most ``dictionary_samples``
    records. A file is closed once it reaches ``file_bytes``. Each record's ``file``, ``offset`` and ``length`` are
    stored in ``index.parquet``, and the returned manifest is written last, as ``manifest.parquet``.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and invalid URI characters are
    escaped. Duplicate rows are archived once. A page with a null id is always a response. Other columns are
    ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    folder = new_output_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    planned_df, n_pages = _plan_records(pages, min_revisit_bytes)
    dictionary = _train_dictionary(pages, n_pages, dictionary_samples, date)
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 100)
            for row in batch.slice(i, 100).to_pylist()
        )
        locations = _write_files(rows, folder, dictionary, date, file_bytes)
        return (
            pa.RecordBatch.from_pylist(chunk, schema)
            for chunk in itertools.batched(locations, _BATCH_RECORDS)
        )

    planned_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/{_INDEX}"
    )
    aggregations = count("*").alias("n_records"), F.max(
        col("offset") + col("length")
    ).alias("n_bytes")
    _read_index(spark, folder).groupBy("file").agg(*aggregations).write.parquet(
        f"{folder}/{_MANIFEST}"
    )
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/{_INDEX}")


def _read_dictionary_frame(
    archive: BinaryIO,
) -> tuple[zstandard.ZstdDecompressor, bytes]:
    """Return a decompressor using the archive's dictionary (if present), and any bytes read but not consumed."""
    if (magic := archive.read(4)) != _DICTIONARY_FRAME:
        return zstandard.ZstdDecompressor(), magic
    content = archive.read(struct.unpack("<I", archive.read(4))[0])
    if content.startswith(_DATA_FRAME):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content)), b""


class _DecompressedStream(io.RawIOBase):
    """Stream of decompressed archive frames. Unlike the ``zstandard`` reader, it detects a truncated final frame."""

    def __init__(self, archive: BinaryIO):
        self._decompressor, self._unused = _read_dictionary_frame(archive)
        self._archive = archive
        self._frame = None
        self._ready = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (n_bytes := self._ready.readinto(buffer)):
            if not (data := self._unused or self._archive.read(_READ_BYTES)):
                if self._frame:
                    raise ValueError("an archive is damaged: it ends inside a frame")
                break
            frame = self._frame or self._decompressor.decompressobj()
            self._ready = io.BytesIO(frame.decompress(data))
            self._frame, self._unused = None if frame.eof else frame, frame.unused_data
        return n_bytes


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    lines = itertools.takewhile(bytes.strip, stream)
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_records(stream: BinaryIO, path: str) -> Iterator[dict]:
    def parse_int(text: str | None) -> int | None:
        return int(text) if text and text.removeprefix("-").isdecimal() else None

    while version := stream.readline():
        fields = _read_fields(stream)
        block = io.BytesIO(stream.read(parse_int(fields.get("content-length")) or 0))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"{path} has a damaged record")
        if fields.get("warc-type") in ("response", "revisit"):
            http_headers = _read_fields(block)
            is_response = fields["warc-type"] == "response"
            payload = block.read() if is_response else None
            yield {
                "page_id": parse_int(fields.get("warc-page-id")),
                "record_type": fields["warc-type"],
                "url": fields.get("warc-target-uri"),
                "payload_digest": fields.get("warc-payload-digest"),
                "payload_bytes": (
                    len(payload)
                    if is_response
                    else parse_int(http_headers.get("content-length"))
                ),
                "refers_to": parse_int(fields.get("warc-refers-to-page-id")),
                "payload": payload,
            }


def _read_all_records(path: str) -> Iterator[dict]:
    with open_file(path) as archive:
        yield from _parse_records(
            io.BufferedReader(
                _DecompressedStream(pa.BufferedInputStream(archive, _BATCH_BYTES))
            ),
            path,
        )


def _read_records_at(path: str, locations: Iterable[dict]) -> Iterator[dict]:
    with open_file(path) as archive:
        decompressor, _ = _read_dictionary_frame(archive)
        for location in locations:
            record = decompressor.decompress(
                archive.read_at(location["length"], location["offset"])
            )
            yield from _parse_records(io.BytesIO(record), path)


def _batch_records(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for record in records:
        buffer.append(record)
        n_bytes += len(record["payload"] or b"")
        if n_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_RECORDS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from all ``*.warc.zst`` files in a folder, using ``RECORDS_SCHEMA``.

    A revisit has a null ``payload`` but includes the digest and size of the referenced payload. Files are streamed,
    and a frame checksum mismatch raises an error.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return _batch_records(
            (record for path in paths for record in _read_all_records(path)), schema
        )

    archives_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.zst"
    )
    return archives_df.select("path").mapInArrow(read_partition, RECORDS_SCHEMA)


def fetch_records(page_ids: DataFrame, folder: str) -> DataFrame:
    """Return the :func:`read_archives` rows whose ``page_id`` is in ``page_ids``, reading only their frames.

    ``folder`` must have been written by :func:`write_archives`. Null and unknown ids match nothing, duplicate ids
    are fetched once, and other columns are ignored.
    """
    spark = page_ids.sparkSession
    folder, schema = files.qualify_path(spark, folder), to_arrow_schema(
        StructType.fromDDL(RECORDS_SCHEMA)
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_file = itertools.groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
        )
        records = (
            record
            for filename, locations in by_file
            for record in _read_records_at(f"{folder}/{filename}", locations)
        )
        return _batch_records(records, schema)

    locations_df = _read_index(spark, folder).join(
        page_ids.select("page_id").distinct(), "page_id", "left_semi"
    )
    sorted_df = locations_df.repartition(
        shuffle_width(spark), "file"
    ).sortWithinPartitions("file", "offset")
    return sorted_df.mapInArrow(fetch_partition, RECORDS_SCHEMA)
