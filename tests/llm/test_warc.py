import base64
import hashlib
import re
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from moodmill.llm import queries
from moodmill.llm.tables import SCHEMAS, read_table
from moodmill.llm.warc import fetch_records, read_archives, write_archives
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    prose,
    with_clashing_columns,
)
from tests.support import frame


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def expected_records(pages, min_revisit_bytes=0):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages):
        size = len((html or "").encode())
        original_id = first_id_by_payload.setdefault(html or "", page_id)
        is_revisit = original_id != page_id and size >= min_revisit_bytes
        yield page_id, size, digest(html), *(
            ("revisit", original_id) if is_revisit else ("response", None)
        )


def generate_pages(n):
    """Generate ``n`` pages with shared boilerplate, a third of which have identical HTML."""
    boilerplate = prose("frame", 150)
    return [
        (
            i,
            f"https://example.org/{i}",
            f"<html>{boilerplate}<p>{prose(i % 3 and i, 40)}</html>",
        )
        for i in range(n)
    ]


def read_zstd_frames(path):
    """Yield each frame's decompressed record and compressed size, using only the Zstandard library."""
    data = path.read_bytes()
    magic, size = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    remaining = data[8 + size :]
    while remaining:
        parameters = zstandard.get_frame_parameters(remaining)
        assert (
            parameters.dict_id == dictionary.dict_id() != 0 and parameters.has_checksum
        )
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        record = decompressor.decompress(remaining)
        size_before = len(remaining)
        remaining = decompressor.unused_data
        yield record, size_before - len(remaining)


def test_query_matches_source_pages(spark, data_dir):
    pages = read_table(spark, data_dir, "pages").collect()
    assert sorted(queries.archived_pages(spark, data_dir).collect()) == list(
        expected_records(pages)
    )


def test_writes_one_dictionary_compressed_frame_per_record(spark, tmp_path):
    pages_df = frame(spark, SCHEMAS["pages"], generate_pages(600))
    warc_date = datetime(2025, 3, 1, tzinfo=UTC)
    manifest = write_archives(
        pages_df, str(tmp_path), warc_date, file_bytes=80_000, dictionary_samples=200
    ).collect()
    assert len(manifest) > 1
    assert {row.file: row.n_bytes for row in manifest} == {
        p.name: p.stat().st_size for p in tmp_path.glob("*.zst")
    }
    records, sizes = zip(
        *(pair for row in manifest for pair in read_zstd_frames(tmp_path / row.file))
    )
    assert len(records) == 600 and sum(sizes) < 0.5 * sum(
        len(zstandard.compress(record)) for record in records
    )

    headers = []
    for record in records:
        header, _, block = record.partition(b"\r\n\r\n")
        headers.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and int(headers[-1]["Content-Length"]) == len(block) - 4
        )
    response_digests = {
        h["WARC-Record-ID"]: h["WARC-Payload-Digest"]
        for h in headers
        if h["WARC-Type"] == "response"
    }
    revisits = [h for h in headers if h["WARC-Type"] == "revisit"]
    assert len(revisits) == 199 and all(
        response_digests[h["WARC-Refers-To"]] == h["WARC-Payload-Digest"]
        for h in revisits
    )
    assert {h["WARC-Date"] for h in headers} == {"2025-03-01T00:00:00Z"}


@pytest.mark.parametrize("min_revisit_bytes", [0, 7])
def test_edge_case_payloads_round_trip(spark, tmp_path, min_revisit_bytes):
    # The last payload is synthetic and mimics a WARC record boundary.
    payloads = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"] * 2
    pages = [
        (5 - i, f"https://example.org/{i}", html) for i, html in enumerate(payloads)
    ]
    pages_df = with_clashing_columns(frame(spark, SCHEMAS["pages"], pages))
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=min_revisit_bytes)
    records = collect_by_key(read_archives(spark, str(tmp_path)), "page_id")
    actual = sorted(
        (i, r.payload_bytes, r.payload_digest[5:], r.record_type, r.refers_to)
        for i, r in records.items()
    )
    assert actual == list(expected_records(pages, min_revisit_bytes))
    for page_id, _, html in pages:
        response_record = records[
            (
                page_id
                if records[page_id].refers_to is None
                else records[page_id].refers_to
            )
        ]
        assert response_record.payload == (html or "").encode()


def test_handles_edge_case_ids_and_urls(spark, tmp_path):
    # The second URL simulates a CRLF header injection.
    pages = [(1, None, "a")] * 2 + [
        (2, "https://example.org/é x\r\nWARC-Type: request", "a"),
        (None, None, "a"),
    ]
    write_archives(frame(spark, SCHEMAS["pages"], pages), str(tmp_path))
    assert sorted(
        (row[:3] for row in read_archives(spark, str(tmp_path)).collect()), key=repr
    ) == [
        (1, "response", "about:blank"),
        (2, "revisit", "https://example.org/%C3%A9%20x%0D%0AWARC-Type:%20request"),
        (None, "response", "about:blank"),
    ]


def test_fetch_reads_only_requested_records(spark, tmp_path):
    write_archives(
        frame(spark, SCHEMAS["pages"], generate_pages(600)),
        str(tmp_path),
        file_bytes=80_000,
    )
    requested_ids = [0, 3, 3, 250, 599, 600, None]
    expected = [
        row
        for row in read_archives(spark, str(tmp_path)).collect()
        if row.page_id in requested_ids
    ]
    # Zero out all other records so that decoding any of them would fail.
    for page_id, file_name, offset, length in spark.read.parquet(
        str(tmp_path / "index.parquet")
    ).collect():
        if page_id not in requested_ids:
            with open(tmp_path / file_name, "r+b") as archive:
                archive.seek(offset)
                archive.write(bytes(length))
    requested_df = with_clashing_columns(
        frame(spark, "page_id long", [(i,) for i in requested_ids])
    )
    assert len(expected) == 4 and sorted(
        fetch_records(requested_df, str(tmp_path)).collect()
    ) == sorted(expected)


def test_truncated_archive_raises(spark, tmp_path):
    (file_name, *_), *_ = write_archives(
        frame(spark, SCHEMAS["pages"], generate_pages(50)), str(tmp_path)
    ).collect()
    (tmp_path / file_name).write_bytes((tmp_path / file_name).read_bytes()[:-20])
    with pytest.raises(Exception, match="damaged"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write_archives(frame(spark, SCHEMAS["pages"], []), str(tmp_path)).isEmpty()
    assert read_archives(spark, str(tmp_path)).isEmpty()
    assert fetch_records(spark.range(3).toDF("page_id"), str(tmp_path)).isEmpty()
