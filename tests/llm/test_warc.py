"""Round-trip tests for WARC archives, read both as a Zstandard stream and by record."""

import base64
import hashlib
import io
import re
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from docketry.llm.seekable import SeekableReader, SeekableWriter
from docketry.llm.warc import WarcArchive
from docketry.runtime import create_small_df
from tests.llm.support import sample_texts, with_conflicting_columns
from tests.support import collect_row_counts, collect_rows

# Synthetic test pages: a third share the same payload, and two attempt WARC header injection.
PAGES = [
    (n, f"http://example.org/{n}", html) for n, html in enumerate(sample_texts(80))
]
PAGES += [(100 + n, None, "<p>Not found, é</p>") for n in range(45)]
PAGES += [
    (-1, "http://example.org/é\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n")
] * 2
PAGES += [(None, "", "<p>Not found, é</p>")]


def write_archive(spark, output_dir, pages, **options) -> WarcArchive:
    archive = WarcArchive(spark, str(output_dir))
    pages_df = with_conflicting_columns(
        create_small_df(spark, pages, "page_id bigint, url string, html string")
    )
    archive.write(pages_df, datetime(2025, 1, 31, tzinfo=UTC), **options)
    return archive


def expected_records(min_revisit_bytes: int) -> Counter:
    records = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = max(
            n
            for n, _, other_html in PAGES
            if (other_html or "") == (html or "") and n is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = (
            page_id not in (None, canonical_id) and len(payload) >= min_revisit_bytes
        )
        record_fields = (
            ("revisit", canonical_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        records.append((page_id, len(payload), digest, *record_fields))
    return Counter(records)


def read_archive_records(archive: WarcArchive) -> Counter:
    columns = (
        "page_id payload_bytes payload_digest record_type refers_to payload".split()
    )
    return collect_row_counts(archive.read().select(*columns))


def test_bundles_are_valid_zstd_warc_and_support_lookup_by_record_id(spark, tmp_path):
    archive = write_archive(
        spark, tmp_path, PAGES, frame_bytes=4000, frames_per_bundle=3
    )
    assert read_archive_records(archive) == expected_records(0)

    headers = []
    bundles = list(tmp_path.glob("bundles/*.warc.zst"))
    for path in bundles:
        decompressor = zstandard.ZstdDecompressor()
        reader = decompressor.stream_reader(path.read_bytes(), read_across_frames=True)
        remaining = reader.read()
        while remaining:
            raw_header, remaining = remaining.split(b"\r\n\r\n", 1)
            headers.append(
                dict(re.findall(r"\n([\w-]+): ([^\r]*)", raw_header.decode()))
            )
            remaining = remaining[int(headers[-1]["Content-Length"]) :]
            assert raw_header.startswith(b"WARC/1.1\r\n") and remaining.startswith(
                b"\r\n\r\n"
            )
            remaining = remaining[4:]
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    revisit_counts = Counter(
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    )
    assert (
        len(headers) == len(PAGES)
        and len(bundles) > 3
        and revisit_counts.keys() <= response_ids
    )

    index_df, [(most_revisited_id, _)] = archive.index(), revisit_counts.most_common(1)
    fetched_df = archive.read(index_df.filter(index_df.record_id == most_revisited_id))
    assert collect_rows(fetched_df.select("page_id", "url")) == [(144, "about:blank")]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    spark, tmp_path, without_broadcasts
):
    archive = write_archive(spark, tmp_path, PAGES, min_revisit_bytes=20)
    assert read_archive_records(archive) == expected_records(20) != expected_records(0)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(spark, tmp_path, []).read().collect() == []


def test_seekable_reader_reads_frames_independently_and_detects_corruption():
    writer = SeekableWriter(stream := io.BytesIO())
    assert [writer.add_frame(text * 100) for text in (b"first", b"second")] == [0, 1]
    writer.finish()
    # Deliberately corrupted for the test.
    content = bytearray(stream.getvalue())
    content[14] ^= 1
    reader = SeekableReader(pa.BufferReader(content))
    assert (reader.n_frames, reader.frame(1)) == (2, b"second" * 100)
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(content[:-1]))
