"""Store web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory with ``.warc.zst`` files under ``bundles`` and a Parquet table ``index``,
which maps each record ID to its bundle, frame and offset within that frame. Grouping records into
frames compresses well, and any record can still be fetched by decompressing a single frame.

Each task attempt writes uniquely named bundles, and only those in the committed index belong to
the archive. Retried or speculative tasks therefore cannot corrupt or duplicate records.
"""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm.batches import (
    Batches,
    Columns,
    rows_to_columns,
    rebatch_by_bytes,
    map_batches,
)
from docketry.llm.corpus import empty_if_null
from docketry.llm.seekable import SeekableReader, SeekableWriter
from docketry.operators.joins import lookup_join
from docketry.runtime import materialize, task_count
from docketry.sources.file_tasks import open_location
from docketry.sources.storage import StorageFolder

# WARC profile URI for a revisit record whose payload digest matches another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"

_FRAMES_PER_READ = 8
_INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, n_bytes bigint"
_RECORD_SCHEMA = (
    "record_id string, page_id bigint, url string, record_type string, refers_to bigint,"
    " payload_digest string, payload_bytes bigint, payload binary"
)


class WarcArchive:
    """An indexed WARC archive on shared storage."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = StorageFolder(spark, location)

    def write(
        self,
        pages_df: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = 0,
        frame_bytes: int = 1 << 19,
        frames_per_bundle: int = 8192,
    ) -> None:
        """Write one record per row from ``page_id``, ``url`` and ``html``, ignoring other columns.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest
        ``page_id`` gets the response record and the others get revisit records that refer to it.
        Null HTML is stored as an empty payload and a null URL as ``about:blank``. A page with a
        null ID is always a response. Duplicate rows produce duplicate records. An existing archive
        is never overwritten.
        """
        payload = F.encode(empty_if_null("html"), "UTF-8")
        captures_df = pages_df.select(
            F.col("page_id").cast("bigint"), "url", payload.alias("payload")
        ).withColumn("content", F.unhex(F.sha2("payload", 256)))
        originals_df = (
            captures_df.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.max("page_id").alias("original"), F.min("page_id").alias("first"))
            .filter("first < original")
        )
        originals_df = materialize(originals_df.drop("first"), "originals")
        refers_to = F.when(F.col("page_id") < F.col("original"), F.col("original"))
        records_df = lookup_join(captures_df, originals_df, ["content"]).select(
            "page_id", "url", "payload", refers_to.alias("refers_to")
        )
        date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        bundles = self._folder / "bundles"
        write_partition = partial(
            _write_bundles, bundles, date, frame_bytes, frames_per_bundle
        )
        map_batches(records_df, write_partition, _INDEX_SCHEMA).write.parquet(
            self._folder / "index"
        )

    def index(self) -> DataFrame:
        """Read the index of record locations."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(self._folder / "index")

    def read(self, index_df: DataFrame | None = None) -> DataFrame:
        """Parse the records for the given index entries (default: all), reading only their frames.

        Response payloads are verified against their digests. A revisit has a null ``payload``, but
        carries the original payload's size and digest, and the original page ID in ``refers_to``.
        """
        index_df = self.index() if index_df is None else index_df
        frame_group = F.floor(F.col("frame") / _FRAMES_PER_READ)
        locations_df = (
            index_df.select("bundle", "frame", "offset", "n_bytes")
            .repartition(task_count(self._spark), "bundle", frame_group)
            .sortWithinPartitions("bundle", "frame", "offset")
        )
        return map_batches(
            locations_df,
            partial(_read_entries, self._folder / "bundles"),
            _RECORD_SCHEMA,
        )


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_record(record: bytes) -> dict:
    """Parse a response or revisit record into a dict of fields."""
    warc_headers, body = _split_headers_and_body(record)
    http_headers, payload = _split_headers_and_body(
        body[: int(warc_headers["content-length"])]
    )
    digest = warc_headers["warc-payload-digest"].removeprefix("sha1:")
    is_response = warc_headers["warc-type"] == "response"
    if is_response and payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of {warc_headers['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        int(warc_headers[name]) if name in warc_headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "record_id": warc_headers["warc-record-id"],
        "page_id": page_id,
        "url": warc_headers["warc-target-uri"],
        "record_type": warc_headers["warc-type"],
        "refers_to": refers_to,
        "payload_digest": digest,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload": payload if is_response else None,
    }


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    lines = (line.partition(":") for line in header_block.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _format_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic ID, so a revisit can reference a response written by any task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _format_record(page: dict, date: str) -> tuple[str, bytes]:
    payload = page["payload"]
    original_page_id = page["refers_to"]
    digest = payload_digest(payload)
    is_response = original_page_id is None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if is_response else b""
    )
    warc_headers = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or _PLACEHOLDER_URL, safe=string.punctuation
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if is_response else _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": (
            None if is_response else _make_record_id(original_page_id, digest)
        ),
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": original_page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return (
        warc_headers["WARC-Record-ID"],
        _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE,
    )


def _build_frames(
    pages: Iterable[dict], date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list]]:
    """Yield frames of whole records, about ``frame_bytes`` each, with their index entries."""
    content, entries = bytearray(), []
    for page in pages:
        record_id, record = _format_record(page, date)
        byte_range = {"offset": len(content), "n_bytes": len(record)}
        entries.append(
            {"record_id": record_id, "page_id": page["page_id"], **byte_range}
        )
        content += record
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _write_bundles(
    bundles: str, date: str, frame_bytes: int, frames_per_bundle: int, batches: Batches
) -> Iterator[Columns]:
    filesystem, folder = open_location(bundles)
    pages = (
        page
        for batch in rebatch_by_bytes(batches, "payload")
        for page in batch.to_pylist()
    )
    frames = _build_frames(pages, date, frame_bytes)
    for first_frame in frames:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            f"{folder}/{bundle}", compression=None
        ) as stream:
            writer = SeekableWriter(stream)
            for content, entries in chain(
                [first_frame], islice(frames, frames_per_bundle - 1)
            ):
                frame_location = {"bundle": bundle, "frame": writer.add_frame(content)}
                yield rows_to_columns([entry | frame_location for entry in entries])
            writer.finish()


def _read_entries(bundles: str, batches: Batches) -> Iterator[Columns]:
    filesystem, folder = open_location(bundles)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
        with filesystem.open_input_file(f"{folder}/{bundle}") as file:
            reader = SeekableReader(file)
            for frame_no, frame_entries in groupby(bundle_entries, itemgetter("frame")):
                content = reader.frame(frame_no)
                byte_ranges = map(itemgetter("offset", "n_bytes"), frame_entries)
                yield rows_to_columns(
                    [
                        parse_record(content[offset : offset + size])
                        for offset, size in byte_ranges
                    ]
                )
