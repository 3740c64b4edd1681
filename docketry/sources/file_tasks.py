"""Byte-level I/O on delivered files, run inside Spark tasks.

Spark's ``binaryFile`` source skips empty files and cannot read files over 2 GiB, and its writers
cannot control a file's exact name and bytes. These helpers stream each file through Arrow file
systems instead. Each task consumes one partition's rows and yields rows; run it with
``map_partitions``.
"""

import csv
import hashlib
import heapq
import io
import json
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, groupby
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle these functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FINGERPRINT_DIGITS = 16

_CHUNK_BYTES = 1 << 20
_ROWS_PER_BATCH = 1000
_MAX_STORED_NAME_LENGTH = 200
_LONG_NAME_PREFIX = "%long-"
_QUOTED_OR_EMPTY_LINE = re.compile(rb'("[^"]*")|(?<=\n)\r?\n')
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

Rows = Iterable[dict]


def map_partitions(
    df: DataFrame, task: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Apply ``task`` to the rows of each partition."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = task(row for batch in batches for row in batch.to_pylist())
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def foreach_partition(df: DataFrame, task: Callable[[Rows], Rows]) -> None:
    """Run a file-writing task on each partition and block until it completes."""
    map_partitions(df, task, "path string").write.save(format="noop", mode="append")


def write_files(root: str, files: Rows) -> Rows:
    """Write each row's ``file_text`` to ``file_name`` in its ``delivery`` folder."""
    filesystem, base = open_location(root)
    for file in files:
        folder = f"{base}/{file['delivery']}"
        stored_name = _encode_file_name(file["file_name"])
        if stored_name.startswith(_LONG_NAME_PREFIX):
            _write_atomically(
                filesystem, f"{folder}/.{stored_name}.name", file["file_name"].encode()
            )
        yield _write_atomically(
            filesystem, f"{folder}/{stored_name}", file["file_text"].encode()
        )


def split_csv_files(root: str, target: str, piece_bytes: int, files: Rows) -> Rows:
    """Split each CSV file into ``<target>/<n>/<path>``, repeating the header in every split.

    In a single-column file an empty line is a record, so it is quoted to stop Spark skipping it.
    """
    (source_fs, source_base), (target_fs, target_base) = open_location(
        root
    ), open_location(target)
    for file in files:
        header = io.StringIO()
        csv.writer(header, lineterminator="\n").writerow(file["columns"])
        with source_fs.open_input_file(f"{source_base}/{file['path']}") as stream:
            for index, split in enumerate(
                _split_at_record_boundaries(stream, piece_bytes)
            ):
                content = header.getvalue().encode() + split if index else split
                if len(file["columns"]) == 1:
                    content = _QUOTED_OR_EMPTY_LINE.sub(
                        lambda match: match[1] or b'""\n', content
                    )
                yield _write_atomically(
                    target_fs, f"{target_base}/{index}/{file['path']}", content
                )


def _split_at_record_boundaries(stream: BinaryIO, piece_bytes: int) -> Iterator[bytes]:
    """Split a CSV stream at unquoted newlines, i.e. those preceded by an even number of quotes."""
    buffer = b""
    while chunk := stream.read(piece_bytes):
        buffer += chunk
        end = buffer.rfind(b"\n") + 1
        n_quotes = buffer.count(b'"', 0, end)
        while n_quotes % 2:
            line_start = buffer.rfind(b"\n", 0, end - 1) + 1
            n_quotes = n_quotes - buffer.count(b'"', line_start, end)
            end = line_start
        if end:
            yield buffer[:end]
        buffer = buffer[end:]
    if buffer:
        yield buffer


def list_files(root: str, n_buckets: int, deliveries: Rows) -> Rows:
    """Yield the relative ``path`` and bucket (``lane``) of each delivery's non-hidden files.

    Buckets are balanced by size: files are assigned largest first to the least-loaded bucket.
    """
    filesystem, base = open_location(root)
    bucket_heap = [(0, bucket) for bucket in range(n_buckets)]
    for row in deliveries:
        entries = filesystem.get_file_info(fs.FileSelector(f"{base}/{row['delivery']}"))
        files = (
            e for e in entries if e.is_file and not e.base_name.startswith(("_", "."))
        )
        for entry in sorted(files, key=lambda entry: (-entry.size, entry.base_name)):
            n_bytes, bucket = bucket_heap[0]
            heapq.heapreplace(bucket_heap, (n_bytes + entry.size, bucket))
            yield {"path": f"{row['delivery']}/{entry.base_name}", "lane": bucket}


def describe_files(
    root: str, read_columns: Callable[[BinaryIO], list[str]], files: Rows
) -> Rows:
    """Yield each file's name, size and fingerprint, plus its columns or the parse error."""
    filesystem, base = open_location(root)
    for file in files:
        delivery, stored_name = file["path"].split("/")
        digest = hashlib.sha256()
        n_bytes = 0
        columns = None
        parse_error = None
        with filesystem.open_input_file(f"{base}/{file['path']}") as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                digest.update(chunk)
                n_bytes += len(chunk)
            stream.seek(0)
            try:
                columns = read_columns(stream)
            except (ValueError, RecursionError, csv.Error) as error:
                parse_error = str(error)
        yield {
            "path": file["path"],
            "delivery": delivery,
            "delivered_at": delivery_time(delivery),
            "file_name": _decode_file_name(
                filesystem, f"{base}/{delivery}", stored_name
            ),
            "n_bytes": n_bytes,
            "fingerprint": digest.hexdigest()[:FINGERPRINT_DIGITS],
            "columns": columns,
            "problem": parse_error,
        }


def describe_deliveries(files: Rows) -> Rows:
    """Aggregate files into one row per delivery, with its fingerprint and any parse error.

    The input must be sorted by delivery and fingerprint.
    """
    for delivery, delivery_files in groupby(files, key=lambda file: file["delivery"]):
        digest = hashlib.sha256()
        fingerprint = None
        parse_error = None
        for index, file in enumerate(delivery_files):
            digest.update(file["fingerprint"].encode())
            fingerprint = (
                digest.hexdigest()[:FINGERPRINT_DIGITS]
                if index
                else file["fingerprint"]
            )
            if file["problem"]:
                parse_error = f"{file['file_name']}: {file['problem']}"
        yield {"delivery": delivery, "fingerprint": fingerprint, "problem": parse_error}


def delivery_time(delivery: str) -> datetime:
    """Parse a delivery folder's ISO 8601 name into a naive UTC datetime."""
    timestamp = datetime.fromisoformat(delivery)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def csv_header(stream: BinaryIO) -> list[str]:
    """Read the column names from a CSV header, with no field size limit."""
    csv.field_size_limit(sys.maxsize)
    text_stream = io.TextIOWrapper(
        stream, encoding="utf-8-sig", errors="replace", newline=""
    )
    return next(csv.reader(text_stream, strict=True), [])


def json_keys(array_key: str, stream: BinaryIO) -> list[str]:
    """Return the distinct keys of a JSON document's records, in order of first appearance."""
    return list(
        dict.fromkeys(
            key for record in _parse_json_records(array_key, stream) for key in record
        )
    )


def read_json_files(root: str, array_key: str, files: Rows) -> Rows:
    """Yield a row per record: file metadata, ``record_no`` and ``fields`` for all the file's keys."""
    filesystem, base = open_location(root)
    for file in files:
        with filesystem.open_input_file(f"{base}/{file['path']}") as stream:
            records = _parse_json_records(array_key, stream)
        for record_no, record in enumerate(records, start=1):
            fields = [(key, record.get(key)) for key in file["columns"]]
            yield {**file, "record_no": record_no, "fields": fields}


def _parse_json_records(
    array_key: str, stream: BinaryIO
) -> list[dict[str, str | None]]:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    document = json.loads(stream.read().decode(), parse_constant=reject_constant)
    records = document.get(array_key) if isinstance(document, dict) else None
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        raise ValueError(f"The key {array_key} does not hold an array of objects")
    return [
        {_as_text(key): _as_text(value) for key, value in item.items()}
        for item in records
    ]


def _as_text(value: object) -> str | None:
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    # JSON allows escaped lone surrogates, which UTF-8 cannot encode, so leave those escaped.
    return text.encode(errors="backslashreplace").decode()


def _encode_file_name(file_name: str) -> str:
    """Percent-encode a name to prevent path traversal, hidden files, globbing and codec detection.

    An encoded name that is too long is replaced by a hash. The caller stores the original name in
    a hidden sidecar file.
    """
    unsafe_pattern = r"^[._]|\.(?!csv$|json$)"
    encoded = re.sub(
        unsafe_pattern, lambda match: f"%{ord(match[0]):02X}", quote(file_name, safe="")
    )
    if len(encoded) <= _MAX_STORED_NAME_LENGTH:
        return encoded
    return _LONG_NAME_PREFIX + hashlib.sha256(file_name.encode()).hexdigest()


def _decode_file_name(filesystem: fs.FileSystem, folder: str, stored_name: str) -> str:
    if not stored_name.startswith(_LONG_NAME_PREFIX):
        return unquote(stored_name)
    with filesystem.open_input_file(f"{folder}/.{stored_name}.name") as stream:
        return stream.read().decode()


def _write_atomically(filesystem: fs.FileSystem, path: str, content: bytes) -> dict:
    """Write to a temporary file and rename it, so task retries never expose a partial file."""
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)
    return {"path": path}


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop location (not URL-encoded) to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", location
    ).groups()
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    filesystem, base = fs.FileSystem.from_uri(root_uri)
    return filesystem, base.rstrip("/") + path
