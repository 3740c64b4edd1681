"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset is a directory containing shard files under ``shards`` and the Parquet table ``index``.
All numbers are little-endian. A record is framed as::

    uint64 length | uint32 masked CRC-32 of length | payload | uint32 masked CRC-32 of payload

and its payload is::

    int64 doc_id | uint8 doc_id is not null | uint8 bytes per id | ids

Each task attempt writes a uniquely named file, and only files in the committed index belong to
the dataset. Retried or speculative tasks therefore cannot corrupt or duplicate a shard.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.llm.batches import Batches, Columns, rebatch_by_bytes, map_batches
from docketry.llm.encoding import ENCODING_CHUNK_BYTES, Encoder
from docketry.runtime import task_count
from docketry.sources.file_tasks import open_location
from docketry.sources.storage import StorageFolder

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<q?B")
_PREFIX_BYTES = _LENGTH.size + _CHECKSUM.size

# Added to the rotated CRC, as in LevelDB's log format, so that checksums remain reliable for data
# that contains embedded CRCs.
_MASK_DELTA = 0xA282EAD8

_READ_BYTES = 4 << 20
_INDEX_SCHEMA = (
    "doc_id bigint, shard int, file string, offset bigint, n_bytes bigint,"
    " n_tokens bigint, start_in_shard bigint"
)
_SEQUENCE_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


class TokenRecords:
    """A dataset of tokenized documents on shared storage."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = StorageFolder(spark, location)

    def write(self, docs: DataFrame, encoder: Encoder) -> None:
        """Write one record per row, sorted across shards by ascending ``doc_id``, nulls first.

        Null or empty text produces a record containing only the end token. Duplicate rows are
        preserved. Only ``doc_id`` and ``text`` are read. An existing dataset is never overwritten.
        """
        sorted_docs = (
            docs.select(F.col("doc_id").cast("bigint"), "text")
            .repartitionByRange(task_count(self._spark), "doc_id")
            .sortWithinPartitions("doc_id")
        )
        write_fn = partial(_write_shard, self._folder / "shards", encoder)
        map_batches(sorted_docs, write_fn, _INDEX_SCHEMA).write.parquet(
            self._folder / "index"
        )

    def index(self) -> DataFrame:
        """Return each record's ``file``, byte ``offset``, size and global token offset ``start``."""
        entries = self._spark.read.schema(_INDEX_SCHEMA).parquet(self._folder / "index")
        shard_sizes = entries.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        token_offset = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
        # Small enough to broadcast: one row per non-empty write task.
        shard_starts = F.broadcast(
            shard_sizes.select("shard", token_offset.alias("shard_start"))
        )
        start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
        return entries.join(shard_starts, "shard").select(
            "doc_id", "file", "offset", "n_bytes", "n_tokens", start
        )

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the records for the given index entries, or all records by default.

        Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed unsigned 32-bit integers).
        A corrupt record raises ``CorruptRecordError``.
        """
        entries = self.index() if entries is None else entries
        offset_bucket = F.floor(F.col("offset") / _READ_BYTES)
        partitioned = entries.repartition(
            task_count(self._spark), "file", offset_bucket
        )
        return self._fetch(partitioned.sortWithinPartitions("file", "offset"))

    def read_shuffled(self, seed: int) -> DataFrame:
        """Read all records in a random order determined by ``seed``. Only the index is sorted."""
        sort_keys = F.xxhash64(F.lit(seed), "start"), "start"
        partitioned = self.index().repartitionByRange(
            task_count(self._spark), *sort_keys
        )
        return self._fetch(partitioned.sortWithinPartitions(*sort_keys))

    def _fetch(self, entries: DataFrame) -> DataFrame:
        locations = entries.select("file", "offset", "n_bytes", "start")
        return map_batches(
            locations, partial(_read_entries, self._folder / "shards"), _SEQUENCE_SCHEMA
        )


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32 of ``data``, rotated right by 15 bits and offset by ``_MASK_DELTA``."""
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one record, including its length prefix and checksums."""
    payload = (
        _HEADER.pack(doc_id or 0, doc_id is not None, ids.itemsize) + ids.tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def scan_records(stream: BinaryIO) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield ``(doc_id, ids)`` for each remaining record in the stream. No index is required."""
    while prefix := stream.read(_PREFIX_BYTES):
        [length] = _LENGTH.unpack(_verify_checksum(prefix, _LENGTH.size))
        payload = _verify_checksum(stream.read(length + _CHECKSUM.size), length)
        doc_id, has_id, bytes_per_id = _HEADER.unpack_from(payload)
        ids = np.frombuffer(payload, f"<u{bytes_per_id}", offset=_HEADER.size)
        yield (doc_id if has_id else None), ids


def _verify_checksum(field: bytes, size: int) -> bytes:
    data, checksum = field[:size], field[size:]
    if checksum != masked_checksum(data):
        raise CorruptRecordError("A record is cut short or does not match its checksum")
    return data


def _write_shard(shards: str, encoder: Encoder, batches: Batches) -> Iterator[Columns]:
    chunks = rebatch_by_bytes(batches, "text", ENCODING_CHUNK_BYTES)
    if (first_chunk := next(chunks, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    filename = f"{shard_id:06d}-{uuid.uuid4().hex}.records"
    tokens_written = 0
    fs, folder = open_location(shards)
    fs.create_dir(folder)
    with fs.open_output_stream(f"{folder}/{filename}", compression=None) as stream:
        for chunk in chain([first_chunk], chunks):
            ids = encoder.encode(chunk["text"])
            sequences = np.split(ids.values, ids.offsets[1:-1])
            records = list(map(frame, chunk["doc_id"].to_pylist(), sequences))
            sizes = np.array([len(record) for record in records])
            offsets = stream.tell() + np.cumsum(sizes) - sizes
            stream.write(b"".join(records))
            yield {
                "doc_id": chunk["doc_id"],
                "shard": [shard_id] * len(chunk),
                "file": [filename] * len(chunk),
                "offset": offsets,
                "n_bytes": sizes,
                "n_tokens": ids.lengths,
                "start_in_shard": tokens_written + ids.offsets[:-1],
            }
            tokens_written += len(ids.values)


def _read_entries(shards: str, batches: Batches) -> Iterator[Columns]:
    fs, folder = open_location(shards)
    for batch in batches:
        files = batch["file"].to_numpy(zero_copy_only=False)
        offsets = batch["offset"].to_numpy()
        sizes = batch["n_bytes"].to_numpy()
        chunk_ids = np.cumsum(sizes) // _READ_BYTES
        for rows in np.split(
            np.arange(len(batch)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            # Coalesce contiguous records in the same file into a single read.
            current, previous = rows[1:], rows[:-1]
            starts_new_range = files[current] != files[previous]
            starts_new_range |= offsets[current] != offsets[previous] + sizes[previous]
            records = []
            for adjacent in np.split(rows, np.flatnonzero(starts_new_range) + 1):
                with fs.open_input_file(f"{folder}/{files[adjacent[0]]}") as stream:
                    content = stream.read_at(
                        int(sizes[adjacent].sum()), int(offsets[adjacent[0]])
                    )
                records += scan_records(pa.BufferReader(content))
            if len(records) != len(rows):
                raise CorruptRecordError("A shard is shorter than its index says")
            yield {
                "doc_id": [doc_id for doc_id, _ in records],
                "start": batch["start"].take(rows),
                "n_tokens": [len(ids) for _, ids in records],
                "ids": [ids.astype("<u4").tobytes() for _, ids in records],
            }
