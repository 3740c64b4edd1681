"""Utilities for running NumPy code on a Spark task's Arrow batches in bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.runtime import coalesce_for_sketch, ship_package

# Process text in chunks of about this size so that temporary arrays stay in the CPU cache.
CHUNK_BYTES = 1 << 19

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "3m"
_BLOCK_SIZE = 1 << 14

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]


class Ragged(NamedTuple):
    """Variable-length rows stored in a flat array. ``offsets`` runs from 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: np.dtype) -> "Ragged":
        """View a binary column as rows of ``dtype`` values. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        itemsize = np.dtype(dtype).itemsize
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // itemsize)

    @classmethod
    def from_matrix(cls, matrix: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Build a ragged array from the first ``lengths[i]`` values of each matrix row ``i``."""
        return cls.of_lengths(
            matrix[np.arange(matrix.shape[1]) < lengths[:, None]], lengths
        )

    def to_matrix(self, width: int) -> np.ndarray:
        """Return a dense matrix with each row truncated or zero-padded to ``width``."""
        windows = sliding_window_view(np.pad(self.values, (0, width)), width)[
            self.offsets[:-1]
        ]
        return windows * (np.arange(width) < self.lengths[:, None])

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the bytes of each row."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers)

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, by row."""
        return np.bincount(self.owners, weights, self.n_rows).astype(np.float64)


def counting(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(length)`` for each of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless already configured.

    With Spark's default of 64 MB, each task holds several times that amount outside the JVM heap.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func``, which yields arrays or lists by column name, to each partition's batches."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [columns[name] for name in spark_schema.names], schema=arrow_schema
            )
        # The worker is reused and would otherwise retain this task's peak memory while others run.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def sum_partition_vectors(
    df: DataFrame, func: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``func`` returns for each non-empty partition.

    The vectors are split into blocks and summed on the executors. Only the total is collected.
    """

    def emit_blocks(batches: Batches) -> Iterator[Columns]:
        for first_batch in batches:
            vector = func(chain([first_batch], batches))
            for start in range(0, size, _BLOCK_SIZE):
                if (block := vector[start : start + _BLOCK_SIZE]).any():
                    yield {
                        "start": [start],
                        "block": [block.astype(np.float64).tobytes()],
                    }

    def sum_blocks(batches: Batches) -> Iterator[Columns]:
        blocks = (
            row
            for chunk in rebatch_by_bytes(batches, "block")
            for row in chunk.to_pylist()
        )
        for start, group in groupby(blocks, itemgetter("start")):
            total = sum(np.frombuffer(row["block"]) for row in group)
            yield {"start": [start], "block": [total.tobytes()]}

    schema = "start bigint, block binary"
    # Sum in partition order so that floating-point rounding is deterministic across runs.
    blocks_df = (
        map_batches(coalesce_for_sketch(df), emit_blocks, schema)
        .withColumn("origin", F.spark_partition_id())
        .repartition("start")
        .coalesce(df.sparkSession.sparkContext.defaultParallelism)
        .sortWithinPartitions("start", "origin")
    )
    vector = np.zeros(size)
    for start, block in map_batches(blocks_df, sum_blocks, schema).collect():
        vector[start : start + _BLOCK_SIZE] = np.frombuffer(block)
    return vector


def rows_to_columns(rows: list[dict]) -> Columns:
    """Convert a non-empty list of row dicts to a dict of columns."""
    return {name: [row[name] for row in rows] for name in rows[0]}


def iter_chunk_slices(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return consecutive slices of a text or binary column: about ``chunk_bytes`` or one long row."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64) + 1
    _, starts = np.unique((np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(column)])


def rebatch_by_bytes(
    batches: Batches, column: str, chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches so that each holds about ``chunk_bytes`` of ``column``."""
    return (
        batch[span]
        for batch in batches
        for span in iter_chunk_slices(batch[column], chunk_bytes)
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [
        text or b""
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]
