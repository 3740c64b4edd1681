"""Pack documents into fixed-length training sequences with little padding.

Documents are split into pieces that fit in a sequence. A linear program over the length histogram
selects the packing patterns. The patterns are expanded into numbered slots, and the n-th piece of
each length is assigned to the n-th slot of that length. Only the histogram is collected to the
driver.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketry.llm.batches import (
    Batches,
    Columns,
    Ragged,
    counting,
    rebatch_by_bytes,
    map_batches,
)
from docketry.llm.cutting_stock import plan_cuts, plan_patterns
from docketry.llm.encoding import ENCODING_CHUNK_BYTES, Encoder
from docketry.operators.joins import lookup_join
from docketry.operators.running import with_preceding_sums
from docketry.runtime import materialize

_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, ids binary"
_SLOTS_PER_BLOCK = 100_000


def cut_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int,
    keep: Sequence[str] = ("doc_id",),
    id_type: str | None = None,
    heads: np.ndarray | None = None,
) -> DataFrame:
    """Tokenize each ``text`` and split it into pieces of ``capacity`` tokens plus any remainder.

    Each piece has the ``keep`` columns, ``start``, ``length``, ``doc_tokens`` and ``ids``. Token
    ids are serialized as the NumPy dtype ``id_type``, by default the narrowest that fits the
    vocabulary. Null or empty text yields one piece containing only the end token. Duplicate rows
    yield duplicate pieces. If ``heads`` is given, a piece of ``n`` tokens is split after
    ``heads[n]`` tokens, and the remainder is split recursively.
    """
    schema = StructType(
        [*docs.select(*keep).schema, *StructType.fromDDL(_PIECE_SCHEMA)]
    )

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_bytes(batches, "text", ENCODING_CHUNK_BYTES):
            ids = encoder.encode(batch["text"])
            n_pieces = -(-ids.lengths // capacity)
            doc_index, start = (
                np.repeat(np.arange(ids.n_rows), n_pieces),
                counting(n_pieces) * capacity,
            )
            length = np.minimum(ids.lengths[doc_index] - start, capacity)
            while heads is not None and len(
                to_split := np.flatnonzero(heads[length] < length)
            ):
                head_length = heads[length[to_split]]
                doc_index = np.insert(doc_index, to_split + 1, doc_index[to_split])
                start = np.insert(start, to_split + 1, start[to_split] + head_length)
                length = np.insert(
                    heads[length], to_split + 1, length[to_split] - head_length
                )
            pieces = Ragged.of_lengths(
                ids.values.astype(id_type or encoder.dtype), length
            )
            yield {
                **{name: batch[name].take(doc_index) for name in keep},
                "start": start,
                "length": length,
                "doc_tokens": ids.lengths[doc_index],
                "ids": pieces.to_binary(),
            }

    return map_batches(docs.select(*keep, "text"), tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    order: Sequence[Column | str],
    n_lengths: int = 256,
    recut: Callable[..., DataFrame] | None = None,
    max_waste: float = 0.02,
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Pieces earlier in ``order`` go to earlier sequences, preserving a curriculum; ties are broken
    arbitrarily. Lengths are rounded up into at most ``n_lengths`` classes, which keeps the linear
    program small at an average cost of half a class width of padding per piece. Empty input
    returns no rows.

    If the best patterns leave more than ``max_waste`` of the capacity unused, ``recut(heads=...)``
    is called to regenerate the pieces, splitting hard-to-pack lengths as ``cut_documents`` does.
    """
    spark = pieces.sparkSession
    n_classes = max(n for n in range(1, n_lengths + 1) if capacity % n == 0)
    class_width = capacity // n_classes
    length_class = F.ceil(F.col("length") / class_width)
    with_ids = pieces.drop("sequence_id", "offset").withColumn(
        "_piece", F.monotonically_increasing_id()
    )
    materialized = materialize(with_ids, "pieces")
    binned = materialized.select(
        "_piece",
        "length",
        length_class.alias("_class"),
        F.struct(*order).alias("_order"),
    )

    histogram = np.zeros(n_classes + 1, np.int64)
    for class_id, count in binned.groupBy("_class").count().take(n_classes + 1):
        if class_id not in range(1, n_classes + 1):
            raise ValueError(f"Every piece must have a length from 1 to {capacity}")
        histogram[class_id] = count
    plan = plan_patterns(histogram)
    if recut:
        lengths = np.arange(capacity + 1)
        heads = (
            class_width
            * plan_cuts(histogram, plan, max_waste)[-(-lengths // class_width)]
        )
        if (heads < lengths).any():
            return pack_pieces(
                recut(heads=np.minimum(heads, lengths)), capacity, order, n_lengths
            )

    patterns = spark.sparkContext.broadcast(plan)
    n_blocks = math.ceil(histogram.sum() / _SLOTS_PER_BLOCK)
    slots = map_batches(
        spark.range(n_blocks),
        partial(_expand_patterns_to_slots, patterns, n_blocks),
        "_class bigint, _rank bigint, sequence_id bigint",
    )
    ranked = with_preceding_sums(
        binned, ["_class"], ["_order", "_piece"], _rank=F.lit(1)
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("_class"), "_rank"
    )
    offset = F.sum("length").over(sequence_window) - F.col("length")
    assignments = ranked.join(slots.hint("merge"), ["_class", "_rank"]).select(
        "_piece", "sequence_id", offset.alias("offset")
    )
    return lookup_join(
        materialized, materialize(assignments, "places"), ["_piece"], "inner"
    ).drop("_piece")


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int, pad: bytes
) -> DataFrame:
    """Build one row per sequence, padding ``input_ids`` with ``pad``, one serialized token id.

    A sequence whose ``n_tokens`` is a power of two is left unpadded. ``doc_ids``, ``starts`` and
    ``lengths`` describe its pieces in order, for attention masks and provenance.
    """
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.start").alias("starts"),
        F.col("pieces.length").alias("lengths"),
        F.rpad(ids, (padded_length * len(pad)).cast("int"), F.lit(pad)).alias(
            "input_ids"
        ),
    )


def _expand_patterns_to_slots(
    patterns: Broadcast, n_blocks: int, batches: Batches
) -> Iterator[Columns]:
    """Yield the slots for each input block, distributing each pattern evenly over all sequences.

    Each block computes its own sequence and slot offsets, so blocks can be processed independently.
    """
    counts, repeats = patterns.value
    classes = Ragged.of_lengths(
        np.repeat(np.tile(np.arange(counts.shape[1]), len(counts)), counts.ravel()),
        counts.sum(axis=1),
    )
    for block in (block for batch in batches for block in batch["id"].to_pylist()):
        starts, ends = (
            np.array(
                [n_repeats * boundary // n_blocks for n_repeats in repeats.tolist()]
            )
            for boundary in (block, block + 1)
        )
        pattern_ids = np.repeat(np.arange(len(counts)), ends - starts)
        progress = (starts[pattern_ids] + counting(ends - starts) + 0.5) / repeats[
            pattern_ids
        ]
        pattern_ids = pattern_ids[np.argsort(progress, kind="stable")]

        n_slots = classes.lengths[pattern_ids]
        sequence_id = starts.sum() + np.repeat(np.arange(len(pattern_ids)), n_slots)
        slots = classes.values[
            np.repeat(classes.offsets[pattern_ids], n_slots) + counting(n_slots)
        ]
        class_order = np.argsort(slots, kind="stable")
        yield {
            "_class": slots[class_order],
            "_rank": (starts @ counts)[slots[class_order]]
            + counting(np.bincount(slots)),
            "sequence_id": sequence_id[class_order],
        }
