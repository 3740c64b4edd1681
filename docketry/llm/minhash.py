"""MinHash signatures for near-duplicate detection: set digests, half keys and parity sketches."""

import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from docketry.llm.batches import (
    Batches,
    Columns,
    Ragged,
    rebatch_by_bytes,
    to_utf8_bytes,
)
from docketry.llm.words import Words, to_sorted_sets, followed_by, hash_shingles

PARITY_WORDS = 16
SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, halves array<bigint>, parity array<bigint>"


@dataclass(frozen=True)
class Banding:
    """Similarity threshold and tensored LSH banding scheme for finding near-duplicates.

    Each text is represented by its set of ``shingle_words``-word shingles, with ASCII letters
    lowercased. Two sets match if their Jaccard similarity is at least ``percent`` / 100.

    Each LSH table key combines two half keys of ``half_key_hashes`` minhashes each, and every pair
    of half keys defines a table (Andoni and Indyk, 2006). For example, 20 half keys yield 190
    tables from 80 minhashes instead of 1,520. The number of half keys is chosen so that the false
    negative probability for a pair exactly at the threshold is at most ``miss_chance``.
    """

    shingle_words: int = 5
    percent: int = 80
    half_key_hashes: int = 4
    miss_chance: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.miss_chance <= 0:
            raise ValueError(
                "The percent must be from 1 to 100, and the miss chance above 0"
            )

    @cached_property
    def n_halves(self) -> int:
        """The minimum number of half keys that meets the ``miss_chance`` false negative bound."""
        p_match = (self.percent / 100) ** self.half_key_hashes
        return next(
            n
            for n in itertools.count(2)
            if (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1)
            <= self.miss_chance
        )

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct shingle hashes of each full text, in ascending order."""
        return to_sorted_sets(
            hash_shingles(Words(to_utf8_bytes(texts)).hashes(), self.shingle_words)
        )

    def sign(self, batches: Batches) -> Iterator[Columns]:
        """Yield each text's shingle count, set ``digest``, half keys and parity sketch."""
        for batch in rebatch_by_bytes(batches, "text"):
            sets = self.sets(batch["text"])
            doc_shingles = np.split(sets.values, sets.offsets[1:-1])
            yield {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.lengths,
                "digest": [
                    hashlib.blake2b(row, digest_size=16).digest()
                    for row in doc_shingles
                ],
                "halves": _to_list_array(self._half_keys(sets)),
                "parity": _to_list_array(_compute_parity_sketch(sets)),
            }

    def list_shingles(self, batches: Batches) -> Iterator[Columns]:
        """Yield ``doc_id``, ``group_id`` and the hashed ``shingles`` of each document."""
        for batch in rebatch_by_bytes(batches, "text"):
            values, offsets = self.sets(batch["text"])
            shingles = pa.LargeListArray.from_arrays(offsets, values.view(np.int64))
            yield {
                "doc_id": batch["doc_id"],
                "group_id": batch["group_id"],
                "shingles": shingles,
            }

    def confirm(self, batches: Batches) -> Iterator[Columns]:
        """Yield the ``(node, other)`` pairs whose exact Jaccard similarity meets the threshold."""
        for batch in rebatch_by_bytes(batches, "text"):
            left, right = self.sets(batch["text"]), self.sets(batch["other_text"])
            pairs = zip(
                *(np.split(sets.values, sets.offsets[1:-1]) for sets in (left, right))
            )
            n_common = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
            )
            n_union = left.lengths + right.lengths - n_common
            yield batch.select(["node", "other"]).filter(
                100 * n_common >= self.percent * n_union
            )

    def _half_keys(self, sets: Ragged) -> np.ndarray:
        """Compute half keys, each seeded with its index so different positions never match."""
        shape = self.half_key_hashes, self.n_halves
        factors, shifts = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, *shape)
        )
        values = (sets.values >> 32).astype(np.uint32)
        non_empty = sets.lengths > 0
        starts = sets.offsets[:-1][non_empty]
        permuted = np.empty_like(values)
        minhashes = np.zeros((*shape, sets.n_rows), np.uint64)
        for index in np.ndindex(shape):
            np.multiply(values, np.uint32(factors[index] | 1), out=permuted)
            permuted += np.uint32(shifts[index])
            minhashes[index][non_empty] = np.minimum.reduceat(permuted, starts)
        keys = np.arange(self.n_halves, dtype=np.uint64)[:, None]
        for minhash in minhashes:
            keys = followed_by(keys, minhash)
        return keys.T


def _compute_parity_sketch(sets: Ragged) -> np.ndarray:
    """Flip one bit per shingle, so Hamming distance lower-bounds the symmetric difference size."""
    n_bits = 64 * PARITY_WORDS
    bit_indices = sets.owners * n_bits + (sets.values % n_bits).astype(np.int64)
    is_odd = (
        np.bincount(bit_indices, minlength=sets.n_rows * n_bits).astype(np.uint8) & 1
    )
    return np.packbits(is_odd).view(np.uint64).reshape(sets.n_rows, PARITY_WORDS)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        matrix.ravel().view(np.int64), matrix.shape[1]
    )
