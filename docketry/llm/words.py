"""Vectorised 64-bit hashing of words and word shingles over batches of texts."""

import string

import numpy as np

from docketry.llm.batches import Ragged, counting

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    return values ^ (values >> 31)


def followed_by(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    return mix64(first * _GOLDEN + second)


class Words:
    """Word tokens for a batch of UTF-8 texts, with ASCII letters lowercased.

    Texts are split on ASCII whitespace and on any ASCII character in ``separators``.
    """

    def __init__(self, texts: list[bytes], separators: str = ""):
        delimiters = string.whitespace + separators
        translation_table = bytes.maketrans(
            (string.ascii_uppercase + delimiters).encode(),
            (string.ascii_lowercase + " " * len(delimiters)).encode(),
        )
        joined = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(joined, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self._eight_bytes_at = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
        self.n_bytes: np.ndarray = boundaries[1::2] - self._starts
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.offsets: np.ndarray = np.searchsorted(self._starts, text_starts)

    def hashes(self) -> Ragged:
        """Return the hash of each full word, grouped by text."""
        hashes = self.stems(8)
        long_indices = np.flatnonzero(self.n_bytes > 8)
        n_extra_chunks = (self.n_bytes[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, n_extra_chunks)
        chunk_offsets = 8 * (counting(n_extra_chunks) + 1)
        chunks = self._read(
            self._starts[word_indices] + chunk_offsets,
            self.n_bytes[word_indices] - chunk_offsets,
        )
        np.add.at(
            hashes, word_indices, followed_by(chunk_offsets.view(np.uint64), chunks)
        )
        return Ragged(followed_by(self.n_bytes.view(np.uint64), hashes), self.offsets)

    def stems(self, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` bytes (at most eight) of each word."""
        return mix64(self._read(self._starts, np.minimum(self.n_bytes, n_bytes)))

    def _read(self, starts: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        return self._eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]


def hash_shingles(word_hashes: Ragged, width: int) -> Ragged:
    """Hash each shingle of ``width`` consecutive words.

    A text with fewer than ``width`` words yields one padded shingle; an empty text yields none.
    """
    lengths = word_hashes.lengths
    is_short = (lengths > 0) & (lengths < width)
    padding = np.where(is_short, width - lengths, 0)
    padded = Ragged.of_lengths(
        np.insert(word_hashes.values, np.repeat(word_hashes.offsets[1:], padding), 0),
        lengths + padding,
    )
    hashes = padded.values
    for step in range(1, width):
        hashes = followed_by(hashes[:-1], padded.values[step:])
    counts = np.maximum(padded.lengths - width + 1, 0)
    shingle_starts = np.repeat(padded.offsets[:-1], counts) + counting(counts)
    return Ragged.of_lengths(hashes[shingle_starts], counts)


def to_sorted_sets(rows: Ragged) -> Ragged:
    """Return the distinct values of each row in ascending order."""
    values = rows.values.copy()
    bounds = rows.offsets.tolist()
    for start, end in zip(bounds, bounds[1:]):
        values[start:end].sort()
    is_first_occurrence = np.ones(len(values) + 1, bool)
    is_first_occurrence[1:-1] = values[1:] != values[:-1]
    is_first_occurrence[rows.offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return Ragged(
        values[distinct_indices], np.searchsorted(distinct_indices, rows.offsets)
    )
