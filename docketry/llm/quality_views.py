"""Feature extraction for the quality model's two disjoint views: content and metadata."""

import string
import zlib

import numpy as np
import pyarrow as pa
import zstandard

from docketry.llm.batches import Ragged, iter_chunk_slices, to_utf8_bytes
from docketry.llm.words import Words, to_sorted_sets, hash_shingles

# ASCII character classes. All remaining ASCII characters form one additional class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_WORD_BUCKETS = 64
_SOURCE_BUCKETS = 32
_LANGUAGE_BUCKETS = 16

CONTENT_WIDTH = _N_CHAR_CLASSES**2 + _WORD_BUCKETS + 5
METADATA_WIDTH = _SOURCE_BUCKETS + _LANGUAGE_BUCKETS + 3 * 8 + 1


def _classify_byte(byte: int) -> int:
    """Return a byte's class. Non-ASCII counts as lowercase so no script is mistaken for noise."""
    matches = (
        class_id for class_id, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars
    )
    return next(matches, len(_CHAR_CLASSES)) if byte < 128 else 0


_CHAR_CLASS_BY_BYTE = bytes(map(_classify_byte, range(256)))


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Extract character-class bigram, bag-of-words and repetition features from each full text."""
    return np.vstack(
        [
            _compute_content_features(to_utf8_bytes(texts[span]))
            for span in iter_chunk_slices(texts)
        ],
        dtype=np.float32,
    )


def extract_metadata_features(
    texts: pa.Array, sources: pa.Array, languages: pa.Array
) -> np.ndarray:
    """Extract crawl metadata features: source, language, size, line length, compression ratio."""
    compressor = zstandard.ZstdCompressor(level=1)
    stats = []
    for text in (
        text for span in iter_chunk_slices(texts) for text in to_utf8_bytes(texts[span])
    ):
        stats.append(
            (len(text) + 1, text.count(b"\n") + 1, len(compressor.compress(text)))
        )
    n_bytes, n_lines, n_compressed_bytes = np.array(stats).T
    features = [
        _one_hot(sources, _SOURCE_BUCKETS),
        _one_hot(languages, _LANGUAGE_BUCKETS),
        _ramp_encode(np.log2(n_bytes) / 16),
        _ramp_encode(np.log2(n_bytes / n_lines) / 12),
        _ramp_encode(n_compressed_bytes / n_bytes),
        np.ones((len(texts), 1)),
    ]
    return np.hstack(features, dtype=np.float32)


def _compute_content_features(texts: list[bytes]) -> np.ndarray:
    """Return square roots of relative frequencies, which lie in [0, 1] for any text length."""
    bigram_counts = np.zeros((len(texts), _N_CHAR_CLASSES**2))
    for row, text in enumerate(texts):
        classes = np.frombuffer(
            (b" %b " % text).translate(_CHAR_CLASS_BY_BYTE), np.uint8
        )
        bigram_counts[row] = np.bincount(
            classes[:-1] * _N_CHAR_CLASSES + classes[1:], minlength=_N_CHAR_CLASSES**2
        )

    words = Words(texts)
    hashes = words.hashes()
    buckets = hashes.owners * _WORD_BUCKETS + (hashes.values % _WORD_BUCKETS).astype(
        np.int64
    )
    word_counts = np.bincount(buckets, minlength=len(texts) * _WORD_BUCKETS).reshape(
        len(texts), -1
    )
    repeats_previous = np.ones(len(hashes.values) + 1, bool)
    repeats_previous[1:-1] = hashes.values[1:] == hashes.values[:-1]
    repeats_previous[hashes.offsets] = False
    counts = [
        word_counts,
        hashes.sums(repeats_previous[:-1]),
        hashes.sums(words.n_bytes == 1),
        _count_repeats(hashes),
        _count_repeats(hash_shingles(hashes, 3)),
    ]
    frequencies = [
        bigram_counts / bigram_counts.sum(axis=1, keepdims=True),
        np.column_stack(counts) / np.maximum(hashes.lengths, 1)[:, None],
        np.ones(len(texts)),
    ]
    return np.sqrt(np.column_stack(frequencies))


def _count_repeats(rows: Ragged) -> np.ndarray:
    return rows.lengths - to_sorted_sets(rows).lengths


def _one_hot(categories: pa.Array, n_buckets: int) -> np.ndarray:
    return np.eye(n_buckets)[
        [zlib.crc32(name) % n_buckets for name in to_utf8_bytes(categories)]
    ]


def _ramp_encode(values: np.ndarray) -> np.ndarray:
    """Apply piecewise linear encoding over eight equal-width bins spanning [0, 1]."""
    return np.clip(8 * values[:, None] - np.arange(8), 0, 1)
