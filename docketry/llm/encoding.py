"""Text tokenization with a ``tokenizers`` vocabulary and a cache of frequent words."""

import hashlib
import json
import os
import unicodedata
from collections.abc import Callable
from functools import reduce
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from docketry.llm.batches import Ragged, to_utf8_bytes
from docketry.llm.words import followed_by

# Larger chunks contain more duplicate words, which saves cache lookups.
ENCODING_CHUNK_BYTES = 4 << 20

# Per-worker word cache: slot count, and bytes and token ids per slot. It uses about 75 MB.
_SLOTS = 3 << 19
_SLOT_BYTES = 24
_SLOT_IDS = 11
_WORDS_PER_CALL = 32

# Scripts from this code point onwards are mostly written without spaces.
_UNSPACED_SCRIPTS_START = 0x2E80
# Latin, Greek, Cyrillic, Hebrew and Arabic lie below this code point.
_COMMON_ALPHABETS_END = 0x800
# The symbols for space and line feed in a byte-level vocabulary.
_WHITESPACE_SYMBOLS = "ĠĊ"

# Tokenizer steps, by type or pattern, that process a run of letters one character at a time.
_CHARWISE_STEPS = (
    "NFC",
    "Lowercase",
    "ByteLevel",
    {"Regex": r"\s+"},
    {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
)

# Sample text with each kind of whitespace, to check that a tokenizer encodes words independently.
_PROBE_TEXT = "It's 12,\n\nthe  Café\t(a)  b \n c d\r\ne. "

_worker_cache: dict[str, "_WordCache"] = {}


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """A broadcast tokenizer for use in Spark tasks. Only the driver needs the tokenizer file.

    ``end_id`` is the only special token added; special tokens in the input are treated as ordinary
    text. Tokenizers whose output for a word depends on the preceding text are rejected.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition)
        self.end_id = end_id
        self.n_ids = max(end_id, *tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")
        words, _ = _split_into_words([_PROBE_TEXT.encode()])
        ids_by_word = Ragged.from_binary(
            _WordCache(tokenizer, self.dtype).ids(words), self.dtype
        )
        if (
            ids_by_word.values.tolist()
            != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"{path} does not encode the words of a text independently"
            )
        self._name = hashlib.sha256(f"{self.dtype}{definition}".encode()).hexdigest()
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text without truncation and append ``end_id``. Null is treated as empty."""
        if self._name not in _worker_cache:
            _worker_cache.clear()
            _worker_cache[self._name] = _WordCache(
                _load_tokenizer(self._definition.value), self.dtype
            )
        cache = _worker_cache[self._name]
        words, word_offsets = _split_into_words(
            to_utf8_bytes(texts), cache.parted_endings
        )
        dict_encoded = words.dictionary_encode()
        ids_by_word = cache.ids(dict_encoded.dictionary).take(dict_encoded.indices)
        ids = Ragged.from_binary(ids_by_word, self.dtype)
        offsets = ids.offsets[word_offsets]
        terminated_ids = np.insert(ids.values, offsets[1:], self.end_id)
        return Ragged(terminated_ids, offsets + np.arange(len(offsets)))


class _WordCache:
    """A direct-mapped cache of token ids for recently seen words, indexed by word hash."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        self._speller = _WordBatchEncoder(tokenizer, dtype)
        self.parted_endings = self._speller.simple.parted_endings()
        self._spellings = np.zeros((_SLOTS, _SLOT_BYTES // 8), np.uint64)
        self._ids = np.zeros((_SLOTS, _SLOT_IDS), dtype)
        self._n_ids = np.zeros(_SLOTS, np.uint8)
        self._was_used = np.zeros(_SLOTS, bool)

    def ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, packed as binary. Words must be non-empty."""
        word_bytes = Ragged.from_binary(words, np.uint8)
        # Each key ends with the word length, so padding and overlong words cannot cause false hits.
        keys = word_bytes.to_matrix(_SLOT_BYTES)
        keys[:, -1] = np.minimum(word_bytes.lengths, _SLOT_BYTES)
        keys = keys.view(np.uint64)
        slots = (reduce(followed_by, keys.T) % len(self._ids)).astype(np.int64)
        is_hit = (self._spellings.take(slots, axis=0) == keys).all(axis=1)

        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        hit_slots = slots[hits]
        cached_ids = Ragged.from_matrix(
            self._ids.take(hit_slots, axis=0), self._n_ids[hit_slots]
        )
        new_ids = self._speller.ids(words.take(misses))

        # Most new words never recur, so entries with a hit get a second chance before eviction.
        self._was_used[hit_slots] = True
        fits_slot = (word_bytes.lengths[misses] < _SLOT_BYTES) & (
            new_ids.lengths <= _SLOT_IDS
        )
        cacheable = np.flatnonzero(fits_slot & ~self._was_used[slots[misses]])
        self._was_used[slots[misses]] = False
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        self._spellings[target_slots] = keys[misses[cacheable[first_indices]]]
        self._ids[target_slots] = new_ids.to_matrix(_SLOT_IDS)[cacheable[first_indices]]
        self._n_ids[target_slots] = new_ids.lengths[cacheable[first_indices]]
        return _interleave_rows(is_hit, cached_ids, new_ids)


class _WordBatchEncoder:
    """Encodes words in batches to reduce the number of tokenizer calls.

    A word is "plain" if it is one separator followed by characters whose byte length does not
    depend on context. Plain words are concatenated for encoding, and their boundaries are recovered
    from token widths. This needs a byte-level vocabulary; otherwise words are encoded individually.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        self._tokenizer, self._dtype = tokenizer, dtype
        vocabulary = tokenizer.get_vocab()
        model = tokenizer.model
        suffix = getattr(model, "end_of_word_suffix", None) or ""
        self._widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._widths[list(vocabulary.values())] = [
            len(token.removesuffix(suffix).lstrip(_WHITESPACE_SYMBOLS))
            for token in vocabulary
        ]
        self._is_steady = np.zeros(_UNSPACED_SCRIPTS_START + 1, bool)
        subword_prefix = getattr(model, "continuing_subword_prefix", None)
        if "ByteLevel" in repr(tokenizer.pre_tokenizer) and not subword_prefix:
            normalize = getattr(tokenizer.normalizer, "normalize_str", str)
            self._is_steady[:-1] = [
                _is_steady(chr(n), normalize) for n in range(_UNSPACED_SCRIPTS_START)
            ]
        self.simple = _SimpleWordEncoder(tokenizer, self._is_steady)

    def ids(self, words: pa.Array) -> Ragged:
        """Return the token ids of each word. Words must be non-empty."""
        is_simple = self.simple.holds(_to_code_points(words))
        simple_words = words.filter(is_simple)
        simple_ids = self._together(
            simple_words,
            self.simple.pieces(_to_code_points(simple_words)),
            self.simple.model,
        )
        other_ids = self._in_full(words.filter(~is_simple))
        return Ragged.from_binary(
            _interleave_rows(is_simple, simple_ids, other_ids), self._dtype
        )

    def _in_full(self, words: pa.Array) -> Ragged:
        is_plain = self._is_plain(_to_code_points(words))
        plain_words = words.filter(is_plain)
        plain_ids = self._together(
            plain_words, Ragged.from_binary(plain_words, np.uint8), self._tokenizer
        )
        other_ids = self._alone(words.filter(~is_plain))
        return Ragged.from_binary(
            _interleave_rows(is_plain, plain_ids, other_ids), self._dtype
        )

    def _is_plain(self, words: Ragged) -> np.ndarray:
        code_points = words.values
        starts = words.offsets[:-1]
        is_valid = self._is_steady.take(code_points, mode="clip")
        is_valid[starts] = np.isin(code_points[starts], [ord(" "), ord("\n")]) & (
            words.lengths > 1
        )
        return np.logical_and.reduceat(is_valid, starts)

    def _together(
        self, words: pa.Array, input_bytes: Ragged, tokenizer: Tokenizer
    ) -> Ragged:
        batch_offsets = np.append(
            input_bytes.offsets[:-1:_WORDS_PER_CALL], input_bytes.offsets[-1]
        )
        ids = self._encode(Ragged(input_bytes.values, batch_offsets), tokenizer).values
        token_starts = np.append(0, np.cumsum(self._widths.take(ids)))
        word_starts = Ragged.from_binary(words, np.uint8).offsets - np.arange(
            len(words) + 1
        )
        if token_starts[-1] != word_starts[-1]:
            return self._alone(words)
        return Ragged(ids, np.searchsorted(token_starts, word_starts))

    def _alone(self, words: pa.Array) -> Ragged:
        return self._encode(Ragged.from_binary(words, np.uint8), self._tokenizer)

    def _encode(self, texts: Ragged, tokenizer: Tokenizer) -> Ragged:
        data = texts.values.tobytes()
        encode = tokenizer.encode_batch_fast
        id_lists = [
            encode([data[start:end].decode()], add_special_tokens=False)[0].ids
            for start, end in pairwise(texts.offsets.tolist())
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), self._dtype)
        return Ragged.of_lengths(ids, np.array(list(map(len, id_lists)), int))


class _SimpleWordEncoder:
    """Fast path for "simple" words: plain words of a space, letters and at most one trailing symbol.

    Normalizing and pre-tokenizing a word costs as much as tokenizing it. Here both are precomputed
    per character, and the resulting ``pieces`` go directly to the tokenizer's ``model``. The fast
    path is disabled if the tokenizer has non-special added tokens or a step that may span characters.
    """

    def __init__(self, tokenizer: Tokenizer, is_stable: np.ndarray):
        self.model = Tokenizer(tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._is_letter, self._may_close = np.zeros((2, len(is_stable)), bool)
        char_forms = [""] * len(is_stable)
        normalize = getattr(tokenizer.normalizer, "normalize_str", str)

        def pre_tokenize(text: str) -> str:
            pieces = tokenizer.pre_tokenizer.pre_tokenize_str(normalize(text))
            return "".join(f" {piece}" for piece, _ in pieces)

        if is_stable.any() and _is_charwise(tokenizer):
            char_forms[ord(" ")] = sep = pre_tokenize(" a").removesuffix("a")
            for code in np.flatnonzero(is_stable[:_COMMON_ALPHABETS_END]).tolist():
                char = chr(code)
                form = pre_tokenize(char)[1:]
                if (
                    pre_tokenize(f" {char}a{char}{char} a")
                    == f"{sep}{form}a{form}{form}{sep}a"
                ):
                    char_forms[code], self._is_letter[code], self._may_close[code] = (
                        form,
                        True,
                        True,
                    )
                elif pre_tokenize(f" a{char} a") == f"{sep}a {form}{sep}a":
                    char_forms[code], self._may_close[code] = f" {form}", True
        self._spellings = pa.array(char_forms, pa.large_string())

    def holds(self, words: Ragged) -> np.ndarray:
        """Return whether each word, given as code points, qualifies for the fast path."""
        code_points = words.values
        starts = words.offsets[:-1]
        is_valid = self._is_letter.take(code_points, mode="clip")
        ends = words.offsets[1:] - 1
        is_valid[ends] |= self._may_close.take(code_points[ends], mode="clip") & (
            words.lengths > 2
        )
        is_valid[starts] = (code_points[starts] == ord(" ")) & (words.lengths > 1)
        return np.logical_and.reduceat(is_valid, starts)

    def parted_endings(self) -> np.ndarray:
        """Return a byte-pair mask of ASCII letters followed by a symbol that is always split off."""
        is_letter = self._is_letter[:128]
        is_symbol = (self._may_close & ~self._is_letter)[:128]
        return np.pad(np.outer(is_letter, is_symbol), (0, 128))

    def pieces(self, words: Ragged) -> Ragged:
        """Return the pre-tokenized bytes of each simple word, with a space before each piece."""
        bytes_by_char = Ragged.from_binary(self._spellings.take(words.values), np.uint8)
        return Ragged(bytes_by_char.values, bytes_by_char.offsets[words.offsets])


def _to_code_points(words: pa.Array) -> Ragged:
    """Decode each word into Unicode code points."""
    text = Ragged.from_binary(words, np.uint8).values.tobytes().decode()
    lengths = pc.utf8_length(words.cast(pa.large_string())).to_numpy()
    return Ragged.of_lengths(np.frombuffer(text.encode("utf-32-le"), "<u4"), lengths)


def _is_charwise(tokenizer: Tokenizer) -> bool:
    definition, steps = json.loads(tokenizer.to_str()), []
    for stage, steps_key in ("normalizer", "normalizers"), (
        "pre_tokenizer",
        "pretokenizers",
    ):
        if step := definition[stage]:
            steps += step.get(steps_key, [step])
    all_charwise = all(
        step.get("pattern", step["type"]) in _CHARWISE_STEPS for step in steps
    )
    return all_charwise and all(
        token["special"] for token in definition["added_tokens"]
    )


def _interleave_rows(mask: np.ndarray, first: Ragged, second: Ragged) -> pa.Array:
    """Merge rows into a binary array, from ``first`` where ``mask`` is true, else ``second``."""
    indices = np.where(mask, np.cumsum(mask), first.n_rows + np.cumsum(~mask)) - 1
    return pa.concat_arrays([first.to_binary(), second.to_binary()]).take(indices)


def _is_steady(char: str, normalize: Callable[[str], str]) -> bool:
    """Check that a character is visible, never composes, and keeps its byte length if normalized."""
    is_visible = unicodedata.category(char)[0] in "LNPS"
    if not is_visible or unicodedata.name(char, "").startswith("HANGUL"):
        return False
    normalized = normalize(char)
    return " " not in normalized and len(normalized.encode()) == len(char.encode())


def _load_tokenizer(definition: str) -> Tokenizer:
    # A Spark task has one core, so the library does not need a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _split_into_words(
    texts: list[bytes], suffix_split_mask: np.ndarray | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Return the words, including leading whitespace, and the word offset of each text.

    Splits at a space or line feed unless the preceding character may also be whitespace. Also
    splits between a word's last two bytes if ``suffix_split_mask`` flags that pair, so that the
    word is cached once regardless of its trailing symbol.
    """
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    text_starts = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # In UTF-8, all non-ASCII whitespace has one of these as its second-to-last byte.
    for byte in (0xC2, 0x9A, 0x80, 0x81):
        is_boundary[2:-1] &= data[:-2] != byte
    is_boundary[text_starts] = True
    if suffix_split_mask is not None:
        suffix_starts = np.flatnonzero(is_boundary[2:])
        pairs = data.take(suffix_starts).astype(np.uint16) << 8 | data[1:].take(
            suffix_starts
        )
        is_boundary[suffix_starts.compress(suffix_split_mask.take(pairs)) + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(data, boundaries).to_binary(), np.searchsorted(
        boundaries, text_starts
    )
