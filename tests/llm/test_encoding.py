"""Tests that batched hashing and encoding match processing each text individually."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from docketry.llm import encoding
from docketry.llm.batches import Ragged, iter_chunk_slices, to_utf8_bytes
from docketry.llm.encoding import Encoder, get_tokenizer_path
from docketry.llm.words import Words
from tests.llm.support import reference_token_ids, sample_texts, split_words

_WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000"
_TEXT_FRAGMENTS = [
    *_WHITESPACE_CHARS,
    *"\u0301\0aAzé'1.😀ΣİﬁȺẞ\u212a\u1100\u1161“Ġ",
    "'s",
    "abcdefgh",
]
texts_strategy = st.lists(
    st.none() | st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join), min_size=1
)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)


def rows(ragged: Ragged) -> list[list[int]]:
    return [row.tolist() for row in np.split(ragged.values, ragged.offsets[1:-1])]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def named_encoder(spark, request):
    return request.param, Encoder(spark, get_tokenizer_path(request.param), end_id=2)


@deterministic_settings
@given(texts_strategy)
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes = rows(Words(to_utf8_bytes(pa.array(texts, pa.string()))).hashes())
    assert list(map(len, hashes)) == [len(split_words(text)) for text in texts]
    pairs = {
        pair for text, row in zip(texts, hashes) for pair in zip(split_words(text), row)
    }
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


@deterministic_settings
@given(some=texts_strategy)
def test_per_word_encoding_matches_whole_text_encoding(named_encoder, some):
    name, encoder = named_encoder
    actual = rows(encoder.encode(pa.array(some, pa.string())))
    assert actual == [reference_token_ids(name, text, 2) for text in some]


def test_full_word_cache_does_not_change_token_ids(named_encoder, monkeypatch):
    monkeypatch.setattr(encoding, "_SLOTS", 50)
    monkeypatch.setattr(encoding, "_worker_cache", {})
    (name, encoder), texts = named_encoder, sample_texts(30)
    column = pa.array(texts)
    actual = [
        row
        for chunk in iter_chunk_slices(column, 2000)
        for row in rows(encoder.encode(column[chunk]))
    ]
    assert actual == [reference_token_ids(name, text, 2) for text in texts]


def test_word_is_encoded_once_regardless_of_trailing_punctuation(
    named_encoder, monkeypatch
):
    (name, encoder), original_ids_method, encoded_words = (
        named_encoder,
        encoding._WordBatchEncoder.ids,
        [],
    )

    def record_and_encode(batch_encoder, words):
        encoded_words.extend(words.to_pylist())
        return original_ids_method(batch_encoder, words)

    monkeypatch.setattr(encoding._WordBatchEncoder, "ids", record_and_encode)
    monkeypatch.setattr(encoding, "_worker_cache", {})
    text = "A docket, docket. docket! docket"
    assert rows(encoder.encode(pa.array([text]))) == [
        reference_token_ids(name, text, 2)
    ]
    assert [word for word in encoded_words if b"docket" in word] == [b" docket"]


def test_characters_encode_correctly_at_any_position_in_word(named_encoder):
    name, encoder = named_encoder
    texts = [
        f"a {c} {c}{c} {c}Ab a{c}b Ab{c} é{c} a{c}. it'{c} 1{c}"
        for c in map(chr, range(2400))
    ]
    assert rows(encoder.encode(pa.array(texts))) == [
        reference_token_ids(name, text, 2) for text in texts
    ]


@pytest.mark.parametrize("change", ["replaced letters", "added word"])
def test_supports_multi_character_normalizers_and_added_tokens(spark, tmp_path, change):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    if change == "added word":
        tokenizer.add_tokens(["graph."])
    else:
        tokenizer.normalizer = normalizers.Replace("ph", "ff")
    tokenizer.save(str(tmp_path / "other.json"))
    encoder = Encoder(spark, str(tmp_path / "other.json"), end_id=2)
    text = "A photograph. A phone"
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert rows(encoder.encode(pa.array([text]))) == [[*expected, 2]]


def test_supports_non_byte_level_vocabulary(spark, tmp_path):
    tokenizer = Tokenizer(models.WordPiece({"[UNK]": 0, "a": 1, "##b": 2, "é": 3}))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "pieces.json"))
    encoder = Encoder(spark, str(tmp_path / "pieces.json"), end_id=4)
    assert rows(encoder.encode(pa.array(["a abb unknown éb"]))) == [
        [1, 1, 2, 2, 0, 3, 2, 4]
    ]


def test_rejects_tokenizer_with_cross_word_dependencies(spark, tmp_path):
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["normalizer"] = {"type": "Prepend", "prepend": "_"}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        Encoder(spark, str(tmp_path / "other.json"), end_id=0)
