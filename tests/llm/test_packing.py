"""Tests that sequence packing keeps every token exactly once and needs little padding."""

import itertools
import math
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest

from docketry.llm import packing
from docketry.llm.cutting_stock import (
    find_best_patterns,
    plan_cuts,
    plan_patterns,
    solve_relaxation,
)
from docketry.llm.encoding import Encoder, get_tokenizer_path
from docketry.runtime import create_small_df
from tests.llm.support import create_documents_df, reference_token_ids, sample_texts
from tests.support import collect_rows

VOCABULARY = "byte_bpe_50k.json"


def test_knapsack_finds_highest_value_patterns():
    lengths = np.array([3, 5, 7, 11])
    prices = np.array([0.1, -0.2, 0.31, 0.45])
    feasible = np.array(
        [p for p in itertools.product(range(8), repeat=4) if lengths @ p <= 23]
    )
    patterns = find_best_patterns(lengths, prices, 23)
    best_values = [
        (feasible[feasible[:, item] > 0] @ prices).max() for item in range(4)
    ]
    assert (
        patterns @ prices == pytest.approx(best_values)
        and (patterns @ lengths <= 23).all()
    )


def test_lp_relaxation_matches_textbook_optimum():
    # The example in Chvátal's "Linear Programming" (1983), whose optimum is 452.25 rolls.
    histogram = np.bincount([45, 36, 31, 14], [97, 610, 395, 211], 101).astype(int)
    assert solve_relaxation(histogram).repeats.sum() == pytest.approx(452.25, abs=0.05)
    assert plan_patterns(histogram).repeats.sum() == 453


@pytest.mark.parametrize("n_items", [1, 300, 10**11])
def test_patterns_cover_histogram_exactly_with_high_utilization(n_items):
    weights = np.exp(-np.log(np.arange(1, 257) / 50) ** 2 / 0.5)
    histogram = np.append(
        0, np.random.default_rng(0).multinomial(n_items, weights / weights.sum())
    )
    counts, repeats = plan_patterns(histogram)
    assert (repeats @ counts == histogram).all() and (
        counts @ np.arange(257) <= 256
    ).all()
    assert repeats.sum() <= 1.005 * math.ceil(histogram @ np.arange(257) / 256) + 1


def test_sequences_contain_every_token_exactly_once(spark):
    rows = [
        *enumerate(sample_texts(300)),
        (None, "no id"),
        (-1, "twice"),
        (-1, "twice"),
    ]
    encoder = Encoder(spark, get_tokenizer_path(VOCABULARY), end_id=1)
    pieces_df = packing.cut_documents(create_documents_df(spark, rows), encoder, 512)
    packed_df = packing.pack_pieces(pieces_df, 512, ["doc_id", "start"])
    sequences = collect_rows(
        packing.assemble_sequences(packed_df, 512, pad=b"\x07\x00")
    )

    actual = Counter()
    for _, n_tokens, doc_ids, starts, lengths, token_bytes in sequences:
        *parts, padding = np.split(
            np.frombuffer(token_bytes, "<u2"), np.cumsum(lengths)
        )
        actual.update(zip(doc_ids, starts, map(tuple, parts)))
        assert sum(lengths) == n_tokens and set(padding) <= {7}
        assert len(token_bytes) // 2 == (n_tokens if n_tokens.bit_count() == 1 else 512)
    encoded = [
        (doc_id, reference_token_ids(VOCABULARY, text, 1)) for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, start, tuple(ids[start : start + 512]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 512)
    )
    assert sorted(row[0] for row in sequences) == list(range(len(sequences)))
    assert sum(row[1] for row in sequences) > 0.99 * 512 * len(sequences)


@pytest.mark.parametrize("items", [{}, {33: 1}, {33: 1000, 31: 1000}, {64: 9, 16: 1}])
def test_no_cuts_are_planned_when_they_would_not_reduce_padding(items):
    histogram = np.array([items.get(length, 0) for length in range(65)])
    assert plan_cuts(histogram, plan_patterns(histogram), 0.02).tolist() == list(
        range(65)
    )


def test_documents_that_pack_poorly_are_recut_to_fill_sequences(spark):
    rows = [(n, "".join(f" {i % 10}" for i in range(66 + n % 45))) for n in range(400)]
    encoder = Encoder(spark, get_tokenizer_path(VOCABULARY), end_id=1)
    cut_documents = partial(
        packing.cut_documents, create_documents_df(spark, rows), encoder, 128
    )
    packed_df = packing.pack_pieces(
        cut_documents(), 128, ["doc_id", "start"], n_lengths=64, recut=cut_documents
    )
    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.start):
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id])
            and piece.offset + piece.length <= 128
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u2").tolist()
        sequence_lengths[piece.sequence_id] += piece.length
    assert tokens_by_doc == {
        doc_id: reference_token_ids(VOCABULARY, text, 1) for doc_id, text in rows
    }
    assert sequence_lengths.total() > 0.97 * 128 * len(sequence_lengths)


def test_skewed_lengths_are_packed_contiguously_and_in_order(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(packing, "_SLOTS_PER_BLOCK", 700)
    pieces_df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, 17, pmod(hash(id), 64) + 1) length"
    )
    placements = collect_rows(packing.pack_pieces(pieces_df, 64, ["id"]))
    sequences = defaultdict(list)
    for _, length, sequence_id, offset in placements:
        sequences[sequence_id] += range(offset, offset + length)
    assert all(
        sorted(positions) == list(range(len(positions)))[:64]
        for positions in sequences.values()
    )
    piece_ids, _, sequence_ids, _ = zip(*placements)
    assert (
        sorted(piece_ids) == list(range(9000))
        and np.corrcoef(piece_ids, sequence_ids)[0, 1] > 0.97
    )


def test_empty_input_returns_no_sequences_and_oversized_piece_raises(spark):
    encoder = Encoder(spark, get_tokenizer_path(VOCABULARY), end_id=1)
    pieces_df = packing.cut_documents(create_documents_df(spark, []), encoder, 64)
    packed_df = packing.pack_pieces(pieces_df, 64, ["doc_id"])
    assert packing.assemble_sequences(packed_df, 64, b"00").isEmpty()
    with pytest.raises(ValueError, match="from 1 to 64"):
        packing.pack_pieces(
            create_small_df(spark, [[65]], "length int"), 64, ["length"]
        )
