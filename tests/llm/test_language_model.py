"""Tests for language model causality, normalization and gradients, and for unigram scoring."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketry.llm import attention, language_model
from docketry.llm.attention import Network, NetworkShape, TokenTree, iter_window_batches
from docketry.llm.batches import Ragged
from docketry.llm.encoding import Encoder, get_tokenizer_path
from docketry.llm.language_model import EncodedCorpus
from docketry.llm.unigrams import compute_unigram_scores
from tests.llm.support import (
    create_documents_df,
    reference_token_ids,
    sample_texts,
    split_words,
)
from tests.support import collect_rows

VOCABULARY = "word_bpe_49k.json"
VOCAB_SIZE = 1500


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    network = Network(
        NetworkShape(width=8, context=6),
        TokenTree(rng.zipf(1.5, VOCAB_SIZE).clip(max=9999)),
    )
    network.parameters += rng.normal(0, 0.3, network.parameters.shape)
    return network


def make_batch(*docs, overlap=2):
    token_ids = Ragged.of_lengths(np.concatenate(docs), np.array(list(map(len, docs))))
    [batch] = iter_window_batches(token_ids, 6, overlap, iter([10**6]))
    return batch


@pytest.mark.parametrize("overlap", [0, 2, 5])
def test_windows_score_each_token_once_with_preceding_context(overlap):
    docs = [[*range(100 * n + 1, 100 * n + n), 0] for n in range(1, 20)]
    batch = make_batch(*docs, overlap=overlap)
    assert batch.targets.tolist() == [token for doc in docs for token in doc]
    assert batch.inputs.ravel()[batch.scored].tolist() == [0, *batch.targets[:-1]]
    assert np.bincount(batch.owners).tolist() == list(map(len, docs))
    token_positions = np.concatenate([range(len(doc)) for doc in docs])
    assert (batch.scored % 6 >= np.minimum(token_positions, overlap)).all()


def test_next_token_distribution_is_normalized_and_causal(network):
    batch = make_batch(*([5, 9, token, 0] for token in range(VOCAB_SIZE)))
    log_probs = network.log_chances(batch).reshape(VOCAB_SIZE, 4)
    assert np.exp(log_probs[:, 2]).sum() == pytest.approx(1, abs=1e-4)
    assert np.ptp(log_probs[:, :2], axis=0).max() < 1e-4
    assert (
        abs(network.log_chances(make_batch([6, 9, 7, 0]))[2] - log_probs[7, 2]) > 1e-3
    )


def test_approximate_exp_keeps_scores_and_gradients_within_tolerance(
    network, monkeypatch
):
    batch = make_batch(
        np.append(np.random.default_rng(1).integers(VOCAB_SIZE, size=500), 0)
    )
    log_probs = network.log_chances(batch)
    gradients = network.gradients(batch)
    monkeypatch.setattr(attention, "_exp", np.exp)
    assert log_probs.sum() == pytest.approx(network.log_chances(batch).sum(), rel=1e-3)
    for (_, approx_grad), (_, exact_grad) in zip(
        gradients, network.gradients(batch), strict=True
    ):
        assert np.linalg.norm(approx_grad - exact_grad) < 0.05 * np.linalg.norm(
            exact_grad
        )


def test_scores_are_independent_of_other_windows_in_batch(network):
    doc = Ragged.of_lengths(np.arange(40)[::-1], np.array([40]))
    per_window_scores = [
        network.log_chances(batch)
        for batch in iter_window_batches(doc, 6, 2, iter([1] * 10))
    ]
    batched_scores = network.log_chances(make_batch(doc.values))
    assert np.concatenate(per_window_scores) == pytest.approx(batched_scores, abs=1e-4)


def test_gradients_match_finite_differences(network, monkeypatch):
    monkeypatch.setattr(attention, "_exp", np.exp)
    rng = np.random.default_rng(1)
    batch = make_batch(
        *(np.append(rng.integers(VOCAB_SIZE, size=n), 0) for n in (0, 4, 30))
    )
    for weights, (row_indices, gradient) in zip(
        network.weights, network.gradients(batch), strict=True
    ):
        perturbation = 0.01 * gradient / np.linalg.norm(gradient)
        losses = []
        for step in (1, -2, 1):
            weights[row_indices] += step * perturbation
            losses.append(-network.log_chances(batch).sum())
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(
            np.linalg.norm(gradient), rel=0.01
        )


def test_scoring_peak_memory_per_token_is_bounded():
    network = Network(NetworkShape(), TokenTree(np.ones(16)))
    n_tokens = 1 << 16
    doc = Ragged.of_lengths(np.arange(n_tokens) % 16, np.array([n_tokens]))
    [batch] = iter_window_batches(doc, network.shape.context, 0, iter([n_tokens]))
    tracemalloc.start()
    try:
        network.log_chances(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * n_tokens * network.weights.embeddings[0].nbytes


@pytest.mark.parametrize("few", [1, 1000])
def test_batched_node_multiplication_preserves_scores_and_gradients(
    network, monkeypatch, few
):
    batch = make_batch(
        np.append(np.random.default_rng(1).zipf(1.2, 500) % VOCAB_SIZE, 0)
    )
    log_probs = network.log_chances(batch)
    gradients = network.gradients(batch)
    monkeypatch.setattr(attention, "_FEW_VISITORS", few)
    assert network.log_chances(batch, network.vectors()) == pytest.approx(
        log_probs, abs=1e-4
    )
    for weights, expected, actual in zip(
        network.weights, gradients, network.gradients(batch)
    ):
        difference = np.zeros_like(weights)
        difference[expected[0]] += expected[1]
        difference[actual[0]] -= actual[1]
        assert np.abs(difference).max() < 1e-3


def test_model_learns_to_use_context_from_training_split_only(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_MIN_TASK_TOKENS", 150_000)
    rng = random.Random(0)
    word_pairs = {"red": "sun", "blue": "sea", "green": "tree", "white": "snow"}

    def generate_document(answers: list[str], n_lines: int) -> str:
        """Generate lines whose first word determines the third, which only attention can learn."""
        lines = [f"{word} the {answer}" for word, answer in zip(word_pairs, answers)]
        return "\n".join(rng.choices(lines, k=n_lines))

    correct = list(word_pairs.values())
    incorrect = list(word_pairs.values())[::-1]
    rows = [(i, generate_document(correct, 500)) for i in range(600)]
    rows += [(-i, generate_document(incorrect, 500)) for i in range(100, 700)]
    rows += [
        (-1, generate_document(correct, 200)),
        (-2, generate_document(incorrect, 200)),
        *zip(range(-50, -2), sample_texts(5)),
    ]
    encoder = Encoder(spark, get_tokenizer_path(VOCABULARY), end_id=49_407)
    corpus = EncodedCorpus(
        create_documents_df(spark, rows), encoder, F.col("doc_id") < 0
    )
    actual = {
        doc_id: (n_tokens, score)
        for doc_id, n_tokens, score in collect_rows(corpus.score(corpus.fit()))
    }
    assert all(
        actual[doc_id][0] == len(reference_token_ids(VOCABULARY, text, 0))
        for doc_id, text in rows[1200:]
    )
    assert all(-math.inf < score < 0 for _, score in actual.values()) and len(
        actual
    ) == len(rows)
    assert actual[-1][1] > 1.5 * 200 * math.log10(1 / 4) > 0.75 * actual[-2][1]
    assert actual[-36] == pytest.approx(actual[-37])


@pytest.mark.parametrize("max_broadcast", [0, 50, 10**6])
def test_unigram_scores_match_reference(spark, max_broadcast):
    rows = [*enumerate(sample_texts(60)), (-5, "said twice"), (-5, "said twice")]
    doc_tokens = {doc_id: [] for doc_id, _ in rows}
    for doc_id, text in rows:
        doc_tokens[doc_id] += [*split_words(text), None]
    train_counts = Counter(
        token for doc_id in doc_tokens if doc_id % 3 for token in doc_tokens[doc_id]
    )
    actual = collect_rows(
        compute_unigram_scores(
            create_documents_df(spark, rows), F.col("doc_id") % 3 == 0, max_broadcast
        )
    )
    assert sorted(row[0] for row in actual) == sorted(doc_tokens)
    for doc_id, *metrics in actual:
        counts, total = [
            train_counts[token] for token in doc_tokens[doc_id]
        ], train_counts.total()
        score = sum(
            math.log10((c + 1) / (total + len(train_counts) + 1)) for c in counts
        )
        assert metrics == [
            len(counts),
            np.count_nonzero(counts),
            total,
            pytest.approx(score, 1e-11),
        ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None)]], ids=["no documents", "all held out"]
)
def test_token_distribution_is_uniform_without_training_data(spark, rows):
    docs_df = create_documents_df(spark, rows)
    encoder = Encoder(spark, get_tokenizer_path(VOCABULARY), end_id=0)
    corpus = EncodedCorpus(docs_df, encoder, F.lit(True))
    uniform_log_prob = -math.log10(encoder.n_ids)
    assert collect_rows(corpus.score(corpus.fit())) == [
        (None, 1, pytest.approx(uniform_log_prob))
    ] * len(rows)
    assert collect_rows(compute_unigram_scores(docs_df, F.lit(True))) == [
        (None, 1, 0, 0, 0)
    ] * len(rows)
