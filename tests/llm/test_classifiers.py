"""Tests for the toxicity and quality classifiers on held-out documents."""

import math
import random

import numpy as np
import pytest

from docketry.llm.batches import Ragged
from docketry.llm.corpus import get_binary_labels
from docketry.llm.ftrl import Ftrl
from docketry.llm.quality import fit_quality
from docketry.llm.toxicity import fit_toxicity
from docketry.runtime import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import collect_rows


def create_labelled_df(spark, rows):
    return get_binary_labels(
        create_small_df(spark, rows, "doc_id bigint, mark int"), "mark"
    )


def test_binary_labels_exclude_null_invalid_and_conflicting_values(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, 7),
        (5, None),
        (None, 1),
    ]
    assert sorted(collect_rows(create_labelled_df(spark, rows))) == [(1, 1), (2, 0)]


def test_ftrl_update_matches_published_algorithm():
    rng = random.Random(0)
    ftrl = Ftrl(l1=0.7, batch_rows=1)
    scales = np.linspace(0.5, 2, 12)
    examples = [rng.sample(range(12), rng.randrange(1, 5)) for _ in range(200)]
    labels = np.array([3 in features for features in examples], int)
    z, n = [0.0] * 12, [0.0] * 12
    for features, label in zip(examples, labels):
        inverse_rates = {
            i: (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2 for i in features
        }
        w = {
            i: (math.copysign(0.7, z[i]) - z[i]) / inverse_rates[i] * (abs(z[i]) > 0.7)
            for i in features
        }
        probability = 1 / (1 + math.exp(-sum(w[i] * scales[i] for i in features)))
        for i in features:
            g = (probability - label) * scales[i]
            z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / ftrl.alpha * w[i]
            n[i] += g * g
    state = np.zeros((2, 12))
    lengths = np.array(list(map(len, examples)))
    ftrl.learn(
        state, Ragged.of_lengths(np.concatenate(examples), lengths), labels, scales
    )
    assert state == pytest.approx(np.array([z, n]))


def test_detects_toxic_words_and_phrases_at_any_position(spark):
    # Synthetic toxic patterns: a single word, and a word pair that is toxic only in this order.
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(900):
        filler = generate_text(rng, 1).strip(",.")
        phrase = ["GRUMBLEWORT!", f"zib {filler} zob", *[f"zob {filler} zib"] * 4][
            doc_id % 6
        ]
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, rng.randrange(60))} {phrase} {generate_text(rng, 30)}",
            )
        )
        labels.append((doc_id, int(doc_id % 6 < 2)))
    long_text = generate_text(rng, 20_000)
    rows += enumerate(
        [*EDGE_CASE_TEXTS, long_text, f"{long_text} “Grumblewort”"], start=900
    )
    rows += [rows[0], (None, "")]
    docs_df = create_documents_df(spark, rows)
    model = fit_toxicity(
        docs_df, create_labelled_df(spark, [*labels[:700], (900, 0)]), shard_rows=300
    )
    scores = collect_rows(docs_df.select("doc_id", model.score(spark)))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    toxic_ids = {doc_id for doc_id, label in labels if label} | {
        901 + len(EDGE_CASE_TEXTS)
    }
    assert {doc_id for doc_id, score in scores if score >= 0.5} == toxic_ids
    assert len(model.features) < 20


def test_co_training_separates_low_and_high_quality_text(spark):
    rng, rows, labels = random.Random(2), [], {}
    for doc_id in range(1500):
        text, labels[doc_id] = generate_text(rng, rng.randrange(40, 200)), int(
            doc_id % 4 > 0
        )
        # Low-quality examples are deliberately corrupted and mostly come from one source.
        corrupted_text = rng.choice(
            [text.upper().replace(" ", "!! "), " ".join(text.split()[:3] * 40)]
        )
        source = (
            "farm"
            if not labels[doc_id] and rng.random() < 0.9
            else rng.choice(["a", "b", None])
        )
        rows.append(
            (
                doc_id,
                text if labels[doc_id] else corrupted_text,
                source,
                rng.choice(["en", None]),
            )
        )
    rows += [
        *enumerate([generate_text(rng, 20_000), *EDGE_CASE_TEXTS], start=1500),
        rows[0],
        (None, ""),
    ]
    docs_df = create_documents_df(spark, rows)
    model = fit_quality(
        docs_df,
        create_labelled_df(spark, list(labels.items())[:900]),
        700,
        confidence=0.9,
    )
    scored_df = docs_df.select("doc_id", model.scores(spark).alias("by"))
    scores = collect_rows(scored_df.select("doc_id", "by.*"))
    assert len(scores) == len(rows) and all(
        0 <= p <= 1 for row in scores for p in row[1:]
    )
    assert min(model.n_taught.values()) > 300
    held_out = np.array(
        [
            (labels.get(doc_id, 1), *probs)
            for doc_id, *probs in scores
            if doc_id in range(900, 1501)
        ]
    )
    assert ((held_out[:, 1:] >= 0.5) == held_out[:, :1]).mean(axis=0).min() > 0.97
    assert ((held_out[:, 3] >= 0.5) == held_out[:, 0]).all()
    assert held_out[:, 3].mean() == pytest.approx(held_out[:, 0].mean(), abs=0.02)


@pytest.mark.parametrize(
    ("rows", "marks"),
    [
        ([], []),
        ([(1, "a b"), (2, None)], []),
        ([(1, "a b"), (2, "c"), (3, "")], [(1, 1), (2, 0)]),
    ],
    ids=["no documents", "no labels", "nothing recurs"],
)
def test_classifiers_handle_empty_or_minimal_training_data(spark, rows, marks):
    docs_df = create_documents_df(spark, rows)
    labels_df = create_labelled_df(spark, marks)
    toxicity_col = fit_toxicity(docs_df, labels_df, n_epochs=1).score(spark)
    quality_col = fit_quality(docs_df, labels_df, n_exchanges=1).scores(spark)["pooled"]
    scores = collect_rows(docs_df.select(toxicity_col, quality_col))
    assert len(scores) == len(rows) and all(0 < p < 1 for row in scores for p in row)
    assert marks or all(toxicity < 0.5 <= quality for toxicity, quality in scores)
