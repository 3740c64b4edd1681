"""Classify document quality using co-training (Blum and Mitchell, 1998).

One logistic classifier uses content features and the other uses only page metadata. In each round,
both score every unlabelled document, and each passes its most confident predictions to the other as
pseudo-labels. Both are calibrated on held-out labels, and their log-odds are blended.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.llm.algebra import invert_matrix, sigmoid
from docketry.llm.batches import Batches, Columns, Ragged, map_batches, prepare_workers
from docketry.llm.quality_views import (
    CONTENT_WIDTH,
    METADATA_WIDTH,
    extract_content_features,
    extract_metadata_features,
)
from docketry.operators.joins import lookup_join
from docketry.runtime import coalesce_for_sketch, materialize

_VIEW_WIDTHS = {"content": CONTENT_WIDTH, "metadata": METADATA_WIDTH}
_CALIBRATION_FRACTION = 0.25
_PSEUDO_LABEL_WEIGHT = 0.25
_RIDGE_PENALTIES = {"content": 0.01, "metadata": 0.1}
_NEWTON_STEPS = 50


class _Examples(NamedTuple):
    features: np.ndarray
    targets: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Calibrated weights and pseudo-label counts per view, plus the content view's blend weight."""

    weights: dict[str, np.ndarray]
    content_share: float
    n_taught: dict[str, int]

    def scores(self, spark: SparkSession) -> Column:
        """Return a struct of good-quality probabilities: ``content``, ``metadata`` and ``pooled``.

        Reads the ``text``, ``source`` and ``lang`` columns, treating nulls as empty strings.
        """
        prepare_workers(spark)

        @F.arrow_udf("content double, metadata double, pooled double")
        def quality(
            texts: pa.Array, sources: pa.Array, languages: pa.Array
        ) -> pa.Array:
            content = extract_content_features(texts) @ self.weights["content"]
            metadata = (
                extract_metadata_features(texts, sources, languages)
                @ self.weights["metadata"]
            )
            log_odds = (
                content,
                metadata,
                _blend_view_scores(content, metadata, self.content_share),
            )
            return pa.StructArray.from_arrays(
                list(map(sigmoid, log_odds)), [*_VIEW_WIDTHS, "pooled"]
            )

        return quality("text", "source", "lang")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    n_exchanges: int = 3,
    pseudo_labels_per_round: int = 300,
    confidence: float = 0.98,
) -> QualityModel:
    """Fit a quality model on ``docs`` and a table of ``doc_id`` and ``label`` (1 means good).

    The classifiers are fitted on a deterministic sample of at most ``max_labelled`` labelled rows.
    In each of ``n_exchanges`` rounds, each view pseudo-labels up to ``pseudo_labels_per_round``
    more documents per class, chosen from all unlabelled documents with a predicted probability of
    at least ``confidence``. Duplicate ids are sampled or pseudo-labelled once. Without labels,
    every document scores 0.5.
    """
    pages = docs.select(F.col("doc_id").cast("bigint"), "text", "source", "lang")
    features = map_batches(
        pages, _views, "doc_id bigint, content binary, metadata binary"
    )
    dataset = materialize(lookup_join(features, labels, ["doc_id"]), "views")
    sample = _sample_by_hash(dataset.filter("label IS NOT NULL"), max_labelled)
    n_holdout = int(sample.num_rows * _CALIBRATION_FRACTION)
    holdout = sample[:n_holdout]
    train = sample[n_holdout:]

    def fit_view(view: str, pseudo_labels: pa.Table) -> np.ndarray:
        parts = _build_examples(train, view), _build_examples(
            pseudo_labels, view, _PSEUDO_LABEL_WEIGHT
        )
        examples = _Examples(*map(np.concatenate, zip(*parts, strict=True)))
        weights = _fit_logistic(
            examples, np.zeros(_VIEW_WIDTHS[view]), _RIDGE_PENALTIES[view]
        )
        return _calibrate_weights(weights, _build_examples(holdout, view))

    received_labels = dict.fromkeys(_VIEW_WIDTHS, sample[:0])
    weights = {view: fit_view(view, received_labels[view]) for view in _VIEW_WIDTHS}
    for round_num in range(1, n_exchanges + 1):
        unlabelled = dataset.filter("label IS NULL").drop("label")
        pseudo_labels = _select_most_confident(
            unlabelled, weights, round_num * pseudo_labels_per_round, confidence
        )
        received_labels = {
            view: pseudo_labels.filter(pseudo_labels["teacher"].to_numpy() != view)
            for view in _VIEW_WIDTHS
        }
        weights = {view: fit_view(view, received_labels[view]) for view in _VIEW_WIDTHS}

    log_odds = [
        _to_feature_matrix(holdout, view) @ weights[view] for view in _VIEW_WIDTHS
    ]
    signs = 1 - 2 * holdout["label"].to_numpy()
    content_share = min(
        np.linspace(1, 0, 21),
        key=lambda share: np.logaddexp(
            0, signs * _blend_view_scores(*log_odds, share)
        ).sum(),
    )
    n_pseudo_labels = {
        view: pseudo_labels.num_rows for view, pseudo_labels in received_labels.items()
    }
    return QualityModel(weights, float(content_share), n_pseudo_labels)


def _blend_view_scores(
    content: np.ndarray, metadata: np.ndarray, content_share: float
) -> np.ndarray:
    return content_share * content + (1 - content_share) * metadata


def _views(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        content = extract_content_features(batch["text"])
        metadata = extract_metadata_features(
            batch["text"], batch["source"], batch["lang"]
        )
        yield {
            "doc_id": batch["doc_id"],
            "content": [row.tobytes() for row in content],
            "metadata": [row.tobytes() for row in metadata],
        }


def _to_feature_matrix(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    column = pa.chunked_array(rows[view]).combine_chunks()
    return Ragged.from_binary(column, np.float32).values.reshape(-1, _VIEW_WIDTHS[view])


def _build_examples(rows: pa.Table, view: str, weight: float = 1.0) -> _Examples:
    features = _to_feature_matrix(rows, view).astype(np.float64)
    return _Examples(features, rows["label"].to_numpy(), np.full(rows.num_rows, weight))


def _sample_by_hash(labelled: DataFrame, size: int) -> pa.Table:
    """Return the rows with the lowest hashes in hash order, prefiltering to reduce the shuffle."""
    id_hash = F.xxhash64(F.lit("quality"), "doc_id")
    fraction = 2 * size / max(labelled.count(), 1)
    candidates = labelled.filter(id_hash / 2.0**64 + 0.5 <= fraction).dropDuplicates(
        ["doc_id"]
    )
    return candidates.orderBy(id_hash).limit(size).toArrow()


def _select_most_confident(
    unlabelled: DataFrame, weights: dict[str, np.ndarray], top_k: int, confidence: float
) -> pa.Table:
    """Return the ``top_k`` most confident predictions per view (``teacher``) and ``label``."""
    schema = "doc_id bigint, teacher string, label int, sureness double"
    find_candidates = partial(_find_pseudo_label_candidates, weights, top_k, confidence)
    by_confidence = Window.partitionBy("teacher", "label").orderBy(
        F.desc("sureness"), "doc_id"
    )
    pseudo_labels = (
        map_batches(coalesce_for_sketch(unlabelled), find_candidates, schema)
        .withColumn("place", F.row_number().over(by_confidence))
        .filter(F.col("place") <= top_k)
    )
    selected = unlabelled.join(F.broadcast(pseudo_labels), "doc_id").dropDuplicates(
        ["teacher", "doc_id"]
    )
    return selected.toArrow().sort_by(
        [("teacher", "ascending"), ("doc_id", "ascending")]
    )


def _find_pseudo_label_candidates(
    weights: dict[str, np.ndarray], top_k: int, confidence: float, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        ids = batch["doc_id"].fill_null(0).to_numpy()
        for view in _VIEW_WIDTHS:
            log_odds = _to_feature_matrix(batch, view) @ weights[view]
            for label, margins in enumerate([-log_odds, log_odds]):
                top_indices = np.lexsort((ids, -margins))[:top_k]
                top_indices = top_indices[sigmoid(margins[top_indices]) >= confidence]
                yield {
                    "doc_id": batch["doc_id"].take(top_indices),
                    "teacher": [view] * len(top_indices),
                    "label": [label] * len(top_indices),
                    "sureness": margins[top_indices],
                }


def _calibrate_weights(weights: np.ndarray, examples: _Examples) -> np.ndarray:
    """Fold Platt scaling into the weights. The last feature must be the constant 1 (intercept)."""
    n_pos = examples.targets.sum()
    n_neg = (1 - examples.targets).sum()
    targets = np.where(examples.targets, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    inputs = np.column_stack([examples.features @ weights, examples.features[:, -1]])
    identity = np.array([1.0, 0.0])
    slope, intercept = _fit_logistic(
        _Examples(inputs, targets, examples.weights), identity, 1.0
    )
    return np.append(slope * weights[:-1], slope * weights[-1] + intercept)


def _fit_logistic(examples: _Examples, prior: np.ndarray, ridge: float) -> np.ndarray:
    """Minimize log loss plus an L2 penalty towards ``prior``, by Newton with step halving."""
    features, targets, weights = examples

    def compute_loss(trial_coefs: np.ndarray) -> float:
        log_odds = features @ trial_coefs
        penalty = ridge / 2 * np.square(trial_coefs - prior).sum()
        return weights @ (np.logaddexp(0, log_odds) - targets * log_odds) + penalty

    coefs = prior
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probs - targets)) + ridge * (coefs - prior)
        scaled = features * np.sqrt(weights * probs * (1 - probs))[:, None]
        step = invert_matrix(scaled.T @ scaled + ridge * np.eye(len(prior))) @ gradient
        if gradient @ step < 1e-4:
            break
        current_loss = compute_loss(coefs)
        while compute_loss(coefs - step) > current_loss:
            step /= 2
        coefs = coefs - step
    return coefs
