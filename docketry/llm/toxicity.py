"""Toxicity scoring with FTRL-proximal logistic regression on hashed word n-grams and skip-grams.

A few words can make a long text toxic, so features are binary rather than frequency-based. They
are hashed to 64 bits because, in a small hash space, long clean texts would collide with toxic
features by chance. Features that recur in toxic texts are selected and scaled by their log-count
ratio (Wang and Manning, 2012) so that thousands of neutral words add no noise. L1 regularization
then keeps the weight table small enough to broadcast.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm.algebra import sigmoid
from docketry.llm.batches import (
    Batches,
    Columns,
    Ragged,
    rebatch_by_bytes,
    map_batches,
    prepare_workers,
    iter_chunk_slices,
    sum_partition_vectors,
    to_utf8_bytes,
)
from docketry.llm.ftrl import Ftrl
from docketry.llm.words import Words, followed_by
from docketry.operators.joins import lookup_join
from docketry.runtime import materialize

# Distances between paired words: bigrams, plus skip-grams that skip one or two words.
_PAIR_DISTANCES = (1, 2, 3)
# Word prefixes of these byte lengths are also features, so unseen inflections still match.
_STEM_BYTES = (4, 5, 6)
_OTHER_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]"

# The log-likelihood ratio at which a feature's log-count ratio is shrunk by half.
_SHRINKAGE_STRENGTH = 10.0
_PREFILTER_BITS = 22


def iter_hashed_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and their row indices for each feature type, ignoring case and punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
    )
    words = Words(to_utf8_bytes(normalized), string.punctuation)
    hashes_by_text = words.hashes()
    hashes = hashes_by_text.values
    row_ids = hashes_by_text.owners
    yield hashes, row_ids
    for n_bytes in _STEM_BYTES:
        is_longer = words.n_bytes > n_bytes
        yield words.stems(n_bytes)[is_longer], row_ids[is_longer]
    for distance in _PAIR_DISTANCES:
        pair_hashes = followed_by(hashes[:-distance] + distance, hashes[distance:])
        is_same_row = row_ids[:-distance] == row_ids[distance:]
        yield pair_hashes[is_same_row], row_ids[distance:][is_same_row]


class _FeatureTable:
    """Maps each text to the indices of the known feature hashes it contains."""

    def __init__(self, features: np.ndarray):
        self._places = pd.Index(features)
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[self._cells(features)] = True

    @staticmethod
    def _cells(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - _PREFILTER_BITS)).view(np.int64)

    def present(self, texts: pa.Array) -> Ragged:
        matches = []
        for hashes, row_ids in iter_hashed_features(texts):
            candidates = np.flatnonzero(self._sieve[self._cells(hashes)])
            feature_ids = self._places.get_indexer(hashes[candidates])
            matches.append((row_ids[candidates] << 32 | feature_ids)[feature_ids >= 0])
        packed_keys = np.sort(np.concatenate(matches))
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
        offsets = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << 32)
        return Ragged(packed_keys.astype("<u4"), offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model: binary features and their nonzero log-odds weights."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the full text's toxicity probability. Null or empty text uses only the intercept."""
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = broadcast_model.value
            table = _FeatureTable(model.features)
            for texts in batches:
                chunk_matches = (
                    table.present(texts[span]) for span in iter_chunk_slices(texts)
                )
                margins = [
                    matches.sums(model.weights[matches.values])
                    for matches in chunk_matches
                ]
                yield pa.array(
                    sigmoid(model.intercept + np.concatenate([[], *margins]))
                )

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    optimizer: Ftrl = Ftrl(),
    max_features: int = 1 << 19,
    shard_rows: int = 16_384,
    n_epochs: int = 4,
) -> ToxicityModel:
    """Train on the ``text`` of every document that has a ``label``, joined on ``doc_id``.

    Selects the top ``max_features`` features by toxic document frequency (minimum 2). Each epoch
    trains shards of about ``shard_rows`` examples in parallel and averages their optimizer states.
    Duplicate rows count as separate examples. If either class is missing, the model predicts a
    constant score.
    """
    sc = docs.sparkSession.sparkContext
    labelled = lookup_join(docs.select("doc_id", "text"), labels, ["doc_id"], "inner")
    labelled = materialize(labelled, "labelled")
    [[n_examples, n_toxic]] = labelled.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).collect()
    prior = math.log((n_toxic + 0.5) / (n_examples - n_toxic + 1))
    if n_toxic in (0, n_examples):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), prior)

    features, toxic_counts = _find_frequent_features(
        labelled.where("label = 1"), max_features
    )
    count_fn = partial(_count_document_frequencies, sc.broadcast(features))
    clean_counts = sum_partition_vectors(
        labelled.where("label = 0").select("text"), count_fn, len(features)
    )
    scales = _log_count_ratios(toxic_counts, clean_counts, n_toxic / n_examples)
    # Model the intercept as an extra feature that is present in every example.
    features = features[scales > 0]
    scales = np.append(scales[scales > 0], 1.0)

    encode_fn = partial(_encode, sc.broadcast(features))
    examples = map_batches(
        labelled, encode_fn, "doc_id bigint, label int, features binary"
    )
    shards = materialize(examples, "examples").coalesce(
        math.ceil(n_examples / shard_rows)
    )
    state = np.zeros((2, len(scales)))
    for epoch in range(n_epochs):
        shuffled = shards.sortWithinPartitions(F.xxhash64(F.lit(epoch), "doc_id"))
        train_fn = partial(_train_shard, optimizer, sc.broadcast((state, scales)))
        state = (
            sum_partition_vectors(shuffled, train_fn, state.size).reshape(state.shape)
            / n_examples
        )

    weights = optimizer.weights(state) * scales
    nonzero_ids = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero_ids], weights[nonzero_ids], float(weights[-1])
    )


def _find_frequent_features(
    docs: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent features, sorted by signed hash, and their document frequencies."""
    partial_counts = map_batches(
        docs.select("text"), _emit_distinct_features, "feature bigint, n bigint"
    )
    counts = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).where("n > 1")
    top = (
        counts.orderBy(F.desc("n"), "feature").limit(limit).toArrow().sort_by("feature")
    )
    return top["feature"].to_numpy().view(np.uint64), top["n"].to_numpy()


def _emit_distinct_features(batches: Batches) -> Iterator[Columns]:
    for chunk in rebatch_by_bytes(batches, "text"):
        for hashes, row_ids in iter_hashed_features(chunk["text"]):
            is_first = ~pd.Index(
                followed_by(hashes, row_ids.view(np.uint64))
            ).duplicated()
            features, counts = np.unique(hashes[is_first], return_counts=True)
            yield {"feature": features.view(np.int64), "n": counts}


def _count_document_frequencies(features: Broadcast, batches: Batches) -> np.ndarray:
    table = _FeatureTable(features.value)
    counts = np.zeros(len(features.value), np.int64)
    for chunk in rebatch_by_bytes(batches, "text"):
        np.add.at(counts, table.present(chunk["text"]).values, 1)
    return counts


def _log_count_ratios(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, share: float
) -> np.ndarray:
    """Return non-negative toxic-to-clean log-count ratios, shrunk where the evidence is weak."""
    ratios = np.log((toxic_counts / share + 1) / (clean_counts / (1 - share) + 1))
    log_likelihood_ratio = sum(
        observed
        * np.log(
            np.maximum(observed, 1) / (class_prior * (toxic_counts + clean_counts))
        )
        for observed, class_prior in ((toxic_counts, share), (clean_counts, 1 - share))
    )
    confidence = sigmoid(log_likelihood_ratio - _SHRINKAGE_STRENGTH)
    return np.where(confidence > 0.01, np.maximum(ratios, 0) * confidence, 0)


def _encode(features: Broadcast, batches: Batches) -> Iterator[Columns]:
    table = _FeatureTable(features.value)
    intercept_id = len(features.value)
    for chunk in rebatch_by_bytes(batches, "text"):
        matches = table.present(chunk["text"])
        feature_ids = np.insert(matches.values, matches.offsets[1:], intercept_id)
        encoded = Ragged.of_lengths(feature_ids, matches.lengths + 1).to_binary()
        yield {"doc_id": chunk["doc_id"], "label": chunk["label"], "features": encoded}


def _train_shard(optimizer: Ftrl, start: Broadcast, batches: Batches) -> np.ndarray:
    """Train one epoch on a shard and return the optimizer state weighted by its example count."""
    state, scales = start.value
    state, n_examples = state.copy(), 0
    for batch in batches:
        examples = Ragged.from_binary(batch["features"], "<u4")
        optimizer.learn(state, examples, batch["label"].to_numpy(), scales)
        n_examples += len(batch)
    return state.ravel() * n_examples
