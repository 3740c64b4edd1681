"""Document scoring with a small causal self-attention model trained on the corpus.

Texts are tokenized once. Training covers every token of every training document, one split at a
time: tasks train in parallel from the same initial weights, and their updates are averaged.
Only the weights, whose size is fixed by the vocabulary, are collected and broadcast.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.attention import Network, NetworkShape, TokenTree, iter_window_batches
from docketry.llm.batches import (
    Batches,
    Columns,
    Ragged,
    rebatch_by_bytes,
    map_batches,
    sum_partition_vectors,
)
from docketry.llm.encoding import ENCODING_CHUNK_BYTES, Encoder
from docketry.runtime import create_scratch_folder, task_count

_HOLDOUT_SPLIT = -1
_TRAIN_BATCH_TOKENS = 8192
_SCORE_BATCH_TOKENS = 32_768
# A task with fewer tokens than this would take too few gradient steps to learn anything.
_MIN_TASK_TOKENS = 1 << 21


class EncodedCorpus:
    """Tokenized documents, partitioned into ``n_portions`` training splits and a holdout split.

    Null text is treated as empty and encodes to just the end token. Only ``doc_id``, ``text`` and
    the columns referenced by ``is_holdout`` are read.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        encoder: Encoder,
        is_holdout: Column,
        n_portions: int = 4,
    ):
        self._spark = docs_df.sparkSession
        self._n_ids = encoder.n_ids
        self._dtype = encoder.dtype
        self._n_portions = n_portions
        bucket = F.pmod(F.xxhash64(F.lit("portion"), "doc_id"), F.lit(n_portions))
        split = (
            F.when(is_holdout, _HOLDOUT_SPLIT)
            .otherwise(bucket)
            .cast("int")
            .alias("portion")
        )
        texts_df = docs_df.select(F.col("doc_id").cast("bigint"), split, "text")
        schema = "doc_id bigint, ids binary, portion int"
        scratch_path = create_scratch_folder(self._spark, "ids")
        encoded_df = map_batches(texts_df, partial(_encode, encoder), schema)
        encoded_df.write.parquet(
            scratch_path, partitionBy="portion", compression="zstd"
        )
        self._rows = self._spark.read.schema(schema).parquet(scratch_path)

    def fit(self, shape: NetworkShape = NetworkShape(), rate: float = 0.15) -> Network:
        """Train for one epoch. With no training data, all tokens are equally likely."""
        train_df = self._rows.filter(F.col("portion") != _HOLDOUT_SPLIT).select("ids")
        token_counts = sum_partition_vectors(
            train_df, partial(_count_token_ids, self._dtype, self._n_ids), self._n_ids
        )
        network = Network(shape, TokenTree(token_counts))
        tree = self._spark.sparkContext.broadcast(network.tree)
        n_tasks = math.ceil(token_counts.sum() / self._n_portions / _MIN_TASK_TOKENS)
        for split in range(self._n_portions if n_tasks else 0):
            split_df = self._rows.filter(F.col("portion") == split).select("ids")
            initial_weights = self._spark.sparkContext.broadcast(network.parameters)
            train = partial(
                _train_partition,
                self._dtype,
                shape,
                tree,
                initial_weights,
                rate / (1 + split),
            )
            coalesced_df = split_df.coalesce(min(n_tasks, task_count(self._spark)))
            weighted_sum = sum_partition_vectors(
                coalesced_df, train, len(network.parameters) + 1
            )
            network.parameters += weighted_sum[:-1] / max(weighted_sum[-1], 1)
            initial_weights.unpersist()
        return network

    def score(self, network: Network, overlap: int = 4) -> DataFrame:
        """Return ``doc_id``, ``n_subwords`` and ``score`` (total log10 probability) per document.

        Each token is scored once, with at least ``overlap`` tokens of context where available.
        Rows with the same ``doc_id`` are aggregated into one document.
        """
        if not 0 <= overlap < network.shape.context:
            raise ValueError("Windows must overlap by less than the context")
        model_state = network.shape, network.tree, network.parameters
        model = self._spark.sparkContext.broadcast(model_state)
        scored_df = map_batches(
            self._rows.select("doc_id", "ids"),
            partial(_score, self._dtype, model, overlap),
            "doc_id bigint, n_subwords bigint, score double",
        )
        agg_exprs = (F.sum(name).alias(name) for name in ("n_subwords", "score"))
        return scored_df.groupBy("doc_id").agg(*agg_exprs)


def _encode(encoder: Encoder, batches: Batches) -> Iterator[Columns]:
    for chunk in rebatch_by_bytes(batches, "text", ENCODING_CHUNK_BYTES):
        ids = encoder.encode(chunk["text"]).to_binary()
        yield {"doc_id": chunk["doc_id"], "ids": ids, "portion": chunk["portion"]}


def _count_token_ids(dtype: np.dtype, vocab_size: int, batches: Batches) -> np.ndarray:
    chunks = (
        Ragged.from_binary(chunk["ids"], dtype)
        for chunk in rebatch_by_bytes(batches, "ids")
    )
    return sum(np.bincount(chunk.values, minlength=vocab_size) for chunk in chunks)


def _train_partition(
    dtype: np.dtype,
    shape: NetworkShape,
    tree: Broadcast,
    start: Broadcast,
    rate: float,
    batches: Batches,
) -> np.ndarray:
    """Train on a partition; return the weight delta times the token count, followed by that count."""
    network = Network(shape, tree.value, start.value)
    rng = np.random.default_rng(0)
    n_tokens = 0
    # Ramp up the batch size so that a task takes many steps even if it has few tokens.
    batch_sizes = (
        min(size, _TRAIN_BATCH_TOKENS // shape.context) for size in count(16, 2)
    )
    for chunk in batches:
        docs = Ragged.from_binary(chunk["ids"], dtype)
        for batch in iter_window_batches(docs, shape.context, 0, batch_sizes, rng):
            network.learn(batch, rate)
        n_tokens += len(docs.values)
    return np.append(network.parameters - start.value, 1.0) * n_tokens


def _score(
    dtype: np.dtype, model: Broadcast, overlap: int, batches: Batches
) -> Iterator[Columns]:
    network = Network(*model.value)
    context = network.shape.context
    vectors = network.vectors()
    for chunk in rebatch_by_bytes(batches, "ids"):
        docs = Ragged.from_binary(chunk["ids"], dtype)
        log_probs = np.zeros(len(chunk))
        for batch in iter_window_batches(
            docs, context, overlap, repeat(_SCORE_BATCH_TOKENS // context)
        ):
            log_probs += np.bincount(
                batch.owners, network.log_chances(batch, vectors), len(chunk)
            )
        yield {
            "doc_id": chunk["doc_id"],
            "n_subwords": docs.lengths,
            "score": log_probs / math.log(10),
        }
