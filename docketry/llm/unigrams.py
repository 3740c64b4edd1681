"""Unigram document scoring with add-one (Laplace) smoothing, as a language model baseline.

The vocabulary grows with the corpus, so it stays in a DataFrame and only the most frequent words
are broadcast. This scores nearly all tokens map-side and keeps hot keys out of the remaining join.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.batches import (
    Batches,
    Columns,
    Ragged,
    rebatch_by_bytes,
    map_batches,
    to_utf8_bytes,
)
from docketry.llm.words import Words
from docketry.runtime import materialize

_END_TOKEN = 0
_CHUNKS_PER_COUNT = 32


def compute_unigram_scores(
    docs: DataFrame, held_out: Column, max_broadcast: int = 1 << 20
) -> DataFrame:
    """Score each document with an add-one smoothed unigram model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    Each text is tokenized into ASCII-lowercased words plus an end token; null text is treated as
    empty. Tokens are identified by a 64-bit hash and counted over all documents that are not
    ``held_out``. Given N training tokens and vocabulary size V, a token with count c scores
    log10((c + 1) / (N + V + 1)). Rows with the same id are aggregated into one document.
    ``max_broadcast`` limits the number of broadcast words and does not affect the result.
    """
    partial_counts = map_batches(
        docs.where(~held_out).select("text"), _count_tokens, "word bigint, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )

    histogram = counts.groupBy(F.floor(F.log2("n"))).agg(
        F.max("n"), F.count("*"), F.sum("n")
    )
    vocab_size = n_tokens = max_rare_count = 0
    for _, bucket_max, bucket_words, bucket_tokens in sorted(
        histogram.collect(), reverse=True
    ):
        vocab_size = vocab_size + bucket_words
        n_tokens = n_tokens + bucket_tokens
        if vocab_size > max_broadcast:
            max_rare_count = max(max_rare_count, bucket_max)
    frequent = counts.where(F.col("n") > max_rare_count).toArrow()
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        list(map(np.asarray, frequent.columns))
    )

    partial_scores = map_batches(
        docs.select(F.col("doc_id").cast("bigint"), "text"),
        partial(_score_frequent_tokens, broadcast_counts),
        "doc_id bigint, n_tokens bigint, n_known bigint, logs double, open_words array<bigint>",
    )
    # Keep the partial totals on the first exploded row only, so they are counted once. A document
    # with no unmatched words uses the hash of its id as a placeholder join key.
    exploded = partial_scores.select(
        "*", F.posexplode_outer("open_words").alias("place", "open_word")
    )
    partial_totals = F.when(
        F.zeroifnull("place") == 0, F.struct("n_tokens", "n_known", "logs")
    )
    lookups = exploded.select(
        "doc_id",
        partial_totals.alias("settled"),
        F.isnotnull("open_word").alias("is_open"),
        F.coalesce("open_word", F.xxhash64("doc_id")).alias("word"),
    )
    rare_count = F.when(F.col("is_open"), F.col("n"))
    doc_length = F.sum("settled.n_tokens")
    log_sum = F.sum("settled.logs") + F.zeroifnull(F.sum(F.log10(rare_count + 1)))
    return (
        lookups.join(counts.where(F.col("n") <= max_rare_count), "word", "left")
        .groupBy("doc_id")
        .agg(
            doc_length.alias("n_tokens"),
            (F.sum("settled.n_known") + F.count(rare_count)).alias("n_known"),
            F.lit(n_tokens).cast("bigint").alias("train_tokens"),
            (log_sum - doc_length * F.log10(F.lit(n_tokens + vocab_size + 1))).alias(
                "base_score"
            ),
        )
    )


def _tokenize(texts: pa.Array) -> Ragged:
    word_hashes = Words(to_utf8_bytes(texts)).hashes()
    tokens = np.insert(
        word_hashes.values.view(np.int64), word_hashes.offsets[1:], _END_TOKEN
    )
    return Ragged.of_lengths(tokens, word_hashes.lengths + 1)


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    token_chunks = (
        _tokenize(chunk["text"]).values for chunk in rebatch_by_bytes(batches, "text")
    )
    for chunk_group in batched(token_chunks, _CHUNKS_PER_COUNT):
        words, counts = np.unique(np.concatenate(chunk_group), return_counts=True)
        yield {"word": words, "n": counts}


def _score_frequent_tokens(
    broadcast_counts: Broadcast, batches: Batches
) -> Iterator[Columns]:
    words, counts = broadcast_counts.value
    word_index = pd.Index(words)
    log_counts = np.log10(np.append(counts, 0) + 1)
    for chunk in rebatch_by_bytes(batches, "text"):
        tokens = _tokenize(chunk["text"])
        indices = word_index.get_indexer(tokens.values)
        unmatched = np.flatnonzero(indices < 0)
        unmatched_offsets = np.searchsorted(unmatched, tokens.offsets)
        yield {
            "doc_id": chunk["doc_id"],
            "n_tokens": tokens.lengths,
            "n_known": tokens.lengths - np.diff(unmatched_offsets),
            "logs": tokens.sums(log_counts[indices]),
            "open_words": pa.LargeListArray.from_arrays(
                unmatched_offsets, tokens.values[unmatched]
            ),
        }
