"""Exact top-k search over integer vectors, with one KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. A task
processes one shard-block pair at a time. Each query first searches a single shard, then uses its
k-th best score there as a lower bound to prune candidates in the remaining shards.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.llm.kd_tree import (
    NO_SCORE,
    InnerProduct,
    KdTree,
    Metric,
    prepare_exact_matrices,
)
from docketry.runtime import materialize, ship_package, task_count

_MATCH_COLUMNS = ("query_id", "vec_id", "score")


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``embedding`` with ``floor(scale * x)`` and return ``vec_id`` and ``vector``.

    Rows with a null id or embedding, or with a null or non-finite component, are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x * scale) < math.inf)

    def safe_floor(x: Column) -> Column:
        """Floor ``x``, skipping magnitudes >= 2**53, which are integral and may overflow bigint."""
        return F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x)

    vector = F.transform(components, lambda x: safe_floor(x * scale))
    valid_embeddings = embeddings.filter(is_finite & F.isnotnull("vec_id"))
    return valid_embeddings.select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    metric: Metric = InnerProduct,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format produced by ``quantize``. Ranks start at 1, with ties broken
    by the smaller id. A query never matches its own id, and returns all candidates if there are
    fewer than ``k``. Shorter vectors are zero-padded. Inputs are deduplicated by id, keeping the
    lexicographically smallest vector.
    """
    queries = _deduplicate_by_id(queries)
    vectors = _deduplicate_by_id(vectors)
    n_queries = queries.count()
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(n_cores, _partition_count(vectors.count(), shard_rows))
    shards = vectors.withColumn("shard", _hash_partition_id("shard", n_shards))
    search = partial(_search_shards, shards, partial(_search_tile, k, metric))

    initial_queries = queries.withColumns(
        {"shard": _hash_partition_id("home", n_shards), "floor": F.lit(NO_SCORE)}
    )
    initial_matches = materialize(
        search(initial_queries, _partition_count(n_queries / n_shards, block_rows)),
        "matches",
    )

    kth_score = F.when(F.count("*") == k, F.min("score"))
    lower_bounds = initial_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
        kth_score.alias("floor")
    )
    fanout_queries = (
        queries.join(lower_bounds, "vec_id", "left")
        .withColumn("floor", F.coalesce("floor", F.lit(NO_SCORE)))
        .withColumn("shard", _explode_partition_ids(n_shards))
        .filter(F.col("shard") != _hash_partition_id("home", n_shards))
    )
    matches = initial_matches.union(
        search(fanout_queries, _partition_count(n_queries, block_rows))
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return materialize(
        vectors.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors"
    )


def _partition_count(n_rows: float, rows_per_partition: int) -> int:
    return max(1, math.ceil(n_rows / rows_per_partition))


def _hash_partition_id(salt: str, n_partitions: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _search_shards(
    shards: DataFrame, search_tile: partial, queries: DataFrame, n_blocks: int
) -> DataFrame:
    """Return the top matches for each query row within its assigned ``shard``."""
    spark = shards.sparkSession
    tile_cols = ("shard", "block")
    ship_package(spark)
    query_groups, vector_groups = (
        df.withColumn("block", block)
        .repartition(task_count(spark), *tile_cols)
        .groupBy(*tile_cols)
        for df, block in (
            (queries, _hash_partition_id("block", n_blocks)),
            (shards, _explode_partition_ids(n_blocks)),
        )
    )
    schema = ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
    return query_groups.cogroup(vector_groups).applyInArrow(
        lambda left, right: search_tile(left, right), schema
    )


def _search_tile(k: int, metric: Metric, block: pa.Table, shard: pa.Table) -> pa.Table:
    if not block.num_rows or not shard.num_rows:
        return pa.table({name: pa.array([], pa.int64()) for name in _MATCH_COLUMNS})
    query_ids = block["vec_id"].to_numpy()
    queries, points = prepare_exact_matrices(
        _to_matrix(block["vector"]), _to_matrix(shard["vector"])
    )
    tree = KdTree(shard["vec_id"].to_numpy(), points)
    scores, ids, _ = tree.search(
        query_ids, queries, block["floor"].to_numpy(), k, metric
    )
    hits = np.nonzero(scores != NO_SCORE)
    return pa.table([query_ids[hits[0]], ids[hits], scores[hits]], names=_MATCH_COLUMNS)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
