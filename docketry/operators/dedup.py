"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark also applies the window group limit before the shuffle, so each task shuffles at most
    ``limit`` rows per key, even for skewed keys.
    """
    # Spark sorts fastest on distinct 8-byte prefixes. IDs share long prefixes, so lead with a hash.
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= limit
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate to the first row per key by ``order_by``, never mixing columns across rows."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")
