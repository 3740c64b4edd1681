"""Deterministic, exact-size uniform samples using bottom-k sampling.

Each row gets a sample key (``_ticket``), a hash of the seed and the row's identity, and the rows
with the smallest keys are selected. The sample is therefore independent of row order and
partitioning, and stable across task retries. Sample keys are bucketed by their leading bits and
counted, so only the bucket containing the cutoff has to be sorted.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.numbers import integer_divide
from docketry.functions.rows import first_match, row_hash
from docketry.operators.joins import fits_broadcast, lookup_join, with_bloom_filter_flag
from docketry.runtime import materialize, task_count

_COPIES_PER_BLOCK = 100_000


def sample_size(n_rows: Column, share: Fraction) -> Column:
    """Return ``n_rows * share`` rounded down, with a minimum of one."""
    return F.greatest(
        F.lit(1), integer_divide(n_rows * share.numerator, F.lit(share.denominator))
    )


def stratified_sample(
    rows: DataFrame,
    key: Sequence[str],
    strata: Sequence[str],
    share: Fraction,
    seed: int,
) -> DataFrame:
    """Sample ``sample_size`` rows from each stratum, and add the stratum's row count as ``n_rows``.

    ``key`` must be unique and ``strata`` non-null. Materialize ``rows``, as it is read repeatedly.
    """
    keyed = rows.withColumn("_ticket", row_hash(key, str(seed)))
    size = partial(sample_size, share=share)
    return _bottom_k_per_stratum(keyed, strata, size, rows.count()).drop("_ticket")


def sample_predicates(
    rows: DataFrame, key: Sequence[str], shares: Mapping[str, Fraction], seed: int
) -> dict[str, Column]:
    """Return a predicate on the unique ``key`` for each independent sample, true only for its rows.

    Predicates let a job flag or modify the sampled rows during a scan, without a join.
    """
    n_rows = rows.count()
    if n_rows == 0:
        return {name: F.lit(False) for name in shares}
    sample_keys = {name: row_hash(key, f"{seed}:{name}") for name in shares}
    unpivoted = rows.withColumns(sample_keys).unpivot(
        [], list(shares), "draw", "_ticket"
    )

    def size(n: Column) -> Column:
        return first_match(
            (F.col("draw") == name, sample_size(n, shares[name])) for name in shares
        )

    sampled = _bottom_k_per_stratum(unpivoted, ["draw"], size, n_rows)
    cutoffs = dict(sampled.groupBy("draw").agg(F.max("_ticket")).collect())
    return {
        name: sample_keys[name] <= _sample_key_literal(*cutoffs[name])
        for name in shares
    }


def sample_rows(rows: DataFrame, share: Fraction, seed: int) -> DataFrame:
    """Sample ``sample_size`` rows from a table without a key. Duplicates count as separate rows."""
    n_rows = rows.count()
    if n_rows == 0:
        return rows
    target_size = max(1, math.floor(n_rows * share))
    sample_key = row_hash([*rows.columns, "_copy"], str(seed))
    scaled_key = F.col("_ticket.high") / 2.0**64 + 0.5
    flagged = _flag_possible_duplicates(rows).withColumn(
        "_copy", F.lit(1).cast("bigint")
    )

    def select_candidates(threshold: float) -> DataFrame:
        # A unique row has only one sample key, so it can be filtered out before any shuffle.
        is_eligible = F.col("_repeats") | (scaled_key <= threshold)
        eligible = flagged.withColumn("_ticket", sample_key).filter(is_eligible)
        keyed = _number_copies(eligible.select(*rows.columns)).withColumn(
            "_ticket", sample_key
        )
        return materialize(keyed.filter(scaled_key <= threshold), "sample")

    # Materialize only rows likely to be sampled, and raise the threshold if there are too few.
    threshold = (target_size + 6 * math.sqrt(target_size) + 30) / n_rows
    while (candidates := select_candidates(threshold)).count() < target_size:
        threshold *= 2
    return _bottom_k_per_stratum(
        candidates, [], lambda _: F.lit(target_size), n_rows
    ).select(*rows.columns)


def _sample_key_literal(high: int, low: int) -> Column:
    return F.struct(
        F.lit(high).cast("bigint").alias("high"), F.lit(low).cast("bigint").alias("low")
    )


def _flag_possible_duplicates(rows: DataFrame) -> DataFrame:
    """Flag all duplicate rows in ``_repeats``, with some false positives. Counts only hashes."""
    hashed = rows.withColumn("_hash", F.xxhash64(*rows.columns))
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    return with_bloom_filter_flag(hashed, duplicate_hashes, ["_hash"], "_repeats").drop(
        "_hash"
    )


def _number_copies(rows: DataFrame) -> DataFrame:
    """Number duplicates from 1 in ``_copy``. Large groups are counted, then exploded in blocks."""
    counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    n_copies = F.col("_copies")
    start = F.col("_start")
    one = F.lit(1).cast("bigint")
    small_groups = counts.filter(n_copies <= _COPIES_PER_BLOCK).withColumn(
        "_start", one
    )
    large_groups = (
        counts.filter(n_copies > _COPIES_PER_BLOCK)
        .withColumn(
            "_start", F.explode(F.sequence(one, n_copies, F.lit(_COPIES_PER_BLOCK)))
        )
        .repartition(task_count(rows.sparkSession), *rows.columns, start)
    )
    block = F.sequence(start, F.least(start + (_COPIES_PER_BLOCK - 1), n_copies))
    return small_groups.unionByName(large_groups).select(
        *rows.columns, F.explode(block).alias("_copy")
    )


def _bottom_k_per_stratum(
    keyed: DataFrame,
    strata: Sequence[str],
    size: Callable[[Column], Column],
    population_size: int,
) -> DataFrame:
    """Return the ``size(n_rows)`` rows with the smallest ``_ticket`` in each stratum.

    The bucket count and the rows per bucket are both about the square root of ``population_size``.
    """
    bucket_cols = [*strata, "_bucket"]
    bucket_bits = population_size.bit_length() // 2 + 1
    bucketed = keyed.withColumn(
        "_bucket", F.shiftright("_ticket.high", 64 - bucket_bits)
    )
    stratum_window = Window.partitionBy(*strata)
    bucket_size = F.col("_held")
    quota = F.col("_room")
    n_preceding = (
        F.sum(bucket_size).over(stratum_window.orderBy("_bucket")) - bucket_size
    )
    quotas = materialize(
        bucketed.groupBy(*bucket_cols)
        .agg(F.count("*").alias("_held"))
        .withColumn("n_rows", F.sum(bucket_size).over(stratum_window))
        .withColumn("_room", size(F.col("n_rows")) - n_preceding)
        .filter(quota > 0),
        "quotas",
    )
    small = fits_broadcast(quotas)
    full_buckets = lookup_join(
        bucketed, quotas.filter(quota >= bucket_size), bucket_cols, "inner", small
    )
    cutoff_buckets = lookup_join(
        bucketed, quotas.filter(quota < bucket_size), bucket_cols, "inner", small
    )
    rank = F.row_number().over(Window.partitionBy(*bucket_cols).orderBy("_ticket"))
    remainder = (
        cutoff_buckets.withColumn("_place", rank)
        .filter(F.col("_place") <= quota)
        .drop("_place")
    )
    return full_buckets.unionByName(remainder).select(*keyed.columns, "n_rows")
