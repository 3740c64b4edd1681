"""Many-to-one joins that tolerate skew, even when a single key holds most of the rows."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.runtime import materialize, task_count

BROADCAST_BYTES_CONFIG_KEY = "spark.docketry.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_CONSERVATIVE_BROADCAST_BYTES = 1024 * 1024
_ROW_OVERHEAD_BYTES = 64

# Broadcast size of a 64-bit Bloom filter word, and the hash offsets that select which bits to set.
_BLOOM_WORD_BYTES = 40
_BLOOM_BIT_OFFSETS = (40, 46, 52, 58)

_MIN_SALTS = 64
_MAX_HOT_KEYS = 1000
_HOT_KEY_SAMPLE_FRACTION = 0.01


def salt_count(spark: SparkSession) -> int:
    """Return the number of salt buckets per hot key, enough to spread it across all tasks."""
    return max(_MIN_SALTS, task_count(spark))


def hash_salt(spark: SparkSession, columns: Sequence[str]) -> Column:
    """Return a deterministic salt below ``salt_count`` by hashing ``columns``.

    The result is non-nullable. Otherwise Spark would add a null filter to one side of a join on
    it, and the two sides could no longer reuse their common upstream plan.
    """
    return F.zeroifnull(F.pmod(F.xxhash64(*columns), F.lit(salt_count(spark))))


def fits_broadcast(df: DataFrame, allowance: float = 1) -> bool:
    """Scan ``df`` to check if it fits in ``allowance`` times the session's broadcast budget."""
    row_bytes = f"octet_length(CAST(struct(*) AS STRING)) + {_ROW_OVERHEAD_BYTES}"
    [[total_bytes]] = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()
    return total_bytes <= allowance * _get_broadcast_budget(df.sparkSession)


def _get_broadcast_budget(spark: SparkSession) -> int:
    """Return the configured budget in bytes. The default is lower if auto-broadcast is disabled."""
    auto_broadcast_off = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    default = (
        _CONSERVATIVE_BROADCAST_BYTES
        if auto_broadcast_off
        else _DEFAULT_BROADCAST_BYTES
    )
    return int(spark.conf.get(BROADCAST_BYTES_CONFIG_KEY, str(default)))


def with_bloom_filter_flag(
    df: DataFrame, keys: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for every row whose key is in ``keys``, without shuffling ``df``.

    The Bloom filter is capped at the broadcast budget. Its false positive rate grows with the
    number of keys, so an exact check must follow. Rows with equal keys get the same flag.
    """
    n_words = _get_broadcast_budget(df.sparkSession) // _BLOOM_WORD_BYTES
    if n_words <= 0:
        return df.withColumn(flag_col, F.lit(True))
    key_hash = F.xxhash64(*on)
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(key_hash, F.lit(n_words))
    positions = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BLOOM_BIT_OFFSETS
    )
    first_bit, *other_bits = (
        F.call_function("shiftleft", one, position) for position in positions
    )
    bitmask = reduce(lambda mask, bit: mask.bitwiseOR(bit), other_bits, first_bit)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    return (
        df.withColumn("_word", word_index)
        .join(F.broadcast(materialize(bloom_filter, "key-filter")), "_word", "left")
        .withColumn(flag_col, F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask))
        .drop("_word", "_bits")
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    small: bool | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` table with one or a few rows per join key.

    A small lookup is broadcast to avoid shuffling the facts. A larger one uses a shuffle join with
    hot keys salted. The size check evaluates the lookup, so materialize an expensive one first, or
    pass ``small`` to reuse a ``fits_broadcast`` result for a table that bounds its size.
    """
    if small is None:
        small = fits_broadcast(lookup)
    if small:
        return facts.join(F.broadcast(lookup), list(on), how)

    n_salts = salt_count(facts.sparkSession)
    is_hot = _is_hot_key(facts, on)
    # Salt by source partition ID: it is stable across retries and spreads even exact duplicates.
    fact_salt = F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    return (
        facts.withColumn("_salt", fact_salt)
        .join(lookup.withColumn("_salt", lookup_salts), [*on, "_salt"], how)
        .drop("_salt")
    )


def _is_hot_key(facts: DataFrame, on: Sequence[str]) -> Column:
    """Build a hot-key predicate from a sample. Sampling affects load balance, never results.

    A stream cannot be sampled in advance, so all its keys are salted.
    """
    if facts.isStreaming:
        return F.lit(True)
    key_hash = F.xxhash64(*on)
    counts = (
        facts.select(key_hash.alias("key"))
        .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = counts.filter("count > 1").orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    return key_hash.isin([row.key for row in hot_keys])


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    **totals: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group totals to each row, like a window over ``keys`` but salted to handle skew.

    Each total is ``name=(function, column)`` with ``F.sum``, ``F.min`` or ``F.max``. ``salt_cols``
    distinguish the rows within a group and determine their salt. Only the per-salt subtotals are
    combined in a single task. Null keys form their own group.
    """
    salt = hash_salt(df.sparkSession, salt_cols)
    # The struct makes the join null-safe, and the leading hash makes sorting cheap.
    salted_key = {"_hash": F.xxhash64(*keys), "_group": F.struct(*keys), "_salt": salt}
    salted = df.withColumns(salted_key).repartition(*salted_key)
    subtotals = salted.groupBy(*salted_key).agg(
        *(aggregate(column).alias(name) for name, (aggregate, column) in totals.items())
    )
    group_window = Window.partitionBy("_hash", "_group")
    group_totals = subtotals.withColumns(
        {
            name: aggregate(name).over(group_window)
            for name, (aggregate, _) in totals.items()
        }
    )
    return salted.join(group_totals, list(salted_key)).drop(*salted_key)
