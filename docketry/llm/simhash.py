"""SimHash fingerprints, and the search for those that differ in few bits, in built-in functions.

The fingerprint is Charikar's (2002); the tables are those of Manku, Jain and Das Sarma,
"Detecting near-duplicates for web crawling" (2007).
"""

import operator
import string
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.corpus import empty_if_null
from docketry.operators.joins import lookup_join
from docketry.runtime import materialize

BITS = 64

# Long words are the rare ones, so length stands in for rarity, up to this many bytes.
_MAX_TERM_WEIGHT = 12

# One 64-bit sum counts the votes on two bits, 32 places apart.
_LANES = 32
_BOTH_LANES_MASK = 1 << _LANES | 1
_LOW_LANE_MASK = (1 << _LANES) - 1


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """``keys`` and the 64-bit ``fingerprint`` of each whole ``text``.

    Every distinct word, in lower case, votes with its length for the bits that its hash has set
    and against the others. A bit is set if the vote is positive, so ties, and null and empty
    texts, give 0. Rows with equal keys vote together: repeating a row changes nothing.
    """
    # Splitting at one plain character needs no regular expression.
    spaced = reduce(
        lambda text, blank: F.replace(text, F.lit(blank), F.lit(" ")),
        string.whitespace.replace(" ", ""),
        F.lower(empty_if_null("text")),
    )
    terms = docs.select(
        *keys, F.explode(F.array_distinct(F.split(spaced, " "))).alias("_term")
    )
    votes = terms.select(
        *keys,
        F.xxhash64("_term").alias("_hash"),
        F.least(F.octet_length("_term"), F.lit(_MAX_TERM_WEIGHT))
        .cast("bigint")
        .alias("_weight"),
    )
    ayes = (
        f"sum((shiftrightunsigned(_hash, {bit}) & {_BOTH_LANES_MASK}L) * _weight) AS _ayes_{bit}"
        for bit in range(_LANES)
    )
    tallies = votes.groupBy(*keys).agg(
        F.sum("_weight").alias("_cast"), *map(F.expr, ayes)
    )
    carried = (
        f"if(2 * (shiftrightunsigned(_ayes_{bit % _LANES}, {bit - bit % _LANES}) & {_LOW_LANE_MASK}L)"
        f" > _cast, shiftleft(1L, {bit}), 0L)"
        for bit in range(BITS)
    )
    return tallies.select(*keys, F.expr(" | ".join(carried)).alias("fingerprint"))


def hamming_distance(one: Column, other: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(one.bitwiseXOR(other))


def hamming_similarity(one: Column, other: Column) -> Column:
    """The share of equal bits: 1 for equal texts, and about a half for unrelated ones."""
    return 1 - hamming_distance(one, other) / BITS


def to_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def find_fingerprint_neighbours(
    rows: DataFrame, radius: int = 3, n_blocks: int = 6, tile_size: int = 1024
) -> DataFrame:
    """Each distinct ``fingerprint`` with lists of the ``neighbours`` within ``radius`` bits.

    A fingerprint has as many rows as it needs, and each of its neighbours is in exactly one. One
    without neighbours, or null, has no row.

    Of ``n_blocks`` blocks of bits, two neighbours agree in all but ``radius`` at least. There is a
    table for each such choice of blocks, keyed by their bits. A crowded bucket is cut into slices
    of about ``tile_size``, and each pair of slices is compared by itself.
    """
    if not 0 <= radius < n_blocks <= BITS:
        raise ValueError(
            "There must be more blocks than the radius, and a bit for each block"
        )
    key_masks, skipped_masks = _build_table_masks(radius, n_blocks)
    fingerprint = F.col("fingerprint")
    bucket = ["table_no", "key"]
    distinct = materialize(rows.select(fingerprint).dropna().distinct(), "fingerprints")
    masked = distinct.select(
        fingerprint, F.posexplode(key_masks).alias("table_no", "mask")
    )
    entries = masked.select(
        fingerprint, "table_no", fingerprint.bitwiseAND(F.col("mask")).alias("key")
    )
    shared = entries.groupBy(*bucket).count().filter("count > 1")
    n_slices = F.ceil(F.col("count") / tile_size).alias("n_slices")
    slices = (
        lookup_join(
            entries,
            materialize(shared.select(*bucket, n_slices), "keys"),
            bucket,
            "inner",
        )
        .groupBy(
            *bucket,
            "n_slices",
            F.pmod(F.xxhash64(fingerprint), "n_slices").alias("own"),
        )
        .agg(F.collect_list(fingerprint).alias("members"))
    )
    every_slice = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_slices") - 1))
    copies = slices.select(*bucket, "own", every_slice, "members")
    tiles = copies.toDF(*bucket, "row", "column", "probes").join(
        copies.toDF(*bucket, "column", "row", "stored"), [*bucket, "row", "column"]
    )

    def is_found_here(other: Column) -> Column:
        """Within the radius, and not already met in a table that has an earlier block."""
        difference = fingerprint.bitwiseXOR(other)
        return F.bit_count(difference).between(1, radius) & F.forall(
            skipped_masks[F.col("table_no")],
            lambda mask: difference.bitwiseAND(mask) != 0,
        )

    return (
        tiles.select("table_no", "stored", F.explode("probes").alias("fingerprint"))
        .select(fingerprint, F.filter("stored", is_found_here).alias("neighbours"))
        .filter(F.size("neighbours") > 0)
    )


def _build_table_masks(radius: int, n_blocks: int) -> tuple[Column, Column]:
    """For each table, the mask of its key, and those of the blocks that its key passes over."""
    bounds = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]

    def signed(masks: list[int]) -> Column:
        values = (F.lit(mask - (mask >> (BITS - 1) << BITS)) for mask in masks)
        return F.array(*values).cast("array<bigint>")

    keys = list(combinations(blocks, n_blocks - radius))
    skipped = (
        [block for block in blocks if block < key[-1] and block not in key]
        for key in keys
    )
    return signed([reduce(operator.or_, key) for key in keys]), F.array(
        *map(signed, skipped)
    )
