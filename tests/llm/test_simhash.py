"""Tests for SimHash fingerprints and neighbour search against brute-force Python references."""

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from docketry.llm import simhash
from docketry.runtime import create_small_df
from tests.llm.support import (
    create_documents_df,
    generate_text,
    sample_texts,
    split_words,
)
from tests.support import collect_row_counts, collect_rows


def reference_simhash(text: str | None) -> str:
    terms = [term.encode() for term in set(split_words((text or "").lower()))]
    weighted_hashes = [
        (xxhash.xxh64_intdigest(term, seed=42), min(len(term), 12)) for term in terms
    ]
    bit_sums = (
        sum(w if term_hash >> bit & 1 else -w for term_hash, w in weighted_hashes)
        for bit in range(64)
    )
    return f"{sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0):016x}"


def test_fingerprints_match_reference_simhash(spark, assert_native):
    rows = [
        *enumerate(sample_texts(40)),
        (None, "no id"),
        (-1, "said twice"),
        (-1, "said twice"),
    ]
    fingerprints_df = assert_native(
        simhash.compute_fingerprints(create_documents_df(spark, rows))
    )
    hex_df = fingerprints_df.select(
        "doc_id", simhash.to_hex(fingerprints_df.fingerprint)
    )
    assert collect_row_counts(hex_df) == Counter(
        {(doc_id, reference_simhash(text)) for doc_id, text in rows}
    )


def test_similarity_decreases_as_more_words_differ(spark):
    rng, rows = random.Random(0), []
    for doc_number in range(30):
        words, replacements = (
            generate_text(rng, 400).split(),
            generate_text(rng, 400).split(),
        )
        rows += [
            (doc_number, n, " ".join(words[n:] + replacements[:n]))
            for n in (0, 2, 200, 400)
        ]
    df = create_small_df(spark, rows, "number int, n int, text string")
    fingerprints_df = simhash.compute_fingerprints(df, ["number", "n"])
    pairs_df = fingerprints_df.join(
        fingerprints_df.filter("n = 0").selectExpr("number", "fingerprint AS own"),
        "number",
    )
    similarity = simhash.hamming_similarity(F.col("fingerprint"), F.col("own"))
    means = dict(collect_rows(pairs_df.groupBy("n").agg(F.avg(similarity))))
    assert (
        1 == means[0] > means[2] > 0.94 and 0.8 > means[200] > 0.65 and means[400] < 0.6
    )


@pytest.mark.parametrize(
    ("radius", "n_blocks", "tile_size"), [(3, 6, 16), (5, 7, 1024)]
)
def test_block_tables_find_each_neighbour_exactly_once(
    spark, assert_native, radius, n_blocks, tile_size
):
    rng = random.Random(radius)
    centres = [0] * 15 + [rng.getrandbits(64) for _ in range(30)]
    bit_flips = (rng.sample(range(64), rng.randrange(5)) for _ in range(600))
    unsigned = [
        rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    fingerprints = [value - 2**63 for value in unsigned]
    df = create_small_df(spark, zip([*fingerprints, None]), "fingerprint bigint")
    neighbours_df = assert_native(
        simhash.find_fingerprint_neighbours(df, radius, n_blocks, tile_size)
    )
    assert collect_row_counts(
        neighbours_df.select("fingerprint", F.explode("neighbours"))
    ) == Counter(
        (left, right)
        for left in set(fingerprints)
        for right in set(fingerprints)
        if 0 < ((left ^ right) % 2**64).bit_count() <= radius
    )


def test_empty_input_returns_no_neighbours(spark):
    assert (
        simhash.find_fingerprint_neighbours(
            simhash.compute_fingerprints(create_documents_df(spark, []))
        ).collect()
        == []
    )
