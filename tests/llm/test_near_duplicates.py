"""Tests for near-duplicate grouping against a brute-force comparison of shingle sets."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from docketry.llm import near_duplicates
from docketry.llm.minhash import Banding
from docketry.llm.near_duplicates import (
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from tests.llm.support import (
    create_documents_df,
    generate_text,
    sample_texts,
    split_words,
)
from tests.support import collect_row_counts, find_connected_components

BANDING = Banding(shingle_words=3, percent=85)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


def make_numbered_words(prefix: str, n_words: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(n_words))


@pytest.fixture(scope="module")
def corpus():
    """Return document rows and their expected near-duplicate groups.

    Covers large clusters, a transitive chain, a shared passage and pairs at the Jaccard threshold.
    """
    rng, texts = random.Random(0), sample_texts(40)
    base, passage, chain_text = (generate_text(rng, 120) for _ in range(3))
    texts += [
        apply_random_edits(rng, texts[8], 100),
        "one",
        "ONE two",
        None,
        "",
        *[base] * 120,
        base.upper(),
    ]
    texts += [apply_random_edits(rng, base, rng.randrange(1, 7)) for _ in range(80)]
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(8, 40))}" for _ in range(80)
    ]
    texts += [chain_text := apply_random_edits(rng, chain_text, 3) for _ in range(25)]
    texts += [
        make_numbered_words("at", 19),
        make_numbered_words("at", 22),
        make_numbered_words("below", 18),
        make_numbered_words("below", 21),
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))

    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in itertools.combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 185 * n >= 85 * (len(shingles[a]) + len(shingles[b]))
    ]
    group_ids = {doc_id: doc_id for doc_id in shingles}
    group_ids |= {
        doc_id: min(group)
        for group in find_connected_components(edges)
        for doc_id in group
    }
    expected = Counter(
        (n, len(shingles[n]), group_ids[n], group_ids[n] == n) for n in shingles
    )
    return [*rows, *rows[-40:], (None, base)], expected


def test_groups_match_brute_force(spark, corpus):
    rows, expected = corpus
    assert (
        collect_row_counts(
            find_near_duplicate_groups(create_documents_df(spark, rows), BANDING)
        )
        == expected
    )


def test_tiled_tables_find_all_edges_without_anchor_pairs(
    spark, corpus, monkeypatch, without_broadcasts
):
    empty_pairs_df = spark.range(0).selectExpr("id AS node", "id AS other")
    monkeypatch.setattr(near_duplicates, "_anchor_pairs", lambda *_: empty_pairs_df)
    rows, expected = corpus
    assert (
        collect_row_counts(
            find_near_duplicate_groups(
                create_documents_df(spark, rows), BANDING, tile_size=16
            )
        )
        == expected
    )


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(1)
    candidate_counts = []
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    base = generate_text(rng, 200)
    docs_df = create_documents_df(
        spark,
        [(None, base), *((n, apply_random_edits(rng, base, 1)) for n in range(1500))],
    )
    deduped_df = remove_near_duplicates(docs_df, Banding())
    assert deduped_df.columns == docs_df.columns and collect_row_counts(
        deduped_df.select("doc_id")
    ) == {(None,): 1, (0,): 1}
    assert sum(candidate_counts) < 5 * 1500


def test_documents_sharing_only_boilerplate_are_not_paired(spark, monkeypatch):
    rng = random.Random(2)
    paired_ids = set()
    original_pairs_across = near_duplicates._pairs_across

    def pairs_across_spy(members_df, banding):
        paired_ids.update(row.doc_id for row in members_df.select("doc_id").collect())
        return original_pairs_across(members_df, banding)

    monkeypatch.setattr(near_duplicates, "_pairs_across", pairs_across_spy)
    passage = make_numbered_words("licence", 100)
    rows = [
        (n, f"{passage} {make_numbered_words(f'{n}-', rng.randrange(10, 25))}")
        for n in range(600)
    ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), BANDING, tile_size=1
    )
    assert groups_df.filter("NOT kept").isEmpty() and not paired_ids


def test_half_key_collision_rate_follows_jaccard_similarity():
    texts = [
        make_numbered_words(f"{pair}-", n_words)
        for pair in range(300)
        for n_words in (172, 202)
    ]
    batch = pa.record_batch({"doc_id": range(600), "text": texts})
    half_keys = np.vstack(
        [signatures["halves"].to_pylist() for signatures in BANDING.sign([batch])]
    )
    n_collisions = (half_keys[::2] == half_keys[1::2]).sum(axis=1)
    assert BANDING.n_halves == 20 and n_collisions.min() >= 2
    assert n_collisions.mean() == pytest.approx(20 * 0.85**4, rel=0.04)
    assert n_collisions.var() == pytest.approx(20 * 0.85**4 * (1 - 0.85**4), rel=0.25)


def test_empty_input_returns_no_groups(spark):
    assert (
        find_near_duplicate_groups(create_documents_df(spark, []), BANDING).collect()
        == []
    )
