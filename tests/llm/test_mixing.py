"""Test mixing against iterative reallocation, and the curriculum against its cumulative schedule."""

import random
from collections import Counter

import numpy as np
import pytest

from docketry.llm import mixing, queries
from docketry.runtime import materialize, create_small_df
from tests.llm.support import (
    create_documents_df,
    generate_text,
    sample_texts,
    split_words,
)
from tests.support import collect_row_counts, collect_rows


def reference_capped_allocation(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if uncapped[source] * scale > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_sampling_meets_source_targets_regardless_of_partitioning(
    spark, assert_native, many_partitions
):
    rng = random.Random(0)
    sources = ["", "Z", "a", "hot", "é", "\uffff", "😀", None]
    source_weights = [1, 9, 9, 30, 1, 9, 0, 9]
    texts = sample_texts(300, longest=3000)
    rows = [
        (doc_id, text, *rng.choices(sources, source_weights))
        for doc_id, text in enumerate(texts)
    ]
    rows += [(-1, None, "😀"), (None, "no id", "a"), *[(-2, "said twice", "hot")] * 2]
    docs_df = create_documents_df(spark, rows)
    sampled_df = materialize(queries.sample_curriculum(docs_df), "draws")

    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = reference_capped_allocation(
        source_sizes, dict(zip(sources, [5, 2, 1] * 3))
    )
    actual = sampled_df.collect()
    assert len(actual) == len(rows) - 1 and targets[""] == 3 * source_sizes[""]
    for source in sources:
        source_rows = [row for row in actual if row.source == source]
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [targets[source]] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(r.size for r in source_rows) / 2
        )
    assert all(
        row.taken == row.size * len(row.positions) <= 3 * row.size for row in actual
    )

    resampled_df = queries.sample_curriculum(docs_df.repartition(5)).select(
        "doc_id", "taken"
    )
    assert collect_row_counts(resampled_df) == collect_row_counts(
        sampled_df.select("doc_id", "taken")
    )
    ordered_df = assert_native(mixing.arrange_in_training_order(docs_df, sampled_df))
    doc_positions = {row.doc_id: row.positions for row in actual}
    expected = sorted(
        (
            (position, doc_id)
            for doc_id, *_ in rows
            for position in doc_positions[doc_id]
        ),
        key=lambda pair: pair[0],
    )
    assert ordered_df.columns == docs_df.columns
    assert [row.doc_id for row in ordered_df.collect()] == [
        doc_id for _, doc_id in expected
    ]


def test_cumulative_word_counts_follow_curriculum_schedule(spark):
    schedules = {
        "fading": [4, 0],
        "late": [0, 0, 0, 6, 4],
        "pausing": [3, 0, 0, 3],
        "off": [0, 0],
    }
    rng = random.Random(1)
    sources = [*schedules, "unlisted"]
    rows = [
        (doc_id, generate_text(rng, rng.randrange(5, 15)), sources[doc_id % 5])
        for doc_id in range(2000)
    ]
    sizes_df = mixing.compute_document_sizes(create_documents_df(spark, rows))
    schedules_df = create_small_df(
        spark, schedules.items(), "source string, schedule array<int>"
    )
    sampled_df = mixing.sample_documents(
        sizes_df, mixing.compute_source_targets(sizes_df, schedules_df)
    )
    sampled_pdf = sampled_df.selectExpr(
        "source", "size", "explode(positions) AS position"
    ).toPandas()
    assert set(sampled_pdf.source) == {"fading", "late", "pausing"}
    progress = np.linspace(0, 1, 1001)
    for source, source_pdf in sampled_pdf.groupby("source"):
        weights = np.interp(
            progress, np.linspace(0, 1, len(schedules[source])), schedules[source]
        )
        expected_words = np.cumsum(weights) / 1000 / 5 * sampled_pdf["size"].sum()
        actual_words = (
            source_pdf.position.to_numpy() <= progress[:, None]
        ) @ source_pdf["size"].to_numpy()
        assert np.abs(actual_words - expected_words).max() < 30


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "a")]], ids=["empty", "wordless"]
)
def test_samples_nothing_from_corpus_without_words(spark, rows):
    sampled_df = queries.sample_curriculum(create_documents_df(spark, rows))
    actual = collect_rows(sampled_df.select("size", "target", "taken", "positions"))
    assert actual == [(0, 0, 0, [])] * len(rows)
