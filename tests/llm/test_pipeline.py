"""End-to-end tests of the pipeline and standalone jobs on the sample corpus plus edge cases."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from docketry.crosscheck import sql
from docketry.llm import queries
from docketry.runtime import materialize
from tests.llm.support import reference_token_ids
from tests.support import assert_same_table, run_sql


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def test_each_stage_processes_previous_stage_output(
    spark, medium_dir, tmp_path, monkeypatch
):
    docs, labels = table(medium_dir, "documents"), table(medium_dir, "labels")
    clean_doc = (
        docs.merge(labels)
        .query("quality == 1 and toxic == 0 and n_chars > 2000")
        .iloc[0]
    )
    # Synthetic test rows: an exact duplicate, a near duplicate, and a row of nulls.
    injected = pd.DataFrame(
        {
            "doc_id": range(5000, 5003),
            "text": [clean_doc.text, clean_doc.text[40:], None],
        }
    )
    docs = pd.concat([docs, injected]).astype({"n_chars": "Int64"})
    docs.to_parquet(tmp_path / "documents.parquet", index=False)
    labels.to_parquet(tmp_path / "labels.parquet")
    stage_outputs = []

    def materialize_spy(df, name):
        materialized_df = materialize(df, name)
        stage_outputs.append(
            materialized_df.orderBy(
                "_metadata.file_name", "_metadata.row_index"
            ).toPandas()
        )
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    corpus_pipeline.run(spark, str(tmp_path))
    high_quality, non_toxic, deduped, mixed, sequences = stage_outputs

    assert all(
        list(stage.columns) == list(docs.columns) for stage in stage_outputs[:-1]
    )
    assert (
        set(docs.doc_id)
        > set(high_quality.doc_id)
        > set(non_toxic.doc_id)
        > set(deduped.doc_id)
    )
    assert (labels.doc_id.isin(high_quality.doc_id) == labels.quality).mean() > 0.99
    retained_labels = labels[labels.doc_id.isin(high_quality.doc_id)]
    assert (
        retained_labels.doc_id[retained_labels.toxic == 0].isin(non_toxic.doc_id).all()
    )
    assert (
        retained_labels.doc_id[retained_labels.toxic == 1].isin(non_toxic.doc_id).mean()
        < 0.4
    )
    assert {5000, 5001} <= set(non_toxic.doc_id) - set(
        deduped.doc_id
    ) and deduped.text.is_unique
    assert (
        set(mixed.doc_id) < set(deduped.doc_id)
        and 1 < mixed.doc_id.value_counts().max() <= 3
    )

    pieces = sequences.explode(["doc_ids", "lengths"])
    n_tokens = mixed.text.map(
        lambda text: len(reference_token_ids("byte_bpe_50k.json", text, 1))
    )
    n_packed_tokens = pieces.groupby("doc_ids").lengths.sum()
    assert dict(n_packed_tokens) == dict(n_tokens.groupby(mixed.doc_id).sum())
    assert sequences.n_tokens.mean() > 0.98 * 2048
    mean_positions = mixed.reset_index().groupby("doc_id")["index"].mean()
    assert mean_positions.corr(pieces.groupby("doc_ids").sequence_id.mean()) > 0.5


@pytest.fixture(scope="module")
def result_of(spark, medium_dir):
    """Map each job to its result. Jobs run concurrently, as each is mostly idle on small tables."""
    jobs = [
        queries.quality_scores,
        queries.toxicity_scores,
        queries.token_records,
        queries.packed_pieces,
    ]
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(jobs, pool.map(lambda job: job(spark, medium_dir).toPandas(), jobs))
        )


@pytest.mark.parametrize(
    ("job", "label", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.96),
    ],
)
def test_classifier_meets_accuracy_on_held_out_set(
    result_of, medium_dir, job, label, accuracy
):
    scores = result_of[job]
    assert sorted(scores.doc_id) == sorted(table(medium_dir, "documents").doc_id)
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(table(medium_dir, "labels"))
    assert (held_out.predicted == held_out[label]).mean() >= accuracy


def test_record_and_piece_checksums_match_reference_token_ids(result_of, medium_dir):
    expected_records = Counter()
    expected_pieces = Counter()
    start = 0
    for doc in table(medium_dir, "documents").sort_values("doc_id").itertuples():
        ids = reference_token_ids("word_bpe_49k.json", doc.text, 2)
        expected_records[doc.doc_id, start, len(ids), checksum(ids)] += 1
        start = start + len(ids)
        ids = reference_token_ids("byte_bpe_50k.json", doc.text, 1)
        for offset in range(0, len(ids), 2048):
            piece = ids[offset : offset + 2048]
            expected_pieces[
                doc.doc_id, offset, len(piece), checksum(piece), len(ids)
            ] += 1
    assert (
        Counter(map(tuple, result_of[queries.token_records].to_numpy()))
        == expected_records
    )
    assert (
        Counter(map(tuple, result_of[queries.packed_pieces].to_numpy()[:, :5]))
        == expected_pieces
    )


@pytest.mark.parametrize("job", [queries.nearest_embeddings, queries.near_duplicates])
def test_job_matches_reference_sql(spark, medium_dir, job):
    expected = run_sql(medium_dir, sql(job.__name__), ["documents", "embeddings"])
    assert_same_table(job(spark, medium_dir).toArrow(), expected)
