"""Test that archived files reach Python workers in small Arrow batches. The data is synthetic."""

import json
from datetime import datetime

import pytest

from docketry.plans import ingest, runs
from docketry.streaming import intake
from tests.support import (
    CHAMBERS,
    PUBLIC_CHAMBER,
    collect_rows,
    to_wrapped_epoch,
    write_tables,
)

N_FILES = 40
BATCH_LIMIT = 1_500_000


@pytest.fixture(scope="module")
def archive_dir(tmp_path_factory):
    def make_file_record(file_id, name, text):
        delivered_at = datetime(2025, 1, 31)
        return {
            "file_id": file_id,
            "delivered_at": delivered_at,
            "file_name": name,
            "file_text": text,
        }

    header = "_id,classe,descrtipdoc,nomeorgjulg,dthrmov,note"
    record = f"APELAÇÃO,Acórdão,{PUBLIC_CHAMBER},{to_wrapped_epoch('2024-03-15T12:00')},{'x' * 100_000}"
    return write_tables(
        tmp_path_factory.mktemp("archive"),
        export_files=[
            make_file_record(n, f"{n}.csv", f"{header}\n{n},{record}\n")
            for n in range(N_FILES)
        ],
        crosswalk_files=[
            make_file_record(0, "chambers.json", json.dumps({"camaras": CHAMBERS}))
        ],
    )


@pytest.fixture
def batch_sizes(spark, tmp_path, monkeypatch):
    """Return a function listing the distinct byte sizes of the Arrow batches passed to tasks."""
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def record_batch_size(batch):
        (tmp_path / str(batch.nbytes)).touch()
        return batch

    def spy_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    return lambda: [int(path.name) for path in tmp_path.iterdir()]


def test_full_run_limits_arrow_batch_size(spark, archive_dir, batch_sizes):
    original_conf = spark.conf.getAll
    assert collect_rows(runs.files_to_answer(spark, archive_dir)) == [
        ("PUBLICO", N_FILES, 0, 0.0)
    ]
    assert max(batch_sizes()) < BATCH_LIMIT
    assert spark.conf.getAll == original_conf


def test_bronze_ingest_limits_arrow_batch_size(spark, archive_dir, batch_sizes):
    ingested_df = intake.stream_land_bronze(spark, archive_dir).select(
        "file_id", "n_records"
    )
    assert sorted(collect_rows(ingested_df)) == [
        (file_id, 1) for file_id in range(N_FILES)
    ]
    assert max(batch_sizes()) < BATCH_LIMIT


def test_preserve_snapshots_limits_arrow_batch_size(spark, archive_dir, batch_sizes):
    log_df = ingest.preserve_snapshots(spark, archive_dir).select(
        "source_name", "outcome", "n_rows"
    )
    assert sorted(collect_rows(log_df)) == [
        ("chambers", "written", 2),
        ("decisions", "written", N_FILES),
    ]
    assert max(batch_sizes()) < BATCH_LIMIT
