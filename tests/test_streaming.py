"""Test streaming jobs under worst-case arrival order, restarts and replayed batches."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from docketry.streaming.intake import BronzeIngestJob
from tests.support import deliver, frame, collect_rows

EARLY, LATE = ({"_ingested_at": datetime(year, 1, 1)} for year in (2021, 2026))


def run_with_crash_and_restart(create_job, stream_df):
    """Crash between writing a batch and committing its checkpoint, then restart to replay it."""
    failing_job = create_job()
    original_store = failing_job.store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise OSError("lost the machine")

    failing_job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="lost the machine"):
        failing_job.start(stream_df).awaitTermination()
    restarted_job = create_job()
    restarted_job.start(stream_df).awaitTermination()
    return restarted_job.result()


def test_redelivered_file_is_reingested_but_batch_replay_is_idempotent(spark, tmp_path):
    def create_job():
        return BronzeIngestJob(spark, str(tmp_path / "job"), str(tmp_path / "in"))

    for day, text in enumerate(
        ["_id,Classe\na,x\n", "classe,_ID\ny,b\n", "_id,Classe\na,x\n"], start=1
    ):
        deliver(tmp_path, "in", f"2025-01-0{day}", {"export.csv": text})
        bronze_df = run_with_crash_and_restart(create_job, create_job().watch())
    assert sorted(collect_rows(bronze_df.select("_id", "classe"))) == [
        ("a", "x"),
        ("a", "x"),
        ("b", "y"),
    ]
