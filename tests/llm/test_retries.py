"""Tests that retries are idempotent when a task fails after producing all of its output."""

import pytest
from pyspark import TaskContext

from docketry.llm import queries
from tests.support import collect_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.token_records,
        queries.archived_pages,
        queries.packed_pieces,
        queries.toxicity_scores,
    ],
)
def test_result_is_unchanged_when_tasks_fail_after_producing_output(
    spark, small_dir, monkeypatch, query
):
    expected = sorted(collect_rows(query(spark, small_dir)))
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def run_and_fail_first_attempt(batches):
            yield from func(batches)
            context = TaskContext.get()
            if context.partitionId() < 2 and context.attemptNumber() == 0:
                raise RuntimeError("Lost on purpose for the test")

        return original_map_in_arrow(df, run_and_fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    assert sorted(collect_rows(query(spark, small_dir))) == expected
