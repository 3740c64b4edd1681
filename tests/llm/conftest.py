import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import get_physical_plan


@pytest.fixture
def assert_native(monkeypatch):
    """Return a check that rejects plans with Python execution or Cartesian/nested-loop joins.

    The check also runs on every DataFrame written to Parquet during the test.
    """

    def assert_native_plan(df):
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
        )
        return df

    original_parquet = DataFrameWriter.parquet

    def check_and_write_parquet(writer, *args):
        assert_native_plan(writer._df)
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write_parquet)
    return assert_native_plan
