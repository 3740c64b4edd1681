"""Memoise an expensive string expression so it runs once per frequent value, not once per row."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Together these cap the broadcast cache at a few megabytes, regardless of the input.
_MAX_CACHE_ENTRIES = 20_000
_MAX_CACHED_VALUE_BYTES = 200


def with_memoised(
    df: DataFrame,
    columns: Mapping[str, str],
    func: Callable[[str], Column],
    values_from: DataFrame | None,
) -> DataFrame:
    """Add ``func(input)`` for each ``output: input`` pair in ``columns``.

    Results for the most frequent input values in ``values_from`` are precomputed and broadcast.
    Cache misses are evaluated per row, so the cache affects performance but never the result.
    Only the input columns of ``values_from`` are scanned. Pass None to disable memoisation.
    """
    if values_from is None:
        return df.withColumns(
            {output: func(input_col) for output, input_col in columns.items()}
        )

    values = values_from.select(F.explode(F.array(*columns.values())).alias("value"))
    counts = (
        values.filter(F.octet_length("value") <= _MAX_CACHED_VALUE_BYTES)
        .groupBy("value")
        .count()
    )
    cache = (
        counts.orderBy(F.desc("count"))
        .limit(_MAX_CACHE_ENTRIES)
        .select("value", func("value"))
    )
    for output, input_col in columns.items():
        df = df.join(F.broadcast(cache.toDF(input_col, output)), input_col, "left")
    return df.withColumns(
        {
            output: F.coalesce(output, func(input_col))
            for output, input_col in columns.items()
        }
    )
