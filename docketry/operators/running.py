"""Running totals, ranks and lagged rows over groups of any size.

A plain window processes each group in a single task. These operators range-partition by key and
sort order, scan each partition independently, and carry subtotals forward for groups that span
partitions. Null keys form a group. The input is read twice, so materialize it first if expensive.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docketry.runtime import materialize


def with_preceding_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column | str
) -> DataFrame:
    """Add a per-group running sum of each of ``values``, excluding the current row.

    Summing 1 gives a zero-based row number. Ties are ordered arbitrarily.
    """
    return _scan(
        df,
        keys,
        order_by,
        values,
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``order_by`` and ``columns`` from the group's previous row."""
    sort_cols = [*order_by, *columns]
    return _scan(
        df, keys, sort_cols, {"previous": F.struct(*sort_cols)}, F.max, F.greatest
    )


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column | str],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized = materialize(partitioned, "ranges").withColumn(
        "_group", F.struct(F.lit(0), *keys)
    )

    subtotals = materialized.groupBy("_group", "_range").agg(
        *(aggregate(value).alias(name) for name, value in values.items())
    )
    preceding_ranges = _preceding_frame(Window.partitionBy("_group").orderBy("_range"))
    prefix = F.struct(
        *(aggregate(name).over(preceding_ranges).alias(name) for name in values)
    )
    # Only a partition's first group can start in an earlier one, so each has at most one row here.
    prefixes = (
        subtotals.withColumns(
            {"_carried": prefix, "_n": F.count("*").over(preceding_ranges)}
        )
        .filter("_n > 0")
        .select("_group", "_range", "_carried")
    )

    preceding_rows = _preceding_frame(
        Window.partitionBy("_range", "_group").orderBy(*order_by)
    )
    results = {
        name: combine(F.col("_carried")[name], aggregate(value).over(preceding_rows))
        for name, value in values.items()
    }
    joined = materialized.join(F.broadcast(prefixes), ["_group", "_range"], "left")
    return joined.withColumns(results).drop("_group", "_range", "_carried")


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
