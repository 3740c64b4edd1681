"""Interval merging and as-of joins on per-key timelines.

Both operators aggregate to one row per key and day before sorting, so even a hot key requires
sorting at most one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.operators.joins import hash_salt
from docketry.runtime import materialize


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap_days: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's ``first_date``-``last_date`` spans that are at most ``max_gap_days`` apart.

    The ``sum_cols`` columns are summed. A single event is a one-day span, and the output has the
    same structure as the input, so earlier results can be merged incrementally with new events.
    """

    def aggregate_by_start(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in sum_cols)
        return df.groupBy(*keys, "first_date").agg(
            F.max("last_date").alias("last_date"), *sums
        )

    window = Window.partitionBy(*keys).orderBy("first_date")
    max_previous_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = F.datediff("first_date", max_previous_end) <= max_gap_days
    span_start = F.when(is_continuation, None).otherwise(F.col("first_date"))
    marked = aggregate_by_start(spans).withColumn("_opening", span_start)
    return aggregate_by_start(
        marked.withColumn("first_date", F.max("_opening").over(window))
    )


def with_next_event(
    df: DataFrame, key: str, day_col: str, id_col: str, is_event_col: str
) -> DataFrame:
    """Return the non-event rows with ``next_day`` and ``next_id`` from a forward as-of join.

    These identify the key's earliest event on a strictly later day, if any, breaking ties by
    smallest ID. Rows are salted by ID, so even one day of a hot key is spread across the cluster.
    """
    salt = hash_salt(df.sparkSession, [id_col])
    salted = materialize(df, "timeline").withColumn("_salt", salt)

    event = F.when(
        F.col(is_event_col),
        F.struct(F.col(day_col).alias("next_day"), F.col(id_col).alias("next_id")),
    )
    daily = salted.groupBy(key, day_col).agg(
        F.min(event).alias("event"),
        F.collect_set(F.when(~F.col(is_event_col), F.col("_salt"))).alias("salts"),
    )
    later_days = (
        Window.partitionBy(key)
        .orderBy(F.desc(day_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_with_next = daily.withColumn(
        "next", F.last("event", ignorenulls=True).over(later_days)
    )
    next_events = daily_with_next.select(
        key, day_col, F.explode("salts").alias("_salt"), "next.*"
    )
    return (
        salted.filter(~F.col(is_event_col))
        .join(next_events, [key, day_col, "_salt"])
        .drop("_salt")
    )
