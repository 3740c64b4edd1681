"""Single-judge decision rates by area, judging body, appeal type and month.

Reports read the gold table and apply no business rules of their own. They aggregate first, so all
later steps process one row per group, regardless of the number of decisions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.functions.numbers import exact_ratio_sort_key, percent
from docketry.functions.text import is_non_empty
from docketry.operators.dedup import top_n_per_key
from docketry.plans.rules import read_gold
from docketry.runtime import materialize

CUBE_DIMENSIONS = ("area", "body", "class_group", "month")


def count_decisions(gold: DataFrame, *keys: Column | str) -> DataFrame:
    """Group gold rows by ``keys`` and compute ``n_decisions`` and ``n_single``."""
    return gold.groupBy(*keys).agg(
        F.count("*").alias("n_decisions"), F.sum("is_single_judge").alias("n_single")
    )


def single_judge_share() -> Column:
    """Return the single-judge rate of a ``count_decisions`` row, from 0 to 1."""
    return F.col("n_single") / F.col("n_decisions")


def with_percent(counts: DataFrame) -> DataFrame:
    """Add ``pct_single``, the single-judge percentage published in reports."""
    return counts.withColumn(
        "pct_single", percent(F.col("n_single"), F.col("n_decisions"))
    )


def _report(
    gold: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # An unpartitioned window is safe here: a report has one row per group, not per decision.
    position = F.row_number().over(Window.orderBy(*order_by))
    return (
        with_percent(count_decisions(gold, *keys))
        .withColumn("sort_pos", position)
        .orderBy("sort_pos")
    )


def by_area(gold: DataFrame) -> DataFrame:
    """Build the main report: areas of law in descending order of single-judge rate."""
    return _report(gold, ["area"], [F.desc("pct_single"), "area"])


def by_body(gold: DataFrame) -> DataFrame:
    """Rank judging bodies by descending rate, breaking ties by the higher decision count."""
    order_by = [
        F.desc("pct_single"),
        F.desc("n_decisions"),
        F.asc_nulls_last("body"),
        "area",
    ]
    return _report(gold, ["body", "area"], order_by).drop("n_single")


def by_class(gold: DataFrame) -> DataFrame:
    """Sort areas by descending rate within each appeal type."""
    order_by = ["class_group", F.desc("pct_single"), "area"]
    return _report(gold, ["class_group", "area"], order_by).drop("n_single")


def by_month(gold: DataFrame) -> DataFrame:
    """Compute each area's rate for every month that has decisions."""
    return _report(gold, ["month", "area"], ["month", F.desc("area")]).drop("n_single")


def cube(gold: DataFrame) -> DataFrame:
    """Compute the rate for every subset of ``CUBE_DIMENSIONS``.

    ``rolled_up`` is the grouping ID bitmask, with the first dimension as the most significant bit.
    The cube runs on pre-aggregated counts to avoid expanding each decision into sixteen rows.
    """
    cubed = count_decisions(gold, *CUBE_DIMENSIONS).cube(*CUBE_DIMENSIONS)
    totals = cubed.agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("n_decisions").alias("n_decisions"),
        F.sum("n_single").alias("n_single"),
    )
    return with_percent(
        totals.select("rolled_up", *CUBE_DIMENSIONS, "n_decisions", "n_single")
    )


def top_bodies(gold: DataFrame, top_n: int = 3, min_decisions: int = 3) -> DataFrame:
    """Return the ``top_n`` judging bodies by rate for each appeal type and month."""
    group_keys = ["class_group", "month"]
    counts = count_decisions(gold.filter(is_non_empty("body")), *group_keys, "body")
    rate_sort_key = exact_ratio_sort_key(F.col("n_single"), F.col("n_decisions"))
    order_by = [rate_sort_key.desc(), F.desc("n_decisions"), "body"]
    ranked = top_n_per_key(
        counts.filter(F.col("n_decisions") >= min_decisions),
        group_keys,
        order_by,
        top_n,
        "place",
    )
    return ranked.select(
        *group_keys,
        "place",
        "body",
        "n_decisions",
        "n_single",
        single_judge_share().alias("rate")
    )


def rate_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the court's areas by single-judge rate."""
    return by_area(read_gold(spark, data_dir))


def rate_by_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the judging bodies by single-judge rate."""
    return by_body(read_gold(spark, data_dir))


def rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-judge rate by appeal type and area."""
    return by_class(read_gold(spark, data_dir))


def rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-judge rate by month and area."""
    return by_month(read_gold(spark, data_dir))


def rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the rate cube for use in dashboards."""
    return materialize(cube(read_gold(spark, data_dir)), "rate-cube")


def top_bodies_by_class_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three chambers by single-judge rate for each appeal type and month."""
    return top_bodies(read_gold(spark, data_dir))
