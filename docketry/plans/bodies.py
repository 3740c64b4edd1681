"""Comparisons and trends of single-judge decision rates across judging bodies.

Window functions run over monthly aggregates, so even the busiest body has only one row per month.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.functions.dates import month_index
from docketry.functions.text import is_non_empty
from docketry.operators.joins import with_group_totals
from docketry.plans.reports import count_decisions
from docketry.plans.rules import read_gold

_SCORE_TOLERANCE = 1e-12
_COUNT_DECIMAL_TYPE = "decimal(18,0)"


def rolling_rates(gold: DataFrame, months: int = 12) -> DataFrame:
    """Compute each body's decision count and single-judge rate over rolling windows.

    The windows cover the trailing ``months`` calendar months and the equally long prior period.
    """
    index = month_index("decision_date").alias("index")
    monthly_counts = count_decisions(
        gold.filter(is_non_empty("body")), "body", "month", index
    )

    def build_window_metrics(suffix: str, start: int, end: int) -> list[Column]:
        window = Window.partitionBy("body").orderBy("index").rangeBetween(start, end)
        n_decisions = F.sum("n_decisions").over(window)
        n_single = F.sum("n_single").over(window)
        return [
            F.coalesce(n_decisions, F.lit(0)).alias(f"n_{suffix}"),
            (n_single / n_decisions).alias(f"rate_{suffix}"),
        ]

    trailing = build_window_metrics("trailing", 1 - months, 0)
    prior = build_window_metrics("prior", 1 - 2 * months, -months)
    return monthly_counts.select("body", "month", "n_decisions", *trailing, *prior)


def adjusted_rates(gold: DataFrame) -> DataFrame:
    """Compare observed and expected single-judge counts per body, given appeal type and year."""
    year = F.year("decision_date").alias("year")
    stratum_counts = with_group_totals(
        count_decisions(gold.filter(is_non_empty("body")), "body", "class_group", year),
        ["class_group", "year"],
        ["body"],
        all_decisions=(F.sum, "n_decisions"),
        all_single=(F.sum, "n_single"),
    )
    base_rate = F.col("all_single") / F.col("all_decisions")
    body_totals = stratum_counts.groupBy("body").agg(
        F.sum("n_decisions").alias("n_decisions"),
        F.sum("n_single").alias("n_single"),
        F.sum(F.col("n_decisions") * base_rate).alias("expected_single"),
    )
    return body_totals.withColumn(
        "observed_to_expected", F.try_divide("n_single", "expected_single")
    )


def detect_change_points(gold: DataFrame, min_decisions: int = 10) -> DataFrame:
    """Find the month that best splits each body's history into two periods with different rates."""
    body_window = Window.partitionBy("body")
    preceding_window = body_window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    split_counts = {}
    for prefix, count_column in (("n", "n_decisions"), ("single", "n_single")):
        split_counts[f"{prefix}_before"] = F.sum(count_column).over(preceding_window)
        split_counts[f"{prefix}_after"] = F.sum(count_column).over(body_window) - F.sum(
            count_column
        ).over(preceding_window)
    splits = count_decisions(
        gold.filter(is_non_empty("body")), "body", "month"
    ).withColumns(split_counts)

    n_before, n_after, single_before, single_after = map(F.col, split_counts)
    # Subtract the rates over a common denominator to avoid precision loss when they are close.
    diff_numerator = (
        single_before.cast(_COUNT_DECIMAL_TYPE) * n_after
        - single_after.cast(_COUNT_DECIMAL_TYPE) * n_before
    )
    scored = splits.filter(F.least(n_before, n_after) >= min_decisions).select(
        "body",
        F.col("month").alias("change_month"),
        n_before,
        n_after,
        (single_before / n_before).alias("rate_before"),
        (single_after / n_after).alias("rate_after"),
        (F.pow(diff_numerator, 2) / n_before / n_after / (n_before + n_after)).alias(
            "score"
        ),
    )
    is_best_score = F.col("score") >= F.col("best") * (1 - _SCORE_TOLERANCE)
    return (
        scored.withColumn("best", F.max("score").over(body_window))
        .withColumn(
            "winner",
            F.min(F.when(is_best_score, F.col("change_month"))).over(body_window),
        )
        .filter("change_month = winner")
        .select(*scored.columns)
    )


def rolling_rate_by_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each body's trailing twelve months with the prior twelve months."""
    return rolling_rates(read_gold(spark, data_dir))


def class_adjusted_body_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare single-judge rates across bodies, adjusted for each body's mix of appeals."""
    return adjusted_rates(read_gold(spark, data_dir))


def rate_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month with the strongest shift in each body's single-judge rate."""
    return detect_change_points(read_gold(spark, data_dir))
