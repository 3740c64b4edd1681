"""Forecast the monthly decision volume of each body."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.dates import month_index
from docketry.functions.text import is_non_empty
from docketry.models.weights import HOLDOUT_FROM
from docketry.plans.rules import read_gold
from docketry.runtime import materialize

_SHARE_HALF_LIFE_MONTHS = 3
_SEASON_HALF_LIFE_YEARS = 1


def forecast_year(gold_df: DataFrame, year: int, min_decisions: int = 12) -> DataFrame:
    """Forecast each active body's monthly volume in ``year``, with actual and prior-year counts.

    Per-body counts are too noisy to estimate seasonality, but recesses and growth are court-wide.
    The court total is therefore forecast first, then allocated by each body's recent share. All
    history is used, with exponentially decaying weights. Decisions from ``year`` onwards are used
    only for ``n_actual``.
    """
    offset, n_rows = F.col("offset"), F.col("count")
    with_offset_df = gold_df.withColumn(
        "offset", month_index("decision_date") - year * 12
    )
    counts_df = materialize(
        with_offset_df.groupBy("body", offset).count(), "monthly-volume"
    )
    monthly_df = counts_df.filter(is_non_empty("body"))
    is_history = offset < 0

    totals = dict(
        monthly_df.filter(is_history).groupBy(offset).agg(F.sum(n_rows)).collect()
    )
    months = np.arange(min([-24, *totals]) // 12 * 12, 0)
    court_history = np.array([totals.get(month, 0) for month in months.tolist()], float)
    decay = 0.5 ** (1 / _SHARE_HALF_LIFE_MONTHS)
    weighted_total = court_history @ decay**-months
    monthly_multipliers = F.lit(
        (_forecast_court_totals(court_history, year) / (weighted_total or 1)).tolist()
    )

    report_entry = F.when(offset.between(-12, 11), F.struct(offset, n_rows))
    bodies_df = monthly_df.groupBy("body").agg(
        F.sum(F.when(is_history, n_rows * F.pow(decay, -offset))).alias("recent"),
        F.sum(F.when(offset.between(-12, -1), n_rows)).alias("last_year"),
        F.map_from_entries(F.collect_list(report_entry)).alias("counts"),
    )

    def get_count(month_offset: Column) -> Column:
        return F.zeroifnull(F.try_element_at("counts", month_offset))

    active_df = bodies_df.filter(F.col("last_year") >= min_decisions)
    return active_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(11)))
    ).select(
        "body",
        F.format_string(f"{year}-%02d", offset + 1).alias("month"),
        (F.col("recent") * F.get(monthly_multipliers, offset)).alias("forecast"),
        get_count(offset).alias("n_actual"),
        get_count(offset - 12).alias("n_year_before"),
    )


def _forecast_court_totals(history: np.ndarray, year: int) -> np.ndarray:
    """Allocate last year's total plus growth across months by seasonality and weekday count."""
    years = history.reshape(-1, 12)
    month_starts = np.datetime64(f"{year}-01") + np.arange(-len(history), 13)
    weekdays = np.busday_count(month_starts[:-1], month_starts[1:]).reshape(-1, 12)
    weights = years.all(axis=1) * 0.5 ** (
        np.arange(len(years))[::-1] / _SEASON_HALF_LIFE_YEARS
    )
    seasonality = (
        weights @ (years / weekdays[:-1]) * weekdays[-1]
        if weights.any()
        else years[-1] + 1
    )
    growth = years[-1].sum() - years[-2].sum() if years[-2].all() else 0
    return seasonality / seasonality.sum() * max(years[-1].sum() + growth, 0)


def forecast_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout year for each body to support workload planning."""
    return forecast_year(read_gold(spark, data_dir), HOLDOUT_FROM.year)
