"""Compact summaries of large tables: quantiles, sketches and samples."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.functions.dates import millis_or_zero
from docketry.functions.text import is_non_empty, trim_spaces
from docketry.operators.quantiles import IntegerOrderStatistics
from docketry.operators.sampling import sample_rows, stratified_sample
from docketry.plans.export import SEED
from docketry.plans.rules import read_gold
from docketry.runtime import coalesce_for_sketch, materialize, create_small_df
from docketry.sources.tables import SOURCE_COLUMNS, read_table

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def time_quantiles(
    raw: DataFrame, percentiles: Sequence[int], exact: bool
) -> DataFrame:
    """Compute quantiles of the raw decision time in milliseconds, treating missing times as 0.

    Exact quantiles are interpolated. Approximate ones take a single scan and are observed values.
    """
    stats = IntegerOrderStatistics(raw, millis_or_zero("dthrmov"))
    probs = [Fraction(percentile, 100) for percentile in percentiles if stats.n_rows]
    values = (
        map(float, stats.quantiles(probs))
        if exact
        else stats.approximate_quantiles(probs)
    )
    rows = [
        (percentile, value, stats.n_rows)
        for percentile, value in zip(percentiles, values)
    ]
    schema = (
        f"percent_point int, time_ms {'double' if exact else 'bigint'}, n_rows bigint"
    )
    return create_small_df(raw.sparkSession, rows, schema)


def case_sketches(gold: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the case numbers for each area and month."""
    return (
        gold.filter(is_non_empty("case_number"))
        .groupBy("area", "month")
        .agg(
            F.count("*").alias("n_decisions"),
            F.hll_sketch_agg("case_number", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_distinct_cases(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cases by area and month from ``case_sketches``, with ``ALL`` rollups."""
    totals = sketches.rollup("area", "month").agg(
        F.sum("n_decisions").alias("n_decisions"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_cases"),
    )
    return totals.na.fill("ALL")


def find_frequent_cases(
    raw: DataFrame, min_support: Fraction = Fraction("0.002")
) -> DataFrame:
    """Find and count the cases that make up at least ``min_support`` of rows with a case number.

    A frequent-items sketch gives a bounded candidate list with no false negatives. A second scan
    counts only the candidates individually, so the long tail of cases is never shuffled.
    """
    case_number = F.col("case_number")
    n_rows = F.col("est_rows")
    cases = raw.select(trim_spaces("numproccnj").alias("case_number")).filter(
        is_non_empty(case_number)
    )
    [candidates] = (
        coalesce_for_sketch(cases)
        .freqItems(["case_number"], float(min_support / 2))
        .first()
    )
    counts = cases.groupBy(
        F.when(case_number.isin(candidates), case_number).alias("case_number")
    ).agg(F.count("*").alias("est_rows"))
    is_frequent = (
        n_rows * min_support.denominator >= F.col("n_total") * min_support.numerator
    )
    counts_with_total = counts.withColumn(
        "n_total", F.sum(n_rows).over(Window.partitionBy())
    )
    return counts_with_total.filter(case_number.isNotNull() & is_frequent)


def sample_gold(
    gold: DataFrame, share: Fraction = Fraction(1, 10), seed: int = SEED
) -> DataFrame:
    """Draw a reproducible sample of materialized gold, stratified by area and class group."""
    return stratified_sample(
        gold, ["decision_id"], ["area", "class_group"], share, seed
    )


def estimate_rates_from_sample(sample: DataFrame) -> DataFrame:
    """Estimate the single-judge rate by area and class group from ``sample_gold`` output."""
    return sample.groupBy(
        "area", "class_group", F.col("n_rows").alias("n_decisions")
    ).agg(F.count("*").alias("n_sampled"), F.avg("is_single_judge").alias("est_rate"))


def exact_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact deciles of decision time. The eighth is the first export batch's cutoff."""
    return time_quantiles(
        read_table(spark, data_dir, "raw_decisions"), range(10, 100, 10), exact=True
    )


def approx_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of decision time, to split a very large export into equal batches."""
    return time_quantiles(
        read_table(spark, data_dir, "raw_decisions"), range(1, 100), exact=False
    )


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the monthly sketches and estimate distinct cases at every rollup level."""
    return estimate_distinct_cases(
        materialize(case_sketches(read_gold(spark, data_dir)), "case-sketches")
    )


def approx_frequent_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: cases with enough records to skew a chamber's metrics."""
    return find_frequent_cases(read_table(spark, data_dir, "raw_decisions"))


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of exactly 1% of the raw records."""
    records = read_table(spark, data_dir, "raw_decisions").select(*SOURCE_COLUMNS)
    return sample_rows(records, Fraction(1, 100), SEED)


def sampled_rate_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a 10% sample of gold for exploration and manual review, and estimate rates from it."""
    gold = materialize(read_gold(spark, data_dir), "gold")
    return estimate_rates_from_sample(materialize(sample_gold(gold), "gold-sample"))
