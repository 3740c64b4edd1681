"""Judge metrics within each judicial body: single-judge rates, service periods and workload."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.text import is_non_empty
from docketry.operators.joins import with_group_totals
from docketry.operators.quantiles import histogram_quantiles
from docketry.operators.timelines import merge_spans
from docketry.plans.reports import single_judge_share, count_decisions
from docketry.plans.rules import read_gold


def filter_attributed(gold: DataFrame) -> DataFrame:
    """Keep decisions whose judge and body are both known."""
    return gold.filter(F.isnotnull("judge_code") & is_non_empty("body"))


def rates_against_peers(gold: DataFrame) -> DataFrame:
    """Compare each judge's single-judge rate with same-body peers by two-proportion z-score."""
    judge_counts = with_group_totals(
        count_decisions(filter_attributed(gold), "body", "judge_code"),
        ["body"],
        ["judge_code"],
        body_decisions=(F.sum, "n_decisions"),
        body_single=(F.sum, "n_single"),
    )
    n_decisions = F.col("n_decisions")
    n_peers = F.col("body_decisions") - F.col("n_decisions")
    peer_rate = F.try_divide(F.col("body_single") - F.col("n_single"), n_peers)
    pooled_rate = F.col("body_single") / F.col("body_decisions")
    std_error = F.sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (1 / n_decisions + F.try_divide(F.lit(1), n_peers))
    )
    return judge_counts.select(
        "body",
        "judge_code",
        n_decisions,
        n_peers.alias("n_peers"),
        single_judge_share().alias("rate"),
        peer_rate.alias("peer_rate"),
        F.try_divide(single_judge_share() - peer_rate, std_error).alias("z_score"),
    )


def service_spells(gold: DataFrame, max_gap_days: int = 180) -> DataFrame:
    """Merge decision dates into service periods per judge and body, splitting at long gaps."""
    day = F.col("decision_date")
    daily_counts = count_decisions(
        filter_attributed(gold), "judge_code", "body", day.alias("first_date")
    )
    spans = daily_counts.withColumn("last_date", F.col("first_date"))
    return merge_spans(
        spans, ["judge_code", "body"], max_gap_days, ["n_decisions", "n_single"]
    )


def workload_shares(gold: DataFrame) -> DataFrame:
    """Compute median workload, busiest judge and sum of squared shares (HHI) per body and year.

    Workloads are aggregated into a histogram first. A body with n decisions has fewer than
    sqrt(2n) distinct workloads, so the exact median does not require sorting all its judges.
    """
    keys = ["body", "decision_year"]
    workload = F.col("load")
    n_judges = F.col("judges")
    decisions = filter_attributed(gold).withColumn(
        "decision_year", F.year("decision_date")
    )
    histogram = (
        decisions.groupBy(*keys, "judge_code")
        .agg(F.count("*").alias("load"))
        .groupBy(*keys, workload)
        .agg(F.count("*").alias("judges"), F.min("judge_code").alias("first_judge"))
    )
    total = F.sum(workload * n_judges)
    measures = [
        total.alias("n_decisions"),
        F.sum(n_judges).alias("n_judges"),
        F.max_by("first_judge", workload).alias("top_judge"),
        (F.max(workload) / total).alias("top_share"),
        (F.sum(F.pow(workload, 2) * n_judges) / F.pow(total, 2)).alias("concentration"),
    ]
    quantiles = {"median_load": Fraction(1, 2)}
    return histogram_quantiles(
        histogram, keys, "load", "judges", quantiles, also=measures
    ).select(
        *keys,
        "n_decisions",
        "n_judges",
        "median_load",
        "top_judge",
        "top_share",
        "concentration"
    )


def judge_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each judge's single-judge rate against their peers to help identify outliers."""
    return rates_against_peers(read_gold(spark, data_dir))


def judge_service_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each judge's service periods in each body from decision dates."""
    return service_spells(read_gold(spark, data_dir))


def workload_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly decisions are distributed across judges, per body and year."""
    return workload_shares(read_gold(spark, data_dir))
