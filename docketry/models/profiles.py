"""Cluster judges into caseload profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.labels import CLASS_GROUPS
from docketry.operators.clustering import k_means
from docketry.plans.rules import read_gold
from docketry.runtime import materialize


def judge_profiles(
    gold_df: DataFrame, k: int = 4, min_decisions: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster judges by their share of each class group and their single-judge ``rate``."""
    features = {
        f"share_{index}": F.avg((F.col("class_group") == group).cast("int"))
        for index, group in enumerate(CLASS_GROUPS)
    }
    features["rate"] = F.avg("is_single_judge")
    judges_df = gold_df.groupBy("judge_code").agg(
        F.count("*").alias("n_decisions"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    eligible_df = judges_df.filter(
        F.isnotnull("judge_code") & (F.col("n_decisions") >= min_decisions)
    )
    return k_means(materialize(eligible_df, "judge-profiles"), list(features), k, seed)


def cluster_judges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group judges into four clusters by appeal type distribution and single-judge rate."""
    profiles_df = judge_profiles(read_gold(spark, data_dir))
    return profiles_df.select(
        "judge_code", "n_decisions", "rate", "cluster_no", "distance"
    )
