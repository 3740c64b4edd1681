"""Suggest a class group for decisions with a missing class.

The suggestions support manual correction of the source. They are never written to silver or gold.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions import case_numbers
from docketry.functions.labels import CLASS_GROUPS, MISSING_CLASS
from docketry.models.weights import HOLDOUT_FROM, level_name, look_up_weights
from docketry.plans.rules import read_treated, valid_of
from docketry.runtime import materialize, create_scratch_folder
from docketry.sources.warehouse import Warehouse

REVIEW_TABLE = "review.class_suggestions"

# Smoothing pseudo-count added to each feature level, distributed according to the class priors.
_PRIOR_DECISIONS = 80
_MAX_CASE_AGE_YEARS = 8


def _feature_columns() -> dict[str, Column]:
    age = F.year("decision_date") - case_numbers.filing_year(F.col("case_number"))
    clipped_age = F.least(F.greatest(age, F.lit(-1)), F.lit(_MAX_CASE_AGE_YEARS))
    return {
        "body": F.col("body"),
        "decision_type": F.col("decision_type"),
        "case_age": F.when(age.isNotNull(), clipped_age),
    }


def suggest_groups(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Add ``suggested_group`` and ``confidence`` to ``inference_df`` using naive Bayes.

    The model is fitted on ``train_df``. Its features are body, decision type and case age, since
    some appeals are lodged early in a case and others only after judgment.
    """
    features = _feature_columns()
    features_df = train_df.select(
        "class_group",
        *(level_name(feature).alias(name) for name, feature in features.items())
    )
    group_counts = F.array(
        *(F.count_if(F.col("class_group") == group) for group in CLASS_GROUPS)
    )
    level_keys = "factor", "level_name"
    unpivoted_df = features_df.unpivot("class_group", list(features), *level_keys)
    model_df = materialize(
        unpivoted_df.groupBy(*level_keys).agg(group_counts.alias("counts")),
        "class-counts",
    )

    group_indices = range(len(CLASS_GROUPS))
    decision_type_rows = model_df.filter(F.col("factor") == "decision_type").collect()
    group_sizes = [
        1 + sum(row.counts[index] for row in decision_type_rows)
        for index in group_indices
    ]
    joined_df, feature_counts = look_up_weights(inference_df, model_df, features)

    def score_group(index: int) -> Column:
        prior = group_sizes[index] / sum(group_sizes)
        likelihood_terms = (
            F.zeroifnull(counts[index]) / prior + _PRIOR_DECISIONS
            for counts in feature_counts
        )
        return math.prod(likelihood_terms, start=prior)

    max_score = F.array_max("_support")
    total_score = F.aggregate("_support", F.lit(0.0), lambda acc, x: acc + x)
    best_group = F.element_at(
        F.lit(list(CLASS_GROUPS)), F.array_position("_support", max_score).cast("int")
    )
    return joined_df.withColumn(
        "_support", F.array(*map(score_group, group_indices))
    ).select(
        *inference_df.columns,
        best_group.alias("suggested_group"),
        (max_score / total_score).alias("confidence")
    )


def build_review_rows(
    treated_df: DataFrame, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Build suggestions for quarantined decisions, and for a holdout set to measure accuracy."""
    in_holdout_period = F.col("decision_date") >= holdout_from
    reason = F.col("reject_reason")
    inference_df = treated_df.filter(
        (reason == MISSING_CLASS) | (reason.isNull() & in_holdout_period)
    )
    return suggest_groups(
        valid_of(treated_df).filter(~in_holdout_period), inference_df
    ).select(
        "decision_id",
        F.when(reason.isNull(), "holdout").otherwise("quarantine").alias("row_kind"),
        F.when(reason.isNull(), F.col("class_group")).alias("true_group"),
        "suggested_group",
        "confidence",
    )


def suggest_missing_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the review table of suggested class groups."""
    treated_df = materialize(read_treated(spark, data_dir), "treated")
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    return warehouse.replace(REVIEW_TABLE, build_review_rows(treated_df))
