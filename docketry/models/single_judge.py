"""Logistic regression of single-judge decisions on body, judge and appeal type."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.models.weights import HOLDOUT_FROM, level_name, look_up_weights
from docketry.operators.logistic import INTERCEPT, fit_effects
from docketry.plans.judges import filter_attributed
from docketry.plans.rules import read_gold
from docketry.runtime import materialize, create_scratch_folder, write_table

PENALTY = 2.0

# Court practice drifts over time, so sample weights decay exponentially with age, down to a floor.
_HALF_LIFE_DAYS = 180
_MIN_WEIGHT = 0.01
_MAX_LOG_ODDS = 15.0

# New spellings keep appearing, so use feature hashing to bound the cardinality.
_BODY_BUCKETS = 4096
_CLASS_BUCKETS = 256
_PREDICTORS = ("area", "body", "class_group", "case_class", "judge_code")


def _predictor_columns() -> dict[str, Column]:
    """Return the predictor columns, with the highest-cardinality factor last."""
    factors = {name: F.col(name) for name in _PREDICTORS}
    for name, n_buckets in ("body", _BODY_BUCKETS), ("case_class", _CLASS_BUCKETS):
        factors[name] = F.pmod(F.xxhash64(name), F.lit(n_buckets))
    return factors


def _cells(
    gold_df: DataFrame, factors: Mapping[str, Column | str], weight: Column
) -> DataFrame:
    levels = (level_name(value).alias(name) for name, value in factors.items())
    cells_df = gold_df.groupBy(*levels).agg(
        F.sum(weight).alias("trials"),
        F.sum(weight * F.col("is_single_judge")).alias("successes"),
    )
    return materialize(cells_df, "cells")


def compute_odds_ratios(gold_df: DataFrame) -> DataFrame:
    """Estimate the odds ratio of each body, judge and class group, controlling for the other two.

    Regularisation shrinks the odds ratios of rare levels towards 1, and resolves the collinearity
    between a body and the judges who only ever sat in it.
    """
    factors = {"body": "body", "class_group": "class_group", "judge": "judge_code"}
    cells_df = _cells(filter_attributed(gold_df), factors, F.lit(1))
    effects_df = fit_effects(cells_df, ["body", "class_group"], "judge", PENALTY)
    level_keys = ["factor", "level_name"]
    by_level = cells_df.unpivot("trials", list(factors), *level_keys).groupBy(
        *level_keys
    )
    joined_df = by_level.agg(F.sum("trials").alias("n_decisions")).join(
        effects_df, level_keys
    )
    return joined_df.select(
        *level_keys, "n_decisions", F.exp("effect").alias("odds_ratio")
    )


def train(gold_df: DataFrame, cutoff_date: date, model_path: str) -> None:
    """Fit the single-judge model on decisions before ``cutoff_date`` and save it."""
    age_days = F.datediff(F.lit(cutoff_date), "decision_date")
    weight = F.greatest(F.pow(0.5, age_days / _HALF_LIFE_DAYS), F.lit(_MIN_WEIGHT))
    *shared_factors, local_factor = _PREDICTORS
    cells_df = _cells(
        gold_df.filter(F.col("decision_date") < cutoff_date),
        _predictor_columns(),
        weight,
    )
    write_table(
        fit_effects(cells_df, shared_factors, local_factor, PENALTY, tolerance=0.05),
        model_path,
    )


def score(decisions_df: DataFrame, model_path: str) -> DataFrame:
    """Add the probability ``p_single`` from the saved model. Unseen levels have no effect."""
    model_df = decisions_df.sparkSession.read.parquet(model_path)
    intercept = sum(
        row.effect for row in model_df.filter(F.col("factor") == INTERCEPT).collect()
    )
    joined_df, effects = look_up_weights(decisions_df, model_df, _predictor_columns())
    log_odds = sum(map(F.zeroifnull, effects), F.lit(intercept))
    clipped_log_odds = F.least(
        F.greatest(log_odds, F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS)
    )
    return joined_df.select(
        *decisions_df.columns, (1 / (1 + F.exp(-clipped_log_odds))).alias("p_single")
    )


def judge_body_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of body, judge and appeal type on single-judge decisions."""
    return compute_odds_ratios(read_gold(spark, data_dir))


def predict_single_judge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier decisions and return holdout predictions alongside the actual labels."""
    required_columns = "decision_id", "decision_date", "is_single_judge", *_PREDICTORS
    gold_df = materialize(read_gold(spark, data_dir).select(*required_columns), "gold")
    model_path = create_scratch_folder(spark, "single-judge-model")
    train(gold_df, HOLDOUT_FROM, model_path)
    scored_df = score(
        gold_df.filter(F.col("decision_date") >= HOLDOUT_FROM), model_path
    )
    return scored_df.select("decision_id", "p_single", "is_single_judge")
