"""Case-level analyses: case number validation, related cases and decision sequences.

The data is skewed: a few mass cases account for a large share of all decisions. Rows are therefore
always reduced before a whole case is shuffled to a single task.
"""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.functions import case_numbers, labels
from docketry.functions.rows import first_match
from docketry.functions.text import is_non_empty, trim_spaces
from docketry.operators.dedup import keep_first
from docketry.operators.graphs import connected_components, link_by_shared_value
from docketry.operators.joins import with_group_totals
from docketry.operators.quantiles import histogram_quantiles
from docketry.operators.running import with_previous_row
from docketry.operators.timelines import with_next_event
from docketry.plans.rules import read_gold
from docketry.runtime import materialize
from docketry.sources.tables import read_table

EARLIEST_FILING_YEAR = 1900
OBSERVED_UNTIL = date(2025, 12, 31)


def validate_numbers(raw: DataFrame) -> DataFrame:
    """Return each distinct case number's row count, validation status, filing year and origin."""
    trimmed = F.coalesce(trim_spaces("numproccnj"), F.lit("")).alias("case_number")
    case_number = F.col("case_number")
    status_rules = [
        (case_number == "", "missing"),
        (~case_numbers.is_well_formed(case_number), "malformed"),
        (case_numbers.has_valid_check_digits(case_number), "ok"),
    ]
    counts = raw.groupBy(trimmed).agg(F.count("*").alias("n_rows"))
    return counts.withColumns(
        {
            "status": first_match(status_rules, "bad_check"),
            "filing_year": case_numbers.filing_year(case_number),
            "origin_code": case_numbers.origin_code(case_number),
        }
    )


def group_case_families(raw: DataFrame) -> DataFrame:
    """Group well-formed cases into families: connected components over shared former numbers."""
    case_number = F.col("case_number")
    records = raw.select(trim_spaces("numproccnj").alias("case_number"), "numantigo")
    records = records.filter(case_numbers.is_well_formed(case_number))
    with_former_number = records.filter(F.col("numantigo").rlike("[1-9]"))
    normalised = with_former_number.withColumn(
        "former", F.regexp_replace("numantigo", "[^0-9]+", "")
    )
    components = connected_components(
        link_by_shared_value(normalised, "case_number", "former")
    )
    families = with_group_totals(
        components,
        ["component"],
        ["node"],
        first=(F.min, "node"),
        size=(F.sum, F.lit(1)),
    )
    cases = (
        records.select(case_number)
        .distinct()
        .join(families, case_number == F.col("node"), "left")
    )
    return cases.select(
        case_number,
        F.coalesce("first", case_number).alias("family_id"),
        F.coalesce("size", F.lit(1)).alias("family_size"),
    )


def panel_follow_ups(gold: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Match each single-judge decision to its case's first panel decision on a later date."""
    decisions = gold.filter(case_numbers.is_well_formed(F.col("case_number"))).select(
        "decision_id",
        "case_number",
        "decision_date",
        (F.col("decision_type") == labels.PANEL).alias("by_panel"),
        *keep,
    )
    follow_ups = with_next_event(
        decisions, "case_number", "decision_date", "decision_id", "by_panel"
    )
    return follow_ups.select(
        "decision_id",
        "case_number",
        "decision_date",
        F.col("next_id").alias("panel_id"),
        F.col("next_day").alias("panel_date"),
        F.datediff("next_day", "decision_date").alias("days_to_panel"),
        *keep,
    )


def panel_review_curves(gold: DataFrame, observed_until: date) -> DataFrame:
    """Estimate the cumulative share of single-judge decisions reviewed by a panel, by elapsed days.

    Uses the Kaplan-Meier estimator per area and class group. Decisions with no panel review by
    ``observed_until`` are right-censored, so recent ones are not treated as never challenged.
    """
    group_keys = ["area", "class_group"]
    cutoff_date = F.lit(observed_until)
    follow_ups = panel_follow_ups(
        gold.filter(F.col("decision_date") <= cutoff_date), keep=group_keys
    )
    n_days = F.coalesce(
        "days_to_panel", F.datediff(cutoff_date, "decision_date")
    ).alias("n_days")
    duration_counts = follow_ups.groupBy(*group_keys, n_days).agg(
        F.count("*").alias("n_ending"), F.count("days_to_panel").alias("n_reviewed")
    )
    group_window = Window.partitionBy(*group_keys)
    n_at_risk = (
        F.sum("n_ending")
        .over(group_window.orderBy(F.desc("n_days")))
        .alias("n_at_risk")
    )
    survival = F.product(1 - F.col("n_reviewed") / F.col("n_at_risk"))
    reviews = duration_counts.select(
        *group_keys, "n_days", n_at_risk, "n_reviewed"
    ).filter("n_reviewed > 0")
    return reviews.withColumn(
        "share_reviewed", 1 - survival.over(group_window.orderBy("n_days"))
    )


def body_transitions(gold: DataFrame) -> DataFrame:
    """Count body transitions between a case's consecutive decisions, with the median gap in days.

    Self-transitions are included. ``share`` is relative to all transitions from ``from_body``.
    """
    sort_keys = ["decision_date", "decision_id"]
    transition_keys = ["from_body", "to_body"]
    eligible = gold.filter(
        is_non_empty("body") & case_numbers.is_well_formed(F.col("case_number"))
    )
    decisions = materialize(
        eligible.select("case_number", *sort_keys, "body"), "case-decisions"
    )
    transitions = (
        with_previous_row(decisions, ["case_number"], sort_keys, ["body"])
        .filter("previous IS NOT NULL")
        .selectExpr(
            "previous.body AS from_body",
            "body AS to_body",
            "case_number",
            "datediff(decision_date, previous.decision_date) AS n_days",
        )
    )
    # Count each case only at its shortest gap, so one histogram holds transition and case counts.
    min_days = F.min("n_days").over(Window.partitionBy(*transition_keys, "case_number"))
    histogram = (
        transitions.groupBy(*transitions.columns)
        .count()
        .withColumn("counts_case", F.col("n_days") == min_days)
        .groupBy(*transition_keys, "n_days")
        .agg(
            F.sum("count").alias("n_steps"), F.count_if("counts_case").alias("n_cases")
        )
    )
    totals = [F.sum(name).alias(name) for name in ("n_steps", "n_cases")]
    quantiles = {"median_days": Fraction(1, 2)}
    transition_stats = histogram_quantiles(
        histogram, transition_keys, "n_days", "n_steps", quantiles, also=totals
    )
    share = F.col("n_steps") / F.sum("n_steps").over(Window.partitionBy("from_body"))
    return transition_stats.select(
        *transition_keys, "n_steps", "n_cases", share.alias("share"), "median_days"
    )


def ages_at_first_decision(gold: DataFrame) -> DataFrame:
    """Compute the exact median and p90 of days from the filing year's start to first decision."""
    case_number = F.col("case_number")
    group_keys = ["area", "class_group", "decision_type"]
    decisions = gold.select(case_number, "decision_date", "decision_id", *group_keys)
    first_decisions = keep_first(
        decisions, ["case_number"], ["decision_date", "decision_id"]
    )
    year = case_numbers.filing_year(case_number)
    filing_year_start = F.when(
        year >= EARLIEST_FILING_YEAR, F.make_date(year, F.lit(1), F.lit(1))
    )
    case_ages = first_decisions.withColumn(
        "age", F.datediff("decision_date", filing_year_start)
    ).filter("age >= 0")
    quantiles = {"median_days": Fraction(1, 2), "p90_days": Fraction(9, 10)}
    n_cases = F.sum("count").alias("n_cases")
    histogram = case_ages.groupBy(*group_keys, "age").count()
    return histogram_quantiles(
        histogram, group_keys, "age", "count", quantiles, also=[n_cases]
    )


def case_number_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format and check digits of every raw case number, without correcting any."""
    return validate_numbers(read_table(spark, data_dir, "raw_decisions"))


def case_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cases that are linked, directly or transitively, by a former case number."""
    return group_case_families(read_table(spark, data_dir, "raw_decisions"))


def panel_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time from each single-judge decision to its case's next panel decision."""
    return panel_follow_ups(read_gold(spark, data_dir))


def panel_review_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of single-judge decisions reviewed by a panel over time."""
    return panel_review_curves(read_gold(spark, data_dir), OBSERVED_UNTIL)


def case_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how cases move between bodies from one decision to the next."""
    return body_transitions(read_gold(spark, data_dir))


def case_age_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare case age at first decision across decision types, by area and appeal type."""
    return ages_at_first_decision(read_gold(spark, data_dir))
