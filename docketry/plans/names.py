"""Validation, fuzzy matching and impact analysis for maintaining the crosswalk and class labels.

Decisions are aggregated by name first, so matching runs on distinct names rather than every row.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.functions import labels
from docketry.functions.text import is_non_empty
from docketry.operators.graphs import connected_components, resolve_chains
from docketry.operators.joins import lookup_join, with_group_totals
from docketry.operators.spelling import fuzzy_match
from docketry.operators.typos import build_typo_edges
from docketry.plans import reports, rules
from docketry.runtime import materialize, run_concurrently
from docketry.sources.tables import read_table

# Matches the note in a current chamber's name that gives its legacy number.
_FORMER_NUMBER_NOTE = r"\(ANTIGA ([0-9]{1,9})ª"


def _count_by(cleaned: DataFrame, *keys: Column | str) -> DataFrame:
    return cleaned.groupBy(*keys).agg(F.count("*").alias("n_decisions"))


def infer_legacy_numbers(cleaned: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Infer legacy chamber numbers by majority vote of name notes and compare to the crosswalk."""
    body_name = F.col("body_original")
    vote = F.struct(
        labels.chamber_key(body_name).alias("chamber"),
        F.regexp_extract(body_name, _FORMER_NUMBER_NOTE, 1)
        .try_cast("int")
        .alias("number"),
    )
    votes = (
        _count_by(cleaned, body_name)
        .select(F.inline(F.array(vote)), "n_decisions")
        .dropna()
        .groupBy("chamber", "number")
        .agg(F.sum("n_decisions").alias("votes"))
    )
    inferred_numbers = votes.groupBy("chamber").agg(
        F.min_by("number", F.struct(-F.col("votes"), "number")).alias("derived_number"),
        F.max("votes").alias("n_votes"),
        (F.sum("votes") - F.max("votes")).alias("n_other_votes"),
    )
    listed_numbers = crosswalk.groupBy("chamber").agg(
        F.min("legacy_number").alias("listed_number")
    )
    is_match = F.col("derived_number") == F.col("listed_number")
    status = F.when(is_match, "agrees").when(~is_match, "differs").otherwise("unlisted")
    return inferred_numbers.join(listed_numbers, "chamber", "left").withColumn(
        "verdict", status
    )


def nearest_chambers(
    cleaned: DataFrame, crosswalk: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Find the closest crosswalk name within ``max_edits`` for each unmatched body name."""
    resolved = rules.resolve(_count_by(cleaned, "body_original"), crosswalk)
    matches_current_name = F.isnotnull("lookup_key") & ~F.col("unmapped")
    unmatched = materialize(
        resolved.filter(~matches_current_name & ~F.col("from_legacy_name"))
        .groupBy(F.coalesce("lookup_key", "body_original").alias("text"))
        .agg(F.sum("n_decisions").alias("n_decisions")),
        "unmatched-names",
    ).filter(is_non_empty("text"))
    candidates = crosswalk.select(
        F.explode(F.array("chamber", "legacy_name")).alias("candidate")
    )
    best_matches = (
        fuzzy_match(
            unmatched.select("text"),
            candidates.filter(is_non_empty("candidate")),
            max_edits,
        )
        .withColumn(
            "rank", F.rank().over(Window.partitionBy("text").orderBy("distance"))
        )
        .filter("rank = 1")
        .groupBy("text", "distance")
        .agg(
            F.min("candidate").alias("suggestion"),
            F.count("*").cast("int").alias("n_tied"),
        )
    )
    return unmatched.join(best_matches, "text", "left").select(
        F.col("text").alias("unmatched_name"),
        "n_decisions",
        "suggestion",
        "distance",
        F.zeroifnull("n_tied").alias("n_tied"),
    )


def resolve_successors(valid: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count decisions per original body name and follow its rename chain to the final name."""
    renames = crosswalk.filter(
        is_non_empty("legacy_name")
        & is_non_empty("chamber")
        & (F.col("legacy_name") != F.col("chamber"))
    )
    edges = renames.groupBy(F.col("legacy_name").alias("node")).agg(
        F.min("chamber").alias("next")
    )
    body_name = F.col("body_original")
    counts, chains = run_concurrently(
        valid.sparkSession,
        lambda: materialize(
            reports.count_decisions(
                rules.build_gold(valid, keep=[body_name]), body_name
            ),
            "body-counts",
        ),
        lambda: resolve_chains(edges).withColumn("renamed", F.lit(True)),
    )
    start_nodes = counts.filter(is_non_empty(body_name)).withColumn(
        "node", F.coalesce(labels.chamber_key(body_name), body_name)
    )
    is_renamed = F.col("renamed")
    return lookup_join(start_nodes, chains, ["node"]).select(
        body_name,
        F.when(is_renamed, F.col("final")).otherwise(F.col("node")).alias("final_body"),
        F.when(is_renamed, F.col("n_steps")).otherwise(0).alias("n_steps"),
        "n_decisions",
        "n_single",
    )


def replacement_impact(cleaned: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Count decisions whose body, area or validity change if crosswalk ``new`` replaces ``old``."""
    name_counts = _count_by(
        cleaned, "body_original", rules.has_validation_error().alias("faulty")
    )
    is_valid = ~F.col("faulty") & ~F.col("unmapped")
    for version, crosswalk in (("old", old), ("new", new)):
        outcome = F.struct("body", "area", is_valid.alias("valid")).alias(version)
        name_counts = rules.resolve(name_counts, crosswalk).select(
            *name_counts.columns, outcome
        )
    change_columns = [
        F.col(f"{version}.{field}").alias(f"{version}_{field}")
        for field in ("body", "area", "valid")
        for version in ("old", "new")
    ]
    return (
        name_counts.filter("old != new")
        .groupBy(*change_columns)
        .agg(F.sum("n_decisions").alias("n_decisions"))
    )


def legacy_share(gold: DataFrame) -> DataFrame:
    """Compute overall, legacy-name and current-name single-judge rates per year and area."""
    is_legacy = F.col("from_legacy_name")
    is_single_judge = F.col("is_single_judge")
    return gold.groupBy(F.year("decision_date").alias("decision_year"), "area").agg(
        F.count("*").alias("n_decisions"),
        F.count_if(is_legacy).alias("n_legacy"),
        F.avg(is_single_judge).alias("rate_all"),
        F.avg(F.when(is_legacy, is_single_judge)).alias("rate_legacy"),
        F.avg(F.when(~is_legacy, is_single_judge)).alias("rate_current"),
    )


def cluster_class_labels(cleaned: DataFrame) -> DataFrame:
    """Map each class label to the most frequent one in its connected component of typo variants."""
    counts = materialize(_count_by(cleaned, "case_class"), "class-labels").dropna()
    edges = build_typo_edges(counts.select(F.col("case_class").alias("text")))
    members = counts.join(
        connected_components(edges), F.col("case_class") == F.col("node"), "left"
    )
    clusters = with_group_totals(
        members.withColumn("component", F.coalesce("component", "case_class")),
        ["component"],
        ["case_class"],
        usual=(F.min, F.struct(-F.col("n_decisions"), "case_class")),
        cluster_size=(F.sum, F.lit(1)),
    )
    canonical_class = F.col("usual.case_class").alias("usual_class")
    return clusters.select("case_class", "n_decisions", canonical_class, "cluster_size")


def derive_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the manually maintained legacy numbers against the notes in body names."""
    return infer_legacy_numbers(
        rules.read_cleaned(spark, data_dir), rules.read_crosswalk(spark, data_dir)
    )


def suggest_chamber_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a crosswalk name for each misspelled body name, for manual review."""
    return nearest_chambers(
        rules.read_cleaned(spark, data_dir), rules.read_crosswalk(spark, data_dir)
    )


def chamber_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve rename chains so that every body can be reported under its current name."""
    valid = rules.valid_of(rules.read_treated(spark, data_dir))
    return resolve_successors(valid, rules.read_crosswalk(spark, data_dir))


def crosswalk_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how replacing the oldest crosswalk snapshot with the latest affects raw decisions."""
    snapshots = read_table(spark, data_dir, "chamber_snapshots")
    version_bounds = snapshots.agg(F.min("version_no"), F.max("version_no")).first()
    old, new = (
        rules.build_crosswalk(snapshots.filter(F.col("version_no") == F.lit(version)))
        for version in version_bounds
    )
    return replacement_impact(rules.read_cleaned(spark, data_dir), old, new)


def legacy_name_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how mapping legacy chambers to their successors affects each area's rate."""
    return legacy_share(rules.read_gold(spark, data_dir))


def class_label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster class labels by canonical form, since typos are otherwise put in the wrong group."""
    return cluster_class_labels(rules.read_cleaned(spark, data_dir))
