"""Raw data audits: row reconciliation, duplicate detection and column profiling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions import labels
from docketry.functions.dates import epoch_millis_to_date, month_text, seconds_of_time
from docketry.functions.numbers import extract_first_integer
from docketry.functions.rows import (
    with_optimizer_barrier,
    first_match,
    concat_matching_names,
)
from docketry.functions.text import is_non_empty, normalise
from docketry.operators.checks import value_counts
from docketry.operators.joins import (
    lookup_join,
    with_group_totals,
    with_bloom_filter_flag,
)
from docketry.plans import rules
from docketry.plans.export import read_extract
from docketry.runtime import materialize, create_small_df
from docketry.sources.tables import CONTENT_COLUMNS, SOURCE_COLUMNS, read_table

EARLIEST_PLAUSIBLE_DATE = date(1990, 1, 1)

_OUTCOME_COUNT_COLUMNS = {
    None: "n_valid",
    **rules.ERROR_COUNT_COLUMNS,
    labels.UNMAPPED_CHAMBER: "n_unmapped",
}


def reconcile_files(raw: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count each source file's rows by outcome: duplicate, published or rejected (per reason)."""
    cleaned = rules.clean(
        rules.deduplicate_decisions(raw.drop("_file_hash")), spellings_from=raw
    )
    classified = rules.classify(rules.resolve(cleaned, crosswalk))
    reason = F.col("reject_reason")
    outcome_counts = classified.groupBy("_source_file").agg(
        F.count("*").alias("n_kept"),
        *(
            F.count_if(reason.eqNullSafe(value)).alias(name)
            for value, name in _OUTCOME_COUNT_COLUMNS.items()
        ),
    )
    raw_counts = raw.groupBy("_source_file").agg(F.count("*").alias("n_raw"))
    n_duplicates = (F.col("n_raw") - F.col("n_kept")).alias("n_duplicates")
    file_counts = raw_counts.join(outcome_counts, "_source_file", "left").na.fill(0)
    return file_counts.select(
        "_source_file", "n_raw", n_duplicates, *_OUTCOME_COUNT_COLUMNS.values()
    )


def trace_extract(
    extract: DataFrame, raw: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Report whether each upstream decision was published, quarantined or never loaded.

    The raw table is scanned once. A Bloom filter limits the shuffle to rows that may belong to the
    extract.
    """
    upstream = rules.with_decision_id(extract.select("_id"))
    records = rules.with_decision_id(rules.drop_unused_columns(raw))
    candidates = with_bloom_filter_flag(
        records, upstream, ["decision_id"], "wanted"
    ).filter("wanted")
    deduplicated = rules.winning_copies(
        candidates, F.col("_ingested_at"), n_raw_rows=F.count("*")
    )
    outcomes = rules.classify(
        rules.resolve(rules.clean(deduplicated), crosswalk)
    ).select(
        "decision_id",
        F.when(F.isnull("reject_reason"), "published")
        .otherwise("quarantined")
        .alias("status"),
        "reject_reason",
        "n_raw_rows",
        F.col("_ingested_at").alias("first_loaded_at"),
    )
    traced = upstream.join(outcomes, "decision_id", "left")
    return traced.na.fill({"status": "missing", "n_raw_rows": 0}).select(
        "_id", "status", "reject_reason", "n_raw_rows", "first_loaded_at"
    )


def find_conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Return the load count, variant count and differing columns of each duplicated decision.

    Duplicate ids are found from two narrow columns, and only their rows are compared in full.
    """
    records = rules.with_decision_id(raw)
    duplicate_ids = materialize(
        records.groupBy("decision_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("_ingested_at").alias("n_loads"),
        )
        .filter(F.col("n_rows") > 1),
        "repeated-ids",
    )
    duplicates = lookup_join(records, duplicate_ids, ["decision_id"], "inner")
    variants = duplicates.select(*duplicate_ids.columns, *CONTENT_COLUMNS).distinct()
    # Wrap each value in a struct so that min and max do not ignore nulls.
    conflict_flags = {
        name: F.min(F.struct(name)) != F.max(F.struct(name)) for name in CONTENT_COLUMNS
    }
    return variants.groupBy(*duplicate_ids.columns).agg(
        F.count("*").alias("n_variants"),
        concat_matching_names(conflict_flags).alias("differing_columns"),
    )


def find_suspected_duplicates(gold: DataFrame) -> DataFrame:
    """Find decisions with different ids but the same case, date, body, class, type and judge.

    Matches are rare, so only a hash of each row is shuffled to find candidates, and only those are
    compared in full.
    """
    match_keys = [
        "case_number",
        "decision_date",
        "body",
        "case_class",
        "decision_type",
        "judge_code",
    ]
    hashed = gold.select(
        "decision_id", *match_keys, F.xxhash64(*match_keys).alias("likeness")
    )
    decisions = materialize(hashed, "look-alikes").filter(is_non_empty("case_number"))
    duplicate_hashes = materialize(
        decisions.groupBy("likeness").count().filter("count > 1"), "likenesses"
    )
    groups = with_group_totals(
        lookup_join(decisions, duplicate_hashes, ["likeness"], "left_semi"),
        match_keys,
        ["decision_id"],
        first_id=(F.min, "decision_id"),
        group_size=(F.sum, F.lit(1)),
    )
    duplicates = groups.filter("group_size > 1")
    return duplicates.select("decision_id", "case_number", "first_id", "group_size")


def profile_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Profile string columns in a single scan.

    Returns exact null, empty and distinct counts, min, max, max length and the most frequent value.
    """
    schema = "column_name string, value string, n_rows bigint"
    zero_counts = create_small_df(
        df.sparkSession, [(name, None, 0) for name in columns], schema
    )
    value, n_rows = F.col("value"), F.col("n_rows")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-n_rows).alias("rank"), value))
    )
    return (
        value_counts(df, columns)
        .union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(F.when(value.isNull(), n_rows)).alias("n_null"),
            F.sum(F.when(value == "", n_rows).otherwise(0)).alias("n_empty"),
            F.count(value).alias("n_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(-most_frequent["rank"]).alias("top_count"),
        )
    )


def profile_spellings(df: DataFrame, columns: list[str]) -> DataFrame:
    """List each spelling with its normalised form and that form's most frequent spelling."""
    spelling_counts = value_counts(df, columns).select(
        "column_name",
        F.col("value").alias("spelling"),
        with_optimizer_barrier(normalise("value")).alias("normalised"),
        "n_rows",
    )
    grouped = with_group_totals(
        spelling_counts.filter(is_non_empty("normalised")),
        ["column_name", "normalised"],
        ["spelling"],
        n_spellings=(F.sum, F.lit(1)),
        usual=(F.min, F.struct(-F.col("n_rows"), "spelling")),
    )
    return grouped.withColumn("usual_spelling", F.col("usual.spelling")).drop("usual")


def audit_dates(raw: DataFrame) -> DataFrame:
    """Count valid, invalid, implausible and date-shifted decision timestamps per load month."""
    digits = extract_first_integer("dthrmov")
    millis = F.col("decision_millis")
    decision_date = F.col("decision_date")
    invalid_reasons = [
        (digits.rlike("^0*[1-9]"), "overflow"),
        (is_non_empty(digits), "not_positive"),
    ]
    status_rules = [
        (decision_date.isNull(), first_match(invalid_reasons, "no_number")),
        (decision_date < EARLIEST_PLAUSIBLE_DATE, "too_early"),
        (millis > seconds_of_time(F.col("_ingested_at")) * 1000, "after_load"),
        (decision_date != epoch_millis_to_date(millis), "day_shift"),
    ]
    groups = rules.clean(raw).groupBy(
        month_text(F.col("_ingested_at")).alias("load_month"),
        first_match(status_rules, "plain").alias("verdict"),
    )
    return groups.agg(
        F.count("*").alias("n_rows"),
        F.min(decision_date).alias("first_date"),
        F.max(decision_date).alias("last_date"),
    )


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw row count of each loaded file against its row outcomes."""
    raw = read_table(spark, data_dir, "raw_decisions")
    return reconcile_files(raw, rules.read_crosswalk(spark, data_dir))


def source_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of every decision in the extract, to find those that were never loaded."""
    raw = read_table(spark, data_dir, "raw_decisions")
    return trace_extract(
        read_extract(spark, data_dir), raw, rules.read_crosswalk(spark, data_dir)
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicts between duplicates, since keeping the first row hides later corrections."""
    return find_conflicting_duplicates(read_table(spark, data_dir, "raw_decisions"))


def reissued_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decisions that appear in gold more than once under different ids."""
    return find_suspected_duplicates(rules.read_gold(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw source column to detect blanks, constants and anomalous values."""
    return profile_columns(
        read_table(spark, data_dir, "raw_decisions"), list(SOURCE_COLUMNS)
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all raw spellings of each class and body name."""
    return profile_spellings(
        read_table(spark, data_dir, "raw_decisions"), ["classe", "nomeorgjulg"]
    )


def date_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quality of raw decision timestamps by load month."""
    return audit_dates(read_table(spark, data_dir, "raw_decisions"))
