"""The eighteen data quality checks for the silver and gold tables, and reports of violations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from docketry.functions import labels
from docketry.operators import checks
from docketry.operators.checks import Check, FailureCountMode, not_null, one_of, unique
from docketry.plans import rules
from docketry.runtime import materialize
from docketry.sources.tables import SOURCE_COLUMNS, read_table


def looks_current(body: Column) -> Column:
    """Return whether a body name matches the post-reform chamber naming pattern."""
    return body.contains(labels.CURRENT_CHAMBER_KEYWORD)


def looks_former(body: Column) -> Column:
    """Return whether a body name matches the pre-reform civil chamber naming pattern."""
    return body.endswith(labels.FORMER_CHAMBER_SUFFIX)


CHECKS = (
    not_null(1, "crosswalk", "chamber"),
    unique(2, "crosswalk", "chamber"),
    one_of(3, "crosswalk", "area", labels.CROSSWALK_AREAS),
    unique(4, "crosswalk", "legacy_number"),
    not_null(5, "valid", "decision_id"),
    unique(6, "valid", "decision_id"),
    not_null(7, "valid", "decision_date"),
    one_of(8, "valid", "decision_type", labels.DECISION_TYPES),
    one_of(9, "valid", "area", labels.AREAS),
    one_of(10, "valid", "class_group", labels.CLASS_GROUPS),
    Check(
        11,
        "valid",
        "body",
        "is in the crosswalk if it is a current chamber",
        looks_current,
        FailureCountMode.ROWS,
        parent=("crosswalk", "chamber"),
    ),
    not_null(12, "quarantine", "reject_reason"),
    not_null(13, "gold", "decision_id"),
    unique(14, "gold", "decision_id"),
    not_null(15, "gold", "area"),
    not_null(16, "gold", "month"),
    one_of(17, "gold", "is_single_judge", (0, 1)),
    Check(
        18,
        "valid",
        "body",
        "is no untranslated former name",
        looks_former,
        FailureCountMode.VALUES,
    ),
)


def check_model(model: str, tables: Mapping[str, DataFrame]) -> list[Row]:
    """Run one model's checks and return a result row per check."""
    model_checks = [check for check in CHECKS if check.table == model]
    return checks.run_checks(tables, model_checks).collect() if model_checks else []


def check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks on the tables derived from the raw data, without stopping on failures."""
    crosswalk = rules.read_crosswalk(spark, data_dir)
    required_columns = dict.fromkeys(
        check.column for check in CHECKS if check.table != "crosswalk"
    )
    enriched = rules.build_gold(
        rules.read_treated(spark, data_dir), keep=["reject_reason"]
    )
    treated = materialize(enriched.select(*required_columns), "checked-columns")
    valid = rules.valid_of(treated)
    quarantine = rules.quarantine_of(treated)
    tables = {
        "crosswalk": crosswalk,
        "valid": valid,
        "quarantine": quarantine,
        "gold": valid,
    }
    return checks.run_checks(tables, CHECKS).orderBy("check_no")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every null in the raw source columns, with its record id and source file."""
    raw = read_table(spark, data_dir, "raw_decisions")
    return checks.find_null_cells(raw, SOURCE_COLUMNS, keep=["_id", "_source_file"])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw ids and document codes by exact match."""
    duplicates = checks.find_duplicate_values(
        read_table(spark, data_dir, "raw_decisions"), ["_id", "coddoc"]
    )
    return duplicates.withColumnRenamed("value", "repeated_value")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw decision types and crosswalk areas that are not among the accepted values."""
    decisions = read_table(spark, data_dir, "raw_decisions")
    chambers = read_table(spark, data_dir, "raw_chambers")
    invalid_types = checks.find_unaccepted_values(
        decisions, "descrtipdoc", (labels.RAW_PANEL, labels.RAW_SINGLE_JUDGE)
    )
    invalid_areas = checks.find_unaccepted_values(
        chambers, "area", labels.CROSSWALK_AREAS
    )
    return invalid_types.union(invalid_areas).withColumnRenamed("value", "bad_value")


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid decisions whose body looks like a current chamber but is not in the crosswalk."""
    candidates = rules.read_gold(spark, data_dir).filter(looks_current(F.col("body")))
    orphans = checks.find_orphan_rows(
        candidates, "body", rules.read_crosswalk(spark, data_dir), "chamber"
    )
    return orphans.select("decision_id", "body")


def check_unmapped_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid decisions for each legacy chamber name that was not mapped to a current one."""
    unmapped = rules.read_gold(spark, data_dir).filter(looks_former(F.col("body")))
    return unmapped.groupBy("body").agg(F.count("*").alias("n_decisions"))
