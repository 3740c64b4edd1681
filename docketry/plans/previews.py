"""Preview each cleaning rule in isolation: every distinct input, its output and its row count.

Use these to see which values a rule affects before changing it, or to debug an unexpected label.
Values are aggregated first, so a rule runs once per distinct value.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions import dates, labels, numbers, text
from docketry.plans import checklist, reports, rules
from docketry.sources.tables import read_table


def preview_rules(
    rows: DataFrame, column: str, **transforms: Callable[[Column], Column]
) -> DataFrame:
    """Return each distinct value of ``column`` with ``n_rows`` and every named rule's output."""
    counts = rows.groupBy(column).agg(F.count("*").alias("n_rows"))
    return counts.withColumns(
        {name: rule(F.col(column)) for name, rule in transforms.items()}
    )


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_decisions")


def _read_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.clean(_read_raw(spark, data_dir))


def trimmed_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview class names with leading and trailing spaces trimmed."""
    return preview_rules(_read_raw(spark, data_dir), "classe", trimmed=text.trim_spaces)


def squeezed_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview body names with consecutive whitespace collapsed to a single space."""
    return preview_rules(
        _read_raw(spark, data_dir), "nomeorgjulg", squeezed=text.squeeze_whitespace
    )


def unaccented_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview body names with accents removed."""
    return preview_rules(
        _read_raw(spark, data_dir), "nomeorgjulg", unaccented=text.strip_accents
    )


def recased_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview class names in uppercase (as in cleaning) and lowercase (as in noise injection)."""
    return preview_rules(
        _read_raw(spark, data_dir), "classe", upper_case=F.upper, lower_case=F.lower
    )


def nullable_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview normalised class names, with empty results converted to null."""
    classes = preview_rules(
        _read_raw(spark, data_dir), "classe", case_class=text.normalise
    )
    return classes.withColumn("case_class", text.null_if_empty("case_class"))


def parsed_judge_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview judge codes parsed as integers, with null for unparseable values."""
    return preview_rules(
        _read_raw(spark, data_dir), "codmagrel", judge_code=numbers.parse_integer
    )


def extracted_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the epoch milliseconds extracted from each decision timestamp, or null if absent."""
    return preview_rules(
        _read_raw(spark, data_dir), "dthrmov", millis=numbers.first_integer
    )


def sortable_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the export's sort key for each decision timestamp, with 0 for unparseable values."""
    return preview_rules(
        _read_raw(spark, data_dir), "dthrmov", millis=dates.millis_or_zero
    )


def court_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the date of each decision timestamp in the court's time zone."""
    local_date = dates.epoch_millis_to_date(
        F.col("millis"), labels.COURT_UTC_OFFSET_HOURS
    )
    return extracted_times(spark, data_dir).withColumn("decision_date", local_date)


def utc_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the UTC date of each decision timestamp, as used in snapshot profiles."""
    utc_date = dates.epoch_millis_to_date(F.col("millis"))
    return extracted_times(spark, data_dir).withColumn("utc_date", utc_date)


def month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the reporting month of each decision date."""
    return preview_rules(
        _read_cleaned(spark, data_dir), "decision_date", month=dates.month_text
    )


def printed_load_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each ingestion timestamp in the formats used by profiles, histories and lineage."""
    formatters = {
        "day": dates.day_first_date,
        "moment": dates.day_first_time,
        "iso": dates.iso_utc_time,
    }
    return preview_rules(_read_raw(spark, data_dir), "_ingested_at", **formatters)


def decoded_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview whether each raw type maps to a panel decision, single-judge decision or neither."""
    return preview_rules(
        _read_raw(spark, data_dir), "descrtipdoc", decision_type=labels.decision_type
    )


def single_judge_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each decision type's single-judge flag, which is used to compute rates."""
    rule = labels.single_judge_flag
    return preview_rules(
        _read_cleaned(spark, data_dir), "decision_type", is_single_judge=rule
    )


def grouped_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the group assigned to each normalised class."""
    return preview_rules(
        _read_cleaned(spark, data_dir), "case_class", class_group=labels.class_group
    )


def keyword_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each body's keyword-based area, the fallback when it has no crosswalk match."""
    return preview_rules(
        _read_cleaned(spark, data_dir), "body_original", area=labels.area_by_keyword
    )


def chamber_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the lookup key used to match each body to a current chamber."""
    return preview_rules(
        _read_cleaned(spark, data_dir), "body_original", lookup_key=labels.chamber_key
    )


def name_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview whether the quality checks classify each body name as a current or legacy chamber."""
    checks = {
        "looks_current": checklist.looks_current,
        "looks_former": checklist.looks_former,
    }
    return preview_rules(_read_cleaned(spark, data_dir), "body_original", **checks)


def _read_resolved_names(spark: SparkSession, data_dir: str) -> DataFrame:
    names = preview_rules(_read_cleaned(spark, data_dir), "body_original")
    return rules.resolve(names, rules.read_crosswalk(spark, data_dir))


def current_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the current chamber name that each body name matches, if any."""
    chamber = F.when(~F.col("unmapped"), F.col("lookup_key")).alias("chamber")
    return _read_resolved_names(spark, data_dir).select(
        "body_original", "n_rows", chamber
    )


def former_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview whether each body name matches a legacy name, and the body it is reported under."""
    names = _read_resolved_names(spark, data_dir)
    return names.select("body_original", "n_rows", "from_legacy_name", "body")


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decisions by reject reason. Valid decisions have a null reason."""
    return preview_rules(rules.read_treated(spark, data_dir), "reject_reason")


def rounded_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each judge's exact counts alongside the percentage that would be published."""
    return reports.with_percent(
        reports.count_decisions(rules.read_gold(spark, data_dir), "judge_code")
    )
