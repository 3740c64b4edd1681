"""Business rules that turn raw decisions into the gold table, as plain DataFrame transformations.

    raw -> deduplicate_decisions -> clean -> resolve -> classify = treated -> valid -> gold
                                                                           -> quarantine

The pipeline shuffles the decisions only once, for deduplication. ``clean``, ``resolve`` and
``classify`` are row-level transformations that preserve their input columns, so the same code
works for batch tables, multi-version snapshot tables and streams.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions import labels
from docketry.functions.caching import built_once
from docketry.functions.dates import epoch_millis_to_date, month_text
from docketry.functions.numbers import first_integer, parse_integer
from docketry.functions.rows import first_match, nulls_last_key
from docketry.functions.text import fold, normalise, null_if_empty, trim_spaces
from docketry.operators.dedup import keep_first
from docketry.operators.joins import fits_broadcast, lookup_join
from docketry.operators.memo import with_memoised
from docketry.sources.tables import SOURCE_COLUMNS, column_names, read_table

# Duplicates with the same ingestion time are ordered by content to keep the result deterministic.
TIE_BREAK_COLUMNS = (*SOURCE_COLUMNS, "_source_file", "_file_hash")

# No rule reads these, and they come last in the tie-break, so they cannot affect a cleaned row.
_UNUSED_COLUMNS = ("dthrpubl", "_source_file", "_file_hash")

_KEY_HASH_DIGITS = 8

CLEAN_COLUMNS = (
    "decision_id",
    "doc_code",
    "case_number",
    "case_class",
    "decision_type",
    "decision_date",
    "body_original",
    "judge_code",
)
TREATED_SCHEMA = (
    "decision_id string, doc_code bigint, case_number string, case_class string, "
    "class_group string, decision_type string, decision_date date, body_original string, "
    "body string, area string, from_legacy_name boolean, judge_code int, reject_reason string"
)
GOLD_SCHEMA = (
    "decision_id string, case_number string, decision_date date, month string, body string, "
    "area string, from_legacy_name boolean, case_class string, class_group string, "
    "decision_type string, is_single_judge int, judge_code int"
)
TREATED_COLUMNS = column_names(TREATED_SCHEMA)
GOLD_COLUMNS = column_names(GOLD_SCHEMA)

# Maps each validation error to its count column in reports.
ERROR_COUNT_COLUMNS = {
    labels.INVALID_DATE: "n_bad_date",
    labels.UNKNOWN_DECISION_TYPE: "n_bad_type",
    labels.MISSING_CLASS: "n_no_class",
}


def build_crosswalk(chambers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the typed crosswalk, one row per raw row, with names normalised to match decisions."""
    return chambers.select(*keep, *_crosswalk_fields())


@built_once
def _crosswalk_fields() -> list[Column]:
    return [
        fold("camara_atual").alias("chamber"),
        F.upper(trim_spaces("area")).alias("area"),
        parse_integer(F.col("antiga_camara_civel")).alias("legacy_number"),
        fold("nome_antigo").alias("legacy_name"),
    ]


def with_decision_id(raw: DataFrame) -> DataFrame:
    """Add ``decision_id``, trimmed so that IDs differing only in padding are the same decision."""
    return raw.select(trim_spaces("_id").alias("decision_id"), "*")


def drop_unused_columns(raw: DataFrame) -> DataFrame:
    """Prune the columns that cleaning does not use, so they are neither read nor shuffled."""
    return raw.drop(*_UNUSED_COLUMNS)


def deduplicate_decisions(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the earliest ingested record per decision in each ``within`` group."""
    input_columns = raw.columns
    tie_breakers = [
        F.asc_nulls_last(name) for name in TIE_BREAK_COLUMNS if name in input_columns
    ]
    return keep_first(
        with_decision_id(raw), ["decision_id", *within], ["_ingested_at", *tie_breakers]
    )


def winning_copies(
    records: DataFrame,
    precedence: Column,
    extra_columns: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Keep the lowest-``precedence`` record per decision, with ``aggregates`` over all its records.

    This is ``deduplicate_decisions`` as an aggregation, so it can be kept as streaming state.
    ``records`` must have ``decision_id``. The ``extra_columns`` are taken from the selected record
    and break any remaining ties.
    """
    tie_breakers = [name for name in TIE_BREAK_COLUMNS if name in records.columns]
    fields = [*tie_breakers, "_ingested_at", *extra_columns]
    first_record = F.min(nulls_last_key(["precedence", *fields])).alias("copy")
    # A hash prefix makes sorting cheap. A single string key sorts the same in Spark as in the
    # streaming state store, so state reads and writes are sequential rather than random.
    key = F.concat(
        F.lpad(F.hex(F.xxhash64("decision_id")), _KEY_HASH_DIGITS, "0"), "decision_id"
    )
    decision_id = F.substr("key", F.lit(_KEY_HASH_DIGITS + 1)).alias("decision_id")
    return (
        records.withColumn("precedence", precedence)
        .groupBy(key.alias("key"))
        .agg(
            first_record,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(decision_id, *(f"copy.{name}" for name in fields), *aggregates)
    )


def clean(raw: DataFrame, spellings_from: DataFrame | None = None) -> DataFrame:
    """Add the typed and normalised fields. Unparseable values become null and are never imputed.

    ``spellings_from`` is a stored raw table whose common names are normalised once instead of per
    row. This cuts the time of a large build by about 20% and has no effect on the result.
    """
    column_mapping = {"case_class": "classe", "body_original": "nomeorgjulg"}
    normalised = with_memoised(raw, column_mapping, _normalised, spellings_from)
    return normalised.withColumns(_parsed_fields()).withColumns(_derived_fields())


_normalised = built_once(normalise)


@built_once
def _parsed_fields() -> dict[str, Column]:
    return {
        "doc_code": parse_integer(F.col("coddoc"), "bigint"),
        "case_number": trim_spaces("numproccnj"),
        "decision_type": labels.decision_type(F.col("descrtipdoc")),
        "decision_millis": first_integer("dthrmov"),
        "judge_code": parse_integer(F.col("codmagrel")),
    }


@built_once
def _derived_fields() -> dict[str, Column]:
    return {
        "case_class": null_if_empty("case_class"),
        "decision_date": epoch_millis_to_date(
            F.col("decision_millis"), labels.COURT_UTC_OFFSET_HOURS
        ),
    }


def deduplicate_and_clean(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate, then clean. A later valid duplicate never replaces an invalid first record."""
    return clean(
        deduplicate_decisions(drop_unused_columns(raw), within), spellings_from=raw
    )


def resolve(
    cleaned: DataFrame, crosswalk: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Map ``body_original`` to the current chamber and its area, by current or legacy name.

    The join is on name, never on number, because the court reform renumbered the chambers.
    Duplicate crosswalk names resolve to their smallest match to prevent join fan-out. Columns in
    ``within`` are additional join keys, which pair each row with one of several crosswalks.
    """
    can_broadcast = fits_broadcast(crosswalk)
    chambers = crosswalk.filter(F.isnotnull("chamber"))
    min_match = F.min(nulls_last_key(["chamber", "area"]))

    def join_crosswalk(
        df: DataFrame, join_key: str, name_col: str, output_col: str
    ) -> DataFrame:
        lookup = (
            chambers.groupBy(*within, name_col)
            .agg(min_match)
            .toDF(*within, join_key, output_col)
        )
        return lookup_join(df, lookup, [*within, join_key], small=can_broadcast)

    keyed = cleaned.withColumn("lookup_key", labels.chamber_key(F.col("body_original")))
    joined = join_crosswalk(keyed, "lookup_key", "chamber", "_current")
    joined = join_crosswalk(joined, "body_original", "legacy_name", "_legacy")
    return joined.withColumns(_resolved_fields()).drop("_current", "_legacy")


@built_once
def _resolved_fields() -> dict[str, Column]:
    original = F.col("body_original")
    return {
        "body": F.coalesce("_current.chamber", "_legacy.chamber", original),
        "area": F.coalesce(
            "_current.area", "_legacy.area", labels.area_by_keyword(original)
        ),
        "from_legacy_name": F.isnotnull("_legacy"),
        "unmapped": F.isnotnull("lookup_key") & F.isnull("_current"),
    }


def validation_errors() -> dict[str, Column]:
    """Return the error conditions for a cleaned row that do not depend on the crosswalk."""
    return {
        labels.INVALID_DATE: F.isnull("decision_date"),
        labels.UNKNOWN_DECISION_TYPE: F.isnull("decision_type"),
        labels.MISSING_CLASS: F.isnull("case_class"),
    }


def has_validation_error() -> Column:
    """Return whether a cleaned row has any of the ``validation_errors``."""
    return F.greatest(*validation_errors().values())


def error_counts() -> list[Column]:
    """Return aggregates for ``ERROR_COUNT_COLUMNS``, plus ``n_faulty`` for rows with any error."""
    counts = [
        F.count_if(condition).alias(ERROR_COUNT_COLUMNS[reason])
        for reason, condition in validation_errors().items()
    ]
    return [*counts, F.count_if(has_validation_error()).alias("n_faulty")]


def classify(resolved: DataFrame) -> DataFrame:
    """Add the class group and, for invalid rows, the first matching reject reason."""
    return resolved.withColumns(_label_fields())


@built_once
def _label_fields() -> dict[str, Column]:
    errors = {**validation_errors(), labels.UNMAPPED_CHAMBER: F.col("unmapped")}
    return {
        "class_group": labels.class_group(F.col("case_class")),
        "reject_reason": first_match(
            (condition, reason) for reason, condition in errors.items()
        ),
    }


def treat(raw: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Build the treated table: one typed row per decision, with a reject reason or null."""
    return classify(resolve(deduplicate_and_clean(raw), crosswalk)).select(
        *TREATED_COLUMNS
    )


def valid_of(treated: DataFrame) -> DataFrame:
    """Return the decisions that passed every validation rule."""
    return treated.filter(F.isnull("reject_reason")).drop("reject_reason")


def quarantine_of(treated: DataFrame) -> DataFrame:
    """Return the rejected decisions with their reasons, so they can be corrected upstream."""
    return treated.filter(F.isnotnull("reject_reason"))


def build_gold(valid: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Build the wide table that all reports read, adding the month and the single-judge flag."""
    derived = {
        "month": month_text(F.col("decision_date")),
        "is_single_judge": labels.single_judge_flag(F.col("decision_type")),
    }
    return valid.withColumns(derived).select(*GOLD_COLUMNS, *keep)


def read_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crosswalk from the raw tables in ``data_dir``."""
    return build_crosswalk(read_table(spark, data_dir, "raw_chambers"))


def read_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, deduplicate and clean the raw decisions in ``data_dir``."""
    return deduplicate_and_clean(read_table(spark, data_dir, "raw_decisions"))


def read_treated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the treated table from the raw tables in ``data_dir`` without materializing it."""
    return treat(
        read_table(spark, data_dir, "raw_decisions"), read_crosswalk(spark, data_dir)
    )


def read_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table from the raw tables in ``data_dir`` without materializing it."""
    return build_gold(valid_of(read_treated(spark, data_dir)))
