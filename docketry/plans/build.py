"""Build the bronze, silver and gold layers from raw data, with optional data quality checks."""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from docketry.plans import rules
from docketry.plans.checklist import check_model
from docketry.runtime import run_concurrently, create_scratch_folder, create_small_df
from docketry.sources.tables import (
    CHAMBER_COLUMNS,
    LINEAGE_COLUMNS,
    SOURCE_COLUMNS,
    conform_columns,
    read_table,
    table_path,
)
from docketry.sources.warehouse import LAYERS, Warehouse

# Target table for each model, in build order.
MODEL_TABLES = {
    "crosswalk": "silver.crosswalk",
    "treated": "silver.treated",
    "valid": "silver.valid",
    "quarantine": "silver.quarantine",
    "gold": "gold.decisions",
}
CHECK_RESULTS = "audit.check_results"
OUTCOME_SCHEMA = "model string, status string, n_rows bigint, failed_checks string"

_RAW_COLUMNS = {
    "decisions": SOURCE_COLUMNS + LINEAGE_COLUMNS,
    "chambers": CHAMBER_COLUMNS,
}


@dataclass
class Build:
    """The tables written by a build and their check results, keyed by model."""

    spark: SparkSession
    tables: dict[str, DataFrame] = field(default_factory=dict)
    checks: dict[str, list[Row]] = field(default_factory=dict)

    def failed_checks(self, model: str) -> list[int]:
        """Return the sorted check numbers that failed for the model."""
        return sorted(
            row.check_no for row in self.checks.get(model, []) if not row.passed
        )

    @property
    def succeeded(self) -> bool:
        """Whether gold was published and no check failed."""
        return "gold" in self.tables and not any(map(self.failed_checks, self.checks))

    def outcomes(self) -> list[tuple]:
        """Return an ``OUTCOME_SCHEMA`` row per model: ``ok``, ``failed`` or ``skipped``."""

        def get_outcome(model: str) -> tuple:
            if model not in self.tables:
                return model, "skipped", None, None
            failed = ",".join(map(str, self.failed_checks(model)))
            return (
                model,
                "failed" if failed else "ok",
                self.tables[model].count(),
                failed,
            )

        return run_concurrently(
            self.spark, *(partial(get_outcome, model) for model in MODEL_TABLES)
        )


def open_warehouse(
    spark: SparkSession, raw_dir: str, root: str | None = None
) -> Warehouse:
    """Open a warehouse with ``raw_dir`` as its raw layer. ``root`` defaults to a scratch folder."""
    warehouse = Warehouse(spark, root or create_scratch_folder(spark, "warehouse"))
    for source in _RAW_COLUMNS:
        warehouse.attach(f"raw.{source}", table_path(raw_dir, f"raw_{source}"))
    return warehouse


def publish_bronze(warehouse: Warehouse) -> list[DataFrame]:
    """Publish both raw tables unchanged as bronze and return them with the expected columns."""

    def publish_source(source: str) -> DataFrame:
        warehouse.attach(f"bronze.{source}", warehouse.location(f"raw.{source}"))
        return conform_columns(warehouse.read(f"bronze.{source}"), _RAW_COLUMNS[source])

    return run_concurrently(
        warehouse.spark,
        lambda: publish_source("decisions"),
        lambda: publish_source("chambers"),
    )


def build_layers(warehouse: Warehouse, gated: bool = False) -> Build:
    """Rebuild bronze, silver and gold from the raw layer.

    A gated build checks each table before building its dependents. Tables downstream of a failure
    are skipped, so readers keep their last good version. Results are written to ``CHECK_RESULTS``.
    """
    spark = warehouse.spark
    build = Build(warehouse.spark)
    decisions, chambers = publish_bronze(warehouse)
    crosswalk = rules.build_crosswalk(chambers)

    def write_model(model: str, df: DataFrame) -> None:
        build.tables[model] = warehouse.replace(MODEL_TABLES[model], df)

    def validate_model(model: str, df: DataFrame) -> None:
        build.checks[model] = check_model(model, {"crosswalk": crosswalk, model: df})

    def publish(**models: DataFrame) -> None:
        steps = (write_model, validate_model) if gated else (write_model,)
        run_concurrently(
            spark,
            *(partial(step, *model) for model in models.items() for step in steps),
        )

    publish(crosswalk=crosswalk)
    if not build.failed_checks("crosswalk"):
        publish(treated=rules.treat(decisions, build.tables["crosswalk"]))
        valid = rules.valid_of(build.tables["treated"])
        quarantine = rules.quarantine_of(build.tables["treated"])
        gold = rules.build_gold(valid)
        if gated:
            publish(valid=valid, quarantine=quarantine)
            if not build.failed_checks("valid"):
                publish(gold=gold)
        else:
            publish(valid=valid, quarantine=quarantine, gold=gold)
    if gated:
        results = [
            (model, *row) for model, rows in build.checks.items() for row in rows
        ]
        schema = "model string, check_no int, check_name string, failures bigint, passed boolean"
        warehouse.replace(
            CHECK_RESULTS, create_small_df(spark, results, schema).coalesce(1)
        )
    return build


def count_layers(warehouse: Warehouse) -> DataFrame:
    """List the current warehouse tables with row counts. An empty layer gets a placeholder row."""
    spark = warehouse.spark
    tables = warehouse.read_all()
    counts = dict(
        zip(
            tables, run_concurrently(spark, *(table.count for table in tables.values()))
        )
    )
    rows = []
    for layer in LAYERS:
        layer_rows = [
            (*name.split("."), n)
            for name, n in counts.items()
            if name.startswith(f"{layer}.")
        ]
        rows += layer_rows or [(layer, "", 0)]
    numbered_rows = [(*row, position) for position, row in enumerate(rows, start=1)]
    return create_small_df(
        spark,
        numbered_rows,
        "layer string, table_name string, n_rows bigint, sort_pos int",
    )


def bronze_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze decisions: every raw row, including invalid rows and duplicates."""
    decisions, _ = publish_bronze(open_warehouse(spark, data_dir))
    return decisions


def clean_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed crosswalk from current chambers to their area and former name."""
    warehouse = open_warehouse(spark, data_dir)
    return warehouse.replace(
        MODEL_TABLES["crosswalk"], rules.read_crosswalk(spark, data_dir)
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest loaded raw record for each decision, unchanged."""
    return rules.deduplicate_decisions(read_table(spark, data_dir, "raw_decisions"))


def clean_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decision's normalised text fields, decoded type, codes and date."""
    return rules.read_cleaned(spark, data_dir).select(*rules.CLEAN_COLUMNS)


def resolve_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decision's current body name, area and crosswalk match details."""
    resolved = rules.resolve(
        rules.read_cleaned(spark, data_dir), rules.read_crosswalk(spark, data_dir)
    )
    return resolved.select(
        "decision_id",
        "body_original",
        "lookup_key",
        "body",
        "area",
        "from_legacy_name",
        "unmapped",
    )


def treated_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every decision, cleaned, mapped and tagged with any reject reason."""
    return _store_from_treated(spark, data_dir, "treated", lambda df: df)


def valid_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the decisions that passed every rule."""
    return _store_from_treated(spark, data_dir, "valid", rules.valid_of)


def quarantined_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rejected decisions, each with its first matching reject reason."""
    return _store_from_treated(spark, data_dir, "quarantine", rules.quarantine_of)


def _store_from_treated(
    spark: SparkSession,
    data_dir: str,
    model: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    warehouse = open_warehouse(spark, data_dir)
    decisions, chambers = publish_bronze(warehouse)
    treated = rules.treat(decisions, rules.build_crosswalk(chambers))
    return warehouse.replace(MODEL_TABLES[model], transform(treated))


def gold_decisions(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Build every layer from the raw tables, including quarantine, and return the gold table."""
    return build_layers(open_warehouse(spark, data_dir, warehouse_root)).tables["gold"]


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new warehouse's table row counts after loading and again after building."""
    warehouse = open_warehouse(spark, data_dir)
    counts_by_stage = {"loaded": count_layers(warehouse)}
    build_layers(warehouse)
    counts_by_stage["built"] = count_layers(warehouse)
    labelled_counts = (
        df.select(F.lit(stage).alias("stage"), "*")
        for stage, df in counts_by_stage.items()
    )
    return reduce(DataFrame.union, labelled_counts)
