"""Extract records, fingerprints and schema drift from delivered files."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.operators.joins import lookup_join, with_group_totals
from docketry.plans.ingest import ARCHIVES, SOURCES, open_landing, unpack_archives
from docketry.runtime import materialize, run_concurrently, create_scratch_folder
from docketry.sources.csv_text import header_names
from docketry.sources.landing import LandingZone
from docketry.sources.tables import (
    CHAMBER_COLUMNS,
    LINEAGE_COLUMNS,
    SOURCE_COLUMNS,
    conform_columns,
    read_table,
)

_log = logging.getLogger(__name__)


def unpack_source_archive(
    spark: SparkSession, data_dir: str, source: str
) -> tuple[LandingZone, DataFrame]:
    """Unpack one source's archived deliveries and return its landing zone and manifest."""
    landing = open_landing(spark, unpack_archives(spark, data_dir, [source]), source)
    return landing, landing.manifest(landing.deliveries())


def archived_file_ids(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Return the archive's ``file_id`` for each ``delivered_at`` and ``file_name``."""
    archive = read_table(spark, data_dir, ARCHIVES[source])
    return archive.select("delivered_at", "file_name", "file_id")


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Count the files containing each column per delivery, and flag added or dropped columns.

    ``files`` must have ``delivered_at`` and a ``columns`` array of header names. Required columns
    are always reported, even if no file contains them.
    """
    delivery_window = Window.orderBy("delivered_at")
    deliveries = (
        files.groupBy("delivered_at")
        .agg(F.count("*").alias("n_files"))
        .withColumn("is_first", F.row_number().over(delivery_window) == 1)
        .withColumn("next_at", F.lead("delivered_at").over(delivery_window))
    )
    column_names = F.explode(
        F.array_distinct(F.transform("columns", lambda name: F.lower(name)))
    )
    file_columns = files.select("delivered_at", column_names.alias("column_name"))
    # Emit each column for both its own delivery and the next one, to detect dropped columns.
    occurrences = (
        file_columns.groupBy(*file_columns.columns)
        .count()
        .join(deliveries, "delivered_at")
        .selectExpr(
            "column_name", "stack(2, delivered_at, count, false, next_at, 0L, true)"
        )
        .toDF("column_name", "delivered_at", "n_files_with", "was_there")
    )
    required = F.explode(F.lit(list(SOURCE_COLUMNS)))
    column_counts = (
        occurrences.union(
            deliveries.select(required, "delivered_at", F.lit(0), F.lit(False))
        )
        .groupBy("delivered_at", "column_name")
        .agg(
            F.sum("n_files_with").alias("n_files_with"),
            F.bool_or("was_there").alias("was_there"),
        )
    )
    is_present = F.col("n_files_with") > 0
    is_unchanged = F.col("is_first") | (is_present == F.col("was_there"))
    return column_counts.join(deliveries, "delivered_at").select(
        "delivered_at",
        "column_name",
        F.col("column_name").isin(*SOURCE_COLUMNS).alias("is_required"),
        "n_files_with",
        (F.col("n_files") - F.col("n_files_with")).alias("n_files_without"),
        F.when(is_unchanged, "same")
        .when(is_present, "added")
        .otherwise("dropped")
        .alias("drift"),
    )


def latest_decision_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery's source columns unmodified, for inspection before ingestion."""
    archive = read_table(spark, data_dir, ARCHIVES["decisions"])
    landing = open_landing(spark, create_scratch_folder(spark, "landing"), "decisions")
    latest_delivered_at = archive.agg(F.max("delivered_at")).scalar()
    landing.unpack(archive.filter(F.col("delivered_at") == latest_delivered_at))
    latest = landing.deliveries()
    return conform_columns(
        landing.records(landing.manifest(latest), latest), SOURCE_COLUMNS
    )


def crosswalk_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four crosswalk fields and lineage for every record in the readable documents."""
    landing, manifest = unpack_source_archive(spark, data_dir, "chambers")
    return conform_columns(
        landing.records(manifest, landing.deliveries()),
        CHAMBER_COLUMNS + LINEAGE_COLUMNS,
    )


def ingest_decision_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all delivered CSV records and return their source and lineage columns."""
    landing, manifest = unpack_source_archive(spark, data_dir, "decisions")
    records = materialize(
        landing.records(manifest, landing.deliveries()), "decision-records"
    )
    return conform_columns(records, SOURCE_COLUMNS + LINEAGE_COLUMNS)


def ingest_crosswalk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the delivered crosswalk records and return one row per field.

    The documents are edited by hand, so their keys vary. Paths of unreadable documents are logged.
    """
    landing, manifest = unpack_source_archive(spark, data_dir, "chambers")

    def log_unreadable_files() -> None:
        unreadable = manifest.filter(F.isnotnull("problem")).select("path", "problem")
        for path, error in unreadable.toLocalIterator():
            _log.warning("Cannot read the crosswalk %s: %s", path, error)

    fields, *_ = run_concurrently(
        spark,
        lambda: materialize(landing.fields(manifest), "crosswalk-fields"),
        lambda: materialize(
            landing.records(manifest, landing.deliveries()), "crosswalk-records"
        ),
        log_unreadable_files,
    )
    file_ids = archived_file_ids(spark, data_dir, "chambers")
    return lookup_join(fields, file_ids, ["delivered_at", "file_name"], "inner").select(
        "file_id",
        "record_no",
        F.explode("fields").alias("field_name", "field_value"),
        F.col("fingerprint").alias("_file_hash"),
    )


def file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's size and fingerprint, and the ID of the earliest identical file."""

    def load_file_metadata(source: str) -> DataFrame:
        _, manifest = unpack_source_archive(spark, data_dir, source)
        files = manifest.join(
            archived_file_ids(spark, data_dir, source), ["delivered_at", "file_name"]
        )
        return files.withColumn("source_name", F.lit(source))

    files = reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(load_file_metadata, s) for s in SOURCES)),
    )
    arrival_order = F.struct("delivered_at", "file_id")
    return with_group_totals(
        files, ["source_name", "fingerprint"], ["file_id"], first=(F.min, arrival_order)
    ).select(
        "source_name",
        "file_id",
        "n_bytes",
        "fingerprint",
        F.col("first.file_id").alias("first_file_id"),
    )


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``detect_header_drift`` on archived exports to catch schema changes before loading."""
    files = read_table(spark, data_dir, "export_files")
    return detect_header_drift(
        files.select("delivered_at", header_names(F.col("file_text")).alias("columns"))
    )
