"""Export the court's extract as CSV, restricted to the columns approved for release."""

import math
import uuid
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.dates import millis_or_zero
from docketry.operators.quantiles import IntegerOrderStatistics
from docketry.operators.sampling import sample_predicates
from docketry.runtime import create_scratch_folder, create_small_df
from docketry.sources.csv_text import read_csv, write_csv
from docketry.sources.storage import StorageFolder
from docketry.sources.tables import (
    SOURCE_COLUMNS,
    read_required_columns,
    read_table,
    table_path,
)

OLDEST_BATCH, FULL_BATCH = 1, 2
OLDEST_SHARE = Fraction("0.8")

# Fraction of rows injected with each defect in a drill, and the default sampling seed.
DEFECT_RATES = {
    "noised": Fraction("0.01"),
    "blanked": Fraction("0.005"),
    "copied": Fraction("0.005"),
}
SEED = 42

_ROWS_PER_DELIVERED_FILE = 100_000


def batch_rows(
    spark: SparkSession, extract_path: str, batch: int, defect_seed: int | None = None
) -> DataFrame:
    """Return the rows to export: the oldest 80% of decisions for batch 1, or all for batch 2.

    If ``defect_seed`` is set, defects are injected first. Fails fast if a column is missing.
    """
    if batch not in (OLDEST_BATCH, FULL_BATCH):
        raise ValueError(f"The batch is {OLDEST_BATCH} or {FULL_BATCH}, not {batch}")
    rows = read_required_columns(spark, extract_path, SOURCE_COLUMNS)
    if defect_seed is not None:
        rows = with_defects(rows, defect_predicates(rows, defect_seed))
    return filter_oldest_share(rows, OLDEST_SHARE) if batch == OLDEST_BATCH else rows


def export_batch(
    spark: SparkSession,
    extract_path: str,
    output_folder: str,
    batch: int,
    defect_seed: int | None = None,
) -> DataFrame:
    """Overwrite ``<output_folder>/decisions`` with ``batch_rows`` and read the result back."""
    return write_export(
        batch_rows(spark, extract_path, batch, defect_seed), output_folder
    )


def deliver(rows: DataFrame, landing_root: str, delivered_at: datetime) -> str:
    """Write the rows to the landing zone as a delivery and return its location.

    The delivery is published atomically. The same rows produce identical files regardless of
    partitioning, so ingestion can detect unchanged data. A naive ``delivered_at`` is read as UTC.
    """
    n_files = max(1, math.ceil(rows.count() / _ROWS_PER_DELIVERED_FILE))
    string_rows = rows.select(
        *(F.col(name).cast("string") for name in rows.columns)
    ).na.fill("")
    partitioned = string_rows.repartition(n_files, *rows.columns).sortWithinPartitions(
        *rows.columns
    )
    landing = StorageFolder(rows.sparkSession, f"{landing_root}/decisions")
    staging_name = f"upload-{uuid.uuid4().hex}"
    delivery_name = f"{delivered_at:%Y%m%dT%H%M%S.%f%z}"
    write_csv(partitioned, landing / staging_name)
    landing.move(staging_name, delivery_name)
    return landing / delivery_name


def write_export(rows: DataFrame, output_folder: str) -> DataFrame:
    """Write the rows as CSV and read them back."""
    location = f"{output_folder}/decisions"
    write_csv(rows, location)
    return read_csv(rows.sparkSession, location, rows.columns)


def filter_oldest_share(rows: DataFrame, share: Fraction) -> DataFrame:
    """Keep rows at or below the exact timestamp quantile, including all ties and undated rows."""
    time_ms = millis_or_zero("dthrmov")
    time_stats = IntegerOrderStatistics(rows, time_ms)
    if time_stats.n_rows == 0:
        return rows
    return rows.filter(time_ms <= math.floor(time_stats.quantiles([share])[0]))


def defect_predicates(rows: DataFrame, seed: int = SEED) -> dict[str, Column]:
    """Return a sampling predicate on ``_id`` for each defect in ``DEFECT_RATES``."""
    return sample_predicates(rows, ["_id"], DEFECT_RATES, seed)


def with_text_noise(rows: DataFrame, column: str, predicate: Column) -> DataFrame:
    """Lowercase and pad ``column`` in matching rows to mimic data entry errors. Nulls stay null."""
    noisy = F.concat(F.lit("  "), F.lower(column), F.lit(" "))
    return rows.withColumn(column, F.when(predicate, noisy).otherwise(F.col(column)))


def with_blanks(rows: DataFrame, column: str, predicate: Column) -> DataFrame:
    """Set ``column`` to an empty string in rows matching ``predicate``."""
    return rows.withColumn(column, F.when(predicate, "").otherwise(F.col(column)))


def with_duplicates(rows: DataFrame, predicate: Column) -> DataFrame:
    """Duplicate the rows matching ``predicate``."""
    copies = F.sequence(F.lit(1), F.when(predicate, 2).otherwise(1))
    return rows.withColumn("_copy", F.explode(copies)).drop("_copy")


def with_defects(rows: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """Inject all three defects. Duplication runs last so both copies share any other defects."""
    noisy_rows = with_text_noise(rows, "classe", predicates["noised"])
    return with_duplicates(
        with_blanks(noisy_rows, "dthrmov", predicates["blanked"]), predicates["copied"]
    )


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract's exportable columns. Decision texts and judge names are never read."""
    return read_required_columns(
        spark, table_path(data_dir, "court_extract"), SOURCE_COLUMNS
    )


def export_full_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full extract and return the written rows, with all columns as strings."""
    extract_path = table_path(data_dir, "court_extract")
    return export_batch(
        spark, extract_path, create_scratch_folder(spark, "export"), FULL_BATCH
    )


def export_oldest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the oldest 80% of the extract and return the written rows."""
    extract_path = table_path(data_dir, "court_extract")
    return export_batch(
        spark, extract_path, create_scratch_folder(spark, "export"), OLDEST_BATCH
    )


def export_with_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export with injected defects and return each written record's defects for drill scoring."""
    rows = read_extract(spark, data_dir)
    predicates = defect_predicates(rows)
    exported = write_export(
        with_defects(rows, predicates), create_scratch_folder(spark, "export")
    )
    return (
        exported.groupBy(*SOURCE_COLUMNS)
        .count()
        .select(
            *SOURCE_COLUMNS,
            predicates["noised"].alias("noised"),
            predicates["blanked"].alias("blanked"),
            F.col("count").cast("int").alias("n_copies"),
        )
    )


def batch_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first batch's exact cutoff timestamp and the extract's row count."""
    time_stats = IntegerOrderStatistics(
        read_extract(spark, data_dir), millis_or_zero("dthrmov")
    )
    cutoffs = time_stats.quantiles([OLDEST_SHARE]) if time_stats.n_rows else []
    rows = [(float(cutoff), time_stats.n_rows) for cutoff in cutoffs]
    return create_small_df(spark, rows, "time_ms double, n_rows bigint")


def oldest_raw_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest 80% of the raw table, for rebuilding a warehouse in two batches."""
    return filter_oldest_share(
        read_table(spark, data_dir, "raw_decisions"), OLDEST_SHARE
    )
