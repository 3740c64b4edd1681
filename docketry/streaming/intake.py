"""Streaming ingestion: load files into bronze and route records to accepted or quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.plans import rules
from docketry.plans.deliveries import archived_file_ids
from docketry.runtime import run_concurrently, create_scratch_folder, task_count
from docketry.sources.increments import StepTable
from docketry.sources.landing import CsvLandingZone, scanned_path
from docketry.sources.storage import StorageFolder
from docketry.sources.tables import (
    LINEAGE_COLUMNS,
    SOURCE_COLUMNS,
    read_table,
    text_schema,
)
from docketry.streaming.job import (
    REPLAY_WAVES,
    RecordStreamJob,
    StreamJob,
    release_waves,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILES_PER_BATCH = 10_000


class BronzeIngestJob(StreamJob):
    """Appends the records of each new CSV file to bronze exactly once, with lineage columns.

    Every column of a file is stored; ``result`` exposes the source columns.
    """

    def __init__(self, spark: SparkSession, location: str, landing: str):
        super().__init__(spark, location)
        self._landing = landing
        schema = f"{text_schema(SOURCE_COLUMNS + LINEAGE_COLUMNS)}, _delivered_at timestamp_ntz"
        self._bronze = StepTable(spark, self.folder / "bronze", schema)

    def watch(self) -> DataFrame:
        """Return a streaming DataFrame of the files in the landing zone."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", _FILES_PER_BATCH)
        return reader.load(f"{self._landing}/[0-9]*", "binaryFile", _BINARY_FILE_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Select only file paths: a stream has a fixed schema, but each file has its own header."""
        return stream_df.select(scanned_path().alias("path"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Read the new files the same way as batch ingestion and append them to bronze."""
        landing_zone = CsvLandingZone(batch_df.sparkSession, self._landing)
        manifest_df = landing_zone.describe(
            batch_df.repartition(task_count(self.spark), "path")
        )
        paths = [row.path for row in manifest_df.select("path").collect()]
        self._bronze.write(
            landing_zone.records(manifest_df, paths, exact_time=True), batch_id
        )

    def result(self) -> DataFrame:
        """Return the bronze table."""
        return self._bronze.all()


class QuarantineRouter(RecordStreamJob):
    """Validates each record independently and appends it to the accepted or quarantine table."""

    def __init__(self, spark: SparkSession, location: str, crosswalk: DataFrame):
        super().__init__(spark, location)
        self._crosswalk = crosswalk
        schema = f"{rules.TREATED_SCHEMA}, _ingested_at timestamp_ntz"
        self.accepted = StepTable(spark, self.folder / "accepted", schema)
        self.quarantine = StepTable(spark, self.folder / "quarantine", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Drop unused columns and add the decision ID. Stateless, so duplicates are kept."""
        return rules.with_decision_id(rules.drop_unused_columns(stream_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Evaluate the rules once and write both output tables."""
        resolved_df = rules.resolve(
            rules.clean(batch_df, spellings_from=batch_df), self._crosswalk
        )
        classified_df = (
            rules.classify(resolved_df).select(*self.accepted.columns).persist()
        )
        try:
            run_concurrently(
                self.spark,
                lambda: self.accepted.write(rules.valid_of(classified_df), batch_id),
                lambda: self.quarantine.write(
                    rules.quarantine_of(classified_df), batch_id
                ),
            )
        finally:
            classified_df.unpersist()

    def result(self) -> DataFrame:
        """Return the union of both tables, with a ``route`` column naming each row's table."""
        accepted_df = self.accepted.all().select(F.lit("accepted").alias("route"), "*")
        return accepted_df.union(self.quarantine.all().select(F.lit("quarantine"), "*"))


def stream_land_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archived files in waves, restarting between waves, and return per-file counts."""
    folder = StorageFolder(spark, create_scratch_folder(spark, "bronze-stream"))
    staging_zone = CsvLandingZone(spark, folder / "held")
    staging_zone.unpack(read_table(spark, data_dir, "export_files"))
    delivery_paths = [f"held/{name}" for name in staging_zone.deliveries()]
    waves = filter(
        None, (delivery_paths[wave::REPLAY_WAVES] for wave in range(REPLAY_WAVES))
    )

    job = BronzeIngestJob(spark, folder.location, folder / "landing")
    bronze_df = job.replay(job.watch(), release_waves(folder, waves, "landing"))
    file_keys = F.col("_delivered_at").alias("delivered_at"), F.col(
        "_source_file"
    ).alias("file_name")
    file_counts_df = bronze_df.groupBy(*file_keys).agg(
        F.count("*").alias("n_records"),
        F.sum(F.length(F.concat_ws("", *SOURCE_COLUMNS))).alias("n_chars"),
        F.count_if(F.coalesce("dthrmov", F.lit("")) == "").alias("n_blank_dates"),
    )
    file_ids_df = archived_file_ids(spark, data_dir, "decisions")
    joined_df = file_ids_df.join(file_counts_df, ["delivered_at", "file_name"], "left")
    return joined_df.drop("delivered_at", "file_name").na.fill(0)


def stream_route_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw records through validation and return each record with its route."""
    crosswalk_df = rules.read_crosswalk(spark, data_dir)
    job = QuarantineRouter(
        spark, create_scratch_folder(spark, "routing-stream"), crosswalk_df
    )
    return job.backfill(read_table(spark, data_dir, "raw_decisions")).select(
        "route",
        "decision_id",
        "_ingested_at",
        "decision_date",
        "decision_type",
        "class_group",
        "body",
        "area",
        "reject_reason",
    )
