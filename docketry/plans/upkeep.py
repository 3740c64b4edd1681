"""Incremental updates of a stored gold table from new snapshots."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.rows import row_hash
from docketry.operators.joins import lookup_join
from docketry.plans.revisions import VersionedSources
from docketry.plans.rules import GOLD_COLUMNS, GOLD_SCHEMA
from docketry.runtime import (
    materialize,
    run_concurrently,
    create_scratch_folder,
    create_small_df,
    task_count,
)
from docketry.sources.increments import KeyedTable, StepTable
from docketry.sources.storage import StorageFolder

_MONTH_INDEX_SCHEMA = "month string, n_rows bigint, digest string, refresh_no int"
_MONTH_OUTCOME_SCHEMA = "month string, outcome string, n_before bigint, n_after bigint"


class IncrementalGoldTable:
    """Gold table that tracks the versions in which each row was inserted and last updated.

    The first version is a full load. Later versions write only the changed rows.
    """

    def __init__(self, spark: SparkSession, location: str):
        schema = f"{GOLD_SCHEMA}, inserted_version int, changed_version int"
        self._table = KeyedTable(spark, location, schema, "decision_id")

    def last_version(self) -> int | None:
        """Return the last committed version, from which an interrupted job resumes."""
        return self._table.last_step()

    def read(self) -> DataFrame:
        """Read the table as of ``last_version``."""
        return self._table.read()

    def apply(self, gold: DataFrame, version_no: int) -> bool:
        """Upsert and delete rows to match a version's gold. Return False if already applied."""
        last_applied = self.last_version()
        if last_applied is None:
            audit_cols = dict.fromkeys(
                ["inserted_version", "changed_version"], F.lit(version_no)
            )
            self._table.load(gold.withColumns(audit_cols), version_no)
        elif version_no > last_applied:
            self._table.apply(self._differences(gold, version_no), version_no)
        return last_applied is None or version_no > last_applied

    def _differences(self, gold: DataFrame, version_no: int) -> DataFrame:
        row = F.struct(*GOLD_COLUMNS[1:])
        version = F.lit(version_no)
        target = self.read().select(
            "decision_id", row.alias("stored"), "inserted_version"
        )
        return (
            gold.select("decision_id", row.alias("wanted"))
            .join(target, "decision_id", "full")
            .filter("wanted IS DISTINCT FROM stored")
            .select(
                "decision_id",
                "wanted.*",
                F.coalesce("inserted_version", version).alias("inserted_version"),
                version.alias("changed_version"),
                F.isnull("wanted").alias("deleted"),
            )
        )


class PartitionedGoldTable:
    """Gold table partitioned by month, so that a refresh writes only the changed partitions.

    An index records each partition's current directory, row count and checksum. A refresh writes
    new directories and then a new index, so it is atomic for readers. Unchanged partitions are
    never read during a refresh.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._rows = f"{location}/rows"
        self._index = StepTable(spark, f"{location}/index", _MONTH_INDEX_SCHEMA)

    def read(self) -> DataFrame:
        """Read the table as of the last committed refresh."""
        partitions = self._index.latest().collect()
        if not partitions:
            return create_small_df(self._spark, [], GOLD_SCHEMA)
        paths = (
            f"{self._rows}/refresh_no={row.refresh_no}/month={row.month}"
            for row in partitions
        )
        reader = self._spark.read.schema(GOLD_SCHEMA).option("basePath", self._rows)
        return reader.parquet(*paths).select(*GOLD_COLUMNS)

    def refresh(self, gold: DataFrame) -> DataFrame:
        """Sync the table with the materialized ``gold`` and return the outcome for each month."""
        # A failed refresh leaves an orphaned directory that no index references. Skip its number.
        refresh_no = len(StorageFolder(self._spark, self._rows).find("refresh_no=*"))
        before = {row.month: row for row in self._index.latest().collect()}
        after = {row.month: row for row in _monthly_checksums(gold).collect()}

        index, changed_counts, report_rows = [], {}, []
        for month in sorted(before | after):
            old, new = before.get(month), after.get(month)
            if not new:
                outcome = "dropped"
            elif old and (old.n_rows, old.digest) == (new.n_rows, new.digest):
                outcome = "kept"
                index.append(old)
            else:
                outcome = "rewritten" if old else "added"
                index.append((*new, refresh_no))
                changed_counts[month] = new.n_rows
            report_rows.append(
                (month, outcome, old.n_rows if old else 0, new.n_rows if new else 0)
            )

        self._write_months(gold, changed_counts, refresh_no)
        self._index.write(
            create_small_df(self._spark, index, _MONTH_INDEX_SCHEMA).coalesce(1),
            refresh_no,
        )
        return create_small_df(self._spark, report_rows, _MONTH_OUTCOME_SCHEMA)

    def _write_months(
        self, gold: DataFrame, row_counts: dict[str, int], refresh_no: int
    ) -> None:
        """Write one file per small month, salting larger months in proportion to row count."""
        n_tasks = task_count(self._spark)
        total_rows = sum(row_counts.values())
        file_counts = [
            (month, math.ceil(n_tasks * n_rows / total_rows))
            for month, n_rows in row_counts.items()
        ]
        files_per_month = create_small_df(
            self._spark, file_counts, "month string, n_files int"
        )
        rows = lookup_join(gold, files_per_month, ["month"], "inner")
        salted = rows.repartition(
            n_tasks, "month", F.pmod(F.xxhash64("decision_id"), "n_files")
        )
        writer = salted.drop("n_files").write.partitionBy("month")
        writer.parquet(f"{self._rows}/refresh_no={refresh_no}")


def _monthly_checksums(gold: DataFrame) -> DataFrame:
    """Count rows and sum 128-bit row hashes per month, to detect changes without shuffling rows."""
    hashes = gold.select("month", row_hash(GOLD_COLUMNS).alias("row"))
    sums = (
        F.sum(F.col(half).cast("decimal(28,0)")) for half in ("row.high", "row.low")
    )
    digest = F.concat_ws(":", *sums).alias("digest")
    return hashes.groupBy("month").agg(F.count("*").alias("n_rows"), digest)


def merge_gold_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every snapshot into an empty gold table, reapplying the last to simulate a retry."""
    sources = VersionedSources.read(spark, data_dir)
    location = create_scratch_folder(spark, "merged-gold")
    for version_no in sources.versions:
        gold = sources.gold(version_no)
        IncrementalGoldTable(spark, location).apply(gold, version_no)
    resumed_table = IncrementalGoldTable(spark, location)
    if sources.versions:
        resumed_table.apply(gold, version_no)
    return resumed_table.read()


def refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the second-to-last snapshot partitioned by month, then refresh to the latest."""
    sources = VersionedSources.read(spark, data_dir)
    builds = [
        partial(materialize, sources.gold(version), "gold")
        for version in sources.versions[-2:]
    ]
    table = PartitionedGoldTable(spark, create_scratch_folder(spark, "monthly-gold"))
    outcomes = create_small_df(spark, [], _MONTH_OUTCOME_SCHEMA)
    for gold in run_concurrently(spark, *builds):
        outcomes = table.refresh(gold)
    return outcomes
