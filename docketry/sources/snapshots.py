"""Versioned, immutable snapshots of a source, so that any past report can be reproduced.

A version's data is staged first and then committed to the log. Readers rely only on the log, so a
load that fails between the two steps is invisible, and the next load reuses its version number.
Each version is a Parquet folder with its own schema. Only one writer per source may run at a time.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.dates import day_first_time
from docketry.runtime import create_small_df, write_table
from docketry.sources.storage import StorageFolder

WRITTEN = "written"
UNCHANGED = "unchanged"
REJECTED = "rejected"
LATE = "late"

_LOG_SCHEMA = (
    "delivered_at timestamp_ntz, fingerprint string, outcome string,"
    " version_no int, n_rows bigint, n_columns int"
)


class LogEntry(NamedTuple):
    """The outcome of one delivery and the source's latest version after processing it."""

    delivered_at: datetime | None
    fingerprint: str | None
    outcome: str
    version_no: int | None
    n_rows: int | None = None
    n_columns: int | None = None


def version_as_of(versions: Sequence[int], as_of: int | None) -> int | None:
    """Return the highest version at or below ``as_of``, or the latest if ``as_of`` is None."""
    return max(
        (version for version in versions if as_of is None or version <= as_of),
        default=None,
    )


class SnapshotStore:
    """Manages the snapshots of one source under ``<root>/<source>``."""

    def __init__(self, spark: SparkSession, root: str, source: str):
        self.spark = spark
        self.source = source
        self._folder = StorageFolder(spark, f"{root}/{source}")

    def log(self) -> DataFrame:
        """Return ``source_name`` and the ``LogEntry`` fields for every processed delivery."""
        if self._folder.has("log"):
            log_df = self.spark.read.schema(_LOG_SCHEMA).parquet(self._folder / "log")
        else:
            log_df = create_small_df(self.spark, [], _LOG_SCHEMA)
        return log_df.select(F.lit(self.source).alias("source_name"), "*")

    @cached_property
    def entries(self) -> list[LogEntry]:
        """The log as a list, one entry per delivery, in no particular order."""
        return [LogEntry(*row[1:]) for row in self.log().collect()]

    def versions(self) -> dict[int, LogEntry]:
        """Map each version number to the log entry that created it, in ascending order."""
        return dict(
            sorted((e.version_no, e) for e in self.entries if e.outcome == WRITTEN)
        )

    def history(self) -> DataFrame:
        """Return the version history, oldest first, with timestamps and row and column counts."""
        written_df = self.log().filter(F.col("outcome") == WRITTEN)
        return written_df.select(
            "source_name",
            "version_no",
            F.lit("WRITE").alias("operation"),
            day_first_time(F.col("delivered_at")).alias("committed_at"),
            "n_rows",
            "n_columns",
        ).orderBy("version_no")

    def resolve(self, as_of: int | None = None) -> int | None:
        """Resolve a requested version using ``version_as_of``, returning None if there is no match.

        A negative version raises ``ValueError`` unless ``adopt`` imported that exact version.
        """
        versions = list(self.versions())
        if as_of is not None and as_of < 0 and as_of not in versions:
            raise ValueError(
                f"Versions are numbered from 0, so there is no version {as_of}"
            )
        return version_as_of(versions, as_of)

    def location(self, version_no: int) -> str:
        """Return the path of a version's data files."""
        return self._folder / f"versions/version_no={version_no}"

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the version selected by ``resolve``."""
        version_no = self.resolve(as_of)
        if version_no is None:
            raise LookupError(f"The source {self.source} has no such version")
        return self.spark.read.parquet(self.location(version_no))

    def stage(self, df: DataFrame, version_no: int) -> tuple[int, int]:
        """Write an uncommitted version, read it back and return its row and column counts."""
        if version_no in self.versions():
            raise ValueError(
                f"Version {version_no} of {self.source} is recorded and cannot change"
            )
        staged_df = write_table(df, self.location(version_no))
        return staged_df.count(), len(staged_df.columns)

    def late_location(self, delivered_at: datetime) -> str:
        """Return the path for a late delivery, which arrived after a newer one and is not versioned."""
        return self._folder / f"late/{delivered_at:%Y%m%dT%H%M%S.%f}"

    def record(self, entries: Sequence[LogEntry]) -> None:
        """Append entries to the log, committing staged versions. A single file keeps this atomic."""
        cached_entries = self.entries
        entries_df = create_small_df(self.spark, entries, _LOG_SCHEMA).coalesce(1)
        entries_df.write.parquet(self._folder / "log", mode="append")
        cached_entries.extend(entries)

    def adopt(self, versions_df: DataFrame) -> None:
        """Bootstrap an empty store from one table of all versions, identified by ``version_no``."""
        versions_df.write.parquet(
            self._folder / "versions", "errorifexists", partitionBy="version_no"
        )
        stored_df = self.spark.read.schema(versions_df.schema).parquet(
            self._folder / "versions"
        )
        row_counts = stored_df.groupBy("version_no").count().collect()
        n_columns = len(versions_df.columns) - 1
        self.record(
            [LogEntry(None, None, WRITTEN, *row, n_columns) for row in row_counts]
        )
