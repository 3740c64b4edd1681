"""The landing zone for source files, laid out as ``<landing>/<source>/<delivery>/<file>``.

A delivery is one full export. Its folder is named after its arrival time in ISO 8601, such as
``2025-01-31`` or ``20250131T090500``, and file names are percent-encoded where necessary.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from functools import partial
from threading import Lock
from typing import BinaryIO, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.caching import built_once
from docketry.functions.dates import iso_utc_time
from docketry.operators.joins import lookup_join
from docketry.runtime import (
    materialize,
    create_scratch_folder,
    session_settings,
    create_small_df,
    task_count,
)
from docketry.sources import file_tasks
from docketry.sources.csv_text import is_blank_line, read_csv_fields, strip_trailing_cr
from docketry.sources.storage import StorageFolder
from docketry.sources.tables import LINEAGE_COLUMNS

_SPLIT_BYTES = 32 * 1024 * 1024

# Limit memory use: each archive row is a whole file, and Python workers hold several copies of a batch.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
_unpack_lock = Lock()

_FILE_SCHEMA = "delivered_at timestamp_ntz, file_name string, fingerprint string"
_MANIFEST_SCHEMA = f"path string, delivery string, {_FILE_SCHEMA}, n_bytes bigint, columns array<string>, problem string"


class _FileLayout(NamedTuple):
    """Lowercase column names (most frequent first), min and max column count, and max file size."""

    names: list[str]
    least_width: int
    width: int
    n_bytes: int


class LandingZone(ABC):
    """Base class for accessing one source's deliveries. Subclasses handle the file format."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        read_columns: Callable[[BinaryIO], list],
    ):
        self.spark = spark
        self.folder = StorageFolder(spark, location)
        self._read_columns = read_columns

    def unpack(self, archive_df: DataFrame) -> None:
        """Restore files, byte for byte, from ``delivered_at``, ``file_name`` and ``file_text``."""
        delivery = F.translate(F.col("delivered_at").cast("string"), " -:", "T")
        files_df = archive_df.select(
            delivery.alias("delivery"), "file_name", "file_text"
        )
        with _unpack_lock, session_settings(
            archive_df.sparkSession, _SMALL_ARROW_BATCH_CONF
        ):
            file_tasks.foreach_partition(
                files_df, partial(file_tasks.write_files, self.folder.location)
            )

    def deliveries(self) -> list[str]:
        """List the delivery folders, oldest first."""
        return sorted(self.folder.find("[0-9]*"), key=file_tasks.delivery_time)

    def manifest(self, deliveries: Sequence[str]) -> DataFrame:
        """Build a manifest of all files in the given deliveries. See ``describe`` for its columns."""
        deliveries_df = create_small_df(
            self.spark, [[name] for name in deliveries], "delivery string"
        )
        n_tasks = task_count(self.spark)
        task = partial(file_tasks.list_files, self.folder.location, n_tasks)
        files_df = file_tasks.map_partitions(
            deliveries_df, task, "path string, lane int"
        )
        # Every listing task fills bucket 0 first, so offset by partition ID to avoid skew.
        bucket = F.col("lane") + F.spark_partition_id()
        return self.describe(
            files_df.withColumn("lane", bucket).repartitionById(n_tasks, "lane")
        )

    def describe(self, files_df: DataFrame) -> DataFrame:
        """Materialize a row per ``path``: delivery, name, size, fingerprint, columns and parse error.

        Each partition of ``files_df`` is processed by one task.
        """
        task = partial(
            file_tasks.describe_files, self.folder.location, self._read_columns
        )
        return materialize(
            file_tasks.map_partitions(files_df, task, _MANIFEST_SCHEMA), "manifest"
        )

    def records(
        self, manifest_df: DataFrame, paths: Sequence[str], exact_time: bool = False
    ) -> DataFrame:
        """Read the manifest's files into string columns and add the lineage columns.

        Column names are matched case-insensitively and lowercased. Columns missing from a file are
        null. ``paths`` are the deliveries or files that the manifest covers. The lineage timestamp
        has second precision; ``exact_time`` adds ``_delivered_at`` for tables that mix deliveries.
        """
        files_df = manifest_df.filter(F.isnull("problem"))
        layout = _infer_layout(files_df)
        records_df, value_cols = self._read(files_df, paths, layout)
        delivered_at = F.col("delivered_at")
        lineage = dict(
            zip(
                LINEAGE_COLUMNS,
                ["file_name", "fingerprint", iso_utc_time(delivered_at)],
            )
        )
        if exact_time:
            lineage["_delivered_at"] = delivered_at
        names = _resolve_lineage_collisions(lineage, layout.names)
        return records_df.select(*value_cols, *lineage.values()).toDF(*names, *lineage)

    @abstractmethod
    def _read(
        self, files_df: DataFrame, paths: Sequence[str], layout: _FileLayout
    ) -> tuple[DataFrame, list[Column]]:
        """Return a DataFrame of records and a value expression for each column in ``layout``.

        Each record includes its file's delivery time, name and fingerprint.
        """


class CsvLandingZone(LandingZone):
    """Landing zone for CSV files with headers. Empty fields are ``''``; nothing is trimmed or cast."""

    def __init__(
        self, spark: SparkSession, location: str, piece_bytes: int = _SPLIT_BYTES
    ):
        super().__init__(spark, location, file_tasks.csv_header)
        self._piece_bytes = piece_bytes

    def describe(self, files_df: DataFrame) -> DataFrame:
        """Build the manifest, raising ``ValueError`` with the file path if a header is unreadable."""
        manifest_df = super().describe(files_df)
        if invalid_file := manifest_df.filter(F.isnotnull("problem")).first():
            raise ValueError(
                f"Cannot read {self.folder / invalid_file.path}: {invalid_file.problem}"
            )
        return manifest_df

    def _read(
        self, files_df: DataFrame, paths: Sequence[str], layout: _FileLayout
    ) -> tuple[DataFrame, list[Column]]:
        # Spark applies one header to all files, so read fields by position and then map positions
        # to column names using each file's own header.
        field_cols = [f"field_{index}" for index in range(layout.width)]
        needs_split = (F.col("n_bytes") > self._piece_bytes) | (F.size("columns") == 1)
        files_df = files_df.withColumn("in_pieces", needs_split)
        raw_df = self._scan(files_df, paths, layout).toDF(
            "path", "in_pieces", *field_cols
        )
        target_names = F.lit(layout.names).cast("array<string>")
        positions = F.transform(
            target_names, lambda name: F.array_position(_lowercase_column_names(), name)
        )
        headers_df = files_df.select(
            "path",
            "in_pieces",
            "delivered_at",
            "file_name",
            "fingerprint",
            F.size("columns").alias("width"),
            positions.cast("array<int>").alias("positions"),
        )
        value_cols = [
            _field_at(index, *field_cols) for index in range(len(layout.names))
        ]
        records_df = raw_df.filter(~is_blank_line(field_cols))
        return (
            lookup_join(records_df, headers_df, ["path", "in_pieces"], "inner"),
            value_cols,
        )

    def _scan(
        self, files_df: DataFrame, paths: Sequence[str], layout: _FileLayout
    ) -> DataFrame:
        """Return each record's file path, whether it was read from a split, and its fields.

        Spark reads each multiline CSV file in a single task, so large files are split first.
        Splitting is many times faster than parsing. Single-column files go through the same step
        so that their empty records get quoted.
        """
        # Column names don't affect parsing, but Spark logs a warning for each header mismatch.
        header = layout.names[: layout.width]
        if len(header) < layout.width or "_metadata" in header:
            header = list(map(str, range(layout.width)))
        raw_df = read_csv_fields(
            self.spark, [self.folder / path for path in paths], header
        )
        small_files_df = raw_df.filter(
            F.col("_metadata.file_size") <= self._piece_bytes
        )
        unsplit_df = small_files_df.select(scanned_path(), F.lit(False), "*")
        if layout.n_bytes <= self._piece_bytes and layout.least_width != 1:
            return unsplit_df

        target = StorageFolder(
            self.spark, create_scratch_folder(self.spark, "csv-pieces")
        )
        split_args = self.folder.location, target.location, self._piece_bytes
        to_split_df = files_df.filter("in_pieces").repartition(task_count(self.spark))
        file_tasks.foreach_partition(
            to_split_df, partial(file_tasks.split_csv_files, *split_args)
        )
        splits_df = read_csv_fields(self.spark, [target.location], header)
        return unsplit_df.union(splits_df.select(scanned_path(), F.lit(True), "*"))


class JsonLandingZone(LandingZone):
    """Landing zone for JSON documents that store their records in an array under one key."""

    def __init__(self, spark: SparkSession, location: str, array_key: str):
        super().__init__(spark, location, partial(file_tasks.json_keys, array_key))
        self._array_key = array_key

    def fields(self, manifest_df: DataFrame) -> DataFrame:
        """Return ``record_no`` and a ``fields`` string map for each record in the readable files.

        Key case is preserved. Null and missing values are null; arrays and objects become JSON text.
        """
        task = partial(
            file_tasks.read_json_files, self.folder.location, self._array_key
        )
        schema = f"{_FILE_SCHEMA}, record_no int, fields map<string, string>"
        return file_tasks.map_partitions(
            manifest_df.filter(F.isnull("problem")), task, schema
        )

    def _read(
        self, files_df: DataFrame, paths: Sequence[str], layout: _FileLayout
    ) -> tuple[DataFrame, list[Column]]:
        return self.fields(files_df), list(map(_field_named, layout.names))


@built_once
def _field_at(index: int, *field_cols: str) -> Column:
    """Return the CSV field at the file's 1-based ``positions[index]``, or null if that is 0."""
    position = F.col("positions")[index]
    value = F.coalesce(F.elt(position, *field_cols), F.lit(""))
    is_last = position == F.col("width")
    return (
        F.when(position == 0, None)
        .when(is_last, strip_trailing_cr(value))
        .otherwise(value)
    )


@built_once
def _field_named(name: str) -> Column:
    """Return a JSON record's first non-null value whose key matches ``name`` case-insensitively."""
    matches = F.map_filter(
        "fields", lambda key, value: (F.lower(key) == name) & value.isNotNull()
    )
    return F.get(F.map_values(matches), 0)


def delivery_fingerprints(manifest_df: DataFrame) -> DataFrame:
    """Return ``delivery``, ``fingerprint`` and any ``problem`` for each delivery in a manifest.

    A single-file delivery uses that file's fingerprint. Otherwise the fingerprints are hashed in
    sorted order, so file names and order don't matter. Hashing is incremental, which avoids holding
    all the fingerprints in memory.
    """
    files_df = manifest_df.select("delivery", "fingerprint", "file_name", "problem")
    sorted_df = files_df.repartition("delivery").sortWithinPartitions(
        "delivery", "fingerprint"
    )
    schema = "delivery string, fingerprint string, problem string"
    return file_tasks.map_partitions(sorted_df, file_tasks.describe_deliveries, schema)


@built_once
def scanned_path() -> Column:
    """Return a row's source file as ``<delivery>/<file>``, decoded from the URL Spark reports."""
    relative_path = F.substring_index("_metadata.file_path", "/", -2)
    decoded = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    return F.when(relative_path.contains("%"), decoded).otherwise(relative_path)


@built_once
def _lowercase_column_names() -> Column:
    return F.transform("columns", lambda name: F.lower(name))


def _infer_layout(files_df: DataFrame) -> _FileLayout:
    columns_df = files_df.select(
        F.posexplode(_lowercase_column_names()),
        F.size("columns").alias("width"),
        "n_bytes",
    )
    agg_exprs = (
        F.count("*"),
        F.avg("pos"),
        F.min("width"),
        F.max("width"),
        F.max("n_bytes"),
    )
    stats_df = columns_df.groupBy("col").agg(*agg_exprs)
    stats = stats_df.toDF(
        "name", "uses", "place", "least_width", "width", "n_bytes"
    ).collect()
    return _FileLayout(
        [
            row.name
            for row in sorted(stats, key=lambda row: (-row.uses, row.place, row.name))
        ],
        min((row.least_width for row in stats), default=0),
        max((row.width for row in stats), default=1),
        max((row.n_bytes for row in stats), default=0),
    )


def _resolve_lineage_collisions(
    lineage: Collection[str], names: Sequence[str]
) -> list[str]:
    """Append underscores to source column names that collide with lineage columns."""

    def make_unique(name: str) -> str:
        return make_unique(f"{name}_") if name in (*names, *lineage) else name

    return [make_unique(name) if name in lineage else name for name in names]
