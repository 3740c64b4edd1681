"""Ingest delivered files into versioned snapshots and the raw layer.

No business rules are applied here. Values are stored as the original strings, defects included.
The raw layer is always loaded from a snapshot so that rebuilds are reproducible.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from docketry.runtime import (
    run_concurrently,
    create_scratch_folder,
    create_small_df,
    write_table,
)
from docketry.sources.file_tasks import delivery_time
from docketry.sources.landing import (
    CsvLandingZone,
    JsonLandingZone,
    LandingZone,
    delivery_fingerprints,
)
from docketry.sources.snapshots import (
    LATE,
    REJECTED,
    UNCHANGED,
    WRITTEN,
    LogEntry,
    SnapshotStore,
)
from docketry.sources.tables import SCHEMAS, read_table
from docketry.sources.warehouse import Warehouse

SOURCES = ("decisions", "chambers")

# The input table that archives each source's delivered files.
ARCHIVES = {"decisions": "export_files", "chambers": "crosswalk_files"}

# JSON key of the records array in a crosswalk document.
_CROSSWALK_ARRAY_KEY = "camaras"
_DELIVERIES_PER_COMMIT = 8

_log = logging.getLogger(__name__)


class MissingSourcesError(FileNotFoundError):
    """Raised when a source has no files in the landing zone."""


def open_landing(spark: SparkSession, landing_root: str, source: str) -> LandingZone:
    """Return the landing zone for a source, configured for its file format."""
    location = f"{landing_root}/{source}"
    if source == "chambers":
        return JsonLandingZone(spark, location, _CROSSWALK_ARRAY_KEY)
    return CsvLandingZone(spark, location)


def open_stores(
    spark: SparkSession, snapshot_root: str, sources: Sequence[str] = SOURCES
) -> list[SnapshotStore]:
    """Return the snapshot store for each source."""
    return [SnapshotStore(spark, snapshot_root, source) for source in sources]


def ingest(
    spark: SparkSession,
    landing_root: str,
    snapshot_root: str,
    warehouse: Warehouse | None = None,
    sources: Sequence[str] = SOURCES,
) -> list[SnapshotStore]:
    """Snapshot each new delivery with changes, then point the raw layer at the latest versions.

    Reruns resume from the end of the log, including after a crash.
    """
    landings = [open_landing(spark, landing_root, source) for source in sources]
    if missing := [
        landing.folder.location for landing in landings if not landing.deliveries()
    ]:
        raise MissingSourcesError(f"No delivery was found in: {', '.join(missing)}")

    def ingest_source(landing: LandingZone, store: SnapshotStore) -> None:
        while entries := stage_new_deliveries(landing, store, _DELIVERIES_PER_COMMIT):
            store.record(entries)

    stores = open_stores(spark, snapshot_root, sources)
    run_concurrently(
        spark, *(partial(ingest_source, *pair) for pair in zip(landings, stores))
    )
    if warehouse:
        load_raw(stores, warehouse)
    return stores


def stage_new_deliveries(
    landing: LandingZone, store: SnapshotStore, max_deliveries: int | None = None
) -> list[LogEntry]:
    """Stage pending deliveries whose content changed and return the log entries to commit.

    Each delivery is compared only with the latest version, so reverting to older content creates a
    new version and "latest" always means "most recently delivered". An out-of-order delivery is
    logged as late, and its rows are stored separately from the versioned snapshots.
    """
    pending = _new_deliveries(landing, store)[:max_deliveries]
    if not pending:
        return []
    manifest = landing.manifest(pending)
    fingerprints = {
        row.delivery: row for row in delivery_fingerprints(manifest).collect()
    }
    if empty_paths := [
        landing.folder / name for name in pending if name not in fingerprints
    ]:
        raise MissingSourcesError(f"No file was found in: {', '.join(empty_paths)}")

    entries = _classify_deliveries([fingerprints[name] for name in pending], store)
    changed = {
        e.version_no: name for name, e in zip(pending, entries) if e.outcome == WRITTEN
    }

    def read_delivery(name: str) -> DataFrame:
        return landing.records(manifest.filter(F.col("delivery") == name), [name])

    def stage(version_no: int) -> tuple[int, int]:
        return store.stage(read_delivery(changed[version_no]), version_no)

    for name, entry in zip(pending, entries):
        if entry.outcome == LATE:
            write_table(read_delivery(name), store.late_location(entry.delivered_at))

    shapes = {number: (e.n_rows, e.n_columns) for number, e in store.versions().items()}
    shapes.update(
        zip(
            changed,
            run_concurrently(store.spark, *(partial(stage, n) for n in changed)),
        )
    )

    def with_shape(entry: LogEntry) -> LogEntry:
        n_rows, n_columns = shapes.get(entry.version_no, (None, None))
        return entry._replace(n_rows=n_rows, n_columns=n_columns)

    return list(map(with_shape, entries))


def _new_deliveries(landing: LandingZone, store: SnapshotStore) -> list[str]:
    """Return the deliveries that are not yet in the log, oldest first."""
    logged_times = {entry.delivered_at for entry in store.entries}
    return [
        name for name in landing.deliveries() if delivery_time(name) not in logged_times
    ]


def _classify_deliveries(
    deliveries: Sequence[Row], store: SnapshotStore
) -> list[LogEntry]:
    """Build a log entry per ``delivery_fingerprints`` row, in order, without row/column counts."""
    version_no = store.resolve()
    stored_fingerprint = (
        None if version_no is None else store.versions()[version_no].fingerprint
    )
    accepted_times = (
        e.delivered_at for e in store.entries if e.outcome in (WRITTEN, UNCHANGED)
    )
    high_watermark = max(filter(None, accepted_times), default=datetime.min)
    entries = []
    for name, fingerprint, error in deliveries:
        if error:
            outcome = REJECTED
            _log.warning("Rejected delivery %s of %s. %s", name, store.source, error)
        elif delivery_time(name) < high_watermark:
            outcome = LATE
            _log.warning(
                "Delivery %s of %s came after a newer one.", name, store.source
            )
        elif fingerprint == stored_fingerprint:
            outcome = UNCHANGED
        else:
            outcome, stored_fingerprint = WRITTEN, fingerprint
            version_no = 0 if version_no is None else version_no + 1
        entries.append(LogEntry(delivery_time(name), fingerprint, outcome, version_no))
    return entries


def load_raw(
    stores: Sequence[SnapshotStore], warehouse: Warehouse, version: int | None = None
) -> list[int | None]:
    """Replace each raw table with its snapshot as of ``version`` and return the resolved versions.

    Sources are versioned separately, so each resolves its fallback independently. A source with no
    matching version produces an empty table.
    """
    resolved_versions = [store.resolve(version) for store in stores]
    for store, version_no in zip(stores, resolved_versions):
        if version_no is None:
            empty_df = create_small_df(
                warehouse.spark, [], SCHEMAS[f"raw_{store.source}"]
            )
            warehouse.replace(f"raw.{store.source}", empty_df)
        else:
            warehouse.attach(f"raw.{store.source}", store.location(version_no))
    return resolved_versions


def delivery_log(stores: Sequence[SnapshotStore]) -> DataFrame:
    """Return each delivery's outcome with the source's resulting version and row count."""
    return reduce(DataFrame.union, (store.log() for store in stores)).drop("n_columns")


def version_history(stores: Sequence[SnapshotStore]) -> DataFrame:
    """Return the versions of each source, oldest first."""
    histories = reduce(DataFrame.union, (store.history() for store in stores))
    return histories.orderBy("source_name", "version_no")


def unpack_archives(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = SOURCES
) -> str:
    """Unpack the archived deliveries in ``data_dir`` to a new landing zone and return its root."""
    root = create_scratch_folder(spark, "landing")

    def unpack(source: str) -> None:
        open_landing(spark, root, source).unpack(
            read_table(spark, data_dir, ARCHIVES[source])
        )

    run_concurrently(spark, *(partial(unpack, source) for source in sources))
    return root


def preserve_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archived deliveries and report whether each was written, unchanged or rejected."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    landing_root = unpack_archives(spark, data_dir)
    return delivery_log(
        ingest(
            spark, landing_root, create_scratch_folder(spark, "snapshots"), warehouse
        )
    )


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archived deliveries and return the resulting version history."""
    landing_root = unpack_archives(spark, data_dir)
    return version_history(
        ingest(spark, landing_root, create_scratch_folder(spark, "snapshots"))
    )


def resume_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test crash recovery: interrupt ingestion, rerun it twice and return the version history.

    The interruption occurs after the last decisions version is staged but before it is committed
    to the log, which is the worst case. The history must match that of an uninterrupted run.
    """
    landing_root = unpack_archives(spark, data_dir)
    snapshot_root = create_scratch_folder(spark, "snapshots")
    interrupted_store = SnapshotStore(spark, snapshot_root, "decisions")
    entries = stage_new_deliveries(
        open_landing(spark, landing_root, "decisions"), interrupted_store
    )
    interrupted_store.record(
        [entry for entry in entries if entry.version_no != entries[-1].version_no]
    )

    ingest(spark, landing_root, snapshot_root)
    return version_history(ingest(spark, landing_root, snapshot_root))
