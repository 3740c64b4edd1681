"""End-to-end pipeline runs, from delivered files to reports, and replays of stored snapshots."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.plans import export, reports
from docketry.plans.build import OUTCOME_SCHEMA, Build, build_layers
from docketry.plans.ingest import (
    MissingSourcesError,
    ingest,
    load_raw,
    unpack_archives,
    version_history,
)
from docketry.plans.revisions import profile_stored_versions, version_numbers
from docketry.plans.rules import GOLD_SCHEMA
from docketry.runtime import run_concurrently, create_scratch_folder, create_small_df
from docketry.sources.snapshots import SnapshotStore
from docketry.sources.tables import SCHEMAS, read_table, table_path
from docketry.sources.warehouse import Warehouse

_STACKED_TABLES = {"decisions": "decision_snapshots", "chambers": "chamber_snapshots"}
_AREA_RATES_SCHEMA = (
    "area string, n_decisions bigint, n_single bigint, pct_single double"
)
_DELIVERY_CYCLE_SCHEMA = (
    "round_no int, outcome string, version_no int, n_rows bigint, n_single bigint,"
    " latest_date string, n_new_ids bigint"
)


def run_from_files(
    landing_root: str, snapshot_root: str, warehouse: Warehouse
) -> Build:
    """Ingest new files and run a gated build. Skip the build if any source has no version."""
    stores = ingest(warehouse.spark, landing_root, snapshot_root, warehouse)
    if not all(store.versions() for store in stores):
        return Build(warehouse.spark)
    return build_layers(warehouse, gated=True)


def replay(
    stores: Sequence[SnapshotStore],
    warehouse: Warehouse,
    version: int | None,
    gated: bool = False,
) -> Build:
    """Rebuild every layer as of a snapshot version, without reading any source files."""
    if stores[0].resolve(version) is None:
        raise FileNotFoundError(
            f"The source {stores[0].source} has no version to replay"
        )
    load_raw(stores, warehouse, version)
    return build_layers(warehouse, gated)


def get_area_rates(build: Build) -> DataFrame:
    """Return the rate per area from a build's gold table, or no rows if gold was not published."""
    if "gold" not in build.tables:
        return create_small_df(build.spark, [], _AREA_RATES_SCHEMA)
    return reports.by_area(build.tables["gold"]).drop("sort_pos")


def import_snapshots(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[str] = tuple(_STACKED_TABLES),
    up_to: int | None = None,
) -> list[SnapshotStore]:
    """Create a snapshot store for each source from its multi-version table in ``data_dir``."""
    root = create_scratch_folder(spark, "snapshots")

    def import_source(source: str) -> SnapshotStore:
        store = SnapshotStore(spark, root, source)
        snapshots = read_table(spark, data_dir, _STACKED_TABLES[source])
        store.adopt(
            snapshots
            if up_to is None
            else snapshots.filter(F.col("version_no") <= up_to)
        )
        return store

    return run_concurrently(
        spark, *(partial(import_source, source) for source in sources)
    )


def files_to_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the archived deliveries and return the rate per area."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    landing_root = unpack_archives(spark, data_dir)
    try:
        build = run_from_files(
            landing_root, create_scratch_folder(spark, "snapshots"), warehouse
        )
    except MissingSourcesError:
        build = Build(spark)
    return get_area_rates(build)


def export_ingest_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the oldest batch and then the full batch twice, ingesting after each delivery.

    Each ``round_no`` reports the ingestion outcome, the profile of the latest stored version and
    the number of new IDs since the previous round. The repeated export must not create a version.
    """
    landing_root = create_scratch_folder(spark, "landing")
    snapshot_root = create_scratch_folder(spark, "snapshots")
    extract_path = table_path(data_dir, "court_extract")
    start_time = datetime.now(UTC)
    previous_ids = create_small_df(spark, [], "_id string")
    report_rows = []
    for round_no, batch in enumerate(
        [export.OLDEST_BATCH, export.FULL_BATCH, export.FULL_BATCH], 1
    ):
        rows = export.batch_rows(spark, extract_path, batch)
        export.deliver(rows, landing_root, start_time + timedelta(seconds=round_no))
        [store] = ingest(spark, landing_root, snapshot_root, sources=["decisions"])
        entry = max(store.entries, key=lambda entry: entry.delivered_at)
        ids = store.read().select("_id")
        profile, n_new_ids = run_concurrently(
            spark,
            profile_stored_versions(store, [entry.version_no]).first,
            ids.subtract(previous_ids).count,
        )
        report_rows.append((round_no, entry.outcome, *profile, n_new_ids))
        previous_ids = ids
    return create_small_df(spark, report_rows, _DELIVERY_CYCLE_SCHEMA)


def stored_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each version of both sources as a snapshot and list its row and column counts."""
    history = version_history(import_snapshots(spark, data_dir))
    return history.select("source_name", "version_no", "n_rows", "n_columns")


def earliest_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the oldest snapshot and return the gold table as it was first published."""
    versions = version_numbers(read_table(spark, data_dir, "decision_snapshots"))
    if not versions:
        return create_small_df(spark, [], GOLD_SCHEMA)
    stores = import_snapshots(spark, data_dir, up_to=versions[0])
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    return replay(stores, warehouse, versions[0]).tables["gold"]


def read_as_of_version(
    spark: SparkSession, data_dir: str, requested_versions: Sequence[int] = (0, 9)
) -> DataFrame:
    """Read the raw decisions as of each requested version, capped at the latest available."""
    stores = import_snapshots(spark, data_dir, ["decisions"])
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    result = create_small_df(
        spark, [], f"asked_version int, version_no int, {SCHEMAS['raw_decisions']}"
    )
    for requested_version in requested_versions:
        [version_no] = load_raw(stores, warehouse, requested_version)
        if version_no is not None:
            raw = warehouse.read("raw.decisions")
            result = result.union(
                raw.select(F.lit(requested_version), F.lit(version_no), "*")
            )
    return result


def replay_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every snapshot into one warehouse and return the rate per area for each version."""
    decisions, chambers = stores = import_snapshots(spark, data_dir)
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    area_rates = [
        (version_no, chambers.resolve(version_no), *row)
        for version_no in decisions.versions()
        for row in get_area_rates(replay(stores, warehouse, version_no)).collect()
    ]
    return create_small_df(
        spark, area_rates, f"version_no int, chamber_version int, {_AREA_RATES_SCHEMA}"
    )


def gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a gated build of each snapshot into one warehouse and report each model's outcome."""
    decisions, _ = stores = import_snapshots(spark, data_dir)
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    outcomes = [
        (version_no, *outcome)
        for version_no in decisions.versions()
        for outcome in replay(stores, warehouse, version_no, gated=True).outcomes()
    ]
    return create_small_df(spark, outcomes, f"version_no int, {OUTCOME_SCHEMA}")
