"""Change detection between consecutive full exports.

These reports take the union of all snapshots, identified by ``version_no``, and process all
versions in one pass. After deduplication a decision has one row per version, so the window
partitions over a decision's history stay small.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketry.functions import labels
from docketry.functions.dates import epoch_millis_to_date, day_first_date
from docketry.functions.numbers import first_integer, percent
from docketry.functions.rows import concat_matching_names
from docketry.plans import reports, rules
from docketry.runtime import materialize, run_concurrently, create_small_df
from docketry.sources.snapshots import SnapshotStore, version_as_of
from docketry.sources.tables import (
    CONTENT_COLUMNS,
    SOURCE_COLUMNS,
    conform_columns,
    read_table,
)

STATE_COLUMNS = (
    "case_class",
    "decision_type",
    "decision_date",
    "body_original",
    "judge_code",
)


def version_numbers(snapshots: DataFrame) -> list[int]:
    """Return the distinct version numbers in ascending order."""
    return sorted(
        row.version_no for row in snapshots.select("version_no").distinct().collect()
    )


def _lookup_by_version(mapping: Mapping[int, int | None]) -> Column:
    """Look up the row's ``version_no`` in ``mapping``, returning null if it is missing."""
    keys, values = (
        F.lit(list(part)).cast("array<int>") for part in (mapping, mapping.values())
    )
    return F.try_element_at(F.map_from_arrays(keys, values), "version_no")


class VersionedSources:
    """All decision and chamber snapshots. Each version uses the crosswalk as of that version."""

    def __init__(self, decisions: DataFrame, chambers: DataFrame):
        self._decisions = decisions
        self._chambers = chambers
        self.versions, chamber_versions = run_concurrently(
            decisions.sparkSession,
            lambda: version_numbers(decisions),
            lambda: version_numbers(chambers),
        )
        self._pairs = {
            version: version_as_of(chamber_versions, version)
            for version in self.versions
        }

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "VersionedSources":
        """Read the snapshot tables from ``data_dir``."""
        table_names = "decision_snapshots", "chamber_snapshots"
        return cls(*(read_table(spark, data_dir, name) for name in table_names))

    def treated(self) -> DataFrame:
        """Build the treated table for all versions, including ``version_no``."""
        chambers = self._chambers.withColumnRenamed("version_no", "chamber_version")
        crosswalks = rules.build_crosswalk(chambers, keep=["chamber_version"])
        cleaned = rules.deduplicate_and_clean(self._decisions, within=["version_no"])
        keyed = cleaned.withColumn("chamber_version", _lookup_by_version(self._pairs))
        resolved = rules.resolve(keyed, crosswalks, within=["chamber_version"])
        return rules.classify(resolved).select("version_no", *rules.TREATED_COLUMNS)

    def gold(self, version_no: int) -> DataFrame:
        """Build the gold table for one version."""
        decisions = self._decisions.filter(F.col("version_no") == version_no)
        chambers = self._chambers.filter(
            F.col("version_no") == F.lit(self._pairs[version_no])
        )
        return rules.build_gold(
            rules.valid_of(rules.treat(decisions, rules.build_crosswalk(chambers)))
        )


def profile_versions(snapshots: DataFrame) -> DataFrame:
    """Compute each version's row count, single-judge count and latest UTC date.

    This is a quick profile of the raw data, including duplicates and misspellings, so it may
    differ from gold.
    """
    return snapshots.groupBy("version_no").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("descrtipdoc") == labels.RAW_SINGLE_JUDGE).alias("n_single"),
        day_first_date(F.max(epoch_millis_to_date(first_integer("dthrmov")))).alias(
            "latest_date"
        ),
    )


def compare_latest(store: SnapshotStore) -> DataFrame:
    """Run ``profile_versions`` on a store's last two versions without reading the others."""
    last_two = list(store.versions())[-2:]
    if len(last_two) < 2:
        raise ValueError(f"The source {store.source} needs two versions to compare")
    return profile_stored_versions(store, last_two)


def profile_stored_versions(store: SnapshotStore, versions: Sequence[int]) -> DataFrame:
    """Run ``profile_versions`` on the given stored versions, including empty ones."""
    snapshots = (
        conform_columns(store.read(version), SOURCE_COLUMNS).withColumn(
            "version_no", F.lit(version)
        )
        for version in versions
    )
    profiles = profile_versions(reduce(DataFrame.union, snapshots))
    requested = create_small_df(
        store.spark, [[version] for version in versions], "version_no int"
    )
    return (
        requested.join(profiles, "version_no", "left").na.fill(0).orderBy("version_no")
    )


def diff_versions(
    snapshots: DataFrame,
    versions: Sequence[int],
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Diff consecutive versions, returning ``version_no``, keys, ``before`` and ``after``.

    ``snapshots`` must have one row per version and key. ``before`` and ``after`` are structs of
    ``columns``, or null when the key is absent from that version.
    """
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy("version_no")
    next_version = _lookup_by_version(dict(pairwise(versions)))
    version = F.col("version_no")
    state = F.col("state")
    transitions = snapshots.select(
        *keys, version, F.struct(*columns).alias("state")
    ).withColumns(
        {
            "before": F.when(
                F.lag(next_version).over(window) == version, F.lag(state).over(window)
            ),
            "gone_in": F.nullif(next_version, F.lead(version).over(window)),
        }
    )

    def build_change(version_no: Column, before: Column, after: Column) -> Column:
        return F.struct(
            version_no.alias("version_no"), before.alias("before"), after.alias("after")
        )

    before = F.col("before")
    deleted_version = F.col("gone_in")
    has_changed = version.isin(list(versions[1:])) & ~before.eqNullSafe(state)
    changes = F.array(
        F.when(has_changed, build_change(version, before, state)),
        F.when(
            deleted_version.isNotNull(),
            build_change(deleted_version, state, F.lit(None)),
        ),
    )
    return transitions.select(*keys, F.inline(changes)).filter(version.isNotNull())


def diff_raw_records(snapshots: DataFrame) -> DataFrame:
    """Return the decisions each version added, removed or changed, comparing raw text exactly."""
    records = rules.deduplicate_decisions(
        snapshots.drop("_source_file", "_file_hash"), within=["version_no"]
    )
    changes = diff_versions(
        records, version_numbers(snapshots), ["decision_id"], CONTENT_COLUMNS
    )
    before, after = F.col("before"), F.col("after")
    changed_columns = concat_matching_names(
        {name: ~before[name].eqNullSafe(after[name]) for name in CONTENT_COLUMNS}
    )
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return changes.select(
        "version_no",
        "decision_id",
        change_type.alias("change_type"),
        F.when(change_type == "changed", changed_columns).alias("changed_columns"),
    )


def build_state_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each decision's cleaned state over consecutive versions."""
    versions = version_numbers(snapshots)
    cleaned = rules.deduplicate_and_clean(snapshots, within=["version_no"])
    version_index = _lookup_by_version(
        {version: index for index, version in enumerate(versions)}
    )
    # Gaps and islands: version index minus row number is constant within a run of the same state.
    state_window = Window.partitionBy("decision_id", *STATE_COLUMNS).orderBy(
        "version_no"
    )
    intervals = (
        cleaned.withColumn("run", version_index - F.row_number().over(state_window))
        .groupBy("decision_id", *STATE_COLUMNS, "run")
        .agg(
            F.min("version_no").alias("from_version"),
            F.max("version_no").alias("to_version"),
        )
    )
    is_current = F.col("to_version").isin(versions[-1:]).alias("is_current")
    return intervals.select(
        "decision_id", "from_version", "to_version", is_current, *STATE_COLUMNS
    )


def restated_figures(sources: VersionedSources) -> DataFrame:
    """Return the monthly counts per area that each version changed, with old and new rates."""
    gold = rules.build_gold(rules.valid_of(sources.treated()), keep=["version_no"])
    monthly_counts = reports.count_decisions(gold, "version_no", "month", "area")
    changes = diff_versions(
        monthly_counts, sources.versions, ["month", "area"], ["n_decisions", "n_single"]
    )
    sides = "before", "after"
    return changes.select(
        "version_no",
        "month",
        "area",
        *(F.zeroifnull(f"{side}.n_decisions").alias(f"n_{side}") for side in sides),
        *(F.zeroifnull(f"{side}.n_single").alias(f"single_{side}") for side in sides),
    ).withColumns(
        {f"pct_{s}": percent(F.col(f"single_{s}"), F.col(f"n_{s}")) for s in sides}
    )


def track_quarantine_outcomes(sources: VersionedSources) -> DataFrame:
    """Return the first rejection, release and current status of every decision ever quarantined."""
    version = F.col("version_no")
    reason = F.col("reject_reason")
    is_rejected = reason.isNotNull()
    is_latest = version.isin(sources.versions[-1:])
    first_rejected = F.min(F.when(is_rejected, version)).over(
        Window.partitionBy("decision_id")
    )
    current_status = F.when(
        is_latest, F.when(is_rejected, "quarantined").otherwise("valid")
    )
    return (
        sources.treated()
        .withColumn("first_version", first_rejected)
        .filter(version >= F.col("first_version"))
        .groupBy("decision_id", "first_version")
        .agg(
            F.min_by(reason, version).alias("first_reason"),
            F.count_if(is_rejected).cast("int").alias("n_versions_held"),
            F.min(F.when(~is_rejected, version)).alias("released_version"),
            F.coalesce(F.max(current_status), F.lit("withdrawn")).alias("outcome"),
            F.max(F.when(is_latest, reason)).alias("last_reason"),
        )
    )


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, single-judge count and latest date of every snapshot."""
    return profile_versions(read_table(spark, data_dir, "decision_snapshots"))


def compare_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the latest two snapshots, returning no rows if there are fewer than two."""
    snapshots = read_table(spark, data_dir, "decision_snapshots")
    versions = version_numbers(snapshots)
    last_two = versions[-2:] if len(versions) > 1 else []
    return profile_versions(
        snapshots.filter(F.col("version_no").isin(last_two))
    ).orderBy("version_no")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decisions added, removed or changed by each new export."""
    return diff_raw_records(read_table(spark, data_dir, "decision_snapshots"))


def decision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the history table, with one row per state of each decision."""
    history = build_state_history(read_table(spark, data_dir, "decision_snapshots"))
    return materialize(history, "decision-history")


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published monthly figures restated by each new snapshot."""
    return restated_figures(VersionedSources.read(spark, data_dir))


def quarantine_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rejected decision was corrected, withdrawn or is still quarantined."""
    return track_quarantine_outcomes(VersionedSources.read(spark, data_dir))
