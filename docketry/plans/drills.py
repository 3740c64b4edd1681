"""Fault injection drills that test the warehouse's resilience using real data."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.labels import INVALID_DATE
from docketry.plans import export, reports, rules
from docketry.plans.build import MODEL_TABLES
from docketry.plans.ingest import ingest
from docketry.plans.revisions import VersionedSources
from docketry.runtime import materialize, create_scratch_folder, create_small_df
from docketry.sources.warehouse import Warehouse

_INJECTED_FAILURE_MESSAGE = "This write fails on purpose, as a drill"
_PUBLISHED_SCHEMA = "version_no int, attempt_no int, month string, area string, n_decisions bigint, n_single bigint"


def score_defect_handling(
    extract: DataFrame,
    crosswalk: DataFrame,
    seed: int = export.SEED,
    treat: Callable[[DataFrame, DataFrame], DataFrame] = rules.treat,
) -> DataFrame:
    """Count the decisions injected with each ``defect`` and how many ``treat`` handled correctly.

    The corrupted extract is delivered as CSV, ingested and passed to ``treat``. Every affected
    decision must appear exactly once in the output. Text noise must not change its class, and a
    decision with a blank date must be quarantined.
    """
    spark = extract.sparkSession
    predicates = export.defect_predicates(extract, seed)
    # IDs that differ only in padding are the same decision and would mask each other's defects.
    deduplicated = materialize(
        rules.deduplicate_decisions(extract.withColumn("_ingested_at", F.lit(0))),
        "unique",
    )
    landing_root = create_scratch_folder(spark, "landing")
    snapshot_root = create_scratch_folder(spark, "snapshots")
    corrupted = export.with_defects(deduplicated.select(*extract.columns), predicates)
    export.deliver(corrupted, landing_root, datetime.now(UTC))
    [store] = ingest(spark, landing_root, snapshot_root, sources=["decisions"])

    outcomes = (
        treat(store.read(), crosswalk)
        .groupBy("decision_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.max("case_class").alias("treated_class"),
            F.max("reject_reason").alias("reject_reason"),
        )
    )
    expected = rules.clean(
        deduplicated.withColumns(predicates).filter(F.greatest(*predicates))
    )
    is_unique = F.col("n_rows") == 1
    pass_conditions = {
        "noised": is_unique & F.col("treated_class").eqNullSafe(F.col("case_class")),
        "blanked": is_unique & (F.col("reject_reason") == INVALID_DATE),
        "copied": is_unique,
    }
    scores = [
        F.struct(
            F.lit(defect).alias("defect"),
            F.count_if(defect).alias("n_planted"),
            F.count_if(F.col(defect) & condition).alias("n_handled"),
        )
        for defect, condition in pass_conditions.items()
    ]
    decisions = expected.join(outcomes, "decision_id", "left")
    return decisions.agg(F.array(*scores).alias("scores")).select(F.inline("scores"))


def defect_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score defect handling on the extract to check that no injected defect would reach gold."""
    return score_defect_handling(
        export.read_extract(spark, data_dir), rules.read_crosswalk(spark, data_dir)
    )


def fail_to_replace(warehouse: Warehouse, name: str, rows: DataFrame) -> None:
    """Attempt to replace a table with ``rows``, injecting an extra task that fails mid-write."""
    failing_df = warehouse.spark.range(2, numPartitions=1).filter(
        F.assert_true(F.col("id") == 0, _INJECTED_FAILURE_MESSAGE).isNull()
    )
    try:
        warehouse.replace(
            name, rows.unionByName(failing_df.select(), allowMissingColumns=True)
        )
    except (Py4JJavaError, PySparkException) as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
    else:
        raise AssertionError(f"The write of {name} should have failed")


def publish_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test atomicity by publishing each snapshot's gold with an injected failure, then without.

    After each attempt, a new reader counts the published rows by month and area. A failed write
    must leave the previous version's gold table intact, or no table if none was published.
    """
    sources = VersionedSources.read(spark, data_dir)
    table_name = MODEL_TABLES["gold"]
    root = create_scratch_folder(spark, "warehouse")
    results = [create_small_df(spark, [], _PUBLISHED_SCHEMA)]
    for version_no in sources.versions:
        gold = materialize(sources.gold(version_no), "gold")
        for attempt_no, write_fn in enumerate(
            [fail_to_replace, Warehouse.replace], start=1
        ):
            write_fn(Warehouse(spark, root), table_name, gold)
            if table_name in (reader := Warehouse(spark, root)).tables():
                counts = reports.count_decisions(
                    reader.read(table_name), "month", "area"
                )
                audit_columns = {
                    "version_no": F.lit(version_no),
                    "attempt_no": F.lit(attempt_no),
                }
                results.append(
                    counts.withColumns(audit_columns).select(*results[0].columns)
                )
    return reduce(DataFrame.union, results)


def extract_with_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract with only class noise injected, to test normalisation in isolation."""
    rows = export.read_extract(spark, data_dir)
    return export.with_text_noise(
        rows, "classe", export.defect_predicates(rows)["noised"]
    )


def extract_with_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract with only blank dates injected, to test quarantining in isolation."""
    rows = export.read_extract(spark, data_dir)
    return export.with_blanks(
        rows, "dthrmov", export.defect_predicates(rows)["blanked"]
    )


def extract_with_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract with only duplicates injected, to test deduplication in isolation."""
    rows = export.read_extract(spark, data_dir)
    return export.with_duplicates(rows, export.defect_predicates(rows)["copied"])
