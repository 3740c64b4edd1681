"""Test persisted job output: snapshots, layers, quality gates, incremental tables and the CLI."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from docketry import cli, runtime
from docketry.operators.checks import run_checks
from docketry.plans import adhoc, build, drills, ingest, rules, runs
from docketry.plans.checklist import CHECKS
from docketry.plans.upkeep import IncrementalGoldTable, PartitionedGoldTable
from docketry.runtime import create_small_df, write_table
from docketry.sources.snapshots import SnapshotStore
from docketry.sources.tables import SOURCE_COLUMNS
from docketry.sources.warehouse import Warehouse
from tests.support import (
    CHAMBERS,
    collect_row_counts,
    make_decision,
    deliver,
    collect_rows,
    write_tables,
)


def to_export_csv(*records, columns=SOURCE_COLUMNS) -> str:
    lines = [
        columns,
        *([record.get(name, "") for name in columns] for record in records),
    ]
    return "".join(",".join(line) + "\n" for line in lines)


def get_parquet_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


class WarehouseEnvironment:
    """Test environment with a landing zone, snapshot store and warehouse under one root."""

    def __init__(self, spark, root: Path):
        self.spark, self.root, self.day = spark, root, 0
        self.folders = [
            str(root / name) for name in ("landing", "snapshots", "warehouse")
        ]
        self.warehouse = Warehouse(spark, self.folders[2])

    def deliver(self, decisions: str | None = None, chambers: list | None = None):
        self.day += 1
        landing_dir = self.root / "landing"
        delivery_date = f"2025-01-{self.day:02}"
        if decisions is not None:
            deliver(landing_dir, "decisions", delivery_date, {"export.csv": decisions})
        if chambers is not None:
            deliver(
                landing_dir,
                "chambers",
                delivery_date,
                {"chambers.json": json.dumps({"camaras": chambers})},
            )

    def ingest(self):
        return ingest.ingest(self.spark, *self.folders[:2], self.warehouse)

    def run(self) -> build.Build:
        return runs.run_from_files(*self.folders[:2], self.warehouse)

    def store(self) -> SnapshotStore:
        return SnapshotStore(self.spark, self.folders[1], "decisions")


@pytest.fixture
def site(spark, tmp_path):
    return WarehouseEnvironment(spark, tmp_path)


def test_snapshots_are_versioned_only_on_change_and_keep_their_schema(site):
    original_csv = to_export_csv(make_decision("a"))
    changed_csv = to_export_csv(
        make_decision("a"), make_decision("b"), columns=["_id", "comarca"]
    )
    site.deliver(chambers=CHAMBERS)
    for text in [original_csv] * 8 + [changed_csv, original_csv]:
        site.deliver(text)
    site.ingest()
    site.ingest()
    store = site.store()
    assert list(store.versions()) == [0, 1, 2] and len(store.entries) == 10
    assert [len(store.read(version).columns) for version in (0, 1, 9, None)] == [
        14,
        5,
        14,
        14,
    ]
    assert site.warehouse.location("raw.decisions") == store.location(2)
    with pytest.raises(ValueError, match="no version -1"):
        store.read(-1)
    with pytest.raises(ValueError, match="cannot change"):
        store.stage(store.read(0), 1)


def test_staged_version_is_invisible_until_committed(spark, site):
    site.deliver(to_export_csv(make_decision("a")), CHAMBERS)
    site.ingest()
    site.deliver(to_export_csv(make_decision("a"), make_decision("b")))
    ingest.stage_new_deliveries(
        ingest.open_landing(spark, site.folders[0], "decisions"), site.store()
    )
    assert get_parquet_mtimes(site.root / "snapshots/decisions/versions/version_no=1")
    assert site.store().read().count() == 1
    site.ingest()
    assert [entry.n_rows for entry in site.store().versions().values()] == [1, 2]


def test_late_arriving_delivery_does_not_become_latest_version(site, caplog):
    site.deliver(to_export_csv(make_decision("new")), CHAMBERS)
    site.ingest()
    deliver(site.root / "landing", "decisions", "2024-12-31", {"a.csv": "_id\nold\n"})
    site.ingest()
    site.ingest()
    assert collect_rows(site.store().read().select("_id")) == [("new",)]
    assert "2024-12-31" in caplog.text
    log_df = site.store().log().orderBy("delivered_at").select("outcome", "version_no")
    assert collect_rows(log_df) == [("late", 0), ("written", 0)]
    late_df = site.spark.read.parquet(
        site.store().late_location(datetime(2024, 12, 31))
    )
    assert collect_rows(late_df.select("_id")) == [("old",)]


def test_partial_write_failure_preserves_published_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "here"))
    drills.fail_to_replace(warehouse, "gold.decisions", spark.range(5))
    assert warehouse.tables() == []
    warehouse.replace("gold.decisions", spark.range(3))
    previous_df = warehouse.read("gold.decisions")
    drills.fail_to_replace(warehouse, "gold.decisions", spark.range(1000))
    assert warehouse.read("gold.decisions").count() == 3
    warehouse.replace("gold.decisions", spark.range(7))
    assert (previous_df.count(), warehouse.tables()) == (3, ["gold.decisions"])
    moved_warehouse = Warehouse(
        spark, str((tmp_path / "here").rename(tmp_path / "there"))
    )
    assert moved_warehouse.read("gold.decisions").count() == 7


def test_write_table_preserves_old_data_on_failure_and_backs_it_up_on_success(
    spark, tmp_path
):
    location = str(tmp_path / "table")
    write_table(spark.range(3), location)
    original_files = {path.name for path in get_parquet_mtimes(tmp_path)}
    with pytest.raises(Exception, match="no room"):
        write_table(
            spark.range(9).filter("assert_true(id < 8, 'no room') IS NULL"), location
        )
    assert spark.read.parquet(location).count() == 3
    assert write_table(spark.range(5), location).count() == 5
    assert original_files < {path.name for path in get_parquet_mtimes(tmp_path)}


def test_ingest_reports_missing_source_and_writes_nothing(site):
    site.deliver(to_export_csv(make_decision("a")))
    with pytest.raises(ingest.MissingSourcesError, match="landing/chambers$"):
        site.ingest()
    assert not (site.root / "snapshots").exists()


def test_failed_check_preserves_last_good_tables_and_replay_restores_them(spark, site):
    site.deliver(to_export_csv(make_decision("a")), CHAMBERS)
    assert site.run().succeeded
    gold_mtimes = get_parquet_mtimes(site.root / "warehouse/gold")

    site.deliver(
        to_export_csv(
            make_decision("a"), make_decision("b", nomeorgjulg="99ª CÂMARA CÍVEL")
        )
    )
    assert [status for _, status, *_ in site.run().outcomes()] == [
        "ok",
        "ok",
        "failed",
        "ok",
        "skipped",
    ]
    failures_df = site.warehouse.read(build.CHECK_RESULTS).filter("NOT passed")
    assert collect_rows(failures_df.select("model", "check_no")) == [("valid", 18)]
    treated_mtimes = get_parquet_mtimes(site.root / "warehouse/silver/treated")

    site.deliver(chambers=CHAMBERS * 2)
    assert site.run().outcomes()[:2] == [
        ("crosswalk", "failed", 4, "2,4"),
        ("treated", "skipped", None, None),
    ]
    assert get_parquet_mtimes(site.root / "warehouse/gold") == gold_mtimes
    assert get_parquet_mtimes(site.root / "warehouse/silver/treated") == treated_mtimes

    stores = ingest.open_stores(spark, site.folders[1])
    assert runs.replay(stores, site.warehouse, 0, gated=True).succeeded
    assert site.warehouse.read("silver.valid").count() == 1
    assert list(site.store().versions()) == [0, 1]


def test_every_check_can_fail(spark):
    def create_df(schema, *rows):
        return create_small_df(spark, rows, schema)

    valid_table_schema = (
        "decision_id string, decision_date date, decision_type string, area string, "
        "class_group string, body string"
    )
    invalid_values = ("a", None, "?", "?", "?")
    tables = {
        "crosswalk": create_df(
            "chamber string, area string, legacy_number int",
            (None, "?", 1),
            *[("C", "?", 1)] * 3,
        ),
        "valid": create_df(
            valid_table_schema,
            (None,) * 5 + ("9 CAMARA CIVEL",),
            *[(*invalid_values, "CAMARA DE DIREITO X")] * 3,
        ),
        "quarantine": create_df("reject_reason string", [None]),
        "gold": create_df(
            "decision_id string, area string, month string, is_single_judge int",
            (None,) * 4,
            *[("a", "", "", 2)] * 2,
        ),
    }
    failures = dict(
        collect_rows(run_checks(tables, CHECKS).select("check_no", "failures"))
    )
    assert failures == dict.fromkeys(range(1, 19), 1) | {7: 4, 11: 3}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("built")
    raw_dir = write_tables(
        folder, raw_decisions=[make_decision("a")], raw_chambers=CHAMBERS
    )
    build.gold_decisions(spark, raw_dir, str(folder / "warehouse"))
    return folder


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW gold_decisions",
        "INSERT INTO gold_decisions SELECT * FROM gold_decisions",
        "WITH g AS (SELECT * FROM gold_decisions) INSERT INTO gold_decisions SELECT * FROM g",
        "FROM gold_decisions INSERT INTO gold_decisions SELECT *",
        "/* SELECT */ CREATE TABLE copied AS SELECT 1",
        "SELECT 1; DROP VIEW gold_decisions",
        "EXECUTE IMMEDIATE 'DROP VIEW gold_decisions'",
        "BEGIN DROP VIEW gold_decisions; END",
        "SET spark.sql.ansi.enabled = false",
        "RESET",
        "DROP VIEW gold.decisions",
        "INSERT OVERWRITE gold.decisions SELECT * FROM gold.decisions",
        "/* /* */ SHOW */ DROP VIEW gold_decisions",
        "-- \\\nSHOW\nDROP VIEW gold_decisions",
        "EXPLAIN EXECUTE IMMEDIATE 'DROP VIEW gold_decisions'",
    ],
)
def test_non_read_only_statements_are_rejected(spark, built, statement):
    mtimes_before = get_parquet_mtimes(built)
    with pytest.raises(adhoc.InvalidStatementError):
        adhoc.run_statement(Warehouse(spark, str(built / "warehouse")), statement)
    assert (
        get_parquet_mtimes(built) == mtimes_before
        and spark.table("gold_decisions").count() == 1
    )


@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        ("SELECT area FROM gold.decisions", "PUBLICO"),
        ("describe gold_decisions", "is_single_judge"),
        ("/* columns */ DESC silver.quarantine;", "reject_reason"),
        ("SHOW TABLES IN silver", "crosswalk"),
        ("-- plan\nEXPLAIN FORMATTED SELECT * FROM bronze.chambers", "Scan parquet"),
    ],
)
def test_tables_are_namespaced_by_layer_and_can_be_inspected(
    spark, built, statement, expected
):
    result_df = adhoc.run_statement(
        Warehouse(spark, str(built / "warehouse")), statement
    )
    assert expected in str(result_df.collect())


def test_statement_cannot_access_tables_from_previous_warehouse(spark, built, tmp_path):
    adhoc.run_statement(
        Warehouse(spark, str(built / "warehouse")), "TABLE gold.decisions"
    )
    with pytest.raises(adhoc.InvalidStatementError, match="TABLE_OR_VIEW_NOT_FOUND"):
        adhoc.run_statement(Warehouse(spark, str(tmp_path)), "TABLE gold.decisions")


def test_statement_file_allows_comments_accents_and_keywords_in_literals(
    spark, built, tmp_path
):
    warehouse = Warehouse(spark, str(built / "warehouse"))
    sql_file = tmp_path / "question.sql"
    sql_file.write_text(
        "-- drop\nSELECT 'insert; {é}' FROM bronze_decisions; -- fim\n",
        encoding="utf-8",
    )
    assert collect_rows(adhoc.run_statement_file(warehouse, sql_file)) == [
        ("insert; {é}",)
    ]
    assert collect_rows(adhoc.run_statement_file(warehouse)) == [
        ("PUBLICO", 1, 0, 0.0, 1)
    ]


def create_gold_df(spark, **month_by_id):
    default_values = (None, "OUTROS", False, "X", "OUTRAS CLASSES", "ACORDAO", 0, None)
    rows = [
        (_id, None, date(2024, month, 1), f"2024-{month:02}", *default_values)
        for _id, month in month_by_id.items()
    ]
    return create_small_df(spark, rows, rules.GOLD_SCHEMA)


def test_refresh_rewrites_only_changed_month_partitions(spark, tmp_path):
    table = PartitionedGoldTable(spark, str(tmp_path / "gold"))
    table.refresh(create_gold_df(spark, a=1, b=2, c=3))
    mtimes_before = get_parquet_mtimes(tmp_path / "gold/rows")
    updated_df = create_gold_df(spark, a=1, x=2, c=4)
    assert collect_rows(table.refresh(updated_df)) == [
        ("2024-01", "kept", 1, 1),
        ("2024-02", "rewritten", 1, 1),
        ("2024-03", "dropped", 1, 0),
        ("2024-04", "added", 0, 1),
    ]
    mtimes_after = get_parquet_mtimes(tmp_path / "gold/rows")
    assert mtimes_before.items() <= mtimes_after.items()
    assert {path.parent.name for path in mtimes_after.keys() - mtimes_before} == {
        "month=2024-02",
        "month=2024-04",
    }
    assert collect_row_counts(table.read()) == collect_row_counts(updated_df)
    assert [row.outcome for row in table.refresh(updated_df).collect()] == ["kept"] * 3


def test_merge_resumes_after_interruption_and_skips_applied_versions(spark, tmp_path):
    IncrementalGoldTable(spark, str(tmp_path)).apply(
        create_gold_df(spark, a=1, b=1, c=1), 0
    )
    create_gold_df(spark, half_written=1).write.parquet(
        str(tmp_path / "changes/step=1/_temporary")
    )
    resumed_table = IncrementalGoldTable(spark, str(tmp_path))
    assert resumed_table.last_version() == 0
    assert resumed_table.apply(create_gold_df(spark, a=1, b=2), 1)
    assert resumed_table.apply(create_gold_df(spark, a=1, b=2, c=1), 4)
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert (
        not resumed_table.apply(create_gold_df(spark), 4)
        and get_parquet_mtimes(tmp_path) == mtimes_before
    )
    result_df = resumed_table.read().select(
        "decision_id", "inserted_version", "changed_version"
    )
    assert sorted(collect_rows(result_df)) == [("a", 0, 0), ("b", 0, 1), ("c", 4, 4)]
    changes_df = spark.read.parquet(str(tmp_path / "changes")).select(
        "step", "decision_id", "deleted"
    )
    assert sorted(collect_rows(changes_df)) == [
        (1, "b", False),
        (1, "c", True),
        (4, "c", False),
    ]


def test_scratch_folder_is_under_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: "hdfs:///shared/")
    assert runtime.create_scratch_folder(spark, "job").startswith("hdfs:///shared/job-")


def test_checkpoint_dir_is_optional_only_in_local_mode(spark, monkeypatch):
    checkpoint_dirs = [None]
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    with monkeypatch.context() as cluster_patch, pytest.raises(
        RuntimeError, match="checkpoint.dir"
    ):
        cluster_patch.setattr(spark.sparkContext, "master", "yarn")
        runtime.create_scratch_folder(spark, "job")
    assert Path(runtime.create_scratch_folder(spark, "job")).parent.is_dir()


def test_cli_end_to_end_from_delivery_to_replay(site, capsys):
    landing_dir, snapshots_dir, warehouse_dir = site.folders

    def run_cli(*args, status=0):
        assert cli.main(args) == status
        return "".join(capsys.readouterr()).replace(" ", "")

    assert "Nodeliverywasfound" in run_cli(
        "run", *site.folders, status=cli.EXIT_BAD_INPUT
    )
    assert "|gold||0|" in run_cli("layers", warehouse_dir)
    site.deliver(to_export_csv(make_decision("a")), CHAMBERS)
    assert "written" in run_cli("ingest", landing_dir, snapshots_dir, warehouse_dir)
    assert "twoversions" in run_cli("compare", snapshots_dir, status=cli.EXIT_BAD_INPUT)
    site.deliver(
        to_export_csv(
            make_decision("a"), make_decision("b", descrtipdoc="Decisão monocrática")
        )
    )
    assert "|PUBLICO|2|1|50.0|" in run_cli("run", *site.folders)
    assert "|1|2|1|15/03/2024|" in run_cli("compare", snapshots_dir)
    assert "|decisions|1|WRITE|02/01/202500:00:00|2|14|" in run_cli(
        "history", snapshots_dir
    )
    assert "|gold|ok|1|" in run_cli(
        "replay", snapshots_dir, warehouse_dir, "--version", "0"
    )
    assert "|2024-03|PUBLICO|1|0.0|" in run_cli(
        "report", warehouse_dir, "--by", "month"
    )
    site.deliver(chambers=CHAMBERS * 2)
    failure_output = run_cli("run", *site.folders, status=cli.EXIT_CHECKS_FAILED)
    assert (
        "|gold|skipped|" in failure_output
        and "crosswalk.chamberisunique" in failure_output
    )
    assert "|PUBLICO|1|0|0.0|" in run_cli("sql", warehouse_dir)
    assert "|gold|ok|2|" in run_cli("build", warehouse_dir, "--no-checks")


def test_cli_commands_with_table_inputs(spark, small_dir, tmp_path):
    out_dir = str(tmp_path)
    assert (
        cli.main(
            [
                "export",
                f"{small_dir}/court_extract.parquet",
                out_dir,
                "--defect-seed",
                "1",
            ]
        )
        == 0
    )
    assert list((tmp_path / "decisions").glob("*.csv"))
    assert (
        cli.main(
            ["deliver", f"{small_dir}/court_extract.parquet", f"{out_dir}/landing"]
        )
        == 0
    )
    assert (
        len(ingest.open_landing(spark, f"{out_dir}/landing", "decisions").deliveries())
        == 1
    )
    assert (
        cli.main(["build", f"{out_dir}/warehouse", "--raw", small_dir, "--no-checks"])
        == 0
    )
    assert (
        cli.main(
            [
                "job",
                "plans.reports.rate_by_area",
                small_dir,
                "--into",
                f"{out_dir}/rates",
            ]
        )
        == 0
    )
    expected_df = adhoc.run_statement_file(Warehouse(spark, f"{out_dir}/warehouse"))
    assert collect_row_counts(
        spark.read.parquet(f"{out_dir}/rates")
    ) == collect_row_counts(expected_df)
    assert cli.main(["job", "plans.nothing", small_dir]) == cli.EXIT_BAD_INPUT
