"""The command line: ``python -m docketry <command> ...``."""

import argparse
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from itertools import chain

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from docketry.plans import adhoc, build, export, ingest, reports, revisions, runs
from docketry.runtime import build_session, create_small_df, write_table
from docketry.sources.snapshots import SnapshotStore
from docketry.sources.warehouse import Warehouse

EXIT_CHECKS_FAILED, EXIT_BAD_INPUT = 1, 2

_REPORTS = {
    "area": reports.by_area,
    "body": reports.by_body,
    "class": reports.by_class,
    "month": reports.by_month,
}
_POSITIONAL_ARG_HELP = {
    "extract": "the court's Parquet extract",
    "output": "the folder that receives the export",
    "landing": "the folder in which deliveries arrive",
    "snapshots": "the folder of preserved versions",
    "warehouse": "the folder of the layers",
    "name": "the job's module and function, such as plans.cases.case_families",
    "tables": "the folder of input tables",
}

Arguments = argparse.Namespace


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export a batch of the extract as CSV."""
    written = export.export_batch(
        spark, args.extract, args.output, args.batch, args.defect_seed
    )
    return written.groupBy().count().toDF("n_rows_written")


def _deliver(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export a batch of the extract into the landing area, ready for the next ingest."""
    rows = export.batch_rows(spark, args.extract, args.batch, args.defect_seed)
    location = export.deliver(rows, args.landing, datetime.now(UTC))
    return create_small_df(spark, [[location]], "delivery string")


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Preserve new deliveries as snapshots and load the raw layer."""
    stores = ingest.ingest(
        spark, args.landing, args.snapshots, Warehouse(spark, args.warehouse)
    )
    return ingest.delivery_log(stores).orderBy("source_name", "delivered_at")


def _build(spark: SparkSession, args: Arguments) -> build.Build:
    """Build and check bronze, silver and gold from the raw layer."""
    if args.raw:
        build.open_warehouse(spark, args.raw, args.warehouse)
    return build.build_layers(
        Warehouse(spark, args.warehouse), gated=not args.no_checks
    )


def _run(spark: SparkSession, args: Arguments) -> build.Build:
    """Ingest, build, check and give the rate per area."""
    result = runs.run_from_files(
        args.landing, args.snapshots, Warehouse(spark, args.warehouse)
    )
    _show(runs.get_area_rates(result), args)
    return result


def _replay(spark: SparkSession, args: Arguments) -> build.Build:
    """Rebuild all layers from a preserved version."""
    stores = ingest.open_stores(spark, args.snapshots)
    warehouse = Warehouse(spark, args.warehouse)
    return runs.replay(stores, warehouse, args.version, gated=not args.no_checks)


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show a single-judge rate report from the stored gold table."""
    return _REPORTS[args.by](
        Warehouse(spark, args.warehouse).read(build.MODEL_TABLES["gold"])
    )


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a read-only Spark SQL file on the warehouse."""
    return adhoc.run_statement_file(Warehouse(spark, args.warehouse), args.file)


def _layers(spark: SparkSession, args: Arguments) -> DataFrame:
    """List each layer's tables with their row counts."""
    return build.count_layers(Warehouse(spark, args.warehouse)).drop("sort_pos")


def _history(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the preserved versions of both sources."""
    return ingest.version_history(ingest.open_stores(spark, args.snapshots))


def _compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Profile the current and the previous version of the decisions."""
    return revisions.compare_latest(SnapshotStore(spark, args.snapshots, "decisions"))


def _job(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run any report, audit, model or stream backfill on a folder of input tables."""
    try:
        job = pkgutil.resolve_name(f"docketry.{args.name}")
    except (AttributeError, ImportError) as error:
        raise ValueError(f"There is no job {args.name}") from error
    result = job(spark, args.tables)
    return write_table(result, args.into) if args.into else result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docketry")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many result rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable, *positionals: str) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        summary = handler.__doc__
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(handler=handler)
        for positional in positionals:
            added.add_argument(positional, help=_POSITIONAL_ARG_HELP[positional])
        return added

    for each in command(_export, "extract", "output"), command(
        _deliver, "extract", "landing"
    ):
        each.add_argument(
            "--batch",
            type=int,
            choices=(1, 2),
            default=1,
            help="1: oldest 80%%, 2: all",
        )
        each.add_argument(
            "--defect-seed", type=int, help="plant defects, picked with this seed"
        )
    command(_ingest, "landing", "snapshots", "warehouse")
    building = command(_build, "warehouse")
    building.add_argument(
        "--raw", help="first point the raw layer at the raw tables in this folder"
    )
    command(_run, "landing", "snapshots", "warehouse")
    replaying = command(_replay, "snapshots", "warehouse")
    replaying.add_argument("--version", type=int, help="by default the latest")
    for each in (building, replaying):
        each.add_argument(
            "--no-checks", action="store_true", help="publish without checking"
        )
    command(_report, "warehouse").add_argument("--by", choices=_REPORTS, default="area")
    command(_sql, "warehouse").add_argument(
        "file", nargs="?", help="by default the area report"
    )
    command(_layers, "warehouse")
    command(_history, "snapshots")
    command(_compare, "snapshots")
    command(_job, "name", "tables").add_argument(
        "--into", help="also store the result here"
    )
    return parser


def _show(table: DataFrame, args: Arguments) -> None:
    table.show(args.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result and return the exit status."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master)
    try:
        result = args.handler(spark, args)
    except (AnalysisException, OSError, ValueError) as error:
        print(f"docketry: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT
    if isinstance(result, DataFrame):
        _show(result, args)
        return 0
    _show(create_small_df(spark, result.outcomes(), build.OUTCOME_SCHEMA), args)
    for check in chain.from_iterable(result.checks.values()):
        if not check.passed:
            print(
                f"Check {check.check_no} has {check.failures} failures: {check.check_name}"
            )
    return 0 if result.succeeded else EXIT_CHECKS_FAILED
