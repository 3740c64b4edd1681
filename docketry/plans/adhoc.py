"""Ad hoc Spark SQL queries against the warehouse."""

import re
from functools import partial
from pathlib import Path
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from docketry.plans import reports
from docketry.plans.build import MODEL_TABLES, build_layers, open_warehouse
from docketry.runtime import run_concurrently, create_scratch_folder
from docketry.sources.warehouse import Warehouse

YEARLY_ACTIVITY = Path(__file__).parent / "questions" / "yearly_activity.sql"
QUARANTINE_WORKLIST = Path(__file__).parent / "questions" / "quarantine_worklist.sql"

# Matches whitespace and non-nested SQL comments.
_WHITESPACE_OR_COMMENTS = r"(?:\s|--(?:\\\n|[^\r\n])*+|/\*(?:(?!/\*|\*/).)*+\*/)*+"
_METADATA_STATEMENT = re.compile(
    rf"(?is){_WHITESPACE_OR_COMMENTS}(?:DESC|DESCRIBE|SHOW)\b"
)
_EXPLAIN = re.compile(
    rf"(?is)\A{_WHITESPACE_OR_COMMENTS}EXPLAIN\b(?:{_WHITESPACE_OR_COMMENTS}(?:EXTENDED|CODEGEN|COST|FORMATTED)\b)?"
)

# The catalog is shared, so only one warehouse's views can be registered at a time.
_catalog_lock = Lock()
_registered_views: set[str] = set()


class InvalidStatementError(ValueError):
    """Raised when a SQL statement is invalid or not read-only."""


def run_statement(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a query, its ``EXPLAIN``, a ``DESCRIBE`` or a ``SHOW``.

    Refer to tables as ``gold.decisions`` or ``gold_decisions``; both are session catalog views.
    Queries are first validated with ``DESCRIBE QUERY``, which executes nothing and rejects any
    statement that writes, drops or sets. This guards against mistakes; it is not a sandbox.
    """
    with _catalog_lock:
        _register_views(warehouse)
        try:
            if not _METADATA_STATEMENT.match(statement):
                warehouse.spark.sql(f"DESCRIBE QUERY {_EXPLAIN.sub('', statement)}")
            return warehouse.spark.sql(statement)
        except AnalysisException as error:
            message = f"Only a valid statement that reads can be run: {error}"
            raise InvalidStatementError(message) from error


def _register_views(warehouse: Warehouse) -> None:
    """Point both views of each table at its latest build and drop other warehouses' stale views."""
    spark = warehouse.spark
    table_names = warehouse.tables(["*"])
    for layer in {name.partition(".")[0] for name in table_names}:
        database_dir = create_scratch_folder(spark, layer)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION {database_dir!r}")
    for stale_view in _registered_views.difference(table_names):
        spark.sql(f"DROP VIEW IF EXISTS {stale_view}")
        spark.catalog.dropTempView(stale_view.replace(".", "_"))
    _registered_views.clear()
    _registered_views.update(table_names)

    def register(name: str) -> None:
        escaped_path = warehouse.location(name).replace("`", "``")
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{escaped_path}`"
        )
        warehouse.read(name).createOrReplaceTempView(name.replace(".", "_"))

    run_concurrently(spark, *(partial(register, name) for name in table_names))


def run_statement_file(
    warehouse: Warehouse, path: str | Path | None = None
) -> DataFrame:
    """Run the statement in a UTF-8 file, or return the report by area if no path is given."""
    if path is None:
        return reports.by_area(warehouse.read(MODEL_TABLES["gold"]))
    return run_statement(warehouse, Path(path).read_text(encoding="utf-8-sig"))


def sql_over_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse and query its decisions, cases and judges per year."""
    warehouse = open_warehouse(spark, data_dir)
    build_layers(warehouse)
    return run_statement_file(warehouse, YEARLY_ACTIVITY)


def quarantine_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse and query the error and its location for each rejected decision."""
    warehouse = open_warehouse(spark, data_dir)
    build_layers(warehouse)
    return run_statement_file(warehouse, QUARANTINE_WORKLIST)
