"""Test helpers for building small input tables and comparing results."""

import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.runtime import create_small_df
from docketry.sources.tables import CHAMBER_COLUMNS, SOURCE_COLUMNS

PUBLIC_CHAMBER = "1ª CÂMARA DE DIREITO PÚBLICO"
PRIVATE_CHAMBER = "2ª CÂMARA DE DIREITO PRIVADO"


def _string_fields(names):
    return [(name, pa.string()) for name in names]


_TIMESTAMP_TYPE = pa.timestamp("us")
_DECISION_FIELDS = [
    *_string_fields([*SOURCE_COLUMNS, "_source_file", "_file_hash"]),
    ("_ingested_at", _TIMESTAMP_TYPE),
]
_FILE_FIELDS = [
    ("file_id", pa.int64()),
    ("delivered_at", _TIMESTAMP_TYPE),
    *_string_fields(["file_name", "file_text"]),
]
_CODE_COLUMNS = ("coddoc", "codorgjulg", "codmagrel")
_EXTRACT_FIELDS = [
    (name, pa.int64() if name in _CODE_COLUMNS else pa.string())
    for name in SOURCE_COLUMNS
]
TABLE_SCHEMAS = {
    "raw_decisions": _DECISION_FIELDS,
    "raw_chambers": _string_fields(CHAMBER_COLUMNS),
    "decision_snapshots": [*_DECISION_FIELDS, ("version_no", pa.int32())],
    "chamber_snapshots": [*_string_fields(CHAMBER_COLUMNS), ("version_no", pa.int32())],
    "court_extract": [
        *_EXTRACT_FIELDS,
        *_string_fields(["nomemagrel", "texto", "textosemformat", "tese"]),
    ],
    "export_files": _FILE_FIELDS,
    "crosswalk_files": _FILE_FIELDS,
}


def to_wrapped_epoch(iso_timestamp: str) -> str:
    """Convert an ISO timestamp in UTC to the court's ``/Date(<epoch millis>)/`` format."""
    return f"/Date({int(datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC).timestamp() * 1000)})/"


def make_decision(_id: str, **overrides) -> dict:
    """Build a valid synthetic raw decision record, then apply any field overrides."""
    return {
        "_id": _id,
        "coddoc": "4300000001",
        "numproccnj": "0000001-45.2020.8.99.0001",
        "numantigo": "",
        "classe": "APELAÇÃO",
        "descrtipdoc": "Acórdão",
        "codorgjulg": "70001",
        "nomeorgjulg": PUBLIC_CHAMBER,
        "codmagrel": "7",
        "dthrmov": to_wrapped_epoch("2024-03-15T12:00"),
        "dthrpubl": "/Date(-62135589600000)/",
        "_source_file": "load.csv",
        "_file_hash": "0" * 16,
        "_ingested_at": datetime(2024, 3, 16, 6),
        **overrides,
    }


def make_chamber(*values) -> dict:
    return dict(zip(CHAMBER_COLUMNS, values))


CHAMBERS = [
    make_chamber(PUBLIC_CHAMBER, "PUBLICO", "4", "4ª CÂMARA CÍVEL"),
    make_chamber(PRIVATE_CHAMBER, "PRIVADO", None, None),
]


def frame(spark, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named input table's schema."""
    fields = TABLE_SCHEMAS[table_name]
    spark_types = {
        pa.string(): "string",
        pa.int32(): "int",
        pa.int64(): "bigint",
        _TIMESTAMP_TYPE: "timestamp_ntz",
    }
    schema = ", ".join(
        f"{name} {spark_types[arrow_type]}" for name, arrow_type in fields
    )
    return create_small_df(
        spark, [[row.get(name) for name, _ in fields] for row in rows], schema
    )


def write_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables to ``output_dir`` as Parquet; omitted tables are written empty."""
    for name, fields in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(rows.get(name, []), pa.schema(fields))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def deliver(
    landing_dir: Path, source: str, delivery: str, files: dict[str, str]
) -> None:
    """Write a delivery's files to the landing directory."""
    delivery_dir = landing_dir / source / delivery
    delivery_dir.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (delivery_dir / name).write_bytes(text.encode())


def run_sql(data_dir: str, statement: str, tables=TABLE_SCHEMAS) -> pa.Table:
    """Run a statement in DuckDB over the input tables."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_row_counts(table: DataFrame | pa.Table) -> Counter:
    return Counter(collect_rows(table))


def apply_column_function(
    spark, function, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results."""
    df = create_small_df(spark, [[value] for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(function(F.col("value"))))]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]

    def sort_rows(table):
        key_mask = [not pa.types.is_floating(field.type) for field in table.schema]
        return sorted(
            collect_rows(table),
            key=lambda row: repr([v for v, is_key in zip(row, key_mask) if is_key]),
        )

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-13, abs_tol=1e-11)
        return left == right

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def find_connected_components(edges) -> set[frozenset]:
    """Return the connected components that contain at least two nodes."""
    component_by_node = {}
    for edge in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    components = {id(members): members for members in component_by_node.values()}
    return {frozenset(members) for members in components.values() if len(members) > 1}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan; after a ``collect``, this includes the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()
