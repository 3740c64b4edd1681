"""Input table schemas and readers. Each table is a file or folder named ``<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.text import quoted_column

# Decision fields that may be exported from the court's system, in export order. The decision text
# and the judge's name are deliberately excluded: they are large and contain personal data.
SOURCE_COLUMNS = (
    "_id",
    "coddoc",
    "numproccnj",
    "numantigo",
    "classe",
    "descrtipdoc",
    "codorgjulg",
    "nomeorgjulg",
    "codmagrel",
    "dthrmov",
    "dthrpubl",
)
CONTENT_COLUMNS = SOURCE_COLUMNS[1:]

# The fields of a crosswalk record: current name, area, former number and former name.
CHAMBER_COLUMNS = ("camara_atual", "area", "antiga_camara_civel", "nome_antigo")

LINEAGE_COLUMNS = ("_source_file", "_file_hash", "_ingested_at")


def text_schema(columns: Sequence[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in columns)


def column_names(schema: str) -> tuple[str, ...]:
    """Extract the column names from a DDL schema. Only simple types are supported."""
    return tuple(field.split()[0] for field in schema.split(","))


_DECISIONS_SCHEMA = (
    f"{text_schema(SOURCE_COLUMNS + LINEAGE_COLUMNS[:2])}, _ingested_at timestamp_ntz"
)
_FILES_SCHEMA = (
    "file_id bigint, delivered_at timestamp_ntz, file_name string, file_text string"
)

SCHEMAS = {
    "raw_decisions": _DECISIONS_SCHEMA,
    "staged_decisions": _DECISIONS_SCHEMA,
    "raw_chambers": text_schema(CHAMBER_COLUMNS),
    "decision_snapshots": f"{_DECISIONS_SCHEMA}, version_no int",
    "chamber_snapshots": f"{text_schema(CHAMBER_COLUMNS)}, version_no int",
    "export_files": _FILES_SCHEMA,
    "crosswalk_files": _FILES_SCHEMA,
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, location: str, missing: Sequence[str]):
        super().__init__(f"{location} lacks the required columns: {', '.join(missing)}")
        self.missing = list(missing)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_required_columns(
    spark: SparkSession, location: str, required: Sequence[str]
) -> DataFrame:
    """Read only the ``required`` columns of a Parquet table, or raise an error listing any missing."""
    df = spark.read.parquet(location)
    existing = {name.lower() for name in df.columns}
    if missing := [name for name in required if name not in existing]:
        raise MissingColumnsError(location, missing)
    return conform_columns(df, required)


def conform_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the lowercase ``columns`` case-insensitively, adding missing ones as null strings."""
    existing = {name.lower(): name for name in df.columns}
    null_string = F.lit(None).cast("string")
    projection = [
        quoted_column(existing[name]) if name in existing else null_string
        for name in columns
    ]
    return df.select(*projection).toDF(*columns)
