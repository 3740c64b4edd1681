"""Read and write CSV while preserving string values exactly.

Spark's defaults are lossy: they trim values on write, treat backslash as an escape character, split
records at quoted newlines and read empty fields as null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from docketry.sources.storage import StorageFolder

# RFC 4180 quoting in UTF-8.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, location: str) -> None:
    """Overwrite the CSV files at ``location``. Nulls are written as empty fields."""
    StorageFolder(df.sparkSession, location).fill(
        df.write.options(**_CSV_OPTIONS, emptyValue="").csv
    )


def read_csv(spark: SparkSession, location: str, columns: Sequence[str]) -> DataFrame:
    """Read CSV files that share the header ``columns`` as strings. Empty fields become ``''``."""
    df = read_csv_fields(spark, [location], columns).na.fill("")
    return df.withColumn(columns[-1], strip_trailing_cr(F.col(columns[-1])))


def read_csv_fields(
    spark: SparkSession, locations: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read CSV fields by position, skipping headers. Empty or missing fields are null.

    Records are split on LF only, so files may mix LF and CRLF, and a record's last field may need
    ``strip_trailing_cr``.
    """
    schema = StructType([StructField(name, StringType()) for name in columns])
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
    return reader.csv(list(locations), schema)


def header_names(file_text: Column) -> Column:
    """Parse the header from a CSV file's full text into an array of column names."""
    header = F.regexp_extract(file_text, r'\A(?:[^"\r\n]++|"[^"]*+")*+', 0)
    fields = F.regexp_extract_all(
        F.concat(header, F.lit(",")), F.lit(r'((?:[^",]++|"[^"]*+")*+),')
    )

    def unquote_field(field: Column) -> Column:
        return F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )

    return F.transform(fields, unquote_field)


def is_blank_line(columns: Sequence[str]) -> Column:
    """Check whether a row is a blank CRLF line. Spark only skips blank LF lines."""
    return F.col(columns[0]).eqNullSafe("\r") & (F.concat_ws("", *columns) == "\r")


def strip_trailing_cr(last_field: Column) -> Column:
    """Remove the carriage return that a CRLF line ending leaves on a record's last field."""
    stripped = F.left(last_field, F.length(last_field) - 1)
    return F.when(last_field.endswith("\r"), stripped).otherwise(last_field)
