"""Corpus table access and the row-level conventions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.sources.tables import table_path

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def empty_if_null(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by the CRC32 of ``doc_id``. A null id belongs to no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % n_folds == fold, F.lit(False))


def get_binary_labels(labels_df: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents labelled 0 or 1, dropping those with both."""
    valid_df = labels_df.filter(F.col(column).isin(0, 1) & F.isnotnull("doc_id"))
    ranges_df = valid_df.groupBy("doc_id").agg(
        F.min(column).alias("low"), F.max(column).alias("high")
    )
    return ranges_df.filter("low = high").select(
        "doc_id", F.col("low").cast("int").alias("label")
    )
