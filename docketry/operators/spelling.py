"""Exact edit-distance similarity join that avoids comparing all pairs.

Each candidate is split into ``max_edits + 1`` segments, so any match must contain at least one
segment unchanged and near its original position. Edit distance is computed only for pairs that
share such a segment (Li, Deng, Wang and Feng, "Pass-Join", 2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.rows import with_optimizer_barrier
from docketry.operators.joins import lookup_join
from docketry.runtime import task_count


def fuzzy_match(texts: DataFrame, candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return ``text``, ``candidate`` and ``distance`` for whole strings within ``max_edits``."""
    return _verify_candidates(
        _generate_probes(texts, max_edits),
        _index_segments(candidates, max_edits),
        max_edits,
    )


def _explode_range(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last))


def _repartition_distinct(df: DataFrame) -> DataFrame:
    """Deduplicate across many partitions, since rows are small but expensive to process."""
    return df.repartition(task_count(df.sparkSession), *df.columns).distinct()


def _segment_key(text_col: str, max_edits: int, shift: Column) -> Column:
    """Hash segment ``_piece`` of a string of length ``_length``, offset by ``shift`` characters."""
    length = F.col("_length")
    segment = F.col("_piece")
    start, end = (
        F.floor(length * i / (max_edits + 1)).cast("int")
        for i in (segment, segment + 1)
    )
    substring = F.substring(text_col, start + shift + 1, end - start)
    return F.xxhash64(length, segment, substring).alias("_key")


def _index_segments(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return each ``candidate`` with the join key of each of its segments."""
    segment_cols = {
        "_length": F.length("candidate"),
        "_piece": _explode_range(F.lit(0), F.lit(max_edits)),
    }
    key = _segment_key("candidate", max_edits, F.lit(0))
    return candidates.withColumns(segment_cols).select("candidate", key)


def _generate_probes(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return each ``text`` with the join key of every segment it could share with a match."""
    length = F.length("text")
    segment = F.col("_piece")
    shift = F.col("_shift")
    candidate_lengths = _explode_range(
        F.greatest(length - max_edits, F.lit(0)), length + max_edits
    )
    return (
        texts.withColumn("_length", candidate_lengths)
        .withColumn("_piece", _explode_range(F.lit(0), F.lit(max_edits)))
        .withColumn("_shift", _explode_range(-segment, segment))
        .filter(F.abs(length - F.col("_length") - shift) <= max_edits - segment)
        .select("text", _segment_key("text", max_edits, shift))
    )


def _verify_candidates(
    probes: DataFrame, segment_index: DataFrame, max_edits: int
) -> DataFrame:
    pairs = _repartition_distinct(
        lookup_join(probes, segment_index, ["_key"], "inner").drop("_key")
    )
    is_exact_match = F.col("text") == F.col("candidate")
    distance = F.when(is_exact_match, 0).otherwise(
        F.levenshtein("text", "candidate", max_edits)
    )
    return pairs.withColumn("distance", with_optimizer_barrier(distance)).filter(
        "distance >= 0"
    )
