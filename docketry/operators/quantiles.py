"""Distributed quantiles that, unlike ``F.percentile``, never send a whole column to one task."""

import math
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from docketry.runtime import coalesce_for_sketch

_GRID_STEPS = 1000
_SKETCH_ACCURACY = 2 * _GRID_STEPS
_MAX_COUNTED_VALUES = 5000

# Spark's quantile sketch stores doubles, which represent integers exactly up to this many bits.
_DOUBLE_PRECISION_BITS = 53


class IntegerOrderStatistics:
    """Order statistics of a non-null bigint expression, computed without sorting.

    A quantile sketch estimates a narrow range around each target rank. The next scan counts the
    values below and within each range exactly, and sketches those within it again. Each scan
    narrows the ranges roughly a hundredfold, until each has at most ``max_counted_values`` and can
    be counted by value: two scans for a million rows, five for a trillion. Only counts and
    sketches are shuffled, and duplicate values add no cost.
    """

    def __init__(
        self,
        df: DataFrame,
        value: Column,
        max_counted_values: int = _MAX_COUNTED_VALUES,
    ):
        self._values = coalesce_for_sketch(
            df.select(value.cast("bigint").alias("value"))
        )
        self._counted_values = max_counted_values
        self._whole = self._values.agg(
            *_count_and_bounds(), _quantile_grid(F.col("value"))
        ).first()
        self.n_rows: int = self._whole.n_rows

    def quantiles(self, probabilities: Sequence[Fraction]) -> list[Fraction]:
        """Return exact, linearly interpolated quantiles. The column must not be empty."""
        positions = [prob * (self.n_rows - 1) for prob in probabilities]
        by_rank = self.values_at(
            rank for p in positions for rank in (math.floor(p), math.ceil(p))
        )
        return [
            by_rank[math.floor(p)] * (1 - p % 1) + by_rank[math.ceil(p)] * (p % 1)
            for p in positions
        ]

    def approximate_quantiles(self, probabilities: Sequence[Fraction]) -> list[int]:
        """Return a column value for each probability, with a rank error of at most 0.05%.

        Probabilities must be multiples of 0.001. The initial sketch is reused unless a value is
        too large for it to represent exactly.
        """
        values = [self._whole.grid[int(prob * _GRID_STEPS)] for prob in probabilities]
        if not any(map(_sketch_rounding_error, values)):
            return values
        ranks = [max(math.ceil(prob * self.n_rows) - 1, 0) for prob in probabilities]
        by_rank = self.values_at(ranks)
        return [by_rank[rank] for rank in ranks]

    def values_at(self, ranks: Iterable[int]) -> dict[int, int]:
        """Return the value at each zero-based rank in ascending sort order."""
        resolved: dict[int, int] = {}
        target_ranks, segments = set(ranks), [self._whole]
        while True:
            start_ranks = [0, *accumulate(segment.n_rows for segment in segments)]
            ranges, max_range_size = [], 0
            for rank in target_ranks - resolved.keys():
                index = bisect_right(start_ranks, rank) - 1
                segment = segments[index]
                if segment.low == segment.high:
                    resolved[rank] = segment.low
                else:
                    cuts, n_values = _bracket_rank(segment, rank - start_ranks[index])
                    ranges.append(cuts)
                    max_range_size = max(
                        max_range_size, min(n_values, cuts[-1] - cuts[0])
                    )
            if not ranges:
                return resolved
            segments = self._scan(
                ranges, by_value=max_range_size <= self._counted_values
            )

    def _scan(self, ranges: list[list[int]], by_value: bool) -> list[Row]:
        """Summarise each cut point and each interval they delimit, in ascending order."""
        cuts = sorted({cut for points in ranges for cut in points})
        branches = (
            f"WHEN value < {cut} THEN {2 * index} WHEN value = {cut} THEN {2 * index + 1}"
            for index, cut in enumerate(cuts)
        )
        segment = F.expr(f"CASE {' '.join(branches)} ELSE {2 * len(cuts)} END")
        target_ids = [
            2 * i
            for i, cut in enumerate(cuts)
            if any(r[0] < cut <= r[-1] for r in ranges)
        ]
        target_value = F.when(F.col("segment").isin(target_ids), F.col("value"))
        values = self._values.withColumn("segment", segment)
        if by_value:
            summary = values.groupBy("segment", target_value).agg(*_count_and_bounds())
            summary = summary.withColumn("grid", F.lit(None))
        else:
            summary = values.groupBy("segment").agg(
                *_count_and_bounds(), _quantile_grid(target_value)
            )
        return sorted(summary.collect(), key=lambda row: row.low)


def _count_and_bounds() -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _quantile_grid(value: Column) -> Column:
    probs = ", ".join(f"{step / _GRID_STEPS}D" for step in range(_GRID_STEPS + 1))
    return F.percentile_approx(
        value, F.expr(f"array({probs})"), _SKETCH_ACCURACY
    ).alias("grid")


def _sketch_rounding_error(value: int) -> int:
    """Return an upper bound on the floating-point rounding error of a value from the sketch."""
    return abs(value) >> _DOUBLE_PRECISION_BITS


def _bracket_rank(segment: Row, offset: int) -> tuple[list[int], int]:
    """Return cut points likely to bracket the value at ``offset``, and the estimated rows inside.

    The next scan's counts are exact, so a miss only costs one extra scan.
    """
    if not segment.grid:
        return [segment.low, segment.high], segment.n_rows
    step = offset * _GRID_STEPS // segment.n_rows
    bounds = segment.grid[max(step - 1, 0)], segment.grid[min(step + 2, _GRID_STEPS)]
    cuts = (
        bound + sign * _sketch_rounding_error(bound)
        for bound in bounds
        for sign in (-1, 1)
    )
    clamped_cuts = sorted(min(max(cut, segment.low), segment.high) for cut in cuts)
    return clamped_cuts, 4 * segment.n_rows // _GRID_STEPS


def histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    probabilities: Mapping[str, Fraction],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group from one weighted row per value.

    Each group's histogram is sorted in a single task, so use this for low-cardinality values such
    as days. ``also`` lists additional aggregates to compute over the histogram rows.
    """
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "_through": F.sum(weight).over(window.orderBy(value)),
            "_n": F.sum(weight).over(window),
        }
    )

    def quantile(prob: Fraction) -> Column:
        position = (F.col("_n") - 1) * prob.numerator
        cumulative_weight = F.col("_through") * prob.denominator
        lower = F.min(F.when(cumulative_weight > position, F.col(value)))
        upper = F.min(
            F.when(cumulative_weight >= position + prob.denominator, F.col(value))
        )
        return (
            lower
            + (upper - lower) * (F.max(position) % prob.denominator) / prob.denominator
        )

    quantile_cols = [quantile(prob).alias(name) for name, prob in probabilities.items()]
    return cumulative.groupBy(*keys).agg(*also, *quantile_cols)
