"""Deterministic k-means clustering that is independent of partitioning.

MLlib's initialisation depends on how the rows are partitioned, and it tries only one per fit.
Here multiple runs are initialised and refined together on all points, with one aggregation per
iteration.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from docketry.runtime import materialize, create_small_df

_N_INITIALIZATIONS = 30
_MAX_ITERATIONS = 300
# A run has converged when at most this fraction of points is closer to another cluster's mean.
_CONVERGENCE_TOLERANCE = 0.01

Centres = list[list[float]]


class _ClusteringState(NamedTuple):
    """The centres used to assign points to clusters, and the means of the resulting clusters."""

    centres: Centres
    means: Centres


def k_means(
    points_df: DataFrame, features: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Add ``cluster_no`` and the ``distance`` to the cluster mean to a materialised DataFrame.

    No cluster is empty; with fewer than ``k`` distinct points, each gets its own cluster. At least
    99% of points are assigned to their nearest mean, otherwise ``ArithmeticError`` is raised.
    """
    point = F.array(*features).cast("array<double>")
    distinct_df = materialize(points_df.groupBy(point.alias("point")).count(), "points")
    if not (k := min(k, distinct_df.count())):
        return points_df.withColumns({"cluster_no": F.lit(0), "distance": F.lit(0.0)})
    weighted_points = _WeightedPoints(distinct_df, len(features))

    active_runs = {
        run_id: _ClusteringState(centres, centres)
        for run_id, centres in weighted_points.seeds(k, seed).items()
    }
    converged_runs, runs_with_means = [], set()
    for _ in range(_MAX_ITERATIONS):
        for run_id, clusters in groupby(
            weighted_points.reassign(active_runs, k), lambda row: row.start
        ):
            clusters, state = list(clusters), active_runs.pop(run_id)
            n_points, n_misassigned, cost = map(
                sum, zip(*((c.n, c.strays, c.cost) for c in clusters))
            )
            if (
                run_id in runs_with_means
                and n_misassigned <= _CONVERGENCE_TOLERANCE * n_points
            ):
                # Round the cost so floating-point summation order cannot break ties between runs.
                converged_runs.append((float(f"{cost:.9g}"), run_id, state))
            elif len(clusters) == k:
                active_runs[run_id] = _ClusteringState(
                    state.means, [row.mean for row in clusters]
                )
                runs_with_means.add(run_id)
            else:
                active_runs[run_id] = _reseed_empty_cluster(clusters, k)
                runs_with_means.discard(run_id)
        if not active_runs:
            break
    else:
        raise ArithmeticError(
            f"The clusters did not settle in {_MAX_ITERATIONS} passes"
        )

    *_, best_state = min(converged_runs)
    rows_df = points_df.select(F.struct("*").alias("row"), point.alias("point"))
    joined_df = weighted_points.beside(rows_df, {0: best_state})
    cluster_no = weighted_points.nearest("centres", k)
    distance = F.sqrt(weighted_points.squares("means", k)[cluster_no])
    return joined_df.select(
        "row.*", cluster_no.alias("cluster_no"), distance.alias("distance")
    )


def _reseed_empty_cluster(clusters: list[Row], k: int) -> _ClusteringState:
    """Reseed an empty cluster at the point furthest from its nearest mean."""
    _, furthest_point = max(row.furthest for row in clusters)
    centres = [row.mean for row in clusters] + [furthest_point] * (k - len(clusters))
    return _ClusteringState(centres, centres)


class _WeightedPoints:
    """K-means operations over distinct points weighted by their row counts."""

    def __init__(self, distinct_df: DataFrame, width: int):
        self._distinct = distinct_df
        self._axes = range(width)

    def squares(self, centres_col: str, k: int) -> Column:
        """Return the squared distances from ``point`` to the first ``k`` centres in a column."""
        terms = (
            (
                f"power(point[{axis}] - {centres_col}[{centre_index}][{axis}], 2)"
                for axis in self._axes
            )
            for centre_index in range(k)
        )
        return F.expr(f"array({', '.join(map(' + '.join, terms))})")

    def nearest(self, centres_col: str, k: int) -> Column:
        """Return the index of the nearest centre, breaking ties by lowest index."""
        squared_distances = self.squares(centres_col, k)
        return (
            F.array_position(squared_distances, F.array_min(squared_distances)) - 1
        ).cast("int")

    @staticmethod
    def beside(
        points_df: DataFrame, states: Mapping[int, _ClusteringState]
    ) -> DataFrame:
        """Replicate each point once per run and join it to that run's centres and means."""
        schema = "start int, centres array<array<double>>, means array<array<double>>"
        rows = ((run_id, *state) for run_id, state in states.items())
        states_df = F.broadcast(create_small_df(points_df.sparkSession, rows, schema))
        run_ids = F.explode(F.sequence(F.lit(0), F.lit(_N_INITIALIZATIONS - 1)))
        return points_df.withColumn("start", run_ids).join(states_df, "start")

    def seeds(self, k: int, seed: int) -> dict[int, Centres]:
        """Choose the initial centres for each run with k-means++.

        Points are sampled in proportion to their count times their squared distance to the nearest
        chosen centre, using hash-derived exponential variates.
        """
        centres_by_run = {run_id: [] for run_id in range(_N_INITIALIZATIONS)}
        for centre_index in range(k):
            hash_bits = F.xxhash64(F.lit(seed), F.lit(centre_index), "start", "point")
            exp_variate = -F.log((F.shiftrightunsigned(hash_bits, 12) + 0.5) / 2.0**52)
            min_sq_distance = (
                F.array_min(self.squares("centres", centre_index))
                if centre_index
                else F.lit(1)
            )
            states = {
                run_id: _ClusteringState(centres, centres)
                for run_id, centres in centres_by_run.items()
            }
            by_run = self.beside(self._distinct, states).groupBy("start")
            sampled_df = by_run.agg(
                F.max_by("point", F.col("count") * min_sq_distance / exp_variate)
            )
            for run_id, centre in sampled_df.collect():
                centres_by_run[run_id].append(centre)
        return centres_by_run

    def reassign(self, states: Mapping[int, _ClusteringState], k: int) -> list[Row]:
        """Reassign points to their nearest mean and return one row per run and cluster.

        Each row holds the updated mean and convergence statistics for the previous assignment.
        """
        distances_df = self.beside(self._distinct, states).withColumns(
            {"squares": self.squares("means", k), "own": self.nearest("centres", k)}
        )
        mean_sql = ", ".join(
            f"sum(count * point[{axis}]) / sum(count)" for axis in self._axes
        )
        aggregations = (
            f"array({mean_sql}) AS mean",
            "sum(count) AS n",
            "sum(if(squares[own] > array_min(squares), count, 0)) AS strays",
            "sum(count * squares[own]) AS cost",
            "max(struct(array_min(squares), point)) AS furthest",
        )
        cluster = F.expr("array_position(squares, array_min(squares))")
        return sorted(
            distances_df.groupBy("start", cluster)
            .agg(*map(F.expr, aggregations))
            .collect()
        )
