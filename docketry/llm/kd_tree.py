"""A KD-tree for exact, batched top-k search over one shard of integer vectors."""

import heapq
from typing import NamedTuple

import numpy as np

_INT64_MAX = np.iinfo(np.int64).max
NO_SCORE = -_INT64_MAX - 1


class InnerProduct:
    """Scores a vector by its inner product with the query."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the score of every query-point pair."""
        return queries @ points.T

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return each query's upper bound: the score of the best corner of the bounding box."""
        return queries @ low + np.maximum(queries, 0) @ (high - low)


class Euclidean:
    """Scores a vector by its squared distance from the query, negated so that higher is better."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the score of every query-point pair."""
        squared_norms = (queries * queries).sum(axis=1)[:, None] + (
            points * points
        ).sum(axis=1)
        return 2 * (queries @ points.T) - squared_norms

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return each query's upper bound: the score of the nearest point in the bounding box."""
        axis_distances = np.maximum(np.maximum(low - queries, queries - high), 0)
        return -(axis_distances * axis_distances).sum(axis=1)


Metric = type[InnerProduct] | type[Euclidean]


class Node(NamedTuple):
    """A tree node: the point range ``start:end``, its minimum bounding box and its children."""

    start: int
    end: int
    low: np.ndarray
    high: np.ndarray
    children: tuple["Node", ...]


class Matches(NamedTuple):
    """The top-k matches per query in descending score order, padded with ``NO_SCORE``."""

    scores: np.ndarray
    ids: np.ndarray
    n_compared: int


class KdTree:
    """Splits at the median of the widest dimension until leaves have at most ``leaf_size`` points."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int = 256):
        self._ids = ids.copy()
        self._points = points.copy()
        self._leaf_size = leaf_size
        self.root = self._split(0, len(ids))

    def _split(self, start: int, end: int) -> Node:
        ids = self._ids[start:end]
        points = self._points[start:end]
        low, high = points.min(axis=0), points.max(axis=0)
        if len(ids) <= self._leaf_size:
            return Node(start, end, low, high, ())
        order = np.argpartition(points[:, (high - low).argmax()], len(ids) // 2)
        ids[:], points[:] = ids[order], points[order]
        middle = start + len(ids) // 2
        return Node(
            start,
            end,
            low,
            high,
            (self._split(start, middle), self._split(middle, end)),
        )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        metric: Metric,
    ) -> Matches:
        """Return each query's top ``k`` points that meet its minimum score, excluding its own id.

        Nodes are visited best first and pruned for queries whose current k-th score exceeds the
        node's upper bound. An equal bound is not pruned, because ties go to the smaller id.
        """
        scores = np.full((len(queries), k), NO_SCORE)
        ids = np.full((len(queries), k), _INT64_MAX)
        min_scores = np.maximum(min_scores, NO_SCORE + 1)
        n_compared = 0
        frontier = []

        def push_node(node: Node, active: np.ndarray) -> None:
            bounds = _to_int64_scores(
                metric.bounds(queries[active], node.low, node.high)
            )
            heapq.heappush(frontier, (-bounds.max(), node.start, node, active, bounds))

        push_node(self.root, np.arange(len(queries)))
        while frontier:
            *_, node, active, bounds = heapq.heappop(frontier)
            if not len(active := active[bounds >= min_scores[active]]):
                continue
            for child in node.children:
                push_node(child, active)
            if node.children:
                continue
            leaf = slice(node.start, node.end)
            leaf_scores = _to_int64_scores(
                metric.scores(queries[active], self._points[leaf])
            )
            n_compared += leaf_scores.size
            rows, cols = np.nonzero(leaf_scores >= min_scores[active, None])
            query_rows = active[rows]
            match_ids = self._ids[leaf][cols]
            not_self = match_ids != query_ids[query_rows]
            _merge_matches(
                scores,
                ids,
                query_rows[not_self],
                leaf_scores[rows, cols][not_self],
                match_ids[not_self],
            )
            min_scores[active] = np.maximum(min_scores[active], scores[active, -1])
        return Matches(scores, ids, n_compared)


def prepare_exact_matrices(*matrices: np.ndarray) -> list[np.ndarray]:
    """Zero-pad integer-valued matrices to a common width, in a dtype that keeps scores exact.

    Keeps the faster float64 if every score stays below 2**53, and otherwise uses Python integers.
    """
    width = max(1, *(matrix.shape[1] for matrix in matrices))
    padded = [
        np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])]) for matrix in matrices
    ]
    max_abs = max(int(np.abs(matrix).max()) for matrix in padded)
    if 4 * width * max_abs**2 < 2**53:
        return padded
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in padded]


def _to_int64_scores(values: np.ndarray) -> np.ndarray:
    """Cast scores to int64, clipping out-of-range values."""
    if values.dtype == object:
        values = np.clip(values, -_INT64_MAX, _INT64_MAX)
    return values.astype(np.int64)


def _merge_matches(
    scores: np.ndarray,
    ids: np.ndarray,
    query_rows: np.ndarray,
    match_scores: np.ndarray,
    match_ids: np.ndarray,
) -> None:
    """Merge new matches in place into the top-k ``scores`` and ``ids`` at ``query_rows``."""
    updated_rows = np.unique(query_rows)
    k = scores.shape[1]
    query_rows = np.concatenate([np.repeat(updated_rows, k), query_rows])
    match_scores = np.concatenate([scores[updated_rows].ravel(), match_scores])
    match_ids = np.concatenate([ids[updated_rows].ravel(), match_ids])
    order = np.lexsort((match_ids, ~match_scores, query_rows))
    top_k = order[
        np.searchsorted(query_rows[order], updated_rows)[:, None] + np.arange(k)
    ]
    scores[updated_rows], ids[updated_rows] = match_scores[top_k], match_ids[top_k]
