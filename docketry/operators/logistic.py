"""L2-regularised logistic regression on categorical factors, one of which may be high-cardinality.

Nested factors, such as judges within bodies, make the problem so ill-conditioned that MLlib's
L-BFGS needs hundreds of iterations. Newton's method needs about seven, at any size. The cells are
partitioned by the high-cardinality (local) factor, so each task solves for its levels exactly and
returns only the reduced gradient and sparse Hessian for the other (shared) factors. The local
effects are never collected to the driver.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.joins import fits_broadcast, lookup_join
from docketry.operators.running import with_preceding_sums
from docketry.runtime import materialize, ship_package, create_small_df, task_count

INTERCEPT = "intercept"

_EFFECTS_SCHEMA = "factor string, level_name string, effect double"
_CELLS_PER_TASK = 100_000
_MAX_ITERATIONS = 500

# Sentinel column indices that mark gradient and loss terms in a table of Hessian entries.
_GRADIENT, _LOSS = -1, -2


class _CellBlock(NamedTuple):
    """All cells for one partition's local levels. ``slots`` indexes the shared effects."""

    names: np.ndarray
    level: np.ndarray
    slots: np.ndarray
    trials: np.ndarray
    successes: np.ndarray


class _Entries(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are additive."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def summed(self) -> "_Entries":
        """Sum entries with the same coordinates and sort them by row."""
        rows, columns, values = (array.ravel() for array in np.broadcast_arrays(*self))
        coords, inverse = np.unique(
            rows.astype(np.int64) << 32 | columns, return_inverse=True
        )
        return _Entries(coords >> 32, coords & 0xFFFFFFFF, np.bincount(inverse, values))


class _ObjectiveState(NamedTuple):
    """The loss, gradient and Hessian (``curvature``) at the given shared effects."""

    effects: np.ndarray
    loss: float
    gradient: np.ndarray
    curvature: _Entries


def fit_effects(
    cells: DataFrame,
    shared_factors: Sequence[str],
    local_factor: str,
    penalty: float,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Fit the model and return ``factor``, ``level_name`` and ``effect`` in log-odds.

    ``cells`` is a materialized table of non-null string factors, ``trials`` and ``successes``. The
    effects minimise the negative log-likelihood plus ``penalty`` times their sum of squares. The
    ``INTERCEPT`` has its own row and is not penalised. An empty local level means unknown and has
    no effect, so its cells can go to any partition. If only one outcome occurs there is no
    optimum, and no rows are returned.
    """
    spark, ridge = cells.sparkSession, 2 * penalty
    totals = cells.agg(F.count("*"), F.sum("trials"), F.sum("successes"))
    n_cells, trials, successes = totals.first()
    if not successes or successes >= trials:
        return create_small_df(spark, [], _EFFECTS_SCHEMA)

    ship_package(spark)
    levels = _index_levels(cells, shared_factors)
    initial_effects = np.zeros(levels.count() + 1)
    initial_effects[0] = np.log(successes / (trials - successes))
    n_partitions = max(task_count(spark), n_cells // _CELLS_PER_TASK)
    blocks = _partition_cells(
        cells, levels, shared_factors, local_factor, n_partitions
    ).persist()
    try:
        effects = _minimise(
            partial(_evaluate_objective, blocks, ridge), initial_effects, tolerance
        )
        local_effects = blocks.mapInArrow(
            partial(_local_effects, local_factor, effects, ridge), _EFFECTS_SCHEMA
        )
        local_effects = materialize(local_effects, "effects")
    finally:
        blocks.unpersist()
    by_slot = create_small_df(
        spark, enumerate(effects.tolist()), "slot bigint, effect double"
    )
    shared_effects = by_slot.join(levels, "slot", "left").select(
        "factor", "level_name", "effect"
    )
    return shared_effects.na.fill(INTERCEPT).union(
        local_effects.filter("level_name != ''")
    )


def _index_levels(cells: DataFrame, shared_factors: Sequence[str]) -> DataFrame:
    """Assign each shared level a ``slot`` index from 1. Slot 0 is reserved for the intercept."""
    level_cols = "factor", "level_name"
    levels = cells.unpivot([], list(shared_factors), *level_cols).distinct()
    ranked = with_preceding_sums(levels, [], level_cols, rank=F.lit(1))
    return materialize(ranked.selectExpr(*level_cols, "rank + 1 AS slot"), "levels")


def _partition_cells(
    cells: DataFrame,
    levels: DataFrame,
    shared_factors: Sequence[str],
    local_factor: str,
    n_partitions: int,
) -> DataFrame:
    small = fits_broadcast(levels)
    slot_cols = [f"{factor}_slot" for factor in shared_factors]
    for factor, slot_col in zip(shared_factors, slot_cols):
        factor_levels = levels.filter(F.col("factor") == factor).drop("factor")
        cells = lookup_join(
            cells, factor_levels.toDF(factor, slot_col), [factor], "inner", small
        )
    partition_key = F.when(F.col(local_factor) == "", F.xxhash64(*slot_cols)).otherwise(
        F.xxhash64(local_factor)
    )
    return cells.select(local_factor, "trials", "successes", *slot_cols).repartition(
        n_partitions, partition_key
    )


def _read_block(batches: Iterable[pa.RecordBatch]) -> Iterator[_CellBlock]:
    """Yield the partition's cells as a single block, or nothing if the partition is empty."""
    if batches := [batch for batch in batches if batch.num_rows]:
        local_levels, trials, successes, *slots = map(
            np.asarray, pa.Table.from_batches(batches).columns
        )
        slots = np.column_stack([np.zeros_like(slots[0]), *slots])
        yield _CellBlock(
            *np.unique(local_levels, return_inverse=True), slots, trials, successes
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _inverse_local_hessian(
    block: _CellBlock, weight: np.ndarray, ridge: float
) -> np.ndarray:
    """Invert the diagonal local Hessian. The unknown level gets zero, so its effect stays fixed."""
    return (block.names != "") / (np.bincount(block.level, weight) + ridge)


def _solve_local(
    block: _CellBlock, effects: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal local effects given the shared ones, and each cell's total log-odds."""
    offset = effects[block.slots].sum(axis=1)
    local_effects = np.zeros(len(block.names))
    for _ in range(_MAX_ITERATIONS):
        prob = _sigmoid(offset + local_effects[block.level])
        gradient = (
            np.bincount(block.level, block.trials * prob - block.successes)
            + ridge * local_effects
        )
        step = gradient * _inverse_local_hessian(
            block, block.trials * prob * (1 - prob), ridge
        )
        local_effects -= step.clip(-1, 1)
        if np.abs(step).max() < 1e-9:
            break
    return local_effects, offset + local_effects[block.level]


def _local_effects(
    factor: str, effects: np.ndarray, ridge: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _read_block(batches):
        local_effects, _ = _solve_local(block, effects, ridge)
        columns = {
            "factor": [factor] * len(local_effects),
            "level_name": block.names,
            "effect": local_effects,
        }
        yield pa.record_batch(columns)


def _block_objective_terms(
    effects: np.ndarray, ridge: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's loss, gradient and Hessian terms as sparse entries to be summed."""
    for block in _read_block(batches):
        local_effects, log_odds = _solve_local(block, effects, ridge)
        prob, slots = _sigmoid(log_odds), block.slots
        weight = block.trials * prob * (1 - prob)
        log_loss = block.trials @ np.logaddexp(0, log_odds) - block.successes @ log_odds
        loss = _Entries(
            *np.atleast_1d(
                0, _LOSS, log_loss + ridge / 2 * local_effects @ local_effects
            )
        )
        gradient = _Entries(
            slots, 0, (block.trials * prob - block.successes)[:, None]
        ).summed()
        hessian = _Entries(
            slots[:, :, None], slots[:, None, :], weight[:, None, None]
        ).summed()

        # Schur complement: eliminating a local effect reduces the Hessian at each pair of its slots.
        level, slot, coupling = _Entries(
            block.level[:, None], slots, weight[:, None]
        ).summed()
        level_start = np.searchsorted(level, level)
        n_slots = np.bincount(level)[level]
        i = np.repeat(np.arange(len(level)), n_slots)
        j = level_start[i] + np.arange(len(i)) - (np.cumsum(n_slots) - n_slots)[i]
        values = (
            -coupling[i]
            * coupling[j]
            * _inverse_local_hessian(block, weight, ridge)[level[i]]
        )
        schur_correction = _Entries(slot[i], slot[j], values).summed()

        gradient.columns[:] = _GRADIENT
        for term in loss, gradient, hessian, schur_correction:
            yield pa.record_batch(term._asdict())


def _evaluate_objective(
    blocks: DataFrame, ridge: float, effects: np.ndarray
) -> _ObjectiveState:
    """Compute the penalised loss, gradient and Hessian in one pass over the cells."""
    schema = "rows bigint, columns bigint, values double"
    terms = blocks.mapInArrow(partial(_block_objective_terms, effects, ridge), schema)
    sums = terms.groupBy("rows", "columns").sum("values").toArrow()
    rows, columns, values = (column.to_numpy() for column in sums.columns)
    slots = np.arange(len(effects))
    is_hessian = columns >= 0
    ridge_diagonal = np.where(slots > 0, ridge, 0)
    entries = zip((rows, columns, values), (slots, slots, ridge_diagonal))
    return _ObjectiveState(
        effects,
        values[columns == _LOSS].sum() + ridge_diagonal @ effects**2 / 2,
        np.bincount(rows, values * (columns == _GRADIENT)) + ridge_diagonal * effects,
        _Entries(*(np.append(data[is_hessian], penalty) for data, penalty in entries)),
    )


def _minimise(
    objective: Callable[[np.ndarray], _ObjectiveState],
    initial_effects: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    current, damping = objective(initial_effects), 1.0
    for _ in range(_MAX_ITERATIONS):
        step = _solve_conjugate_gradient(current.curvature, current.gradient)
        step_norm = np.abs(step).max()
        if step_norm < tolerance:
            return current.effects - step
        candidate = objective(current.effects - step * damping / max(1, step_norm / 2))
        if candidate.loss > current.loss * (1 + 1e-12):
            damping /= 2
        else:
            current, damping = candidate, 1.0
    raise ArithmeticError(f"The effects did not converge in {_MAX_ITERATIONS} passes")


def _solve_conjugate_gradient(matrix: _Entries, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients with a Jacobi preconditioner."""
    rows, columns, values = matrix
    diagonal = np.bincount(rows, values * (rows == columns))
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs / diagonal
    rho = initial_rho = residual @ direction
    while rho > 1e-30 * initial_rho:
        matvec = np.bincount(rows, values * direction[columns])
        step_size = rho / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        rho, previous_rho = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / previous_rho * direction
    return solution
