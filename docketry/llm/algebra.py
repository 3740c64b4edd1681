"""Numerical helpers for the small models."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a small matrix using Gauss-Jordan elimination with partial pivoting.

    NumPy's ``inv`` and ``solve`` can hang in a process that has forked, such as one that started
    Spark, because the threaded LU factorization in some OpenBLAS releases deadlocks after a fork.
    """
    size = len(matrix)
    augmented = np.hstack([matrix, np.eye(size)])
    for column in range(size):
        pivot = column + np.abs(augmented[column:, column]).argmax()
        pivot_row = augmented[pivot] / augmented[pivot, column]
        augmented[pivot] = augmented[column]
        nonzero_rows = np.flatnonzero(augmented[:, column])
        augmented[nonzero_rows] -= np.outer(augmented[nonzero_rows, column], pivot_row)
        augmented[column] = pivot_row
    return augmented[:, size:]
