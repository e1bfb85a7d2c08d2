"""Build one small linear system per group using partial aggregation and solve it on the executors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf


def weighted_vector_sum(exprs: Sequence[str], weight: str) -> Column:
    """Return the aggregate ``sum(weight * x)``, where ``x`` is the vector of SQL expressions ``exprs``."""
    return F.expr(f"array({', '.join(f'sum({weight} * {expr})' for expr in exprs)})")


def weighted_gram_matrix(
    exprs: Sequence[str], weight: str, diagonal: Sequence[str]
) -> Column:
    """Return the aggregate ``sum(weight * x x') + diag(diagonal)`` as a packed row-major upper triangle."""
    entries = [
        f"sum({weight} * {exprs[row]} * {exprs[column]}) + {diagonal[row] if row == column else 0}"
        for row, column in zip(*np.triu_indices(len(exprs)), strict=True)
    ]
    return F.expr(f"array({', '.join(entries)})")


def solve_linear_system(
    matrix: Column | str, vector: Column | str, size: int
) -> Column:
    """Solve each row's positive definite linear system.

    The inputs use the layouts returned by ``weighted_gram_matrix`` and ``weighted_vector_sum``.
    """

    def solve(upper_triangles: pa.Array, vectors: pa.Array) -> pa.Array:
        packed_matrices = (
            upper_triangles.flatten().to_numpy().reshape(-1, size * (size + 1) // 2)
        )
        return to_list_array(
            solve_linear_systems_numpy(
                packed_matrices, vectors.flatten().to_numpy().reshape(-1, size)
            )
        )

    return arrow_udf(solve, "array<double>")(matrix, vector)


def solve_linear_systems_numpy(
    upper_triangles: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Solve one system per array row. NumPy counterpart of ``solve_linear_system`` for use within a task."""
    size = vectors.shape[1]
    rows, columns = np.triu_indices(size)
    matrices = np.empty((len(vectors), size, size))
    matrices[:, rows, columns] = matrices[:, columns, rows] = upper_triangles
    return np.linalg.solve(matrices, vectors[:, :, None])[:, :, 0]


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
