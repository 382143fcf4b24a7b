"""Small symmetric linear systems, solved per row with column arithmetic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sqrt, try_divide


def solve_symmetric(
    df: DataFrame,
    matrix: Sequence[Sequence[Column]],
    vector: Sequence[Column],
    output_cols: Sequence[str],
) -> DataFrame:
    """Solve ``matrix * x = vector`` for each row and add the solution as ``output_cols``.

    The matrix must be positive definite; only its lower triangle is read.
    """
    size = len(output_cols)
    result = with_cholesky(df, matrix, "_factor")
    result = with_forward_substitution(
        result, "_factor", vector, [f"_half_{i}" for i in range(size)]
    )
    for i in reversed(range(size)):
        partial_sum = sum(
            _factor_entry("_factor", k, i) * col(output_cols[k])
            for k in range(i + 1, size)
        )
        result = result.withColumn(
            output_cols[i],
            try_divide(col(f"_half_{i}") - partial_sum, _factor_entry("_factor", i, i)),
        )
    return result.select(*df.columns, *output_cols)


def with_cholesky(
    df: DataFrame, matrix: Sequence[Sequence[Column]], prefix: str
) -> DataFrame:
    """Add the lower Cholesky factor ``L``, where ``L * L' = matrix``, as the columns ``<prefix>_<row>_<column>``."""
    for i in range(len(matrix)):
        for j in range(i + 1):
            residual = matrix[i][j] - sum(
                _factor_entry(prefix, i, k) * _factor_entry(prefix, j, k)
                for k in range(j)
            )
            value = (
                sqrt(residual)
                if i == j
                else try_divide(residual, _factor_entry(prefix, j, j))
            )
            df = df.withColumn(f"{prefix}_{i}_{j}", value)
    return df


def with_forward_substitution(
    df: DataFrame, prefix: str, vector: Sequence[Column], output_cols: Sequence[str]
) -> DataFrame:
    """Add the solution of ``L * x = vector``, using the factor that ``with_cholesky`` added under ``prefix``."""
    for i, name in enumerate(output_cols):
        partial_sum = sum(
            _factor_entry(prefix, i, k) * col(output_cols[k]) for k in range(i)
        )
        df = df.withColumn(
            name, try_divide(vector[i] - partial_sum, _factor_entry(prefix, i, i))
        )
    return df


def _factor_entry(prefix: str, row: int, column: int) -> Column:
    return col(f"{prefix}_{row}_{column}")
