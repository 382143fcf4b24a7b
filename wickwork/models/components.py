"""Principal component analysis (PCA) of the relative moving-average and momentum signals."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr
from pyspark.sql.types import IntegerType

from wickwork.analytics.feature_checks import relative_signals
from wickwork.features.standard import MA_WINDOWS, MOMENTUM_WINDOWS
from wickwork.functions.rolling import partial_mean_steps
from wickwork.operators.series import priced_series
from wickwork.schema import DOUBLE, STRING, create_empty_df, make_schema

_LOADINGS_SCHEMA = make_schema(
    component=IntegerType(), feature=STRING, explained_share=DOUBLE, loading=DOUBLE
)


def principal_components(
    candles: DataFrame, n_components: int = 3, min_rows: int = 10
) -> DataFrame:
    """Compute the top components of the signals' correlation matrix over all symbols, one row per component and signal.

    Each component is signed so that its largest loading is positive. The result is empty if correlations are undefined.
    """
    closes = priced_series(candles)
    mean_steps = partial_mean_steps("close", longest=max(MA_WINDOWS))
    series = closes.windowed(
        *mean_steps, relative_signals, before=max(*MA_WINDOWS, *MOMENTUM_WINDOWS)
    )
    signal_cols = series.columns[len(closes.columns) :]
    correlations = correlation_matrix(
        series.to_frame().dropna(subset=signal_cols), signal_cols, min_rows
    )
    if correlations is None:
        return create_empty_df(candles.sparkSession, _LOADINGS_SCHEMA)

    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    loadings = []
    for component, index in enumerate(np.argsort(-eigenvalues)[:n_components], 1):
        eigenvector = eigenvectors[:, index] * np.sign(
            max(eigenvectors[:, index], key=abs)
        )
        variance_ratio = eigenvalues[index] / len(signal_cols)
        loadings += [
            dict(zip(_LOADINGS_SCHEMA.names, [component, name, variance_ratio, value]))
            for name, value in zip(signal_cols, eigenvector)
        ]
    return candles.sparkSession.createDataFrame(
        pa.Table.from_pylist(loadings), _LOADINGS_SCHEMA
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], min_rows: int = 2
) -> np.ndarray | None:
    """Compute Pearson correlations in one pass from uncentered sums. Means must be small relative to the spread.

    Returns None if there are too few rows or a column is constant.
    """
    totals = df.agg(
        count("*").alias("rows"),
        expr(" OR ".join(f"min(`{name}`) = max(`{name}`)" for name in columns)).alias(
            "any_constant"
        ),
        array(*map(F.sum, columns)).alias("sums"),
        array(
            *(
                expr(f"sum(`{a}` * `{b}`)")
                for a, b in combinations_with_replacement(columns, 2)
            )
        ).alias("products"),
    ).first()
    if totals.rows < min_rows or totals.any_constant:
        return None
    gram_matrix = np.zeros((len(columns), len(columns)))
    upper_indices = np.triu_indices(len(columns))
    gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = totals.products
    scatter_matrix = gram_matrix - np.outer(totals.sums, totals.sums) / totals.rows
    norms = np.sqrt(np.diag(scatter_matrix))
    return scatter_matrix / np.outer(norms, norms)
