"""Principal component analysis (PCA) of the daily pollutant values."""

from collections.abc import Mapping
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calima.functions.aggregates import correlation
from calima.functions.columns import row_count
from calima.runtime import create_local_df

_SCHEMA = "component int, variable string, n bigint, eigenvalue double, explained_share double, loading double"


def principal_components(daily: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Run PCA on the correlation matrix of ``columns``, which maps variable names to daily columns.

    The matrix is computed in one aggregation over the complete rows, then decomposed on the driver. Each loading
    vector is signed so that its largest-magnitude entry is positive. The result is empty if there are too few
    rows or any correlation is undefined.
    """
    column_names = list(columns.values())
    num_variables = len(columns)
    index_pairs = list(combinations_with_replacement(range(num_variables), 2))
    correlations = F.array(
        *[correlation(column_names[i], column_names[j]) for i, j in index_pairs]
    )
    count, values = (
        daily.dropna(subset=column_names).agg(row_count(), correlations).first()
    )
    if count <= num_variables or not np.isfinite(np.array(values, dtype=float)).all():
        return create_local_df(daily.sparkSession, [], _SCHEMA)
    matrix = np.zeros((num_variables, num_variables))
    matrix[np.triu_indices(num_variables)] = values
    eigenvalues, eigenvectors = np.linalg.eigh(matrix, UPLO="U")
    rows = []
    for component in range(1, num_variables + 1):
        eigenvalue, eigenvector = eigenvalues[-component], eigenvectors[:, -component]
        loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        rows += [
            (
                component,
                variable,
                count,
                eigenvalue,
                eigenvalue / num_variables,
                loading,
            )
            for variable, loading in zip(columns, loadings, strict=True)
        ]
    return create_local_df(daily.sparkSession, rows, _SCHEMA)
