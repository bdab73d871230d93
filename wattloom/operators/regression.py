"""Fit one linear model per key from sufficient statistics, without shuffling a key's rows to a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

BatchTransform = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def fit_ridge(
    df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    target_col: str,
    penalty: float = 1e-3,
    expand: BatchTransform | None = None,
) -> DataFrame:
    """Fit a ridge regression per key, returning ``sample_count``, ``intercept``, ``weights`` and training ``rmse``.

    Each batch is reduced to one Gram matrix per key over the feature and target columns, which should be non-null.
    Spark sums the matrices, and each key's small system of normal equations is solved in batches.
    Rows may come in any order, but with many keys, clustering the input by key greatly reduces the shuffle.
    ``penalty`` shrinks the standardised weights, which keeps the fit stable with constant or collinear features.

    ``expand`` derives batches with the named columns from each batch of ``df``, so the input can stay narrow.
    """
    matrix_size = len(feature_cols) + 2
    gram_sums = F.array(
        *(
            F.sum(F.col("sums")[index])
            for index in range(matrix_size * (matrix_size + 1) // 2)
        )
    )
    models = (
        _compute_gram_matrices(df, key, [*feature_cols, target_col], expand)
        .groupBy(key)
        .agg(gram_sums.alias("sums"))
        .withColumns(
            {
                "sample_count": F.col("sums")[0].cast("long"),
                "fit": _make_ridge_solver(matrix_size, penalty)("sums"),
            }
        )
    )
    fit = F.col("fit")
    weights = F.slice(fit, 3, len(feature_cols))
    return models.select(
        key,
        "sample_count",
        fit[1].alias("intercept"),
        weights.alias("weights"),
        fit[0].alias("rmse"),
    )


def predict(feature_cols: Sequence[str]) -> Column:
    """Return the predicted value for rows joined to the result of ``fit_ridge``."""
    return sum(
        (
            F.col("weights")[index] * F.col(name)
            for index, name in enumerate(feature_cols)
        ),
        F.col("intercept"),
    )


def _compute_gram_matrices(
    df: DataFrame, key: str, columns: Sequence[str], expand: BatchTransform | None
) -> DataFrame:
    """Return the upper triangle of the Gram matrix of (1, columns) as ``sums``, per batch and key."""
    upper_indices = np.triu_indices(len(columns) + 1)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(
            len, chain.from_iterable(map(expand, batches)) if expand else batches
        ):
            keys, *values = batch.select([key, *columns]).columns
            key_fields = pa.table({"key": keys, "has_key": keys.is_valid()}).flatten()
            indexed_keys = key_fields.append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            groups = indexed_keys.group_by(
                key_fields.column_names, use_threads=False
            ).aggregate([("row", "list")])
            row_indices = groups["row_list"].combine_chunks()
            row_order, group_starts = (
                row_indices.values.to_numpy(),
                row_indices.offsets.to_numpy()[:-1],
            )
            data_matrix = np.array(
                [
                    np.ones(len(batch)),
                    *(value.fill_null(0.0).to_numpy() for value in values),
                ]
            ).T[row_order]
            gram_sums = np.stack(
                [
                    (block.T @ block)[upper_indices]
                    for block in np.split(data_matrix, group_starts[1:])
                ]
            )
            offsets = np.arange(
                0, gram_sums.size + 1, gram_sums.shape[1], dtype=np.int32
            )
            yield pa.record_batch(
                [
                    keys.take(row_order[group_starts]),
                    pa.ListArray.from_arrays(offsets, gram_sums.ravel()),
                ],
                [key, "sums"],
            )

    input_df = (
        df
        if expand
        else df.select(key, *(F.col(name).cast("double") for name in columns))
    )
    schema = StructType([df.schema[key], StructField("sums", ArrayType(DoubleType()))])
    return input_df.mapInArrow(aggregate_batches, schema.toNullable())


def _make_ridge_solver(matrix_size: int, penalty: float):
    """Build a pandas UDF that maps the packed Gram matrix of (1, features, target) to (rmse, intercept, weights)."""

    @F.pandas_udf("array<double>")
    def solve(gram_sums: pd.Series) -> pd.Series:
        upper_indices = np.triu_indices(matrix_size)
        moments = np.empty((len(gram_sums), matrix_size, matrix_size))
        moments[:, upper_indices[0], upper_indices[1]] = moments[
            :, upper_indices[1], upper_indices[0]
        ] = np.stack(gram_sums)
        moments /= moments[:, :1, :1].copy()
        mean = moments[:, 0, 1:]
        covariance = moments[:, 1:, 1:] - mean[:, :, None] * mean[:, None, :]

        variance = np.einsum("kii->ki", covariance)[:, :-1]
        has_variance = variance > 1e-10 * mean[:, :-1] ** 2
        scale = np.where(
            has_variance, np.where(has_variance, variance, 1.0) ** -0.5, 0.0
        )
        cov_xx = covariance[:, :-1, :-1]
        cov_xy = covariance[:, :-1, -1]
        ridge_matrix = cov_xx * scale[:, :, None] * scale[
            :, None, :
        ] + penalty * np.eye(matrix_size - 2)
        weights = (
            np.linalg.solve(ridge_matrix, (cov_xy * scale)[..., None])[..., 0] * scale
        )

        explained_variance = 2 * (weights * cov_xy).sum(1) - np.einsum(
            "ki,kij,kj->k", weights, cov_xx, weights
        )
        rmse = np.sqrt(np.maximum(covariance[:, -1, -1] - explained_variance, 0.0))
        intercept = mean[:, -1] - (weights * mean[:, :-1]).sum(1)
        return pd.Series(list(np.column_stack([rmse, intercept, weights])))

    return solve
