"""Ordinary least squares for many groups at once."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A regressor is treated as collinear if its residual variance is below this fraction of its mean square.
_SINGULARITY_TOLERANCE = 1e-13


def least_squares(
    df: DataFrame, keys: Sequence[str], target: str, regressors: Sequence[str]
) -> DataFrame:
    """Fit ``target`` per group and return ``size``, ``intercept``, a coefficient named after each regressor, and ``rmse``.

    One aggregation computes each group's covariance matrix, which is then solved by Gauss-Jordan
    elimination in column expressions. All outputs except ``size`` are null if there is no unique solution.
    """
    variables = [*regressors, target]
    indices = range(len(variables))
    target_index = len(regressors)

    def matrix_entry(row: int, column: int) -> Column:
        return F.col(f"cov_{row}_{column}")

    def covariance(row: int, column: int) -> Column:
        # Use the same argument order for symmetric entries, so that Spark computes each covariance once.
        return F.covar_pop(variables[min(row, column)], variables[max(row, column)])

    linear_system = df.groupBy(*keys).agg(
        F.count("*").alias("size"),
        F.lit(True).alias("is_unique"),
        *(F.avg(name).alias(f"mean_{i}") for i, name in enumerate(variables)),
        *(
            F.avg(F.col(name) * F.col(name)).alias(f"square_{i}")
            for i, name in enumerate(regressors)
        ),
        *(covariance(i, j).alias(f"cov_{i}_{j}") for i, j in product(indices, indices)),
    )
    for pivot in range(target_index):
        updates = {
            "is_unique": F.col("is_unique")
            & (
                matrix_entry(pivot, pivot)
                > _SINGULARITY_TOLERANCE * F.col(f"square_{pivot}")
            )
        }
        for j in indices[pivot + 1 :]:
            scaled = F.try_divide(matrix_entry(pivot, j), matrix_entry(pivot, pivot))
            updates |= {
                f"cov_{i}_{j}": (
                    scaled
                    if i == pivot
                    else matrix_entry(i, j) - matrix_entry(i, pivot) * scaled
                )
                for i in indices
            }
        linear_system = linear_system.withColumns(updates)

    fit = {
        "intercept": F.col(f"mean_{target_index}")
        - sum(
            matrix_entry(i, target_index) * F.col(f"mean_{i}")
            for i in range(target_index)
        ),
        **{name: matrix_entry(i, target_index) for i, name in enumerate(regressors)},
        "rmse": F.sqrt(
            F.greatest(matrix_entry(target_index, target_index), F.lit(0.0))
        ),
    }
    return linear_system.select(
        *keys,
        "size",
        *(F.when(F.col("is_unique"), value).alias(name) for name, value in fit.items()),
    )
