"""Single-pass linear least squares for a small number of features."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(
    df: DataFrame, target_col: str, prior: dict[str, float], firmness: float
) -> Column:
    """Regress ``target_col`` on the columns named in ``prior`` and return the prediction column.

    Uses ridge regression with regularization strength ``firmness``, shrinking toward the weights
    in ``prior``, which dominate when there is little data. Only sums of products are collected, so
    ``df`` is evaluated once and needs neither caching nor vector assembly.
    """
    features = list(prior)
    sums = df.agg(
        *(_sums_of_products(name, [*features, target_col]) for name in features)
    ).first()
    products = np.array(sums)
    weights = np.linalg.solve(
        products[:, :-1] + firmness * np.eye(len(features)),
        products[:, -1] + firmness * np.array(list(prior.values())),
    )
    return sum(F.col(name) * float(weight) for name, weight in zip(features, weights))


def _sums_of_products(name: str, other_cols: Sequence[str]) -> Column:
    return F.array(
        *(F.zeroifnull(F.sum(F.col(name) * F.col(other))) for other in other_cols)
    )
