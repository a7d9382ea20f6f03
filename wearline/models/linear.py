"""Ridge regression for RUL, used as an interpretable baseline for the tree models."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from wearline.operators.scaling import Moments, Scaler
from wearline.session import create_small_dataframe

RIDGE_PENALTY = 0.01

_WEIGHTS_SCHEMA = "term string, weight double"


def fit_ridge_weights(
    df: DataFrame,
    feature_moments: Mapping[str, Moments],
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Return the intercept and standardized weights that minimize mean squared error + ``penalty`` * sum(weight^2).

    ``feature_moments`` holds each feature's moments over ``df``. The normal equations, one per term, are aggregated
    in a single pass and solved exactly. Constant features get a weight of 0.
    """
    scaler = Scaler.from_moments(
        {
            name: moments
            for name, moments in feature_moments.items()
            if moments.variance > 0
        }
    )
    terms = ["intercept", *scaler.features]
    equations = _compute_normal_equations(
        scaler.standardize(df).withColumn("intercept", lit(1.0)), terms
    )
    if equations.size == 0:
        return create_small_dataframe(df.sparkSession, [], _WEIGHTS_SCHEMA)

    n_rows = equations[0, 0]
    penalties = np.diag([0.0, *[penalty * n_rows] * len(scaler.features)])
    solution = dict(
        zip(
            terms,
            np.linalg.solve(equations[:, :-1] + penalties, equations[:, -1]).tolist(),
        )
    )
    weights = [
        (term, solution.get(term, 0.0)) for term in ("intercept", *feature_moments)
    ]
    return create_small_dataframe(df.sparkSession, weights, _WEIGHTS_SCHEMA)


def _compute_normal_equations(df: DataFrame, terms: Sequence[str]) -> np.ndarray:
    """Return the augmented matrix ``[X^T X | X^T y]``, where X holds the ``terms`` columns and y is ``rul``."""
    columns = [*terms, "rul"]
    product_sums = (
        df.selectExpr(
            *columns, f"posexplode(array({', '.join(terms)})) AS (place, value)"
        )
        .groupBy("place")
        .agg(*(expr(f"sum(value * {column})") for column in columns))
    )
    return np.array([row[1:] for row in sorted(product_sums.collect())])
