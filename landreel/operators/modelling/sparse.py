"""Elastic-net logistic regression for labelled sparse vectors of any dimension."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landreel.operators.modelling.linear import (
    DEFAULT_ITERATIONS,
    ElasticNet,
    fit_until_converged,
)
from landreel.runtime import create_literal_df, materialize
from landreel.sources.vectors import with_sparse_vectors

# MLlib holds several dense copies of the coefficients in one process.
MAX_FITTED_FEATURES = 5_000_000


@dataclass(frozen=True)
class SparseModel:
    """A fitted model. ``coefficients`` has one row per ``feature`` index in use; index 0 is the intercept."""

    coefficients: DataFrame
    objective: float | None


def fit_sparse_logistic(
    examples: DataFrame,
    penalty: ElasticNet = ElasticNet(),
    max_iter: int = DEFAULT_ITERATIONS,
) -> SparseModel:
    """Fit a logistic regression on a 0/1 ``label`` and sparse features (indices ``slots`` and ``values``).
    Unless both classes are present, the loss has no minimum and no coefficients are returned.

    Features are screened before fitting. No residual exceeds 1, so a feature's gradient is at most its
    mean absolute standardised value. If that is below the L1 weight, the coefficient is provably 0 and
    the feature is not passed to MLlib. This keeps the fit small when indices run into the billions.
    """
    spark = examples.sparkSession
    n_rows, base_rate, n_features = examples.selectExpr(
        "count(*)", "avg(label)", "max(array_max(slots)) + 1"
    ).first()
    if base_rate in (None, 0.0, 1.0):
        return SparseModel(
            create_literal_df(spark, [], "feature int, coefficient double"), None
        )

    variance = f"(sum(value * value) - pow(sum(value), 2) / {n_rows}) / {n_rows - 1}"
    is_non_constant = f"count(*) < {n_rows} OR min(value) < max(value)"
    is_candidate = f"({is_non_constant}) AND sum(abs(value)) / {n_rows} > {penalty.l1}D * sqrt(greatest({variance}, 0))"
    screening_df = materialize(
        examples.selectExpr("inline(arrays_zip(slots, `values`)) AS (slot, value)")
        .groupBy("slot")
        .agg(expr(is_candidate).alias("may_enter"))
    )
    selected_indices = sorted(
        row.slot
        for row in screening_df.filter("may_enter")
        .limit(MAX_FITTED_FEATURES + 1)
        .collect()
    )
    if len(selected_indices) > MAX_FITTED_FEATURES:
        raise ValueError(
            "Too many features could enter the model; raise the L1 penalty."
        )

    if selected_indices:
        vectors_df = with_sparse_vectors(
            examples.select("label", "slots", "values"), n_features
        )
        sliced_df = VectorSlicer(
            inputCol="features", outputCol="kept", indices=selected_indices
        ).transform(vectors_df)
        training_df = materialize(sliced_df.selectExpr("label", "kept AS features"))
        estimator = LogisticRegression(
            regParam=penalty.strength, elasticNetParam=penalty.l1_ratio
        )
        model = fit_until_converged(estimator, training_df, max_iter)
        fitted_rows = [
            (-1, model.intercept),
            *zip(selected_indices, model.coefficients.toArray().tolist(), strict=True),
        ]
        objective = model.summary.objectiveHistory[-1]
    else:
        fitted_rows = [(-1, math.log(base_rate / (1 - base_rate)))]
        objective = -base_rate * math.log(base_rate) - (1 - base_rate) * math.log(
            1 - base_rate
        )

    coefficients = (
        screening_df.filter("NOT may_enter")
        .selectExpr("slot", "0D AS coefficient")
        .union(create_literal_df(spark, fitted_rows, "slot int, coefficient double"))
    )
    return SparseModel(
        coefficients.selectExpr("slot + 1 AS feature", "coefficient"), objective
    )
