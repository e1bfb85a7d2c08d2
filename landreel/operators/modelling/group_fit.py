"""Per-group logistic regression for any number of groups of any size.

The coefficients are stored in a DataFrame. In each Newton iteration, every task computes partial sums for
the groups in its partition, so rows are never collected by group. The small linear systems are solved on
the executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr

from landreel.functions.linear_algebra import (
    solve_linear_system,
    weighted_gram_matrix,
    weighted_vector_sum,
)
from landreel.functions.numbers import log_loss, sigmoid
from landreel.operators.joins import Lookup
from landreel.operators.modelling.roles import Roles
from landreel.runtime import observed

MAX_PASSES = 100
STEP_TOLERANCE = 1e-9


def fit_models_by_group(
    train: DataFrame, roles: Roles, group_col: str, min_per_label: int = 10
) -> DataFrame:
    """Fit the default classifier separately for each group with at least ``min_per_label`` rows per class.

    Effects are reported per within-group standard deviation. All covariates must be numeric.
    """
    if roles.categorical:
        raise ValueError(
            "Group models report one effect per covariate and take measures only."
        )
    n_features = len(roles.covariates)
    instances_df = train.filter(col(group_col).isNotNull()).select(
        col(group_col).alias("group"),
        col(roles.target).cast("bigint").alias("label"),
        array(*roles.covariates).cast("array<double>").alias("measures"),
    )
    model_lookup = Lookup.of(
        _initialise_models(instances_df, n_features, min_per_label)
    )
    for _ in range(MAX_PASSES):
        updated_df, observation = observed(
            _run_newton_step(instances_df, model_lookup, n_features),
            moving=count_if("moving"),
        )
        model_lookup = Lookup.of(updated_df)
        if not model_lookup.count or not observation.get["moving"]:
            return _select_effects(model_lookup.rows, roles, group_col)
    raise RuntimeError(
        f"{observation.get['moving']} fits have not converged after {MAX_PASSES} passes."
    )


def _initialise_models(
    instances_df: DataFrame, n_features: int, min_per_label: int
) -> DataFrame:
    """Compute each group's standardisation parameters and intercept-only initial ``trial`` coefficients."""
    features = [f"measures[{i}]" for i in range(n_features)]
    scales = [
        f"if(min({x}) < max({x}), ifnull(try_divide(1, stddev_samp({x})), 0), 0)"
        for x in features
    ]
    initial_coefficients = f"array_prepend(array_repeat(0D, {n_features}), ln(n_changed / (n_rows - n_changed)))"
    return (
        instances_df.groupBy("group")
        .agg(
            count("*").alias("n_rows"),
            F.sum("label").alias("n_changed"),
            array(*[expr(f"avg({x})") for x in features]).alias("means"),
            array(*map(expr, scales)).alias("scales"),
        )
        .filter(f"least(n_changed, n_rows - n_changed) >= {max(min_per_label, 1)}")
        .selectExpr(
            "*",
            f"{initial_coefficients} AS trial",
            f"{initial_coefficients} AS best",
            "double('inf') AS objective",
        )
    )


def _run_newton_step(
    instances_df: DataFrame, model_lookup: Lookup, n_features: int
) -> DataFrame:
    """Take a Newton step from each ``trial``, or backtrack halfway to ``best`` if the objective increased."""
    features = [
        "1",
        *(f"((measures[{i}] - means[{i}]) * scales[{i}])" for i in range(n_features)),
    ]
    margin = expr(
        " + ".join(f"trial[{i}] * {feature}" for i, feature in enumerate(features))
    )
    sums_df = (
        model_lookup.onto(instances_df, "group")
        .withColumns({"margin": margin, "chance": sigmoid(margin)})
        .groupBy("group")
        .agg(
            F.sum(log_loss(col("margin"), col("label"))).alias("loss"),
            weighted_vector_sum(features, "(chance - label)").alias("slopes"),
            weighted_gram_matrix(
                features, "chance * (1 - chance)", ["1e-12", *["1"] * n_features]
            ).alias("curvature"),
        )
    )
    gradient = expr(
        "transform(slopes, (slope, at) -> slope + if(at = 0, 0, trial[at]))"
    )
    improved = "reached <= objective * (1 + 1e-12)"
    return (
        model_lookup.onto(sums_df, "group")
        .withColumn("step", solve_linear_system("curvature", gradient, n_features + 1))
        .withColumn("reached", expr(f"loss + {_l2_penalty_sql('trial', n_features)}"))
        .selectExpr(
            *("group", "n_rows", "n_changed", "means", "scales"),
            f"transform(step, (by, at) -> if({improved}, trial[at] - by, (best[at] + trial[at]) / 2)) AS next",
            f"if({improved}, trial, best) AS best",
            f"if({improved}, reached, objective) AS objective",
            f"exists(step, by -> abs(by) > {STEP_TOLERANCE}) AS moving",
        )
        .withColumnRenamed("next", "trial")
    )


def _l2_penalty_sql(coefficients_col: str, n_features: int) -> str:
    return f"({' + '.join(f'pow({coefficients_col}[{i + 1}], 2)' for i in range(n_features))}) / 2"


def _select_effects(models_df: DataFrame, roles: Roles, group_col: str) -> DataFrame:
    n_features = len(roles.covariates)
    centring_offset = " + ".join(
        f"best[{i + 1}] * means[{i}] * scales[{i}]" for i in range(n_features)
    )
    return models_df.selectExpr(
        f"group AS `{group_col}`",
        "n_rows",
        "n_changed",
        f"best[0] - ({centring_offset}) AS intercept",
        *[
            f"best[{i}] AS `{name}_effect`"
            for i, name in enumerate(roles.covariates, 1)
        ],
        f"(objective - {_l2_penalty_sql('best', n_features)}) / n_rows AS log_loss",
    )
