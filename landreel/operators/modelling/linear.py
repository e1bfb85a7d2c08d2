"""Linear and logistic models over a feature space, fitted with MLlib."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit

from landreel.functions.numbers import sigmoid
from landreel.operators.modelling.features import FeatureSpace
from landreel.runtime import create_literal_df

log = logging.getLogger(__name__)

DEFAULT_ITERATIONS = 10
MAX_ITERATIONS = 10_000
# The log-odds assigned to the only class in a training set; its probability is 1 to double precision.
SATURATION_MARGIN = 36.0


@dataclass(frozen=True)
class ElasticNet:
    """An elastic-net penalty on standardised coefficients, added to the mean loss. The intercept is not penalised."""

    strength: float = 0.3
    l1_ratio: float = 0.8

    @property
    def l1(self) -> float:
        """The weight of the L1 term, the sum of absolute coefficients."""
        return self.strength * self.l1_ratio

    @property
    def l2(self) -> float:
        """The weight of the L2 term, half the sum of squared coefficients."""
        return self.strength * (1 - self.l1_ratio)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model and its feature space. ``weights`` apply to the unscaled features.

    ``objective`` is the penalised mean training loss, or None if the training set was empty or,
    for a classifier, had only one class.
    """

    space: FeatureSpace
    intercept: float
    weights: tuple[float, ...]
    objective: float | None

    @classmethod
    def undecided(cls, space: FeatureSpace) -> Self:
        """Create a constant classifier for empty or single-class training data, where the loss has no minimum."""
        intercept = (
            SATURATION_MARGIN * (2 * space.target.mean - 1) if space.n_rows else 0.0
        )
        return cls(space, intercept, (0.0,) * len(space.features), None)

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> Self:
        """Deserialise the output of ``to_document``."""
        space = FeatureSpace.from_document(document["space"])
        return cls(
            space,
            document["intercept"],
            tuple(document["weights"]),
            document["objective"],
        )

    def to_document(self) -> dict[str, Any]:
        """Return the model and its feature space as one JSON-serialisable dict."""
        return vars(self) | {"space": self.space.to_document()}

    @property
    def standardised_weights(self) -> list[float]:
        """The coefficients per training standard deviation of each feature."""
        return [
            w * f.deviation
            for f, w in zip(self.space.features, self.weights, strict=True)
        ]

    def margin(self) -> Column:
        """Return the linear prediction, which for a classifier is the log-odds."""
        return expr(
            f"{self.intercept!r}D + {self.space.weighted_sum_sql(self.weights)}"
        )

    def probability(self) -> Column:
        """Return a classifier's predicted probability of the positive class."""
        return sigmoid(self.margin())

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return each ``term`` with its standardised ``coefficient``, unscaled ``unit_coefficient`` and
        the model's ``objective``. The result is empty if ``objective`` is None.
        """
        terms = [
            ("intercept", self.intercept, self.intercept),
            *zip(
                self.space.names, self.standardised_weights, self.weights, strict=True
            ),
        ]
        rows = (
            []
            if self.objective is None
            else [(*term, self.objective) for term in terms]
        )
        schema = (
            "term string, coefficient double, unit_coefficient double, objective double"
        )
        return create_literal_df(spark, rows, schema)


def predict_margins(models: Iterable[LinearModel]) -> Column:
    """Return an array column containing each model's margin."""
    return array(*[model.margin() for model in models])


def fit_until_converged(
    estimator: LinearRegression | LogisticRegression,
    instances_df: DataFrame,
    max_iter: int,
) -> Model:
    """Fit the estimator, refitting with a higher ``max_iter`` whenever it reaches the iteration limit."""
    while (
        model := estimator.setMaxIter(max_iter).fit(instances_df)
    ).summary.totalIterations >= max_iter:
        if max_iter >= MAX_ITERATIONS:
            raise RuntimeError(
                f"The fit has not converged after {max_iter} iterations."
            )
        max_iter = min(max(max_iter, 1) * 30, MAX_ITERATIONS)
        log.info("Raising the iteration limit to %d", max_iter)
    return model


def _fit(
    estimator: LinearRegression | LogisticRegression,
    train: DataFrame,
    space: FeatureSpace,
    max_iter: int,
) -> LinearModel:
    # Replace constant features with 0, because the variance MLlib computes for them may not be exactly 0.
    values = (
        feature.raw() if feature.deviation else lit(0.0) for feature in space.features
    )
    instances_df = train.select(space.target.raw().alias("label"), space.vector(values))
    model = fit_until_converged(estimator, instances_df, max_iter)
    weights = tuple(model.coefficients.toArray().tolist())
    return LinearModel(
        space, model.intercept, weights, model.summary.objectiveHistory[-1]
    )


def fit_least_squares(
    train: DataFrame,
    space: FeatureSpace,
    penalty: ElasticNet = ElasticNet(),
    max_iter: int = DEFAULT_ITERATIONS,
) -> LinearModel:
    """Fit an elastic-net linear regression by solving the normal equations, which are built in one pass."""
    if not space.target.deviation:
        zeros = (0.0,) * len(space.features)
        return LinearModel(
            space, space.target.mean, zeros, 0.0 if space.n_rows else None
        )
    estimator = LinearRegression(
        regParam=penalty.strength, elasticNetParam=penalty.l1_ratio, tol=1e-9
    )
    model = _fit(estimator, train, space, max_iter)
    # MLlib reports the objective for a unit-variance label, so rescale it to the original units.
    return replace(
        model,
        objective=model.objective * space.target.deviation**2 * (1 - 1 / space.n_rows),
    )


def fit_logistic(
    train: DataFrame,
    space: FeatureSpace,
    penalty: ElasticNet = ElasticNet(),
    max_iter: int = DEFAULT_ITERATIONS,
) -> LinearModel:
    """Fit an elastic-net logistic regression to a 0/1 target."""
    if not space.target.deviation:
        return LinearModel.undecided(space)
    estimator = LogisticRegression(
        regParam=penalty.strength, elasticNetParam=penalty.l1_ratio
    )
    return _fit(estimator, train, space, max_iter)
