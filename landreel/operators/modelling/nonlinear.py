"""Non-linear alternatives to the logistic classifier: a small neural network and a random forest."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from landreel.operators.modelling.features import FeatureSpace
from landreel.operators.modelling.roles import Roles

MllibModel = MultilayerPerceptronClassificationModel | RandomForestRegressionModel


@dataclass(frozen=True)
class Classifier:
    """An MLlib model on min-max scaled features. ``model`` is None for empty or single-class training data."""

    space: FeatureSpace
    model: MllibModel | None

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` of the positive class."""
        if self.model is None:
            return df.withColumn("probability", lit(self.space.target.mean))
        predictions_df = self.model.transform(_with_features(df, self.space))
        is_forest = isinstance(self.model, RandomForestRegressionModel)
        probability = (
            col("prediction") if is_forest else vector_to_array("probability")[1]
        )
        return predictions_df.select(*df.columns, probability.alias("probability"))


def _with_features(df: DataFrame, space: FeatureSpace) -> DataFrame:
    return df.select(
        "*", space.vector(feature.minmax_scaled() for feature in space.features)
    )


def _to_training_instances(train: DataFrame, space: FeatureSpace) -> DataFrame:
    return _with_features(train, space).select(
        space.target.raw().alias("label"), "features"
    )


def _initialise_weights(space: FeatureSpace, hidden: int, seed: int) -> np.ndarray:
    """Draw random initial weights as if the inputs were standardised, flattened in MLlib's layout.

    Skewed features occupy only a narrow part of [0, 1]. With the usual small initial weights, the
    hidden units barely respond to them and training needs several times as many passes.
    """
    rng = np.random.default_rng(seed)
    ranges = np.array([(f.maximum - f.minimum) or 1.0 for f in space.features])
    scaled_means = np.array([f.mean - f.minimum for f in space.features]) / ranges
    stddevs = np.array(
        [
            f.deviation if f.category is None and f.deviation else 1.0
            for f in space.features
        ]
    )
    hidden_weights = (
        rng.normal(0, 0.5, (len(ranges), hidden)) * (ranges / stddevs)[:, None]
    )
    output_weights = rng.normal(0, 0.1, (hidden, 2))
    output_bias = (
        np.log([1 - space.target.mean, space.target.mean])
        - output_weights.sum(axis=0) / 2
    )
    return np.concatenate(
        [
            hidden_weights.ravel(),
            -scaled_means @ hidden_weights,
            output_weights.ravel(),
            output_bias,
        ]
    )


def fit_network(
    train: DataFrame, roles: Roles, hidden: int = 6, max_iter: int = 25, seed: int = 100
) -> Classifier:
    """Fit a multilayer perceptron with one hidden layer of ``hidden`` units."""
    space = FeatureSpace.fit(train, roles)
    if not space.target.deviation:
        return Classifier(space, None)
    network = MultilayerPerceptronClassifier(
        layers=[len(space.features), hidden, 2],
        initialWeights=_initialise_weights(space, hidden, seed),
        maxIter=max_iter,
        blockSize=256,
    )
    return Classifier(space, network.fit(_to_training_instances(train, space)))


def fit_forest(
    train: DataFrame, roles: Roles, trees: int = 12, depth: int = 6, seed: int = 100
) -> Classifier:
    """Fit a random forest. Categories are one-hot encoded so that their codes are not treated as ordinal.

    Uses regression trees on the 0/1 target because MLlib's classification trees merge leaves that
    predict the same class, which for a rare class erases nearly all differences in probability.
    """
    space = FeatureSpace.fit(train, roles)
    if not space.target.deviation:
        return Classifier(space, None)
    forest = RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=30,
        featureSubsetStrategy="0.6",
        seed=seed,
    )
    return Classifier(space, forest.fit(_to_training_instances(train, space)))
