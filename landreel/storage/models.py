"""Save and load fitted feature spaces and models."""

from typing import get_args

from pyspark.sql import SparkSession

from landreel.operators.modelling.features import FeatureSpace
from landreel.operators.modelling.linear import LinearModel
from landreel.operators.modelling.nonlinear import Classifier, MllibModel
from landreel.operators.similarity.factors import FactorModel
from landreel.storage.versions import (
    current_version,
    load_document,
    new_version,
    save_document,
)

_MLLIB_MODELS = {
    model_class.__name__: model_class for model_class in get_args(MllibModel)
}


def save_feature_space(
    spark: SparkSession, feature_space: FeatureSpace, path: str
) -> None:
    """Save the fitted categories, standard deviations and min/max values as one document."""
    save_document(spark, path, feature_space.to_document())


def load_feature_space(spark: SparkSession, path: str) -> FeatureSpace:
    """Load the latest feature space saved at ``path``."""
    return FeatureSpace.from_document(load_document(spark, path))


def save_linear_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Save a linear or logistic model together with its feature space."""
    save_document(spark, path, model.to_document())


def load_linear_model(spark: SparkSession, path: str) -> LinearModel:
    """Load the latest linear or logistic model saved at ``path``."""
    return LinearModel.from_document(load_document(spark, path))


def save_classifier(spark: SparkSession, classifier: Classifier, path: str) -> None:
    """Save a neural network or random forest in MLlib format, with its feature space in the same version."""
    model = classifier.model
    model_type = None if model is None else type(model).__name__
    with new_version(
        spark, path, kind=model_type, space=classifier.space.to_document()
    ) as folder:
        if model is not None:
            model.save(folder)


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load the latest neural network or random forest saved at ``path``."""
    folder, metadata = current_version(spark, path)
    model = _MLLIB_MODELS[metadata["kind"]].load(folder) if metadata["kind"] else None
    return Classifier(FeatureSpace.from_document(metadata["space"]), model)


def save_factor_model(spark: SparkSession, model: FactorModel, path: str) -> None:
    """Save the mean rating and the user and movie factors as one version."""
    with new_version(spark, path, mean=model.mean) as folder:
        model.users.write.parquet(f"{folder}/users")
        model.movies.write.parquet(f"{folder}/movies")


def load_factor_model(spark: SparkSession, path: str) -> FactorModel:
    """Load the latest factor model saved at ``path``."""
    folder, metadata = current_version(spark, path)
    user_factors, movie_factors = (
        spark.read.parquet(f"{folder}/{name}") for name in ("users", "movies")
    )
    return FactorModel(metadata["mean"], user_factors, movie_factors)
