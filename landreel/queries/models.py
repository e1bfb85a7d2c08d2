"""Queries that train and evaluate land-change and land-value models."""

from pyspark.sql import DataFrame, SparkSession

from landreel.operators.modelling.comparison import covariate_importance
from landreel.operators.modelling.curves import roc_curve
from landreel.operators.modelling.group_fit import fit_models_by_group
from landreel.operators.modelling.joint_fit import fit_classifier
from landreel.operators.modelling.nonlinear import fit_forest, fit_network
from landreel.operators.modelling.roles import (
    DEFAULT_MEASURES,
    Roles,
    get_test_rows,
    get_training_rows,
)
from landreel.plans import change_model
from landreel.runtime import new_scratch_path
from landreel.sources.tables import read_table
from landreel.storage.models import load_linear_model


def _read_land_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "land_cells")


def land_change_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on the CSV lines and return row count, prevalence and AUC per split."""
    lines = read_table(spark, data_dir, "land_lines")
    return change_model.model_land_change(
        lines, new_scratch_path(spark, "land-change")
    ).rows


def land_model_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on CSV columns selected by header name and return its coefficients."""
    output_path = new_scratch_path(spark, "land-change")
    change_model.model_by_header(read_table(spark, data_dir, "land_lines"), output_path)
    model = load_linear_model(spark, f"{output_path}/model")
    return model.coefficients(spark).selectExpr(
        "term", "coefficient", f"{model.space.n_rows}L AS n_train"
    )


def land_value_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic-net regression of market value and return its unstandardised coefficients."""
    model = change_model.train_value_model(
        _read_land_cells(spark, data_dir), new_scratch_path(spark, "land-value")
    )
    return model.coefficients(spark).selectExpr(
        "term", "unit_coefficient AS coefficient", "objective"
    )


def change_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elastic-net classifier's coefficients for the strong default penalty and a weak one."""
    output_path = new_scratch_path(spark, "elastic-net")
    coefficients = change_model.train_elastic_nets(
        spark, _read_land_cells(spark, data_dir), output_path
    )
    return coefficients.select("penalty", "term", "coefficient", "objective")


def sparse_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the elastic-net classifier directly on the sparse vector lines."""
    lines = read_table(spark, data_dir, "vector_lines")
    return change_model.train_sparse_classifier(
        lines, new_scratch_path(spark, "sparse")
    ).rows


def change_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default model's standardised and unstandardised coefficients."""
    model = change_model.train_classifier(
        _read_land_cells(spark, data_dir), new_scratch_path(spark, "change")
    )
    return model.coefficients(spark).drop("objective")


def change_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the change probability of every complete cell, labelled or not, with the saved model."""
    cells = _read_land_cells(spark, data_dir)
    output_path = new_scratch_path(spark, "change")
    change_model.train_classifier(cells, output_path)
    return change_model.score_cells(cells, f"{output_path}/model", output_path).rows


def change_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default model's full ROC curve on the test set, with thresholds."""
    examples = Roles().examples(_read_land_cells(spark, data_dir))
    score = (
        fit_classifier(get_training_rows(examples), Roles())
        .probability()
        .alias("score")
    )
    return roc_curve(
        get_test_rows(examples)
        .withColumnRenamed("change", "label")
        .select("label", score)
    )


def change_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation loss of five penalties under spatial block cross-validation."""
    return change_model.tune_penalty(
        _read_land_cells(spark, data_dir), new_scratch_path(spark, "penalty-search")
    )


def change_models_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per county on the three numeric covariates."""
    roles = Roles(covariates=DEFAULT_MEASURES, categorical=())
    examples = _read_land_cells(spark, data_dir).filter(
        roles.is_complete() & roles.is_labelled()
    )
    return fit_models_by_group(examples, roles, "county")


def change_covariate_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drop-column importance by refitting the model without each covariate."""
    return covariate_importance(
        Roles().examples(_read_land_cells(spark, data_dir)), Roles()
    )


def change_residual_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the spatial autocorrelation remaining in the model's residuals, up to 750 m."""
    return change_model.residual_autocorrelation(_read_land_cells(spark, data_dir))


def change_neural_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test cell's change probability with a small neural network."""
    scores = change_model.train_challenger_model(
        _read_land_cells(spark, data_dir),
        new_scratch_path(spark, "network"),
        fit_network,
    )
    return get_test_rows(scores).drop("split")


def change_tree_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test cell's change probability with a random forest."""
    scores = change_model.train_challenger_model(
        _read_land_cells(spark, data_dir), new_scratch_path(spark, "forest"), fit_forest
    )
    return get_test_rows(scores).drop("split")
