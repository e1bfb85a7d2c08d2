"""Queries that evaluate the change probabilities predicted by external models."""

from pyspark.sql import DataFrame, SparkSession

from landreel.operators.modelling import curves, distributions
from landreel.operators.modelling.roles import get_test_rows, get_training_rows
from landreel.sources.tables import read_table

_MODEL = ["model"]
_MODEL_AND_SPLIT = ["model", "split"]


def _read_valid_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecasts").filter("score BETWEEN 0 AND 1")


def _read_labelled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_valid_forecasts(spark, data_dir)
        .filter("change IN (0, 1)")
        .withColumnRenamed("change", "label")
    )


def forecast_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve on the test split, with thresholds."""
    return curves.roc_curve(
        get_test_rows(_read_labelled_forecasts(spark, data_dir)), _MODEL
    )


def forecast_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and split."""
    auc_df = curves.roc_auc(_read_labelled_forecasts(spark, data_dir), _MODEL_AND_SPLIT)
    return auc_df.withColumnsRenamed(
        {"positives": "n_changed", "negatives": "n_unchanged"}
    )


def forecast_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC to within 0.002, without sorting all scores."""
    return curves.approximate_auc_by_group(
        _read_labelled_forecasts(spark, data_dir), _MODEL_AND_SPLIT
    )


def forecast_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each model's test AUC."""
    return curves.auc_interval(
        get_test_rows(_read_labelled_forecasts(spark, data_dir)), _MODEL
    )


def forecast_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision-recall metrics per model and split, which are more informative than AUC when change is rare."""
    return curves.average_precision(
        _read_labelled_forecasts(spark, data_dir), _MODEL_AND_SPLIT
    )


def forecast_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test confusion matrices at the 0.5 cutoff and at two cutoffs fitted on the training split."""
    labelled = _read_labelled_forecasts(spark, data_dir)
    cutoffs = curves.choose_cutoffs(get_training_rows(labelled), _MODEL)
    return curves.confusion_matrix_at_cutoffs(get_test_rows(labelled), cutoffs, _MODEL)


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 10-bin calibration curve of predicted probability against observed change rate."""
    return distributions.calibration_curve(
        _read_labelled_forecasts(spark, data_dir), _MODEL_AND_SPLIT
    )


def forecast_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of the probabilities per model and split."""
    return distributions.histogram(
        _read_valid_forecasts(spark, data_dir), _MODEL_AND_SPLIT
    )


def forecast_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the probabilities per model and split."""
    return distributions.kernel_density(
        _read_valid_forecasts(spark, data_dir), _MODEL_AND_SPLIT
    )


def change_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each model's top 10% of cells by probability as predicted change."""
    return curves.flag_top_fraction(
        _read_valid_forecasts(spark, data_dir), _MODEL, "cell_id"
    )
