"""Queries that profile the land observations before modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from landreel.functions.holdout import Holdout
from landreel.operators import profiling
from landreel.operators.modelling.roles import DEFAULT_MEASURES, Roles
from landreel.sources.tables import read_table

DISTANCE_BAND_METRES = 150.0


def _read_land_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "land_cells")


def _read_labelled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_land_cells(spark, data_dir).filter(Roles().is_labelled())


def land_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and null count, with the table's row count."""
    return profiling.profile_columns(_read_land_cells(spark, data_dir))


def land_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model columns of the first five cells, with the table's row count."""
    return profiling.preview(
        Roles().select(_read_land_cells(spark, data_dir)), "cell_id"
    )


def land_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, missing count, mean, standard deviation and range of each numeric column."""
    return profiling.describe(_read_land_cells(spark, data_dir))


def land_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare changed and unchanged cells by row count and numeric covariate means."""
    return profiling.class_profile(
        _read_land_cells(spark, data_dir), "change", DEFAULT_MEASURES
    )


def land_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each land-cover class and county."""
    return profiling.value_shares(
        _read_land_cells(spark, data_dir), ["land_cover", "county"]
    )


def land_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the skewed numeric covariates for changed and unchanged cells."""
    return profiling.approximate_quantiles(
        _read_labelled_cells(spark, data_dir), "change", DEFAULT_MEASURES
    )


def land_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the numeric covariates, change label and market value."""
    columns = {name: col(name) for name in (*DEFAULT_MEASURES, "mv")}
    columns["change"] = when(Roles().is_labelled(), col("change"))
    return profiling.correlations(_read_land_cells(spark, data_dir), columns)


def change_rate_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change rate by land-cover class and binned distance to developed land."""
    cells = _read_labelled_cells(spark, data_dir)
    return profiling.rate_by_band(
        cells, "change", "developped_dist", DISTANCE_BAND_METRES, "land_cover"
    )


def land_split_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of changed cells overall and in the training and test splits."""
    cells = _read_labelled_cells(spark, data_dir).withColumn(
        "split", Holdout().split("cell_id")
    )
    return profiling.prevalence(cells, "change")
