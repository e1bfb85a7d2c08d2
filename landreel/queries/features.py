"""Queries that split, encode and scale the land observations."""

from pyspark.sql import DataFrame, SparkSession

from landreel.operators.modelling.features import (
    minmax_scale,
    standard_scale,
    explode_feature_vectors,
)
from landreel.operators.modelling.roles import DEFAULT_MEASURES, Roles
from landreel.plans import preparation
from landreel.runtime import new_scratch_path
from landreel.sources.tables import read_table

_SCALED_MEASURES = [f"{name}_scaled" for name in DEFAULT_MEASURES]


def _read_land_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "land_cells")


def land_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's saved assignment in a seeded 70:30 train/test split."""
    split_df = preparation.write_split(
        _read_land_cells(spark, data_dir), new_scratch_path(spark, "split")
    )
    return split_df.select("cell_id", "change", "split")


def land_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the land-cover classes and the labels by descending frequency."""
    output = new_scratch_path(spark, "categories")
    return preparation.write_category_indices(
        _read_land_cells(spark, data_dir), output, ["land_cover", "change"]
    )


def land_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's saved feature vector, exploded to one row per entry."""
    vectors = preparation.write_feature_vectors(
        _read_land_cells(spark, data_dir), new_scratch_path(spark, "vectors")
    )
    entries = explode_feature_vectors(vectors, len(DEFAULT_MEASURES))
    return entries.select("cell_id", "slot", "split", "label", "term", "value", "width")


def land_standard_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the features of both splits by their training standard deviation, without centring."""
    examples, feature_space = preparation.prepare_examples(
        _read_land_cells(spark, data_dir), new_scratch_path(spark, "scaling")
    )
    return standard_scale(examples, feature_space, Roles()).selectExpr(
        "cell_id", "split", *_SCALED_MEASURES, "land_cover_scaled AS cover_scaled"
    )


def land_minmax_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the numeric features of both splits, mapping the training range to [0, 1]."""
    examples, feature_space = preparation.prepare_examples(
        _read_land_cells(spark, data_dir), new_scratch_path(spark, "scaling")
    )
    return minmax_scale(examples, feature_space).select(
        "cell_id", "split", *_SCALED_MEASURES
    )
