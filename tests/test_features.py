"""Test feature preprocessing and ROC curves against hand-computed values and MLlib."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)

from landreel.functions.holdout import Holdout
from landreel.operators.modelling.curves import roc_auc, roc_curve
from landreel.operators.modelling.features import (
    FeatureSpace,
    minmax_scale,
    standard_scale,
)
from landreel.operators.modelling.roles import (
    DEFAULT_MEASURES,
    Roles,
    get_training_rows,
)
from landreel.plans import preparation
from landreel.sources.tables import read_table
from landreel.storage.models import load_feature_space
from landreel.storage.table import load_table
from tests.helpers import frame, collect_sorted_tuples

ROLES = Roles(covariates=("kind", "size", "constant"), categorical=("kind",))
SCHEMA = "kind int, size double, constant double, change int"


def test_scaling_matches_hand_computed_values(spark):
    feature_space = FeatureSpace.fit(
        frame(spark, SCHEMA, [(9, 1, 0.1, 0), (10, 2, 0.1, 1), (2, 3, 0.1, 0)]), ROLES
    )
    assert feature_space.names == ["size", "constant", "kind=10", "kind=2"]
    df = frame(spark, SCHEMA, [(10, 2, 7, 0), (55, 5, 7, 0)])
    scaled_rows = collect_sorted_tuples(
        standard_scale(df, feature_space, ROLES),
        "size_scaled",
        "constant_scaled",
        "kind_scaled",
    )
    assert scaled_rows == [(2, 0, pytest.approx(3**0.5)), (5, 0, 0)]
    assert collect_sorted_tuples(
        minmax_scale(df, feature_space), "size_scaled", "constant_scaled"
    ) == [(0.5, 0.5), (2, 0.5)]


def test_saved_feature_space_matches_mllib_pipeline(spark, data_root, output):
    examples_df, _ = preparation.prepare_examples(
        read_table(spark, f"{data_root}/sf0.001", "land_cells"), output
    )
    feature_space = load_feature_space(spark, f"{output}/preparation")
    stages = [
        StringIndexer(inputCol="land_cover", outputCol="index"),
        OneHotEncoder(inputCol="index", outputCol="indicators"),
        VectorAssembler(inputCols=[*DEFAULT_MEASURES, "indicators"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled"),
    ]
    mllib_df = (
        Pipeline(stages=stages)
        .fit(get_training_rows(examples_df))
        .transform(get_training_rows(examples_df))
    )
    features_col = feature_space.vector(
        feature.standard_scaled() for feature in feature_space.features
    )
    for expected, actual in mllib_df.select("scaled", features_col).collect():
        np.testing.assert_allclose(actual.toArray(), expected.toArray(), rtol=1e-12)


def test_category_indexing_preserves_all_rows(spark, output):
    df = frame(spark, "kind int, change int", [(9, 1), (10, 1), (2, None), (None, 0)])
    preparation.write_category_indices(df, output, ["kind", "change"])
    stored_rows = collect_sorted_tuples(load_table(spark, f"{output}/observations"))
    assert stored_rows == [
        (None, 0, None, 1),
        (2, None, 1, None),
        (9, 1, 2, 0),
        (10, 1, 0, 0),
    ]


@pytest.mark.parametrize(
    "holdout", [Holdout(0, 1), Holdout(0.1, 7), Holdout(), Holdout(1, 1)]
)
def test_holdout_size_approximates_configured_fraction(spark, holdout):
    holdout_count = spark.range(20_000).filter(holdout.is_test("id")).count()
    stddev = (20_000 * holdout.share * (1 - holdout.share)) ** 0.5
    assert holdout_count == pytest.approx(20_000 * holdout.share, abs=4 * stddev)


def test_rejects_inconsistent_column_roles():
    with pytest.raises(ValueError, match="must be covariates"):
        Roles(covariates=("slope",))


def test_tied_scores_share_one_roc_point(spark):
    scored_df = frame(
        spark, "label int, score double", [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.2)]
    )
    assert collect_sorted_tuples(roc_curve(scored_df)) == [
        (0, None, 0, 0),
        (1, 0.9, 0, 0.5),
        (2, 0.5, 0.5, 1),
        (3, 0.2, 1, 1),
    ]
    assert collect_sorted_tuples(roc_auc(scored_df)) == [(2, 2, 0.875)]
