"""Classifier comparison: penalty cross-validation and drop-column covariate importance."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    inline,
    lit,
    pmod,
    posexplode,
)

from landreel.functions.numbers import floor_to_multiple, log_loss
from landreel.operators.modelling.curves import area_under_roc, threshold_counts
from landreel.operators.modelling.features import FeatureSpace, collect_moments
from landreel.operators.modelling.joint_fit import ModelCandidate, fit_jointly
from landreel.operators.modelling.linear import ElasticNet, LinearModel, predict_margins
from landreel.operators.modelling.roles import Roles, get_test_rows, get_training_rows
from landreel.runtime import create_literal_df

PENALTY_STRENGTHS = (0.3, 0.1, 0.03, 0.01, 0.001)
NUM_FOLDS = 5
FOLD_BLOCK_METRES = 1500.0


def assign_spatial_fold(
    block_size: float = FOLD_BLOCK_METRES, n_folds: int = NUM_FOLDS
) -> Column:
    """Return the cross-validation fold for a point with finite ``x`` and ``y``.

    Points in the same square block share a fold to limit spatial leakage, where a cell is scored by
    a model trained on its neighbours. Adjacent blocks are assigned to different folds.
    """
    block_x, block_y = (
        pmod(floor_to_multiple(col(axis) / block_size, 1.0), n_folds) for axis in "xy"
    )
    return pmod(block_x + 2 * block_y, n_folds).try_cast("int")


@dataclass(frozen=True)
class PenaltySearchResult:
    """The validation loss for each penalty, and the model refitted on all rows with the best penalty."""

    losses: DataFrame
    best_model: LinearModel


def cross_validate_penalty(
    examples: DataFrame,
    roles: Roles,
    fold: Column,
    strengths: Sequence[float] = PENALTY_STRENGTHS,
) -> PenaltySearchResult:
    """Cross-validate penalty strengths, scoring each fold with preprocessing and models fitted on the other folds.

    A model is also fitted on all rows for each penalty during the same passes, so the refit needs no extra scans.
    """
    fold_moments = collect_moments(examples, roles, fold)
    folds = sorted(fold_moments)

    def build_candidate(held_out_fold: int | None, strength: float) -> ModelCandidate:
        train_folds = [fold_id for fold_id in folds if fold_id != held_out_fold]
        space = FeatureSpace.pool(
            [summary for fold_id in train_folds for summary in fold_moments[fold_id]],
            roles,
        )
        return ModelCandidate(space, ElasticNet(strength), train_folds)

    grid = list(product([None, *folds], strengths))
    models = dict(
        zip(
            grid,
            fit_jointly(examples, [build_candidate(*params) for params in grid], fold),
            strict=True,
        )
    )
    fold_predictions = [
        examples.filter(fold == fold_id).select(
            roles.target,
            posexplode(
                predict_margins(models[fold_id, strength] for strength in strengths)
            ),
        )
        for fold_id in folds
        if models[fold_id, strengths[0]].objective is not None
    ]
    scores = {}
    if fold_predictions:
        loss = avg(log_loss(col("col"), col(roles.target)))
        losses = (
            reduce(DataFrame.union, fold_predictions)
            .groupBy("pos")
            .agg(count("*"), loss)
        )
        scores = {
            strengths[index]: (n_rows, mean_loss)
            for index, n_rows, mean_loss in losses.collect()
        }
    # Round off floating-point noise so that penalties that shrink every coefficient to zero tie exactly.
    scores = {
        strength: (n_rows, round(loss, 12))
        for strength, (n_rows, loss) in scores.items()
    }
    best_strength = min(
        scores,
        key=lambda strength: (scores[strength][1], -strength),
        default=max(strengths),
    )
    rows = [
        (strength, *scores.get(strength, (0, None)), strength == best_strength)
        for strength in strengths
    ]
    schema = "penalty double, n_rows bigint, log_loss double, best boolean"
    return PenaltySearchResult(
        create_literal_df(examples.sparkSession, rows, schema),
        models[None, best_strength],
    )


def covariate_importance(examples: DataFrame, roles: Roles) -> DataFrame:
    """Return the test ``log_loss`` and ``auc`` of the full model and of a model with each covariate ``dropped``."""
    train = get_training_rows(examples)
    full_space = FeatureSpace.fit(train, roles)
    spaces = {"none": full_space} | {
        name: full_space.without(name) for name in roles.covariates
    }
    models = fit_jointly(
        train, [ModelCandidate.ridge(space) for space in spaces.values()]
    )
    # Score with the margin: it ranks rows the same as the probability and avoids rounding error in the loss.
    model_scores = arrays_zip(
        lit(list(spaces)).alias("dropped"), predict_margins(models).alias("score")
    )
    predictions = get_test_rows(examples).select(
        col(roles.target).alias("label"), inline(model_scores)
    )
    margin = col("score")
    positives = col("positives")
    negatives = col("negatives")
    loss = positives * log_loss(margin, lit(1)) + negatives * log_loss(margin, lit(0))
    return (
        threshold_counts(predictions, ["dropped"])
        .groupBy("dropped")
        .agg(
            (F.sum(loss) / F.sum(positives + negatives)).alias("log_loss"),
            area_under_roc().alias("auc"),
        )
    )
