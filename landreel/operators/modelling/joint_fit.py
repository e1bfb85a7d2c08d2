"""Fit many small logistic regressions in shared passes over the data.

MLlib fits one model at a time and needs dozens of passes for each, so a cross-validated penalty grid
takes about a thousand. With few features, one Spark aggregation can return the loss, gradient and
Hessian of all models at once, and Newton's method then converges in about seven passes.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Hashable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from landreel.operators.modelling.features import ALL_ROWS_PART, FeatureSpace
from landreel.operators.modelling.linear import ElasticNet, LinearModel
from landreel.operators.modelling.roles import Roles
from landreel.runtime import cached

MAX_PASSES = 100
# Newton's method converges quadratically, so after a step this small the coefficients are accurate to 1e-9.
STEP_TOLERANCE = 3e-5


@dataclass(frozen=True)
class ModelCandidate:
    """A model to fit on the data splits listed in ``parts``. ``space`` must be fitted on the same rows."""

    space: FeatureSpace
    penalty: ElasticNet
    parts: Collection[Hashable] = (ALL_ROWS_PART,)

    @classmethod
    def ridge(cls, space: FeatureSpace, split_key: Hashable = ALL_ROWS_PART) -> Self:
        """Create the default candidate: summed log loss plus half the squared standardised coefficients."""
        return cls(
            space,
            ElasticNet(strength=1 / max(space.n_rows, 1), l1_ratio=0.0),
            (split_key,),
        )


def fit_classifier(
    train: DataFrame, roles: Roles, weight: str | None = None
) -> LinearModel:
    """Fit the default classifier to the exact minimum, which MLlib's solver stops short of."""
    return fit_jointly(
        train,
        [ModelCandidate.ridge(FeatureSpace.fit(train, roles, weight))],
        weight=weight,
    )[0]


def fit_jointly(
    df: DataFrame,
    candidates: Sequence[ModelCandidate],
    split_col: Column | None = None,
    weight: str | None = None,
) -> list[LinearModel]:
    """Fit all candidates, which must share one 0/1 target. ``weight`` optionally names a frequency weight column."""
    models = [LinearModel.undecided(candidate.space) for candidate in candidates]
    feature_keys = dict.fromkeys(
        (f.column, f.category) for c in candidates for f in c.space.features
    )
    layout = _BlockLayout(
        measures=[column for column, category in feature_keys if category is None],
        indicators=[
            (column, category)
            for column, category in feature_keys
            if category is not None
        ],
    )
    optimisers = {
        i: _OptimiserState(c, layout)
        for i, c in enumerate(candidates)
        if c.space.target.deviation
    }
    if not optimisers:
        return models
    input_df = df.select(
        (lit(ALL_ROWS_PART) if split_col is None else split_col).alias("_part"),
        candidates[0].space.target.raw().alias("_label"),
        (lit(1) if weight is None else col(weight)).alias("_weight"),
        *layout.columns,
    )
    with cached(layout.pack(input_df)) as blocks_df:
        for _ in range(MAX_PASSES):
            for i, sums in _evaluate_trials(blocks_df, layout, optimisers).items():
                if optimisers[i].advance(sums) < STEP_TOLERANCE:
                    models[i] = optimisers.pop(i).model()
            if not optimisers:
                return models
    raise RuntimeError(
        f"{len(optimisers)} fits have not converged after {MAX_PASSES} passes."
    )


@dataclass(frozen=True)
class _BlockLayout:
    """The layout of binary row blocks. Each block holds one split, and packing avoids per-row serialisation."""

    measures: list[str]
    # The (column, category) pair of each one-hot indicator.
    indicators: list[tuple[str, Hashable]]

    @property
    def columns(self) -> list[str]:
        """The distinct source columns of the features."""
        return list(
            dict.fromkeys([*self.measures, *[column for column, _ in self.indicators]])
        )

    def slot(self, column: str, category: Hashable) -> int:
        """Return a feature's row index in an unpacked block."""
        if category is None:
            return self.measures.index(column)
        return len(self.measures) + self.indicators.index((column, category))

    def pack(self, input_df: DataFrame) -> DataFrame:
        """Pack rows into blocks of ``numbers`` (label, weight and numeric features) and indicator ``bits``."""

        def pack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                numbers = batch[["_label", "_weight", *self.measures]].to_numpy(float).T
                bits = np.array(
                    [batch[column] == category for column, category in self.indicators],
                    bool,
                )
                bits = bits.reshape(-1, len(batch))
                yield pd.DataFrame(
                    (
                        split_key,
                        numbers[:, indices].tobytes(),
                        np.packbits(bits[:, indices]).tobytes(),
                    )
                    for split_key, indices in batch.groupby("_part").indices.items()
                )

        return input_df.mapInPandas(
            pack_batches,
            f"part {dict(input_df.dtypes)['_part']}, numbers binary, bits binary",
        )

    def unpack(self, block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's feature matrix (one row per feature), labels and weights."""
        numbers = np.frombuffer(block["numbers"]).reshape(2 + len(self.measures), -1)
        shape = len(self.indicators), numbers.shape[1]
        bits = np.unpackbits(
            np.frombuffer(block["bits"], np.uint8), count=math.prod(shape)
        )
        return np.vstack([numbers[2:], bits.reshape(shape)]), numbers[0], numbers[1]


@dataclass(frozen=True)
class _TrialPoint:
    """Coefficients to evaluate: an intercept, then one per centred and standardised feature."""

    slots: list[int]
    means: np.ndarray
    scales: np.ndarray
    coefficients: np.ndarray

    def sums(
        self, values: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the loss, gradient and Hessian summed over a block, as one flat array."""
        x = np.ones((len(self.coefficients), len(labels)))
        np.multiply(
            values[self.slots] - self.means[:, None], self.scales[:, None], out=x[1:]
        )
        margin = self.coefficients @ x
        odds = np.exp(-abs(margin))
        min_class_prob = odds / (1 + odds)
        loss = np.maximum(margin, 0) - labels * margin + np.log1p(odds)
        residual = np.where(margin > 0, 1 - min_class_prob, min_class_prob) - labels
        hessian = (x * (weights * min_class_prob * (1 - min_class_prob))) @ x.T
        return np.concatenate(
            [[weights @ loss], x @ (weights * residual), hessian.ravel()]
        )


class _OptimiserState:
    """The state of the proximal Newton optimiser for one candidate."""

    def __init__(self, candidate: ModelCandidate, layout: _BlockLayout):
        self.candidate = candidate
        features = candidate.space.features
        positive_rate = candidate.space.target.mean
        is_penalised = np.arange(len(features) + 1) > 0
        self._l1 = candidate.penalty.l1 * is_penalised
        self._l2 = candidate.penalty.l2 * is_penalised
        self._best = math.log(positive_rate / (1 - positive_rate)) * ~is_penalised
        self._objective = math.inf
        self.trial = _TrialPoint(
            slots=[
                layout.slot(feature.column, feature.category) for feature in features
            ],
            means=np.array([feature.mean for feature in features]),
            scales=np.array(
                [
                    1 / feature.deviation if feature.deviation else 0.0
                    for feature in features
                ]
            ),
            coefficients=self._best,
        )

    def advance(self, sums: np.ndarray) -> float:
        """Take a Newton step from the trial point and return the largest absolute coefficient change.

        If the objective increased, backtrack halfway to the best point instead and return infinity.
        """
        point = self.trial.coefficients
        loss, gradient, hessian = np.split(
            sums / self.candidate.space.n_rows, [1, 1 + len(point)]
        )
        objective = float(loss[0] + self._l1 @ abs(point) + self._l2 @ point**2 / 2)
        if not objective <= self._objective * (1 + 1e-12):
            self.trial = replace(self.trial, coefficients=(self._best + point) / 2)
            return math.inf
        self._best, self._objective = point, objective
        hessian = hessian.reshape(len(point), -1) + np.diag(self._l2 + 1e-15)
        next_point = _minimise_quadratic(
            point, gradient + self._l2 * point, hessian, self._l1
        )
        self.trial = replace(self.trial, coefficients=next_point)
        return abs(next_point - point).max()

    def model(self) -> LinearModel:
        """Return the fitted model, with coefficients for the unscaled features."""
        weights = self.trial.coefficients[1:] * self.trial.scales
        intercept = float(self.trial.coefficients[0] - weights @ self.trial.means)
        return LinearModel(
            self.candidate.space, intercept, tuple(weights.tolist()), self._objective
        )


def _minimise_quadratic(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise a quadratic expanded around ``start`` plus an L1 penalty, using FISTA with adaptive restart."""
    if not l1.any():
        return start - np.linalg.solve(hessian, gradient)
    step_size = 1 / np.linalg.norm(hessian, 2)
    point, lookahead, momentum_steps = start, start, 0
    for _ in range(10_000):
        next_point = lookahead - step_size * (gradient + hessian @ (lookahead - start))
        next_point -= np.clip(next_point, -step_size * l1, step_size * l1)
        if abs(next_point - lookahead).max() < 1e-11:
            break
        momentum_steps = (
            0
            if (lookahead - next_point) @ (next_point - point) > 0
            else momentum_steps + 1
        )
        point, lookahead = next_point, next_point + momentum_steps / (
            momentum_steps + 3
        ) * (next_point - point)
    return next_point


def _evaluate_trials(
    blocks_df: DataFrame, layout: _BlockLayout, optimisers: dict[int, _OptimiserState]
) -> dict[int, np.ndarray]:
    """Sum the loss, gradient and Hessian at every optimiser's trial point in one pass over the blocks."""
    trials_by_split = defaultdict(dict)
    for i, optimiser in optimisers.items():
        for split_key in optimiser.candidate.parts:
            trials_by_split[split_key][i] = optimiser.trial

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for block in (block for batch in batches for block in batch.to_pylist()):
            if block["part"] in trials_by_split:
                arrays = layout.unpack(block)
                for i, trial in trials_by_split[block["part"]].items():
                    totals[i] += trial.sums(*arrays)
        if totals:
            yield pa.record_batch(
                {"model": list(totals), "sums": list(totals.values())}
            )

    sums_table = (
        blocks_df.mapInArrow(compute_partial_sums, "model bigint, sums array<double>")
        .selectExpr("model", "posexplode(sums)")
        .groupBy("model", "pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
        .sort_by([("model", "ascending"), ("pos", "ascending")])
    )
    model_ids, offsets = np.unique(sums_table["model"], return_index=True)
    return dict(
        zip(
            model_ids.tolist(),
            np.split(sums_table["total"].to_numpy(), offsets[1:]),
            strict=True,
        )
    )
