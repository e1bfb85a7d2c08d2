"""Naive single-machine reference implementations used to verify the library's results."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd

NUMERIC_FEATURES = ["slope", "roads_dist", "developped_dist"]


def is_held_out(*key) -> bool:
    return (
        hashlib.md5(":".join(map(str, [*key, 100])).encode()).hexdigest() < "4ccccccd"
    )


def complete_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """Return the rows with complete features, each assigned to the train, test or unlabelled split."""
    complete = cells[
        np.isfinite(cells[NUMERIC_FEATURES]).all(axis=1) & cells["land_cover"].notna()
    ]
    complete = complete.astype({"land_cover": int})
    split = [
        "test" if is_held_out(int(key)) else "train"
        for key in complete["cell_id"].fillna(0)
    ]
    return complete.assign(
        split=np.where(complete["change"].isin([0, 1]), split, "unlabelled")
    )


class DesignMatrix:
    """Numeric features and one-hot encoded classes, scaled by their training standard deviation."""

    def __init__(
        self, train_df: pd.DataFrame, measures=NUMERIC_FEATURES, classes: bool = True
    ):
        counts = train_df["land_cover"].value_counts() if classes else {}
        self.measures = list(measures)
        self.classes = sorted(
            counts.keys(), key=lambda value: (-counts[value], str(value))
        )[:-1]
        self.terms = [
            "intercept",
            *measures,
            *[f"land_cover={value}" for value in self.classes],
        ]
        self.deviations = self.raw(train_df).std(axis=0, ddof=1)

    def raw(self, df: pd.DataFrame) -> np.ndarray:
        indicators = [df["land_cover"] == value for value in self.classes]
        return np.column_stack([df[self.measures], *indicators]).astype(float)

    def scaled(self, df: pd.DataFrame) -> np.ndarray:
        return np.column_stack([np.ones(len(df)), self.raw(df) / self.deviations])


@dataclass
class LogisticFit:
    design: DesignMatrix
    coefficients: np.ndarray

    def probability(self, df: pd.DataFrame) -> np.ndarray:
        return 1 / (
            1 + np.exp(-(self.design.scaled(df) * self.coefficients).sum(axis=1))
        )


def logistic(
    train_df: pd.DataFrame,
    design: DesignMatrix,
    l1: float = 0.0,
    l2: float | None = None,
) -> LogisticFit:
    """Minimise the penalised mean log loss by iteratively reweighted least squares and coordinate descent."""
    x = design.scaled(train_df)
    y = train_df["change"].to_numpy(float)
    penalty_mask = np.arange(x.shape[1]) > 0
    ridge = np.diag((1 / len(y) if l2 is None else l2) * penalty_mask)
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        gram = (x.T * p * (1 - p)) @ x / len(y)
        rhs = gram @ beta + x.T @ (y - p) / len(y)
        beta = solve_lasso(gram + ridge, rhs, l1 * penalty_mask, beta)
    return LogisticFit(design, beta)


def solve_lasso(
    gram: np.ndarray, rhs: np.ndarray, l1: np.ndarray, initial_beta: np.ndarray
) -> np.ndarray:
    if not l1.any():
        return np.linalg.solve(gram, rhs)
    beta = initial_beta.copy()
    for _ in range(5000):
        previous_beta = beta.copy()
        for j in range(len(beta)):
            partial_residual = rhs[j] - gram[j] @ beta + gram[j, j] * beta[j]
            beta[j] = (
                np.sign(partial_residual)
                * max(abs(partial_residual) - l1[j], 0)
                / gram[j, j]
            )
        if abs(beta - previous_beta).max() < 1e-12:
            break
    return beta


def log_losses(labels, probabilities) -> np.ndarray:
    return -np.log(np.where(np.asarray(labels) == 1, probabilities, 1 - probabilities))


def auc(labels, scores) -> float:
    is_positive = np.asarray(labels) == 1
    positive_ranks = pd.Series(np.asarray(scores)).rank()[is_positive]
    return (positive_ranks.mean() - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


def dense_map(blocks: pd.DataFrame, year: int) -> dict[tuple[int, int], int]:
    """Map each non-null cell to its land cover class, using the latest version of each block for ``year``."""
    year_blocks = blocks[blocks["map_year"] == year].sort_values("block_id")
    return {
        (32 * block.block_x + offset % 32, 32 * block.block_y + offset // 32): int(
            value
        )
        for block in year_blocks.drop_duplicates(
            ["block_x", "block_y"], keep="last"
        ).itertuples()
        if block.cells is not None
        for offset, value in enumerate(block.cells[:1024])
        if pd.notna(value)
    }


def undeveloped_cells(land_cover: dict[tuple[int, int], int]) -> pd.DataFrame:
    """Return the undeveloped cells with their distance to the nearest developed boundary cell."""
    developed = {cell for cell, value in land_cover.items() if 21 <= value <= 24}
    undeveloped_df = pd.DataFrame(
        [(*cell, value) for cell, value in land_cover.items() if cell not in developed],
        columns=["cell_x", "cell_y", "land_cover"],
    )
    xs = undeveloped_df["cell_x"].to_numpy()
    ys = undeveloped_df["cell_y"].to_numpy()
    min_sq_dist = np.full(len(undeveloped_df), 2**62)
    for x, y in developed:
        if not developed.issuperset(edge_neighbours(x, y)):
            np.minimum(min_sq_dist, (xs - x) ** 2 + (ys - y) ** 2, out=min_sq_dist)
    return undeveloped_df.assign(developped_dist=30 * np.sqrt(min_sq_dist))


def edge_neighbours(x: int, y: int) -> list[tuple[int, int]]:
    return [(x - 1, y), (x + 1, y), (x, y - 1), (x, y + 1)]


def find_connected_components(nodes, get_neighbours) -> list[set]:
    """Return the connected components of ``nodes`` using breadth-first search."""
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            new_neighbours = unvisited.intersection(get_neighbours(node))
            unvisited -= new_neighbours
            component += new_neighbours
        components.append(set(component))
    return components
