"""Measure the growth of developed land between two maps and project it over the next period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, expr, lit

from landreel.operators.modelling.joint_fit import fit_classifier
from landreel.operators.modelling.linear import LinearModel
from landreel.operators.modelling.roles import Roles
from landreel.operators.ranking import with_running_totals
from landreel.operators.raster.distance import cells_with_distance
from landreel.operators.raster.patches import connected_patches
from landreel.runtime import materialize
from landreel.sources.cover import (
    COVER_GRID,
    blocks_to_tiles,
    is_developed,
    filter_by_year,
)

_DISTANCE_COLUMN = "developped_dist"
_ROLES = Roles(covariates=(_DISTANCE_COLUMN, "land_cover"))


class MapPair:
    """The current maps of two years, tiled and materialized once for reuse by all derived results."""

    def __init__(self, blocks: DataFrame, earlier: int, later: int):
        tiles = materialize(
            blocks_to_tiles(filter_by_year(blocks, earlier, later)).frame()
        )
        self._earlier = filter_by_year(tiles, earlier)
        self._later = filter_by_year(tiles, later)

    def observations(self) -> DataFrame:
        """Return the cells that are undeveloped in the earlier map and have data in both years.

        Each has its earlier ``land_cover`` and distance to developed land, and a ``change`` of 1 if
        it is developed in the later map.
        """
        cells = _get_undeveloped_cells(self._earlier, later=self._later).filter(
            "later IS NOT NULL"
        )
        change = is_developed(col("later")).cast("int").alias("change")
        return cells.select("cell_x", "cell_y", "land_cover", change, _DISTANCE_COLUMN)

    def patches(self) -> DataFrame:
        """Return the connected patches of developed land in the later map, and how much of each is new."""
        return connected_patches(self._later, self._earlier, is_developed)

    def fit(self) -> LinearModel:
        """Fit a classifier that predicts change from land-cover class and distance.

        Grid distances have low cardinality, so identical examples are aggregated and weighted by count.
        If there is no developed land, the distance is constant and only the class affects the fit.
        """
        examples = self.observations().fillna(0.0, [_DISTANCE_COLUMN])
        weighted_examples = materialize(
            examples.groupBy(*_ROLES.covariates, _ROLES.target).count()
        )
        return fit_classifier(weighted_examples, _ROLES, weight="count")

    def project(self, model: LinearModel, **bands: DataFrame) -> DataFrame:
        """Predict the ``probability`` that each undeveloped cell of the later map develops in the next period.

        Each cell also gets its class in the other tiled maps passed as ``bands``.
        """
        max_distance = model.space.features[0].maximum
        cells = _get_undeveloped_cells(self._later, **bands).fillna(
            max_distance, [_DISTANCE_COLUMN]
        )
        return cells.withColumn("probability", model.probability()).drop(
            _DISTANCE_COLUMN
        )


def _get_undeveloped_cells(tiles: DataFrame, **bands: DataFrame) -> DataFrame:
    cells = cells_with_distance(tiles, is_developed, COVER_GRID.cell_width, **bands)
    return cells.withColumnRenamed("distance", _DISTANCE_COLUMN)


def expected_development(predictions: DataFrame, by: str = "land_cover") -> DataFrame:
    """Return the number of scored ``cells`` per group, and the number expected to develop (``expected_cells``)."""
    return predictions.groupBy(by).agg(
        count("*").alias("cells"), F.sum("probability").alias("expected_cells")
    )


def allocation_cutoff(predictions: DataFrame) -> float | None:
    """Return the highest probability threshold that selects at least the expected number of developed cells."""
    counts_by_probability = expected_development(predictions, by="probability")
    running_totals = with_running_totals(
        counts_by_probability, [], [desc("probability")], ["cells", "expected_cells"]
    )
    return (
        running_totals.filter("cells_so_far >= expected_cells_total")
        .agg(F.max("probability"))
        .first()[0]
    )


def backtest_scores(predictions: DataFrame, cutoff: float | None) -> DataFrame:
    """Score projected against ``observed`` development per ``land_cover``, with a null row for the overall total.

    Cells without an observation are excluded. The figure of merit (Pontius et al., 2008) is the hits
    divided by all cells projected or observed to change; a no-change baseline would score 0.
    """
    predicted_developed = col("probability") >= lit(cutoff).cast("double")
    observed_developed = is_developed(col("observed"))
    return (
        predictions.filter("observed IS NOT NULL")
        .rollup("land_cover")
        .agg(
            count("*").alias("cells"),
            F.sum("probability").alias("expected_cells"),
            count_if(predicted_developed & observed_developed).alias("hits"),
            count_if(~predicted_developed & observed_developed).alias("misses"),
            count_if(predicted_developed & ~observed_developed).alias("false_alarms"),
            count_if(~predicted_developed & ~observed_developed).alias(
                "correct_rejections"
            ),
            avg(F.pow(col("probability") - observed_developed.cast("int"), 2)).alias(
                "brier"
            ),
        )
        .withColumn(
            "figure_of_merit", expr("try_divide(hits, hits + misses + false_alarms)")
        )
    )
