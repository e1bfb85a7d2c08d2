"""Jobs that combine land-cover maps with models: observations, projections, backtests and risk maps."""

from pyspark.sql import DataFrame

from landreel.functions.numbers import is_finite
from landreel.functions.projection import EPSG_ALBERS
from landreel.operators.modelling.roles import Roles
from landreel.operators.raster.development import (
    MapPair,
    allocation_cutoff,
    backtest_scores,
)
from landreel.operators.raster.grid import DEFAULT_ZOOM, mercator_grid
from landreel.operators.raster.points import build_mean_pyramid
from landreel.operators.raster.resample import mosaic
from landreel.plans.change_model import NO_HOLDOUT, train_classifier
from landreel.plans.loading import quarantine_rows
from landreel.runtime import materialize, run_concurrently
from landreel.sources.cover import COVER_GRID
from landreel.sources.geotiff import decode_files
from landreel.storage.layers import Layer
from landreel.storage.models import save_linear_model
from landreel.storage.table import save_table
from landreel.storage.versions import new_version, save_document


def export_observations(maps: MapPair, output: str) -> DataFrame:
    """Write the ``observations`` derived from two maps as CSV files with a header, and read them back."""
    observations = maps.observations()
    with new_version(
        observations.sparkSession, f"{output}/observations"
    ) as version_dir:
        observations.write.csv(version_dir, header=True)
    return observations.sparkSession.read.csv(
        version_dir, observations.schema, header=True
    )


def project_development(maps: MapPair, output: str) -> DataFrame:
    """Fit and save a ``model`` on the past period, and write its predicted ``probabilities`` for the next one."""
    model = maps.fit()
    predictions = maps.project(model)
    save_linear_model(predictions.sparkSession, model, f"{output}/model")
    return save_table(predictions, f"{output}/probabilities")


def backtest_projection(maps: MapPair, files: DataFrame, output: str) -> DataFrame:
    """Score the projection cell by cell against ground-truth GeoTIFF files from the end of the period.

    The files are resampled onto the maps' grid. The highest-probability cells are predicted to change,
    up to the model's expected number of changes. Writes the compared ``cells``, the probability
    ``cutoff``, the ``scores`` and the ``unreadable`` files.
    """
    spark = files.sparkSession

    def load_ground_truth() -> DataFrame:
        decoded = decode_files(files)
        quarantine_rows(decoded.unreadable, f"{output}/unreadable")
        return materialize(
            mosaic(decoded.raster, COVER_GRID).merged(["file_id"]).frame()
        )

    model, ground_truth = run_concurrently(spark, maps.fit, load_ground_truth)
    cells = save_table(maps.project(model, observed=ground_truth), f"{output}/cells")
    cutoff = allocation_cutoff(cells)
    save_document(spark, f"{output}/cutoff", {"probability": cutoff})
    return save_table(backtest_scores(cells, cutoff), f"{output}/scores")


def publish_risk_map(
    cells: DataFrame,
    catalogue_dir: str,
    name: str = "change-risk",
    zoom: int = DEFAULT_ZOOM,
    roles: Roles = Roles(),
) -> Layer:
    """Fit the classifier on all labelled cells and write its mean probabilities as a tile pyramid.

    ``x`` and ``y`` are Albers coordinates in metres. The model is saved under ``models/<name>``.
    """
    valid_cells = cells.filter(roles.is_complete() & is_finite("x", "y"))
    layer = Layer(cells.sparkSession, catalogue_dir, name)
    model = train_classifier(
        valid_cells, f"{catalogue_dir}/models/{name}", roles, NO_HOLDOUT
    )
    risk_tiles = build_mean_pyramid(
        valid_cells.withColumn("risk", model.probability()), EPSG_ALBERS, "risk", zoom
    )
    layer.write(risk_tiles.frame(), mercator_grid(zoom), range(zoom + 1))
    return layer
