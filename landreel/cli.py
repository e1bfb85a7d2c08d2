"""The command line: the jobs run on files and folders instead of DataFrames."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from landreel.functions.holdout import Holdout
from landreel.functions.projection import EPSG_WGS84, SUPPORTED_EPSG_CODES
from landreel.operators.modelling.roles import Roles
from landreel.operators.raster.development import MapPair, expected_development
from landreel.operators.raster.grid import DEFAULT_ZOOM, Box
from landreel.operators.similarity.neighbours import (
    DEFAULT_TARGET,
    MIN_SCORE,
    MIN_STRENGTH,
    NEIGHBOURS,
    Thresholds,
)
from landreel.plans import (
    change_model,
    cover_layers,
    development,
    geotiff_layers,
    loading,
    similar_movies,
    study_areas,
)
from landreel.plans.current_ratings import CurrentRatings
from landreel.plans.similarity_store import SimilarityStore
from landreel.queries.catalogue import all_queries
from landreel.sources.geotiff import read_raster_files
from landreel.sources.lines import read_lines, stream_lines
from landreel.sources.observations import OBSERVATION_FIELDS, Fields
from landreel.sources.tables import read_csv
from landreel.storage.images import write_images
from landreel.storage.layers import Layer, read_window
from landreel.storage.table import Delivery, save_table
from landreel.storage.versions import list_unreferenced_folders
from landreel.streaming.batches import await_all
from landreel.streaming.observations import (
    score_observation_stream,
    track_class_profile,
)
from landreel.streaming.ratings import load_rating_stream

Arguments = argparse.Namespace
Option = tuple[str, dict[str, Any]]
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_COMMANDS: dict[Command, tuple[Option, ...]] = {}


def _make_option(name: str, help_text: str, **kwargs: Any) -> Option:
    return name, {"help": help_text, **kwargs}


def _register_command(*options: Option) -> Callable[[Command], Command]:
    def decorator(command: Command) -> Command:
        _COMMANDS[command] = options
        return command

    return decorator


_INPUT = _make_option("input", "file, folder or pattern to read")
_OUTPUT = _make_option("output", "folder to write to")
_BLOCKS = _make_option("blocks", "Parquet table of land-cover blocks")
_CATALOGUE = _make_option("catalogue", "folder of the layer catalogue")
_LAYER = _make_option("layer", "name of the layer")
_YEAR = _make_option("year", "map year", type=int)
_DELIVERY = _make_option("delivery", "name under which this delivery is applied once")
_STRICT = _make_option(
    "--strict", "stop at bad input instead of setting it aside", action="store_true"
)
_ZOOM = _make_option("--zoom", "finest zoom level", type=int, default=DEFAULT_ZOOM)
_TRIGGER_INTERVAL = _make_option(
    "--every", "keep running at this interval, such as '1 minute'"
)
_BOUNDS_KWARGS = {
    "type": float,
    "nargs": 4,
    "metavar": ("WEST", "SOUTH", "EAST", "NORTH"),
}
_BOX_EPSG = _make_option(
    "--box-epsg",
    "system of the box",
    type=int,
    choices=SUPPORTED_EPSG_CODES,
    default=EPSG_WGS84,
)
_ROLE_OPTIONS = (
    _make_option(
        "--covariates", "columns to predict from", nargs="+", default=Roles.covariates
    ),
    _make_option("--categorical", "covariates that are classes", nargs="*"),
    _make_option("--target", "0/1 column to predict", default=Roles.target),
    _make_option("--key", "column that decides a row's split", default=Roles.key),
)
_HOLDOUT_OPTIONS = (
    _make_option(
        "--holdout-share", "share of rows to test on", type=float, default=Holdout.share
    ),
    _make_option("--seed", "seed of the split", type=int, default=Holdout.seed),
)


def _roles_from_args(args: Arguments) -> Roles:
    default_categorical = [
        name for name in Roles.categorical if name in args.covariates
    ]
    categorical = default_categorical if args.categorical is None else args.categorical
    return Roles(tuple(args.covariates), tuple(categorical), args.target, args.key)


def _fields(roles: Roles) -> Fields:
    """Return the default observation schema if it covers all role columns, else derive one from the roles."""
    role_types = dict.fromkeys(
        [roles.key, *roles.categorical], "string"
    ) | dict.fromkeys(roles.continuous, "double")
    role_types[roles.target] = "bigint"
    if role_types.keys() <= OBSERVATION_FIELDS.keys():
        return OBSERVATION_FIELDS
    return {
        name: OBSERVATION_FIELDS.get(name, data_type)
        for name, data_type in role_types.items()
    }


@_register_command(
    _make_option("ratings", "rating files"),
    _make_option("titles", "title files"),
    _OUTPUT,
    _make_option(
        "--target", "movie to find neighbours of", type=int, default=DEFAULT_TARGET
    ),
    _make_option(
        "--min-score", "score that a pair must exceed", type=float, default=MIN_SCORE
    ),
    _make_option(
        "--min-strength",
        "co-ratings that a pair must exceed",
        type=int,
        default=MIN_STRENGTH,
    ),
    _make_option("--top", "length of the report", type=int, default=NEIGHBOURS),
    _STRICT,
)
def report_similar_movies(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the movies most like a given one."""
    lines = read_lines(spark, args.ratings, numbered=False), read_lines(
        spark, args.titles
    )
    thresholds = Thresholds(args.min_score, args.min_strength)
    report = similar_movies.report_similar_movies(
        *lines, args.output, args.target, thresholds, args.top, args.strict
    )
    return report.rows.orderBy("rank")


@_register_command(_INPUT, _OUTPUT, _STRICT)
def export_similarities(spark: SparkSession, args: Arguments) -> None:
    """Export score and strength of all co-rated movie pairs as sorted text."""
    lines = read_lines(spark, args.input, numbered=False)
    print(similar_movies.export_similarities(lines, args.output, args.strict).folder)


@_register_command(_INPUT, _OUTPUT, _DELIVERY)
def refresh_similarities(spark: SparkSession, args: Arguments) -> None:
    """Add a Parquet table of new ratings to the stored similarities."""
    SimilarityStore(spark, args.output).add(
        spark.read.parquet(args.input), Delivery(args.delivery)
    )


@_register_command(
    _INPUT,
    _OUTPUT,
    _DELIVERY,
    _make_option("--history", "Parquet ratings to start the table from"),
)
def merge_ratings(spark: SparkSession, args: Arguments) -> None:
    """Merge rating files into the table of current ratings."""
    current_ratings = CurrentRatings(spark, args.output)
    if args.history:
        current_ratings.start_from(spark.read.parquet(args.history))
    current_ratings.merge(read_lines(spark, args.input, numbered=False), args.delivery)


_LOADERS = {
    "ratings": loading.load_ratings,
    "titles": loading.load_titles,
    "observations": loading.load_observations,
    "vectors": loading.load_vectors,
}


@_register_command(
    _make_option("kind", "what the files hold", choices=list(_LOADERS)),
    _INPUT,
    _OUTPUT,
    _STRICT,
)
def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load text files into a typed table and quarantine the bad lines."""
    return _LOADERS[args.kind](
        read_lines(spark, args.input), args.output, strict=args.strict
    ).table


@_register_command(_INPUT, _OUTPUT, *_ROLE_OPTIONS)
def profile_observations(spark: SparkSession, args: Arguments) -> None:
    """Profile well-formed observation CSV files, inferring their column types."""
    change_model.write_profile(
        read_csv(spark, args.input), args.output, _roles_from_args(args)
    )


@_register_command(
    _INPUT,
    _OUTPUT,
    *_ROLE_OPTIONS,
    _make_option(
        "--fields",
        "other types, as name:bigint, name:double or name:string",
        nargs="+",
        default=(),
    ),
    *_HOLDOUT_OPTIONS,
)
def model_land_change(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit and assess the land-change classifier from CSV files, whose columns are found by name."""
    roles = _roles_from_args(args)
    holdout = Holdout(args.holdout_share, args.seed)
    fields = {**_fields(roles), **dict(field.split(":") for field in args.fields)}
    lines = read_lines(spark, args.input)
    return change_model.model_land_change(
        lines, args.output, roles, holdout, fields, by_header=True
    ).rows


@_register_command(_INPUT, _OUTPUT, *_ROLE_OPTIONS, *_HOLDOUT_OPTIONS)
def model_by_header(spark: SparkSession, args: Arguments) -> DataFrame:
    """Profile CSV files of any columns, inferring their types, and fit the classifier to the named ones."""
    roles = _roles_from_args(args)
    holdout = Holdout(args.holdout_share, args.seed)
    return change_model.model_by_header(
        read_lines(spark, args.input), args.output, roles, holdout
    ).rows


@_register_command(_INPUT, _make_option("model", "folder of a saved model"), _OUTPUT)
def score_cells(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score a Parquet table of cells with a saved land-change model."""
    return change_model.score_cells(
        spark.read.parquet(args.input), args.model, args.output
    ).rows


@_register_command(_INPUT, _OUTPUT)
def catalogue_rasters(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check GeoTIFF files and list their size, projection and storage."""
    return geotiff_layers.catalogue_files(
        read_raster_files(spark, args.input), args.output
    )


@_register_command(
    _INPUT,
    _OUTPUT,
    _make_option("--wave-bytes", "size of the files in one commit", type=int),
)
def ingest_rasters(spark: SparkSession, args: Arguments) -> None:
    """Decode the GeoTIFF files that the output does not hold yet."""
    files = read_raster_files(spark, args.input, in_delivery_order=False)
    geotiff_layers.ingest_files(files, args.output, args.wave_bytes)


@_register_command(
    _INPUT,
    _OUTPUT,
    _make_option(
        "--partitions",
        "tasks that share the files",
        type=int,
        default=geotiff_layers.SCENE_PARTITIONS,
    ),
)
def store_windows(spark: SparkSession, args: Arguments) -> None:
    """Cut GeoTIFF files of any size into a table of georeferenced windows."""
    geotiff_layers.write_windows(
        read_raster_files(spark, args.input), args.output, args.partitions
    )


@_register_command(
    _INPUT,
    _CATALOGUE,
    _LAYER,
    _make_option("--box", "area of interest to mask the layer to", **_BOUNDS_KWARGS),
    _BOX_EPSG,
    _ZOOM,
    _make_option("--min-zoom", "coarsest zoom level", type=int, default=0),
)
def build_layer(spark: SparkSession, args: Arguments) -> None:
    """Store GeoTIFF files as a Web Mercator zoom pyramid."""
    files = read_raster_files(spark, args.input)
    bbox = args.box and Box(*args.box, args.box_epsg)
    layer = geotiff_layers.build_layer(
        files, args.catalogue, args.layer, bbox, args.zoom, args.min_zoom
    )
    print(layer.properties)


@_register_command(_BLOCKS, _CATALOGUE)
def complete_pyramids(spark: SparkSession, args: Arguments) -> None:
    """Build the pyramid of every map year, keeping the levels that an earlier run finished."""
    blocks = spark.read.parquet(args.blocks)
    cover_layers.for_each_year(cover_layers.complete_pyramid, blocks, args.catalogue)


@_register_command(
    _BLOCKS,
    _CATALOGUE,
    _make_option(
        "--radius",
        "metres around each cell",
        type=float,
        default=cover_layers.NEIGHBOUR_METRES,
    ),
)
def store_developed_shares(spark: SparkSession, args: Arguments) -> None:
    """Store for every map year how much of the land around each cell is developed."""
    write_shares = partial(cover_layers.store_developed_shares, radius=args.radius)
    cover_layers.for_each_year(
        write_shares, spark.read.parquet(args.blocks), args.catalogue
    )


@_register_command(_BLOCKS, _YEAR, _CATALOGUE, _ZOOM)
def refresh_pyramid(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Apply corrected blocks to a year's pyramid, or build it on the first call."""
    pyramid = cover_layers.RefreshablePyramid(
        spark, args.catalogue, args.year, args.zoom
    )
    blocks = spark.read.parquet(args.blocks)
    return pyramid.refresh(blocks) if pyramid.is_built() else pyramid.build(blocks)


@_register_command(
    _BLOCKS,
    _YEAR,
    _make_option("areas", "Parquet table of study areas"),
    _OUTPUT,
    _ZOOM,
)
def build_area_layers(spark: SparkSession, args: Arguments) -> None:
    """Build or replace the masked pyramid of each study area."""
    catalogue = study_areas.AreaCatalogue(spark, args.output, args.zoom)
    catalogue.build(
        spark.read.parquet(args.blocks), args.year, spark.read.parquet(args.areas)
    )


@_register_command(
    _CATALOGUE,
    _LAYER,
    _make_option("zoom", "level to read", type=int),
    _make_option("--box", "window to read", required=True, **_BOUNDS_KWARGS),
    _BOX_EPSG,
)
def show_window(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the first pixels of one window of a stored layer."""
    return read_window(
        spark, args.catalogue, args.layer, args.zoom, Box(*args.box, args.box_epsg)
    )


@_register_command(_CATALOGUE, _LAYER, _OUTPUT)
def render_layer(spark: SparkSession, args: Arguments) -> DataFrame:
    """Render a stored layer of classes as PNG map tiles."""
    return write_images(Layer(spark, args.catalogue, args.layer).tiles(), args.output)


@_register_command(
    _BLOCKS,
    _make_option("years", "the earlier and the later map year", type=int, nargs=2),
    _OUTPUT,
)
def project_development(spark: SparkSession, args: Arguments) -> DataFrame:
    """Learn from two maps which cells are likely to be developed next."""
    maps = MapPair(spark.read.parquet(args.blocks), *args.years)
    return expected_development(development.project_development(maps, args.output))


@_register_command(_INPUT, _OUTPUT, _TRIGGER_INTERVAL)
def stream_ratings(spark: SparkSession, args: Arguments) -> None:
    """Load rating files as they arrive in a folder."""
    await_all(
        load_rating_stream(stream_lines(spark, args.input), args.output, args.every)
    )


@_register_command(
    _INPUT,
    _OUTPUT,
    _TRIGGER_INTERVAL,
    _make_option("--model", "also score the lines with this saved model"),
)
def stream_observations(spark: SparkSession, args: Arguments) -> None:
    """Keep the class profile of observation files current as they arrive in a folder."""
    lines = stream_lines(spark, args.input)
    active_queries = track_class_profile(
        lines, f"{args.output}/profile", every=args.every
    )
    if args.model:
        scoring_query = score_observation_stream(
            lines, args.model, f"{args.output}/scoring", every=args.every
        )
        active_queries.append(scoring_query)
    await_all(*active_queries)


@_register_command(_make_option("output", "folder of one table, layer or export"))
def list_unused(spark: SparkSession, args: Arguments) -> None:
    """List the subfolders of an output that its current version does not need."""
    for folder in list_unreferenced_folders(spark, args.output):
        print(folder)


@_register_command(
    _make_option(
        "name", "one of: %(choices)s", choices=sorted(all_queries()), metavar="name"
    ),
    _make_option("tables", "folder of Parquet tables"),
    _make_option("--save", "store the result as a table in this folder"),
)
def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the ready-made analyses."""
    result = all_queries()[args.name](spark, args.tables)
    return save_table(result, args.save) if args.save else result


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per registered job."""
    parser = argparse.ArgumentParser(prog="landreel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(run=command)
        for name, kwargs in options:
            subparser.add_argument(name, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in the active or a new Spark session and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("landreel").setLevel(logging.INFO)
    result = args.run(SparkSession.builder.appName("landreel").getOrCreate(), args)
    if result is not None:
        result.show(truncate=False)
