"""Queries that load raw text files into tables."""

from pyspark.sql import DataFrame, SparkSession

from landreel.plans import loading
from landreel.plans.current_ratings import CurrentRatings
from landreel.runtime import new_scratch_path
from landreel.sources.lines import STATUS_OK
from landreel.sources.observations import OBSERVATION_FIELDS, infer_file_schemas
from landreel.sources.tables import read_table
from landreel.sources.vectors import explode_vector_entries


def _build_line_status_report(
    loaded: DataFrame, excluded: DataFrame, *fields: str
) -> DataFrame:
    """Return the status of every input line by combining the loaded rows with the excluded lines."""
    valid = loaded.selectExpr("line_no", f"'{STATUS_OK}' AS status", *fields)
    return valid.unionByName(
        excluded.select("line_no", "status"), allowMissingColumns=True
    )


def rating_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status of every rating line, with the parsed values of the valid ones."""
    lines = read_table(spark, data_dir, "rating_lines")
    result = loading.load_ratings(lines, new_scratch_path(spark, "ratings"))
    return _build_line_status_report(
        result.table, result.quarantine, "user_id", "movie_id", "rating"
    )


def movie_titles_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ASCII title per movie, taken from its last line in the catalogue."""
    lines = read_table(spark, data_dir, "movie_lines")
    return loading.load_titles(lines, new_scratch_path(spark, "titles")).table


def land_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status of every observation line, with the parsed values of the valid ones."""
    lines = read_table(spark, data_dir, "land_lines")
    result = loading.load_observations(lines, new_scratch_path(spark, "observations"))
    return _build_line_status_report(
        result.table, result.quarantine.union(result.headers), *OBSERVATION_FIELDS
    )


def land_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each observation file, to reveal schema drift between files."""
    return infer_file_schemas(read_table(spark, data_dir, "land_lines"))


def sparse_vectors_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sparse vectors and return one row per stored entry."""
    lines = read_table(spark, data_dir, "vector_lines")
    vectors = loading.load_vectors(lines, new_scratch_path(spark, "vectors")).table
    return explode_vector_entries(vectors).select(
        "line_no", "slot", "label", "value", "width"
    )


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming rating lines into the history and return the current rating per user and movie."""
    current_ratings = CurrentRatings(spark, new_scratch_path(spark, "current-ratings"))
    current_ratings.start_from(read_table(spark, data_dir, "ratings"))
    current_ratings.merge(read_table(spark, data_dir, "rating_lines"), "rating_lines")
    return current_ratings.table.read()
