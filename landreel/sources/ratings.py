"""Parsing and validation of ratings from whitespace-delimited text or the stored history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, size, when

from landreel.functions.numbers import is_finite
from landreel.functions.text import (
    BLANKS_PATTERN,
    INTEGER,
    PADDING_PATTERN,
    PLAIN_NUMBER_PATTERN,
    try_parse_integer,
    try_parse_double,
    with_columns_evaluated_once,
    words,
)
from landreel.sources.lines import (
    STATUS_OK,
    ParseResult,
    filter_valid_lines,
    filter_invalid_lines,
)

RATING_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, rated_at timestamp, loaded_on date"
)

_FAST_PATH_PATTERN = rf"\A{PADDING_PATTERN}{INTEGER}{BLANKS_PATTERN}{INTEGER}{BLANKS_PATTERN}{PLAIN_NUMBER_PATTERN}(?:[ \t]|\z)"


def parse_rating_lines(lines: DataFrame) -> ParseResult:
    """Parse ``user_id``, ``movie_id``, ``rating`` and ``rated_second`` from whitespace-delimited lines.

    Invalid lines get the status ``blank``, ``short``, ``bad_id`` or ``bad_rating``. A missing or
    non-integer timestamp becomes null, and extra fields are ignored.
    """
    fields = words("line")
    status = (
        when(col("line").rlike(_FAST_PATH_PATTERN), STATUS_OK)
        .when(size(fields) == 0, "blank")
        .when(size(fields) < 3, "short")
        .when(
            try_parse_integer(fields[0]).isNull()
            | try_parse_integer(fields[1]).isNull(),
            "bad_id",
        )
        .when(try_parse_double(fields[2]).isNull(), "bad_rating")
        .otherwise(STATUS_OK)
    )
    typed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(filter_valid_lines(lines, status), fields=fields),
        user_id=expr("try_cast(fields[0] AS bigint)"),
        movie_id=expr("try_cast(fields[1] AS bigint)"),
        rating=expr("try_cast(fields[2] AS double)"),
        rated_second=try_parse_integer(get("fields", 3)),
    )
    return ParseResult(typed_df.drop("fields"), filter_invalid_lines(lines, status))


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return rows with non-null ids and a finite rating, without deduplicating or checking the rating range."""
    return ratings.filter("user_id IS NOT NULL AND movie_id IS NOT NULL").filter(
        is_finite("rating")
    )
