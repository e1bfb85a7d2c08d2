"""Strict parsing of text fields.

Spark's casts accept values that are invalid in a data file (``NaN``, ``4f``, control characters), so
text is validated against a regex before it is cast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    inline,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from landreel.functions.numbers import finite_or_null

BLANK_CHARS = " \t"
PADDING_PATTERN = r"[ \t]*+"
BLANKS_PATTERN = r"[ \t]++"
# At most 18 digits, so that every integer fits a bigint.
INTEGER = r"[+-]?+[0-9]{1,18}+"
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
# Common number formats with bounded digit counts, so a match is known to be finite without a cast.
PLAIN_NUMBER_PATTERN = r"[+-]?+[0-9]{1,99}+(?:\.[0-9]*+)?+(?:[eE][+-]?+[0-9]{1,2}+)?+"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing spaces and tabs."""
    return btrim(text, lit(BLANK_CHARS))


def words(text: Column | str) -> Column:
    """Split the text into non-empty fields separated by spaces and tabs."""
    return regexp_extract_all(text, lit(r"[^ \t]++"), 0)


def is_full_match(text: Column, pattern: str) -> Column:
    """Return true if the pattern matches the entire text."""
    return text.rlike(rf"\A(?:{pattern})\z")


def try_parse_integer(text: Column) -> Column:
    """Parse the text as a bigint, returning null if it is invalid."""
    return when(is_full_match(text, INTEGER), text.try_cast("bigint"))


def try_parse_double(text: Column) -> Column:
    """Parse the text as a double, returning null if it is invalid or not finite."""
    return finite_or_null(
        when(is_full_match(text, NUMBER_PATTERN), text.try_cast("double"))
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With a plain ``withColumns``, predicate pushdown inlines the expressions into every downstream filter
    that references them. A single-row generator prevents this, as those filters cannot be pushed below it.
    """
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*aliased_columns))))
