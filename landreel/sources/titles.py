"""Parser for the movie catalogue: ``id|title|...`` lines in mixed encodings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    decode,
    expr,
    get,
    max_by,
    regexp_replace,
    split,
)

from landreel.functions.text import (
    try_parse_integer,
    trimmed,
    with_columns_evaluated_once,
)
from landreel.sources.lines import ParseResult


def parse_title_lines(lines: DataFrame) -> ParseResult:
    """Parse ``movie_id`` and ``title``. Invalid lines get the status ``short`` or ``bad_id``.

    The catalogue mixes encodings, so all non-ASCII bytes are dropped. Decoding as Latin-1 first
    maps each byte to one character and cannot fail. ``line`` is kept as binary.
    """
    raw_df = lines.withColumn("line", col("line").cast("binary"))
    ascii_text = regexp_replace(decode("line", "ISO-8859-1"), r"[^\x00-\x7F]", "")
    split_df = with_columns_evaluated_once(raw_df, fields=split(ascii_text, r"\|", 3))
    typed_df = with_columns_evaluated_once(
        split_df,
        movie_id=try_parse_integer(trimmed(get("fields", 0))),
        title=get("fields", 1),
    )
    is_valid = expr("movie_id IS NOT NULL AND title IS NOT NULL")
    return ParseResult(
        typed_df.filter(is_valid).drop("fields"),
        typed_df.filter(~is_valid).selectExpr(
            *lines.columns, "nvl2(title, 'bad_id', 'short') AS status"
        ),
    )


def get_latest_titles(titles: DataFrame) -> DataFrame:
    """Deduplicate by movie, keeping the ``title`` of its last valid line and counting its ``listings``."""
    return titles.groupBy("movie_id").agg(
        max_by("title", "line_no").alias("title"), count("*").alias("listings")
    )


def parse_movie_titles(lines: DataFrame) -> DataFrame:
    """Parse catalogue lines into one ``movie_id`` and ``title`` row per movie."""
    return get_latest_titles(parse_title_lines(lines).sound).drop("listings")
