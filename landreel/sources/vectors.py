"""Labelled sparse vectors in the LIBSVM text format: ``label index:value index:value ...``."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    inline_outer,
    split,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StructType

from landreel.functions.text import (
    BLANKS_PATTERN,
    INTEGER,
    NUMBER_PATTERN,
    is_full_match,
    trimmed,
    with_columns_evaluated_once,
)
from landreel.runtime import materialize
from landreel.sources.lines import STATUS_OK, ParseResult

MAX_INDEX = 2**31 - 1
# Statuses of lines that the format allows but that contain no vector.
IGNORABLE_STATUSES = ("blank", "comment")

_LINE_PATTERN = rf"{NUMBER_PATTERN}(?:{BLANKS_PATTERN}{INTEGER}:{NUMBER_PATTERN})*+"


def parse_vector_lines(lines: DataFrame) -> ParseResult:
    """Parse each line into a ``label`` and the arrays ``slots`` (zero-based indices) and ``values``.

    Invalid lines get the status ``blank``, ``comment``, ``malformed``, ``bad_value`` or
    ``bad_index``, whereas Spark's built-in LIBSVM reader would fail on the first bad record.
    Validation costs as much as parsing, so both are done in one pass and materialized.
    """
    text = col("_text")
    tokens = when(
        is_full_match(text, _LINE_PATTERN),
        split(text, r"[ \t:]++").cast("array<double>"),
    )
    tokenized_df = with_columns_evaluated_once(
        with_columns_evaluated_once(lines, _text=trimmed("line")), _numbers=tokens
    )
    entries_df = with_columns_evaluated_once(
        tokenized_df, _indices=expr("filter(_numbers, (number, at) -> at % 2 = 1)")
    )
    status = expr(f"""CASE WHEN _text = '' THEN 'blank'
                 WHEN startswith(_text, '#') THEN 'comment'
                 WHEN _numbers IS NULL THEN 'malformed'
                 WHEN greatest(array_max(_numbers), -array_min(_numbers)) = double('inf')
                     THEN 'bad_value'
                 WHEN array_min(_indices) < 1 OR array_max(_indices) > {MAX_INDEX}
                     OR _indices != sort_array(array_distinct(_indices)) THEN 'bad_index'
                 ELSE '{STATUS_OK}' END""")
    status_df = materialize(
        with_columns_evaluated_once(entries_df, status=status).drop("_text")
    )
    valid_df = status_df.filter(col("status") == STATUS_OK).selectExpr(
        *lines.columns,
        "_numbers[0] AS label",
        "transform(_indices, index -> int(index - 1)) AS slots",
        "filter(_numbers, (number, at) -> at > 0 AND at % 2 = 0) AS `values`",
    )
    return ParseResult(
        valid_df,
        status_df.filter(col("status") != STATUS_OK).select(*lines.columns, "status"),
    )


def infer_vector_width(entries: DataFrame) -> int:
    """Return the vector size needed to hold every index in ``slots``, or 0 if there are none."""
    return entries.selectExpr("coalesce(max(array_max(slots)) + 1, 0)").first()[0]


def with_sparse_vectors(entries: DataFrame, width: int) -> DataFrame:
    """Replace ``slots`` and ``values`` with a ``features`` column of MLlib sparse vectors.

    Spark SQL cannot cast to ``VectorUDT``, so the equivalent struct goes through an identity ``mapInArrow``.
    """
    passthrough_df = entries.drop("slots", "values")
    vector_struct_expr = (
        f"struct(0Y AS type, {width} AS size, slots AS indices, `values`) AS features"
    )
    schema = StructType(list(passthrough_df.schema)).add("features", VectorUDT())
    return entries.selectExpr(*passthrough_df.columns, vector_struct_expr).mapInArrow(
        lambda batches: batches, schema
    )


def explode_vector_entries(vectors: DataFrame, column: str = "features") -> DataFrame:
    """Explode sparse vectors into one row per stored entry, with its ``slot``, ``value`` and ``width``.

    An empty vector produces one row with a null ``slot`` and ``value``.
    """
    unwrapped_df = vectors.withColumn(column, unwrap_udt(column))
    entries = arrays_zip(col(f"{column}.indices"), col(f"{column}.values"))
    return unwrapped_df.select(
        "*",
        inline_outer(entries).alias("slot", "value"),
        col(f"{column}.size").alias("width"),
    ).drop(column)
