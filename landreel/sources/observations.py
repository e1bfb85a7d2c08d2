"""Parsing and schema inference for land observations in unquoted CSV files with a header."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    split,
    stddev_samp,
    transform,
    when,
)

from landreel.functions.text import (
    INTEGER,
    NUMBER_PATTERN,
    PADDING_PATTERN,
    PLAIN_NUMBER_PATTERN,
    try_parse_double,
    is_full_match,
    trimmed,
    with_columns_evaluated_once,
)
from landreel.operators.joins import Lookup
from landreel.runtime import staged
from landreel.sources.lines import (
    STATUS_OK,
    ParseResult,
    filter_valid_lines,
    filter_invalid_lines,
)

Fields = Mapping[str, str]

# Column names and types of an observation file, in file order.
OBSERVATION_FIELDS: Fields = {
    "cell_id": "bigint",
    "x": "double",
    "y": "double",
    "land_cover": "bigint",
    "slope": "double",
    "roads_dist": "double",
    "developped_dist": "double",
    "change": "bigint",
}
NA_VALUE = "NA"
STATUS_HEADER = "header"
# Supported column types, from narrowest to widest.
TYPES = ("bigint", "double", "string")
MAX_TYPE_MISMATCH_RATIO = 0.05


def file_headers(lines: DataFrame) -> DataFrame:
    """Return the ``line_no`` and column ``names`` of the first line for each ``file_name``."""
    return lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no"),
        transform(split(min_by("line", "line_no"), ","), trimmed).alias("names"),
    )


def parse_observation_lines(
    lines: DataFrame, fields: Fields = OBSERVATION_FIELDS
) -> ParseResult:
    """Parse lines into one typed column per declared field, reading empty and ``NA`` values as null.

    Invalid lines get the status ``header``, ``blank``, ``field_count`` or ``bad_value``.
    Any line that starts with the first column's name is treated as a header, which suits streaming input;
    ``parse_observation_files`` also checks the line's position.
    """
    status = _line_status(fields, may_be_header=lit(True))
    return ParseResult(
        _with_typed_columns(filter_valid_lines(lines, status), fields),
        filter_invalid_lines(lines, status),
    )


def parse_observation_files(
    lines: DataFrame, fields: Fields = OBSERVATION_FIELDS
) -> ParseResult:
    """Like ``parse_observation_lines``, but only the first line of a file can be its header."""
    first_lines = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    first_line_flags = Lookup.of(first_lines.selectExpr("line_no", "true AS _first"))
    status = _line_status(fields, col("_first"))
    valid_df = filter_valid_lines(
        first_line_flags.onto(lines, "line_no", "left"), status
    )
    invalid_df = filter_invalid_lines(
        first_line_flags.onto(lines, "line_no", "left"), status
    )
    return ParseResult(
        _with_typed_columns(valid_df.drop("_first"), fields), invalid_df.drop("_first")
    )


def stage_observations(
    lines: DataFrame, fields: Fields, by_header: bool = False
) -> ParseResult:
    """Like ``parse_observation_lines``, but parse once and stage the result as Parquet for multi-pass jobs.

    With ``by_header``, fields are resolved by name from each file's header and are null if absent
    from it. Files may then have any column order and extra columns.
    """
    if by_header:
        validated_df = _validate_lines_by_header(lines, fields)
    else:
        validated_df = with_columns_evaluated_once(
            lines, status=_line_status(fields, lit(True)), _values=col("line")
        )
    staged_df = staged(
        _with_typed_columns(validated_df, fields, "_values").select(
            *lines.columns, "status", *fields
        )
    )
    is_valid = col("status") == STATUS_OK
    return ParseResult(
        staged_df.filter(is_valid).drop("status"),
        staged_df.filter(~is_valid).drop(*fields),
    )


def _validate_lines_by_header(lines: DataFrame, fields: Fields) -> DataFrame:
    """Add each line's ``status`` and a ``_values`` CSV string with only the declared fields, in schema order."""
    field_indices = array(
        *[array_position("names", name).cast("int") - 1 for name in fields]
    )
    headers = file_headers(lines).select(
        "file_name", "line_no", size("names"), field_indices
    )
    headers = Lookup.of(headers.toDF("file_name", "_header_no", "_width", "_places"))
    split_df = with_columns_evaluated_once(
        headers.onto(lines, "file_name"), _parts=split("line", ",")
    )
    aligned_df = with_columns_evaluated_once(
        split_df,
        _values=expr("array_join(transform(_places, at -> get(_parts, at)), ',', '')"),
    )
    status = (
        when(expr("line_no = _header_no"), STATUS_HEADER)
        .when(is_full_match(col("line"), PADDING_PATTERN), "blank")
        .when(expr("size(_parts) != _width"), "field_count")
        .otherwise(_line_status(fields, lit(True), "_values"))
    )
    return with_columns_evaluated_once(aligned_df, status=status)


def _line_pattern(fields: Fields, number_pattern: str) -> str:
    patterns_by_type = dict(
        zip(TYPES, (INTEGER, number_pattern, "[^,]++"), strict=True)
    )
    return ",".join(
        f"{PADDING_PATTERN}(?:{patterns_by_type[data_type]}|{NA_VALUE})?+{PADDING_PATTERN}"
        for data_type in fields.values()
    )


def _line_status(
    fields: Fields, may_be_header: Column, line_col: str = "line"
) -> Column:
    line = col(line_col)
    parts = split(line_col, ",")
    matches_header = line.rlike(
        rf"\A{PADDING_PATTERN}{re.escape(next(iter(fields)))}{PADDING_PATTERN}(?:,|\z)"
    )
    infinity_checks = (
        expr(
            f"abs(try_cast(split_part({line_col}, ',', {position}) AS double)) = double('inf')"
        )
        for position, data_type in enumerate(fields.values(), 1)
        if data_type == "double"
    )
    return (
        when(may_be_header & matches_header, STATUS_HEADER)
        .when(is_full_match(line, PADDING_PATTERN), "blank")
        .when(
            is_full_match(line, _line_pattern(fields, PLAIN_NUMBER_PATTERN)), STATUS_OK
        )
        .when(size(parts) != len(fields), "field_count")
        .when(
            reduce(
                or_,
                infinity_checks,
                ~is_full_match(line, _line_pattern(fields, NUMBER_PATTERN)),
            ),
            "bad_value",
        )
        .otherwise(STATUS_OK)
    )


def _with_typed_columns(
    lines: DataFrame, fields: Fields, line_col: str = "line"
) -> DataFrame:
    def parse_field(index: int, data_type: str) -> Column:
        # Numeric casts ignore surrounding whitespace, so only strings need the slower trim that also strips tabs.
        text = (
            rf"btrim(get(_fields, {index}), ' \t')"
            if data_type == "string"
            else f"trim(get(_fields, {index}))"
        )
        return expr(
            f"if({text} IN ('', '{NA_VALUE}'), NULL, try_cast({text} AS {data_type}))"
        )

    typed_cols = {
        name: parse_field(index, data_type)
        for index, (name, data_type) in enumerate(fields.items())
    }
    return with_columns_evaluated_once(
        with_columns_evaluated_once(lines, _fields=split(line_col, ",")), **typed_cols
    ).drop("_fields")


def header_differences(
    lines: DataFrame, fields: Fields = OBSERVATION_FIELDS
) -> DataFrame:
    """Return one row per file and position where the header differs from the declared column names."""
    name_pairs = arrays_zip(
        lit(list(fields)).alias("expected"), col("names").alias("found")
    )
    return (
        file_headers(lines)
        .select("file_name", posexplode(name_pairs))
        .selectExpr("file_name", "pos + 1 AS position", "col.expected", "col.found")
        .filter("expected IS DISTINCT FROM found")
    )


def absent_columns(lines: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return ``file_name`` and ``column_name`` for each required column missing from a file's header."""
    missing_cols = array_except(lit(list(required_cols)), "names")
    return file_headers(lines).select(
        "file_name", explode(missing_cols).alias("column_name")
    )


def _type_index(text: Column) -> Column:
    """Return the index in ``TYPES`` of the narrowest type that fits a value, or null if the value is missing."""
    return (
        when(is_full_match(text, f"{PADDING_PATTERN}{INTEGER}{PADDING_PATTERN}"), 0)
        .when(
            is_full_match(
                text, f"{PADDING_PATTERN}{PLAIN_NUMBER_PATTERN}{PADDING_PATTERN}"
            ),
            1,
        )
        .when(try_parse_double(trimmed(text)).isNotNull(), 1)
        .when(~trimmed(text).isin("", NA_VALUE), 2)
    )


def _explode_data_fields(lines: DataFrame, headers: Lookup) -> DataFrame:
    """Explode data lines into ``pos`` and ``col``, skipping lines whose field count differs from the header's."""
    joined_df = headers.renamed("file_name", "header_no", "names").onto(
        lines, "file_name"
    )
    split_df = with_columns_evaluated_once(joined_df, fields=split("line", ","))
    data_rows = split_df.filter("line_no != header_no AND size(fields) = size(names)")
    return data_rows.select("file_name", "names", posexplode("fields"))


def profile_named_columns(lines: DataFrame) -> DataFrame:
    """Profile columns by name across files: inferred type, row, null and type mismatch counts, and numeric statistics.

    The inferred type is the narrowest that fits nearly all values, so a few malformed values do not widen it to string.
    """
    fields_df = _explode_data_fields(lines, Lookup.of(file_headers(lines))).filter(
        "array_position(names, names[pos]) = pos + 1"
    )
    typed_df = with_columns_evaluated_once(
        fields_df.selectExpr("names[pos] AS column_name", "col"),
        kind=_type_index(col("col")),
    )
    numeric_value = expr("if(kind < 2, try_cast(col AS double), NULL)")
    column_stats = typed_df.groupBy("column_name").agg(
        expr("count(*) AS n_rows"),
        expr("count(*) - count(kind) AS n_missing"),
        expr("array(count_if(kind > 0), count_if(kind > 1), 0) AS misfits"),
        avg(numeric_value).alias("mean"),
        stddev_samp(numeric_value).alias("stddev"),
        F.min(numeric_value).alias("minimum"),
        F.max(numeric_value).alias("maximum"),
    )
    type_index = expr(
        f"size(filter(misfits, count -> count > {MAX_TYPE_MISMATCH_RATIO} * (n_rows - n_missing)))"
    )
    inferred_cols = {
        "data_type": get(lit(list(TYPES)), type_index),
        "n_misfits": get("misfits", type_index),
    }
    return column_stats.withColumns(inferred_cols).drop("misfits")


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's schema: column names, the narrowest type that fits every value, and row and null counts.

    Only lines after the header that have the same field count as the header are treated as data rows.
    """
    headers = Lookup.of(file_headers(lines))
    column_stats = (
        _explode_data_fields(lines, headers)
        .withColumn("type_index", _type_index(col("col")))
        .groupBy("file_name", "pos")
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull("type_index")).alias("n_missing"),
            F.max("type_index").alias("widest"),
        )
    )
    return (
        headers.rows.select("file_name", posexplode("names"))
        .join(column_stats, ["file_name", "pos"], "left")
        .select(
            "file_name",
            (col("pos") + 1).alias("position"),
            col("col").alias("column_name"),
            coalesce(get(lit(list(TYPES)), "widest"), lit("string")).alias("data_type"),
            "n_rows",
            "n_missing",
        )
        .fillna(0, ["n_rows", "n_missing"])
    )
