"""Table profiling: schema and null counts, column statistics, class balance and correlations."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    inline,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    try_divide,
)
from pyspark.sql.types import NumericType

from landreel.functions.numbers import finite_or_null, floor_to_multiple, is_finite
from landreel.operators.ranking import with_share
from landreel.runtime import materialize, materialize_with_metrics

DEFAULT_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _aggregate_to_rows(df: DataFrame, summary_exprs: list[Column]) -> DataFrame:
    """Compute structs of aggregates in a single scan and return one row per struct."""
    return df.agg(array(*summary_exprs).alias("summaries")).select(inline("summaries"))


def _column_profile_exprs(df: DataFrame) -> list[Column]:
    return [
        struct(
            lit(position).alias("position"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("n_rows"),
            count_if(isnull(name)).alias("n_nulls"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    ]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type and null count, along with the table's row count."""
    return _aggregate_to_rows(df, _column_profile_exprs(df))


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``key``, with their ``position`` and the total row count in ``table_rows``."""
    record = struct(key, *[name for name in df.columns if name != key])
    head_df = (
        df.orderBy(key).limit(n).agg(sort_array(collect_list(record)).alias("first"))
    )
    return head_df.select(posexplode("first")).select(
        (col("pos") + 1).alias("position"),
        "col.*",
        df.select(count("*")).scalar().alias("table_rows"),
    )


def _prepare_numeric_summaries(
    df: DataFrame, columns: Sequence[str] | None
) -> tuple[DataFrame, list[Column]]:
    """Return ``df`` with a finite-or-null copy of each column added, and a summary expression for each."""
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    finite_cols = {
        f"_finite_{i}": finite_or_null(col(name).cast("double"))
        for i, name in enumerate(columns)
    }
    summary_exprs = [
        expr(f"""struct(string(X'{name.encode().hex()}') AS column_name,
                       count({finite_col}) AS n_values, count(*) - count({finite_col}) AS n_missing,
                       avg({finite_col}) AS mean, stddev_samp({finite_col}) AS stddev,
                       min({finite_col}) AS minimum, max({finite_col}) AS maximum)""")
        for name, finite_col in zip(columns, finite_cols, strict=True)
    ]
    return df.withColumns(finite_cols), summary_exprs


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count, missing count, mean, sample standard deviation, min and max of numeric columns.

    Non-finite values are treated as missing.
    """
    return _aggregate_to_rows(*_prepare_numeric_summaries(df, columns))


def profile_and_describe(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute ``profile_columns`` and ``describe`` in a single scan."""
    finite_df, summary_exprs = _prepare_numeric_summaries(df, None)
    combined_df = materialize(
        finite_df.agg(
            array(*_column_profile_exprs(df)).alias("shape"),
            array(*summary_exprs).alias("values"),
        )
    )
    return combined_df.select(inline("shape")), combined_df.select(inline("values"))


def class_means(df: DataFrame, label: str, measures: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and the mean of each measure's finite values per ``label`` value, including null.

    This is a plain aggregation, so it also works on streaming DataFrames.
    """
    mean_exprs = [avg(finite_or_null(name)).alias(f"mean_{name}") for name in measures]
    return df.groupBy(label).agg(count("*").alias("n_rows"), *mean_exprs)


def with_class_shares(class_means_df: DataFrame) -> DataFrame:
    """Add each class's ``share`` of all rows to the result of ``class_means``."""
    label_col, count_col, *mean_cols = class_means_df.columns
    return with_share(class_means_df, count_col).select(
        label_col, count_col, "share", *mean_cols
    )


def class_profile(df: DataFrame, label: str, measures: Sequence[str]) -> DataFrame:
    """Return the row count, share and measure means of each class."""
    return with_class_shares(class_means(df, label, measures))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``column_name`` and distinct ``value`` (cast to string), including null."""
    strings_df = df.select(*[col(name).cast("string") for name in columns])
    unpivoted_df = strings_df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(count("*").alias("n_rows"))


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` with each value's ``share`` of all rows."""
    counts_df, metrics = materialize_with_metrics(
        value_counts(df, columns), n_rows=F.sum("n_rows") / len(columns)
    )
    return counts_df.withColumn(
        "share", col("n_rows") / lit(metrics["n_rows"]).cast("double")
    )


def approximate_quantiles(
    df: DataFrame,
    by: str,
    measures: Sequence[str],
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles of each measure's finite values per group, using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    sketches = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("n_values"),
            percentile_approx(name, fractions, int(1 / rank_error)).alias("estimate"),
        )
        for name in measures
    ]
    percentile_estimates = arrays_zip(
        lit(list(percentiles)).alias("percent"), "estimate"
    )
    return (
        df.select(by, *[finite_or_null(name).alias(name) for name in measures])
        .groupBy(by)
        .agg(array(*sketches).alias("sketches"))
        .select(by, inline("sketches"))
        .select(by, "measure", "n_values", inline(percentile_estimates))
        .select(by, "measure", "percent", "n_values", "estimate")
    )


def correlations(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Compute the Pearson correlation of each pair of columns, over the rows where both are finite."""
    pairs = list(combinations(sorted(columns), 2))
    finite_df = df.select(
        [finite_or_null(columns[name].cast("double")).alias(name) for name in columns]
    )
    # An all-null row affects no statistic, but guarantees a result row per pair even if the input is empty.
    null_row_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        *["double(NULL)"] * len(columns)
    )
    stack_args = ", ".join(
        f"{i}, nvl2(`{b}`, `{a}`, NULL), nvl2(`{a}`, `{b}`, NULL)"
        for i, (a, b) in enumerate(pairs)
    )
    # Detect constant columns with min/max, since rounding can give equal values a variance above 0.
    correlation = """CASE WHEN min(x) < max(x) AND min(y) < max(y)
                     THEN try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) END"""
    pair_names = get(lit([list(pair) for pair in pairs]), "pair")
    return (
        finite_df.union(null_row_df)
        .selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)")
        .groupBy("pair")
        .agg(count("x").alias("n_rows"), expr(correlation).alias("correlation"))
        .select(
            pair_names[0].alias("column_a"),
            pair_names[1].alias("column_b"),
            "n_rows",
            "correlation",
        )
    )


def prevalence(labelled_df: DataFrame, label: str, by: str = "split") -> DataFrame:
    """Compute the positive rate of a 0/1 ``label`` per value of ``by``, plus an overall ``'all'`` row."""
    return (
        labelled_df.rollup(by)
        .agg(
            count("*").alias("n_rows"),
            F.sum(label).alias("n_changed"),
            avg(label).alias("prevalence"),
        )
        .fillna("all", [by])
    )


def rate_by_band(
    labelled_df: DataFrame, label: str, measure: str, band_width: float, by: str
) -> DataFrame:
    """Compute the positive rate of a 0/1 ``label`` per group and ``measure`` band, and its lift over the overall rate."""
    band = floor_to_multiple(col(measure), band_width).alias("band_start")
    counts_df, metrics = materialize_with_metrics(
        labelled_df.filter(is_finite(measure))
        .groupBy(by, band)
        .agg(count("*").alias("n_cells"), F.sum(label).alias("n_changed")),
        rate=F.sum("n_changed") / F.sum("n_cells"),
    )
    rate = col("n_changed") / col("n_cells")
    lift = try_divide(rate, lit(metrics["rate"]).cast("double"))
    return counts_df.withColumns({"change_rate": rate, "lift": lift})
