"""Ranks, running totals and shares within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
    try_divide,
)

from landreel.runtime import materialize, materialize_with_metrics, task_count


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in each task before the shuffle, so a large group is never shuffled in full.
    """
    ranked_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked_df.filter(col("rank") <= k)


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    work: float = 0,
) -> DataFrame:
    """Add a running total ``<value>_so_far`` (including the current row) and ``<value>_total`` per group.

    A window over a whole group would run in one task. Instead the rows are split into equal-sized range
    partitions; each is summed independently and offset by the total of the preceding partitions.
    ``order_by`` must be unique within a group. If ``work`` (the workload, measured in narrow rows) is
    given, the partition count scales to keep partitions small, and each is summed in its own task.
    """
    num_partitions = task_count(df.sparkSession, work)
    range_partitioned_df = df.repartitionByRange(num_partitions, *by, *order_by)
    # Range bounds come from a sample, so materialize the partitions before reading them twice.
    partitioned_df = materialize(
        range_partitioned_df.withColumn("_slice", spark_partition_id())
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*by, "_slice")
        .agg(*[F.sum(value_col).alias(f"_{value_col}") for value_col in value_cols])
        .select(
            *by,
            "_slice",
            lit(True).alias("_opening"),
            *[
                F.sum(f"_{value_col}").over(preceding_window).alias(value_col)
                for value_col in value_cols
            ],
            *[
                F.sum(f"_{value_col}").over(group_window).alias(f"{value_col}_total")
                for value_col in value_cols
            ],
        )
    )
    # An offset row sorted first in each partition supplies these totals, which avoids a join.
    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(desc("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_exprs = [
        F.sum(input_col).over(running_window).alias(output_col)
        for value_col in value_cols
        for input_col, output_col in (
            (value_col, f"{value_col}_so_far"),
            (f"{value_col}_total", f"{value_col}_total"),
        )
    ]
    combined_df = partitioned_df.unionByName(offsets_df, allowMissingColumns=True)
    repartitioned_df = (
        combined_df.repartitionById(num_partitions, "_slice") if work else combined_df
    )
    totals_df = repartitioned_df.select(*df.columns, *total_exprs, "_opening")
    return totals_df.filter("_opening IS NULL").drop("_opening")


def with_rank(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the ``group_size``."""
    ones_df = df.withColumn("_one", lit(1))
    renames = {"_one_so_far": "rank", "_one_total": "group_size"}
    return (
        with_running_totals(ones_df, by, order_by, ["_one"])
        .drop("_one")
        .withColumnsRenamed(renames)
    )


def with_share(
    counts_df: DataFrame, count_col: str, by: Sequence[str] = (), name: str = "share"
) -> DataFrame:
    """Add each aggregated row's share of the group or overall ``count_col`` total; null if the total is 0."""
    if by:
        total = F.sum(count_col).over(Window.partitionBy(*by))
    else:
        counts_df, metrics = materialize_with_metrics(counts_df, total=F.sum(count_col))
        total = lit(metrics["total"]).cast("double")
    return counts_df.withColumn(name, try_divide(col(count_col), total))
