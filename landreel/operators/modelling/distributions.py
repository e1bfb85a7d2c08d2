"""Histograms, calibration curves and kernel density estimates for predicted probabilities.

The input has a ``score`` between 0 and 1 and the ``group_cols``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from landreel.operators.joins import Lookup
from landreel.runtime import spread

NEGLIGIBLE_DENSITY = 1e-9
# Kernels are truncated at this value, which is below the floating-point precision of any retained density.
_KERNEL_FLOOR = NEGLIGIBLE_DENSITY * 1e-16


def _score_bin(n_bins: int) -> Column:
    return expr(f"int(least(floor({n_bins} * score), {n_bins - 1})) AS bin")


def histogram(
    scored_df: DataFrame, group_cols: Sequence[str], n_bins: int = 20
) -> DataFrame:
    """Compute ``n_rows`` and ``density`` per equal-width ``bin``, including empty bins."""
    return (
        scored_df.groupBy(*group_cols, _score_bin(n_bins))
        .count()
        .groupBy(*group_cols)
        .agg(
            expr("map_from_entries(collect_list(struct(bin, count))) AS counts"),
            F.sum("count").alias("total"),
        )
        .withColumn("bin", expr(f"explode(sequence(0, {n_bins - 1}))"))
        .withColumn("n_rows", expr("coalesce(counts[bin], 0)"))
        .selectExpr(
            *group_cols, "bin", "n_rows", f"{n_bins} * n_rows / total AS density"
        )
    )


def calibration_curve(
    scored_df: DataFrame, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean score, observed rate of the 0/1 ``label`` and Brier score per non-empty ``bin``."""
    return scored_df.groupBy(*group_cols, _score_bin(n_bins)).agg(
        count("*").alias("n_rows"),
        avg("score").alias("mean_score"),
        avg("label").alias("change_rate"),
        expr("avg((score - label) * (score - label)) AS brier"),
    )


def kernel_density(
    scored_df: DataFrame, group_cols: Sequence[str], n_points: int = 100
) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` on an evenly spaced grid, with ``bandwidth`` from Scott's rule.

    Each distinct score is evaluated only at grid points within its truncation radius, so the work per score
    shrinks with the bandwidth as the data grows. Groups with a single distinct score are omitted.
    """
    kernel_lookup = Lookup.of(
        scored_df.groupBy(*group_cols)
        .agg(
            count("*").alias("n"),
            expr(
                "if(min(score) < max(score), stddev_samp(score), 0) * pow(count(*), -0.2D) AS bandwidth"
            ),
        )
        .filter("bandwidth > 0")
        .withColumn(
            "reach",
            expr(
                f"bandwidth * sqrt(-2 * (ln(bandwidth) + {math.log(_KERNEL_FLOOR)}D))"
            ),
        )
    )
    last_index = n_points - 1
    points_in_radius = f"""sequence(int(greatest(floor((score - reach) * {last_index}), 0)),
                                int(least(ceil((score + reach) * {last_index}), {last_index})))"""
    score_counts_df = spread(scored_df.groupBy(*group_cols, "score").count(), "score")
    exploded_df = kernel_lookup.onto(score_counts_df, group_cols).withColumn(
        "point", expr(f"explode({points_in_radius})")
    )
    kernel_sums_df = (
        exploded_df.withColumn("z", expr(f"(point / {last_index} - score) / bandwidth"))
        .groupBy(*group_cols, "point")
        .agg(expr("sum(count * exp(-z * z / 2)) AS mass"))
    )
    density = f"mass / (n * bandwidth * {math.sqrt(2 * math.pi)}D)"
    return (
        kernel_lookup.rows.withColumn(
            "point", expr(f"explode(sequence(0, {last_index}))")
        )
        .join(kernel_sums_df, [*group_cols, "point"], "left")
        .selectExpr(
            *group_cols,
            "point",
            f"point / {last_index} AS position",
            "bandwidth",
            f"if({density} >= {NEGLIGIBLE_DENSITY}, {density}, 0) AS density",
        )
    )
