"""Exact ranking metrics for binary classifiers: ROC, AUC, average precision and cutoffs.

The input has a 0/1 ``label``, a ``score`` and any ``group_cols``. Scores are not binned, tied
scores share a threshold, and no group is ever sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, sqrt

from landreel.operators.joins import Lookup
from landreel.operators.ranking import with_running_totals, with_rank

Z_95 = 1.96

# DeLong placement values: the fraction of negatives below a positive, and of positives above a negative.
_POSITIVE_PLACEMENT = (
    "try_divide(negatives_total - negatives_so_far + negatives / 2, negatives_total)"
)
_NEGATIVE_PLACEMENT = "try_divide(positives_so_far - positives / 2, positives_total)"


def score_counts(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the ``positives`` and ``negatives`` at each distinct score."""
    return scored_df.groupBy(*group_cols, "score").agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    )


def threshold_counts(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``score_counts`` with cumulative counts, treating each score as a threshold.

    ``point`` numbers the thresholds in descending order. ``positives_so_far`` and ``negatives_so_far``
    count the rows at or above the threshold, out of ``positives_total`` and ``negatives_total``.
    """
    counts_df = score_counts(scored_df, group_cols).withColumn("points", lit(1))
    totals_df = with_running_totals(
        counts_df, group_cols, [desc("score")], ["positives", "negatives", "points"]
    )
    return totals_df.withColumnRenamed("points_so_far", "point").drop(
        "points", "points_total"
    )


def area_under_roc() -> Column:
    """Return an aggregate expression that computes the ROC AUC from ``threshold_counts``."""
    return expr(f"try_divide(sum(positives * {_POSITIVE_PLACEMENT}), sum(positives))")


def roc_points(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Convert ``threshold_counts`` to ROC curve points, adding the origin as point 0."""
    with_origin_df = counts_df.withColumn(
        "flags", expr("explode(if(point = 1, array(0, 1), array(1)))")
    )
    return with_origin_df.selectExpr(
        *group_cols,
        "point * flags AS point",
        "if(flags = 1, score, NULL) AS threshold",
        "try_divide(negatives_so_far * flags, negatives_total) AS fpr",
        "try_divide(positives_so_far * flags, positives_total) AS tpr",
    )


def roc_curve(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``point``, ``threshold``, ``fpr`` and ``tpr``. A rate is null if the group lacks that class."""
    return roc_points(threshold_counts(scored_df, group_cols), group_cols)


def roc_auc(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``positives``, ``negatives`` and ``auc``. The AUC is null unless both classes are present."""
    class_counts = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    return (
        threshold_counts(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(*class_counts, area_under_roc().alias("auc"))
    )


def _variance_of_mean(freq: str, value: str) -> Column:
    """Return the sample variance of ``value`` divided by the sample size, with frequency weights ``freq``."""
    sum_sq_dev = (
        f"sum({freq} * pow({value}, 2)) - pow(sum({freq} * {value}), 2) / sum({freq})"
    )
    has_variance = f"min({value}) FILTER (WHERE {freq} > 0) < max({value}) FILTER (WHERE {freq} > 0)"
    return expr(
        f"if({has_variance}, greatest({sum_sq_dev}, 0), 0) / (sum({freq}) - 1) / sum({freq})"
    )


def auc_interval(
    scored_df: DataFrame, group_cols: Sequence[str] = (), z: float = Z_95
) -> DataFrame:
    """Compute the AUC with DeLong's standard error and confidence interval.

    Groups with fewer than two rows of either class are omitted.
    """
    variance = _variance_of_mean("positives", _POSITIVE_PLACEMENT)
    variance += _variance_of_mean("negatives", _NEGATIVE_PLACEMENT)
    return (
        threshold_counts(scored_df, group_cols)
        .filter("positives_total > 1 AND negatives_total > 1")
        .groupBy(*group_cols)
        .agg(area_under_roc().alias("auc"), sqrt(variance).alias("std_error"))
        .filter("auc IS NOT NULL")
        .withColumn("auc_low", expr(f"greatest(auc - {z} * std_error, 0)"))
        .withColumn("auc_high", expr(f"least(auc + {z} * std_error, 1)"))
    )


def approximate_auc_by_group(
    scored_df: DataFrame, group_cols: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Compute ``n_rows`` and ``auc_estimate`` in one pass, without sorting or shuffling the raw scores.

    Each class's scores are summarised by evenly spaced quantiles from a sketch. The AUC error is bounded
    by the error in the two CDFs, so ``max_error`` also holds for tied or tightly clustered scores.
    """
    n_quantiles = round(2 / max_error)
    percentiles = ", ".join(f"{(i + 0.5) / n_quantiles}D" for i in range(n_quantiles))
    quantiles_df = scored_df.groupBy(*group_cols, "label").agg(
        count("*").alias("n"),
        expr(
            f"percentile_approx(score, array({percentiles}), {4 * n_quantiles}) AS scores"
        ),
    )
    points_df = quantiles_df.selectExpr(
        *group_cols, "label", "n", "posexplode(scores) AS (pos, score)"
    )
    score_window = Window.partitionBy(*group_cols).orderBy("score")
    negatives = count_if(col("label") == 0)
    negatives_below = (
        negatives.over(score_window)
        - negatives.over(score_window.rangeBetween(0, 0)) / 2
    )
    return (
        points_df.withColumn("beaten", negatives_below)
        .groupBy(*group_cols)
        .agg(
            expr("sum(if(pos = 0, n, 0)) AS n_rows"),
            expr(
                f"if(min(label) < max(label), sum(label * beaten) / {n_quantiles**2}, NULL) AS auc_estimate"
            ),
        )
    )


def average_precision(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``prevalence``, uninterpolated ``average_precision`` and the ``best_f1`` over all thresholds."""
    predicted_positives = "(positives_so_far + negatives_so_far)"
    precision = f"(positives_so_far / {predicted_positives})"
    f1 = f"2 * positives_so_far / ({predicted_positives} + nullif(positives_total, 0))"
    return (
        threshold_counts(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            expr("sum(positives) / sum(positives + negatives) AS prevalence"),
            expr(
                f"try_divide(sum(positives * {precision}), sum(positives)) AS average_precision"
            ),
            expr(f"max({f1}) AS best_f1"),
        )
    )


def choose_cutoffs(train: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one ``cutoff`` per ``rule`` for each group that has both classes.

    The rules are ``half`` (0.5), the training ``prevalence``, and ``youden``: the score that maximises
    Youden's J (TPR - FPR). J is scaled to an integer for exact comparison, and ties go to the higher score.
    """
    scaled_youden_j = """positives_so_far::decimal(18, 0) * negatives_total::decimal(18, 0)
           - negatives_so_far::decimal(18, 0) * positives_total::decimal(18, 0)"""
    return (
        threshold_counts(train, group_cols)
        .filter("positives_total > 0 AND negatives_total > 0")
        .groupBy(*group_cols)
        .agg(
            lit(0.5).alias("half"),
            expr("sum(positives) / sum(positives + negatives) AS prevalence"),
            expr(f"max(struct({scaled_youden_j} AS gap, score)).score AS youden"),
        )
        .unpivot(list(group_cols), ["half", "prevalence", "youden"], "rule", "cutoff")
    )


def confusion_matrix_at_cutoffs(
    test: DataFrame, cutoffs_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``tp``, ``fp``, ``fn`` and ``tn`` counts on ``test`` to each row of ``cutoffs_df``."""
    cutoff_lookup = Lookup.of(cutoffs_df)
    conditions = {
        "tp": "score >= cutoff AND label = 1",
        "fp": "score >= cutoff AND label = 0",
        "fn": "score < cutoff AND label = 1",
        "tn": "score < cutoff AND label = 0",
    }
    # Union the cutoffs back in so that those with no matching test rows get zero counts.
    return (
        cutoff_lookup.onto(test, group_cols)
        .unionByName(cutoff_lookup.rows, allowMissingColumns=True)
        .groupBy(*cutoffs_df.columns)
        .agg(
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ]
        )
    )


def flag_top_fraction(
    scored_df: DataFrame, group_cols: Sequence[str], key_col: str, one_in: int = 10
) -> DataFrame:
    """Return the top ``1 / one_in`` of the keys in each group, rounding the count up.

    Keys are ranked by their maximum ``score``, with ties going to the lower key. The output includes ``rank``.
    """
    max_scores_df = scored_df.groupBy(*group_cols, key_col).agg(
        F.max("score").alias("score")
    )
    ranked_df = with_rank(max_scores_df, group_cols, [desc("score"), key_col])
    return ranked_df.filter((col("rank") - 1) * one_in < col("group_size")).drop(
        "group_size"
    )
