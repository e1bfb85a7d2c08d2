"""Jobs that train, save and evaluate land change and land value models, and score cells with them."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from landreel.functions.holdout import Holdout
from landreel.functions.numbers import is_finite
from landreel.operators import profiling
from landreel.operators.modelling import curves
from landreel.operators.modelling.autocorrelation import compute_correlogram
from landreel.operators.modelling.comparison import (
    cross_validate_penalty,
    assign_spatial_fold,
)
from landreel.operators.modelling.distributions import histogram
from landreel.operators.modelling.features import FeatureSpace
from landreel.operators.modelling.joint_fit import fit_classifier
from landreel.operators.modelling.linear import (
    DEFAULT_ITERATIONS,
    ElasticNet,
    LinearModel,
    fit_least_squares,
    fit_logistic,
)
from landreel.operators.modelling.nonlinear import Classifier
from landreel.operators.modelling.roles import (
    UNLABELLED,
    Roles,
    get_test_rows,
    get_training_rows,
)
from landreel.operators.modelling.sparse import fit_sparse_logistic
from landreel.plans.loading import check_headers, quarantine_rows
from landreel.runtime import run_concurrently
from landreel.sources.lines import ParseResult
from landreel.sources.observations import (
    STATUS_HEADER,
    OBSERVATION_FIELDS,
    Fields,
    absent_columns,
    profile_named_columns,
    stage_observations,
)
from landreel.sources.tables import InMemoryTable, to_dataframe
from landreel.sources.vectors import IGNORABLE_STATUSES, parse_vector_lines
from landreel.storage.models import (
    load_linear_model,
    save_classifier,
    save_linear_model,
)
from landreel.storage.table import save_table, save_tables

log = logging.getLogger(__name__)

NO_HOLDOUT = Holdout(share=0.0)


@dataclass(frozen=True)
class JobResult:
    """A job's main output table and the number of input rows it quarantined."""

    rows: DataFrame
    n_set_aside: int


def model_land_change(
    lines: DataFrame,
    output: str,
    roles: Roles = Roles(),
    holdout: Holdout = Holdout(),
    fields: Fields = OBSERVATION_FIELDS,
    by_header: bool = False,
) -> JobResult:
    """Parse CSV lines, train a classifier and write its ``assessment`` for the train and test splits.

    The ``fields`` are read by position, or by name if ``by_header`` is set. Also writes
    ``quarantine``, ``header_differences``, a ``profile`` of the valid rows, the ``model``, its
    ``coefficients``, the ``probabilities``, their ``histogram`` and the test ``roc``.
    """
    parsed, _ = run_concurrently(
        lines.sparkSession,
        lambda: stage_observations(lines, fields, by_header),
        lambda: check_headers(lines, output, fields),
    )
    profile_writer = partial(
        write_profile, parsed.sound.select(*fields), f"{output}/profile", roles
    )
    return _train_from_parsed(parsed, output, roles, holdout, profile_writer)


def model_by_header(
    lines: DataFrame, output: str, roles: Roles = Roles(), holdout: Holdout = Holdout()
) -> JobResult:
    """Like ``model_land_change``, but infer the schema so that files may have any columns in any order.

    Only the columns in ``roles`` are validated. The ``profile`` covers every column found,
    and ``absent_columns`` lists the files that are missing a required column.
    """
    spark = lines.sparkSession
    required_columns = [roles.key, *roles.covariates, roles.target]
    column_profile, _ = run_concurrently(
        spark,
        lambda: save_table(profile_named_columns(lines), f"{output}/profile/columns"),
        lambda: quarantine_rows(
            absent_columns(lines, required_columns), f"{output}/absent_columns"
        ),
    )
    inferred_types = (
        column_profile.filter(col("column_name").isin(required_columns))
        .select("column_name", "data_type")
        .collect()
    )
    column_types = {
        **dict(inferred_types),
        **OBSERVATION_FIELDS,
        **dict.fromkeys(roles.continuous, "double"),
    }
    fields = {name: column_types.get(name, "string") for name in required_columns} | {
        roles.target: "bigint"
    }
    parsed = stage_observations(lines, fields, by_header=True)

    def write_class_profile() -> None:
        save_table(
            profiling.class_profile(parsed.sound, roles.target, roles.continuous),
            f"{output}/profile/classes",
        )

    return _train_from_parsed(parsed, output, roles, holdout, write_class_profile)


def _train_from_parsed(
    parsed: ParseResult,
    output: str,
    roles: Roles,
    holdout: Holdout,
    profile_writer: Callable[[], None],
) -> JobResult:
    is_valid = roles.is_complete() & roles.is_labelled() & col(roles.key).isNotNull()
    examples = parsed.requiring(is_valid, "incomplete")
    (_, n_quarantined), assessment, _ = run_concurrently(
        parsed.typed.sparkSession,
        lambda: quarantine_rows(
            examples.rejected(STATUS_HEADER), f"{output}/quarantine"
        ),
        lambda: _fit_and_evaluate(examples.sound, output, roles, holdout),
        profile_writer,
    )
    return JobResult(assessment, n_quarantined)


def write_profile(rows: DataFrame, output: str, roles: Roles = Roles()) -> None:
    """Write the profile tables: ``columns`` (including the row count), ``statistics`` and ``classes``."""
    column_profile, statistics = profiling.profile_and_describe(rows)
    class_profile = profiling.class_profile(rows, roles.target, roles.continuous)
    save_tables(
        {"columns": column_profile, "statistics": statistics, "classes": class_profile},
        output,
    )


def _fit_and_evaluate(
    rows: DataFrame, output: str, roles: Roles, holdout: Holdout
) -> DataFrame:
    spark = rows.sparkSession
    model = train_classifier(rows, output, roles, holdout)
    scores = roles.examples(rows, holdout).select(
        roles.key,
        "split",
        col(roles.target).alias("label"),
        model.probability().alias("score"),
    )
    saved_scores = save_table(scores, f"{output}/probabilities")
    counts = curves.threshold_counts(saved_scores, ["split"])
    assessment = counts.groupBy("split").agg(
        expr("sum(positives + negatives) AS n_rows"),
        expr("sum(positives) / sum(positives + negatives) AS prevalence"),
        curves.area_under_roc().alias("auc"),
    )
    tables = {
        "assessment": assessment,
        "coefficients": model.coefficients(spark),
        "histogram": histogram(saved_scores, ["split"]),
        "roc": curves.roc_points(get_test_rows(counts), []),
    }
    return save_tables(tables, output)["assessment"]


def train_classifier(
    rows: DataFrame, output: str, roles: Roles = Roles(), holdout: Holdout = Holdout()
) -> LinearModel:
    """Fit the default logistic model to the training split and save it as ``model``."""
    model = fit_classifier(get_training_rows(roles.examples(rows, holdout)), roles)
    save_linear_model(rows.sparkSession, model, f"{output}/model")
    return model


def score_cells(
    rows: DataFrame,
    model_path: str,
    output: str,
    roles: Roles = Roles(),
    holdout: Holdout = Holdout(),
) -> JobResult:
    """Score complete rows with a saved model and write ``scores``. Quarantine incomplete rows in ``unscored``."""
    spark = rows.sparkSession
    model = load_linear_model(spark, model_path)
    split = when(roles.is_labelled(), holdout.split(roles.key)).otherwise(UNLABELLED)
    scores = rows.filter(roles.is_complete()).select(
        roles.key, split.alias("split"), model.probability().alias("probability")
    )
    incomplete_rows = roles.select(rows.filter(~roles.is_complete().eqNullSafe(True)))
    saved_scores, (_, n_unscored) = run_concurrently(
        spark,
        lambda: save_table(scores, f"{output}/scores"),
        lambda: quarantine_rows(incomplete_rows, f"{output}/unscored"),
    )
    return JobResult(saved_scores, n_unscored)


def train_value_model(
    rows: DataFrame,
    output: str,
    label: str = "mv",
    penalty: ElasticNet = ElasticNet(),
    max_iter: int = DEFAULT_ITERATIONS,
    roles: Roles = Roles(),
    holdout: Holdout = Holdout(),
) -> LinearModel:
    """Fit the elastic-net regression of ``label`` to the training split and save it as ``model``."""
    roles = replace(roles, target=label)
    train = rows.filter(
        roles.is_complete() & is_finite(label) & ~holdout.is_test(roles.key)
    )
    model = fit_least_squares(train, FeatureSpace.fit(train, roles), penalty, max_iter)
    save_linear_model(rows.sparkSession, model, f"{output}/model")
    return model


def train_elastic_nets(
    spark: SparkSession,
    table: DataFrame | InMemoryTable,
    output: str,
    strengths: Sequence[float] = (0.3, 0.01),
    max_iter: int = DEFAULT_ITERATIONS,
    roles: Roles = Roles(),
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Fit an elastic-net classifier per ``penalty``, save each as ``model-<penalty>`` and return the coefficients."""
    train = get_training_rows(roles.examples(to_dataframe(spark, table), holdout))
    feature_space = FeatureSpace.fit(train, roles)

    def fit_and_save(strength: float) -> DataFrame:
        model = fit_logistic(train, feature_space, ElasticNet(strength), max_iter)
        save_linear_model(spark, model, f"{output}/model-{strength}")
        return model.coefficients(spark).withColumn("penalty", lit(float(strength)))

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *[partial(fit_and_save, strength) for strength in strengths]
        ),
    )


def train_sparse_classifier(
    lines: DataFrame,
    output: str,
    penalty: ElasticNet = ElasticNet(),
    max_iter: int = DEFAULT_ITERATIONS,
) -> JobResult:
    """Parse sparse vector lines, fit the elastic-net classifier and write its coefficients as ``model``."""
    parsed = parse_vector_lines(lines).requiring(
        col("label").isin(0.0, 1.0), "bad_label"
    )
    (_, n_quarantined), model = run_concurrently(
        lines.sparkSession,
        lambda: quarantine_rows(
            parsed.rejected(*IGNORABLE_STATUSES), f"{output}/quarantine"
        ),
        lambda: fit_sparse_logistic(parsed.sound, penalty, max_iter),
    )
    coefficients = model.coefficients.withColumn(
        "objective", lit(model.objective).cast("double")
    )
    return JobResult(save_table(coefficients, f"{output}/model"), n_quarantined)


def tune_penalty(rows: DataFrame, output: str, roles: Roles = Roles()) -> DataFrame:
    """Tune the penalty with spatial block cross-validation and save the refitted best model as ``model``."""
    examples = rows.filter(
        roles.is_complete() & roles.is_labelled() & is_finite("x", "y")
    )
    cv_result = cross_validate_penalty(examples, roles, assign_spatial_fold())
    save_linear_model(rows.sparkSession, cv_result.best_model, f"{output}/model")
    return cv_result.losses


def residual_autocorrelation(rows: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Fit the classifier to cells with valid coordinates and return correlograms of the target and ``residual``.

    Spatial autocorrelation in the residuals suggests a missing covariate. Returns no rows unless both classes occur.
    """
    cells = rows.filter(roles.is_complete() & roles.is_labelled() & is_finite("x", "y"))
    model = fit_classifier(cells, roles)
    residuals = cells.withColumn("residual", col(roles.target) - model.probability())
    return compute_correlogram(residuals, [roles.target, "residual"]).filter(
        lit(model.objective is not None)
    )


def train_challenger_model(
    rows: DataFrame,
    output: str,
    fit_fn: Callable[[DataFrame, Roles], Classifier],
    roles: Roles = Roles(),
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Fit a non-linear ``model``, and write its ``probabilities`` and ``auc`` for both splits."""
    spark = rows.sparkSession
    examples = roles.examples(rows, holdout)
    classifier = fit_fn(get_training_rows(examples), roles)
    scores = classifier.score(examples).select(
        roles.key, "split", roles.target, "probability"
    )
    saved_scores, _ = run_concurrently(
        spark,
        lambda: save_table(scores, f"{output}/probabilities"),
        lambda: save_classifier(spark, classifier, f"{output}/model"),
    )
    scores_and_labels = saved_scores.withColumnsRenamed(
        {roles.target: "label", "probability": "score"}
    )
    for row in save_table(
        curves.roc_auc(scores_and_labels, ["split"]), f"{output}/auc"
    ).collect():
        log.info("AUC on the %s split: %s", row.split, row.auc)
    return saved_scores
