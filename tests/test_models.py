"""Tests for the fitted models, using single-machine reference solutions and held-out accuracy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from landreel.functions.holdout import Holdout
from landreel.operators.modelling import autocorrelation
from landreel.operators.modelling.features import FeatureSpace
from landreel.operators.modelling.group_fit import fit_models_by_group
from landreel.operators.modelling.joint_fit import (
    ModelCandidate,
    fit_classifier,
    fit_jointly,
)
from landreel.operators.modelling.linear import ElasticNet, fit_logistic
from landreel.operators.modelling.nonlinear import fit_forest, fit_network
from landreel.operators.modelling.roles import Roles, get_training_rows
from landreel.plans import change_model
from landreel.queries import models, streams
from landreel.queries.loading_sql import OBSERVATION_LINES_CTES, SPARSE_VECTORS_LOAD
from landreel.sources.lines import LINE_SCHEMA
from landreel.sources.tables import to_dataframe, read_table
from landreel.storage.models import (
    load_classifier,
    load_linear_model,
    save_linear_model,
)
from landreel.storage.table import load_table
from tests import brute_force
from tests.brute_force import (
    NUMERIC_FEATURES,
    DesignMatrix,
    auc,
    complete_cells,
    log_losses,
    logistic,
)
from tests.helpers import (
    assert_tables_equal,
    frame,
    run_sql,
    make_lines_df,
    collect_sorted_tuples,
)

SINGLE_COVARIATE_ROLES = Roles(covariates=("slope",), categorical=())


@pytest.fixture(scope="module")
def cells(data_dir) -> pd.DataFrame:
    return complete_cells(pd.read_parquet(f"{data_dir}/land_cells.parquet"))


@pytest.fixture(scope="module")
def train(cells) -> pd.DataFrame:
    return cells[cells["split"] == "train"]


@pytest.fixture(scope="module")
def held_out(cells) -> pd.DataFrame:
    return cells[cells["split"] == "test"]


def test_coefficients_match_reference_fit(spark, data_dir, train):
    fit = logistic(train, DesignMatrix(train))
    terms = models.change_coefficients(spark, data_dir).toPandas()
    assert list(terms["term"]) == fit.design.terms
    np.testing.assert_allclose(terms["coefficient"], fit.coefficients, atol=1e-8)
    unit_coefficients = fit.coefficients / [1, *fit.design.deviations]
    np.testing.assert_allclose(terms["unit_coefficient"], unit_coefficients, 1e-6)


def test_every_complete_cell_is_scored(spark, data_dir, cells, train):
    scores = (
        models.change_probabilities(spark, data_dir).toPandas().set_index("cell_id")
    )
    assert len(scores) == len(cells)
    scores = scores.loc[cells["cell_id"]]
    assert list(scores["split"]) == list(cells["split"])
    np.testing.assert_allclose(
        scores["probability"],
        logistic(train, DesignMatrix(train)).probability(cells),
        1e-7,
    )


def test_roc_curve_has_one_threshold_per_distinct_test_score(
    spark, data_dir, train, held_out
):
    scores = logistic(train, DesignMatrix(train)).probability(held_out)
    cumulative_counts = (
        pd.crosstab(scores, held_out["change"].to_numpy())
        .sort_index(ascending=False)
        .cumsum()
    )
    curve = models.change_roc_curve(spark, data_dir).toPandas().sort_values("point")
    np.testing.assert_allclose(curve["threshold"][1:], cumulative_counts.index, 1e-7)
    np.testing.assert_allclose(
        curve[["fpr", "tpr"]],
        [[0, 0], *(cumulative_counts / cumulative_counts.max()).to_numpy()],
    )


def test_model_from_csv_lines_writes_all_outputs(spark, data_dir, output):
    lines = read_table(spark, data_dir, "land_lines")
    valid_rows = run_sql(
        data_dir, f"WITH {OBSERVATION_LINES_CTES} SELECT * FROM observed"
    ).to_pandas()
    labelled = complete_cells(valid_rows.dropna(subset="cell_id")).query(
        "split != 'unlabelled'"
    )
    train = labelled[labelled["split"] == "train"]
    fit = logistic(train, DesignMatrix(train))

    result = change_model.model_land_change(lines, output)

    for (split, rows), actual in zip(
        labelled.groupby("split"), collect_sorted_tuples(result.rows), strict=True
    ):
        expected_auc = auc(rows["change"], fit.probability(rows))
        assert actual == pytest.approx(
            (split, len(rows), rows["change"].mean(), expected_auc)
        )
    n_files = lines.select("file_name").distinct().count()
    assert result.n_set_aside == lines.count() - len(labelled) - n_files
    assert load_table(spark, f"{output}/probabilities").count() == len(labelled)
    assert load_table(spark, f"{output}/histogram").agg(F.sum("n_rows")).first()[
        0
    ] == len(labelled)
    assert collect_sorted_tuples(load_table(spark, f"{output}/roc"), "fpr", "tpr")[
        -1
    ] == (1, 1)
    terms = {row.term for row in load_table(spark, f"{output}/coefficients").collect()}
    assert terms == set(fit.design.terms)
    assert load_table(spark, f"{output}/profile/columns").first().n_rows == len(
        valid_rows
    )
    assert load_linear_model(spark, f"{output}/model").intercept == pytest.approx(
        fit.coefficients[0]
    )


def test_streamed_lines_are_scored_with_saved_model(spark, data_dir, cells):
    labelled = cells[cells["split"] != "unlabelled"]
    lines = complete_cells(
        run_sql(
            data_dir, f"WITH {OBSERVATION_LINES_CTES} FROM observed ORDER BY line_no"
        ).to_pandas()
    )
    scores = (
        streams.stream_change_scoring(spark, data_dir).toPandas().sort_values("line_no")
    )
    np.testing.assert_array_equal(
        scores[["line_no", "cell_id"]], lines[["line_no", "cell_id"]]
    )
    expected = logistic(labelled, DesignMatrix(labelled)).probability(lines)
    np.testing.assert_allclose(scores["probability"], expected, 1e-7)


def test_land_value_regression_minimises_objective(spark, data_dir, cells):
    rows = cells[
        np.isfinite(cells["mv"]) & ~cells["cell_id"].map(brute_force.is_held_out)
    ]
    design = DesignMatrix(rows)
    y = rows["mv"].to_numpy()
    x = design.raw(rows)

    def objective(intercept, weights):
        scaled = weights * x.std(axis=0)
        error = np.mean((y - intercept - x @ weights) ** 2) / 2
        return error + 0.24 * abs(scaled).sum() + 0.03 * (scaled**2).sum() / y.std()

    z = (x - x.mean(axis=0)) / x.std(axis=0)
    ones = np.ones(x.shape[1])
    gram = z.T @ z / len(y) + np.diag(ones * 0.06 / y.std())
    optimal_weights = brute_force.solve_lasso(
        gram, z.T @ y / len(y), 0.24 * ones, 0 * ones
    ) / x.std(axis=0)

    terms = models.land_value_elastic_net(spark, data_dir).toPandas()
    assert list(terms["term"]) == design.terms
    actual_objective = objective(
        terms["coefficient"][0], terms["coefficient"][1:].to_numpy()
    )
    assert terms["objective"][0] == pytest.approx(actual_objective, rel=1e-9)
    assert actual_objective == pytest.approx(
        objective(y.mean() - x.mean(axis=0) @ optimal_weights, optimal_weights),
        rel=1e-4,
    )


def test_elastic_net_minimises_objective_for_each_penalty(spark, data_dir, train):
    design = DesignMatrix(train)
    fitted = models.change_elastic_net(spark, data_dir).toPandas()
    assert set(fitted["penalty"]) == {0.3, 0.01}
    for penalty, terms in fitted.groupby("penalty"):
        optimal_coefficients = logistic(
            train, design, 0.8 * penalty, 0.2 * penalty
        ).coefficients
        actual_objective, min_objective = (
            log_losses(
                train["change"], brute_force.LogisticFit(design, b).probability(train)
            ).mean()
            + penalty * (0.8 * abs(b[1:]).sum() + 0.1 * (b[1:] ** 2).sum())
            for b in (terms["coefficient"].to_numpy(), optimal_coefficients)
        )
        assert list(terms["term"]) == design.terms
        assert terms["objective"].iloc[0] == pytest.approx(actual_objective, rel=1e-9)
        assert actual_objective == pytest.approx(min_objective, rel=1e-4)


def test_elastic_net_accepts_pandas_dataframe(spark, data_root, output):
    path = f"{data_root}/sf0.001/land_cells.parquet"
    fits = [
        change_model.train_elastic_nets(spark, df, output, [0.01])
        for df in (pd.read_parquet(path), spark.read.parquet(path))
    ]
    assert_tables_equal(*fits, tolerance=1e-5)


def test_sparse_classifier_minimises_objective(spark, data_dir):
    entries = (
        run_sql(data_dir, SPARSE_VECTORS_LOAD).to_pandas().query("label in (0, 1)")
    )
    wide = entries.pivot(index="line_no", columns="slot", values="value").fillna(0.0)
    feature_indices = sorted(wide.columns.dropna())
    rows = wide[feature_indices].assign(
        change=entries.groupby("line_no")["label"].first()
    )
    design = DesignMatrix(rows, feature_indices, classes=False)

    def objective(scaled):
        loss = log_losses(
            rows["change"], brute_force.LogisticFit(design, scaled).probability(rows)
        ).mean()
        return loss + 0.24 * abs(scaled[1:]).sum() + 0.03 * (scaled[1:] ** 2).sum()

    terms = models.sparse_elastic_net(spark, data_dir).toPandas().sort_values("feature")
    assert list(terms["feature"]) == [0, *[index + 1 for index in feature_indices]]
    assert 1 < np.count_nonzero(terms["coefficient"]) < 20
    actual_objective = objective(
        terms["coefficient"].to_numpy() * [1, *design.deviations]
    )
    assert terms["objective"].iloc[0] == pytest.approx(actual_objective, rel=1e-9)
    assert actual_objective == pytest.approx(
        objective(logistic(rows, design, 0.24, 0.06).coefficients), rel=1e-4
    )


def test_sparse_classifier_handles_large_indices_and_constant_features(spark, output):
    # Synthetic input; the last line is intentionally malformed.
    lines = ["1 5:0.1 2147483647:3", "0 5:0.1"] * 50 + [
        "1 5:0.1 9:1 2147483647:3",
        "-1 7:1",
        "# note",
        "1 x",
    ]
    result = change_model.train_sparse_classifier(make_lines_df(spark, lines), output)
    coefficients = dict(collect_sorted_tuples(result.rows, "feature", "coefficient"))
    assert result.n_set_aside == 2
    assert coefficients.keys() == {0, 5, 9, 2147483647}
    assert coefficients[5] == coefficients[9] == 0 < coefficients[2147483647]


def test_penalty_search_matches_reference_cross_validation(
    spark, data_dir, cells, output
):
    rows = cells[cells["split"] != "unlabelled"]
    folds = (rows["x"] // 1500 + 2 * (rows["y"] // 1500)) % 5
    cv_results = change_model.tune_penalty(
        read_table(spark, data_dir, "land_cells"), output
    ).toPandas()
    for result in cv_results.itertuples():
        losses = []
        for fold, validation_rows in rows.groupby(folds):
            train_rows = rows[folds != fold]
            fit = logistic(
                train_rows,
                DesignMatrix(train_rows),
                0.8 * result.penalty,
                0.2 * result.penalty,
            )
            losses += list(
                log_losses(validation_rows["change"], fit.probability(validation_rows))
            )
        assert (result.n_rows, result.log_loss) == pytest.approx(
            (len(rows), np.mean(losses)), rel=1e-7
        )
    (best_penalty,) = cv_results["penalty"][cv_results["best"]]
    assert best_penalty == cv_results["penalty"][cv_results["log_loss"].idxmin()]
    refit = logistic(
        rows, DesignMatrix(rows), 0.8 * best_penalty, 0.2 * best_penalty
    ).coefficients
    saved_model = load_linear_model(spark, f"{output}/model")
    np.testing.assert_allclose(
        [saved_model.intercept, *saved_model.standardised_weights], refit, atol=1e-6
    )


def test_fits_one_model_per_county(spark, data_dir):
    rows = (
        pd.read_parquet(f"{data_dir}/land_cells.parquet")
        .dropna(subset=NUMERIC_FEATURES)
        .query("change in (0, 1)")
    )
    expected = {}
    for county, county_rows in rows.groupby("county"):
        if min(county_rows["change"].sum(), (1 - county_rows["change"]).sum()) >= 10:
            fit = logistic(county_rows, DesignMatrix(county_rows, classes=False))
            loss = log_losses(
                county_rows["change"], fit.probability(county_rows)
            ).mean()
            expected[county] = pytest.approx(
                (
                    len(county_rows),
                    county_rows["change"].sum(),
                    *fit.coefficients,
                    loss,
                ),
                1e-7,
            )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            models.change_models_by_county(spark, data_dir)
        )
    } == expected


def test_columns_are_resolved_by_header_across_different_schemas(spark, cells, output):
    labelled = (
        cells.query("split != 'unlabelled'")
        .astype({"change": int})
        .assign(note="any text")
    )
    required_columns = ["cell_id", "land_cover", *NUMERIC_FEATURES, "change"]
    files = {
        "plain": labelled[::2][required_columns],
        "shuffled": labelled[1::2][["note", *required_columns[::-1], "mv"]].rename(
            columns={"mv": "slope"}
        ),
        "lacking": labelled[:9][required_columns[1:]],
    }
    lines = [
        (name, line)
        for name, rows in files.items()
        for line in rows.to_csv(index=False).splitlines()
    ]
    lines_df = frame(
        spark,
        LINE_SCHEMA,
        [(line_no, *line) for line_no, line in enumerate([*lines, ("plain", "1,2")])],
    )
    train = labelled[labelled["split"] == "train"]

    result = change_model.model_by_header(lines_df, output)

    fit = logistic(train, DesignMatrix(train))
    actual = load_table(spark, f"{output}/coefficients")
    expected = dict(zip(fit.design.terms, fit.coefficients, strict=True))
    assert dict(collect_sorted_tuples(actual, "term", "coefficient")) == pytest.approx(
        expected, abs=1e-7
    )
    assert result.n_set_aside == 10
    assert collect_sorted_tuples(load_table(spark, f"{output}/absent_columns")) == [
        ("lacking", "cell_id")
    ]
    profile = {
        row.column_name: row
        for row in load_table(spark, f"{output}/profile/columns").collect()
    }
    assert [profile[name].data_type for name in ("note", "slope", "change")] == [
        "string",
        "double",
        "bigint",
    ]
    assert (profile["cell_id"].n_rows, profile["slope"].maximum) == (
        len(labelled),
        labelled["slope"].max(),
    )


@pytest.mark.parametrize("block_sites", [autocorrelation.BLOCK_SITES, 7])
def test_autocorrelation_matches_brute_force(
    spark, data_root, monkeypatch, block_sites
):
    monkeypatch.setattr(autocorrelation, "BLOCK_SITES", block_sites)
    rows = complete_cells(
        pd.read_parquet(data_root / "sf0.001/land_cells.parquet")
    ).query("split != 'unlabelled'")
    rows = pd.concat([rows, *[rows[:2]] * 200])
    residuals = rows["change"] - logistic(rows, DesignMatrix(rows)).probability(rows)
    distances = np.sqrt(
        sum(np.subtract.outer(*[rows[axis].to_numpy()] * 2) ** 2 for axis in "xy")
    )
    expected = []
    for band_end in range(150, 751, 150):
        in_band = (distances > band_end - 150) & (distances <= band_end)
        centred = [
            (values - values.mean()).to_numpy()
            for values in (rows["change"], residuals)
        ]
        expected.append(
            (
                band_end,
                in_band.sum() / 2,
                *[z @ in_band @ z / in_band.sum() / z.var() for z in centred],
            )
        )
    actual = change_model.residual_autocorrelation(to_dataframe(spark, rows))
    np.testing.assert_allclose(collect_sorted_tuples(actual), expected, atol=1e-8)


def test_groups_are_fitted_independently(spark):
    rows = [(float(n % 17), int(n % 17 + n % 5 > 12)) for n in range(200)]
    transforms = {
        "plain": (1, 0),
        "huge": (1e12, 1e15),
        "tiny": (1e-9, 0),
        "constant": (0, 0.1),
    }
    scaled = [
        (name, slope * scale + offset, y)
        for name, (scale, offset) in transforms.items()
        for slope, y in rows
    ]
    df = frame(spark, "county string, slope double, change int", scaled)
    effects = dict(
        collect_sorted_tuples(
            fit_models_by_group(df, SINGLE_COVARIATE_ROLES, "county"),
            "county",
            "slope_effect",
        )
    )
    assert effects.pop("constant") == 0
    assert list(effects.values()) == pytest.approx([effects["plain"]] * 3)


def test_importance_refits_without_each_covariate(spark, data_dir, train, held_out):
    importance = models.change_covariate_importance(spark, data_dir).collect()
    assert {row.dropped for row in importance} == {
        "none",
        "land_cover",
        *NUMERIC_FEATURES,
    }
    for dropped, actual_loss, actual_auc in importance:
        design = DesignMatrix(
            train,
            [name for name in NUMERIC_FEATURES if name != dropped],
            dropped != "land_cover",
        )
        scores = logistic(train, design).probability(held_out)
        assert actual_loss == pytest.approx(
            log_losses(held_out["change"], scores).mean()
        )
        assert actual_auc == pytest.approx(auc(held_out["change"], scores))


@pytest.mark.parametrize(
    "query", [models.change_neural_network, models.change_tree_ensemble]
)
def test_challenger_models_do_not_underperform_logistic_baseline(
    spark, data_dir, train, held_out, query
):
    baseline_scores = logistic(
        train, DesignMatrix(train, classes=False), l2=0.0
    ).probability(held_out)
    scores = query(spark, data_dir).toPandas()
    assert sorted(scores["cell_id"]) == sorted(held_out["cell_id"])
    assert scores["probability"].between(0, 1).all()
    assert (
        auc(scores["change"], scores["probability"])
        >= auc(held_out["change"], baseline_scores) - 0.01
    )
    assert scores["probability"].mean() == pytest.approx(
        scores["change"].mean(), abs=0.03
    )


@pytest.mark.parametrize("fit", [fit_network, fit_forest])
def test_reloaded_challenger_model_gives_same_scores(spark, data_root, output, fit):
    cells = read_table(spark, f"{data_root}/sf0.001", "land_cells")
    stored_scores = change_model.train_challenger_model(cells, output, fit)
    reloaded_scores = load_classifier(spark, f"{output}/model").score(
        Roles().examples(cells)
    )
    assert_tables_equal(reloaded_scores.select(stored_scores.columns), stored_scores)
    assert collect_sorted_tuples(
        load_table(spark, f"{output}/auc").where("auc > 0.6"), "split"
    ) == [("test",), ("train",)]


def test_joint_fit_matches_mllib(spark, data_dir):
    train = get_training_rows(
        Roles().examples(read_table(spark, data_dir, "land_cells"))
    )
    space = FeatureSpace.fit(train, Roles())
    penalty = ElasticNet(0.003)
    (joint_model,) = fit_jointly(train, [ModelCandidate(space, penalty)])
    mllib_model = fit_logistic(train, space, penalty)
    assert joint_model.objective == pytest.approx(mllib_model.objective, rel=1e-5)
    assert joint_model.standardised_weights == pytest.approx(
        mllib_model.standardised_weights, abs=0.01
    )


def test_sample_weights_are_equivalent_to_repeated_rows(spark):
    counts = [(1.0, 0, 30), (1.0, 1, 3), (2.5, 0, 7), (2.5, 1, 9), (4.0, 1, 5)]
    weighted = fit_classifier(
        frame(spark, "slope double, change int, n int", counts),
        SINGLE_COVARIATE_ROLES,
        "n",
    )
    repeated = [(slope, change) for slope, change, n in counts for _ in range(n)]
    unweighted = fit_classifier(
        frame(spark, "slope double, change int", repeated), SINGLE_COVARIATE_ROLES
    )
    assert (weighted.intercept, *weighted.weights) == pytest.approx(
        (unweighted.intercept, *unweighted.weights)
    )


def test_fit_converges_on_separable_data_with_large_offset(spark):
    rows = pd.DataFrame(
        {"slope": np.arange(2000.0), "change": np.arange(2000) >= 1990}
    ).astype(float)
    expected = logistic(
        rows, DesignMatrix(rows, ["slope"], classes=False)
    ).coefficients[1]
    model = fit_classifier(
        spark.createDataFrame(rows.assign(slope=rows["slope"] + 1e9)),
        SINGLE_COVARIATE_ROLES,
    )
    assert model.standardised_weights == pytest.approx([expected])


def test_string_categories_round_trip_through_saved_model(spark, output):
    categories = ["it's", "back\\slash", "Føld", "${x}", "rare"]
    rows = [
        (category, int(n % (i + 2) == 0))
        for i, category in enumerate(categories)
        for n in range(60 - i)
    ]
    df = frame(spark, "kind string, change int", rows)
    save_linear_model(spark, fit_classifier(df, Roles(("kind",), ("kind",))), output)
    scored_df = df.withColumn("p", load_linear_model(spark, output).probability())
    for _, predicted, rate in scored_df.groupBy("kind").avg("p", "change").collect():
        assert predicted == pytest.approx(rate, abs=0.03)


def test_all_positive_labels_give_no_coefficients_and_probability_one(spark):
    df = frame(spark, "slope double, change int", [(1.0, 1), (2.0, 1)])
    model = fit_classifier(df, SINGLE_COVARIATE_ROLES)
    assert model.coefficients(spark).isEmpty()
    assert df.select(model.probability()).first()[0] == pytest.approx(1)


def test_held_out_rows_do_not_leak_into_training(spark, data_root, output):
    cells = read_table(spark, f"{data_root}/sf0.001", "land_cells")
    corrupted_cells = cells.withColumn(
        "slope", when(Holdout().is_test("cell_id"), 1e6).otherwise(col("slope"))
    )
    clean_fit, corrupted_fit = (
        change_model.train_classifier(df, output) for df in (cells, corrupted_cells)
    )
    assert clean_fit.weights == pytest.approx(corrupted_fit.weights, rel=1e-12)
