"""Test language identification for held-out accuracy and against exact kernel ridge regression."""

import numpy as np
import pytest

from landreel.llm import queries
from landreel.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
    passages,
    build_ngram_matrix,
)
from tests.helpers import frame
from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    read_sample_rows,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    return [
        (generate_text(seed, 5 + seed, language), language)
        for language in SYLLABLES
        for seed in range(12)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    ignored_rows = [
        (None, "none"),
        ("123", "digits"),
        (generate_text(0, 9), None),
        *examples[:5],
    ]
    return fit_language_model(frame(spark, LABELLED_SCHEMA, examples + ignored_rows))


def kernel(left: list[str], right: list[str]) -> np.ndarray:
    (a, a_norms), (b, b_norms) = (
        build_ngram_matrix([passages(text)[0] for text in texts], 4)
        for texts in (left, right)
    )
    return a @ b.T / a_norms / b_norms.T


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = [generate_text(1, 15), generate_text(2, 15)]
    a, b = (
        {f" {t} "[i : i + n] for n in range(1, 5) for i in range(len(t) + 3 - n)}
        for t in texts
    )
    assert kernel(texts[:1], texts[1:]).item() == pytest.approx(
        len(a & b) / (len(a) * len(b)) ** 0.5, abs=0.01
    )


def test_regression_is_exact_when_all_texts_are_landmarks(examples, model):
    texts, labels = zip(*examples, strict=True)
    targets = np.array(labels)[:, None] == np.array(model.languages)
    dual_coefs = np.linalg.solve(
        kernel(texts, texts) + TrainingConfig().ridge * np.eye(len(texts)), targets
    )
    unseen_texts = [generate_text(99, 20, language) for language in SYLLABLES]
    assert model.languages == tuple(sorted(SYLLABLES))
    np.testing.assert_allclose(
        model.outputs(unseen_texts), kernel(unseen_texts, texts) @ dual_coefs, atol=1e-5
    )


def test_long_text_is_scored_over_its_full_length(spark, model):
    (row,) = identify_languages(
        make_documents_df(
            spark, [generate_text(1, 3000) + generate_text(2, 30_000, "south")]
        ),
        model,
    ).collect()
    assert row.lang_pred == "south" and 0.7 < row.score < 0.95


def test_predicts_undetermined_for_text_without_letters_or_untrained_model(
    spark, model
):
    no_letters_df = make_documents_df(spark, [None, "", "1 + ²"])
    assert {row[2:] for row in identify_languages(no_letters_df, model).collect()} == {
        ("und", 0)
    }
    untrained_model = fit_language_model(
        frame(spark, LABELLED_SCHEMA, [("words", None)])
    )
    assert untrained_model.predict(["words"]) == [("und", 0)]


def test_samples_rare_language_despite_class_imbalance_and_duplicates(spark):
    rows = [(generate_text(seed, 20), "north") for seed in [*range(600), *[0] * 300]]
    rows += [(generate_text(seed, 20, "south"), "south") for seed in range(4)]
    config = TrainingConfig(examples_per_language=20, landmarks=8)
    models = [
        fit_language_model(
            frame(spark, LABELLED_SCHEMA, rows).repartition(num_partitions), config
        )
        for num_partitions in (1, 5)
    ]
    np.testing.assert_allclose(models[0].weights, models[1].weights, atol=1e-7)
    assert [
        language
        for language, _ in models[0].predict(
            [generate_text(777, 9), generate_text(777, 9, "south")]
        )
    ] == ["north", "south"]


def test_rejects_fewer_landmarks_than_languages(spark, examples):
    with pytest.raises(ValueError, match="landmarks"):
        fit_language_model(
            frame(spark, LABELLED_SCHEMA, examples), TrainingConfig(landmarks=2)
        )


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    pairs = zip(
        collect_sorted_by_id(queries.document_languages(spark, data_dir)),
        read_sample_rows(data_dir),
        strict=True,
    )
    is_correct = [row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out]
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.97
