"""Language identification with string kernels (based on Ionescu, Popescu and Cahill, 2014).

The kernel of two passages is the number of character n-grams they share, up to a maximum length,
divided by the geometric mean of their n-gram counts. One-vs-rest kernel ridge regression is
restricted to the span of a few landmark passages (Nystrom approximation), so training aggregates a
small linear system on the executors, and scoring is one matrix product per batch.

Binary n-gram features become less informative as a text grows, so long texts are split into
passages and every passage is scored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, xxhash64

from landreel.llm.batches import apply_in_batches
from landreel.llm.columns import (
    named,
    restore_columns,
    set_aside,
    text_or_empty,
    with_struct_fields,
)
from landreel.runtime import materialize_with_count, create_literal_df

UNDETERMINED = "und"
PASSAGE_CHARACTERS = 4096
# N-grams are hashed to this many bits, which limits the model size to 256 KiB per language.
FEATURE_BITS = 16
PASSAGES_PER_MATMUL = 32
EXAMPLES_PER_TASK = 500

_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")
# Fibonacci hashing multiplier: 2**32 divided by the golden ratio. The top bits form the hash.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a language identification model.

    About ``examples_per_language`` distinct texts per language are sampled by hash. The first texts of
    each language in hash order become landmarks; set ``landmarks`` high enough for several per language.
    """

    examples_per_language: int = 1000
    landmarks: int = 256
    longest_gram: int = 4
    ridge: float = 0.1


def passages(text: str) -> list[str]:
    """Split a text's lowercased words into equal-length passages. A text with no letters yields none."""
    normalized = " ".join(_WORD_PATTERN.findall(text.lower()))
    num_passages = math.ceil(len(normalized) / PASSAGE_CHARACTERS)
    return [
        f" {normalized[i * len(normalized) // num_passages : (i + 1) * len(normalized) // num_passages]} "
        for i in range(num_passages)
    ]


def build_ngram_matrix(
    passage_texts: list[str], max_ngram_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary matrix of hashed n-grams, one row per passage, and a column vector of row norms."""
    features = np.zeros((len(passage_texts), 1 << FEATURE_BITS), bool)
    for row, passage in zip(features, passage_texts, strict=True):
        code_points = np.frombuffer(passage.encode("utf-32-le"), "<u4")
        ngram_hashes = np.zeros(len(code_points) + 1, np.uint32)
        for offset in range(max_ngram_length):
            ngram_hashes = (ngram_hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            row[ngram_hashes >> (32 - FEATURE_BITS)] = True
    return features.astype(np.float32), np.sqrt(
        [[np.count_nonzero(row)] for row in features]
    )


def _iter_passage_batches(
    texts: list[str], max_ngram_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of passages as (source text indices, weights within the text, features, norms)."""
    weighted_passages = chain.from_iterable(
        [(text_index, 1 / len(text_passages), passage) for passage in text_passages]
        for text_index, text_passages in enumerate(map(passages, texts))
    )
    for batch in batched(weighted_passages, PASSAGES_PER_MATMUL):
        text_indices, passage_weights, passage_texts = zip(*batch, strict=True)
        yield np.array(text_indices), np.array(passage_weights)[
            :, None
        ], *build_ngram_matrix(passage_texts, max_ngram_length)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted one-vs-rest model with one regression for each of ``languages``.

    A passage's scores are its kernel row times the dual coefficients. The kernel row is itself a product
    with the landmark features, so the product of the last two factors is precomputed as ``weights``.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    longest_gram: int

    def outputs(self, texts: list[str]) -> np.ndarray:
        """Return per-language scores averaged over passages: near 1 for the text's language, near 0 otherwise."""
        scores = np.zeros((len(texts), len(self.languages)))
        for text_indices, passage_weights, features, norms in _iter_passage_batches(
            texts, self.longest_gram
        ):
            np.add.at(
                scores, text_indices, features @ self.weights * passage_weights / norms
            )
        return scores

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Return each text's top language and its score as a fraction of the sum of positive scores."""
        predictions = []
        for text, scores in zip(texts, self.outputs(texts), strict=True):
            if self.languages and _WORD_PATTERN.search(text):
                confidence = max(scores.max(), 0) / (scores.clip(min=0).sum() or 1)
                predictions.append(
                    (self.languages[scores.argmax()], round(float(confidence), 4))
                )
            else:
                predictions.append((UNDETERMINED, 0.0))
        return predictions


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` between 0 and 1, using the full text as the only input.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the language that sorts first. Identical texts get identical results.
    """
    texts_df = set_aside(docs, ["lang_pred", "score"], text=text_or_empty(text_column))
    prediction = apply_in_batches(
        model.predict, col("text"), "struct<lang_pred string, score double>"
    )
    return restore_columns(
        with_struct_fields(texts_df, prediction), "lang_pred", "score"
    )


def fit_language_model(
    labelled_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model on ``labelled_df``, ignoring duplicates and rows with no label or no letters."""
    examples_df = labelled_df.select(
        named(label_column).cast("string").alias("language"),
        text_or_empty(text_column).alias("text"),
    )
    examples_df = examples_df.filter(
        col("language").isNotNull() & col("text").rlike(r"\p{L}")
    )
    languages, sample_df, sample_size = _sample_examples(
        examples_df.withColumn("draw", xxhash64("text")), config
    )
    if not sample_size:
        return LanguageModel(
            (), np.zeros((1 << FEATURE_BITS, 0), np.float32), config.longest_gram
        )

    middle_passage = apply_in_batches(
        lambda texts: [
            text_passages[len(text_passages) // 2]
            for text_passages in map(passages, texts)
        ],
        col("text"),
        "string",
    )
    landmarks_df = sample_df.orderBy("place", "label").limit(config.landmarks)
    landmarks = sorted(
        passage for (passage,) in landmarks_df.select(middle_passage).collect()
    )
    features, norms = build_ngram_matrix(landmarks, config.longest_gram)
    gram, moments = np.hsplit(
        _build_normal_equations(
            sample_df, sample_size, landmarks, len(languages), config
        ),
        [len(landmarks)],
    )

    # Whiten the landmark kernel matrix so that the ridge penalty becomes a multiple of the identity.
    eigenvalues, eigenvectors = np.linalg.eigh(features @ features.T / norms / norms.T)
    basis = eigenvectors[:, eigenvalues > 1e-9] / np.sqrt(
        eigenvalues[eigenvalues > 1e-9]
    )
    regularized_gram = basis.T @ gram @ basis + config.ridge * np.eye(basis.shape[1])
    dual_coef = basis @ np.linalg.solve(regularized_gram, basis.T @ moments)
    return LanguageModel(
        languages,
        features.T @ (dual_coef / norms).astype(np.float32),
        config.longest_gram,
    )


def _sample_examples(
    examples_df: DataFrame, config: TrainingConfig
) -> tuple[tuple[str, ...], DataFrame, int]:
    """Return the languages, a stratified sample and its row count. In the sample, ``label`` is the
    language index and ``place`` is the approximate hash rank among that language's distinct texts.
    """
    language_counts = examples_df.groupBy("language").agg(approx_count_distinct("draw"))
    language_counts = sorted(language_counts.limit(config.landmarks + 1).collect())
    if len(language_counts) > config.landmarks:
        raise ValueError(
            f"There are more languages than the {config.landmarks} landmarks."
        )
    language_rows = [
        (name, label, size) for label, (name, size) in enumerate(language_counts)
    ]
    languages_df = create_literal_df(
        examples_df.sparkSession,
        language_rows,
        "language string, label int, size bigint",
    )
    approx_rank = (col("draw") / 2.0**64 + 0.5) * col("size")
    ranked_df = examples_df.join(broadcast(languages_df), "language").select(
        "label", approx_rank.alias("place"), "text"
    )
    sample_df = ranked_df.filter(col("place") <= config.examples_per_language)
    return tuple(name for name, _ in language_counts), *materialize_with_count(
        sample_df.distinct()
    )


def _build_normal_equations(
    sample_df: DataFrame,
    sample_size: int,
    landmarks: list[str],
    num_languages: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Return ``[K'K | K'Y]`` for kernel rows ``K`` and one-hot targets ``Y``, weighting all texts equally."""
    shape = len(landmarks), len(landmarks) + num_languages

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        landmark_features, landmark_norms = build_ngram_matrix(
            landmarks, config.longest_gram
        )
        sums = np.zeros(shape)
        for batch in batches:
            targets = np.eye(num_languages)[batch["label"].to_numpy()]
            for text_indices, passage_weights, features, norms in _iter_passage_batches(
                batch["text"].to_pylist(), config.longest_gram
            ):
                kernel = features @ landmark_features.T / norms / landmark_norms.T
                sums += (kernel * passage_weights).T @ np.hstack(
                    [kernel, targets[text_indices]]
                )
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    repartitioned_df = sample_df.repartition(math.ceil(sample_size / EXAMPLES_PER_TASK))
    cell_sums_df = (
        repartitioned_df.mapInArrow(compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
    )
    return cell_sums_df.toArrow().sort_by("cell").column(1).to_numpy().reshape(shape)
