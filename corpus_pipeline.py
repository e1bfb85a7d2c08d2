"""Pipeline that turns raw documents into a tokenised training mixture.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages
except the last return the ``documents`` schema. Each output is materialised before the next stage
reads it, so losing an executor does not recompute earlier stages.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, sha2

from landreel.functions.text import with_columns_evaluated_once
from landreel.llm import bpe
from landreel.llm.columns import text_or_empty, word_count
from landreel.llm.jaccard import JaccardJoin
from landreel.llm.language import UNDETERMINED, fit_language_model, identify_languages
from landreel.llm.mixing import (
    mix_sources,
    repeat_documents,
    assign_round_robin_weights,
)
from landreel.llm.sanitisation import sanitise
from landreel.llm.vocabulary import Vocabulary
from landreel.runtime import staged
from landreel.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Keep a document only if its top language scores at least as much as all others combined.
MIN_LANGUAGE_SCORE = 0.5


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    return (
        docs.withColumn("text", text)
        .withColumn("n_chars", length("text").cast("bigint"))
        .select(COLUMNS)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and keep those with a confident prediction.

    ``lang`` is overwritten with the prediction. Texts with no letters are dropped, and the result is
    empty if no document is labelled.
    """
    predictions = identify_languages(docs.select(COLUMNS), fit_language_model(docs))
    confident = predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    )
    return confident.withColumn("lang", col("lang_pred")).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per cluster of exact or near duplicates."""
    return JaccardJoin(docs.select(COLUMNS)).deduplicated()


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal data and terms that reveal it. Texts with no matches, including nulls, are unchanged."""
    return _replace_text(
        sanitise(docs.select(COLUMNS)), expr("if(size(spans) > 0, sanitised, text)")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to round-robin source weights of 1, 2, 3, preserving the total word count.

    Each document yields one row per repetition, up to three. Empty documents are dropped, and one
    document per source is truncated.
    """
    docs_with_size = with_columns_evaluated_once(
        docs.select(COLUMNS), size=word_count(text_or_empty("text"))
    )
    return _replace_text(
        repeat_documents(mix_sources(docs_with_size, assign_round_robin_weights(docs))),
        col("text"),
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with packed ``token_ids``, adding SHA-256 digests of the ids and the decoded text."""
    encoded = bpe.encode(docs.select(COLUMNS), Vocabulary.load(), round_trip=True)
    digests = {
        "ids_sha256": sha2("token_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("source_mixing", mix_to_weights),
    ("bpe_tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
