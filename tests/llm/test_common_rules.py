"""Contract tests for all operators that add columns: edge-case rows, column name collisions and empty input."""

import re

import pytest
from pyspark.sql.functions import create_map, lit, md5

from landreel.llm import bpe
from landreel.llm.fingerprints import compare_versions
from landreel.llm.jaccard import JaccardJoin
from landreel.llm.language import fit_language_model, identify_languages
from landreel.llm.mixing import mix_sources, assign_round_robin_weights
from landreel.llm.sanitisation import sanitise
from landreel.llm.secret_scan import scan_secrets
from landreel.llm.sharding import assign_shards
from landreel.llm.vocabulary import Vocabulary
from landreel.runtime import staged
from tests.helpers import frame, explain_plan, collect_sorted_tuples
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text

NATIVE_OPERATORS = {
    "mixing": lambda docs: mix_sources(
        docs, assign_round_robin_weights(docs), size_column="n_chars"
    ),
    "sharding": lambda docs: assign_shards(docs, 4),
    "sanitisation": sanitise,
    "fingerprints": lambda docs: compare_versions(docs, "text", "source"),
}
OPERATORS = NATIVE_OPERATORS | {
    "language": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "bpe": lambda docs: bpe.encode(docs, Vocabulary.load(), round_trip=True),
    "jaccard": lambda docs: JaccardJoin(docs).classes(),
    "secrets": scan_secrets,
}
INTERNAL_COLUMN_NAMES = "id key size rank node copies text_key entities found old _salt _slice _aside_0_00 a.b `c".split()
OUTPUT_COLUMN_NAMES = "Taken shard SPANS likeness score n_tokens class_id".split()


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [
        (doc_id, text, "north", "web", len(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, None, None, None, None),
        (None, generate_text(1, 30), None, None, -1),
        (0, generate_text(2, 60_000), "", "", 9),
    ]
    rows += [
        (20, f"{generate_text(3, 40)} made.up@example.org", "north", "books", 5)
    ] * 3
    invalid_utf8_df = spark.range(21, 22).selectExpr(
        "id", "string(X'61FF20C3')", "'north'", "'web'", "4L"
    )
    extra_columns = [
        create_map(lit(1), lit(name)).alias(name)
        for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    ]
    return staged(frame(spark, DOCUMENT_SCHEMA, rows).union(invalid_utf8_df)).select(
        "*", *extra_columns
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_input_rows_and_columns(odd_docs, name):
    result_df = OPERATORS[name](odd_docs)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert set(OUTPUT_COLUMN_NAMES) - {
        column for column, dtype in result_df.dtypes if dtype.startswith("map")
    }
    if name in NATIVE_OPERATORS:
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", explain_plan(result_df)
        )

    rows = result_df.withColumn("text", md5("text")).collect()
    assert all(
        row[column] == {1: column} for row in rows for column in INTERNAL_COLUMN_NAMES
    )
    input_rows = collect_sorted_tuples(
        odd_docs.withColumn("text", md5("text")), *odd_docs.columns[:5]
    )
    assert sorted((row[:5] for row in rows), key=repr) == sorted(input_rows, key=repr)


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("emptiness", ["false", "doc_id > 1000"])
def test_empty_input_returns_empty_output(odd_docs, name, emptiness):
    assert OPERATORS[name](odd_docs.where(emptiness)).collect() == []
