"""Test the pipeline stages on a corpus seeded with known cases. All personal data is synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from landreel.llm import bpe
from landreel.llm.vocabulary import Vocabulary
from landreel.runtime import staged
from tests.helpers import frame
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, SYLLABLES, generate_text

LANGUAGES = list(SYLLABLES)
SOURCES = ["books", "web", "web", None]


def documents(spark, rows):
    return frame(
        spark, DOCUMENT_SCHEMA, [(*row, row[1] and len(row[1]) or None) for row in rows]
    )


def test_each_stage_produces_expected_output(spark):
    clean_rows = [
        (
            doc_id,
            generate_text(doc_id, 100, LANGUAGES[doc_id % 3]),
            LANGUAGES[doc_id % 3],
            SOURCES[doc_id % 4],
        )
        for doc_id in range(60)
    ]
    unlabelled_row = (60, generate_text(60, 50), None, "web")
    pii_row = (61, f"{'th er ' * 24}wh Zylberg x@y.org", "north", None)
    no_letter_rows = [(70, None, "north", "web"), (71, "1 2 3", "north", "web")]
    duplicate_rows = [
        clean_rows[0],
        (80, *clean_rows[1][1:]),
        (81, clean_rows[2][1] + " ко", *clean_rows[2][2:]),
    ]
    docs = documents(
        spark, [*clean_rows, unlabelled_row, pii_row, *no_letter_rows, *duplicate_rows]
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == documents(spark, []).dtypes
        docs = staged(stage(spark, docs, ""))
        stage_outputs.append(
            sorted(docs.collect(), key=lambda row: (row.doc_id, row.n_chars))
        )
    language_filtered, deduplicated, sanitised, mixed, encoded = stage_outputs

    assert [row.doc_id for row in language_filtered] == [0, *range(62), 80, 81]
    assert [row[:4] for row in deduplicated] == [
        *clean_rows,
        (*unlabelled_row[:2], "north", "web"),
        pii_row,
    ]
    assert (
        sanitised[:61] == deduplicated[:61]
        and sanitised[61].text == f"{'th er ' * 24}wh [REMOVED] [EMAIL]"
    )
    word_counts = Counter()
    for row in mixed:
        assert sanitised[row.doc_id].text.startswith(row.text) and row.n_chars == len(
            row.text
        )
        word_counts[row.source] += len(row.text.split())
    assert word_counts == {"books": round(6101 / 6), "web": round(6101 / 3), None: 3051}
    assert bpe.BpeTokenizer(Vocabulary.load()).decode(
        [row.token_ids for row in encoded]
    ) == [row.text for row in mixed]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, name, stage):
    rows = [
        (doc_id, text, "north", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    rows += [(None, generate_text(1, 20), None, None), (None, None, None, None)]
    extra_columns = {
        column: lit("x")
        for column in (
            "score",
            "size",
            "taken",
            "spans",
            "epoch",
            "class_id",
            "decoded",
        )
    }
    result_df = stage(spark, documents(spark, rows).withColumns(extra_columns), "")
    assert result_df.collect() and not extra_columns.keys() & set(result_df.columns)


def test_empty_corpus_returns_empty_output(spark, output):
    documents(spark, []).write.parquet(f"{output}/documents.parquet")
    assert corpus_pipeline.run(spark, output).isEmpty()
