"""Test that results are unchanged when lookups are too large to broadcast and hot keys are salted.

The e-mail address is synthetic test data.
"""

from collections import Counter

import pytest

from landreel.llm import warc
from landreel.llm.jaccard import JaccardJoin
from landreel.llm.mixing import mix_sources, assign_round_robin_weights
from landreel.llm.sanitisation import sanitise
from landreel.llm.sharding import assign_shards
from landreel.operators import joins
from landreel.runtime import new_scratch_path, staged
from tests.helpers import frame
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text


def near_duplicates(docs):
    join = JaccardJoin(docs)
    return join.classes().unionByName(join.deduplicated(), allowMissingColumns=True)


def archived(docs):
    pages = docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    files = warc.write_archives(pages, new_scratch_path(docs.sparkSession, "archives"))
    return warc.index_records(warc.read_archives(files)).drop("path", "offset")


OPERATORS = {
    "mixing": lambda docs: mix_sources(
        docs, assign_round_robin_weights(docs), size_column="n_chars"
    ),
    "sharding": lambda docs: assign_shards(docs, 4),
    "archives": archived,
    "sanitisation": sanitise,
    "jaccard": near_duplicates,
}


@pytest.fixture(scope="module")
def docs(spark):
    hot_text = f"{generate_text(1, 80)} Zylberg made.up@example.org"
    texts = [
        *[hot_text] * 20,
        *[f"{hot_text} {suffix}" for suffix in range(5)],
        *[generate_text(seed, 40) for seed in range(2, 20)],
        None,
        "",
    ]
    sources = ["web", "web", "books", None]
    rows = [
        (doc_id, text, "north", sources[doc_id % 4], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return staged(
        frame(
            spark, DOCUMENT_SCHEMA, [*rows, rows[0], (None, hot_text, None, None, None)]
        ).coalesce(1)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_salted_joins_match_broadcast_joins(docs, name, monkeypatch):
    broadcast_result = Counter(map(repr, OPERATORS[name](docs).collect()))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    assert Counter(map(repr, OPERATORS[name](docs).collect())) == broadcast_result
    assert broadcast_result.total() >= docs.count()
