"""Helpers for building small test corpora. All words, addresses and numbers are synthetic."""

import hashlib
import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import frame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "north": ["th", "wh", "ing", "er", "ou", "st"],
    "south": ["ción", "ñ", "os", "ado", "que", "ll"],
    "east": ["жи", "ко", "ны", "ст", "ва", "ю"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 + 34",
    "x",
    "﻿😀 é́\x00 İß end\n\n",
    "a" * 200_000,
]


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return frame(spark, "doc_id bigint, text string", enumerate(texts))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def format_spans(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
