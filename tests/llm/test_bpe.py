"""Test byte-pair encoding against the ``tokenizers`` library."""

import os
import random
import sys
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from landreel.llm import bpe, queries
from landreel.llm.merges import MergeTable
from landreel.llm.vocabulary import DEFAULT_VOCABULARY_FILE, Vocabulary
from tests.helpers import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    read_sample_rows,
    sha256,
)

EDGE_CASE_FRAGMENTS = [
    *"aab =-.0\n\t\x1c\x85é😀",
    "'s",
    "'LL",
    "  ",
    "<|endoftext|>",
    "<|",
    "the",
    "ing",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE))
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe.BpeTokenizer(vocabulary)


def pack(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(exclude_categories=["Cs"])
    ).map("".join)
)
def test_encode_matches_reference_and_round_trips(codec, library, text):
    assert codec.encode([text]) == [
        pack(library.encode(text, add_special_tokens=False).ids)
    ]
    assert codec.decode(codec.encode([text])) == [text]


def test_pretokenize_matches_reference_for_all_code_points(library):
    text = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    expected_lengths = [
        len(pretoken) for pretoken, _ in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert [len(word.encode()) for word in bpe.pretokenize(text)] == expected_lengths


@pytest.mark.parametrize("recent", ["\u0558", "\U00011de0", "\U000323b0"])
def test_encode_matches_reference_for_recent_unicode_characters(codec, library, recent):
    text = f"a{recent}'s 1{recent}2 {recent}!"
    assert codec.encode([text]) == [
        pack(library.encode(text, add_special_tokens=False).ids)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decode_matches_reference(codec, library, ids):
    assert codec.decode([pack(ids)]) == [library.decode(ids, skip_special_tokens=False)]


@pytest.mark.parametrize("seed", range(5))
def test_token_compatibility_matches_naive_merging(seed):
    rng = random.Random(seed)
    pieces = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.randrange(len(pieces)), rng.randrange(len(pieces))
        if (
            pieces[left] + pieces[right] not in pieces
            and len(pieces[left] + pieces[right]) < 7
        ):
            merges.append((left, right, len(pieces)))
            pieces.append(pieces[left] + pieces[right])

    def apply_merges(word: bytes) -> list[int]:
        tokens = [byte - ord("a") for byte in word]
        for left, right, token in merges:
            while (left, right) in (pairs := list(pairwise(tokens))):
                tokens[pairs.index((left, right)) : pairs.index((left, right)) + 2] = [
                    token
                ]
        return tokens

    table = MergeTable(
        Vocabulary(pieces, merges, [int(byte == ord("b")) for byte in range(256)], {})
    )
    assert table.reachable() == {
        token for token, piece in enumerate(pieces) if apply_merges(piece) == [token]
    }
    pairs = list(product(table.reachable(), repeat=2))
    assert table.compatible(*np.array(pairs).T).tolist() == [
        apply_merges(pieces[a] + pieces[b]) == [a, b] for a, b in pairs
    ]


def test_falls_back_to_merging_only_for_incorrect_proposals(
    codec, library, monkeypatch
):
    words = sorted(set(generate_text(1, 500).split()))
    merged_words = []
    original_merge = MergeTable.merge
    monkeypatch.setattr(
        MergeTable,
        "merge",
        lambda table, batch: merged_words.extend(batch) or original_merge(table, batch),
    )
    codec.encode_words([word.encode() for word in words])
    assert merged_words == [
        word.encode()
        for word in words
        if codec.propose(word.encode()) != library.encode(word).ids
    ]
    assert 0 < len(merged_words) < len(words)


def test_cache_eviction_does_not_change_encoding(codec, monkeypatch):
    texts = [generate_text(1, 50) + "<|endoftext|>"]
    expected = codec.encode(texts)
    monkeypatch.setattr(bpe, "MEMO_BYTES", 0)
    assert codec.encode(texts) == expected


def test_dataframe_round_trip(spark, vocabulary, library):
    encoded_df = bpe.encode(
        make_documents_df(spark, EDGE_CASE_TEXTS), vocabulary
    ).withColumn("ids", bpe.unpack_token_ids(col("token_ids")))
    for row in bpe.decode(encoded_df, vocabulary).collect():
        assert row.ids == library.encode(row.text or "").ids
        assert (row.n_tokens, row.decoded) == (len(row.ids), row.text or "")
    malformed_df = frame(
        spark, "token_ids binary", [(None,), (pack([64, 2**32 - 1]) + b"\x01",)]
    )
    assert [row.decoded for row in bpe.decode(malformed_df, vocabulary).collect()] == [
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sample_digests_match_reference(spark, data_dir, library):
    for row, doc in zip(
        collect_sorted_by_id(queries.token_round_trip(spark, data_dir)),
        read_sample_rows(data_dir),
        strict=True,
    ):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        assert row[1:] == (
            len(ids),
            sha256(pack(ids)),
            sha256(library.decode(ids, skip_special_tokens=False)),
        )
