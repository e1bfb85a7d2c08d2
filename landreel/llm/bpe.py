"""Byte-pair encoding (BPE) using speculative greedy matching with verification.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, 2023). Each word is therefore tokenised by greedy
longest match, all adjacent pairs in a batch are validated at once, and only words with an invalid
pair fall back to iterative merging.

Token ids are packed as little-endian unsigned 32-bit integers in one binary value per document,
which is the layout that training data loaders memory-map.
"""

import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from landreel.llm.batches import apply_in_batches
from landreel.llm.columns import (
    named,
    restore_columns,
    set_aside,
    text_or_empty,
    with_struct_fields,
)
from landreel.llm.merges import MergeTable
from landreel.llm.vocabulary import Vocabulary

# Standard byte-level BPE pre-tokenisation pattern: contractions, letters, numbers, symbols and whitespace.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Letters and numbers added after Unicode 16. The ``tokenizers`` library treats them as symbols when splitting.
_RECENT_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_CLASS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_CODE_POINTS
)
# Check one wide range first, so most characters are rejected after a single comparison.
_RECENT = re.compile(f"[{_RECENT_CLASS[0]}-{_RECENT_CLASS[-1]}](?<=[{_RECENT_CLASS}])")
# Approximate size limit of each task's encoded-word cache. The cache is reset once it exceeds this.
MEMO_BYTES = 64 << 20
_MEMO_ENTRY_BYTES = 160
_ID = np.dtype("<u4")


def pretokenize(text: str) -> list[str]:
    """Split text into pre-tokens. BPE merges never cross their boundaries."""
    masked, num_masked = _RECENT.subn("?", text)
    return (
        [text[match.start() : match.end()] for match in WORD.finditer(masked)]
        if num_masked
        else WORD.findall(text)
    )


def _build_prefix_table(tokens: dict[bytes, int]) -> dict[bytes, int]:
    """Map every token prefix to the id of the longest token that the prefix starts with."""
    prefix_table = {}
    for prefix in sorted(
        {piece[:end] for piece in tokens for end in range(1, len(piece) + 1)}
    ):
        prefix_table[prefix] = (
            tokens[prefix] if prefix in tokens else prefix_table[prefix[:-1]]
        )
    return prefix_table


class BpeTokenizer:
    """Encodes and decodes batches of texts within a single task."""

    def __init__(self, vocabulary: Vocabulary):
        self._pieces = vocabulary.pieces
        self._special = vocabulary.special
        # Append an empty sentinel piece that all unknown ids decode to.
        self._spellings = pa.array([*vocabulary.pieces, b""], pa.large_binary())
        self._merges = MergeTable(vocabulary)
        self._longest = _build_prefix_table(
            {vocabulary.pieces[token]: token for token in self._merges.reachable()}
        )
        special_by_length = sorted(vocabulary.special, key=len, reverse=True)
        self._special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, special_by_length)) or '(?!)'})"
        )
        self._forget()

    def _forget(self) -> None:
        self._memo = {
            text: np.array(token, _ID).tobytes()
            for text, token in self._special.items()
        }
        self._memo_bytes = 0

    def propose(self, word: bytes) -> list[int]:
        """Return candidate token ids for a word using greedy longest match."""
        prefix_table, pieces = self._longest, self._pieces
        tokens, start, size = [], 0, len(word)
        while start < size:
            end = start + 1
            while end < size and word[start : end + 1] in prefix_table:
                end += 1
            tokens.append(token := prefix_table[word[start:end]])
            start += len(pieces[token])
        return tokens

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Return each word's packed ids, using the greedy candidate if valid and iterative merging otherwise."""
        candidates = list(map(self.propose, words))
        tokens = np.fromiter(chain.from_iterable(candidates), np.int64)
        word_ids = np.repeat(
            np.arange(len(words)), np.fromiter(map(len, candidates), np.int64)
        )
        pair_starts = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        invalid_ids = np.unique(
            word_ids[
                pair_starts[
                    ~self._merges.compatible(
                        tokens[pair_starts], tokens[pair_starts + 1]
                    )
                ]
            ]
        )

        is_valid = ~np.isin(word_ids, invalid_ids)
        merged_tokens, merged_indices = self._merges.merge(
            [words[word_id] for word_id in invalid_ids.tolist()]
        )
        tokens = np.r_[tokens[is_valid], merged_tokens]
        word_ids = np.r_[word_ids[is_valid], invalid_ids[merged_indices]]
        packed = tokens[np.argsort(word_ids, kind="stable")].astype(_ID).tobytes()
        end_offsets = (
            np.bincount(word_ids, minlength=len(words)).cumsum() * _ID.itemsize
        )
        return [
            packed[start:end] for start, end in pairwise([0, *end_offsets.tolist()])
        ]

    def _words(self, text: str) -> Iterator[list[str]]:
        for part in self._special_pattern.split(text):
            yield [part] if part in self._special else pretokenize(part)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Encode each text as packed token ids."""
        if self._memo_bytes > MEMO_BYTES:
            self._forget()
        words_per_text = [
            list(chain.from_iterable(self._words(text))) for text in texts
        ]
        uncached_words = list(
            set(chain.from_iterable(words_per_text)).difference(self._memo)
        )
        encoded = self.encode_words(list(map(str.encode, uncached_words)))
        self._memo.update(zip(uncached_words, encoded, strict=True))
        self._memo_bytes += _MEMO_ENTRY_BYTES * len(uncached_words) + sum(
            map(len, chain(uncached_words, encoded))
        )
        return [
            b"".join(map(self._memo.__getitem__, words)) for words in words_per_text
        ]

    def decode(self, encoded: list[bytes]) -> list[str]:
        """Decode each sequence of packed token ids to text."""
        texts = []
        for packed in encoded:
            ids = np.frombuffer(packed, _ID, len(packed) // _ID.itemsize)
            pieces = self._spellings.take(np.minimum(ids, len(self._pieces)))
            texts.append(
                str(
                    pieces.buffers()[2][: pieces.total_values_length],
                    "utf-8",
                    "replace",
                )
            )
        return texts


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise each text without truncation, adding packed ``token_ids`` and the token count ``n_tokens``.

    With ``round_trip``, the same pass also decodes the ids into a ``decoded`` column. No BOS or EOS tokens
    are added, but special tokens that appear in the text map to their ids. Null and empty texts have no tokens.
    """
    tokenizer = BpeTokenizer(vocabulary)

    def encode_batch(texts: list[str]) -> list[tuple]:
        ids = tokenizer.encode(texts)
        token_counts = [len(packed) // _ID.itemsize for packed in ids]
        return list(
            zip(ids, token_counts, tokenizer.decode(ids))
            if round_trip
            else zip(ids, token_counts)
        )

    output_fields = {"token_ids": "binary", "n_tokens": "bigint"} | (
        {"decoded": "string"} if round_trip else {}
    )
    encoded = apply_in_batches(
        encode_batch,
        col("text"),
        f"struct<{', '.join(map(' '.join, output_fields.items()))}>",
    )
    return restore_columns(
        with_struct_fields(
            set_aside(docs, list(output_fields), text=text_or_empty(text_column)),
            encoded,
        ),
        *output_fields,
    )


def decode(
    rows: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode packed token ids, including special tokens, into a ``decoded`` column.

    Null decodes to an empty string. Unknown ids and a trailing partial id are skipped, and invalid
    UTF-8 is replaced with U+FFFD.
    """
    ids = coalesce(named(ids_column), lit(b""))
    return rows.withColumn(
        "decoded", apply_in_batches(BpeTokenizer(vocabulary).decode, ids, "string")
    )


def unpack_token_ids(packed: Column) -> Column:
    """Unpack binary token ids into an integer array for use in SQL."""
    return transform(
        regexp_extract_all(F.hex(packed), lit(".{8}"), 0),
        lambda hex_id: conv(
            regexp_replace(hex_id, "(..)(..)(..)(..)", "$4$3$2$1"), 16, 10
        ).cast("int"),
    )
