"""Test the secret scanner against a reference that runs each regex over the full text.

All credentials in this file are either synthetic or published test vectors for their encoding.
"""

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landreel.llm import queries
from landreel.llm.checksums import BASE58, BASE62, has_valid_bech32_checksum
from landreel.llm.secret_scan import SECRET_RULES, SecretScanner, scan_secrets
from tests.llm.corpus import (
    collect_sorted_by_id,
    format_spans,
    make_documents_df,
    read_sample_rows,
    sha256,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = "token PassWord passwd secre API_key apikey ſecret AKIA Z7Z7Z7Z7 0123abcd ABCDEF = : ' 😀 x".split()


def reference_spans(text: str) -> list[tuple]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number: int, alphabet: str, length: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(length))
    )


def make_crc_token(prefix: str) -> str:
    body = "MadeUpToken".ljust(30, "z")
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)


def wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(range(74))
    return encode_base_n(
        int.from_bytes(
            payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
        ),
        BASE58,
        111,
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, " ", "token=", "0123456789abcdef"]),
        max_size=40,
    ).map("".join)
)
def test_prefilter_has_no_false_negatives(text):
    assert SecretScanner(SECRET_RULES).spans(text) == reference_spans(text)


@pytest.mark.parametrize(
    ("kind", "token"),
    [
        ("github_token", make_crc_token("ghp_")),
        ("npm_token", make_crc_token("npm_")),
        ("wallet_key", wallet_key()),
        ("age_key", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
    ],
    ids=["github", "npm", "wallet", "age"],
)
def test_detects_only_tokens_with_valid_checksum(kind, token):
    invalid_token = token[:20] + ("3" if token[20] == "2" else "2") + token[21:]
    assert SecretScanner(SECRET_RULES).spans(f"é {token}, {invalid_token}") == [
        (kind, 2, 2 + len(token))
    ]


def test_accepts_published_bech32_vectors():
    assert has_valid_bech32_checksum("A12UEL5L") and has_valid_bech32_checksum(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )


def test_redacts_secrets_and_preserves_other_text(spark):
    expected = {
        None: "",
        "the token: short": "the token: short",
        f"😀 token = '{'ab' * 20}' AKIA{'X' * 16}.": "😀 [ASSIGN]' [ACCESS].",
        "f" * 300_000 + " end": "[HEX] end",
        "é passwd=madeup " * 10_000: "é [ASSIGN] " * 10_000,
    }
    assert [
        row.redacted
        for row in collect_sorted_by_id(
            scan_secrets(make_documents_df(spark, list(expected)))
        )
    ] == list(expected.values())


def test_secrets_report_matches_reference_on_sample_data(spark, data_dir):
    for row, doc in zip(
        collect_sorted_by_id(queries.leaked_secrets(spark, data_dir)),
        read_sample_rows(data_dir),
        strict=True,
    ):
        spans = reference_spans(doc["text"])
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:6] == (*counts, sha256(format_spans(spans)), format_spans(spans))
