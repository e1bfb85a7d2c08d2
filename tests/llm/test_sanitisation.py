"""Test PII redaction and term generalisation against regex and in-memory reference implementations.

All addresses, numbers and names in this file are synthetic.
"""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from landreel.llm import queries
from landreel.llm.entities import find_pii_spans
from landreel.llm.sanitisation import DisclosurePolicy, sanitise
from tests.llm.corpus import (
    collect_sorted_by_id,
    format_spans,
    make_documents_df,
    generate_text,
    read_sample_rows,
    sha256,
)


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(card_digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(card_digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes(spark):
    fragments = "a@b.c _ @ . - + ( ) 1 00 255 256 1.2.3 4111111111111111 +49301234567 é 😀 x".split() + [
        " ",
        "\n",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    rows = collect_sorted_by_id(
        make_documents_df(spark, texts).select(
            "doc_id", find_pii_spans(col("text")).alias("spans")
        )
    )
    for row, text in zip(rows, texts, strict=True):
        assert [
            (s.kind, s.start, s.end) for s in row.spans if s.kind in REFERENCE_DETECTORS
        ] == reference_spans(text), text


def test_redacts_entities_and_preserves_other_text(spark):
    expected = {
        None: "",
        "😀 a@b.org﻿ at 10.0.0.255, 4111-1111-1111-1111.": "😀 [EMAIL]﻿ at [IP], [CARD].",
        "10.0.0.256 or 4111111111111112 or +1 234": "10.0.0.256 or 4111111111111112 or +1 234",
        "me@10.0.0.1!": "[EMAIL]!",
        "+1 (269) 555-0100 5500005555555559 then": "[NUMBER] [NUMBER] then",
        "7" * 300_000
        + " "
        + "a" * 300_000
        + " @": "7" * 300_000
        + " "
        + "a" * 300_000
        + " @",
        "z@" + "b." * 100_000 + "c": "[EMAIL]",
        "".join(f"é u{i}@x.org " for i in range(10_000)): "é [EMAIL] " * 10_000,
    }
    rows = collect_sorted_by_id(
        sanitise(
            make_documents_df(spark, list(expected)), DisclosurePolicy(min_texts=2)
        )
    )
    assert [row.sanitised for row in rows] == list(expected.values())


def test_generalises_every_name_in_long_contact_list(spark):
    contacts = "".join(f"name{i} at u{i}@x.org\n" for i in range(10_000))
    rows = collect_sorted_by_id(
        sanitise(make_documents_df(spark, [contacts, "a name at last", "at the name"]))
    )
    assert [row.sanitised for row in rows] == [
        "nam* at [EMAIL]\n" * 10_000,
        "a name at last",
        "at the name",
    ]


def test_generalises_or_removes_disclosive_terms(spark):
    expected = {
        "the Harbourmaster Zylberg, z@port.org": "the Har* [REMOVED], [EMAIL]",
        "Z@PORT.org: the harbourmaster is ZYLBERG": "[EMAIL]: the har* is [REMOVED]",
        "the quixotic q@port.org": "the quixotic [EMAIL]",
        **{f"the hard way {i}": f"the hard way {i}" for i in range(40)},
    }
    texts = [*expected, "the quixotic q@port.org"]
    rows = collect_sorted_by_id(
        sanitise(make_documents_df(spark, texts), DisclosurePolicy(min_texts=2))
    )
    assert [row.sanitised for row in rows] == [expected[text] for text in texts]


FILLER = " and so on" * 40


@pytest.mark.parametrize(
    "expected",
    [
        {f"Zylberg{FILLER} z@port.org": f"[REMOVED]{FILLER} [EMAIL]"},
        {
            f"Zylberg{FILLER * repeats} z@port.org": f"[REMOVED]{FILLER * repeats} [EMAIL]"
            for repeats in range(6)
        },
        {
            f"Zylberg{FILLER} z@port.org": f"[REMOVED]{FILLER} [EMAIL]",
            **{
                f"Zylberg z@port.org{FILLER * repeats}": f"[REMOVED] [EMAIL]{FILLER * repeats}"
                for repeats in range(9)
            },
        },
        {
            "Zylberg zylberg@port.org": "[REMOVED] [EMAIL]",
            **{
                f"zylberg@port.org{FILLER * repeats}": f"[EMAIL]{FILLER * repeats}"
                for repeats in range(5)
            },
        },
        {"zylberg10.0.0.1": "[REMOVED][IP]"},
    ],
    ids=[
        "far",
        "mostly far",
        "mostly adjacent",
        "mostly inside the address",
        "attached",
    ],
)
def test_removes_disclosive_term_regardless_of_distance_to_entity(spark, expected):
    rows = collect_sorted_by_id(
        sanitise(make_documents_df(spark, [*expected, *[FILLER] * 60]))
    )
    assert [row.sanitised for row in rows] == [*expected.values(), *[FILLER] * 60]


@pytest.mark.parametrize(
    "policy", [DisclosurePolicy(), DisclosurePolicy(max_disclosure=0.6, min_texts=2)]
)
def test_long_texts_with_shared_entities_match_brute_force(spark, policy):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    email_groups = [
        [f"u{group_id}n{i}@x.org" for i in range(1 + group_id % 3)]
        for group_id in range(80)
    ]
    docs = [
        rng.choices(words, weights, k=120)
        + sum(rng.sample(email_groups, rng.randint(0, 3)), [])
        for _ in range(120)
    ]
    texts = [" ".join(doc) for doc in docs + docs[:5] * 2]

    def extract_term_forms(text):
        return {
            form for term in re.findall(r"\w+", text) for form in (term, term[:3] + "*")
        }

    def extract_entities(text):
        return {word for word in text.split() if "@" in word}

    inverted_index = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for token in extract_term_forms(text) | extract_entities(text):
            inverted_index[token].add(doc_id)

    def is_disclosive(form, entity):
        shared_doc_ids = inverted_index[form] & inverted_index[entity]
        information_content = math.log(len(texts) / len(inverted_index[entity]))
        pmi = information_content + math.log(
            len(shared_doc_ids) / len(inverted_index[form])
        )
        return (
            len({texts[i] for i in shared_doc_ids}) >= policy.min_texts
            and pmi >= policy.max_disclosure * information_content
        )

    def sanitise_word(word, doc_entities):
        stem = word[:3] + "*"
        if word in doc_entities:
            return "[EMAIL]"
        if any(is_disclosive(stem, entity) for entity in doc_entities):
            return "[REMOVED]"
        return (
            stem
            if any(is_disclosive(word, entity) for entity in doc_entities)
            else word
        )

    expected = [
        " ".join(sanitise_word(word, extract_entities(text)) for word in text.split())
        for text in texts
    ]
    assert "*" in "".join(expected) and "[REMOVED]" in "".join(expected)
    assert [
        row.sanitised
        for row in collect_sorted_by_id(
            sanitise(make_documents_df(spark, texts), policy)
        )
    ] == expected


@pytest.mark.parametrize("min_texts", [1, 2])
def test_disclosure_matches_in_memory_reference(spark, min_texts):
    policy = DisclosurePolicy(max_disclosure=0.5, min_texts=min_texts, stem_length=5)
    rng = random.Random(2)
    contexts = [
        (generate_text(seed, 12).split(), generate_text(-seed, 12).split())
        for seed in range(1, 250)
    ]
    docs = [(*context, rng.choice([*"abcdefgh", *[None] * 8])) for context in contexts]
    docs += [doc for doc in docs if doc[2]][:3] * 4

    def get_term_forms(terms):
        return {*terms, *(term[:5] + "*" for term in terms)}

    def get_doc_forms(doc):
        return get_term_forms(doc[0] + doc[1])

    texts = [
        " ".join([*before, *([f"{name}@x.y"] if name else []), *after])
        for before, after, name in docs
    ]
    form_counts = Counter(
        form for before, after, _ in docs for form in get_term_forms(before + after)
    )
    entity_counts = Counter(doc[2] for doc in docs)
    texts_by_entity_and_form = defaultdict(list)
    for doc, text in zip(docs, texts, strict=True):
        for form in get_doc_forms(doc):
            texts_by_entity_and_form[doc[2], form].append(text)

    def is_disclosive(form, doc):
        shared_texts = (
            texts_by_entity_and_form[doc[2], form]
            if doc[2] and form in get_doc_forms(doc)
            else []
        )
        information_content = math.log(len(docs) / entity_counts[doc[2]])
        return (
            len(set(shared_texts)) >= min_texts
            and math.log(len(shared_texts) / form_counts[form])
            >= -0.5 * information_content
        )

    def sanitise_term(term, doc):
        stem = term[:5] + "*"
        return (
            "[EMAIL]"
            if "@" in term
            else (
                "[REMOVED]"
                if is_disclosive(stem, doc)
                else stem if is_disclosive(term, doc) else term
            )
        )

    expected = [
        " ".join(sanitise_term(term, doc) for term in text.split())
        for doc, text in zip(docs, texts)
    ]
    assert "*" in "".join(expected) and "[REMOVED]" in "".join(expected)
    assert [
        row.sanitised
        for row in collect_sorted_by_id(
            sanitise(make_documents_df(spark, texts), policy)
        )
    ] == expected


def test_pii_report_matches_reference_on_sample_data(spark, data_dir):
    for row, doc in zip(
        collect_sorted_by_id(queries.personal_data(spark, data_dir)),
        read_sample_rows(data_dir),
        strict=True,
    ):
        spans = reference_spans(doc["text"])
        assert row[1:6] == (
            *(sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS),
            sha256(format_spans(spans)),
        )
        assert set(format_spans(spans).split(",")) - {""} <= set(row.spans.split(","))
        assert (row.sanitised_sha256 == sha256(doc["text"])) == (row.spans == "")
