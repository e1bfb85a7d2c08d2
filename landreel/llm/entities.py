"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from landreel.llm.columns import bind_once
from landreel.llm.spans import find_match_spans, sort_spans, drop_nested_spans

BASE_KINDS = ("email", "ip", "card", "phone")

# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
# Space-separated numbers match as one and fail the length check. These patterns match them individually.
CONTIGUOUS_CARD_PATTERN = r"[0-9]{12,}+"
PHONE_BEFORE_NUMBER_PATTERN = r"\+[0-9](?:[\x20().-]{0,2}[0-9]){8,14}(?=\x20[0-9])"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(digits: Column) -> Column:
    return length(digits).between(9, 15)


def _is_card(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(split(reverse(digits), "").cast("array<int>"), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return when(length(digits).between(12, 19), checksum % 10 == 0)


def find_pii_spans(text: Column) -> Column:
    """Return the PII spans in a text, each with its ``kind`` and a normalised ``value`` identifying the entity.

    Each base kind is matched independently, and matches that fail validation are dropped. The
    ``number`` kind covers card and phone numbers that were missed because of an adjacent number.
    """

    def find_spans(
        kind: str,
        prefilter: Column,
        pattern: str,
        normalise: Callable,
        is_valid: Callable,
    ) -> Column:
        candidates = transform(
            find_match_spans(text, pattern),
            lambda match: match.withField("value", normalise(match.value)).withField(
                "kind", lit(kind)
            ),
        )
        return when(
            prefilter, F.filter(candidates, lambda span: is_valid(span.value))
        ).otherwise(array())

    def find_all_spans(has_digit: Column) -> Column:
        return concat(
            find_spans("email", text.contains("@"), EMAIL_PATTERN, lower, isnotnull),
            find_spans("ip", has_digit, IP_PATTERN, lambda value: value, _is_ip),
            find_spans("card", has_digit, CARD_PATTERN, _extract_digits, _is_card),
            find_spans(
                "phone", text.contains("+"), PHONE_PATTERN, _extract_digits, _is_phone
            ),
            find_spans(
                "number", has_digit, CONTIGUOUS_CARD_PATTERN, _extract_digits, _is_card
            ),
            find_spans(
                "number",
                text.contains("+"),
                PHONE_BEFORE_NUMBER_PATTERN,
                _extract_digits,
                _is_phone,
            ),
        )

    sorted_spans = sort_spans(
        bind_once(text.rlike("[0-9]"), find_all_spans), [*BASE_KINDS, "number"]
    )
    return bind_once(
        sorted_spans,
        lambda spans: drop_nested_spans(
            spans, also=lambda span: span.kind.isin(*BASE_KINDS)
        ),
    )
