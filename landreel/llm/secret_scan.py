"""Scanning texts for credentials.

One Aho-Corasick pass finds the keywords of all rules. A rule's pattern is tried only where one of
its keywords begins, and a match must then pass the rule's check, such as an embedded checksum.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landreel.llm.batches import apply_in_batches
from landreel.llm.checksums import (
    BASE58,
    BECH32,
    has_valid_base58_checksum,
    has_valid_bech32_checksum,
    has_valid_crc32,
)
from landreel.llm.columns import (
    restore_columns,
    set_aside,
    text_or_empty,
    with_struct_fields,
)
from landreel.llm.spans import redacted

BASE_KINDS = ("assign", "access", "hex")

# Keywords are sought without regard to case and with all hex digits alike. That makes any run of
# them a keyword, so even keys without a prefix need no pattern to be run over the whole text.
_NORMALISATION_TABLE = bytes(
    ord("0") if chr(code) in string.hexdigits else code
    for code in bytes(range(256)).lower()
)


@dataclass(frozen=True)
class SecretRule:
    """A ``kind`` of secret: the matches of ``pattern`` that ``accepts`` lets pass.

    Every match must begin with one of the ASCII ``keywords``, none of which may contain another.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[re.Match], bool] = bool


SECRET_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule("access", ("AKIA",), "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", ("0" * 24,), "[0-9a-f]{24,}"),
    SecretRule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        lambda match: has_valid_crc32(match[0]),
    ),
    SecretRule(
        "npm_token",
        ("npm_",),
        r"npm_[A-Za-z0-9]{36}",
        lambda match: has_valid_crc32(match[0]),
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        f"[xyz]prv[{BASE58}]{{107}}",
        lambda match: has_valid_base58_checksum(match[0]),
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        f"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        lambda match: has_valid_bech32_checksum(match[0]),
    ),
)


def _normalise_for_search(text: str) -> str:
    """The text as the keyword search sees it, with one character for each code point."""
    return (
        text.encode("ascii", "replace").translate(_NORMALISATION_TABLE).decode("ascii")
    )


class SecretScanner:
    """Finds the secrets in lists of texts within one task."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        owners = defaultdict(list)
        for number, rule in enumerate(rules):
            for keyword in set(map(_normalise_for_search, rule.keywords)):
                owners[keyword].append(number)
        self._keywords = ahocorasick.Automaton()
        for keyword, numbers in owners.items():
            self._keywords.add_word(keyword, (len(keyword), numbers))
        self._keywords.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Kind, start and end of each secret, by start and then in the order of the rules."""
        found, resume = [], [0] * len(self._rules)
        for last, (length, numbers) in self._keywords.iter(_normalise_for_search(text)):
            start = last + 1 - length
            for number in numbers:
                if start >= resume[number] and (
                    match := self._patterns[number].match(text, start)
                ):
                    resume[number] = match.end()
                    if self._rules[number].accepts(match):
                        found.append((start, number, match.end()))
        return [
            (self._rules[number].kind, start, end)
            for start, number, end in sorted(found)
        ]


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add each whole text's ``spans`` (``kind``, ``start``, ``end``) and the text with them ``redacted``.

    Each rule takes its leftmost non-overlapping matches, and one that fails its check is dropped
    without a retry inside it. Spans of different rules may overlap. Null and empty texts have no
    spans and come out empty. Rows are scanned one by one, so equal texts get equal results.
    """
    scanner = SecretScanner(rules)
    text = col("text")
    spans = col("found")
    found = apply_in_batches(
        lambda texts: [(scanner.spans(text),) for text in texts],
        text,
        "struct<found array<struct<kind string, start int, end int>>>",
    )
    scanned = with_struct_fields(
        set_aside(docs, ["spans", "redacted"], text=text_or_empty(text_column)), found
    )
    return restore_columns(scanned, spans=spans, redacted=redacted(text, spans))
