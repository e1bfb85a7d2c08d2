"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

import json
import os
from dataclasses import dataclass
from itertools import count
from pathlib import Path
from typing import Self

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"


def _build_byte_alphabet() -> dict[str, int]:
    """Build the character-to-byte map. Space and non-printable bytes use consecutive code points from U+0100."""
    unused = count(256)
    return {
        chr(byte if chr(byte).isprintable() and byte != 32 else next(unused)): byte
        for byte in range(256)
    }


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.

    Attributes:
        pieces: The bytes of each token, indexed by token id.
        merges: ``(left, right, merged)`` token ids in rank order.
        byte_tokens: The token id of each single byte.
        special: Special token ids, keyed by token text.
    """

    pieces: list[bytes]
    merges: list[tuple[int, int, int]]
    byte_tokens: list[int]
    special: dict[str, int]

    @classmethod
    def load(cls, path: str | Path | None = None) -> Self:
        """Load a tokenizer file on the submitting machine, by default the 50k vocabulary in ``TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE))
        config = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        ids = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        id_to_bytes = {
            token: bytes(map(alphabet.get, text))
            for text, token in ids.items()
            if text not in special
        }
        id_to_bytes |= {token: text.encode() for text, token in special.items()}
        merge_pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        return cls(
            [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)],
            [(ids[left], ids[right], ids[left + right]) for left, right in merge_pairs],
            [ids[character] for character in alphabet],
            special,
        )

    def __post_init__(self):
        known_ids = set(self.byte_tokens)
        for left, right, merged in self.merges:
            if left not in known_ids or right not in known_ids or merged in known_ids:
                raise ValueError(
                    "Every token must come from exactly one merge of earlier tokens."
                )
            known_ids.add(merged)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *[
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ],
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
