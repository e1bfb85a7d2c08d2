"""Document fingerprints that support set difference (Goodrich and Mitzenmacher, 2011; Eppstein et al., 2011).

A text is represented as the set of 64-bit digests of its paragraphs. Its sketch is an invertible Bloom
lookup table (IBLT): each digest is inserted into one cell in each of three rows, and each cell stores a
count, the XOR of its digests and the XOR of their checksums. Subtracting two sketches cancels the shared
paragraphs. The difference is decoded by peeling: a pure cell (one with a single digest) yields that
digest, and removing it can make other cells pure.

Sketches are stored as sparse arrays of non-empty cells, so cost scales with text size, not sketch width.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    conv,
    flatten,
    floor,
    get,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from landreel.functions.text import with_columns_evaluated_once
from landreel.llm.columns import (
    WHITESPACE_CHARS,
    bind_once,
    restore_columns,
    set_aside,
    text_or_empty,
    with_struct_fields,
)

SKETCH_ROWS = 3
# Cells per row in a fingerprint. Enough to decode about 60 differences, regardless of text length.
WIDTH = 32
WIDTH_GROWTH_FACTOR = 4
MAX_RETRIES = 12
# Each pass peels all pure cells, so the pass count is roughly logarithmic in the number of differences.
MAX_PEELING_PASSES = 40

# Cell fields and the number of hex digits each occupies in a serialized fingerprint.
_FIELD_HEX_WIDTHS = {"cell": 2, "count": 8, "digests": 16, "checks": 8}
_CELLS_SCHEMA = (
    "array<struct<cell bigint, count bigint, digests bigint, checks bigint>>"
)
_ITEMS_SCHEMA = "array<struct<digest bigint, sign bigint>>"


def paragraph_digests(text: Column) -> Column:
    """Return the distinct digests of a text's paragraphs, defined as its trimmed, non-blank lines."""
    paragraphs = regexp_extract_all(
        text, lit(rf"[^{WHITESPACE_CHARS}](?:[^\n]*[^{WHITESPACE_CHARS}])?"), 0
    )
    return array_distinct(
        transform(paragraphs, lambda paragraph: paragraph_digest(paragraph))
    )


def paragraph_digest(paragraph: Column) -> Column:
    """Hash a paragraph to a non-negative bigint."""
    return shiftrightunsigned(xxhash64(paragraph), 1)


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 32)


def _make_cell(*values: Column) -> Column:
    return struct(
        *[
            value.cast("bigint").alias(name)
            for name, value in zip(_FIELD_HEX_WIDTHS, values, strict=True)
        ]
    )


def _cell_index(digest: Column, row: Column, width: Column) -> Column:
    """Return a digest's cell index in ``row``. The width salts the hash so retries do not repeat collisions."""
    return row * width + pmod(xxhash64(digest, (width + row).cast("bigint")), width)


def _entries(digest: Column, sign: Column, width: Column) -> Column:
    return array(
        *[
            _make_cell(
                _cell_index(digest, lit(row), width), sign, digest, _checksum(digest)
            )
            for row in range(SKETCH_ROWS)
        ]
    )


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate ``entries`` by cell index and return the non-empty cells in index order."""

    def add_cells(a: Column, b: Column) -> Column:
        return _make_cell(
            a.cell,
            a["count"] + b["count"],
            a.digests.bitwiseXOR(b.digests),
            a.checks.bitwiseXOR(b.checks),
        )

    def aggregate_sorted(sorted_entries: Column) -> Column:
        def sum_groups(starts: Column) -> Column:
            def sum_group(start: Column, i: Column) -> Column:
                tail_length = (
                    coalesce(get(starts, i + 1), size(sorted_entries)) - start - 1
                )
                return aggregate(
                    F.slice(sorted_entries, start + 2, tail_length),
                    get(sorted_entries, start),
                    add_cells,
                )

            return transform(starts, sum_group)

        group_starts = transform(
            sorted_entries,
            lambda entry, i: when(
                ~entry.cell.eqNullSafe(get(sorted_entries, i - 1).cell), i
            ),
        )
        return bind_once(array_compact(group_starts), sum_groups)

    cells = bind_once(sort_array(entries.cast(_CELLS_SCHEMA)), aggregate_sorted)
    return F.filter(
        cells,
        lambda cell: cell["count"].bitwiseOR(cell.digests).bitwiseOR(cell.checks) != 0,
    )


def _build_sketch(digests: Column, width: Column) -> Column:
    return _sum_by_cell(
        flatten(transform(digests, lambda digest: _entries(digest, lit(1), width)))
    )


def _serialize_sketch(sketch: Column) -> Column:
    def encode_cell(cell: Column) -> Column:
        return concat(
            *[
                lpad(F.hex(cell[name]), hex_width, "0")
                for name, hex_width in _FIELD_HEX_WIDTHS.items()
            ]
        )

    return array_join(transform(sketch, encode_cell), "")


def _deserialize_sketch(fingerprint: Column) -> Column:
    def decode_cell(cell_hex: Column) -> Column:
        values, start = [], 1
        for hex_width in _FIELD_HEX_WIDTHS.values():
            values.append(conv(substring(cell_hex, start, hex_width), 16, 10))
            start += hex_width
        return _make_cell(*values)

    return transform(
        regexp_extract_all(
            fingerprint, lit(f".{{{sum(_FIELD_HEX_WIDTHS.values())}}}"), 0
        ),
        decode_cell,
    )


def _subtract_and_peel(old_sketch: Column, new_sketch: Column, width: Column) -> Column:
    """Subtract two sketches and peel, returning the decoded ``items``, remaining ``cells`` and ``width``."""

    def make_state(cells: Column, items: Column, is_stalled: Column) -> Column:
        fields = {
            "cells": cells.cast(_CELLS_SCHEMA),
            "items": items.cast(_ITEMS_SCHEMA),
            "stuck": is_stalled,
            "width": width,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    def is_pure(cell: Column) -> Column:
        index_matches = (
            _cell_index(cell.digests, floor(cell.cell / width), width) == cell.cell
        )
        return (
            (F.abs(cell["count"]) == 1)
            & (_checksum(cell.digests) == cell.checks)
            & index_matches
        )

    def peel(state: Column, _: Column) -> Column:
        def remove_items(items: Column) -> Column:
            inverse_entries = flatten(
                transform(items, lambda item: _entries(item.digest, -item.sign, width))
            )
            return make_state(
                _sum_by_cell(concat(state.cells, inverse_entries)),
                concat(state["items"], items),
                size(items) == 0,
            )

        pure_items = transform(
            F.filter(state.cells, is_pure),
            lambda cell: struct(cell.digests, cell["count"]),
        )
        decoded_items = _deduplicate_items(pure_items.cast(_ITEMS_SCHEMA))
        return when(state.stuck | (size(state.cells) == 0), state).otherwise(
            bind_once(decoded_items, remove_items)
        )

    negated_old = transform(
        old_sketch, lambda cell: cell.withField("count", -cell["count"])
    )
    initial_state = make_state(
        _sum_by_cell(concat(new_sketch, negated_old)), array(), lit(False)
    )
    return aggregate(array_repeat(lit(0), MAX_PEELING_PASSES), initial_state, peel)


def _deduplicate_items(items: Column) -> Column:
    """Deduplicate by sorting, since ``array_distinct`` takes quadratic time on arrays of structs."""
    return bind_once(
        sort_array(items),
        lambda arr: F.filter(arr, lambda item, i: ~item.eqNullSafe(get(arr, i - 1))),
    )


def _diff_columns(peeled: Column) -> list[Column]:
    def digests_with_sign(sign: int) -> Column:
        return sort_array(
            F.filter(peeled["items"], lambda item: item.sign == sign)["digest"]
        )

    return [
        digests_with_sign(-1).alias("removed"),
        digests_with_sign(1).alias("added"),
        (size(peeled.cells) == 0).alias("complete"),
    ]


def compute_fingerprint(text: Column) -> Column:
    """Return a text's sketch as at most 3,264 hex digits. Null, empty and blank texts yield an empty string.

    The fingerprint is independent of paragraph order and duplicate paragraphs.
    """
    return _serialize_sketch(
        _build_sketch(paragraph_digests(coalesce(text, lit(""))), lit(WIDTH))
    )


def subtract_fingerprints(old: Column, new: Column) -> Column:
    """Diff two fingerprints, returning the ``removed`` and ``added`` digests and whether decoding is ``complete``."""
    return bind_once(
        _subtract_and_peel(
            _deserialize_sketch(old), _deserialize_sketch(new), lit(WIDTH)
        ),
        lambda peeled: struct(*_diff_columns(peeled)),
    )


def compare_versions(
    pairs_df: DataFrame, old_column: str, new_column: str
) -> DataFrame:
    """Diff two text columns, adding ``old_fingerprint``, ``new_fingerprint``, the ``removed`` and
    ``added`` paragraph digests, and ``likeness``, the Jaccard similarity of the paragraph sets.

    If decoding fails, it is retried with sketches four times wider on each attempt. ``sketch_width``
    is the final width, and ``complete`` indicates whether decoding succeeded. Two texts with no
    paragraphs have a likeness of 1. Each row is processed independently, without a shuffle.
    """
    output_columns = [
        "old_fingerprint",
        "new_fingerprint",
        "removed",
        "added",
        "complete",
        "sketch_width",
        "likeness",
    ]
    texts_df = set_aside(
        pairs_df,
        output_columns,
        old_text=text_or_empty(old_column),
        new_text=text_or_empty(new_column),
    )
    old_digests = col("old")
    new_digests = col("new")
    digests_df = with_columns_evaluated_once(
        texts_df,
        old=paragraph_digests(col("old_text")),
        new=paragraph_digests(col("new_text")),
    )
    sketches_df = with_columns_evaluated_once(
        digests_df,
        old_sketch=_build_sketch(old_digests, lit(WIDTH)),
        new_sketch=_build_sketch(new_digests, lit(WIDTH)),
    )

    def retry_if_incomplete(previous_attempt: Column, width: Column) -> Column:
        next_attempt = _subtract_and_peel(
            _build_sketch(old_digests, width), _build_sketch(new_digests, width), width
        )
        return when(size(previous_attempt.cells) == 0, previous_attempt).otherwise(
            next_attempt
        )

    first_attempt = _subtract_and_peel(col("old_sketch"), col("new_sketch"), lit(WIDTH))
    peeled = aggregate(
        lit(
            [WIDTH * WIDTH_GROWTH_FACTOR**retry for retry in range(1, MAX_RETRIES + 1)]
        ),
        first_attempt,
        retry_if_incomplete,
    )
    diff = bind_once(
        peeled,
        lambda result: struct(
            *_diff_columns(result), result.width.alias("sketch_width")
        ),
    )
    jaccard = try_divide(
        size(old_digests) - size("removed"), size(old_digests) + size("added")
    )
    return restore_columns(
        with_struct_fields(sketches_df, diff),
        "removed",
        "added",
        "complete",
        "sketch_width",
        likeness=coalesce(jaccard, lit(1.0)),
        old_fingerprint=_serialize_sketch(col("old_sketch")),
        new_fingerprint=_serialize_sketch(col("new_sketch")),
    )
