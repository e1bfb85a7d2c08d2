"""Finding, listing and replacing spans of a text with built-in functions.

A span is a struct with ``start`` and ``end`` in code points, counted from 0 and with the end excluded.
Arrays of spans are ordered by start, and may overlap. All costs are near linear in text and spans.
"""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from landreel.llm.columns import bind_once, prefix_scan

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")


def find_match_spans(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that is never empty, each with its ``value``."""

    def locate(values: Column) -> Column:
        before = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(before, values, lambda gap, value: length(gap) + length(value)),
            add,
        )
        return zip_with(
            values,
            when(size(values) > 0, ends).otherwise(array()),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, and then by the place of their ``kind`` in ``kinds``."""
    order = lit(list(kinds))
    keyed = transform(
        spans,
        lambda span: struct(
            span.start, array_position(order, span.kind), span.alias("span")
        ),
    )
    return sort_array(keyed)["span"]


def _running_max_end(spans: Column) -> Column:
    """How far the spans before each one reach, and at the end how far all of them do."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def drop_nested_spans(
    spans: Column, also: Callable[[Column], Column] = lambda span: lit(False)
) -> Column:
    """The spans that cover something which no earlier one does, and ``also`` those that pass a test."""
    return bind_once(
        _running_max_end(spans),
        lambda covered: F.filter(
            spans, lambda span, i: (span.end > get(covered, i)) | also(span)
        ),
    )


def gaps(text: Column, spans: Column) -> Column:
    """The ``start`` and ``text`` of what lies before each span and after the last; some may be empty."""

    # Cutting UTF-8 at a code point scans it from its start. With four bytes for each there is no scan.
    def cut(wide: Column) -> Column:
        def gap(start: Column, end: Column) -> Column:
            piece = substr(wide, 4 * start + 1, 4 * greatest(end - start, lit(0)))
            # The decoder drops one leading mark, so it gets its own and leaves the text's alone.
            marked = concat(lit(_BYTE_ORDER_MARK), piece)
            return struct(start.alias("start"), decode(marked, "UTF-32").alias("text"))

        return zip_with(
            _running_max_end(spans), array_append(spans["start"], length(text)), gap
        )

    return bind_once(encode(text, "UTF-32"), cut)


def placeholder(span: Column) -> Column:
    """The span's kind as in ``[EMAIL]``."""
    return concat(lit("["), upper(span.kind), lit("]"))


def redacted(
    text: Column, spans: Column, replacement: Callable[[Column], Column] = placeholder
) -> Column:
    """The text with every span replaced. A span that lies within earlier ones leaves no trace."""

    def rewrite(outer: Column) -> Column:
        pieces = zip_with(
            gaps(text, outer)["text"],
            transform(outer, replacement),
            lambda gap, stand_in: concat_ws("", gap, stand_in),
        )
        return array_join(pieces, "")

    return when(
        size(spans) > 0, bind_once(drop_nested_spans(spans), rewrite)
    ).otherwise(text)


def span_audit_columns(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """An audit trail that holds none of the text: ``n_<kind>`` for each of the base ``kinds``, the
    ``base_sha256`` of their listing, and the listing of all ``spans`` as ``kind:start:end,...``.
    """

    def listing(chosen: Column) -> Column:
        return array_join(
            transform(chosen, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def of_kind(*wanted: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*wanted))

    counts = [size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds]
    return [
        *counts,
        sha2(listing(of_kind(*kinds)), 256).alias("base_sha256"),
        listing(spans).alias("spans"),
    ]
