"""Column expressions shared across operators. None of them runs Python on the executors."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"
DIGEST_BYTES = 16
_PASSTHROUGH_PREFIX = "_aside_"


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(named(name), lit("")))


def digest(value: Column) -> Column:
    """Hash a text to a 16-byte join key. An 8-byte key would collide on a large corpus."""
    return unhex(substring(sha2(value, 256), 1, 2 * DIGEST_BYTES))


def word_count(text: Column) -> Column:
    """Count the words in a text, using ASCII whitespace as the delimiter."""
    return regexp_count(text, lit(f"[^{WHITESPACE_CHARS}]+")).cast("bigint")


def null_safe_key(value: Column) -> Column:
    """Wrap a join key in a struct so that nulls compare equal."""
    return struct(value.alias("value"))


def set_aside(rows: DataFrame, replaced: Sequence[str], **working: Column) -> DataFrame:
    """Add the ``working`` columns, drop the ``replaced`` ones, and give the rest passthrough aliases.

    This prevents name collisions between the caller's columns and an operator's own.
    Use ``restore_columns`` to restore the original names.
    """
    retained_names = set(rows.drop(*replaced).columns)
    alias_to_name = {
        f"{_PASSTHROUGH_PREFIX}{i}_{name.encode().hex()}": name
        for i, name in enumerate(rows.columns)
    }
    aliased_df = rows.select("*", *_strip_aliases(working.values())).toDF(
        *alias_to_name, *working
    )
    return aliased_df.drop(
        *[alias for alias, name in alias_to_name.items() if name not in retained_names]
    )


def restore_columns(rows: DataFrame, /, *added: str, **computed: Column) -> DataFrame:
    """Select the passthrough columns under their original names, followed by ``added`` and ``computed``."""
    aliases = [name for name in rows.columns if name.startswith(_PASSTHROUGH_PREFIX)]
    original_names = [
        bytes.fromhex(alias.rpartition("_")[2]).decode() for alias in aliases
    ]
    return rows.select(*aliases, *added, *_strip_aliases(computed.values())).toDF(
        *original_names, *added, *computed
    )


def _strip_aliases(columns: Iterable[Column]) -> list[Column]:
    """Assign placeholder aliases, since a lambda can confuse an alias with a same-named input column in one select."""
    return [column.alias(f"_unnamed_{i}") for i, column in enumerate(columns)]


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it only once regardless of downstream use."""
    return rows.select("*", inline(array(struct_col)))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark re-evaluates every reference."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array with an associative ``combine``, using doubling strides.

    Appending to an accumulator would copy it for every element, which takes quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(acc, i - stride), x)
            ),
        )

    return bind_once(
        values,
        lambda initial: aggregate(_power_of_two_strides(initial), initial, scan_step),
    )


def with_binary_search(
    values: Column, body: Callable[[Callable[[Column], Column]], Column]
) -> Column:
    """Return ``body(contains)``, where ``contains`` tests membership in ``values`` by binary search."""

    def apply_body(sorted_values: Column, strides: Column) -> Column:
        def contains(target: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                return when(
                    get(sorted_values, index + stride) <= target, index + stride
                ).otherwise(index)

            return get(sorted_values, aggregate(strides, lit(0), advance)) == target

        return body(lambda value: bind_once(value, contains))

    return bind_once(
        sort_array(values),
        lambda arr: bind_once(
            reverse(_power_of_two_strides(arr)), partial(apply_body, arr)
        ),
    )


def _power_of_two_strides(values: Column) -> Column:
    """Return the powers of two up to approximately the array's length."""
    exponents = sequence(lit(0), log2(size(values) + 1).cast("int"))
    return transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
