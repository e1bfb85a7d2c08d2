"""Predicates and arithmetic for doubles that may be null, NaN or infinite."""

import sys
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, greatest, lit, log1p, rint, when


def as_column(value: Column | str) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return col(value) if isinstance(value, str) else value


def is_finite(*values: Column | str) -> Column:
    """Return true where all values are finite. A range check suffices, as Spark orders NaN above every number."""
    max_double = sys.float_info.max
    return reduce(
        and_, (as_column(v).between(-max_double, max_double) for v in values), lit(True)
    )


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(F.abs(value) < float("inf"), as_column(value))


def floor_to_multiple(value: Column, step: float) -> Column:
    """Round ``value`` down to a multiple of ``step``, using doubles to support any magnitude."""
    quotient = value / step
    rounded = rint(quotient)
    return (rounded - (rounded > quotient).cast("double")) * step


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact for integers below 2**53."""
    return floor(value / divisor)


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds ``margin`` to a probability."""
    return 1.0 / (1.0 + exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the natural log loss for a 0/1 label in a form that is numerically stable for large margins."""
    return greatest(margin, lit(0.0)) - label * margin + log1p(exp(-F.abs(margin)))
