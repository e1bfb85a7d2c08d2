"""Feeding Python with pieces of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from landreel.functions.arrays import split_by_budget

SLICE_BYTES = 1 << 20


def apply_in_batches(
    function: Callable[[list], list], values: Column, result: str
) -> Column:
    """Apply ``function`` to lists of non-null strings or bytes; it gives one ``result`` for each.

    A list holds about a mebibyte or one long value, so working memory does not follow Arrow's batch size.
    """
    declared = DataType.fromDDL(result)
    arrow_type = to_arrow_type(declared)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.binary_length(batch).to_numpy().astype(np.int64)
            for part in split_by_budget(sizes, SLICE_BYTES):
                yield pa.array(function(batch[part].to_pylist()), arrow_type)

    return arrow_udf(apply, declared)(values)


def find_group_starts(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """The first row of each run of equal numeric ``keys``."""
    values = np.stack([rows[key].to_numpy() for key in keys])
    return np.flatnonzero(np.r_[True, (values[:, 1:] != values[:, :-1]).any(axis=0)])


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Cut sorted batches anew, so that no group of equal ``keys`` is divided.

    Unlike ``applyInArrow`` this hands over thousands of small groups in one call.
    """
    held = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*held, batch])
        last = find_group_starts(rows, keys)[-1]
        if last:
            yield rows[:last]
        held = rows[last:].to_batches()
    if held:
        yield pa.Table.from_batches(held)
