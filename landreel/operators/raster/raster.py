"""A distributed raster backed by a DataFrame with one piece per row."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landreel.operators.raster.piece import (
    PIECE_COLUMNS,
    PIECE_SCHEMA,
    TILE_KEY,
    Piece,
    overlay_pieces,
)
from landreel.runtime import spread

# Rows are deserialized and serialized in batches of about this size, since each step copies its batch.
BYTES_PER_BATCH = 1 << 20
ROWS_PER_BATCH = 128
ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Record = dict[str, Any]
# Maps each label name to its SQL type.
LabelTypes = Mapping[str, str]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to ``BYTES_PER_BATCH``, unless the session already sets a limit.

    Spark's 64 MB default assumes narrow rows. Tiles fill batches to that limit, and each worker holds several.
    """
    if spark.conf.get(ARROW_MAX_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_MAX_BYTES_KEY, BYTES_PER_BATCH)


def split_batches(batches: Batches) -> Batches:
    """Split Arrow batches into zero-copy slices of about ``BYTES_PER_BATCH``."""
    for batch in batches:
        rows_per_slice = max(len(batch) * BYTES_PER_BATCH // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def records(batches: Batches) -> Iterator[Record]:
    """Yield the rows of Arrow batches as dicts."""
    for batch in split_batches(batches):
        yield from batch.to_pylist()


def _batch_records(rows: Iterable[Record]) -> Iterator[list[Record]]:
    """Group rows into batches, flushing at ``ROWS_PER_BATCH`` rows or ``BYTES_PER_BATCH`` of binary data."""
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += sum(len(value) for value in row.values() if isinstance(value, bytes))
        if len(batch) == ROWS_PER_BATCH or n_bytes >= BYTES_PER_BATCH:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def map_to_records(
    df: DataFrame, func: Callable[[Batches], Iterable[Record]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields large rows one at a time. Missing fields become null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Batches) -> Batches:
        for rows in _batch_records(func(batches)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


@dataclass(frozen=True)
class Raster:
    """A DataFrame (``rows``) and the function (``read``) that each task uses to decode it into pieces.

    Transformations between two shuffles are fused into ``read``, so a piece is serialized between
    the JVM and Python once per stage rather than once per transformation.
    """

    rows: DataFrame
    read: Callable[[Batches], Iterable[Piece]]
    labels: LabelTypes

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Create a raster from a DataFrame with the piece columns. All other columns become labels."""
        labels = {name: dtype for name, dtype in df.dtypes if name not in PIECE_COLUMNS}
        return cls(df, lambda batches: map(Piece.from_row, records(batches)), labels)

    def map_partitions(
        self,
        func: Callable[[Iterable[Piece]], Iterable[Piece]],
        labels: LabelTypes | None = None,
    ) -> Self:
        """Apply ``func`` to the pieces of each partition, dropping empty output pieces."""
        read = self.read
        return Raster(
            self.rows,
            lambda batches: (
                piece for piece in func(read(batches)) if piece.values.size
            ),
            self.labels if labels is None else labels,
        )

    def flat_map(
        self, func: Callable[[Piece], Iterable[Piece]], labels: LabelTypes | None = None
    ) -> Self:
        """Map each piece to zero or more pieces."""
        return self.map_partitions(
            lambda pieces: chain.from_iterable(map(func, pieces)), labels
        )

    def unlabelled(self) -> Self:
        """Return the raster without its label columns."""
        return Raster(self.rows, self.read, {})

    def merged(self, precedence: Sequence[str] = ()) -> Self:
        """Shuffle and merge into one piece per tile and label combination. Pieces must not span tiles.

        The ``precedence`` labels are excluded from the grouping key; on overlap, the highest takes priority.
        """
        labels = {
            name: dtype for name, dtype in self.labels.items() if name not in precedence
        }
        group_cols = [*labels, *TILE_KEY]
        ordered = Raster.of(
            spread(self.frame(), *group_cols).sortWithinPartitions(
                *group_cols, *precedence
            )
        )
        return ordered.map_partitions(
            lambda pieces: merge_consecutive_pieces(pieces, list(labels)), labels
        )

    def to_rows(
        self, func: Callable[[Piece], Iterable[Record]], schema: str
    ) -> DataFrame:
        """Return a DataFrame of the rows that ``func`` produces for each piece."""
        configure_arrow_batch_size(self.rows.sparkSession)
        read = self.read
        return map_to_records(
            self.rows,
            lambda batches: chain.from_iterable(map(func, read(batches))),
            schema,
        )

    def to_columns(self, func: Callable[[Piece], list], schema: str) -> DataFrame:
        """Columnar variant of ``to_rows`` for many rows per piece: ``func`` returns one array per column."""
        configure_arrow_batch_size(self.rows.sparkSession)
        read = self.read
        spark_schema = StructType.fromDDL(schema)
        arrow_schema = to_arrow_schema(spark_schema)

        def process_batches(batches: Batches) -> Batches:
            return (
                pa.record_batch(func(piece), schema=arrow_schema)
                for piece in read(batches)
            )

        return self.rows.mapInArrow(process_batches, spark_schema)

    def frame(self) -> DataFrame:
        """Return a DataFrame with one row per piece."""
        return self.to_rows(
            lambda piece: [piece.to_row()], self.labels_and(PIECE_SCHEMA)
        )

    def cells(
        self, x_col: str, y_col: str, value_col: str, value_type: str = "int"
    ) -> DataFrame:
        """Return one row per cell with data, containing its labels, grid column, grid row and value."""
        labels = list(self.labels)

        def explode_cells(piece: Piece) -> list[np.ndarray]:
            rows, columns = piece.has_data().nonzero()
            label_arrays = [np.full(len(rows), piece.labels[name]) for name in labels]
            return [
                *label_arrays,
                columns + piece.x0,
                rows + piece.y0,
                piece.values[rows, columns],
            ]

        return self.to_columns(
            explode_cells,
            self.labels_and(
                f"{x_col} bigint, {y_col} bigint, {value_col} {value_type}"
            ),
        )

    def labels_and(self, columns_ddl: str) -> str:
        """Return a DDL schema of the label columns followed by ``columns_ddl``."""
        return ", ".join(
            [*[f"{name} {dtype}" for name, dtype in self.labels.items()], columns_ddl]
        )


def merge_consecutive_pieces(
    pieces: Iterable[Piece], labels: Sequence[str]
) -> Iterator[Piece]:
    """Overlay consecutive pieces that have the same tile and the same values for ``labels``."""
    for _, group in groupby(
        pieces, lambda piece: (piece.tile, [piece.labels[n] for n in labels])
    ):
        yield overlay_pieces(group).trimmed()


def join_band(
    tiles: DataFrame, other: DataFrame, name: str, on: Sequence[str] = TILE_KEY
) -> DataFrame:
    """Left join the tiles of another raster on the same grid as the struct column ``name``."""
    band_df = other.select(*on, struct(*PIECE_COLUMNS).alias(name))
    # Force a sort-merge join: Spark estimates binary values at 100 bytes and would broadcast large tile sets.
    return spread(tiles, *on).join(spread(band_df, *on).hint("merge"), list(on), "left")


def band(piece: Piece, name: str) -> Piece:
    """Return the joined band ``name`` clipped to the extent of ``piece``, or all NoData if no tile matched."""
    row = piece.labels[name]
    return (
        Piece.from_row(row).padded().clipped(piece.extent)
        if row
        else piece.only(np.False_)
    )
