"""GeoTIFF file listing and decoding.

The input DataFrame has ``file_id``, ``file_name`` and either the file's ``content`` or its ``uri``. A
file referenced by URI is never fully loaded: its image file directory (IFD) is read first, and then
each task fetches only the byte ranges that it decodes.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, xxhash64

from landreel.operators.joins import Lookup
from landreel.operators.ranking import with_rank
from landreel.operators.raster.grid import Box, CellRange
from landreel.operators.raster.piece import (
    TILE_KEY,
    Piece,
    overlay_pieces,
    split_by_tile,
    with_nodata,
)
from landreel.operators.raster.raster import (
    Batches,
    Raster,
    Record,
    map_to_records,
    records,
    configure_arrow_batch_size,
)
from landreel.runtime import create_literal_df, materialize, spread
from landreel.sources.tiff import TiffHeader, UnreadableFileError, read_header
from landreel.storage.streams import open_input_file

# Target side length of a decoded segment, in cells. Segments of wider strips are limited by cell count.
SEGMENT_SIDE = 512
SEGMENT_CELLS = 2**21

_GRID_SCHEMA = (
    "epsg int, x_min double, y_max double, cell_width double, cell_height double"
)
_ERROR_SCHEMA = "file_id bigint, file_name string, reason string"
_STORAGE_SCHEMA = "width int, height int, compression string, layout string, nodata int"
_POSITION_SCHEMA = (
    "x0 bigint, y0 bigint, chunk_width int, chunk_height int, wanted array<bigint>"
)
_PAYLOAD_SCHEMA = "chunks array<binary>, uri string, ranges array<array<bigint>>"
_SEGMENT_SCHEMA = f"{_ERROR_SCHEMA}, {_GRID_SCHEMA}, {_STORAGE_SCHEMA}, {_POSITION_SCHEMA}, {_PAYLOAD_SCHEMA}"
_SEGMENT_KEY = ("file_id", "x0", "y0")
_CORRUPT_CHUNK_ERROR = {"reason": "a strip or tile is damaged"}
_LABEL_TYPES = dict(
    field.split() for field in f"file_id bigint, {_GRID_SCHEMA}".split(", ")
)


def read_raster_files(
    spark: SparkSession, path: str, in_delivery_order: bool = True
) -> DataFrame:
    """List the files under ``path`` with their ``uri`` and ``file_bytes``, without loading their content.

    With ``in_delivery_order``, ids increase by modification time and then name, which sets precedence where
    files overlap in a mosaic. Otherwise the id is a hash of the path and is stable when other files arrive.
    """
    binary_df = spark.read.format("binaryFile").load(path)
    files = binary_df.selectExpr(
        "modificationTime",
        "path AS file_name",
        "_metadata.file_path AS uri",
        "length AS file_bytes",
    )
    # Spark lists empty files but returns no rows for them. Add them back so they are reported as unreadable.
    listed_uris = [(uri.replace(":///", ":/"),) for uri in binary_df.inputFiles()]
    empty_files = create_literal_df(spark, listed_uris, "uri string").join(
        files, "uri", "left_anti"
    )
    files = files.unionByName(
        empty_files.selectExpr("uri", "uri AS file_name", "0L AS file_bytes"),
        allowMissingColumns=True,
    )
    if in_delivery_order:
        files = with_rank(files, [], ["modificationTime", "file_name"])
    file_id = F.col("rank") if in_delivery_order else xxhash64("file_name")
    return spread(
        files.select(file_id.alias("file_id"), "file_name", "uri", "file_bytes"),
        "file_id",
    )


def _open_file(file: Record) -> pa.NativeFile:
    return (
        open_input_file(file["uri"])
        if "uri" in file
        else pa.BufferReader(file["content"] or b"")
    )


def _files(batches: Batches) -> Iterator[Record]:
    """Yield one record per file. ``content`` is a zero-copy view of the batch, since scenes are too large to copy."""
    for batch in batches:
        if "content" not in batch.schema.names:
            yield from batch.to_pylist()
            continue
        for file, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"], strict=True
        ):
            yield file | {
                "content": memoryview(content.as_buffer()) if content.is_valid else None
            }


def _read_headers(batches: Batches) -> Iterator[tuple[Record, TiffHeader | None]]:
    for file in _files(batches):
        try:
            with _open_file(file) as handle:
                header = read_header(handle)
        except UnreadableFileError as error:
            yield file | {"reason": str(error)}, None
        else:
            yield file | vars(header) | vars(header.grid), header


def build_file_catalogue(files: DataFrame) -> DataFrame:
    """Return each file's grid, size and storage metadata, or the ``reason`` it is not ``readable``."""
    configure_arrow_batch_size(files.sparkSession)
    metadata_df = map_to_records(
        files,
        lambda batches: (file for file, _ in _read_headers(batches)),
        f"{_ERROR_SCHEMA}, {_GRID_SCHEMA}, {_STORAGE_SCHEMA}",
    )
    return metadata_df.withColumn("readable", isnull("reason"))


@dataclass(frozen=True)
class DecodeResult:
    """The validated ``segments`` of the readable files, and a ``reason`` for each ``unreadable`` file."""

    segments: DataFrame
    unreadable: DataFrame

    @property
    def raster(self) -> Raster:
        """The decoded pieces that contain data, each labelled with its ``file_id`` and grid."""
        return Raster(self.segments, _decode_segments, _LABEL_TYPES).flat_map(
            lambda piece: [piece.trimmed()]
        )

    @property
    def pieces(self) -> DataFrame:
        """A DataFrame with one row per piece of ``raster``."""
        return replace(self.raster, rows=spread(self.segments, *_SEGMENT_KEY)).frame()

    def windows(self, num_partitions: int) -> DataFrame:
        """Return one piece per tile of each file's native grid, including empty tiles, clipped to the file's extent.

        ``x_min`` and ``y_max`` give the window's top-left corner, and ``nodata`` is the value its file declares.
        """
        labels = _LABEL_TYPES | {"nodata": "int"}
        partition_key = ["file_id", *TILE_KEY]
        partitioned_segments = self.segments.repartition(num_partitions, *_SEGMENT_KEY)
        pieces_df = Raster(
            partitioned_segments, _decode_segments, labels | {"wanted": "array<bigint>"}
        ).frame()

        def assemble_windows(pieces: Iterable[Piece]) -> Iterator[Piece]:
            for _, tile_pieces in groupby(
                pieces, lambda piece: (piece.labels["file_id"], piece.tile)
            ):
                window = overlay_pieces(tile_pieces)
                yield window.clipped(CellRange(*window.labels["wanted"]))

        sorted_raster = Raster.of(
            pieces_df.repartition(num_partitions, *partition_key).sortWithinPartitions(
                *partition_key
            )
        )
        origin_cols = {
            "x_min": expr("x_min + x0 * cell_width"),
            "y_max": expr("y_max - y0 * cell_height"),
        }
        return (
            sorted_raster.map_partitions(assemble_windows, labels)
            .frame()
            .withColumns(origin_cols)
        )


def decode_files(files: DataFrame, within: Box | None = None) -> DecodeResult:
    """Decode GeoTIFF files, balancing the load across tasks regardless of file size.

    Each file is split into segments of still-compressed strips or tiles, so a large scene is decoded in
    parallel. If any segment is corrupt, the whole file is excluded. A validation pass finds those files, which
    is cheaper than storing the decoded cells. If ``within`` is given, only segments around that box are read.
    """

    def split_files(batches: Batches) -> Iterator[Record]:
        for file, header in _read_headers(batches):
            if header is None:
                yield file
                continue
            full_extent = CellRange(0, 0, header.width, header.height)
            if read_extent := (
                full_extent
                if within is None
                else full_extent.overlap(header.grid.around(within))
            ):
                yield from _split_into_segments(file, header, read_extent)

    configure_arrow_batch_size(files.sparkSession)
    segments = materialize(map_to_records(files, split_files, _SEGMENT_SCHEMA))
    corrupt_df = map_to_records(
        spread(segments.filter("compression = 'deflate'"), *_SEGMENT_KEY),
        _find_corrupt_segments,
        _ERROR_SCHEMA,
    )
    errors_df = (
        segments.filter("reason IS NOT NULL")
        .select(corrupt_df.columns)
        .union(corrupt_df)
    )
    unreadable = Lookup.of(
        errors_df.groupBy("file_id", "file_name").agg(F.min("reason").alias("reason"))
    )
    return DecodeResult(
        unreadable.onto(segments, "file_id", "left_anti"), unreadable.rows
    )


def _split_into_segments(
    file: Record, header: TiffHeader, read_extent: CellRange
) -> Iterator[Record]:
    """Yield rectangular, chunk-aligned segments that cover ``read_extent``."""
    is_oversized = header.chunk_width * header.chunk_height > SEGMENT_CELLS
    if is_oversized and (header.layout, header.compression) == ("strips", "deflate"):
        yield from _stream_deflate_segments(
            file | {"wanted": read_extent}, header, read_extent
        )
        return
    if is_oversized and header.layout == "strips":
        header = _as_single_row_strips(header)
    chunk_width = header.chunk_width
    chunk_height = header.chunk_height
    chunks_across = math.ceil(min(SEGMENT_SIDE, header.width) / chunk_width)
    chunks_down = math.ceil(
        min(SEGMENT_SIDE, SEGMENT_CELLS / (chunks_across * chunk_width)) / chunk_height
    )
    row_starts = range(
        read_extent.y0 // chunk_height,
        math.ceil(read_extent.y1 / chunk_height),
        chunks_down,
    )
    col_starts = range(
        read_extent.x0 // chunk_width,
        math.ceil(read_extent.x1 / chunk_width),
        chunks_across,
    )
    chunk_ranges = np.column_stack(
        [header.offsets, np.add(header.offsets, header.byte_counts)]
    )
    chunk_ranges = chunk_ranges.reshape(-1, math.ceil(header.width / chunk_width), 2)[
        : row_starts.stop, : col_starts.stop
    ]
    for row, col in product(row_starts, col_starts):
        x0 = col * chunk_width
        y0 = row * chunk_height
        segment_ranges = chunk_ranges[
            row : row + chunks_down, col : col + chunks_across
        ]
        byte_ranges = segment_ranges.reshape(-1, 2).tolist()
        yield file | {
            "x0": x0,
            "y0": y0,
            "width": min(segment_ranges.shape[1] * chunk_width, header.width - x0),
            "height": min(segment_ranges.shape[0] * chunk_height, header.height - y0),
            "chunk_height": chunk_height,
            "wanted": read_extent,
            **(
                {"ranges": byte_ranges}
                if "uri" in file
                else {
                    "chunks": [
                        bytes(file["content"][start:end]) for start, end in byte_ranges
                    ]
                }
            ),
        }


def _as_single_row_strips(header: TiffHeader) -> TiffHeader:
    """Return a header with one strip per row of cells, since uncompressed strips can be split anywhere."""
    strip_index, row_in_strip = np.divmod(np.arange(header.height), header.chunk_height)
    offsets = (
        np.array(header.offsets)[strip_index] + row_in_strip * header.width
    ).tolist()
    return replace(
        header,
        chunk_height=1,
        offsets=offsets,
        byte_counts=[header.width] * len(offsets),
    )


def _stream_deflate_segments(
    file: Record, header: TiffHeader, read_extent: CellRange
) -> Iterator[Record]:
    """Stream through large Deflate strips, which are not seekable, and recompress them as smaller segments."""
    width = header.width
    strip_rows = header.chunk_height
    segment_rows = max(SEGMENT_CELLS // header.width, 1)
    with _open_file(file) as handle:
        for strip_index in range(
            read_extent.y0 // strip_rows, math.ceil(read_extent.y1 / strip_rows)
        ):
            compressed_stream = handle.get_stream(
                header.offsets[strip_index], header.byte_counts[strip_index]
            )
            y0, strip_end = strip_index * strip_rows, min(
                (strip_index + 1) * strip_rows, header.height
            )
            try:
                for cells in _iter_decompressed(
                    compressed_stream, segment_rows * width
                ):
                    if (
                        read_extent.y0 - segment_rows
                        < y0
                        < min(read_extent.y1, strip_end)
                    ):
                        position = {
                            "x0": 0,
                            "y0": y0,
                            "height": min(segment_rows, strip_end - y0),
                            "chunk_height": segment_rows,
                        }
                        yield file | position | {"chunks": [zlib.compress(cells, 1)]}
                    y0 += segment_rows
            except zlib.error:
                y0 = -1
            if y0 < strip_end:
                yield file | _CORRUPT_CHUNK_ERROR | {"compression": None}
                return


def _iter_decompressed(
    compressed_stream: pa.NativeFile, buffer_size: int
) -> Iterator[bytes]:
    """Decompress a zlib stream, yielding up to ``buffer_size`` bytes at a time."""
    decompressor, buffer = zlib.decompressobj(), b""
    while not decompressor.eof:
        compressed = decompressor.unconsumed_tail or compressed_stream.read(
            SEGMENT_CELLS
        )
        decompressed = decompressor.decompress(compressed, buffer_size - len(buffer))
        if not (compressed or decompressed):
            raise zlib.error("The stream ends early.")
        buffer += decompressed
        if buffer and (len(buffer) == buffer_size or decompressor.eof):
            yield buffer
            buffer = b""


def _find_corrupt_segments(batches: Batches) -> Iterator[Record]:
    for segment in records(batches):
        chunks = _read_chunks(segment)
        try:
            _decompress_segment(segment, chunks)
        except (zlib.error, ValueError):
            yield segment | _CORRUPT_CHUNK_ERROR


def _decode_segments(batches: Batches) -> Iterator[Piece]:
    for segment in records(batches):
        values = _decompress_segment(segment, _read_chunks(segment))
        nodata = -1 if segment["nodata"] is None else segment["nodata"]
        full_piece = Piece(
            segment["x0"], segment["y0"], with_nodata(values, values != nodata), segment
        )
        clipped_piece = full_piece.clipped(CellRange(*segment["wanted"]))
        yield from map(clipped_piece.clipped, split_by_tile(clipped_piece.extent))


def _read_chunks(segment: Record) -> list[bytes]:
    """Return a segment's raw strips or tiles, coalescing contiguous byte ranges into a single read."""
    if segment["ranges"] is None:
        return segment.pop("chunks")
    byte_ranges = np.array(segment["ranges"])
    chunks = []
    with open_input_file(segment["uri"]) as handle:
        for contiguous_ranges in np.split(
            byte_ranges, np.flatnonzero(byte_ranges[1:, 0] != byte_ranges[:-1, 1]) + 1
        ):
            buffer = handle.read_at(
                contiguous_ranges[-1, 1] - contiguous_ranges[0, 0],
                contiguous_ranges[0, 0],
            )
            chunks += [
                buffer[start:end]
                for start, end in contiguous_ranges - contiguous_ranges[0, 0]
            ]
    return chunks


def _decompress_segment(segment: Record, chunks: list[bytes]) -> np.ndarray:
    """Decode a segment's chunks into a 2D array of cells, dropping the padding of edge tiles."""
    chunk_width = segment["chunk_width"]
    chunk_height = segment["chunk_height"]
    decompressed_chunks = (
        map(zlib.decompress, chunks)
        if segment["compression"] == "deflate"
        else iter(chunks)
    )
    chunk_rows = []
    for row_offset in range(0, segment["height"], chunk_height):
        num_rows = min(chunk_height, segment["height"] - row_offset)
        chunk_arrays = [
            np.frombuffer(
                next(decompressed_chunks), np.uint8, num_rows * chunk_width
            ).reshape(num_rows, chunk_width)
            for _ in range(0, segment["width"], chunk_width)
        ]
        chunk_rows.append(np.hstack(chunk_arrays))
    return np.vstack(chunk_rows)[:, : segment["width"]]
