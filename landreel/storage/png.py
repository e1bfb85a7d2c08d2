"""PNG encoding and decoding for map tiles. Colours are packed 32-bit integers, 0xRRGGBBAA."""

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_INDEXED, _RGBA = 3, 6
_COLOUR_DTYPE = np.dtype(">u4")


def encode_png(indices: np.ndarray, colours: np.ndarray) -> bytes:
    """Encode ``colours[indices]`` as a PNG, using a palette if there are at most 256 colours."""
    height, width = indices.shape
    channels = colours.astype(_COLOUR_DTYPE).view(np.uint8).reshape(-1, 4)
    if len(colours) <= 256:
        colour_type = _INDEXED
        rows = indices.astype(np.uint8)
        palette = {
            b"PLTE": channels[:, :3].tobytes(),
            b"tRNS": channels[:, 3].tobytes(),
        }
    else:
        colour_type = _RGBA
        rows = channels[indices].reshape(height, -1)
        palette = {}
    scanlines = np.pad(rows, ((0, 0), (1, 0)))
    chunks = {
        b"IHDR": struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0),
        **palette,
        b"IDAT": zlib.compress(scanlines.tobytes()),
        b"IEND": b"",
    }
    return _SIGNATURE + b"".join(
        struct.pack(">I", len(data))
        + name
        + data
        + struct.pack(">I", zlib.crc32(name + data))
        for name, data in chunks.items()
    )


def decode_png(image: bytes) -> np.ndarray:
    """Decode an image written by ``encode_png`` into an array of pixel colours."""
    chunks, offset = {}, len(_SIGNATURE)
    while offset < len(image):
        size, name = struct.unpack_from(">I4s", image, offset)
        chunks[name] = image[offset + 8 : offset + 8 + size]
        offset += size + 12
    _, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    rows = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )[:, 1:]
    if colour_type == _RGBA:
        return rows.copy().view(_COLOUR_DTYPE).astype(np.uint32)
    rgb, alpha = (np.frombuffer(chunks[name], np.uint8) for name in (b"PLTE", b"tRNS"))
    return (
        np.column_stack([rgb.reshape(-1, 3), alpha])
        .view(_COLOUR_DTYPE)
        .astype(np.uint32)
        .ravel()[rows]
    )
