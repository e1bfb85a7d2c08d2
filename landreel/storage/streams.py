"""Byte streams for tasks that read or write files incrementally."""

from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified, percent-encoded URI such as ``Folder.uri``."""
    parsed_uri = urlsplit(uri)
    scheme = _ARROW_SCHEMES.get(parsed_uri.scheme, parsed_uri.scheme)
    return fs.FileSystem.from_uri(
        f"{scheme}://{parsed_uri.netloc}{quote(unquote(parsed_uri.path))}"
    )


def open_input_file(uri: str) -> pa.NativeFile:
    """Open the file at ``uri`` for random-access reads."""
    filesystem, path = resolve_uri(uri)
    return filesystem.open_input_file(path)


def open_output_stream(uri: str) -> pa.NativeFile:
    """Open an uncompressed output stream at ``uri``, creating parent directories as needed."""
    filesystem, path = resolve_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)
