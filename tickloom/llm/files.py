"""Direct file I/O from tasks, on any filesystem that PyArrow supports.

Each task attempt writes to a unique file name and returns that name as a row. Spark keeps the
output of only one attempt, so partial files left by a lost executor are never referenced.
"""

import uuid

import pyarrow as pa
from pyarrow import fs


def unique_file_name(stem: str, suffix: str) -> str:
    """Return a file name that is unique across task attempts."""
    return f"{stem}-{uuid.uuid4().hex}{suffix}"


def mounted_path(uri: str) -> str | None:
    """Return the local path for a ``file:`` URI, or None for other schemes."""
    return (
        "/" + uri.removeprefix("file:").lstrip("/") if uri.startswith("file:") else None
    )


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    path = mounted_path(uri)
    if path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
