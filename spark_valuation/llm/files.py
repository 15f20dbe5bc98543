"""Executor-side binary file I/O on any file system that Arrow supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path. Hadoop URIs are unescaped and use s3a/s3n for S3."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def write_atomically(folder: str, name: str, chunks: Iterable[bytes]) -> int:
    """Write to a hidden temporary file, rename it once complete, and return its size in bytes.

    A failed task therefore leaves no partial output visible to readers, and its retry writes the same file.
    """
    file_system, path = _resolve_uri(folder)
    temp_path = f"{path}/_{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        size = sum(stream.write(chunk) for chunk in chunks)
    file_system.move(temp_path, f"{path}/{name}")
    return size
