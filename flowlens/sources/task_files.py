"""Executor-side file I/O through PyArrow, which supports shared mounts, HDFS, S3 and GCS."""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

_BUFFER_BYTES = 1 << 20
# Codecs that use Hadoop-specific framing, or whose file extension PyArrow doesn't recognise.
_HADOOP_CODECS = (".deflate", ".gzip", ".lz4", ".lzo", ".snappy", ".zstd")


def open_file(uri: str) -> BinaryIO:
    """Open a file for reading as a buffered, seekable binary stream."""
    fs, path = _resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


@contextmanager
def new_file(folder_uri: str, name: str) -> Iterator[BinaryIO]:
    """Write to a hidden temp file and rename it on success, so a failed task leaves no partial output.

    The temp file is deleted if the write fails.
    """
    fs, folder = _resolve_filesystem(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    try:
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            yield stream
        fs.move(temp_path, f"{folder}/{name}")
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise


def first_line(uri: str) -> str | None:
    """Return the first line of a text file as Spark would read it, or None if PyArrow can't read the file."""
    if uri.endswith(_HADOOP_CODECS):
        return None
    try:
        fs, path = _resolve_filesystem(uri)
        with io.TextIOWrapper(
            fs.open_input_stream(path), "utf-8-sig", "replace"
        ) as reader:
            return reader.readline().removesuffix("\n")
    except (OSError, ValueError, NotImplementedError):
        return None


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=punctuation))
