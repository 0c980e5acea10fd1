"""Streaming archive file I/O on executors, for local or shared disks, HDFS, S3 and GCS."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_BUFFER_BYTES = 2**20


@contextmanager
def opened(location: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it is gzipped."""
    filesystem, path = _resolve_filesystem(location)
    with io.BufferedReader(
        filesystem.open_input_stream(path, None), _BUFFER_BYTES
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def read_up_to(stream: BinaryIO, size: int) -> bytes:
    """Read `size` bytes, or fewer at EOF, in chunks so a corrupt size cannot cause a huge allocation."""
    chunks = []
    while size and (chunk := stream.read(min(size, _BUFFER_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)


def write_gzip_members(
    location: str, records: Iterable[bytes], compression_level: int = 4
) -> None:
    """Write each record as a separate gzip member so that readers can seek to any record.

    Output goes to a temporary file that is renamed on completion. Task retries are therefore
    idempotent, and a failed task leaves at most a hidden temporary file, which readers ignore.
    """
    filesystem, path = _resolve_filesystem(location)
    directory, _, filename = path.rpartition("/")
    temp_path = f"{directory}/.{filename}.{uuid4().hex}"
    with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        for record in records:
            stream.write(zlib.compress(record, compression_level, _GZIP_WBITS))
    filesystem.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop path string."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", location, re.S
    ).groups("")
    return FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}{quote(path)}"
    )
