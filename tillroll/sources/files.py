"""Directory listing and small text file I/O for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def child(folder: str, *segments: str) -> str:
    """Join path segments onto `folder`."""
    return "/".join([folder.rstrip("/"), *segments])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat `path` literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem for a given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._system = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with scheme and host, for use on any node."""
        return self._system.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden entry names in `folder`, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under `folder`."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(self._hadoop.io.IOUtils.readFullyToByteArray(stream)).decode()
        finally:
            stream.close()

    def write_new_text(self, folder: str, filename: str, text: str) -> None:
        """Create a text file atomically by renaming a temp file. Fails if the file already exists."""
        temp_path = self._path(child(folder, f".{filename}.{uuid4().hex}"))
        target_path = self._path(child(folder, filename))
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(child(folder, filename))
