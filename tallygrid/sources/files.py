"""Helpers for small metadata files and folder listings on any file system that Spark supports."""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_PUBLISH_LOCK = threading.Lock()
_NAME_LENGTH = 32


def safe_name(text: str) -> str:
    """Hash arbitrary text, such as a job id, into a safe file name."""
    return hashlib.sha256(text.encode()).hexdigest()[:_NAME_LENGTH]


def safe_name_column(column: str) -> Column:
    """Return an expression that computes :func:`safe_name` for each value of a column."""
    return F.substring(F.sha2(column, 256), 1, _NAME_LENGTH)


class Folder:
    """A folder on a Hadoop-compatible file system. Existing files are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_type(path)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(root).toString()

    def _at(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names(self, subfolder: str = "", prefix: str | None = None) -> Iterator[str]:
        """Lazily list names in this folder or a subfolder: those with ``prefix`` if given, else the non-hidden ones."""
        entries = (
            self._fs.listStatusIterator(self._at(subfolder))
            if self.has(subfolder)
            else None
        )
        while entries is not None and entries.hasNext():
            name = entries.next().getPath().getName()
            if name.startswith(prefix) if prefix else not name.startswith(("_", ".")):
                yield name

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._fs.getContentSummary(self._at("")).getLength()

    def make_temporary(self) -> str:
        """Create a temporary subfolder that is deleted when the application exits, and return its path."""
        temp_path = self._at(f"temporary-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)
        return temp_path.toString()

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> str:
        """Write a new small file and return its path."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self._at(name).toString()

    def publish_json(self, name: str, content: Any) -> bool:
        """Atomically create a single-line JSON file. Return False if it already exists."""
        if self.has(name):
            return False
        parent, _, _ = name.rpartition("/")
        temp_name = f"{parent}/_draft-{uuid.uuid4().hex}"
        self.write_bytes(temp_name, json.dumps(content).encode() + b"\n")
        with _PUBLISH_LOCK:
            is_published = not self.has(name) and self._fs.rename(
                self._at(temp_name), self._at(name)
            )
        if not is_published and not self.has(name):
            raise OSError(f"cannot publish {self.path}/{name}")
        return is_published

    def last_number(self, pattern: str, last_known: int = 0) -> int:
        """Return the highest ``n`` for which ``pattern.format(n)`` exists, in a sequence numbered from 1.

        Exponential search needs O(log n) existence checks, whereas listing the folder would be O(n).
        """
        stride = 1
        while stride:
            if self.has(pattern.format(last_known + stride)):
                last_known = last_known + stride
                stride = stride * 2
            else:
                stride //= 2
        return last_known
