"""Helpers for small marker files on any file system accessible to Spark."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's Hadoop configuration."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files, self._root = resolve_hadoop_path(spark, path)
        self._jvm = spark._jvm

    def uri(self) -> str:
        """Return the folder's fully qualified URI, resolved against the session's default file system."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def names(self, pattern: str = "[!.]*") -> list[str]:
        """Return the sorted names of entries matching a glob pattern (by default, all non-hidden entries)."""
        return sorted(entry.getPath().getName() for entry in self._entries(pattern))

    def count(self, pattern: str = "[!.]*") -> int:
        """Count the entries matching a glob pattern without fetching their names from the JVM."""
        return len(self._entries(pattern))

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        self.create(name, json.dumps(content).encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._entry(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def _entries(self, pattern: str) -> Sequence[JavaObject]:
        name_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        return self._files.listStatus(self._root, name_filter) if self.exists() else []

    def _entry(self, name: str) -> JavaObject:
        return self._root.suffix(f"/{name}")
