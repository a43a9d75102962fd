"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(str(location)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the absolute path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def matches(self, pattern: str, last: int | None = None) -> list[str]:
        """Return the paths matching a glob in alphabetical order, optionally limited to the ``last`` N."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        start = 0 if last is None else max(len(statuses) - last, 0)
        return [
            statuses[index].getPath().toString()
            for index in range(start, len(statuses))
        ]

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_scratch_folder(self, parent: str) -> str:
        """Create a temporary directory under ``parent`` that is deleted when the application exits."""
        temp_dir = f"{parent}/scratch-{uuid4().hex}"
        self.make_folder(temp_dir)
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def rename(self, path: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if self._system.exists(destination):
            raise FileExistsError(target)
        if not self._system.rename(self._path(path), destination):
            raise OSError(f"could not rename {path} to {target}")

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Atomically create a small JSON file."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        self.rename(temp_path, path)
