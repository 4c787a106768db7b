"""Metadata and marker files on the file system that stores the tables."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


class StorageDirectory:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._resolve().getFileSystem(spark._jsc.hadoopConfiguration())

    def _resolve(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._resolve()).toString()

    def child(self, name: str) -> StorageDirectory:
        """Return a handle to a subdirectory."""
        return StorageDirectory(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._resolve())

    def holds(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with this name."""
        return self._files.exists(self._resolve(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Fetch the paths as one string: a Py4J call per path would take longer than the listing.
        jvm = self.spark._jvm
        hadoop = jvm.org.apache.hadoop
        paths = hadoop.fs.FileUtil.stat2Paths(self._files.listStatus(self._resolve()))
        object_array = self.spark.sparkContext._gateway.new_array(
            jvm.Object, len(paths)
        )
        jvm.System.arraycopy(paths, 0, object_array, 0, len(paths))
        joined_paths = hadoop.util.StringUtils.join(
            "\0", jvm.java.util.Arrays.asList(object_array)
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._files.getContentSummary(self._resolve()).getLength()

    def read_note(self, name: str) -> Any:
        """Read a JSON metadata file."""
        stream = self._files.open(self._resolve(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, content: Any) -> None:
        """Write a new JSON metadata file."""
        self.write_file(name, json.dumps(content, default=str).encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._resolve(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._resolve(name)):
            raise FileExistsError(f"another job has written {self.path}/{name}")


class TempDirectory(StorageDirectory):
    """A uniquely named directory that is owned by this run and therefore safe to delete."""

    def __init__(self, parent: StorageDirectory):
        super().__init__(parent.spark, f"{parent.path}/{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._resolve(), True)


class ProgressStore:
    """Versioned job progress. Each update writes a new JSON file, and the latest is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = StorageDirectory(spark, path)

    def is_set(self) -> bool:
        """Return whether any progress has been recorded."""
        return self._has_note(1)

    def read(self) -> dict[str, Any]:
        """Return the latest state, or an empty dict if none has been recorded."""
        latest_version = self._newest()
        return (
            self._folder.read_note(f"{latest_version:09d}.json")
            if latest_version
            else {}
        )

    def history(self) -> list[dict[str, Any]]:
        """Return all recorded states, oldest first."""
        return [
            self._folder.read_note(f"{n + 1:09d}.json") for n in range(self._newest())
        ]

    def update(self, **state: Any) -> None:
        """Write ``state`` as the next version."""
        self._folder.write_note(f"{self._newest() + 1:09d}.json", state)

    def _has_note(self, version: int) -> bool:
        return self._folder.holds(f"{version:09d}.json")

    def _newest(self) -> int:
        """Find the latest version by exponential search; streams write too many files to list."""
        upper_bound = 1
        while self._has_note(upper_bound):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        offset = bisect_left(
            candidates, True, key=lambda version: not self._has_note(version)
        )
        return upper_bound // 2 + offset
