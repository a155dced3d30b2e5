"""Directory and metadata operations on any file system Spark is configured for.

This module handles only paths and small JSON metadata files; table data is always transferred by Spark tasks.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from posixpath import basename
from typing import Any

from pyspark.sql import SparkSession

MAX_CONCURRENT_MOVES = 16


def child_path(parent: str, *names: str) -> str:
    """Join path components onto a local path or URI."""
    return "/".join([str(parent).rstrip("/"), *names])


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        # PySpark has no wrapper for Hadoop's FileSystem API. This is the library's only use of the Py4J gateway.
        self._java = spark._jvm
        self._new_path = getattr(self._java, "org.apache.hadoop.fs.Path")
        self._location = self._new_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str):
        return self._new_path(self._location, name)

    def full_path(self) -> str:
        """Return the fully qualified path, including its scheme, as it appears in Spark's file listings."""
        return self._files.makeQualified(self._location).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._location)

    def is_empty(self) -> bool:
        """Return whether the directory exists and has no entries."""
        return self.exists() and len(self._files.listStatus(self._location)) == 0

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._location).getLength()

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names visible to Spark, excluding markers, checksums and temporary files."""
        if not self.exists():
            return []
        names = map(basename, self._paths_of(self._files.listStatus(self._location)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def hidden_files(self) -> list[str]:
        """Recursively list the relative file paths that have a component starting with `_` or `.`."""
        root, hidden_paths = self.full_path().rstrip("/"), []
        pattern = f"{literal_path(root)}/*"
        while paths := self._paths_of(self._files.globStatus(self._new_path(pattern))):
            hidden_paths += [
                path[len(root) + 1 :]
                for path in paths
                if re.search("/[_.]", path[len(root) :])
            ]
            pattern += "/*"
        return [name for name in hidden_paths if self._files.isFile(self._entry(name))]

    def _paths_of(self, statuses) -> list[str]:
        """Return the paths in a FileStatus array, fetched as one string to avoid a Py4J call per entry."""
        paths = getattr(self._java, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined = (
            getattr(self._java, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return joined.split("\0") if joined else []

    def move(self, name: str, new_name: str) -> None:
        """Rename a file within this directory tree. Repeating a completed move is a no-op."""
        source = self._entry(name)
        target = self._entry(new_name)
        if not self._files.exists(source) and self._files.exists(target):
            return
        self._files.mkdirs(target.getParent())
        if not self._files.rename(source, target):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def move_all(self, renames: Mapping[str, str]) -> None:
        """Move files concurrently, given a mapping of current names to new names."""
        with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(self.move, renames, renames.values()))

    def remove_own_file(self, name: str) -> None:
        """Delete a single file, which the caller must have written during the current run."""
        self._files.delete(self._entry(name), False)

    def read_note(self, name: str) -> Any:
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, content: Any) -> None:
        """Create a JSON file atomically."""
        if self.has(name):
            raise FileExistsError(
                f"{child_path(self.path, name)} exists; is another run at work?"
            )
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, name)


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise `ValueError` if the paths overlap, since overwriting the output would delete or add source files."""
    shorter, longer = sorted(
        (child_path(Folder(spark, path).full_path(), "") for path in (source, output)),
        key=len,
    )
    if longer.startswith(shorter):
        raise ValueError(f"the output {output} overlaps the input {source}")


class ScratchFolder(Folder):
    """A uniquely named temporary directory, created immediately and deleted by the time the Spark application exits.

    This is the only kind of directory the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, child_path(parent, f"scratch-{uuid.uuid4().hex}"))
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)


class Logbook:
    """A directory of sequentially numbered JSON entries that record a job's progress."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def last(self) -> Any | None:
        """Return the latest entry, or None if the log is empty."""
        names = self._folder.names()
        return self._folder.read_note(names[-1]) if names else None

    def append(self, entry: Any) -> None:
        names = self._folder.names()
        sequence_number = int(names[-1].removesuffix(".json")) + 1 if names else 1
        self._folder.write_note(f"{sequence_number:010d}.json", entry)
