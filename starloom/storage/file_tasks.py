"""Distributed file operations: listing files, reading first lines, and reading or copying whole files.

Spark's readers can't stop after the first line, copy a file without decoding it or see hidden files, so these
tasks open files through Arrow. Check `is_arrow_accessible` first: Arrow supports fewer file systems than Spark.
Task code is defined in nested functions so that executors don't need to import the library.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.functions.columns import alias_columns
from starloom.schemas import STRING, build_schema
from starloom.storage.folders import Folder, child_path, literal_path

# Hadoop and Arrow use different URI schemes for S3.
HADOOP_S3, ARROW_S3 = "s3a://", "s3://"
# Relative paths that Spark's readers may skip, and the markers, checksums and temporary files among them.
HIDDEN_PATH_PATTERN = r"(^|/)[_.]"
NON_DATA_FILE_PATTERN = r"(^|/)(_SUCCESS|_temporary/.*|\.DS_Store|\.[^/]*\.crc|\.draft-[^/]*|[^/]*\._COPYING_)$"
LISTING_SCHEMA = (
    "source_file string, file_uri string, file_bytes bigint, landed_at timestamp"
)
CHARS_PER_BATCH = 1 << 22


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the `path`, `file_uri`, `file_bytes` and `written_at` of data files under `paths` without opening them."""
    files_df = spark.read.format("binaryFile").load(
        [literal_path(path) for path in paths], recursiveFileLookup=True
    )
    metadata_columns = alias_columns(
        file_uri="_metadata.file_path",
        file_bytes="length",
        written_at="modificationTime",
    )
    return files_df.select("path", *metadata_columns)


def is_arrow_accessible(folder: Folder) -> bool:
    """Return whether Arrow supports the directory's file system and has permission to access it."""
    try:
        filesystem, path = fs.FileSystem.from_uri(
            folder.uri().replace(HADOOP_S3, ARROW_S3, 1)
        )
        filesystem.get_file_info(path)
    except (pa.ArrowException, OSError):
        return False
    return True


def list_hidden_or_empty_files(
    root: Folder, names: Sequence[str] | None = None
) -> list[tuple]:
    """Return `LISTING_SCHEMA` rows for the hidden or empty data files that `list_files` skips.

    Checks all files under `root`, or only `names` if given. If Arrow can't access the file system,
    hidden data files are unreadable, so this raises `OSError` instead of silently skipping them.
    """
    if not is_arrow_accessible(root):
        unreadable = [
            name
            for name in names or root.hidden_files()
            if re.search(HIDDEN_PATH_PATTERN, name) and _is_data_file(name)
        ]
        if unreadable:
            raise OSError(
                f"Spark can't read these hidden files in {root.path}; rename them: {', '.join(unreadable)}"
            )
        return []
    uri = root.uri().rstrip("/")
    filesystem, base_path = fs.FileSystem.from_uri(uri.replace(HADOOP_S3, ARROW_S3, 1))
    paths_or_selector = (
        fs.FileSelector(base_path, recursive=True)
        if names is None
        else [child_path(base_path, name) for name in names]
    )
    files = (
        (info.path[len(base_path) + 1 :], info)
        for info in filesystem.get_file_info(paths_or_selector)
        if info.is_file
    )
    skipped_files = (
        (name, info)
        for name, info in files
        if (re.search(HIDDEN_PATH_PATTERN, name) or not info.size)
        and _is_data_file(name)
    )
    return [
        (name, f"{uri}/{quote(name)}", info.size, info.mtime)
        for name, info in skipped_files
    ]


def _is_data_file(name: str) -> bool:
    return not re.search(NON_DATA_FILE_PATTERN, name)


def with_first_lines(files: DataFrame) -> DataFrame:
    """Add the untrimmed `first_line` of each `file_uri`, reading only the start of the file."""

    def read_first_line(uri: str) -> str:
        filesystem, path = fs.FileSystem.from_uri(uri.replace(HADOOP_S3, ARROW_S3, 1))
        with filesystem.open_input_stream(path, compression="detect") as stream:
            return (
                io.BufferedReader(stream)
                .readline()
                .removesuffix(b"\n")
                .decode(errors="replace")
            )

    def append_first_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "first_line",
                pa.array(map(read_first_line, batch["file_uri"].to_pylist())),
            )

    return files.mapInArrow(
        append_first_lines,
        StructType([*files.schema, *build_schema(first_line=STRING)]),
    )


def read_lines(files: DataFrame) -> DataFrame:
    """Read the files into one (`file_uri`, `value`) row per line, in order, matching Spark's text reader."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file_uri"].to_pylist()):
            filesystem, path = fs.FileSystem.from_uri(
                uri.replace(HADOOP_S3, ARROW_S3, 1)
            )
            with filesystem.open_input_stream(path, compression="detect") as stream:
                reader = io.TextIOWrapper(
                    io.BufferedReader(stream),
                    "utf-8-sig",
                    errors="replace",
                    newline="\n",
                )
                while lines := [
                    line.removesuffix("\n")
                    for line in reader.readlines(CHARS_PER_BATCH)
                ]:
                    yield pa.record_batch(
                        {"file_uri": [uri] * len(lines), "value": lines}
                    )

    return files.select("file_uri").mapInArrow(
        read_partition, "file_uri string, value string"
    )


def copy_files(files: DataFrame) -> None:
    """Copy each `file_uri` byte for byte into the `folder_uri` directory. Each copy appears atomically."""

    def copy_file(file_uri: str, folder_uri: str) -> None:
        source_fs, source_path = fs.FileSystem.from_uri(
            file_uri.replace(HADOOP_S3, ARROW_S3, 1)
        )
        target_fs, target_dir = fs.FileSystem.from_uri(
            folder_uri.replace(HADOOP_S3, ARROW_S3, 1)
        )
        temp_path = f"{target_dir}/.draft-{uuid.uuid4().hex}"
        target_fs.create_dir(target_dir)
        fs.copy_files(source_path, temp_path, source_fs, target_fs)
        target_fs.move(temp_path, f"{target_dir}/{source_path.rpartition('/')[2]}")

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                copy_file(row["file_uri"], row["folder_uri"])
            yield batch

    files.mapInArrow(copy_partition, files.schema).write.format("noop").mode(
        "append"
    ).save()
