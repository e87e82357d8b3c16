"""File system utilities for any storage that Spark can access.

This module only deletes temporary directories, on exit from the context manager that created them.
Stored data is removed only when Spark overwrites it.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Maximum number of concurrent file system requests per job.
_MAX_CONCURRENT_REQUESTS = 16
# URI schemes of file systems that support atomic directory renames.
_ATOMIC_RENAME_SCHEMES = {
    "file",
    "hdfs",
    "o3fs",
    "ofs",
    "swebhdfs",
    "viewfs",
    "webhdfs",
}


class ParquetFileSchema(NamedTuple):
    """The physical schema of a Parquet file, in Parquet's message type format."""

    text: str

    @property
    def columns(self) -> list[str]:
        return re.findall(
            r"^  (?:optional|required) \S+ (\w+)", self.text, re.MULTILINE
        )


class FileSize(NamedTuple):
    bytes: int
    rows: int


class FileSystem:
    """A thin wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._parquet_readers = getattr(
            spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        self._configuration = spark._jsc.hadoopConfiguration()
        self._fs = self._path(path).getFileSystem(self._configuration)

    def qualified(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List the non-hidden entries in ``folder``, or an empty list if it does not exist."""
        return sorted(self._visible_names(folder))

    def first_name(self, folder: str) -> str | None:
        """Return any one of ``names(folder)`` without fetching what may be thousands of names."""
        return next(self._visible_names(folder), None)

    def total_bytes(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    @contextmanager
    def temporary_child(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named temporary directory under ``parent`` and delete it on exit."""
        temp_folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(temp_folder)
        try:
            yield temp_folder
        finally:
            self._fs.delete(self._path(temp_folder), True)

    def try_rename(self, source: str, target: str) -> bool:
        return self._fs.rename(self._path(source), self._path(target))

    def rename(self, source: str, target: str) -> None:
        if not self.try_rename(source, target):
            raise OSError(f"could not rename {source} to {target}")

    def move_into(self, source: str, target: str, depth: int) -> None:
        """Move files ``depth`` levels below ``source`` to ``target``, preserving relative paths."""
        folders = [""]
        for _ in range(depth):
            folders = self._entries(source, folders)
        _map_concurrently(lambda folder: self.make_folder(target + folder), folders)
        files = self._entries(source, folders)
        _map_concurrently(lambda file: self.rename(source + file, target + file), files)

    def parquet_layouts(self, paths: Iterable[str]) -> list[ParquetFileSchema]:
        """Read the footer schema of each file, or of each directory produced by a single write.

        Reading the paths as one table would hide missing columns by filling them with nulls.
        """
        return _map_concurrently(self._layout, paths)

    def parquet_sizes(self, folders: Iterable[str]) -> list[list[FileSize]]:
        """Return the byte size and footer row count of every data file under each directory."""
        listings = _map_concurrently(self._files_below, folders)
        files = [file for listing in listings for file in listing]
        counts = dict(zip(files, _map_concurrently(self._row_count, files)))
        return [
            [FileSize(size, counts[f]) for f, size in listing.items()]
            for listing in listings
        ]

    def versions(self, files: Iterable[str]) -> list[tuple[int, int] | None]:
        """Return each file's byte size and modification time in ms, or None if it is missing."""
        return _map_concurrently(self._version, files)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _layout(self, path: str) -> ParquetFileSchema:
        file = path if self.is_file(path) else f"{path}/{self.first_name(path)}"
        footer = self._parquet_readers.readFooter(self._configuration, self._path(file))
        return ParquetFileSchema(footer.getFileMetaData().getSchema().toString())

    def _row_count(self, file: str) -> int:
        blocks = self._parquet_readers.readFooter(
            self._configuration, self._path(file)
        ).getBlocks()
        return sum(blocks[i].getRowCount() for i in range(len(blocks)))

    def _version(self, file: str) -> tuple[int, int] | None:
        if not self.exists(file):
            return None
        status = self._fs.getFileStatus(self._path(file))
        return status.getLen(), status.getModificationTime()

    def _files_below(self, folder: str) -> dict[str, int]:
        """Recursively map each non-hidden file under ``folder`` to its size in bytes."""
        entries = self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        sizes = {}
        for entry in entries:
            name = entry.getPath().getName()
            if not name.startswith(("_", ".")):
                path = f"{folder}/{name}"
                sizes |= (
                    self._files_below(path)
                    if entry.isDirectory()
                    else {path: entry.getLen()}
                )
        return sizes

    def _entries(self, root: str, folders: list[str]) -> list[str]:
        listings = _map_concurrently(lambda folder: self.names(root + folder), folders)
        return [
            f"{folder}/{name}"
            for folder, names in zip(folders, listings)
            for name in names
        ]

    def _visible_names(self, folder: str) -> Iterator[str]:
        entries = self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        names = (entries[i].getPath().getName() for i in range(len(entries)))
        return (name for name in names if not name.startswith(("_", ".")))


def _map_concurrently(func: Callable[[str], object], paths: Iterable[str]) -> list:
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(func, paths))


def supports_atomic_rename(spark: SparkSession, path: str) -> bool:
    """Return whether the file system for ``path`` renames directories atomically.

    Object stores copy file by file, so two concurrent renames can both appear to succeed.
    """
    default_fs = spark._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    return (
        urlsplit(path).scheme or urlsplit(default_fs).scheme
    ) in _ATOMIC_RENAME_SCHEMES


def require_disjoint_paths(spark: SparkSession, **paths: str | None) -> None:
    """Raise ValueError if any paths are equal or nested, to prevent accidental overwrites."""
    sorted_paths = sorted(
        (FileSystem(spark, path).qualified(path).rstrip("/") + "/", role)
        for role, path in paths.items()
        if path is not None
    )
    for (outer, outer_role), (inner, inner_role) in zip(sorted_paths, sorted_paths[1:]):
        if inner.startswith(outer):
            raise ValueError(
                f"{inner_role} ({inner}) must lie apart from {outer_role} ({outer})"
            )


def read_folders(
    spark: SparkSession,
    schema: StructType,
    folders: list[str],
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the files under ``folders``, or return an empty DataFrame if none are given."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.load(folders, file_format, schema, **options)
