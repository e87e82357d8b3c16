"""Binary file writes and byte-range reads for tasks, on any filesystem that pyarrow supports."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs

# Consecutive ranges that start in the same chunk of this size are coalesced into one request.
_READ_CHUNK_BYTES = 4 * 1024**2


def open_file(path: str) -> pa.NativeFile:
    filesystem, file_path = _resolve_path(path)
    return filesystem.open_input_file(file_path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename it on success, so retried or duplicate tasks are safe."""
    filesystem, file_path = _resolve_path(path)
    parent_dir = posixpath.dirname(file_path)
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_CHUNK_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, file_path)


def read_ranges(
    path: str, offsets: Sequence[int], lengths: Sequence[int]
) -> Iterator[bytes]:
    """Yield the given byte ranges in order. Ascending offsets minimize the number of requests."""
    with open_file(path) as file:
        for _, group in groupby(
            zip(offsets, lengths), lambda pair: pair[0] // _READ_CHUNK_BYTES
        ):
            ranges = [(int(offset), int(offset + length)) for offset, length in group]
            read_start, read_end = min(ranges)[0], max(end for _, end in ranges)
            data = file.read_at(read_end - read_start, read_start)
            if len(data) < read_end - read_start:
                raise OSError(f"{path} ends before byte {read_end}")
            yield from (
                data[start - read_start : end - read_start] for start, end in ranges
            )


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (not percent-encoded) to a pyarrow filesystem and path."""
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), posixpath.abspath(re.sub("^file:(//)?", "", path))
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))
