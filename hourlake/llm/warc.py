"""Read and write WARC files (ISO 28500), uncompressed or gzipped per record.

Reading has two steps. ``index_warc`` returns each record's headers and payload location, and
``with_payloads`` fetches the payloads from those locations. Steps in between shuffle only headers.

A record has ``warc_type``, ``record_id``, ``url``, ``date``, ``fields`` (its other WARC headers),
``status`` and ``headers`` (from its HTTP response, or null). Header lists preserve order, case and
duplicates. The payload is the raw content after the HTTP headers. A task holds one record in
memory at a time; a file that was gzipped as a whole counts as one record.

Edge cases: a missing or unparseable header is null. A corrupt section of a file produces one row
with ``error`` set, and reading resumes at the next record. An empty file or folder yields no rows.
Writing omits null headers and treats a null payload as empty.
"""

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from http.client import responses
from itertools import groupby, islice
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_replace,
    struct,
    transform,
    translate,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from hourlake.llm.binary_files import new_file, open_file, read_ranges
from hourlake.llm.tasks import Batches, slice_by_size, map_batches
from hourlake.sources.files import FileSystem

_HEADERS_TYPE = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
# Read ``length`` bytes at ``offset``; once decompressed, the payload is ``size`` bytes at ``skip``.
_LOCATION_TYPE = pa.struct(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "skip": pa.int64(),
        "size": pa.int64(),
    }
)
_INDEX_SCHEMA = pa.schema(
    {
        "fields": _HEADERS_TYPE,
        "status": pa.int32(),
        "headers": _HEADERS_TYPE,
        "place": _LOCATION_TYPE,
        "error": pa.string(),
    }
)
_WRITE_RESULT_SCHEMA = pa.schema({"records": pa.int64()})
_COLUMN_TO_HEADER = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "url": "WARC-Target-URI",
    "date": "WARC-Date",
}

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_GZIP_FORMAT = 31
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_LINE_ENDS = re.compile(rb"[\r\n]*")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b")
_BLOCK_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_BUFFER_BYTES = 2**20
_STEP_BYTES = 2**13
_MAX_HEAD_BYTES = 2**20
_BATCH_ROWS, _BATCH_BYTES = 2048, 2**23


def get_header(headers: Column | str, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null."""
    matches = F.filter(headers, lambda entry: lower(entry["name"]) == name.lower())
    return get(matches, 0)["value"]


def index_warc(spark: SparkSession, path: str) -> DataFrame:
    """Index all records under ``path``, with their location (``place``) and any ``error``."""

    def index_files(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch["path"]
            for row in _index_file(file.as_py())
        )
        while chunk := list(islice(rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, _INDEX_SCHEMA)

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    header_cols = {
        column: get_header("fields", name) for column, name in _COLUMN_TO_HEADER.items()
    }
    header_cols["url"] = regexp_replace(header_cols["url"], "^<(.*)>$", "$1")
    header_cols["date"] = header_cols["date"].try_cast("timestamp_ntz")
    excluded_headers = [
        name.lower() for name in (*_COLUMN_TO_HEADER.values(), "Content-Length")
    ]
    return map_batches(files_df.select("path"), index_files, _INDEX_SCHEMA).select(
        *(value.alias(column) for column, value in header_cols.items()),
        F.filter(
            "fields", lambda entry: ~lower(entry["name"]).isin(excluded_headers)
        ).alias("fields"),
        *_INDEX_SCHEMA.names[1:],
    )


def with_payloads(records_df: DataFrame) -> DataFrame:
    """Replace ``place`` with the ``payload`` read from that location, or null if ``place`` is null.

    Rows are range-partitioned and sorted by location, so files are read sequentially. Rows that
    share a payload are spread across tasks in proportion to their count.
    """
    records_df = records_df.drop("payload")
    schema = to_arrow_schema(records_df.drop("place").schema).append(
        pa.field("payload", pa.binary())
    )

    def fetch_payloads(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.struct_field(batch["place"], "size").fill_null(0).to_numpy()
            for row_slice in slice_by_size(sizes, _BATCH_BYTES):
                payloads = pa.array(
                    _read_payloads(batch["place"][row_slice].to_pylist()), pa.binary()
                )
                yield batch[row_slice].drop_columns("place").append_column(
                    "payload", payloads
                )

    num_partitions = int(
        records_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sort_cols = ["place.file", "place.offset"]
    partitioned_df = records_df.repartitionByRange(
        num_partitions, *sort_cols, xxhash64("record_id", "date")
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(*sort_cols), fetch_payloads, schema
    )


def write_warc(records_df: DataFrame, path: str, compression_level: int = 6) -> int:
    """Write records and their ``payload`` to the new folder ``path`` and return the record count.

    Each partition becomes one file, gzipped per record at ``compression_level``.
    """
    fs = FileSystem(records_df.sparkSession, path)
    if fs.names(path):
        raise FileExistsError(f"{path} is not empty")
    fs.make_folder(path)
    folder = fs.qualified(path)

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        record_count = 0
        with new_file(
            f"{folder}/{TaskContext.get().partitionId():06d}.warc.gz"
        ) as file:
            for batch in batches:
                for row in zip(*batch.columns):
                    compressor = zlib.compressobj(compression_level, wbits=_GZIP_FORMAT)
                    record = _serialize_record(*(value.as_py() for value in row))
                    file.write(compressor.compress(record) + compressor.flush())
                record_count += batch.num_rows
        yield pa.record_batch([[record_count]], _WRITE_RESULT_SCHEMA)

    header_cols = {column: col(column) for column in _COLUMN_TO_HEADER}
    header_cols["date"] = concat(
        translate(col("date").cast("string"), " ", "T"), lit("Z")
    )
    core_headers = build_header_list(
        {name: header_cols[column] for column, name in _COLUMN_TO_HEADER.items()}
    )
    fields = concat(_format_headers(core_headers), _format_headers(col("fields")))
    formatted_df = records_df.select(
        fields, "status", _format_headers(col("headers")), "payload"
    )
    counts_df = map_batches(
        formatted_df.toDF("fields", "status", "headers", "payload"),
        write_partition,
        _WRITE_RESULT_SCHEMA,
    )
    return counts_df.select(zeroifnull(F.sum("records"))).first()[0]


def build_header_list(values: dict[str, Column]) -> Column:
    """Build an array of name/value header structs, omitting null ``values``."""
    pairs = (
        struct(lit(k).alias("name"), value.alias("value"))
        for k, value in values.items()
    )
    return F.filter(array(*pairs), lambda entry: entry["value"].isNotNull())


def _format_headers(headers: Column) -> Column:
    """Format headers as lines, replacing embedded CR/LF with spaces to prevent header injection."""

    def format_line(entry: Column) -> Column:
        text = concat(entry["name"], lit(": "), entry["value"])
        return concat(regexp_replace(text, r"[\r\n]", " "), lit("\r\n"))

    return concat_ws("", transform(headers, format_line))


def _serialize_record(
    fields: str, status: int | None, headers: str, payload: bytes | None
) -> bytes:
    block = payload or b""
    if status is not None:
        block = (
            f"HTTP/1.1 {status} {responses.get(status, '')}\r\n{headers}\r\n".encode()
            + block
        )
    warc_header = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
    return warc_header.encode() + block + b"\r\n\r\n"


def _index_file(path: str) -> Iterator[dict]:
    with open_file(path) as raw:
        file_size = raw.size()
        file = io.BufferedReader(raw, _BUFFER_BYTES)
        is_gzipped = file.peek(3).startswith(_GZIP_MAGIC) or path.endswith(".gz")
        in_corrupt_section = False
        while (offset := file.tell()) < file_size:
            try:
                data = (
                    _read_gzip_member(file)
                    if is_gzipped
                    else _read_record(file, file_size)
                )
                length = file.tell() - offset
                for row, start, end in _parse_records(data):
                    yield row | {"place": (path, offset, length, start, end - start)}
                in_corrupt_section = False
            except (ValueError, zlib.error) as error:
                if not in_corrupt_section:
                    yield {"error": f"{path} at byte {offset}: {error}"}
                in_corrupt_section = True
                _skip_to(file, offset + 1, _GZIP_MAGIC if is_gzipped else _WARC_MAGIC)


def _read_gzip_member(file: BinaryIO) -> bytes:
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    chunks = []
    while not decompressor.eof:
        if not (compressed := file.read(_STEP_BYTES)):
            raise ValueError("the file ends inside a record")
        chunks.append(decompressor.decompress(compressed))
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(chunks)


def _read_record(file: BinaryIO, file_size: int) -> bytes:
    warc_header = file.readline(_MAX_HEAD_BYTES)
    while len(warc_header) < _MAX_HEAD_BYTES and (
        line := file.readline(_MAX_HEAD_BYTES)
    ):
        warc_header += line
        if not line.strip(b"\r\n"):
            break
    _, length = _locate_content_block(warc_header, 0)
    if file.tell() + length > file_size:
        raise ValueError("the file ends inside a record")
    record = warc_header + file.read(length)
    while (next_byte := file.read(1)) in (b"\r", b"\n"):
        pass
    file.seek(-len(next_byte), io.SEEK_CUR)
    return record


def _skip_to(file: BinaryIO, offset: int, magic: bytes) -> None:
    """Seek to the first occurrence of ``magic`` at or after ``offset``, or to EOF if not found."""
    file.seek(offset)
    while len(data := file.read(_STEP_BYTES)) >= len(magic):
        if (position := data.find(magic)) >= 0:
            file.seek(position - len(data), io.SEEK_CUR)
            return
        file.seek(1 - len(magic), io.SEEK_CUR)


def _locate_content_block(data: bytes, start: int) -> tuple[int, int]:
    """Return the offset and length of the content block for the record at ``start``."""
    blank_line = data.startswith(_WARC_MAGIC, start) and _BLANK_LINE.search(data, start)
    length_match = blank_line and _BLOCK_LENGTH.search(data, start, blank_line.end())
    if not length_match:
        raise ValueError("no WARC header with a length")
    return blank_line.end(), int(length_match[1])


def _parse_records(data: bytes) -> Iterator[tuple[dict, int, int]]:
    """Yield each record's headers and the start and end offsets of its payload in ``data``."""
    start = 0
    while start < len(data):
        block_start, length = _locate_content_block(data, start)
        row = {"fields": _parse_headers(data[start:block_start])}
        payload_start = block_start
        end = block_start + length
        if end > len(data):
            raise ValueError("the record is shorter than it says")
        if status_match := _STATUS_LINE.match(data, block_start, end):
            blank_line = _BLANK_LINE.search(data, block_start, end)
            payload_start = blank_line.end() if blank_line else end
            row |= {
                "status": int(status_match[1]),
                "headers": _parse_headers(data[block_start:payload_start]),
            }
        yield row, payload_start, end
        start = _LINE_ENDS.match(data, end).end()


def _parse_headers(raw_headers: bytes) -> list[tuple[str, str]]:
    lines = _HEADER_CONTINUATION.sub(" ", raw_headers.decode(errors="replace")).split(
        "\n"
    )[1:]
    split_lines = (line.partition(":") for line in lines)
    return [
        (name.strip(), value.strip()) for name, colon, value in split_lines if colon
    ]


def _read_payloads(locations: Iterable[dict | None]) -> Iterator[bytes | None]:
    for file, group in groupby(
        locations, lambda location: location and location["file"]
    ):
        file_locations = list(group)
        if file is None:
            yield from [None] * len(file_locations)
            continue
        offsets, lengths = (
            [location[name] for location in file_locations]
            for name in ("offset", "length")
        )
        for location, raw in zip(file_locations, read_ranges(file, offsets, lengths)):
            is_gzipped = raw.startswith(_GZIP_MAGIC)
            data = zlib.decompress(raw, _GZIP_FORMAT) if is_gzipped else raw
            yield data[location["skip"] : location["skip"] + location["size"]]
