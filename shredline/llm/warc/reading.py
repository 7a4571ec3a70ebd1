"""Read WARC packages in two steps: load their indexes as byte ranges, then read the records in those ranges.

The byte ranges are an ordinary DataFrame. Filter or join it on ``url`` first to read only the
matching records.
"""

import gzip
import io
import json
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shredline.llm.batches import TARGET_BATCH_BYTES, Batches
from shredline.llm.warc.records import Record, parse_records, payload_digest
from shredline.llm.warc.zip_directory import (
    DEFLATED,
    STORED,
    ArchiveError,
    ZipMember,
    resolve_path,
    read_members,
)
from shredline.operators.frames import aggregate, attach, select

_RANGE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_GZIP_MAGIC = b"\x1f\x8b"
_ROWS_PER_BATCH = 4096
_CHUNK_BYTES = 1 << 20


def list_packages(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Return the ``path`` of each package in a folder."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path")
    )


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return the ``path``, ``offset``, ``length`` and ``url`` of each indexed record.

    Offsets are relative to the start of the package. An unindexed WARC file is returned as a
    single range with a null URL.
    """
    num_partitions = int(
        packages_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        packages_df.select("path")
        .repartition(num_partitions, "path")
        .mapInArrow(_list_ranges, from_arrow_schema(_RANGE_SCHEMA))
    )


def read_records(ranges_df: DataFrame) -> DataFrame:
    """Read the WARC records in the given byte ranges.

    Adjacent ranges are merged into one read, and a package can be split across many tasks.
    Corrupt data is never skipped: it raises :class:`ArchiveError` with the package path.

    Returns:
        ``page_id``, ``url``, ``date``, ``record_type``, ``record_id``, ``refers_to_record``, and
        the ``payload`` with its ``payload_bytes`` and ``payload_digest`` computed from the bytes
        read. Revisit records have no payload, so their three payload columns are null.
    """
    partitioned_df = ranges_df.select("path", "offset", "length").repartition(
        "path", F.expr(f"offset div {_CHUNK_BYTES}")
    )
    return partitioned_df.sortWithinPartitions("path", "offset").mapInArrow(
        _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response, and add that response's ``page_id`` as ``refers_to``.

    The input is scanned several times, so materialize it first; drop ``payload`` if only its size
    and digest are needed. Revisits with no matching response keep their nulls.
    """
    payload_columns = [
        name for name in records_df.columns if name.startswith("payload")
    ]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = records_df.where(is_revisit).drop(*payload_columns)
    non_revisits_df = records_df.where(~is_revisit)
    referenced_df = non_revisits_df.join(
        select(revisits_df, record_id="refers_to_record").distinct(),
        "record_id",
        "semi",
    )
    originals_df = aggregate(
        referenced_df,
        ["record_id"],
        original=f"max(struct(page_id AS refers_to, {', '.join(payload_columns)}))",
    )
    lookup_df = originals_df.select(
        F.col("record_id").alias("refers_to_record"), "original.*"
    )
    return non_revisits_df.unionByName(
        attach(revisits_df, lookup_df, ["refers_to_record"], "left"),
        allowMissingColumns=True,
    )


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    file_system, fs_path = resolve_path(path)
    with file_system.open_input_file(fs_path) as package:
        try:
            yield package
        except (
            ArchiveError,
            EOFError,
            KeyError,
            ValueError,
            gzip.BadGzipFile,
            zlib.error,
        ) as error:
            raise ArchiveError(f"{path} cannot be read: {error!r}") from error


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _decompress_if_gzip(stream: io.RawIOBase | pa.NativeFile) -> io.BufferedReader:
    """Return a buffered reader that decompresses the stream on the fly if it is gzipped."""
    buffered = io.BufferedReader(stream, _CHUNK_BYTES)
    is_gzip = buffered.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
    return (
        io.BufferedReader(gzip.GzipFile(fileobj=buffered, mode="rb"))
        if is_gzip
        else buffered
    )


def _list_ranges(batches: Batches) -> Batches:
    for path in map(itemgetter("path"), _iter_rows(batches)):
        with _open_package(path) as package:
            for ranges in batched(_iter_package_ranges(package), _ROWS_PER_BATCH):
                yield pa.record_batch(
                    [[path] * len(ranges), *map(list, zip(*ranges))],
                    schema=_RANGE_SCHEMA,
                )


def _iter_package_ranges(
    package: pa.NativeFile,
) -> Iterator[tuple[int, int, str | None]]:
    members = list(read_members(package))
    warc_members = {
        member.name: member
        for member in members
        if member.name.endswith((".warc", ".warc.gz"))
    }
    if compressed_names := [
        name for name, member in warc_members.items() if member.method != STORED
    ]:
        raise ArchiveError(
            f"{compressed_names[0]} is compressed by the ZIP, so its records have no byte ranges"
        )
    data_offsets = {
        name: member.data_offset(package) for name, member in warc_members.items()
    }
    unindexed_members = dict(warc_members)
    for index in members:
        if index.name.endswith((".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")):
            for entry in _read_index_entries(package, index):
                name = (
                    entry["filename"]
                    if entry["filename"] in data_offsets
                    else f"archive/{entry['filename']}"
                )
                unindexed_members.pop(name, None)
                yield data_offsets[name] + int(entry["offset"]), int(
                    entry["length"]
                ), entry.get("url")
    for name, member in unindexed_members.items():
        yield data_offsets[name], member.length, None


def _read_index_entries(package: pa.NativeFile, index: ZipMember) -> Iterator[dict]:
    """Yield the parsed JSON block of each CDXJ index line, skipping metadata lines and lines without one."""
    raw_stream = package.get_stream(index.data_offset(package), index.length)
    for line in _decompress_if_gzip(
        _InflatingStream(raw_stream) if index.method == DEFLATED else raw_stream
    ):
        key, brace, rest = line.partition(b" {")
        if brace and not key.startswith(b"!"):
            yield json.loads(brace + rest)


class _InflatingStream(io.RawIOBase):
    """Readable stream that decompresses a deflated ZIP member."""

    def __init__(self, raw_stream: pa.NativeFile) -> None:
        self._stored = raw_stream
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._stored.read(
                len(buffer)
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if not (data or compressed or self._inflater.eof):
                raise EOFError("a deflated index is cut off")
        buffer[: len(data)] = data
        return len(data)


def _read_ranges(batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for path, ranges in groupby(_iter_rows(batches), itemgetter("path")):
        with _open_package(path) as package:
            for start, end in _merge_ranges(ranges):
                for record in parse_records(
                    _decompress_if_gzip(package.get_stream(start, end - start))
                ):
                    rows.append(_record_to_row(record))
                    buffered_bytes += len(record.block)
                    if (
                        buffered_bytes >= TARGET_BATCH_BYTES
                        or len(rows) >= _ROWS_PER_BATCH
                    ):
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _merge_ranges(ranges: Iterable[dict]) -> Iterator[tuple[int, int]]:
    """Merge adjacent or overlapping ranges into ``(start, end)`` pairs. The input must be sorted by offset."""
    start = end = -1
    for row in ranges:
        if row["offset"] > end:
            if end > start:
                yield start, end
            start = row["offset"]
        end = max(end, row["offset"] + row["length"])
    if end > start:
        yield start, end


def _record_to_row(record: Record) -> dict:
    get_field = record.fields.get
    page_id = get_field("warc-page-id", "")
    is_valid_id = (
        page_id.removeprefix("-").isdecimal() and -(2**63) <= int(page_id) < 2**63
    )
    row = {
        "page_id": int(page_id) if is_valid_id else None,
        "url": get_field("warc-target-uri"),
        "date": get_field("warc-date"),
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "refers_to_record": get_field("warc-refers-to"),
    }
    if row["record_type"] != "revisit":
        payload = record.payload()
        row |= {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": payload_digest(payload),
        }
    return row
