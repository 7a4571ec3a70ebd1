"""List the members of a ZIP file from its central directory, using only range reads."""

import struct
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

from shredline.errors import ShredlineError

STORED, DEFLATED = 0, 8

# Signature and struct format of each record, per PKWARE's APPNOTE. Unused fields are skipped as padding.
_END = b"PK\x05\x06", "<12xLLH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<8xQ4x"
_ZIP64_END = b"PK\x06\x06", "<40xQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<8xHH8xLLHHH8xL"
_LOCAL_HEADER = b"PK\x03\x04", "<26xHH"
_ZIP64_FIELD = 0x0001
_IN_ZIP64_FIELD = 0xFFFFFFFF
_UTF8_NAME = 0x0800
_LONGEST_COMMENT = 0xFFFF


class ArchiveError(ShredlineError):
    """Raised when a package is corrupt or its layout does not support range reads."""


class ZipMember(NamedTuple):
    """A ZIP entry: its name, compression method, compressed size and local header offset."""

    name: str
    method: int
    length: int
    header_offset: int

    def data_offset(self, package: pa.NativeFile) -> int:
        """Return the offset of the member's data. This requires the local header, which has its own extra fields."""
        header_size = _record_size(_LOCAL_HEADER)
        return (
            self.header_offset
            + header_size
            + sum(
                _unpack(_LOCAL_HEADER, package.read_at(header_size, self.header_offset))
            )
        )


def resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path (not percent-encoded) to a file system and the path within it."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )


def read_members(package: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the entries of the central directory."""
    directory = package.read_at(*_find_central_directory(package))
    position = 0
    while position < len(directory):
        flags, method, compressed_size, uncompressed_size, *field_lengths, offset = (
            _unpack(_CENTRAL_HEADER, directory, position)
        )
        name_start = position + _record_size(_CENTRAL_HEADER)
        extra_start = name_start + field_lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        _, compressed_size, offset = _resolve_zip64_values(
            (uncompressed_size, compressed_size, offset),
            directory[extra_start : extra_start + field_lengths[1]],
        )
        yield ZipMember(name, method, compressed_size, offset)
        position = name_start + sum(field_lengths)


def _find_central_directory(package: pa.NativeFile) -> tuple[int, int]:
    """Return the length and offset of the central directory, using the ZIP64 end record if present."""
    tail_size = min(
        package.size(),
        _record_size(_ZIP64_LOCATOR) + _record_size(_END) + _LONGEST_COMMENT,
    )
    tail = package.read_at(tail_size, package.size() - tail_size)
    locator_position = _find_end_record(tail) - _record_size(_ZIP64_LOCATOR)
    if locator_position >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_position):
        (offset,) = _unpack(_ZIP64_LOCATOR, tail, locator_position)
        return _unpack(_ZIP64_END, package.read_at(_record_size(_ZIP64_END), offset))
    return _unpack(_END, tail, locator_position + _record_size(_ZIP64_LOCATOR))[:2]


def _find_end_record(tail: bytes) -> int:
    """Return the position of the end of central directory (EOCD) record in ``tail``.

    The signature can also appear in the ZIP comment, so a match is accepted only if its declared
    comment ends exactly at the end of the file.
    """
    signature = _END[0]
    max_position = len(tail) - _record_size(_END)
    position = max_position + 1
    while (
        position > 0
        and (position := tail.rfind(signature, 0, position + len(signature) - 1)) >= 0
    ):
        if position + _unpack(_END, tail, position)[-1] == max_position:
            return position
    raise ArchiveError("it does not end with a ZIP directory")


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace sizes and offsets that overflow 32 bits with their values from the ZIP64 extra field."""
    zip64_values: list[int] = []
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD:
            zip64_values = list(
                struct.unpack_from(f"<{min(size, len(extra) - 4) // 8}Q", extra, 4)
            )
        extra = extra[4 + size :]
    if values.count(_IN_ZIP64_FIELD) > len(zip64_values):
        raise ArchiveError("a member lacks its ZIP64 sizes")
    return [
        zip64_values.pop(0) if value == _IN_ZIP64_FIELD else value for value in values
    ]


def _record_size(record_spec: tuple[bytes, str]) -> int:
    return struct.calcsize(record_spec[1])


def _unpack(record_spec: tuple[bytes, str], data: bytes, position: int = 0) -> tuple:
    signature, struct_format = record_spec
    if not data.startswith(signature, position) or len(data) < position + _record_size(
        record_spec
    ):
        raise ArchiveError(f"a ZIP record {signature!r} is missing or cut off")
    return struct.unpack_from(struct_format, data, position)
