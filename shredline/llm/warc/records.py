"""Serialize and parse individual WARC records (ISO 28500)."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from shredline.llm.warc.zip_directory import ArchiveError

_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the block without its HTTP header, if any. Transfer and content encodings are not decoded."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload, the conventional format in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting fields whose value is ``None``."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Lazily parse WARC records from an uncompressed stream."""
    for line in stream:
        if line.startswith(b"WARC/"):
            fields = _parse_fields(stream)
            length = fields.get("content-length", "")
            if not length.isdecimal() or len(block := stream.read(int(length))) < int(
                length
            ):
                raise ArchiveError(
                    f"record {fields.get('warc-record-id')} is cut off or has no length"
                )
            yield Record(fields, block)
        elif line.strip():
            raise ArchiveError(f"a WARC record cannot start with {line[:40]!r}")


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            raw_name, _, value = line.partition(":")
            fields[name := raw_name.lower()] = value.strip(" \t")
    return fields
