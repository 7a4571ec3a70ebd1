"""Write pages to WARC packages, deduplicating identical payloads."""

import gzip
import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shredline.llm.batches import Batches, split_batches
from shredline.llm.documents import join_without_sort
from shredline.llm.warc.records import format_record, payload_digest
from shredline.llm.warc.zip_directory import resolve_path
from shredline.operators.frames import aggregate, attach, select
from shredline.sinks.folders import Folder, ScratchDir, unique_name

# Standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_REST = re.compile(r"(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#]*)([^#]*)")


def write_packages(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    records_per_member: int = 100_000,
) -> DataFrame:
    """Write one record per row and one package per partition, and return the ``path`` of each package.

    Among pages with identical payloads, the one with the highest ID is written as a ``response``
    and the rest as ``revisit`` records that refer to it. Null HTML becomes an empty payload. The
    target URI is omitted for a null URL, and whitespace in URLs is percent-encoded. Rows with a
    null ID are always responses; a duplicate row is written twice. Each package is named after
    its partition and only appears once complete. A retried task does not overwrite a completed
    package.

    Args:
        pages_df: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        folder: Output directory. Existing files are left untouched.
        captured_at: Capture timestamp of the records. Defaults to the current time.
        min_revisit_bytes: Minimum payload size to deduplicate. Smaller payloads are always stored.
        records_per_member: Number of records after which a package starts a new WARC file and index.
    """
    scratch = ScratchDir.until_exit(pages_df.sparkSession)
    payloads_df = select(
        pages_df, "url", page_id="bigint(page_id)", payload="binary(coalesce(html, ''))"
    )
    hashed_df = payloads_df.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    joined_df = join_without_sort(
        hashed_df,
        _find_revisits(hashed_df, min_revisit_bytes, scratch),
        ["page_id", "digest"],
        "left",
    )
    write_partition = partial(
        _write_package,
        stem=f"{Folder(pages_df.sparkSession, folder).qualified}/{unique_name('pages')}",
        date=(captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        records_per_member=records_per_member,
    )
    return scratch.save(
        joined_df.drop("digest").mapInArrow(write_partition, "path string")
    )


def _find_revisits(
    pages_df: DataFrame, min_bytes: int, scratch: ScratchDir
) -> DataFrame:
    """Return pages with a duplicate payload (by SHA-256), each with the ``original`` page that stores it."""
    eligible_df = pages_df.where(
        f"page_id IS NOT NULL AND length(payload) >= {min_bytes}"
    )
    digests_df = scratch.save(eligible_df.drop("payload"))
    duplicate_groups_df = aggregate(
        digests_df, ["digest"], original="max(struct(page_id, url))", copies="count(*)"
    ).where("copies > 1")
    duplicates_df = attach(digests_df, duplicate_groups_df, ["digest"]).where(
        "page_id != original.page_id"
    )
    return duplicates_df.select("page_id", "digest", "original").distinct()


def _write_package(
    batches: Batches, stem: str, date: str, records_per_member: int
) -> Batches:
    pages = (
        page
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    pages = chain([first_page], pages)
    path = f"{stem}-{TaskContext.get().partitionId():05d}.wacz"
    file_system, target_path = resolve_path(path)
    folder = target_path.rpartition("/")[0]
    temp_path = f"{folder}/{unique_name('_draft')}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, buffer_size=1 << 20
    ) as file, zipfile.ZipFile(file, "w") as package:
        for member_number, page in enumerate(pages):
            member_pages = chain([page], islice(pages, records_per_member - 1))
            _write_member(
                package, f"data-{member_number:05d}", member_pages, stem, date
            )
        resources = [
            {"path": member.filename, "bytes": member.file_size}
            for member in package.infolist()
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    if file_system.get_file_info(target_path).is_file:
        file_system.delete_file(temp_path)
    else:
        file_system.move(temp_path, target_path)
    yield pa.record_batch({"path": [path]})


def _write_member(
    package: zipfile.ZipFile, name: str, pages: Iterator[dict], stem: str, date: str
) -> None:
    """Add one WARC file to the package, along with its CDXJ index sorted by URL."""
    index_lines = []
    offset = 0
    timestamp = re.sub(r"\D", "", date)
    with package.open(f"archive/{name}.warc.gz", "w", force_zip64=True) as member:
        for page in pages:
            length = member.write(
                gzip.compress(
                    _format_page_record(page, stem, date), compresslevel=1, mtime=0
                )
            )
            url = _escape_target_uri(page["url"])
            entry = {
                "url": url,
                "offset": offset,
                "length": length,
                "filename": f"{name}.warc.gz",
            }
            index_lines.append(
                f"{_sort_key(url or '')} {timestamp} {json.dumps(entry)}\n"
            )
            offset += length
    package.writestr(f"indexes/{name}.cdxj", "".join(sorted(index_lines)))


def _format_page_record(page: dict, stem: str, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(stem, page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(stem, original["page_id"])
        fields["WARC-Refers-To-Target-URI"] = _escape_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    return format_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if original else payload)
    )


def _record_id(stem: str, page_id: int | None) -> str:
    """Return a page's record ID: deterministic across the tasks of one write, or random if ``page_id`` is None."""
    return f"<{(uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_URL, f'{stem}#{page_id}')).urn}>"


def _escape_target_uri(url: str | None) -> str | None:
    return url and _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)


def _sort_key(url: str) -> str:
    """Return a SURT-style key with the host labels reversed, so that a site's URLs sort together in the index."""
    host, path_and_query = _HOST_AND_REST.match(url.lower()).groups()
    return f"{','.join(reversed(host.split('.')))}){path_and_query or '/'}"
