"""Tests for WACZ package round trips and reading hand-built packages. The corrupt files are synthetic."""

import gzip
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from shredline.llm.warc import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from shredline.llm.warc.records import format_record, payload_digest
from shredline.llm.warc.zip_directory import ArchiveError, read_members
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def make_response_record(url, payload):
    headers = {
        "WARC-Type": "response",
        "WARC-Target-URI": url,
        "Content-Type": "application/http",
    }
    return format_record(headers, b"HTTP/1.1 200 OK\r\n\r\n" + payload)


def read_folder(spark, folder):
    return read_records(read_index(list_packages(spark, str(folder))))


def test_payloads_round_trip_and_are_deduplicated(spark, tmp_path):
    html_pages = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "PK\x05\x06",
        "é" * 2_000_000,
        *["hot"] * 40,
    ]
    rows = [
        (page_id, f"https://site.example/{page_id}", html)
        for page_id, html in enumerate(html_pages, -5)
    ]
    folder = tmp_path / "a 100% folder"
    write_packages(pages(spark, rows), str(folder), records_per_member=7)
    payloads = [(page_id, url, (html or "").encode()) for page_id, url, html in rows]
    last_ids = {payload: page_id for page_id, _, payload in payloads}
    assert_rows(
        resolve_revisits(read_folder(spark, folder)).select(
            "page_id", "url", "payload", "record_type", "refers_to"
        ),
        [
            (
                page_id,
                url,
                payload,
                *(
                    ("response", None)
                    if last_ids[payload] == page_id
                    else ("revisit", last_ids[payload])
                ),
            )
            for page_id, url, payload in payloads
        ],
    )
    for path in folder.iterdir():
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert gzip.decompress(
                package.read("archive/data-00000.warc.gz")
            ).startswith(b"WARC/1.1\r\n")


def test_handles_nulls_duplicates_and_small_payloads(spark, tmp_path):
    rows = [
        (1, None, "same"),
        (1, None, "same"),
        (2, "a b\r\nc", "same"),
        (None, "{", "same"),
    ]
    rows += [(3, "", "x"), (4, "", "x")]
    packages_df = write_packages(pages(spark, rows), str(tmp_path), min_revisit_bytes=2)
    records_df = resolve_revisits(read_records(read_index(packages_df)))
    assert_rows(
        records_df.select("page_id", "url", "refers_to", "payload_bytes"),
        [
            (1, None, 2, 4),
            (1, None, 2, 4),
            (2, "a%20b%0D%0Ac", None, 4),
            (None, "{", None, 4),
        ]
        + [(3, "", None, 1), (4, "", None, 1)],
    )


def test_empty_input_produces_no_packages_or_records(spark, tmp_path):
    assert resolve_revisits(
        read_records(read_index(write_packages(pages(spark, []), str(tmp_path))))
    ).isEmpty()
    assert not list(tmp_path.iterdir())


def test_reads_single_record_when_others_are_corrupt(spark, tmp_path):
    packages_df = write_packages(
        pages(spark, [(n, f"url-{n}", f"page {n}") for n in range(20)]), str(tmp_path)
    )
    index_df = read_index(packages_df)
    for path, offset, length, _ in collect_rows(index_df.where("url != 'url-7'")):
        with Path(path.removeprefix("file:")).open("r+b") as package:
            package.seek(offset)
            package.write(b"?" * length)
    assert_rows(
        read_records(index_df.where("url = 'url-7'")).select("payload"), [(b"page 7",)]
    )
    with pytest.raises(PythonException, match="wacz cannot be read"):
        read_records(index_df).collect()


def test_reads_compressed_indexes_and_unindexed_members(spark, tmp_path):
    def build_index(name, records):
        entries = [
            (sum(map(len, records[:n])), len(record))
            for n, record in enumerate(records)
        ]
        lines = [
            json.dumps({"filename": name, "offset": str(offset), "length": str(size)})
            for offset, size in entries
        ]
        return "".join(
            [
                '!meta 0 {"format": "cdxj"}\n',
                *(f"example,site)/ 2025 {line}\n" for line in lines),
            ]
        ).encode()

    zipped = [gzip.compress(make_response_record(url, b"zipped")) for url in "ab"]
    plain = [make_response_record(url, b"plain") for url in "cd"]
    with zipfile.ZipFile(tmp_path / "foreign.zip", "w") as package:
        package.writestr("archive/one.warc.gz", b"".join(zipped))
        package.writestr("archive/twö.warc", b"".join(plain))
        package.writestr(
            "loose.warc",
            make_response_record("e", b"loose") + make_response_record("f", b""),
        )
        package.writestr(
            "indexes/one.cdx.gz", gzip.compress(build_index("one.warc.gz", zipped))
        )
        package.writestr(
            "indexes/two.cdxj", build_index("twö.warc", plain), zipfile.ZIP_DEFLATED
        )
    payloads = [b"zipped", b"zipped", b"plain", b"plain", b"loose", b""]
    assert_rows(
        read_folder(spark, tmp_path).select("url", "payload"), zip("abcdef", payloads)
    )


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 50])
def test_reads_zip_and_zip64_members_with_eocd_signature_in_comment(
    tmp_path, monkeypatch, zip64_from
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "large": b"a" * 100,
        "small but far": b"b",
        "large and far": b"c" * 100,
        "empty": b"",
    }
    with zipfile.ZipFile(tmp_path / "package", "w") as package:
        package.comment = (
            b"PK\x05\x06 is how the end record starts, but this is only a comment"
        )
        for name, content in contents.items():
            package.writestr(name, content)
    assert (b"PK\x06\x06" in (tmp_path / "package").read_bytes()) == (zip64_from == 50)
    with pa.OSFile(str(tmp_path / "package")) as file:
        assert {
            member.name: file.read_at(member.length, member.data_offset(file))
            for member in read_members(file)
        } == contents


@pytest.mark.parametrize(
    "data", [b"", b"PK\x05\x06", b"not a ZIP file at all, whatever its name says"]
)
def test_rejects_file_without_central_directory(data):
    with pytest.raises(ArchiveError):
        list(read_members(pa.BufferReader(data)))


def test_empty_payload_digest_matches_known_value():
    assert payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
