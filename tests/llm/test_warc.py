"""Tests for WARC archives. All pages, URLs, credentials and injected headers are synthetic."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from email.parser import BytesHeaderParser
from itertools import takewhile

import pytest

from stitchplan.llm.web import capture_index
from stitchplan.llm.web.capture_index import CaptureIndex, with_url_key
from stitchplan.llm.web.members import MemberWriter, read_members
from stitchplan.llm.web.warc import (
    format_record,
    parse_record,
    read_records,
    scan_archives,
    write_archives,
)
from tests.llm.support import generate_text, table, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
HOT_URL = "https://hot.example/"
ROWS = [
    (1, None, None),
    (2, "http://a.example/x\r\nWARC-Type: forged", ""),
    (3, "http://a.example/" + "long/" * 900, generate_text(0, 100_000)),
    (None, "not a url", "\r\n\r\nWARC/1.1\r\n\r\n é \U0001f9f5 \x00"),
    *[(4, "http://a.example/twice", "the same row")] * 2,
    *((100 + n, HOT_URL, "copied") for n in range(100)),
    *(
        (200 + n, f"http://s{n % 3}.b.example/{n % 2}/{n}", f"page {n}")
        for n in range(200)
    ),
    (400, "http://b.example:8080/", "another port"),
    (401, "http://bb.example/", "another domain"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("web") / "an archive"


@pytest.fixture(scope="module")
def captures(spark, folder):
    pages_df = with_conflicting_columns(table(spark, ROWS, PAGE_SCHEMA))
    return write_archives(
        pages_df, str(folder), datetime(2024, 1, 2, tzinfo=UTC), file_bytes=9000
    )


@pytest.fixture(scope="module")
def index(spark, captures, folder):
    CaptureIndex.build(captures, str(folder / "index"), block_lines=7)
    return CaptureIndex.open(spark, str(folder / "index"))


def looked_up(spark, index, *urls, match="exact") -> list[int]:
    matches_df = index.lookup(table(spark, zip(urls), "url string"), match)
    return sorted(row.page_id for row in matches_df.collect())


def test_archives_are_readable_sequentially_with_standard_library(captures, folder):
    record_headers = []
    for path in (folder / "warc").glob("*.warc.gz"):
        with gzip.open(path) as file:
            while version := file.readline():
                header = BytesHeaderParser().parsebytes(
                    b"".join(takewhile(bytes.strip, file))
                )
                http_header, _, payload = file.read(
                    int(header["Content-Length"])
                ).partition(b"\r\n\r\n")
                assert (version, file.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert (
                    http_header.startswith(b"HTTP/1.1 200")
                    and len(header.get_all("WARC-Type")) == 1
                )
                digest = (
                    "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
                )
                is_response = header["WARC-Type"] == "response"
                assert (
                    header["WARC-Payload-Digest"] == digest
                    if is_response
                    else payload == b""
                )
                record_headers.append(header)
    response_ids = {
        header["WARC-Record-ID"]
        for header in record_headers
        if header["WARC-Type"] == "response"
    }
    assert (
        len(record_headers) == len(ROWS)
        and captures.select("file").distinct().count() > 8
    )
    assert {header["WARC-Refers-To"] for header in record_headers} - response_ids == {
        None
    }
    assert {header["WARC-Date"] for header in record_headers} == {
        "2024-01-02T00:00:00Z"
    }


def test_reads_external_archive_unless_truncated(spark, tmp_path):
    def build_gzip_member(record_type: str, block: bytes) -> bytes:
        fields = f"warc-type: {record_type}\r\nwarc-record-id: <a:{record_type}>\r\nwarc-target-uri: http://a/"
        header = f"WARC/1.0\r\n{fields}\r\ncontent-length: {len(block)}\r\n\r\n"
        return gzip.compress(header.encode() + block + b"\r\n\r\n")

    content = build_gzip_member("request", b"GET /") + build_gzip_member(
        "response", b"HTTP/1.0 200 OK\r\n\r\n\xff"
    )
    (tmp_path / "other.warc.gz").write_bytes(content)
    (record,) = read_records(scan_archives(spark, str(tmp_path))).collect()
    assert (record.page_id, record.target_uri, record.payload) == (
        None,
        "http://a/",
        b"\xff",
    )
    (tmp_path / "other.warc.gz").write_bytes(content[:-3])
    with pytest.raises(Exception, match="ends within the member"):
        scan_archives(spark, str(tmp_path)).collect()


def test_lookups_by_url_prefix_and_domain(spark, index):
    assert looked_up(spark, index, "HTTP://www.hot.example", HOT_URL) == list(
        range(100, 200)
    )
    assert looked_up(
        spark, index, "s1.b.example/1/1", "s1.b.example/1/2", "a.a", "z.z"
    ) == [201]
    prefixes = ("s0.b.example/1", "s0.b.example/1/3")
    assert looked_up(spark, index, *prefixes, match="prefix") == list(
        range(203, 400, 6)
    )
    assert looked_up(spark, index, "b.example/any", match="domain") == list(
        range(200, 401)
    )


def test_lookup_prunes_blocks_and_hot_url_spans_shards(index):
    def find_blocks(key: str) -> list[dict]:
        return list(
            capture_index._find_blocks([{"low": key, "high": key}], index.shards)
        )

    assert len(find_blocks("example,b,s1)/1/1")) == 1
    assert len({block["file"] for block in find_blocks("example,hot)/")}) > 2


def test_url_keys_are_canonicalized(spark):
    expected_keys = {
        "https://www.Example.com/a/?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://user:word@m.example.com:80": "com,example,m)/",
        " example.com:8080/a@b?": "com,example:8080)/a@b",
        None: ")/",
    }
    assert (
        dict(with_url_key(table(spark, zip(expected_keys), "url string")).collect())
        == expected_keys
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark, [(1, "a", "é"), (2, "b", "é"), (3, "c", "x"), (4, "d", "x")], PAGE_SCHEMA
    )
    captures_df = write_archives(pages_df, str(tmp_path), min_revisit_bytes=2)
    assert [
        row.page_id for row in captures_df.filter("record_type = 'revisit'").collect()
    ] == [1]


def test_rejects_corrupt_record():
    record = format_record(
        {"page_id": 1, "url": "a"}, None, b"payload", "2024-01-02T00:00:00Z"
    )
    with pytest.raises(ValueError, match="stated digest"):
        parse_record(record.replace(b"payload", b"paylOad"))
    with pytest.raises(ValueError, match="malformed"):
        parse_record(record[:-5])


def test_retry_keeps_first_attempt_offsets_valid(tmp_path):
    def write_members(*contents: bytes) -> list[dict]:
        writer = MemberWriter(f"file:{tmp_path}", ".gz")
        locations = [writer.add(content) for content in contents]
        file = writer.finish()
        return [location | {"file": file} for location in locations]

    first_locations = write_members(b"one", b"two two")
    assert (
        write_members(b"one", b"two two")
        == first_locations
        != write_members(b"two two", b"one")
    )
    assert [content for _, content in read_members(first_locations)] == [
        b"one",
        b"two two",
    ]
