"""Read and write web pages as WARC 1.1 archives with payload deduplication.

Each record is a separate gzip member, so it can be read by byte range. Among pages with identical
payloads, the canonical page is a ``response`` and the rest are ``revisit`` records referencing it.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stitchplan.functions.expressions import named_exprs
from stitchplan.llm.salting import SaltingPlan
from stitchplan.llm.tasks import map_records
from stitchplan.llm.web.members import (
    LOCATION_SCHEMA,
    STRIPE_BYTES,
    MemberWriter,
    read_members,
    scan_members,
)
from stitchplan.session import prepare, register_pickle_by_value, get_shuffle_partitions
from stitchplan.storage import files
from stitchplan.storage.scratch import staged

register_pickle_by_value(__name__)

CAPTURE_SCHEMA = f"page_id bigint, url string, record_type string, {LOCATION_SCHEMA}"

_RECORD_SCHEMA = """
    page_id bigint, target_uri string, record_type string, record_id string, response_id string,
    response_uri string, payload_digest string, payload binary
"""
_MAX_RECORDS_PER_FILE = 100_000
_SHA1_PATTERN = re.compile("sha1:[A-Z2-7]{32}")
_INVALID_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")

# Constants defined by the WARC standard.
_WARC_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_HEADER_TERMINATOR = b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**30,
) -> DataFrame:
    """Write a WARC record per (``page_id``, ``url``, ``html``) row and return their locations.

    The result has the schema :data:`CAPTURE_SCHEMA` and is also written to ``<folder>/captures``.
    Spark commits this manifest last, and only the files it lists are part of the archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest page id
    becomes the response, with ties broken by the largest URL. Rows that match on all three columns
    produce identical records. Null HTML becomes an empty payload, a null URL is written as
    ``about:blank``, and a null id sorts lowest. Pages are never truncated, other columns are
    ignored, and empty input produces no WARC files.

    Args:
        captured_at: Timestamp for the records. Defaults to the current time.
        file_bytes: File size at which a task rolls over to a new file.
    """
    spark = pages.sparkSession
    prepare(spark)
    payloads = pages.selectExpr(
        "struct(CAST(page_id AS BIGINT) AS page_id, make_valid_utf8(url) AS url) AS page",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
    ).selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    hashes = staged(payloads.selectExpr("page", "content", "length(payload) AS size"))
    duplicates = staged(
        hashes.filter(col("size") >= min_revisit_bytes)
        .groupBy("content")
        .agg(*named_exprs(response="max(page)", copies="count(*)"))
        .filter("copies > 1")
    )
    records = SaltingPlan.of(hashes, "content").join(
        payloads, duplicates, by="page", how="left"
    )
    records = records.selectExpr(
        "page", "IF(response <> page, response, NULL) AS response", "payload"
    )
    write_partition = partial(
        _write_files,
        folder=files.qualify_path(spark, f"{folder}/warc"),
        date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=file_bytes,
    )
    map_records(records, write_partition, CAPTURE_SCHEMA).write.parquet(
        f"{folder}/captures"
    )
    return spark.read.schema(CAPTURE_SCHEMA).parquet(f"{folder}/captures")


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the response and revisit records in all ``*.warc.gz`` files under a folder.

    The result has the schema :data:`CAPTURE_SCHEMA`, so external archives can be indexed. Each
    file is streamed by a single task.
    """

    def scan_partition(paths: Iterator[dict]) -> Iterator[dict]:
        for location, content in chain.from_iterable(
            scan_members(row["path"]) for row in paths
        ):
            record = parse_record(content)
            if record["record_type"] in ("response", "revisit"):
                page = {"page_id": record["page_id"], "url": record["target_uri"]}
                yield page | {"record_type": record["record_type"]} | location

    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    paths = spark.read.load(folder, "binaryFile", **options).select("path")
    return map_records(paths, scan_partition, CAPTURE_SCHEMA)


def read_records(captures: DataFrame) -> DataFrame:
    """Fetch the record at each distinct (``file``, ``offset``, ``length``) using range reads.

    A revisit has no ``payload``; ``response_id`` and ``response_uri`` identify the record that
    holds it. A corrupt record or a payload digest mismatch fails the job.
    """
    stripe_expr = f"offset div {STRIPE_BYTES} AS stripe"
    locations = (
        captures.selectExpr("file", "offset", "length", stripe_expr)
        .distinct()
        .repartition(get_shuffle_partitions(captures.sparkSession), "file", "stripe")
        .sortWithinPartitions("file", "offset")
    )
    return map_records(
        locations,
        lambda rows: (parse_record(content) for _, content in read_members(rows)),
        _RECORD_SCHEMA,
        size=lambda record: len(record["payload"] or b""),
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, whose page id is added as ``refers_to``.

    These columns are null if the response is missing from ``records``.
    """
    records = staged(records)
    responses = records.filter("record_type = 'response'")
    lookup = responses.selectExpr(
        "record_id AS response_id", "page_id AS refers_to", *columns
    )
    revisits = records.filter("record_type = 'revisit'").drop(*columns)
    return (
        SaltingPlan.of(revisits, "response_id")
        .join(
            revisits, lookup.dropDuplicates(["response_id"]), by="record_id", how="left"
        )
        .unionByName(responses, allowMissingColumns=True)
        .select(*records.columns, "refers_to")
    )


def format_record(
    page: dict, response: dict | None, payload: bytes, date: str
) -> bytes:
    """Serialize a page as a WARC response, or as a revisit if ``response`` is given."""
    digest = payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if response else payload
    )
    fields = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if response:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(response, digest, date),
            "WARC-Refers-To-Target-URI": _format_target_uri(response),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
        "Content-Length": len(block),
    }
    return _format_headers(_WARC_VERSION, fields) + block + _HEADER_TERMINATOR


def parse_record(content: bytes) -> dict:
    """Parse a WARC record into a row, verifying a response's SHA-1 payload digest if present."""
    header, _, body = content.partition(_HEADER_TERMINATOR)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip(" ")
        for name, value in (x.split(":", 1) for x in lines)
    }
    record_id = fields["warc-record-id"]
    length = int(fields["content-length"])
    if not version.startswith("WARC/") or body[length:] != _HEADER_TERMINATOR:
        raise ValueError(f"Record {record_id} is malformed")
    raw_digest = fields.get("warc-payload-digest", "")
    digest = (
        raw_digest.removeprefix("sha1:")
        if _SHA1_PATTERN.fullmatch(raw_digest)
        else None
    )
    payload = None
    if fields["warc-type"] == "response":
        payload = body[:length].partition(_HEADER_TERMINATOR)[2]
        if digest and payload_digest(payload) != digest:
            raise ValueError(
                f"The payload of record {record_id} doesn't have its stated digest"
            )
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "target_uri": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": record_id,
        "response_id": fields.get("warc-refers-to"),
        "response_uri": fields.get("warc-refers-to-target-uri"),
        "payload_digest": digest,
        "payload": payload,
    }


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, the convention for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _write_files(
    rows: Iterator[dict], folder: str, date: str, file_bytes: int
) -> Iterator[dict]:
    for first_row in rows:
        writer, captures = MemberWriter(folder, ".warc.gz"), []
        for row in chain([first_row], rows):
            type_field = {"record_type": "revisit" if row["response"] else "response"}
            captures.append(
                row["page"] | type_field | writer.add(format_record(**row, date=date))
            )
            if writer.size >= file_bytes or len(captures) >= _MAX_RECORDS_PER_FILE:
                break
        file_field = {"file": writer.finish()}
        yield from (capture | file_field for capture in captures)


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _make_record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic id, so a revisit can reference a response written by another task."""
    capture_key = repr((page["page_id"], page["url"], digest, date))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _format_target_uri(page: dict) -> str:
    return _INVALID_URI_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
