"""A two-level index from URLs to archive records.

Captures are sorted by a URL key whose host is reversed, so that a site's pages are contiguous, and
written in compressed blocks. Each shard file ends with a sparse block index, one entry per block.
A lookup binary-searches the block index, reads only the matching blocks, and binary-searches
those. Only the shard list is broadcast, which has one small entry per shuffle partition.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    left,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    trim,
    when,
)

from stitchplan.llm.tasks import PerWorker, map_records
from stitchplan.llm.web.members import LOCATION_SCHEMA, MemberWriter, read_members
from stitchplan.llm.web.warc import CAPTURE_SCHEMA
from stitchplan.session import register_pickle_by_value, get_shuffle_partitions
from stitchplan.storage import files
from stitchplan.storage.scratch import staged

register_pickle_by_value(__name__)

_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]*)([^/?#]*)([^?#]*)([^#]*)"
_MAX_KEY_LENGTH = 1000
_SPAN_SCHEMA = f"first string, last string, {LOCATION_SCHEMA}"
_MAX_UNICODE_CHAR = chr(0x10FFFF)


def with_url_key(rows: DataFrame) -> DataFrame:
    """Add ``key``: ``https://www.Example.com/a/?y=2&x=1#top`` becomes ``com,example)/a?x=1&y=2``.

    Case, scheme, user, ``www``, default ports, a trailing slash, the fragment and the order of the
    arguments don't count. A null URL is an empty one. A very long key ends in a digest of itself.
    """
    url = lower(trim(coalesce("url", lit(""))))
    host, port, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    query_params = array_join(
        sort_array(regexp_extract_all(query, lit("[^?&]+"), 0)), "&"
    )
    full_key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, "^:(80|443)$", ""),
        lit(")/"),
        btrim(path, lit("/")),
        regexp_replace(query_params, "^(?=.)", "?"),
    )
    truncated_key = concat(left("key", lit(_MAX_KEY_LENGTH)), md5("key"))
    key = when(F.length("key") > _MAX_KEY_LENGTH, truncated_key).otherwise(col("key"))
    return rows.withColumn("key", full_key).withColumn("key", key)


@dataclass(frozen=True)
class CaptureIndex:
    """A stored index, described by each shard's key range and the location of its block index."""

    shards: list[dict]

    @classmethod
    def build(cls, captures: DataFrame, folder: str, block_lines: int = 1000) -> Self:
        """Index the captures returned by :func:`~stitchplan.llm.web.warc.write_archives`.

        The captures can come from any archives. They are range-partitioned by key, file and offset,
        so those of a hot URL spread over many blocks and tasks. Captures without a URL are indexed
        too.
        """
        spark = captures.sparkSession
        line_expr = (
            "to_json(struct(page_id, url, record_type, file, offset, length)) AS line"
        )
        lines = (
            with_url_key(captures)
            .repartitionByRange(get_shuffle_partitions(spark), "key", "file", "offset")
            .sortWithinPartitions("key", "file", "offset")
            .selectExpr("key", line_expr)
        )
        blocks_dir = files.qualify_path(spark, f"{folder}/blocks")
        shards = map_records(
            lines,
            lambda rows: _write_shard(rows, blocks_dir, block_lines),
            _SPAN_SCHEMA,
        )
        shards.write.parquet(f"{folder}/shards")
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Load an existing index from ``folder``."""
        shards = spark.read.schema(_SPAN_SCHEMA).parquet(f"{folder}/shards").collect()
        return cls(
            sorted(
                (shard.asDict() for shard in shards), key=itemgetter("first", "last")
            )
        )

    def lookup(
        self, urls: DataFrame, match: Literal["exact", "prefix", "domain"] = "exact"
    ) -> DataFrame:
        """Return the captures whose key matches that of any ``url``, each only once.

        ``prefix`` matches all keys that start with the URL's key, and ``domain`` matches all pages
        on the URL's host and its subdomains.
        """
        spark = urls.sparkSession
        shards = PerWorker(spark, list, self.shards)
        ranges = (
            _build_key_ranges(urls, match)
            .repartitionByRange("low")
            .sortWithinPartitions("low")
        )
        blocks = map_records(
            ranges,
            lambda rows: _find_blocks(rows, shards.get()),
            f"low string, high string, {LOCATION_SCHEMA}",
        )
        sorted_blocks = (
            staged(blocks)
            .repartitionByRange(get_shuffle_partitions(spark), "file", "offset", "low")
            .sortWithinPartitions("file", "offset")
        )
        captures = map_records(sorted_blocks, _search_blocks, CAPTURE_SCHEMA)
        return captures if match == "exact" else captures.distinct()


def _build_key_ranges(urls: DataFrame, match: str) -> DataFrame:
    if match not in ("exact", "prefix", "domain"):
        raise ValueError(f"Unknown kind of match: {match}")
    host_prefixes = (
        "explode(transform(array(')', ',', ':'), x -> split(key, '[):]')[0] || x))"
    )
    keys = with_url_key(urls.selectExpr("make_valid_utf8(url) AS url"))
    low_keys = keys.selectExpr(
        f"{host_prefixes if match == 'domain' else 'key'} AS low"
    ).distinct()
    return low_keys.withColumn(
        "high", concat("low", lit(_MAX_UNICODE_CHAR * (match != "exact")))
    )


def _write_shard(rows: Iterator[dict], folder: str, block_lines: int) -> Iterator[dict]:
    """Write a partition as one shard, and yield its key range and block index location.

    Each block is a JSON list of ``[key, capture]`` pairs. The block index is a JSON list of the
    blocks' key ranges and locations.
    """
    writer, block_index = None, []
    for block in batched(rows, block_lines):
        writer = writer or MemberWriter(folder, ".json.gz")
        lines = ",\n".join(f"[{json.dumps(row['key'])},{row['line']}]" for row in block)
        location = writer.add(f"[{lines}]\n".encode())
        block_index.append(
            {"first": block[0]["key"], "last": block[-1]["key"]} | location
        )
    if writer:
        location = writer.add(json.dumps(block_index).encode()) | {
            "file": writer.finish()
        }
        yield {
            "first": block_index[0]["first"],
            "last": block_index[-1]["last"],
        } | location


def _find_blocks(ranges: Iterator[dict], shards: list[dict]) -> Iterator[dict]:
    """Yield the blocks that overlap each key range.

    The ranges are sorted, so caching one block index at a time is enough.
    """
    current_shard, block_index = None, []
    for key_range in ranges:
        for shard in _find_overlapping_spans(shards, **key_range):
            if shard is not current_shard:
                current_shard = shard
                block_index = _read_json(shard)
            for block in _find_overlapping_spans(block_index, **key_range):
                yield key_range | block | {"file": shard["file"]}


def _search_blocks(rows: Iterator[dict]) -> Iterator[dict]:
    for (file, offset, length), ranges in groupby(
        rows, itemgetter("file", "offset", "length")
    ):
        entries = _read_json({"file": file, "offset": offset, "length": length})
        keys, captures = zip(*entries, strict=True)
        for low, high in map(itemgetter("low", "high"), ranges):
            yield from captures[bisect_left(keys, low) : bisect_right(keys, high)]


def _find_overlapping_spans(spans: list[dict], low: str, high: str) -> list[dict]:
    start = bisect_left(spans, low, key=itemgetter("last"))
    return spans[start : bisect_right(spans, high, key=itemgetter("first"))]


def _read_json(location: dict) -> list:
    ((_, content),) = read_members([location])
    return json.loads(content)
