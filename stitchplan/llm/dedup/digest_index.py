"""An index of a corpus's distinct texts, stored as minimal perfect hash tables over their digests.

Digests are hash-partitioned into shards of bounded size. Each shard is one Parquet row holding its
hash function and, for each slot, the full digest and the id of the text's canonical document.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stitchplan.functions.expressions import named_exprs
from stitchplan.llm.dedup.perfect_hash import PerfectHash
from stitchplan.session import register_pickle_by_value
from stitchplan.storage import files
from stitchplan.storage.scratch import staged

register_pickle_by_value(__name__)

DIGESTS_PER_SHARD = 16_384

_DIGEST_BYTES = 32
_SHARD_SCHEMA = "shard bigint, level_words array<bigint>, marks binary, digests binary, ids array<bigint>"


@dataclass(frozen=True)
class DigestIndex:
    """An immutable digest index stored in a directory. :meth:`extended` writes a new one."""

    shards: DataFrame
    shard_count: int

    @classmethod
    def build(
        cls,
        doc_digests: DataFrame,
        folder: str,
        digests_per_shard: int = DIGESTS_PER_SHARD,
    ) -> Self:
        """Index rows of ``doc_id`` and 32-byte ``digest``, keeping the largest id per digest.

        ``folder`` must be new. The index is complete only once ``index.json``, written last, exists.
        """
        canonical_docs = staged(
            doc_digests.groupBy("digest").agg(*named_exprs(doc_id="max(doc_id)"))
        )
        shard_count = canonical_docs.count() // digests_per_shard + 1
        shards = (
            _with_shard(canonical_docs, shard_count)
            .groupBy("shard")
            .applyInArrow(_build_shard, _SHARD_SCHEMA)
        )
        shards.write.parquet(f"{folder}/shards")
        files.create_json(
            doc_digests.sparkSession, f"{folder}/index.json", {"shards": shard_count}
        )
        return cls.open(doc_digests.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Load an existing index from ``folder``."""
        shard_count = files.read_json(spark, f"{folder}/index.json")["shards"]
        return cls(
            spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards"), shard_count
        )

    def entries(self) -> DataFrame:
        """Return the canonical ``doc_id`` and the ``digest`` stored in each slot."""
        return self.shards.selectExpr(
            "digests", "posexplode(ids) AS (slot, doc_id)"
        ).selectExpr(
            "doc_id",
            f"substring(digests, slot * {_DIGEST_BYTES} + 1, {_DIGEST_BYTES}) AS digest",
        )

    def extended(self, new_docs: DataFrame, folder: str) -> Self:
        """Write a new index with these ``doc_id`` and ``digest`` rows added, keeping existing entries."""
        deduplicated_docs = new_docs.groupBy("digest").agg(
            *named_exprs(doc_id="max(doc_id)")
        )
        new_entries = (
            self.lookup(deduplicated_docs)
            .filter("NOT member")
            .select("doc_id", "digest")
        )
        return self.build(self.entries().union(new_entries), folder)

    def lookup(self, probes: DataFrame) -> DataFrame:
        """Look up rows with distinct ``digest`` values, adding ``member`` and, if found, ``winner_id``.

        Distinct digests hash evenly across shards. If the probes far outnumber the index entries,
        shards are replicated so that no task receives more than a shard's worth of probes.
        """
        probes = staged(probes)
        replication_factor = (
            probes.count() // (self.shard_count * DIGESTS_PER_SHARD) + 1
        )
        max_shard_id = self.shard_count * replication_factor - 1
        replicated_shards = self.shards.selectExpr(
            f"explode(sequence(shard, {max_shard_id}, {self.shard_count})) AS shard",
            "* EXCEPT (shard)",
        )
        output_schema = (
            StructType([*probes.schema])
            .add("member", "boolean")
            .add("winner_id", "long")
        )
        return (
            _with_shard(probes, self.shard_count * replication_factor)
            .groupBy("shard")
            .cogroup(replicated_shards.groupBy("shard"))
            .applyInArrow(_probe_shard, output_schema)
        )


def _with_shard(df: DataFrame, shard_count: int) -> DataFrame:
    return df.selectExpr("*", f"pmod(xxhash64(digest), {shard_count}) AS shard")


def _to_uint64_words(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, _DIGEST_BYTES // 8)


def _build_shard(winners: pa.Table) -> pa.Table:
    digests = _to_uint64_words(b"".join(winners["digest"].to_pylist()))
    perfect_hash = PerfectHash.build(digests)
    slot_order = np.argsort(perfect_hash.slots(digests))
    return pa.table(
        {
            "shard": winners["shard"][:1],
            "level_words": [perfect_hash.level_words],
            "marks": [perfect_hash.marks.tobytes()],
            "digests": [digests[slot_order].tobytes()],
            "ids": pa.array(
                [winners["doc_id"].take(slot_order).to_pylist()], pa.list_(pa.int64())
            ),
        }
    )


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up probes in a shard, comparing full digests because absent keys also hash to a slot."""
    is_member = np.zeros(len(probes), bool)
    canonical_ids = pa.nulls(len(probes), pa.int64())
    if len(probes) and len(shard):
        digests = _to_uint64_words(b"".join(probes["digest"].to_pylist()))
        bitmap = np.frombuffer(shard["marks"][0].as_buffer(), "<u8")
        slots = PerfectHash(shard["level_words"][0].as_py(), bitmap).slots(digests)
        is_member = (
            _to_uint64_words(shard["digests"][0].as_py())[slots] == digests
        ).all(axis=1)
        canonical_ids = shard["ids"][0].values.take(pa.array(slots, mask=~is_member))
    return (
        probes.drop_columns("shard")
        .append_column("member", pa.array(is_member))
        .append_column("winner_id", canonical_ids)
    )
