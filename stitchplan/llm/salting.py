"""Salted many-to-one joins for heavily skewed join keys.

Adaptive query execution splits skewed partitions by compressed size, and only at map task
boundaries. Duplicates compress to almost nothing, so it can miss the skew. Salting uses row counts
instead.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from stitchplan.session import get_shuffle_partitions

_BUCKETS_PER_TASK = 8
_SALTS_PER_TASK = 2


@dataclass(frozen=True)
class SaltingPlan:
    """The number of salt values to use for each hash bucket of the ``key`` column.

    Bucket and salt counts are both a small multiple of the shuffle partition count, regardless of
    the data. Salting increases a lookup table's row count by at most about 25%.
    """

    key: str
    salts: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, key: str) -> Self:
        """Build a plan from the per-bucket row counts of ``df``, which must be cheap to rescan."""
        num_partitions = get_shuffle_partitions(df.sparkSession)
        buckets = range(_BUCKETS_PER_TASK * num_partitions)
        bucketed_df = df.selectExpr(f"pmod(xxhash64({key}), {len(buckets)}) AS bucket")
        counts = dict(bucketed_df.groupBy("bucket").count().collect())
        rows_per_salt = sum(counts.values()) // (_SALTS_PER_TASK * num_partitions) + 1
        return cls(
            key,
            tuple(
                counts.get(bucket, 0) // (rows_per_salt + 1) + 1 for bucket in buckets
            ),
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, by: str, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join on all shared columns, salting skewed keys.

        The salt is a hash of ``by``, which should distinguish rows that have the same key.
        """
        join_keys = [column for column in df.columns if column in lookup_df.columns]
        if max(self.salts) == 1:
            return df.join(lookup_df, join_keys, how)
        bucket = f"int(pmod(xxhash64({self.key}), {len(self.salts)}))"
        num_salts = f"{array_literal(self.salts)}[{bucket}]"
        salted_df = df.selectExpr("*", f"pmod(xxhash64({by}), {num_salts}) AS salt")
        replicated_df = lookup_df.selectExpr(
            "*", f"explode(sequence(0L, {num_salts} - 1)) AS salt"
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*join_keys, "salt"], how
        ).drop("salt")


def array_literal(numbers: Iterable[int]) -> str:
    """Return a SQL array expression that folds to one literal in the plan, regardless of length."""
    return f"from_json('{list(numbers)}', 'array<bigint>')"
