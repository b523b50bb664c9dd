"""Skew-aware running and whole-group aggregates that split large groups across tasks.

A regular window sends all rows for a key to one task, and a hot key such as a care label can appear
on a third of all order lines. :class:`Groups` therefore collects group size statistics first. If
all groups are small, a :class:`Scan` is a regular window. Otherwise, large groups are
range-partitioned into slices at sampled boundaries, the window runs within each slice, and the
partial aggregates of the other slices are merged in from a small table::

    Groups.of(lines, "material").scan("due", "id").running(demand="sum(need)").rows
"""

from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from stitchplan.functions.expressions import named_exprs, union_by_name
from stitchplan.session import (
    get_shuffle_partitions,
    get_small_group_rows,
    get_max_task_rows,
)
from stitchplan.storage.scratch import staged, stored

_FEW_TASKS_THRESHOLD = 4
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 20
_EXPLODE_SLICES_EXPR = "explode(sequence(0, coalesce(array_size(_cuts), 0))) AS _slice"


class _MergeRule(NamedTuple):
    """An aggregate that combines per-slice results, and a SQL template that merges two of them."""

    combine: str
    merge: str


_SUM_RULE = _MergeRule("sum", "coalesce({0} + {1}, {0}, {1})")
_MERGE_RULES = {
    "count": _SUM_RULE,
    "count_if": _SUM_RULE,
    "sum": _SUM_RULE,
    "max": _MergeRule("max", "greatest({0}, {1})"),
    "min": _MergeRule("min", "least({0}, {1})"),
}


@dataclass(frozen=True)
class Groups:
    """A DataFrame with its grouping keys and row count bounds. Null is a valid key.

    Attributes:
        total: Upper bound on the total row count.
        largest: Upper bound on the row count of any single group.
        basis: The DataFrame from which these bounds were computed.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    total: int
    largest: int
    basis: DataFrame

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> Self:
        """Compute size bounds for input that is cheap to reread (a table or materialized result).

        Rows are counted in a fixed number of hash buckets to keep the shuffle small. A bucket's
        count is an upper bound for every group in it.
        """
        bucket_sizes = [
            size for _, size in df.groupBy(_hash_bucket(df, keys)).count().collect()
        ]
        return cls(df, keys, sum(bucket_sizes), max(bucket_sizes, default=0), df)

    @property
    def fair_share(self) -> int:
        """Target rows per task. Scales with the input size to keep the slice count low."""
        spark = self.rows.sparkSession
        return max(
            get_small_group_rows(spark), self.total // get_shuffle_partitions(spark)
        )

    @property
    def skewed(self) -> bool:
        """Whether any group may exceed the target rows per task."""
        return self.largest > self.fair_share

    @property
    def many(self) -> bool:
        """Whether the total row count may be too large for a few tasks."""
        return self.total > _FEW_TASKS_THRESHOLD * get_max_task_rows(
            self.rows.sparkSession
        )

    def holding(self, df: DataFrame) -> Self:
        """Reuse the size bounds for a derived DataFrame in which no group has grown."""
        return replace(self, rows=df)

    def stored(self) -> Self:
        """Eagerly materialize the rows so they are cheap to reread."""
        return self.holding(stored(self.rows))

    def staged(self) -> Self:
        """Like :meth:`stored`, for data with several consumers that each read only a subset."""
        return self.holding(staged(self.rows))

    def within(self, *keys: str) -> Self:
        """Add grouping keys, recomputing the size bounds only if the current groups are skewed."""
        if self.skewed:
            return self.of(self.basis, *self.keys, *keys).holding(self.rows)
        return self.finer(*keys)

    def finer(self, *keys: str) -> Self:
        """Add grouping keys and keep the current bounds. Use for keys missing from ``basis``."""
        return replace(self, keys=self.keys + keys)

    def union(self, other: Self) -> Self:
        """Union two inputs with the same grouping keys, filling missing columns with null."""
        return Groups(
            union_by_name(self.rows, other.rows),
            self.keys,
            self.total + other.total,
            self.largest + other.largest,
            self.basis,
        )

    def parted(self) -> list[Self]:
        """Split the rows into small groups and, if there are any, potentially skewed groups.

        Each sliced scan needs its own shuffle, whereas scans of small groups can share one.
        The input must be cheap to reread.
        """
        if not self.skewed:
            return [self]
        bucket = _hash_bucket(self.rows, self.keys)
        skew_threshold = self.fair_share
        bucket_sizes = self.rows.groupBy(bucket).count().collect()
        hot_buckets = [
            bucket_id for bucket_id, size in bucket_sizes if size > skew_threshold
        ]
        small_groups = replace(
            self,
            rows=self.rows.filter(~bucket.isin(hot_buckets)),
            largest=skew_threshold,
        )
        return (
            [small_groups, self.holding(self.rows.filter(bucket.isin(hot_buckets)))]
            if hot_buckets
            else [small_groups]
        )

    def gathered(self) -> DataFrame:
        """Repartition by the keys unless skewed, so steps on subgroups can reuse the shuffle."""
        return (
            self.spread()
            if self.skewed or self.many
            else self.rows.repartition(*self.keys)
        )

    def spread(self, *columns: str) -> DataFrame:
        """Repartition a large input across all shuffle partitions.

        Partitions by the keys, or by ``columns`` that contain them. Spark sizes tasks by compressed
        bytes, so one task can receive millions of narrow rows, which are buffered again by every
        join, sort and aggregation sharing the shuffle. Small or skewed inputs are left unchanged.
        """
        return (
            self.rows
            if self.skewed
            else self.spread_alike(self.rows, *(columns or self.keys))
        )

    def spread_alike(self, df: DataFrame, *columns: str) -> DataFrame:
        """Like :meth:`spread`, for a similarly sized DataFrame with no skew on ``columns``."""
        return _repartition_by_keys(df, columns) if self.many else df

    def looked_up(self, lookup_df: DataFrame, *slice_by: str) -> DataFrame:
        """Left-join a table with one row per key, keeping tasks small and slicing large groups.

        The input must be cheap to reread and have no long runs of ties in ``slice_by``.
        """
        scan = self.scan(*slice_by, rereadable=True)
        return (scan.spread() if self.many else scan).attach(lookup_df).rows

    def scan(self, *order_by: str, rereadable: bool = False) -> "Scan":
        """Order each group by the given SQL expressions, ascending with nulls first.

        Slicing reads the input several times, so it uses a materialized copy with a row ID as a
        tie-breaker. Set ``rereadable`` to skip the copy when the input is cheap to reread and has
        no long runs of ties.
        """
        if not self.skewed:
            return Scan(self.rows, self.keys, order_by)
        df = self.rows
        if not rereadable:
            df = stored(df.selectExpr("*", "monotonically_increasing_id() AS _row"))
            order_by = (*order_by, "_row")
        keyed_df = df.selectExpr(
            "*",
            _build_struct_expr(self.keys, "_group"),
            _build_struct_expr(order_by, "_place"),
        )
        slice_size = max(self.fair_share // _SLICES_PER_TASK, 1)
        boundaries = _sample_slice_boundaries(keyed_df, slice_size)
        sliced_df = _assign_slices(
            keyed_df, boundaries, most_cuts=2 * self.largest // slice_size
        )
        return _SlicedScan(sliced_df, self.keys, order_by, boundaries, self.many)

    def spread_scan(self, *order_by: str) -> "Scan":
        """Run :meth:`scan` in small tasks, for input that is rereadable and not yet shuffled."""
        return self.holding(self.spread()).scan(*order_by, rereadable=True)


@dataclass(frozen=True)
class Scan:
    """A builder that adds columns to ordered groups within a single shuffle.

    Aggregates are SQL calls to ``count``, ``count_if``, ``sum``, ``min`` or ``max``.
    """

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns."""
        return self._rows

    def derive(self, **expressions: str) -> Self:
        """Add columns computed from row-level expressions."""
        return replace(self, _rows=self._rows.select("*", *named_exprs(**expressions)))

    def running(self, **aggregates: str) -> Self:
        """Add running aggregates within each group, up to and including the current row."""
        return self._aggregate(aggregates, whole_group=False)

    def totals(self, **aggregates: str) -> Self:
        """Add aggregates over all rows of the group."""
        return self._aggregate(aggregates, whole_group=True)

    def spread(self) -> Self:
        """Repartition across all shuffle partitions. See :meth:`Groups.spread` for the reason."""
        return replace(self, _rows=_repartition_by_keys(self._rows, self._partition))

    def attach(self, lookup_df: DataFrame) -> Self:
        """Left-join a table that has one row per key."""
        return replace(
            self, _rows=self._rows.join(lookup_df, list(self._partition), "left")
        )

    @property
    def _partition(self) -> tuple[str, ...]:
        return self._keys

    def _aggregate(self, aggregates: dict[str, str], whole_group: bool) -> Self:
        """Add window aggregates. Totals are ordered only so Spark computes them in the same pass."""
        window = f"""(
            PARTITION BY {", ".join(self._partition)}
            ORDER BY {", ".join(self._order or self._keys)}
            ROWS BETWEEN UNBOUNDED PRECEDING
                AND {"UNBOUNDED FOLLOWING" if whole_group else "CURRENT ROW"}
        )"""
        columns = (
            f"{agg_expr} OVER {window} AS {name}"
            for name, agg_expr in aggregates.items()
        )
        return replace(self, _rows=self._rows.selectExpr("*", *columns))


@dataclass(frozen=True)
class _SlicedScan(Scan):
    """A scan whose rows have a ``_slice``, plus a ``_group_no`` if their group is split.

    Broadcast tables have one entry per slice, a small multiple of the shuffle partition count.
    When ``_to_spread`` is set, repartitioning is deferred until the first window, so per-slice
    aggregates can still be computed without shuffling the input rows.
    """

    _cuts: DataFrame
    _to_spread: bool

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_group_no", "_slice", "_row")

    def spread(self) -> Self:
        return replace(super().spread(), _to_spread=False)

    def attach(self, lookup_df: DataFrame) -> Self:
        return super().attach(
            lookup_df.selectExpr("*", _build_struct_expr(self._keys, "_group"))
            .join(broadcast(self._cuts), "_group", "left")
            .selectExpr(*lookup_df.columns, _EXPLODE_SLICES_EXPR)
        )

    @property
    def _partition(self) -> tuple[str, ...]:
        return (*self._keys, "_slice")

    def _aggregate(self, aggregates: dict[str, str], whole_group: bool) -> Self:
        scan = self.spread() if self._to_spread else self
        windowed_df = Scan._aggregate(scan, aggregates, whole_group)._rows
        dtypes = dict(windowed_df.dtypes)
        merged_columns = {}
        for name, agg_expr in aggregates.items():
            merge_template = (
                "coalesce({0}, {1})" if whole_group else _get_merge_rule(agg_expr).merge
            )
            merged_expr = merge_template.format(
                f"CAST(_carried_{name} AS {dtypes[name]})", name
            )
            merged_columns[name] = expr(f"CAST({merged_expr} AS {dtypes[name]})")
        cross_slice_aggs = broadcast(self._carried(aggregates, whole_group))
        merged_df = windowed_df.join(
            cross_slice_aggs, ["_group_no", "_slice"], "left"
        ).withColumns(merged_columns)
        return replace(scan, _rows=merged_df.selectExpr(*windowed_df.columns))

    def _carried(self, aggregates: dict[str, str], whole_group: bool) -> DataFrame:
        """For each slice, compute the aggregates over the preceding slices or the whole group."""
        arguments = (
            agg_expr[agg_expr.index("(") :].replace("(*)", "(1)")
            for agg_expr in aggregates.values()
        )
        partial_aggs = (
            self._rows.filter("_group_no IS NOT NULL")
            .filter(" OR ".join(f"{argument} IS NOT NULL" for argument in arguments))
            .groupBy("_group_no", "_slice")
            .agg(*named_exprs(**aggregates))
        )
        all_slices = self._cuts.selectExpr(
            "_group_no", _EXPLODE_SLICES_EXPR, "true AS _wanted"
        )
        preceding_frame = (
            "ORDER BY _slice RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        window = f"(PARTITION BY _group_no {'' if whole_group else preceding_frame})"
        columns = (
            f"{_get_merge_rule(agg_expr).combine}({name}) OVER {window} AS _carried_{name}"
            for name, agg_expr in aggregates.items()
        )
        return (
            union_by_name(partial_aggs, all_slices)
            .selectExpr("_group_no", "_slice", "_wanted", *columns)
            .filter("_wanted")
        )


def _hash_bucket(df: DataFrame, keys: tuple[str, ...]) -> Column:
    num_buckets = max(1024, 8 * get_shuffle_partitions(df.sparkSession))
    return expr(f"pmod(xxhash64({', '.join(keys)}), {num_buckets})")


def _repartition_by_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _get_merge_rule(agg_expr: str) -> _MergeRule:
    return _MERGE_RULES[agg_expr.partition("(")[0]]


def _build_struct_expr(expressions: tuple[str, ...], alias: str) -> str:
    """Build a struct expression for null-safe, field-by-field comparison with nulls first."""
    fields = ", ".join(
        f"{expression} AS f{index}" for index, expression in enumerate(expressions)
    )
    return f"struct({fields}) AS {alias}"


def _sample_slice_boundaries(keyed_df: DataFrame, slice_size: int) -> DataFrame:
    """Return a group ID and the sorted slice boundaries for each large group.

    The sample has a fixed number of rows per slice, so its size is independent of the input size.
    """
    step = min(_SAMPLES_PER_SLICE, slice_size)
    boundaries_expr = f"filter(sort_array(collect_list(_place)), (place, i) -> i > 0 AND i % {step} = 0)"
    return stored(
        keyed_df.select("_group", "_place")
        .sample(step / slice_size, seed=0)
        .groupBy("_group")
        .agg(*named_exprs(_cuts=boundaries_expr))
        .filter("size(_cuts) > 0")
        .selectExpr("*", "monotonically_increasing_id() AS _group_no")
    )


def _assign_slices(
    keyed_df: DataFrame, boundaries: DataFrame, most_cuts: int
) -> DataFrame:
    """Add ``_slice``, the number of the group's slice boundaries at or before the row.

    The binary search is unrolled to keep it in Spark's generated code. The final ``explode`` acts
    as an optimizer barrier; without it, Catalyst would inline the steps into each other, doubling
    the expression size at every step.
    """
    df = keyed_df.join(broadcast(boundaries), "_group", "left").selectExpr(
        "*", "0 AS _found"
    )
    for power in reversed(range(most_cuts.bit_length())):
        boundary_reached = f"get(_cuts, _found + {2**power - 1}) <= _place"
        df = df.withColumn(
            "_found", expr(f"_found + IF({boundary_reached}, {2**power}, 0)")
        )
    return df.selectExpr(
        "* EXCEPT (_group, _place, _cuts, _found)", "explode(array(_found)) AS _slice"
    )
