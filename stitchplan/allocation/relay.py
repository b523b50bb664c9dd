"""Sequential bin allocation for materials whose order lines require transfers.

A transfer uses the bin with the most remaining stock, so each pick depends on all earlier ones.
This is greedy list scheduling, for which no exact parallel algorithm is known (Helmbold and Mayr,
1987). Materials are independent, and most fit in a single task. Larger materials are processed in
sequential batches of bounded size. Each batch starts from the remaining stock in the bins used by
earlier batches, plus the next few untouched bins.
"""

import itertools
import math
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, min_by, struct

from stitchplan.allocation.picking import (
    BIN,
    LINE,
    OWN_FENCE,
    PICKS_SCHEMA,
    TRANSFER_FENCE,
    pick,
)
from stitchplan.extracts.orders import LINE_KEY
from stitchplan.functions.expressions import (
    named_exprs,
    create_empty_df,
    nulls_last,
    union_by_name,
)
from stitchplan.functions.quantities import from_ticks, to_ticks
from stitchplan.operators.groups import Groups
from stitchplan.session import (
    get_shuffle_partitions,
    run_concurrently,
    get_max_task_rows,
)
from stitchplan.storage.scratch import new_scratch_path, staged, stored

IS_TRANSFER = "tier IN ('transfer_onhand', 'transfer_inspect')"
IS_INSPECT = "tier IN ('inspect', 'transfer_inspect')"

_BIN_COLUMNS = (
    "raw_material_id",
    "kind",
    "place",
    "warehouse_id",
    "source",
    "ticks",
    "inspect",
)
_TRANSFER_ORDER = ("-ticks", *nulls_last("warehouse_id"), "place")


def allocate_sequentially(lines_and_bins: Groups) -> DataFrame:
    """Allocate each material's bins to its order lines (``is_line`` rows) and return the picks."""
    df = lines_and_bins.rows
    lines = df.filter("is_line").selectExpr(
        *LINE_KEY,
        "prd",
        f"{LINE} AS kind",
        "place",
        "warehouse_id",
        f"{to_ticks('quantity')} AS ticks",
        "0 AS steps",
    )
    bins = df.filter("NOT is_line").selectExpr(
        "raw_material_id",
        f"{BIN} AS kind",
        "place",
        "warehouse_id",
        "source",
        f"{to_ticks('on_hand')} AS ticks",
        f"{to_ticks('inspect')} AS inspect",
    )
    max_task_rows = get_max_task_rows(df.sparkSession)
    if lines_and_bins.largest <= max_task_rows:
        picks = _compute_picks(lines, bins, lines_and_bins.many)
    else:
        picks = _pick_by_group_size(lines, bins, max_task_rows, lines_and_bins.many)
    return picks.selectExpr("* EXCEPT (ticks)", f"{from_ticks('ticks')} AS quantity")


@dataclass(frozen=True)
class _UntouchedBins:
    """Tracks the bins that have no picks yet. The bins are ranked and written only once.

    Each bin belongs to up to two queues (``lane``): one per material, ordered by stock descending,
    and one per material and warehouse, ordered by id. Untouched bins are consumed in queue order,
    so one cursor (``front``) per queue is enough: a bin is untouched until either cursor passes
    it. An exhausted queue has no cursor.
    """

    entries: DataFrame
    fronts: DataFrame
    page_count: int
    limit: int
    own_limit: int

    @classmethod
    def of(cls, bins: DataFrame, limit: int, folder: str) -> Self:
        """Rank all bins and write them partitioned by page, a hash bucket of queue and rank range."""
        by_material = Groups.of(stored(bins), "raw_material_id")
        transfer_rank_expr = _lane_rank_expr("CAST(NULL AS bigint)", "transfer_rank")
        own_rank_expr = f"IF(warehouse_id IS NULL, NULL, {_lane_rank_expr('warehouse_id', 'own_rank')})"
        page_count = 2 * by_material.total // limit + 1
        entries = (
            _rank_bins(by_material)
            .selectExpr(
                *_BIN_COLUMNS, f"array({transfer_rank_expr}, {own_rank_expr}) AS lanes"
            )
            .selectExpr("*", "posexplode(array_compact(lanes)) AS (side, here)")
            .selectExpr(*_BIN_COLUMNS, "here.*", "lanes[1 - side] AS other")
            .selectExpr("*", f"{_page('rank', limit, page_count)} AS page")
        )
        entries.repartition("page").write.partitionBy("page").parquet(folder)
        entries = bins.sparkSession.read.schema(entries.schema).parquet(folder)
        cursors = stored(entries.filter("rank = 1").selectExpr("lane", "rank AS front"))
        max_queues = (
            cursors.groupBy("lane.raw_material_id")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return cls(entries, cursors, page_count, limit, math.ceil(limit / max_queues))

    def offered(self) -> DataFrame:
        """Return each queue's next bins, plus a fence (sentinel row) if the queue has more."""
        kind = expr(f"IF(lane.home IS NULL, {TRANSFER_FENCE}, {OWN_FENCE})")
        fences = (
            self._window.filter("is_fence")
            .withColumn("kind", kind)
            .select(*_BIN_COLUMNS)
        )
        return self._next_bins().union(fences)

    def drawn_on(self, picks: DataFrame) -> DataFrame:
        """Return the candidate bins used by ``picks``, with their quantities before deduction."""
        return self._next_bins().join(_get_picked_bin_ids(picks), "place", "semi")

    def after(self, picks: DataFrame) -> Self:
        """Return a copy with each cursor advanced to the first bin still untouched after ``picks``."""
        unpicked = self._window.filter("untouched").join(
            _get_picked_bin_ids(picks), "place", "anti"
        )
        remaining = unpicked.unionByName(self._window.filter("is_fence"))
        return replace(
            self,
            fronts=staged(
                remaining.groupBy("lane").agg(*named_exprs(front="min(rank)"))
            ),
        )

    def _next_bins(self) -> DataFrame:
        return (
            self._window.filter("untouched AND NOT is_fence")
            .select(*_BIN_COLUMNS)
            .distinct()
        )

    @cached_property
    def _window(self) -> DataFrame:
        fence_rank = f"(front + IF(lane.home IS NULL, {self.limit}, {self.own_limit}))"
        page_exprs = ", ".join(
            _page(rank, self.limit, self.page_count) for rank in ("front", fence_rank)
        )
        pages = (
            self.fronts.selectExpr(f"explode(array({page_exprs}))").distinct().collect()
        )
        other_cursors = self.fronts.toDF("other_lane", "other_front")
        return stored(
            self.entries.filter(col("page").isin([page for (page,) in pages]))
            .join(self.fronts, "lane")
            .filter(f"rank BETWEEN front AND {fence_rank}")
            .join(other_cursors, expr("other.lane = other_lane"), "left")
            .selectExpr(
                *_BIN_COLUMNS,
                "lane",
                "rank",
                f"rank = {fence_rank} AS is_fence",
                "(other IS NULL OR other.rank >= other_front) IS TRUE AS untouched",
            )
        )


def _compute_picks(
    lines: DataFrame, bins: DataFrame, use_all_partitions: bool = False
) -> DataFrame:
    """Compute picks per material, sorting each fence before the bin it was derived from.

    Set ``use_all_partitions`` to spread a large input across all shuffle partitions.
    """
    partition_args = (
        [get_shuffle_partitions(lines.sparkSession)] if use_all_partitions else []
    )
    return (
        union_by_name(lines, bins)
        .repartition(*partition_args, "raw_material_id")
        .sortWithinPartitions(
            "raw_material_id", expr(f"kind = {LINE}"), "place", desc("kind")
        )
        .mapInArrow(pick, PICKS_SCHEMA)
    )


def _pick_by_group_size(
    lines: DataFrame, bins: DataFrame, limit: int, use_all_partitions: bool
) -> DataFrame:
    """Batch the materials with more than ``limit`` lines or bins, and pick the rest in one pass."""
    oversized = stored(
        union_by_name(lines, bins)
        .groupBy("raw_material_id")
        .agg(
            *named_exprs(
                lines=f"count_if(kind = {LINE})", bins=f"count_if(kind = {BIN})"
            )
        )
        .filter(f"greatest(lines, bins) > {limit}")
    )
    num_oversized, max_lines = oversized.selectExpr("count(*)", "max(lines)").first()
    if num_oversized == 0:
        return _compute_picks(lines, bins, use_all_partitions)

    def join_oversized(df: DataFrame, how: str) -> DataFrame:
        return df.join(
            broadcast(oversized) if num_oversized <= limit else oversized,
            "raw_material_id",
            how,
        )

    batched_picks = _pick_in_batches(
        join_oversized(lines, "semi"),
        join_oversized(bins, "semi"),
        math.ceil(max_lines / limit),
        limit,
    )
    return _compute_picks(
        join_oversized(lines, "anti"), join_oversized(bins, "anti"), use_all_partitions
    ).unionByName(batched_picks)


def _pick_in_batches(
    lines: DataFrame, bins: DataFrame, num_batches: int, limit: int
) -> DataFrame:
    """Compute picks in batches of up to ``limit`` lines per material.

    Each task receives only the next candidate bins. If it reaches a fence marking the end of those
    candidates, the batch continues in another pass with the unfulfilled lines.
    """
    spark = lines.sparkSession
    scratch_dir = new_scratch_path(spark, "relay")
    batched_lines = lines.selectExpr("*", f"(place - 1) div {limit} AS leg").hint(
        "rebalance", "leg"
    )
    batched_lines.write.partitionBy("leg").parquet(f"{scratch_dir}/lines")
    untouched = _UntouchedBins.of(bins, limit, f"{scratch_dir}/bins")
    touched = create_empty_df(spark, bins.schema)
    pass_ids = itertools.count()
    for batch_id in range(num_batches):
        pending_lines = spark.read.schema(lines.schema).parquet(
            f"{scratch_dir}/lines/leg={batch_id}"
        )
        while not pending_lines.isEmpty():
            candidates = untouched.offered().union(
                _select_candidate_bins(touched, limit, untouched.own_limit)
            )
            picks_path = f"{scratch_dir}/picks/{next(pass_ids)}"
            _compute_picks(pending_lines, candidates).write.parquet(picks_path)
            picks = spark.read.schema(PICKS_SCHEMA).parquet(picks_path)
            untouched, touched, pending_lines = run_concurrently(
                spark,
                partial(untouched.after, picks),
                partial(
                    _deduct_picks_from_bins,
                    touched.unionByName(untouched.drawn_on(picks)),
                    picks,
                ),
                partial(_deduct_picks_from_lines, pending_lines, picks),
            )
    return spark.read.schema(PICKS_SCHEMA).parquet(
        f"{scratch_dir}/picks", recursiveFileLookup=True
    )


def _deduct_picks_from_bins(bins: DataFrame, picks: DataFrame) -> DataFrame:
    picked_by_bin = picks.groupBy(*named_exprs(place="stock_row_id")).agg(
        *named_exprs(
            on_hand_taken=f"sum(IF({IS_INSPECT}, 0, ticks))",
            inspect_taken=f"sum(IF({IS_INSPECT}, ticks, 0))",
        )
    )
    return staged(
        bins.join(picked_by_bin, "place", "left")
        .withColumn("ticks", expr("ticks - coalesce(on_hand_taken, 0)"))
        .withColumn("inspect", expr("inspect - coalesce(inspect_taken, 0)"))
        .filter("ticks > 0 OR inspect > 0")
        .select(*_BIN_COLUMNS)
    )


def _deduct_picks_from_lines(lines: DataFrame, picks: DataFrame) -> DataFrame:
    picked_by_line = picks.groupBy(*LINE_KEY).agg(
        *named_exprs(served="sum(ticks)", last_step="max(step_no)")
    )
    return stored(
        lines.join(picked_by_line, list(LINE_KEY), "left")
        .withColumn("ticks", expr("ticks - coalesce(served, 0)"))
        .withColumn("steps", expr("coalesce(last_step, steps)"))
        .filter("ticks > 0")
        .select(lines.columns)
    )


def _select_candidate_bins(touched: DataFrame, limit: int, own_limit: int) -> DataFrame:
    """Select the top touched bins per material (by stock) and warehouse (by id), plus fences."""
    by_material = Groups.of(touched, "raw_material_id")
    if by_material.largest <= limit:
        return touched
    ranked = stored(_rank_bins(by_material))
    is_candidate = f"transfer_rank <= {limit} OR own_rank <= {own_limit}"

    def build_fences(kind: int, rank_col: str, *group_cols: str) -> DataFrame:
        first_bin = min_by(struct(*_BIN_COLUMNS), rank_col).alias("bin")
        first_excluded = (
            ranked.filter(f"NOT ({is_candidate})")
            .groupBy("raw_material_id", *group_cols)
            .agg(first_bin)
        )
        return first_excluded.select("bin.*").withColumn("kind", lit(kind))

    return union_by_name(
        ranked.filter(is_candidate).select(*_BIN_COLUMNS),
        build_fences(TRANSFER_FENCE, "transfer_rank"),
        build_fences(OWN_FENCE, "own_rank", "warehouse_id"),
    )


def _rank_bins(bins: Groups) -> DataFrame:
    ranked = (
        bins.scan(*_TRANSFER_ORDER, rereadable=True)
        .running(transfer_rank="count(*)")
        .rows
    )
    by_warehouse = bins.within("warehouse_id").holding(ranked)
    return by_warehouse.scan("place").running(own_rank="count(*)").rows


def _lane_rank_expr(warehouse_expr: str, rank_col: str) -> str:
    return f"struct(struct(raw_material_id, {warehouse_expr} AS home) AS lane, {rank_col} AS rank)"


def _page(rank_expr: str, limit: int, page_count: int) -> str:
    return f"pmod(xxhash64(lane, {rank_expr} div {limit}), {page_count})"


def _get_picked_bin_ids(picks: DataFrame) -> DataFrame:
    return picks.selectExpr("stock_row_id AS place")
