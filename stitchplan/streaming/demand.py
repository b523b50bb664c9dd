"""Update demand, stock-out alerts and line coverage incrementally as orders and lines arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stitchplan.allocation.coverage import Allocation
from stitchplan.allocation.queue import group_by_material, queued
from stitchplan.extracts.lookups import filter_planned_materials, get_planned_materials
from stitchplan.extracts.orders import (
    OPEN_DEMAND,
    ORDER_TABLES,
    get_active_lines,
    get_active_orders,
    by_order,
    get_numbered_lines,
    with_line_numbers,
)
from stitchplan.extracts.stock import STOCK_TABLES, get_stock_rows
from stitchplan.extracts.supply import get_open_deliveries, build_supply_queue
from stitchplan.functions.expressions import named_exprs, union_by_name
from stitchplan.functions.quantities import QUANTITY, TOTAL, sum_quantity
from stitchplan.operators.groups import Groups
from stitchplan.plans.coverage_table import coverage_table
from stitchplan.session import run_concurrently
from stitchplan.sources.erp import Erp, Source, open_erp
from stitchplan.sources.schemas import SCHEMAS
from stitchplan.storage.keyed_table import KeyedTable
from stitchplan.storage.scratch import stored
from stitchplan.streaming.feed import Feed, StreamingJob

_MATERIAL_WAREHOUSE_KEYS = ("raw_material_id", "stock_warehouse_id")
_AMOUNT_COLUMNS = ("required", "adjust", "withdrawn")

_DEMAND_SCHEMA = f"""
    raw_material_id bigint, stock_warehouse_id bigint,
    line_count bigint, pending {TOTAL}, first_prd timestamp_ntz
"""
_ALERT_SCHEMA = f"""
    raw_material_id bigint, serial_number bigint, prd timestamp_ntz,
    short_lines bigint, deficit {TOTAL}
"""
_LINE_SCHEMA = f"""
    serial_number bigint, raw_material_id bigint, prd timestamp_ntz,
    stock_warehouse_id bigint, warehouse string, pending {QUANTITY}
"""
_NUMBERED_LINE_SCHEMA = f"{_LINE_SCHEMA}, line_no int"
_LINE_WITH_AMOUNTS_SCHEMA = ", ".join(
    [_LINE_SCHEMA, *(f"{column} {QUANTITY}" for column in _AMOUNT_COLUMNS)]
)


def stream_material_demand(
    spark: SparkSession, source: Source, feed: Feed = Feed()
) -> DataFrame:
    """Aggregate open demand per material and warehouse.

    Lines are deduplicated across all batches when ``merge_equal_rows`` is set. Joins and
    deduplication run per micro-batch, because native streaming joins and state cannot split a
    skewed key, such as an order or material that appears on most lines.
    """
    erp = open_erp(spark, source).require(*ORDER_TABLES)
    job = StreamingJob(erp, feed)
    lines = job.table(
        "lines",
        _LINE_WITH_AMOUNTS_SCHEMA,
        "serial_number",
        *_MATERIAL_WAREHOUSE_KEYS,
        *_AMOUNT_COLUMNS,
    )
    demand = job.table("demand", _DEMAND_SCHEMA, *_MATERIAL_WAREHOUSE_KEYS)
    get_open_lines = _make_open_lines_transform(job, erp)
    agg_exprs = named_exprs(
        line_count="sum(line_count)",
        pending=sum_quantity("pending"),
        first_prd="min(first_prd)",
    )

    def update_demand(batch_df: DataFrame, batch_id: int) -> None:
        new_lines_df = stored(lines.without_known(get_open_lines(batch_df)))
        increments_df = new_lines_df.selectExpr(
            *_MATERIAL_WAREHOUSE_KEYS, "1L AS line_count", "pending", "prd AS first_prd"
        )
        totals_df = (
            union_by_name(demand.read(matching=new_lines_df), increments_df)
            .groupBy(*_MATERIAL_WAREHOUSE_KEYS)
            .agg(*agg_exprs)
        )
        demand.apply(totals_df, batch_id)
        # Commit the lines last, so that a replay after an earlier failure sees the same new lines.
        if erp.rules.merge_equal_rows:
            lines.apply(new_lines_df, batch_id)

    job.run(job.read("raw_allocations"), "append", update_demand)
    return demand.read()


def stream_stockout_alerts(
    spark: SparkSession, source: Source, feed: Feed = Feed()
) -> DataFrame:
    """Maintain one alert per material with a shortage, naming the first line stock can't cover.

    A new line can be due before all existing ones, so lines are kept in a state table whose key
    deduplicates them, and the demand queue is rebuilt for the materials in each micro-batch.
    """
    erp = open_erp(spark, source).require(*ORDER_TABLES, *STOCK_TABLES)
    if not erp.rules.merge_equal_rows:
        raise ValueError(
            "Stock-out alerts tell lines apart by content and need merge_equal_rows"
        )
    job = StreamingJob(erp, feed)
    lines = job.table(
        "lines",
        _LINE_WITH_AMOUNTS_SCHEMA,
        *_MATERIAL_WAREHOUSE_KEYS,
        "serial_number",
        *_AMOUNT_COLUMNS,
    )
    alerts = job.table("alerts", _ALERT_SCHEMA, "raw_material_id")
    get_open_lines, stock_snapshot = run_concurrently(
        spark,
        lambda: _make_open_lines_transform(job, erp),
        lambda: job.standing("stock", lambda: get_stock_rows(erp), "raw_material_id"),
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = get_open_lines(batch_df)
        affected_lines = _merge_and_get_affected_lines(lines, incoming_df, batch_id)
        numbered_lines = affected_lines.holding(
            stored(with_line_numbers(affected_lines.within("serial_number")))
        )
        alerts.apply(
            _build_stockout_alerts(
                queued(numbered_lines, stock_snapshot.read(matching=incoming_df)).rows
            ),
            batch_id,
        )

    job.run(job.read("raw_allocations"), "append", update_alerts)
    return alerts.read()


def stream_coverage_refresh(
    spark: SparkSession, source: Source, feed: Feed = Feed()
) -> DataFrame:
    """Maintain the coverage table for all orders received so far.

    Each micro-batch reallocates only the materials its orders need, using snapshots of the order
    lines, stock and supply taken on the job's first run.
    """
    erp = open_erp(spark, source).require(*SCHEMAS)
    job = StreamingJob(erp, feed)
    lines = job.table(
        "lines", _NUMBERED_LINE_SCHEMA, "raw_material_id", "serial_number", "line_no"
    )
    coverage = coverage_table(spark, f"{job.folder}/coverage")
    planned_df = filter_planned_materials(erp["raw_allocations"], erp)

    def build_supply() -> DataFrame:
        return build_supply_queue(get_open_deliveries(erp)).rows

    allocations_snapshot, stock_snapshot, supply_snapshot = run_concurrently(
        spark,
        lambda: job.standing("allocations", lambda: planned_df, "manufacture_id"),
        lambda: job.standing("stock", lambda: get_stock_rows(erp), "raw_material_id"),
        lambda: job.standing("supply", build_supply, "raw_material_id"),
    )

    def update_coverage(batch_df: DataFrame, batch_id: int) -> None:
        order_allocations = by_order(
            stored(allocations_snapshot.read(matching=batch_df))
        )
        incoming_df = stored(
            get_numbered_lines(
                order_allocations, erp.with_tables(manufacture_orders=batch_df)
            )
        )
        affected_lines, stock, supply = run_concurrently(
            spark,
            lambda: _merge_and_get_affected_lines(lines, incoming_df, batch_id),
            lambda: group_by_material(
                stored(stock_snapshot.read(matching=incoming_df))
            ),
            lambda: group_by_material(
                stored(supply_snapshot.read(matching=incoming_df))
            ),
        )
        queue = queued(affected_lines, stock.rows).stored()
        coverage.apply(
            Allocation(queue, stock, supply, erp.rules.as_of).statuses(), batch_id
        )

    job.run(job.read("manufacture_orders"), "append", update_coverage)
    return coverage.read()


def _make_open_lines_transform(
    job: StreamingJob, erp: Erp
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform from a ``raw_allocations`` batch to checkpointed lines with open demand.

    Orders and materials come from snapshots taken on the job's first run. Rows without open demand
    are filtered out before deduplication, so they never reach a state table.
    """
    orders_snapshot, materials_snapshot = run_concurrently(
        erp.spark,
        lambda: job.standing(
            "orders", lambda: get_active_orders(erp), "manufacture_id"
        ),
        lambda: job.standing(
            "materials", lambda: get_planned_materials(erp), "raw_material_id"
        ),
    )

    def get_open_lines(batch_df: DataFrame) -> DataFrame:
        open_df = batch_df.filter(f"{OPEN_DEMAND} > 0")
        planned_df = open_df.join(
            materials_snapshot.read(matching=open_df), "raw_material_id", "semi"
        )
        batch_erp = erp.with_tables(
            manufacture_orders=orders_snapshot.read(matching=open_df)
        )
        return stored(get_active_lines(planned_df, batch_erp))

    return get_open_lines


def _merge_and_get_affected_lines(
    lines: KeyedTable, incoming_df: DataFrame, batch_id: int
) -> Groups:
    """Upsert a batch's checkpointed lines and return all lines for the affected materials."""
    lines.apply(incoming_df, batch_id)
    return group_by_material(
        incoming_df if batch_id == 0 else stored(lines.read(matching=incoming_df))
    )


def _build_stockout_alerts(queue_df: DataFrame) -> DataFrame:
    first_shortage_expr = "max(IF(residual = residual_through, {}, NULL))".format
    return (
        queue_df.filter("residual > 0")
        .groupBy("raw_material_id")
        .agg(
            *named_exprs(
                serial_number=first_shortage_expr("serial_number"),
                prd=first_shortage_expr("prd"),
                short_lines="count(*)",
                deficit=sum_quantity("residual"),
            )
        )
    )
