"""Stock allocation reports: transfers, inspections, overcommitted bins and remaining stock."""

from pyspark.sql import DataFrame, SparkSession

from stitchplan.allocation.coverage import allocate_stock
from stitchplan.allocation.relay import IS_INSPECT, IS_TRANSFER
from stitchplan.extracts.lookups import filter_planned_materials
from stitchplan.extracts.stock import STOCK_TABLES, with_commitments
from stitchplan.functions.expressions import named_exprs, nulls_last
from stitchplan.functions.quantities import quantity, total, sum_quantity
from stitchplan.operators.groups import Groups
from stitchplan.sources.erp import Source, open_erp
from stitchplan.storage.scratch import stored

_DEMAND_AGGREGATES = {
    "order_count": "count(DISTINCT serial_number)",
    "needed_by": "min(prd)",
}


def transfer_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Return the warehouse transfers required by the allocation, with their due dates."""
    return (
        allocate_stock(open_erp(spark, source))
        .stock_draws()
        .filter(IS_TRANSFER)
        .groupBy("raw_material_id", "from_warehouse_id", "to_warehouse_id")
        .agg(
            *named_exprs(
                quantity=sum_quantity("quantity"),
                inspect_quantity=sum_quantity("quantity", IS_INSPECT),
                **_DEMAND_AGGREGATES,
            )
        )
    )


def inspection_queue(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each warehouse's allocated stock under inspection, most urgent first."""
    pending_inspections = (
        allocate_stock(open_erp(spark, source))
        .stock_draws()
        .filter(IS_INSPECT)
        .groupBy(
            "stock_row_id",
            "raw_material_id",
            *named_exprs(warehouse_id="from_warehouse_id"),
        )
        .agg(*named_exprs(quantity=sum_quantity("quantity"), **_DEMAND_AGGREGATES))
    )
    return (
        Groups.of(stored(pending_inspections), "warehouse_id")
        .scan(*nulls_last("needed_by"), "-quantity", "stock_row_id", rereadable=True)
        .running(queue_no="count(*)")
        .rows
    )


def overcommitted_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return bins, including empty ones, whose commitments exceed stock held plus stock on order.

    Each bin of a planned material is evaluated without deduplication. Negative or null counters
    count as 0, and ``counter_missing`` flags nulls. ``cause`` is ``released`` if in-progress
    orders alone exceed ``expected``, otherwise ``forecast``.
    """
    erp = open_erp(spark, source).require(*STOCK_TABLES)
    counters = ("stock_on_hand", "stock_inspect", "stock_ordered")
    expected_expr = total(" + ".join(f"greatest({counter}, 0)" for counter in counters))
    return (
        with_commitments(filter_planned_materials(erp["stock_locations"], erp), erp)
        .selectExpr(
            "stock_location_id",
            "raw_material_id",
            "stock_warehouse_id AS warehouse_id",
            f"{expected_expr} AS expected",
            "allocated",
            "forecast",
            f"{total('allocated + forecast - expected')} AS excess",
            "IF(allocated > expected, 'released', 'forecast') AS cause",
            f"{' + '.join(counters)} IS NULL AS counter_missing",
        )
        .filter("excess > 0")
    )


def stock_left(spark: SparkSession, source: Source) -> DataFrame:
    """Return the remaining stock per row, labeled ``surplus``, ``idle`` (no demand) or ``empty``."""
    allocation = allocate_stock(open_erp(spark, source))
    drawn_quantities = (
        allocation.stock_draws()
        .groupBy("stock_row_id")
        .agg(
            *named_exprs(
                on_hand_drawn=sum_quantity("quantity", f"NOT {IS_INSPECT}"),
                inspect_drawn=sum_quantity("quantity", IS_INSPECT),
            )
        )
    )
    materials_with_demand = allocation.queue.rows.filter(
        "pending > 0 AND queue_no = 1"
    ).selectExpr("raw_material_id", "true AS needed")
    state_expr = """
        CASE
            WHEN greatest(on_hand_left, inspect_left) <= 0 THEN 'empty'
            WHEN needed THEN 'surplus'
            ELSE 'idle'
        END
    """
    return (
        allocation.stock.rows.join(materials_with_demand, "raw_material_id", "left")
        .join(drawn_quantities, "stock_row_id", "left")
        .selectExpr(
            "stock_row_id",
            "raw_material_id",
            f"{quantity('on_hand - coalesce(on_hand_drawn, 0)')} AS on_hand_left",
            f"{quantity('inspect - coalesce(inspect_drawn, 0)')} AS inspect_left",
            f"{state_expr} AS state",
        )
    )
