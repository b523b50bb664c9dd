"""Queue order lines per material and compute their stock coverage.

A line exhausts the stock in every warehouse before using purchases. Its stock allocation therefore
depends only on the material's total stock and the running sum of demand ahead of it.
"""

from pyspark.sql import DataFrame

from stitchplan.extracts.orders import LINE_KEY
from stitchplan.extracts.stock import AVAILABLE, aggregate_stock_by_material
from stitchplan.functions.expressions import named_exprs, nulls_last
from stitchplan.functions.quantities import quantity, total, sum_quantity
from stitchplan.operators.groups import Groups

QUEUE_ORDER = (*nulls_last("prd"), "serial_number", "line_no")
LINE_COLUMNS = (*LINE_KEY, "prd", "stock_warehouse_id", "warehouse", "pending")


def group_by_material(df: DataFrame) -> Groups:
    """Group a materialized DataFrame or source table by material, with group size statistics."""
    return Groups.of(df, "raw_material_id")


def queued(lines: Groups, stock: DataFrame) -> Groups:
    """Queue each material's lines by required date and allocate stock from all warehouses.

    ``lines`` must be cheap to rescan and include ``LINE_COLUMNS``. Adds these columns:

    * ``queue_no``: the line's position among the material's lines with positive demand;
    * ``from_stock`` and ``residual``: the demand that is and isn't covered by stock;
    * ``residual_through``: the inclusive running sum of residuals, which purchases must cover;
    * ``has_own_row``: whether its warehouse has a stock row for the material, even an empty one.
    """
    return lines.holding(
        with_stock_allocation(lines, aggregate_stock_by_material(stock)).selectExpr(
            *lines.rows.columns,
            "queue_no",
            "from_stock",
            "residual",
            f"IF(residual > 0, {total('demand_through - available')}, NULL) AS residual_through",
            "array_contains(stocked_warehouses, stock_warehouse_id) IS TRUE AS has_own_row",
        )
    )


def queued_without_transfers(lines: Groups, stock: DataFrame) -> Groups:
    """Like :func:`queued`, but allocate stock only from each line's consuming warehouse."""
    warehouse_stock = stock.groupBy(
        "raw_material_id", *named_exprs(stock_warehouse_id="warehouse_id")
    ).agg(*named_exprs(stock=sum_quantity(AVAILABLE)))
    allocated_lines = with_stock_allocation(
        lines.within("stock_warehouse_id"), warehouse_stock
    ).selectExpr(
        *lines.rows.columns,
        "from_stock",
        "residual",
        "stock IS NOT NULL AS has_own_row",
    )
    return lines.holding(
        lines.holding(allocated_lines)
        .scan(*QUEUE_ORDER)
        .running(residual_through="sum(residual)")
        .rows
    )


def with_stock_allocation(lines: Groups, stock_per_group: DataFrame) -> DataFrame:
    """Allocate each group's ``stock`` in queue order. ``demand_through`` is the cumulative demand."""
    demand_expr = "greatest(pending, 0)"
    return (
        lines.spread_scan(*QUEUE_ORDER)
        .running(demand_through=f"sum({demand_expr})", queue_no="count_if(pending > 0)")
        .attach(stock_per_group)
        .rows.selectExpr(
            "*",
            "coalesce(stock, 0) AS available",
            f"{quantity('greatest(least(demand_through - available, pending), 0)')} AS residual",
            f"{quantity(f'{demand_expr} - residual')} AS from_stock",
        )
    )
