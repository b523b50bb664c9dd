"""Allocate stock from bins to order lines.

When no line needs a transfer, each warehouse fills its own lines from its own bins in a fixed
order, so they can be matched by cumulative sums. The same applies to a material with a single bin.
Only the remaining materials are allocated sequentially, in :mod:`~stitchplan.allocation.relay`.
"""

from pyspark.sql import DataFrame

from stitchplan.allocation.relay import IS_TRANSFER, allocate_sequentially
from stitchplan.extracts.orders import LINE_KEY
from stitchplan.extracts.stock import AVAILABLE
from stitchplan.functions.expressions import named_exprs, union_by_name
from stitchplan.functions.quantities import quantity, total
from stitchplan.operators.groups import Groups, Scan
from stitchplan.operators.joins import join_overlapping_intervals
from stitchplan.storage.scratch import stored


def stock_draws(queue: Groups, stock: Groups) -> DataFrame:
    """Return each ``quantity`` allocated from a stock row to a queued line, with its ``tier``.

    A line first consumes the rows of its own warehouse in id order, then those of other warehouses
    in descending order of stock. Within a row, on-hand stock is used before stock under inspection.
    ``step_no`` increases with each successive allocation to a line.
    """
    lines_and_bins = _union_lines_and_bins(queue, stock)
    parts = (
        _scan_warehouse_totals(part)
        .totals(bins="count_if(NOT is_line)", overdrafts="count_if(overdrawn)")
        .derive(has_choice="bins > 1 AND overdrafts > 0")
        .rows
        for part in lines_and_bins.parted()
    )
    running_totals = stored(union_by_name(*parts))
    sequential_draws = allocate_sequentially(
        lines_and_bins.holding(running_totals.filter("has_choice"))
    )
    return sequential_draws.unionByName(
        _match_by_cumulative_sums(
            lines_and_bins.holding(running_totals.filter("NOT has_choice"))
        )
    )


def get_lines_covered_by_stock(queue: Groups, stock: Groups) -> DataFrame:
    """Return the lines fully covered by stock, with their ``quantity`` and ``transferred`` flag.

    A line that exceeds its warehouse's stock needs a transfer. Any other line needs one only if
    earlier transfers depleted its warehouse, which cannot happen if that warehouse covers all
    cumulative demand. Sequential allocation runs only for materials with a line that these checks
    leave undetermined, and only up to the last such line.
    """
    lines_and_bins = _union_lines_and_bins(
        queue.holding(queue.rows.filter("residual = 0")), stock
    )
    parts = (
        _scan_warehouse_totals(part)
        .derive(
            in_doubt="NOT overdrawn AND overdrafts_so_far > 0 AND wanted_by_all > stocked"
        )
        .totals(last_in_doubt="max(IF(in_doubt, place, NULL))")
        .derive(
            walked="(place <= last_in_doubt OR NOT is_line AND last_in_doubt > 0) IS TRUE"
        )
        .rows
        for part in lines_and_bins.parted()
    )
    running_totals = stored(union_by_name(*parts))
    resolved_lines = running_totals.filter("is_line AND NOT walked")
    return (
        allocate_sequentially(lines_and_bins.holding(running_totals.filter("walked")))
        .groupBy(*LINE_KEY)
        .agg(
            *named_exprs(
                quantity=quantity("sum(quantity)"),
                transferred=f"bool_or({IS_TRANSFER})",
            )
        )
        .union(resolved_lines.selectExpr(*LINE_KEY, "quantity", "overdrawn"))
    )


def _union_lines_and_bins(queue: Groups, stock: Groups) -> Groups:
    """Union the lines that receive stock with the non-empty bins, using ``place`` as sort key."""
    lines = queue.rows.filter("from_stock > 0").selectExpr(
        *LINE_KEY,
        "prd",
        "true AS is_line",
        "queue_no AS place",
        "stock_warehouse_id AS warehouse_id",
        "from_stock AS quantity",
    )
    bins = stock.rows.filter(f"{AVAILABLE} > 0").selectExpr(
        "raw_material_id",
        "false AS is_line",
        "stock_row_id AS place",
        "warehouse_id",
        "warehouse AS source",
        "on_hand",
        "inspect",
    )
    return queue.holding(lines).union(stock.holding(bins))


def _scan_warehouse_totals(lines_and_bins: Groups) -> Scan:
    """Compute running ``stocked`` and ``wanted`` totals per warehouse, with bins sorted first."""
    by_warehouse = (
        lines_and_bins.finer("warehouse_id")
        .holding(lines_and_bins.gathered())
        .scan("is_line", "place", rereadable=True)
        .running(stocked=f"sum({AVAILABLE})", wanted="sum(quantity)", number="count(*)")
        .derive(overdrawn="is_line AND (warehouse_id IS NULL OR wanted > stocked)")
    )
    return (
        lines_and_bins.holding(by_warehouse.rows)
        .scan("is_line", "place")
        .running(wanted_by_all="sum(quantity)", overdrafts_so_far="count_if(overdrawn)")
    )


def _match_by_cumulative_sums(running_totals: Groups) -> DataFrame:
    """Interval-join lines to bins per warehouse, or across warehouses if there is only one bin."""
    axis_expr = "IF(bins = 1, NULL, warehouse_id) AS axis"
    lines = running_totals.rows.filter("is_line").selectExpr(
        *LINE_KEY,
        axis_expr,
        "prd",
        "warehouse_id AS to_warehouse_id",
        f"{total('IF(bins = 1, wanted_by_all, wanted)')} AS stop",
        "quantity AS size",
    )
    tiers_expr = f"""inline(array(
        struct(0, 'onhand', {total("stocked - greatest(inspect, 0)")}, on_hand AS size),
        struct(1, 'inspect', {total("stocked")}, inspect AS size)
    )) AS (shelf_no, shelf, stop, size)"""
    bins = (
        running_totals.rows.filter("NOT is_line")
        .selectExpr("*", axis_expr, "place AS stock_row_id", tiers_expr)
        .filter("size > 0")
        .selectExpr(
            "*", "2 * number + shelf_no AS step_no", "warehouse_id AS from_warehouse_id"
        )
    )
    axis_groups = running_totals.finer("axis")
    return join_overlapping_intervals(
        axis_groups.holding(lines),
        axis_groups.holding(bins),
        of_left=("serial_number", "line_no", "prd", "to_warehouse_id"),
        of_right=("stock_row_id", "from_warehouse_id", "source", "shelf", "step_no"),
    ).selectExpr(
        "* EXCEPT (axis, shelf, overlap)",
        "IF(from_warehouse_id = to_warehouse_id, shelf, 'transfer_' || shelf) AS tier",
        f"{quantity('overlap')} AS quantity",
    )
