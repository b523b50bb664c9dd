"""Rescheduling of orders whose material arrives late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stitchplan.allocation.coverage import Allocation, allocate
from stitchplan.allocation.queue import LINE_COLUMNS, queued
from stitchplan.functions.expressions import named_exprs, union_by_name
from stitchplan.sources.erp import Source, open_erp
from stitchplan.storage.scratch import staged, stored


def order_rescheduling(
    spark: SparkSession, source: Source, max_passes: int = 5
) -> DataFrame:
    """Reschedule each late order to the ETA of its last delivery, then reallocate.

    A rescheduled order changes position in every queue, which affects the deliveries that other
    orders wait for. The process therefore repeats until it converges or reaches ``max_passes``.
    Returns one row per rescheduled order.
    """
    allocation = allocate(open_erp(spark, source))
    pass_results = [_find_orders_to_reschedule(allocation)]
    while len(pass_results) < max_passes and not pass_results[-1].isEmpty():
        allocation = _after(pass_results[-1], allocation)
        pass_results.append(_find_orders_to_reschedule(allocation))
    return (
        union_by_name(*pass_results)
        .groupBy("serial_number")
        .agg(
            *named_exprs(
                old_prd="min(old_prd)", new_prd="max(new_prd)", moves="int(count(*))"
            )
        )
    )


def _find_orders_to_reschedule(allocation: Allocation) -> DataFrame:
    late_lines = allocation.outcomes().filter("status_pn = 'Late'")
    return stored(
        late_lines.groupBy("serial_number").agg(
            *named_exprs(old_prd="min(prd)", new_prd="max(eta)")
        )
    )


def _after(rescheduled_orders: DataFrame, allocation: Allocation) -> Allocation:
    """Reallocate using the new order dates.

    Only materials that draw on purchases are requeued, since no other lines can be late.
    """
    queue = allocation.queue.rows
    first_uncovered_lines = queue.filter("residual > 0 AND residual = residual_through")
    purchased_materials = first_uncovered_lines.join(
        allocation.supply.rows.filter("supply_no = 1"), "raw_material_id", "semi"
    )
    lines = (
        queue.filter("pending > 0")
        .join(purchased_materials, "raw_material_id", "semi")
        .join(rescheduled_orders, "serial_number", "left")
        .withColumn("prd", expr("coalesce(new_prd, prd)"))
        .selectExpr(*LINE_COLUMNS)
    )
    updated_queue = queued(
        allocation.queue.holding(staged(lines)), allocation.stock.rows
    ).stored()
    return Allocation(
        updated_queue, allocation.stock, allocation.supply, allocation.as_of
    )
