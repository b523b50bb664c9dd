"""Reconcile the extracts and the supply projection with the ERP source data."""

from pyspark.sql import DataFrame, SparkSession

from stitchplan.extracts.lookups import (
    CATALOG_TABLES,
    filter_planned_materials,
    get_planned_materials,
)
from stitchplan.extracts.orders import OPEN_DEMAND, ORDER_TABLES, get_unnumbered_lines
from stitchplan.extracts.projection import projected
from stitchplan.extracts.purchases import (
    PURCHASE_TABLES,
    get_issued_orders,
    materialize_purchases,
)
from stitchplan.extracts.stock import COUNTER_SUM, STOCK_TABLES, get_stock_rows
from stitchplan.functions.expressions import named_exprs, is_in, union_by_name
from stitchplan.functions.quantities import total, sum_quantity
from stitchplan.rules import INTERNAL_ORDER
from stitchplan.sources.erp import Source, open_erp


def extract_row_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count order lines and bins by extract outcome: kept, merged, or the reason for dropping."""
    erp = open_erp(spark, source).require(*ORDER_TABLES, *STOCK_TABLES)
    planned_materials = get_planned_materials(erp).selectExpr("*", "true AS planned")
    line_drop_reason = f"""
        CASE
            WHEN status_id IS NULL THEN 'unknown_order'
            WHEN (mfg_order_type_id <> {INTERNAL_ORDER}) IS NOT TRUE THEN 'order_type'
            WHEN {is_in("status_id", erp.rules.skipped_statuses)} THEN 'order_status'
            WHEN planned IS NULL THEN 'category'
            WHEN quantity_required <= 0 THEN 'not_required'
        END
    """
    bin_drop_reason = f"""
        CASE
            WHEN planned IS NULL THEN 'category'
            WHEN {COUNTER_SUM} IS NULL THEN 'null_counter'
            WHEN {COUNTER_SUM} <= 0 THEN 'empty'
        END
    """
    lines = (
        erp["raw_allocations"]
        .join(planned_materials, "raw_material_id", "left")
        .join(erp["manufacture_orders"], "manufacture_id", "left")
        .select(*named_exprs(fault=line_drop_reason, quantity=OPEN_DEMAND))
    )
    bins = (
        erp["stock_locations"]
        .join(planned_materials, "raw_material_id", "left")
        .select(*named_exprs(fault=bin_drop_reason, quantity="stock_on_hand"))
    )
    return union_by_name(
        _count_row_outcomes(
            "raw_allocations",
            lines,
            get_unnumbered_lines(erp).selectExpr("pending AS kept"),
        ),
        _count_row_outcomes(
            "stock_locations", bins, get_stock_rows(erp).selectExpr("on_hand AS kept")
        ),
    )


def on_order_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find materials and warehouses whose on-order counter doesn't match the open purchases."""
    erp = open_erp(spark, source).require(
        "stock_locations", "purchase_orders", "purchase_details", *CATALOG_TABLES
    )
    key_exprs = ("raw_material_id", "stock_warehouse_id AS warehouse_id")
    in_stock_units = total("(quantity_ordered - quantity_received) * conversion_factor")
    counters = filter_planned_materials(erp["stock_locations"], erp).selectExpr(
        *key_exprs, "stock_ordered"
    )
    orders = (
        filter_planned_materials(erp["purchase_details"], erp, "conversion_factor")
        .filter("quantity_ordered > quantity_received")
        .join(get_issued_orders(erp), "purchase_id")
        .selectExpr(*key_exprs, f"{in_stock_units} AS open_quantity")
    )
    return (
        union_by_name(counters, orders)
        .groupBy("raw_material_id", "warehouse_id")
        .agg(
            *named_exprs(
                on_counter=sum_quantity("stock_ordered"),
                on_orders=sum_quantity("open_quantity"),
            )
        )
        .selectExpr("*", f"{total('on_counter - on_orders')} AS difference")
        .filter("difference <> 0")
    )


def projection_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize projected supply and the scheduled supply it overwrote, per vendor."""
    erp = open_erp(spark, source).require(*PURCHASE_TABLES)
    open_before = "status <> 'Complete'"
    open_after = "after.status <> 'Complete'"
    return (
        projected(materialize_purchases(erp), erp.rules)
        .rows.groupBy("vendor")
        .agg(
            *named_exprs(
                filled_rows="count_if(action = 'filled')",
                overwritten_rows="count_if(action = 'overwritten')",
                supply_before=sum_quantity("delivery", open_before),
                supply_after=sum_quantity("after.delivery", open_after),
                schedule_replaced=sum_quantity(
                    "delivery", f"{open_before} AND action = 'overwritten'"
                ),
                projected_supply=sum_quantity("after.delivery", "action <> 'kept'"),
            )
        )
    )


def unit_conversion_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find materials whose scheduled supply is miscounted because purchase and stock units differ.

    Only projected deliveries are converted to stock units. A scheduled delivery of ten cones of
    thread is allocated as ten metres, which can produce a false shortage.
    """
    erp = open_erp(spark, source).require(*PURCHASE_TABLES)
    return (
        projected(materialize_purchases(erp), erp.rules)
        .rows.filter(
            "action = 'kept' AND status <> 'Complete' AND conversion_factor <> 1"
        )
        .groupBy("raw_material_id", "conversion_factor")
        .agg(
            *named_exprs(
                delivery_count="count(*)",
                counted=sum_quantity("delivery"),
                in_stock_units=sum_quantity(total("delivery * conversion_factor")),
            )
        )
        .selectExpr("*", f"{total('in_stock_units - counted')} AS understated")
    )


def _count_row_outcomes(
    table: str, source_rows: DataFrame, extract_rows: DataFrame
) -> DataFrame:
    """Count rows by outcome, deriving ``merged`` as valid source rows minus actual extract rows."""
    return (
        source_rows.selectExpr(
            "coalesce(fault, 'merged') AS outcome", "1 AS weight", "quantity"
        )
        .union(
            extract_rows.selectExpr("stack(2, 'kept', 1, kept, 'merged', -1, -kept)")
        )
        .groupBy("outcome")
        .agg(*named_exprs(row_count="sum(weight)", quantity=sum_quantity("quantity")))
        .filter("row_count <> 0")
        .selectExpr(f"'{table}' AS source_table", "*")
    )
