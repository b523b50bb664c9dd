"""Spend analysis by vendor and material, and the cost of material overconsumption."""

from pyspark.sql import DataFrame, SparkSession

from stitchplan.extracts.orders import OPEN_DEMAND
from stitchplan.functions.dates import day
from stitchplan.functions.expressions import literal, named_exprs
from stitchplan.functions.quantities import sum_cost, to_ticks, sum_quantity
from stitchplan.operators.groups import Groups
from stitchplan.operators.joins import join_as_of
from stitchplan.rules import COMPLETE, RECEIPT_TOLERANCE, VOID
from stitchplan.session import run_concurrently
from stitchplan.sources.erp import Erp, Source, open_erp
from stitchplan.storage.scratch import stored

_PURCHASE_TABLES = ("purchase_details", "purchase_orders")


def get_purchase_lines(erp: Erp) -> DataFrame:
    """Return the lines of all non-void purchase orders, joined to their order headers."""
    erp.require(*_PURCHASE_TABLES)
    orders = erp["purchase_orders"].filter(f"status_id <> {VOID}")
    return erp["purchase_details"].join(orders, "purchase_id")


def get_price_history(erp: Erp) -> DataFrame:
    """Return all prices paid per material. Recency is by order date, with ties broken by line ID."""
    return (
        get_purchase_lines(erp)
        .filter("unit_price > 0")
        .selectExpr("raw_material_id", "order_date", "purchase_detail_id", "unit_price")
    )


def vendor_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute spend, fill rate of due lines and receipt reject rate per vendor and quarter."""
    erp = open_erp(spark, source)
    is_due = f"schedule_date < {literal(erp.rules.as_of)}"
    is_filled = f"quantity_received + {RECEIPT_TOLERANCE} >= quantity_ordered"

    def build_rate_expr(condition: str, where: str) -> str:
        return f"try_divide(count_if({where} AND {condition}), count_if({where}))"

    return (
        get_purchase_lines(erp)
        .filter("quantity_ordered > 0")
        .groupBy(
            "vendor_id",
            *named_exprs(quarter_start=f"trunc({day('order_date')}, 'quarter')"),
        )
        .agg(
            *named_exprs(
                order_count="count(DISTINCT purchase_id)",
                line_count="count(*)",
                spend=sum_cost("quantity_ordered", "unit_price"),
                fill_rate=build_rate_expr(is_filled, where=is_due),
                reject_rate=build_rate_expr(
                    "quantity_rejected > 0", where="quantity_received > 0"
                ),
            )
        )
    )


def material_abc_classes(
    spark: SparkSession, source: Source, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank materials by spend and assign ABC classes by the spend share of higher-ranked materials.

    The global ranking uses a single group, which is split into slices like any other large group.
    """
    # Use scaled integers, because Spark reduces decimal scale when precision would exceed 38.
    weight_expr = f"CAST({to_ticks('quantity_ordered')} AS decimal(18)) * {to_ticks('unit_price')}"
    spend = (
        get_purchase_lines(open_erp(spark, source))
        .filter("quantity_ordered > 0 AND unit_price > 0")
        .groupBy("raw_material_id")
        .agg(
            *named_exprs(
                spend=sum_cost("quantity_ordered", "unit_price"),
                weight=f"sum({weight_expr})",
            )
        )
    )
    abc_class_expr = f"""
        CASE
            WHEN above * 100 < overall * {a_percent} THEN 'A'
            WHEN above * 100 < overall * {b_percent} THEN 'B'
            ELSE 'C'
        END
    """
    return (
        Groups.of(stored(spend.selectExpr("*", "0 AS everything")), "everything")
        .scan("-weight", "raw_material_id", rereadable=True)
        .running(place="count(*)", through="sum(weight)")
        .totals(overall="sum(weight)")
        .derive(above="through - weight")
        .derive(
            share_before="double(above) / double(overall)", abc_class=abc_class_expr
        )
        .rows.select("raw_material_id", "spend", "place", "share_before", "abc_class")
    )


def overconsumption_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cost of material used beyond plan per plant and month, at point-in-time prices."""
    erp = open_erp(spark, source)
    erp.require("raw_allocations", "manufacture_orders", *_PURCHASE_TABLES)
    completed_orders = erp["manufacture_orders"].filter(
        f"status_id = {COMPLETE} AND material_date IS NOT NULL"
    )
    excess_usage = (
        erp["raw_allocations"]
        .filter(f"{OPEN_DEMAND} < 0")
        .join(completed_orders, "manufacture_id")
        .groupBy("raw_material_id", "material_date", "warehouse_id")
        .agg(
            *named_exprs(
                lines="count(*)", excess=f"CAST(-sum({OPEN_DEMAND}) AS decimal(19,4))"
            )
        )
    )
    usage_groups, price_groups = run_concurrently(
        spark,
        lambda: Groups.of(stored(excess_usage), "raw_material_id"),
        lambda: Groups.of(stored(get_price_history(erp)), "raw_material_id"),
    )
    return (
        join_as_of(
            usage_groups,
            price_groups,
            left_at="material_date",
            right_at="order_date",
            tie_break="purchase_detail_id",
            columns=["unit_price"],
            inclusive=True,
        )
        .groupBy(
            "warehouse_id",
            *named_exprs(month_start=f"trunc({day('material_date')}, 'month')"),
        )
        .agg(
            *named_exprs(
                line_count="sum(lines)",
                unpriced_lines="sum(IF(unit_price IS NULL, lines, 0))",
                excess=sum_quantity("excess"),
                cost=sum_cost("excess", "unit_price"),
            )
        )
    )
