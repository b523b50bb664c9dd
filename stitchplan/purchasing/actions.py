"""Action lists for buyers."""

from pyspark.sql import DataFrame, SparkSession

from stitchplan.allocation.coverage import allocate
from stitchplan.extracts.lookups import with_material, with_order
from stitchplan.extracts.purchases import PURCHASE_TABLES, get_purchase_rows
from stitchplan.functions.dates import calendar_days_between
from stitchplan.functions.expressions import literal, named_exprs
from stitchplan.functions.quantities import sum_cost, quantity, total, sum_quantity
from stitchplan.inventory.balance import compute_material_totals
from stitchplan.purchasing.spend import get_price_history
from stitchplan.sources.erp import Source, open_erp


def po_actions(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each open delivery as ``expedite``, ``confirm_date``, ``cancel`` or ``keep``."""
    allocation = allocate(open_erp(spark, source))
    usage = (
        allocation.purchase_draws(of_line=["prd"])
        .groupBy("raw_material_id", "supply_no")
        .agg(*named_exprs(drawn="sum(quantity)", first_need="min(prd)"))
    )
    action_expr = """
        CASE
            WHEN drawn IS NULL THEN 'cancel'
            WHEN eta IS NULL OR first_need IS NULL THEN 'confirm_date'
            WHEN first_need < eta THEN 'expedite'
            ELSE 'keep'
        END
    """
    return (
        allocation.supply.rows.filter("delivery > 0")
        .join(usage, ["raw_material_id", "supply_no"], "left")
        .selectExpr(
            "raw_material_id",
            "supply_no",
            "po",
            "agent",
            f"{quantity('coalesce(drawn, 0)')} AS used",
            f"{quantity('delivery - coalesce(drawn, 0)')} AS unused",
            "first_need",
            f"{action_expr} AS action",
            f"{calendar_days_between('eta', 'first_need')} AS slack_days",
        )
    )


def delivery_redirections(spark: SparkSession, source: Source) -> DataFrame:
    """Find open delivery quantities needed at a warehouse other than their destination.

    Shipping there directly avoids a transfer. Returns one row per delivery and consuming warehouse.
    Warehouses are compared by name, and lines without a warehouse are excluded.
    """
    allocation = allocate(open_erp(spark, source))
    return (
        allocation.purchase_draws(
            ["prd", "warehouse"], ["po", "eta", "supply_warehouse"]
        )
        .filter("warehouse IS NOT NULL AND warehouse IS DISTINCT FROM supply_warehouse")
        .withColumnsRenamed({"supply_warehouse": "bound_for", "warehouse": "needed_at"})
        .groupBy("raw_material_id", "supply_no", "po", "eta", "bound_for", "needed_at")
        .agg(
            *named_exprs(
                quantity=sum_quantity("quantity"),
                order_count="count(DISTINCT serial_number)",
                needed_by="min(prd)",
            )
        )
    )


def purchase_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest whole purchase units to cover each shortage, with default vendor and estimated cost."""
    erp = open_erp(spark, source)
    shortages = compute_material_totals(erp).filter("shortage > 0")
    latest_prices = (
        get_price_history(erp)
        .groupBy("raw_material_id")
        .agg(
            *named_exprs(
                last_price="max_by(unit_price, struct(order_date, purchase_detail_id))"
            )
        )
    )
    return (
        with_material(shortages, erp, "conversion_factor", "vendor")
        .join(latest_prices, "raw_material_id", "left")
        .selectExpr("*", "IF(conversion_factor > 0, conversion_factor, 1) AS unit")
        .selectExpr(
            "*", "shortage div unit + IF(shortage % unit > 0, 1, 0) AS buy_quantity"
        )
        .selectExpr(
            "raw_material_id",
            "shortage",
            "buy_quantity",
            "vendor",
            "last_price",
            f"{total('buy_quantity * last_price')} AS cost",
        )
    )


def overdue_delivery_aging(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate overdue deliveries and their value by buyer, vendor and aging bucket."""
    erp = open_erp(spark, source).require(*PURCHASE_TABLES)
    bucket_expr = """
        CASE
            WHEN days <= 7 THEN '0-7'
            WHEN days <= 14 THEN '8-14'
            WHEN days <= 30 THEN '15-30'
            WHEN days > 30 THEN '30+'
            ELSE 'Undated'
        END
    """
    return (
        get_purchase_rows(erp)
        .filter("status = 'Late' AND delivery > 0")
        .selectExpr(
            "*", f"{calendar_days_between('eta', literal(erp.rules.as_of))} AS days"
        )
        .groupBy("agent", "vendor", *named_exprs(bucket=bucket_expr))
        .agg(
            *named_exprs(
                delivery_count="count(*)",
                quantity=sum_quantity("delivery"),
                amount=sum_cost("delivery", "unit_price"),
            )
        )
    )


def vendor_customer_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate allocated deliveries by vendor and customer, with late and projected quantities."""
    erp = open_erp(spark, source)
    allocated_deliveries = allocate(erp).purchase_draws(
        ["prd"], ["vendor", "eta", "projected", "unit_price"]
    )
    return (
        with_order(allocated_deliveries, erp, "customer")
        .groupBy("vendor", "customer")
        .agg(
            *named_exprs(
                order_count="count(DISTINCT serial_number)",
                quantity=sum_quantity("quantity"),
                late_quantity=sum_quantity("quantity", "prd < eta"),
                projected_quantity=sum_quantity("quantity", "projected"),
                amount=sum_cost("quantity", "unit_price"),
            )
        )
    )
