"""Safety stock levels, inventory aging and valuation."""

from pyspark.sql import DataFrame, SparkSession

from stitchplan.allocation.queue import group_by_material
from stitchplan.extracts.lookups import (
    CATALOG_TABLES,
    filter_planned_materials,
    with_material,
)
from stitchplan.extracts.stock import (
    STOCK_TABLES,
    aggregate_stock_by_material,
    get_stock_rows,
)
from stitchplan.functions.dates import calendar_days_between, week_start
from stitchplan.functions.expressions import (
    literal,
    named_exprs,
    nulls_last,
    union_by_name,
)
from stitchplan.functions.quantities import total, sum_quantity
from stitchplan.purchasing.receipts import LEAD_TIME_TABLES, received, with_lead_times
from stitchplan.rules import VOID
from stitchplan.sources.erp import Source, open_erp
from stitchplan.sources.schemas import RECEIPTS
from stitchplan.storage.scratch import stored

_AGE_BUCKET = """
    CASE
        WHEN days <= 30 THEN '0-30'
        WHEN days <= 90 THEN '31-90'
        WHEN days <= 180 THEN '91-180'
        WHEN days > 180 THEN '181+'
        ELSE 'Unknown'
    END
"""


def safety_stock_levels(
    spark: SparkSession, source: Source, weeks: int = 26, service_factor: float = 1.645
) -> DataFrame:
    """Compute each material's safety stock and reorder point from demand and lead time variability.

    Demand is the quantity required by non-void orders in each of the last ``weeks`` full weeks,
    including weeks with no demand. The default ``service_factor`` gives a 95% service level.
    """
    erp = open_erp(spark, source)
    erp.require(
        "raw_allocations", "manufacture_orders", *CATALOG_TABLES, *LEAD_TIME_TABLES
    )
    days_back_expr = calendar_days_between(
        "material_date", week_start(literal(erp.rules.as_of))
    )
    orders = erp["manufacture_orders"].filter(
        f"status_id <> {VOID} AND {days_back_expr} BETWEEN 1 AND {7 * weeks}"
    )
    active_week_ratio_expr = f"count(*) / {weeks}"
    variance_expr = f"{active_week_ratio_expr} * (var_pop(demand) + (1 - {active_week_ratio_expr}) * pow(avg(demand), 2))"
    demand_stats = (
        filter_planned_materials(
            erp["raw_allocations"].filter("quantity_required > 0"), erp
        )
        .join(orders, "manufacture_id")
        .groupBy("raw_material_id", *named_exprs(week=week_start("material_date")))
        .agg(*named_exprs(demand="double(sum(quantity_required))"))
        .groupBy("raw_material_id")
        .agg(
            *named_exprs(
                weekly_mean=f"sum(demand) / {weeks}", weekly_sd=f"sqrt({variance_expr})"
            )
        )
    )
    lead_time_demand_sd_expr = (
        "sqrt(lead_mean / 7 * pow(weekly_sd, 2) + pow(weekly_mean * lead_sd / 7, 2))"
    )
    return with_lead_times(demand_stats, erp).selectExpr(
        "*",
        f"{service_factor} * {lead_time_demand_sd_expr} AS safety_stock",
        "weekly_mean * lead_mean / 7 + safety_stock AS reorder_point",
    )


def stock_age_valuation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each material's stock by age bucket, valued at purchase price.

    Assumes FIFO, so current stock is matched to the latest receipts. Unmatched stock has
    ``Unknown`` age. It counts as ``unpriced``, as does stock without a positive price.
    """
    erp = open_erp(spark, source).require(*STOCK_TABLES, "purchase_details", RECEIPTS)
    as_of = literal(erp.rules.as_of)
    stock = stored(
        with_material(
            aggregate_stock_by_material(get_stock_rows(erp)).filter("stock > 0"),
            erp,
            "conversion_factor",
        )
        .selectExpr("*", "IF(conversion_factor > 0, conversion_factor, 1) AS factor")
        .select("raw_material_id", "stock", "factor")
    )
    receipts = (
        received(erp)
        .filter("quantity > 0")
        .join(
            erp["purchase_details"].join(stock, "raw_material_id"), "purchase_detail_id"
        )
        .selectExpr(
            "raw_material_id",
            "stock",
            "receipt_id",
            f"{as_of} - received_at AS age",
            f"{calendar_days_between('received_at', as_of)} AS days",
            f"{total('quantity * factor')} AS size",
            "IF(unit_price > 0, double(unit_price) / double(factor), NULL) AS price",
        )
    )
    fallback_rows = stock.selectExpr("raw_material_id", "stock", "stock AS size")
    return (
        group_by_material(stored(union_by_name(receipts, fallback_rows)))
        .scan(*nulls_last("age"), "~receipt_id", rereadable=True)
        .running(explained="sum(size)")
        .derive(part=total(f"least(size, stock + size - {total('explained')})"))
        .rows.filter("part > 0")
        .groupBy("raw_material_id", *named_exprs(bucket=_AGE_BUCKET))
        .agg(
            *named_exprs(
                quantity=sum_quantity("part"),
                unpriced=sum_quantity("part", "price IS NULL"),
                value="coalesce(sum(double(part) * price), 0D)",
            )
        )
    )
