"""Extract usable stock and existing commitments by warehouse."""

from pyspark.sql import DataFrame, SparkSession

from stitchplan.extracts.lookups import (
    CATALOG_TABLES,
    MATERIAL_NAME_COLUMNS,
    filter_planned_materials,
    with_known_warehouse,
    with_material,
)
from stitchplan.extracts.orders import repartition_for_order_join
from stitchplan.functions.expressions import named_exprs
from stitchplan.functions.quantities import quantity, total, sum_quantity
from stitchplan.rules import COMPLETE, FORECAST, RELEASED
from stitchplan.sources.erp import Erp, Source, open_erp

_COMMITMENT_TABLES = ("stock_locations", "raw_allocations", "manufacture_orders")
STOCK_TABLES = (*_COMMITMENT_TABLES, *CATALOG_TABLES, "warehouses")

# Sum of a bin's four stock counters; null if any of them is null.
COUNTER_SUM = "stock_on_hand + stock_ordered + stock_inspect + stock_rejected"

# Available quantity of a stock row. Negative counters are booking errors, so they count as 0.
AVAILABLE = "greatest(on_hand, 0) + greatest(inspect, 0)"


def stock_commitments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the open quantities committed to released and forecast orders per stock location."""
    erp = open_erp(spark, source).require(*_COMMITMENT_TABLES)
    return with_commitments(erp["stock_locations"].select("stock_location_id"), erp)


def inventory_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stock rows of planned materials with catalog names and commitments."""
    erp = open_erp(spark, source).require(*STOCK_TABLES)
    return with_material(get_stock_rows(erp), erp, *MATERIAL_NAME_COLUMNS).selectExpr(
        "stock_row_id",
        "warehouse",
        *MATERIAL_NAME_COLUMNS,
        "on_hand",
        "ordered",
        "inspect",
        "rejected",
        f"{quantity('0')} AS assigned",
        "allocated",
        "forecast",
        "raw_material_id",
        "warehouse_id",
    )


def get_stock_rows(erp: Erp) -> DataFrame:
    """Return the bins of planned materials whose counters are all non-null and sum to more than 0.

    When ``merge_equal_rows`` is enabled, bins with the same material, warehouse, counters and
    commitments are deduplicated. The smallest id is kept and quantities are not summed.
    """
    bins = erp["stock_locations"].filter(f"{COUNTER_SUM} > 0")
    bins = filter_planned_materials(bins, erp).selectExpr(
        "stock_location_id",
        "raw_material_id",
        "stock_warehouse_id AS warehouse_id",
        "stock_on_hand AS on_hand",
        "stock_ordered AS ordered",
        "stock_inspect AS inspect",
        "stock_rejected AS rejected",
    )
    bins = with_known_warehouse(with_commitments(bins, erp), erp, "warehouse_id")
    if not erp.rules.merge_equal_rows:
        return bins.withColumnRenamed("stock_location_id", "stock_row_id")
    dedup_columns = [column for column in bins.columns if column != "stock_location_id"]
    return bins.groupBy(*dedup_columns).agg(
        *named_exprs(stock_row_id="min(stock_location_id)")
    )


def aggregate_stock_by_material(stock: DataFrame) -> DataFrame:
    """Sum the available ``stock`` and collect the ``stocked_warehouses`` for each material."""
    return stock.groupBy("raw_material_id").agg(
        *named_exprs(
            stock=sum_quantity(AVAILABLE),
            stocked_warehouses="collect_set(warehouse_id)",
        )
    )


def with_commitments(bins: DataFrame, erp: Erp) -> DataFrame:
    """Add ``allocated`` and ``forecast`` quantities, excluding orders under a blanket order."""
    is_in_progress = f"status_id >= {RELEASED} AND status_id < {COMPLETE}"
    is_forecast = f"status_id = {FORECAST}"
    orders = erp["manufacture_orders"].filter(
        f"blanket_order_id IS NULL AND ({is_in_progress} OR {is_forecast})"
    )
    pending_expr = (
        "quantity_required + coalesce(quantity_adjust, 0) - quantity_withdrawn"
    )
    commitments = (
        repartition_for_order_join(
            erp["raw_allocations"].filter(f"{pending_expr} > 0"), erp
        )
        .join(orders, "manufacture_id")
        .groupBy("stock_location_id")
        .agg(
            *named_exprs(
                allocated=sum_quantity(pending_expr, is_in_progress),
                forecast=sum_quantity(pending_expr, is_forecast),
            )
        )
    )
    return bins.join(commitments, "stock_location_id", "left").selectExpr(
        *bins.columns,
        f"{total('coalesce(allocated, 0)')} AS allocated",
        f"{total('coalesce(forecast, 0)')} AS forecast",
    )
