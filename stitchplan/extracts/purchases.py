"""Extract issued purchase lines and their delivery status, one row per scheduled delivery."""

from pyspark.sql import DataFrame, SparkSession

from stitchplan.extracts.lookups import (
    CATALOG_TABLES,
    MATERIAL_NAME_COLUMNS,
    select_material_columns,
    filter_planned_materials,
    with_names,
)
from stitchplan.functions.expressions import literal
from stitchplan.functions.quantities import quantity
from stitchplan.operators.groups import Groups, Scan
from stitchplan.operators.joins import left_join_skewed
from stitchplan.rules import ISSUED, RECEIPT_TOLERANCE
from stitchplan.session import run_concurrently
from stitchplan.sources.erp import Erp, Source, open_erp
from stitchplan.storage.scratch import stored

SCHEDULE_TABLES = (
    "purchase_orders",
    "purchase_details",
    "po_deliveries",
    "po_delivery_details",
    *CATALOG_TABLES,
)
PURCHASE_TABLES = (*SCHEDULE_TABLES, "addresses", "warehouses")

# Sort keys for a material's purchase rows. Also the tiebreaker for all downstream sorts.
LISTING_ORDER = (
    "order_date",
    "agent",
    "po",
    "item",
    "purchase_detail_id",
    "po_delivery_id",
    "scheduled",
)
_SUPPLY_COLUMNS = (
    "raw_material_id",
    "vendor",
    "warehouse",
    "unit_price",
    "conversion_factor",
    "ordered",
    "open_quantity",
    "eta_po",
    "eta",
    "status",
    "delivery",
)


def po_delivery_states(spark: SparkSession, source: Source) -> DataFrame:
    """Return the status and expected quantity of each scheduled delivery."""
    erp = open_erp(spark, source).require(*SCHEDULE_TABLES)
    return get_delivery_states(erp).selectExpr(
        "purchase_detail_id",
        "po_delivery_id",
        "scheduled_date",
        "scheduled",
        "cumulative",
        "status",
        "delivery",
    )


def purchase_order_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deliveries of issued purchase lines with names, open quantity, date and status."""
    erp = open_erp(spark, source).require(*PURCHASE_TABLES)
    purchases = Groups.of(stored(get_purchase_rows(erp)), "raw_material_id")
    rows = (
        _scan_in_listing_order(purchases)
        .attach(select_material_columns(erp, *MATERIAL_NAME_COLUMNS))
        .rows
    )
    rows = with_names(rows, erp, "addresses", customer="customer_id")
    rows = with_names(rows, erp, "purchase_type", purchase_type_name="purchase_type_id")
    return rows.selectExpr(
        "raw_material_id",
        "row_no",
        "purchase_detail_id",
        "po_delivery_id",
        "agent",
        "po",
        "purchase_type_name",
        "customer",
        "vendor",
        "warehouse",
        "warehouse_id",
        f"{literal(ISSUED)} AS po_status",
        "order_date",
        "eta_po",
        "sub_total",
        "item",
        "component_name",
        "category",
        "sub_category",
        "part_number",
        "ordered",
        "received",
        "rejected",
        "open_quantity",
        "unit_price",
        "eta",
        "status",
        "delivery",
        "conversion_factor",
    )


def get_issued_orders(erp: Erp) -> DataFrame:
    """Return the issued (open) purchase orders."""
    issued_codes = erp.codes("status").filter(f"code_name = {literal(ISSUED)}")
    return erp["purchase_orders"].join(
        issued_codes.selectExpr("code_id AS status_id"), "status_id", "semi"
    )


def get_purchase_rows(erp: Erp) -> DataFrame:
    """Return :func:`get_delivery_states` with buyer, vendor and receiving warehouse names."""
    rows = get_delivery_states(erp)
    rows = with_names(
        rows, erp, "addresses", agent="purchase_agent_id", vendor="vendor_id"
    )
    return with_names(rows, erp, "warehouses", warehouse="warehouse_id")


def materialize_purchases(erp: Erp) -> Groups:
    """Materialize the purchase columns used by projection and allocation, grouped by material."""
    rows = get_purchase_rows(erp).selectExpr(*LISTING_ORDER, *_SUPPLY_COLUMNS)
    return Groups.of(stored(rows), "raw_material_id")


def with_row_numbers(purchases: Groups) -> Groups:
    """Add ``row_no``, the row number within each material, sorted by ``LISTING_ORDER``."""
    return purchases.holding(_scan_in_listing_order(purchases).rows)


def get_delivery_states(erp: Erp) -> DataFrame:
    """Return scheduled deliveries with their ``status`` and expected ``delivery`` quantity.

    The ERP records receipts per purchase line, not per delivery. A delivery is ``Complete`` if
    the receipts cover everything scheduled up to its date, otherwise ``OnTime`` or ``Late``. The
    final deliveries of a schedule are capped at the open quantity, which is negative if the line
    was over-received.
    """
    status_expr = f"""
        CASE
            WHEN scheduled <= 0 OR cumulative <= received + {RECEIPT_TOLERANCE} THEN 'Complete'
            WHEN scheduled_date >= {literal(erp.rules.as_of)} THEN 'OnTime'
            ELSE 'Late'
        END
    """
    dates, quantities = run_concurrently(
        erp.spark,
        lambda: erp.measured("po_deliveries", _group_by_order),
        lambda: erp.measured("po_delivery_details", _group_by_line),
    )
    rows = _join_delivery_schedule(erp, dates, quantities)
    return _with_schedule_sums(rows, dates.skewed or quantities.skewed).selectExpr(
        "* EXCEPT (whole_schedule)",
        f"{status_expr} AS status",
        "IF(cumulative <=> whole_schedule, least(scheduled, open_quantity), scheduled) AS delivery",
        "coalesce(scheduled_date, eta_po) AS eta",
    )


def _scan_in_listing_order(purchases: Groups) -> Scan:
    return purchases.scan(*LISTING_ORDER).running(row_no="count(*)")


def _group_by_order(rows: DataFrame) -> Groups:
    return Groups.of(rows, "purchase_id")


def _group_by_line(rows: DataFrame) -> Groups:
    return Groups.of(rows, "purchase_detail_id")


def _with_schedule_sums(rows: DataFrame, may_be_skewed: bool) -> DataFrame:
    """Add each line's cumulative scheduled quantity through each row's date, and its total."""
    dated_sum_expr = (
        "sum(IF(scheduled > 0 AND scheduled_date IS NOT NULL, scheduled, NULL))"
    )
    total_sum_expr = "sum(IF(scheduled > 0, scheduled, NULL))"
    if not may_be_skewed:
        date_window = "PARTITION BY purchase_detail_id ORDER BY scheduled_date"
        unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        return rows.selectExpr(
            "*",
            f"{dated_sum_expr} OVER ({date_window} RANGE UNBOUNDED PRECEDING) AS cumulative",
            f"{total_sum_expr} OVER ({date_window} {unbounded_frame}) AS whole_schedule",
        )
    by_line = _group_by_line(stored(rows))
    with_sums = (
        by_line.scan("scheduled_date")
        .running(so_far=dated_sum_expr)
        .totals(whole_schedule=total_sum_expr)
        .rows
    )
    by_line_and_date = by_line.within("scheduled_date").holding(with_sums)
    return by_line_and_date.scan().totals(cumulative="max(so_far)").rows.drop("so_far")


def _join_delivery_schedule(erp: Erp, dates: Groups, quantities: Groups) -> DataFrame:
    """Join each issued line to all its order's deliveries, even those with no quantity for it."""
    lines = (
        filter_planned_materials(erp["purchase_details"], erp, "conversion_factor")
        .filter("quantity_ordered > 0")
        .join(get_issued_orders(erp), "purchase_id")
    )
    lines_with_dates = left_join_skewed(lines, dates, ["purchase_id"])
    return left_join_skewed(
        lines_with_dates, quantities, ["po_delivery_id", "purchase_detail_id"]
    ).selectExpr(
        "raw_material_id",
        "purchase_detail_id",
        "po_delivery_id",
        "po_number AS po",
        "purchase_agent_id",
        "purchase_type_id",
        "customer_id",
        "vendor_id",
        "stock_warehouse_id AS warehouse_id",
        "order_date",
        "schedule_date AS eta_po",
        "sub_total",
        "item_number AS item",
        "quantity_ordered AS ordered",
        "quantity_received AS received",
        "quantity_rejected AS rejected",
        f"{quantity('quantity_ordered - quantity_received')} AS open_quantity",
        "unit_price",
        "conversion_factor",
        "scheduled_delivery_date AS scheduled_date",
        "coalesce(delivery_quantity, 0) AS scheduled",
    )
