"""Extract the material lines of active manufacture orders, which make up the planning demand."""

from pyspark.sql import DataFrame, SparkSession

from stitchplan.extracts.lookups import (
    CATALOG_TABLES,
    MATERIAL_NAME_COLUMNS,
    filter_planned_materials,
    select_order_columns,
    with_known_warehouse,
    with_material,
    with_order,
)
from stitchplan.functions.expressions import nulls_last, is_in
from stitchplan.functions.quantities import quantity
from stitchplan.operators.groups import Groups
from stitchplan.rules import INTERNAL_ORDER
from stitchplan.sources.erp import Erp, Source, open_erp

ORDER_TABLES = ("raw_allocations", "manufacture_orders", *CATALOG_TABLES, "warehouses")
LINE_KEY = ("serial_number", "raw_material_id", "line_no")

# Open demand of a raw_allocations row; negative if more was withdrawn than planned.
OPEN_DEMAND = (
    "quantity_required + coalesce(quantity_adjust, 0) - coalesce(quantity_withdrawn, 0)"
)

INITIAL_STATUS = """
    CASE WHEN pending > 0 THEN 'Pending' WHEN pending = 0 THEN 'Complete' ELSE 'Overconsumption' END
"""

_ORDER_DESCRIPTION_COLUMNS = (
    "status_name_mo",
    "type_mo",
    "mo",
    "cut_number",
    "good_warehouse",
    "make",
    "customer",
)


def mo_line_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Return planned order lines with their consuming warehouse, need date and pending quantity."""
    erp = open_erp(spark, source).require(*ORDER_TABLES, "addresses")
    return with_descriptions(get_order_lines(erp), erp).selectExpr(
        *LINE_KEY,
        "status_name_mo",
        "mo",
        "cut_number",
        "good_warehouse",
        "warehouse",
        "stock_warehouse_id",
        "prd",
        "make",
        *MATERIAL_NAME_COLUMNS,
        "required",
        "adjust",
        "withdrawn",
        "pending",
        f"{INITIAL_STATUS} AS status",
        "customer",
        "type_mo",
    )


def with_descriptions(lines: DataFrame, erp: Erp) -> DataFrame:
    """Add the order and material description columns used by line-level outputs."""
    return with_material(
        with_order(lines, erp, *_ORDER_DESCRIPTION_COLUMNS), erp, *MATERIAL_NAME_COLUMNS
    )


def get_order_descriptions(erp: Erp) -> DataFrame:
    """Return the order columns of :func:`with_descriptions` for each active order."""
    return select_order_columns(
        get_active_orders(erp), erp, *_ORDER_DESCRIPTION_COLUMNS
    )


def get_material_descriptions(erp: Erp) -> DataFrame:
    """Return the material columns of :func:`with_descriptions` for each planned material."""
    return filter_planned_materials(
        erp["raw_materials"].select("raw_material_id"), erp, *MATERIAL_NAME_COLUMNS
    )


def get_active_orders(erp: Erp) -> DataFrame:
    """Return manufacture orders with a non-null, external type, excluding skipped statuses."""
    return erp["manufacture_orders"].filter(
        f"mfg_order_type_id <> {INTERNAL_ORDER}"
        f" AND NOT {is_in('status_id', erp.rules.skipped_statuses)}"
    )


def get_order_lines(erp: Erp) -> DataFrame:
    """Return the same lines as :func:`get_unnumbered_lines`, with ``line_no`` added."""
    order_groups = erp.measured("raw_allocations", by_order)
    return get_numbered_lines(order_groups.holding(_get_planned_allocations(erp)), erp)


def by_order(allocations: DataFrame) -> Groups:
    """Group ``raw_allocations`` rows by manufacture order and measure the group sizes."""
    ids = allocations.selectExpr("manufacture_id AS serial_number", "raw_material_id")
    return Groups.of(ids, "serial_number").holding(allocations)


def repartition_for_order_join(allocations: DataFrame, erp: Erp) -> DataFrame:
    """Repartition ``raw_allocations`` rows to keep tasks small when joining them to orders."""
    return (
        erp.measured("raw_allocations", by_order)
        .holding(allocations)
        .spread("manufacture_id")
    )


def get_numbered_lines(allocations: Groups, erp: Erp) -> DataFrame:
    """Return active lines with ``line_no``. Deduplication and numbering share a shuffle."""
    entries = allocations.holding(_entries(allocations.rows, erp)).gathered()
    return with_line_numbers(
        allocations.within("raw_material_id").holding(_merge_line_entries(entries, erp))
    )


def with_line_numbers(by_order_and_material: Groups) -> DataFrame:
    """Add ``line_no``, the row number within each order and material."""
    sort_keys = ("required", "adjust", "withdrawn", *nulls_last("stock_warehouse_id"))
    numbered_lines = (
        by_order_and_material.scan(*sort_keys).running(position="count(*)").rows
    )
    return numbered_lines.selectExpr("* EXCEPT (position)", "int(position) AS line_no")


def get_unnumbered_lines(erp: Erp) -> DataFrame:
    """Return :func:`get_active_lines` for planned materials, for jobs that only aggregate them."""
    return get_active_lines(_get_planned_allocations(erp), erp)


def get_active_lines(allocations: DataFrame, erp: Erp) -> DataFrame:
    """Build the lines of active orders from ``raw_allocations`` rows.

    ``prd`` is the date on which the material is needed. A line consumes from its order's trim
    warehouse unless it is flagged for the stock warehouse. Rows with the same order, material,
    quantities and warehouse are deduplicated when ``merge_equal_rows`` is enabled.
    """
    return _merge_line_entries(_entries(allocations, erp), erp)


def _get_planned_allocations(erp: Erp) -> DataFrame:
    return repartition_for_order_join(
        filter_planned_materials(erp["raw_allocations"], erp), erp
    )


def _entries(allocations: DataFrame, erp: Erp) -> DataFrame:
    warehouse_expr = "IF(use_trim_warehouse = 0, stock_warehouse_id, trim_warehouse_id)"
    entries = (
        allocations.filter("quantity_required > 0")
        .join(get_active_orders(erp), "manufacture_id")
        .selectExpr(
            "manufacture_id AS serial_number",
            "raw_material_id",
            f"{warehouse_expr} AS stock_warehouse_id",
            "material_date AS prd",
            "quantity_required AS required",
            "coalesce(quantity_adjust, 0) AS adjust",
            "coalesce(quantity_withdrawn, 0) AS withdrawn",
        )
    )
    return with_known_warehouse(entries, erp, "stock_warehouse_id")


def _merge_line_entries(entries: DataFrame, erp: Erp) -> DataFrame:
    lines = entries.distinct() if erp.rules.merge_equal_rows else entries
    return lines.selectExpr(
        "*", f"{quantity('required + adjust - withdrawn')} AS pending"
    )
