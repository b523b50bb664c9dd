"""Lookup joins that enrich rows with names and catalog data.

Expensive steps operate on narrow rows of ids and quantities. Text columns, which can be thousands
of characters long, are joined at the end, and only when a job requests them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stitchplan.functions.expressions import literal, is_in
from stitchplan.functions.quantities import quantity
from stitchplan.rules import NO_CUSTOMER
from stitchplan.sources.erp import Erp
from stitchplan.sources.schemas import CODE_TABLES

CATALOG_TABLES = ("raw_materials", "component_library", "code_names")
MATERIAL_NAME_COLUMNS = ("part_number", "component_name", "category", "sub_category")

# The (id column, name column) of each lookup: two tables, plus one entry per code type.
_NAME_LOOKUPS = {
    "warehouses": ("warehouse_id", "warehouse_name"),
    "addresses": ("address_id", "company_number"),
    **dict.fromkeys(CODE_TABLES, ("code_id", "code_name")),
}

# Map each name column of a material or manufacture order to its (lookup, foreign key column).
_MATERIAL_FOREIGN_KEYS = {
    "category": ("category", "component_category_id"),
    "sub_category": ("subcategory", "sub_category_id"),
    "vendor": ("addresses", "vendor_id"),
}
_ORDER_FOREIGN_KEYS = {
    "customer": ("addresses", "customer_id"),
    "status_name_mo": ("status", "status_id"),
    "type_mo": ("order_type", "mfg_order_type_id"),
    "good_warehouse": ("warehouses", "warehouse_id"),
}

# SQL expressions for columns that are renamed or computed from source columns.
_DERIVED_COLUMNS = {
    "conversion_factor": quantity("coalesce(nullif(conversion_factor, 0), 1)"),
    "serial_number": "manufacture_id",
    "mo": "manufacture_number",
    "make": "quantity_ordered",
    "customer": f"coalesce(customer, {literal(NO_CUSTOMER)})",
}


def with_names(
    rows: DataFrame, erp: Erp, lookup_name: str, **id_columns: str
) -> DataFrame:
    """Add a name column for each ``name=id_column`` pair; null where the id is null or unknown."""
    key_column, value_column = _NAME_LOOKUPS[lookup_name]
    lookup_table = (
        erp.codes(lookup_name) if lookup_name in CODE_TABLES else erp[lookup_name]
    )
    for name, id_column in id_columns.items():
        names = lookup_table.selectExpr(
            f"{key_column} AS {id_column}", f"{value_column} AS {name}"
        )
        rows = rows.join(names, id_column, "left")
    return rows


def with_known_warehouse(rows: DataFrame, erp: Erp, id_column: str) -> DataFrame:
    """Add the ``warehouse`` name, and set the id to null if the warehouse doesn't exist."""
    rows = with_names(rows, erp, "warehouses", warehouse=id_column)
    return rows.withColumn(id_column, expr(f"IF(warehouse IS NULL, NULL, {id_column})"))


def get_planned_materials(erp: Erp) -> DataFrame:
    """Return the ``raw_material_id`` of every material in a planned category."""
    planned_materials = erp["raw_materials"].join(
        _get_planned_components(erp), "component_id", "semi"
    )
    return planned_materials.select("raw_material_id")


def filter_planned_materials(rows: DataFrame, erp: Erp, *columns: str) -> DataFrame:
    """Filter rows to planned materials, adding any ``columns`` as in :func:`with_material`."""
    if columns:
        return _join_catalog(rows, erp, _get_planned_components(erp), columns, "inner")
    return rows.join(get_planned_materials(erp), "raw_material_id", "semi")


def with_material(rows: DataFrame, erp: Erp, *columns: str) -> DataFrame:
    """Add the requested columns or lookup names from each row's material and its component."""
    return _join_catalog(rows, erp, erp["component_library"], columns, "left")


def select_material_columns(erp: Erp, *columns: str) -> DataFrame:
    """Return each ``raw_material_id`` with the columns that :func:`with_material` would add."""
    materials, components = _select_catalog_tables(
        erp, erp["component_library"], columns
    )
    return materials.join(components, "component_id", "left").select(
        "raw_material_id", *columns
    )


def with_order(rows: DataFrame, erp: Erp, *columns: str) -> DataFrame:
    """Add the requested manufacture order columns, joining on ``serial_number``."""
    orders = select_order_columns(erp["manufacture_orders"], erp, *columns)
    return rows.join(orders, "serial_number", "left")


def select_order_columns(orders: DataFrame, erp: Erp, *columns: str) -> DataFrame:
    """Select ``serial_number`` and the given columns or lookup names from manufacture orders."""
    enriched_orders = _with_lookup_names(orders, erp, _ORDER_FOREIGN_KEYS, columns)
    return enriched_orders.selectExpr(*_build_select_exprs("serial_number", *columns))


def _join_catalog(
    rows: DataFrame, erp: Erp, components: DataFrame, columns: tuple[str, ...], how: str
) -> DataFrame:
    """Join the requested material and component columns onto the rows.

    A large catalog is pre-joined so that the rows are shuffled only once. A small one is joined
    table by table, because Spark can broadcast tables whose size it knows.
    """
    materials, components = _select_catalog_tables(erp, components, columns)
    if erp.is_small("component_library"):
        joined = rows.join(materials, "raw_material_id", how).join(
            components, "component_id", how
        )
    else:
        joined = rows.join(
            materials.join(components, "component_id", how), "raw_material_id", how
        )
    return joined if "component_id" in columns else joined.drop("component_id")


def _get_planned_components(erp: Erp) -> DataFrame:
    categories = erp.codes("category").filter(is_in("code_name", erp.rules.categories))
    return erp["component_library"].join(
        categories.selectExpr("code_id AS component_category_id"),
        "component_category_id",
        "semi",
    )


def _select_catalog_tables(
    erp: Erp, components: DataFrame, columns: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    material_columns = [name for name in columns if name in ("part_number", "color_id")]
    component_columns = [
        name for name in columns if name not in (*material_columns, "component_id")
    ]
    materials = erp["raw_materials"].selectExpr(
        "raw_material_id", "component_id", *material_columns
    )
    components = _with_lookup_names(components, erp, _MATERIAL_FOREIGN_KEYS, columns)
    return materials, components.selectExpr(
        *_build_select_exprs("component_id", *component_columns)
    )


def _with_lookup_names(
    rows: DataFrame, erp: Erp, foreign_keys: dict, columns: tuple[str, ...]
) -> DataFrame:
    for name, (lookup_name, id_column) in foreign_keys.items():
        if name in columns:
            rows = with_names(rows, erp, lookup_name, **{name: id_column})
    return rows


def _build_select_exprs(*columns: str) -> list[str]:
    return [f"{_DERIVED_COLUMNS.get(name, name)} AS {name}" for name in columns]
