"""Schemas for the twelve core ERP tables and for optional job- or ERP-specific tables."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INTEGER = IntegerType()
_QUANTITY = DecimalType(18, 4)
_TEXT = StringType()
_TIMESTAMP = TimestampNTZType()


class SourceError(Exception):
    """Raised when a source table is unavailable or does not match its expected schema."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "raw_allocations": _build_schema(
        manufacture_id=_ID,
        raw_material_id=_ID,
        stock_location_id=_ID,
        quantity_required=_QUANTITY,
        quantity_adjust=_QUANTITY,
        quantity_withdrawn=_QUANTITY,
        use_trim_warehouse=_INTEGER,
        body_part_id=_ID,
    ),
    "manufacture_orders": _build_schema(
        manufacture_id=_ID,
        manufacture_number=_TEXT,
        cut_number=_TEXT,
        status_id=_ID,
        customer_id=_ID,
        warehouse_id=_ID,
        stock_warehouse_id=_ID,
        trim_warehouse_id=_ID,
        mfg_order_type_id=_ID,
        material_date=_TIMESTAMP,
        quantity_ordered=_QUANTITY,
        blanket_order_id=_ID,
    ),
    "stock_locations": _build_schema(
        stock_location_id=_ID,
        raw_material_id=_ID,
        stock_warehouse_id=_ID,
        stock_on_hand=_QUANTITY,
        stock_ordered=_QUANTITY,
        stock_inspect=_QUANTITY,
        stock_rejected=_QUANTITY,
    ),
    "raw_materials": _build_schema(
        raw_material_id=_ID,
        part_number=_TEXT,
        component_id=_ID,
        color_id=_ID,
    ),
    "component_library": _build_schema(
        component_id=_ID,
        component_name=_TEXT,
        component_category_id=_ID,
        sub_category_id=_ID,
        conversion_factor=_QUANTITY,
        vendor_id=_ID,
    ),
    "purchase_orders": _build_schema(
        purchase_id=_ID,
        po_number=_TEXT,
        status_id=_ID,
        purchase_agent_id=_ID,
        purchase_type_id=_ID,
        customer_id=_ID,
        vendor_id=_ID,
        stock_warehouse_id=_ID,
        order_date=_TIMESTAMP,
        schedule_date=_TIMESTAMP,
        sub_total=_QUANTITY,
    ),
    "purchase_details": _build_schema(
        purchase_detail_id=_ID,
        purchase_id=_ID,
        item_number=_INTEGER,
        raw_material_id=_ID,
        quantity_ordered=_QUANTITY,
        quantity_received=_QUANTITY,
        quantity_rejected=_QUANTITY,
        unit_price=_QUANTITY,
    ),
    "po_deliveries": _build_schema(
        po_delivery_id=_ID,
        purchase_id=_ID,
        scheduled_delivery_date=_TIMESTAMP,
    ),
    "po_delivery_details": _build_schema(
        po_delivery_id=_ID,
        purchase_detail_id=_ID,
        delivery_quantity=_QUANTITY,
    ),
    "warehouses": _build_schema(warehouse_id=_ID, warehouse_name=_TEXT),
    "addresses": _build_schema(address_id=_ID, company_number=_TEXT),
    "code_names": _build_schema(code_id=_ID, code_kind=_TEXT, code_name=_TEXT),
}

RECEIPTS = "goods_receipts"

# Lookup table for each code type, for ERPs that use separate tables instead of code_names.
CODE_TABLES = {
    code_type: f"{code_type}_codes"
    for code_type in (
        "status",
        "category",
        "subcategory",
        "purchase_type",
        "order_type",
    )
}

ALL_SCHEMAS = {
    **SCHEMAS,
    RECEIPTS: _build_schema(
        receipt_id=_ID,
        purchase_detail_id=_ID,
        received_at=_TIMESTAMP,
        quantity=_QUANTITY,
    ),
    **dict.fromkeys(CODE_TABLES.values(), _build_schema(code_id=_ID, code_name=_TEXT)),
}


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise a :class:`SourceError` listing any missing columns and type mismatches.

    Extra columns and numeric types narrower than the expected ones are allowed.
    """
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in ALL_SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual} instead of {expected}")
    if errors:
        raise SourceError(f"Table {table}: {'; '.join(errors)}")


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        integer_digits = expected.precision - expected.scale
        return (
            actual.scale <= expected.scale
            and actual.precision - actual.scale <= integer_digits
        )
    if isinstance(actual, IntegralType) and isinstance(expected, IntegralType):
        return expected == _ID or actual != _ID
    return actual == expected
