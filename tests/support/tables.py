"""Build small ERP datasets from hand-written rows. All names and numbers are synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stitchplan.sources.schemas import ALL_SCHEMAS, RECEIPTS, SCHEMAS

TABLES = (*SCHEMAS, RECEIPTS)
AS_OF = datetime(2024, 10, 1, 12)
FABRIC = 101
TRIM = 102
PACKAGING = 103
ISSUED = 35
A, B, C = 1, 2, 3


def parse_month_day(month_and_day: str | None) -> datetime | None:
    """Parse a string like ``10-05`` or ``10-05 12:00`` as a datetime in 2024."""
    return month_and_day and datetime.fromisoformat(f"2024-{month_and_day}")


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file, filling missing columns with null."""
    schema = to_arrow_schema(ALL_SCHEMAS[table])
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}
    typed_rows = [
        {
            k: Decimal(str(v)) if k in decimal_cols and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def write_erp(folder: Path, **tables: list[dict]) -> str:
    """Write all thirteen tables as single-file Parquet directories. Omitted tables are empty."""
    for table in TABLES:
        write_table(
            folder / f"{table}.parquet" / "0.parquet", table, tables.get(table, [])
        )
    return str(folder)


class SmallErp:
    """ERP data builder seeded with warehouses A, B and C. Tests add only the rows they need."""

    def __init__(self):
        self.tables = {table: [] for table in TABLES}
        for name in "ABC":
            self.add("warehouses", warehouse_name=name)
        codes = {
            FABRIC: "Fabric",
            TRIM: "Trim",
            PACKAGING: "Packaging",
            ISSUED: "Issued",
        }
        for code, name in codes.items():
            self.add("code_names", code_id=code, code_kind="any", code_name=name)

    def add(self, table: str, **row) -> int:
        """Add a row and return its ID, which is auto-incremented unless provided."""
        id_col = ALL_SCHEMAS[table].names[0]
        self.tables[table].append({id_col: len(self.tables[table]) + 1} | row)
        return self.tables[table][-1][id_col]

    def material(self, name: str = "plain jersey", **component) -> int:
        defaults = {"component_name": name, "component_category_id": FABRIC}
        component_id = self.add("component_library", **defaults | component)
        return self.add(
            "raw_materials", part_number=f"P{component_id}", component_id=component_id
        )

    def bin(self, material_id: int, warehouse, on_hand, inspect=0, ordered=0) -> int:
        return self.add(
            "stock_locations",
            raw_material_id=material_id,
            stock_warehouse_id=warehouse,
            stock_on_hand=on_hand,
            stock_ordered=ordered,
            stock_inspect=inspect,
            stock_rejected=0,
        )

    def order(self, warehouse=A, due: str | None = "10-05", **columns) -> int:
        defaults = {
            "manufacture_number": "MO",
            "status_id": 40,
            "stock_warehouse_id": warehouse,
            "mfg_order_type_id": 800,
            "material_date": parse_month_day(due),
            "quantity_ordered": 100,
        }
        return self.add("manufacture_orders", **defaults | columns)

    def line(self, order_id: int, material_id: int, required, **columns) -> int:
        foreign_keys = {"manufacture_id": order_id, "raw_material_id": material_id}
        defaults = {"quantity_required": required, "use_trim_warehouse": 0}
        return self.add("raw_allocations", **foreign_keys | defaults | columns)

    def purchase(
        self,
        material_id: int,
        po_number: str,
        ordered,
        received=0,
        schedule=(),
        to=A,
        promised="11-30",
    ) -> int:
        """Add an issued purchase order with one line and its ``(date, quantity)`` deliveries."""
        purchase_id = self.add(
            "purchase_orders",
            po_number=po_number,
            status_id=ISSUED,
            stock_warehouse_id=to,
            order_date=parse_month_day("08-01"),
            schedule_date=parse_month_day(promised),
        )
        detail_id = self.add(
            "purchase_details",
            purchase_id=purchase_id,
            item_number=1,
            raw_material_id=material_id,
            quantity_ordered=ordered,
            quantity_received=received,
        )
        for delivery_date, quantity in schedule:
            delivery_id = self.add(
                "po_deliveries",
                purchase_id=purchase_id,
                scheduled_delivery_date=parse_month_day(delivery_date),
            )
            if quantity is not None:
                self.add(
                    "po_delivery_details",
                    po_delivery_id=delivery_id,
                    purchase_detail_id=detail_id,
                    delivery_quantity=quantity,
                )
        return detail_id

    def receipt(self, detail_id: int, received_at: str | None, quantity) -> int:
        return self.add(
            RECEIPTS,
            purchase_detail_id=detail_id,
            received_at=parse_month_day(received_at),
            quantity=quantity,
        )

    def write(self, folder: Path) -> str:
        return write_erp(folder, **self.tables)
