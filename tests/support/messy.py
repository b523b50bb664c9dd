"""Random synthetic ERP data with a high rate of edge cases.

Values are drawn from small ranges, so ties, duplicates, nulls, negative numbers and unknown IDs often
occur together. The data is skewed: one material has a large share of the lines, bins and purchases.
"""

import random
from datetime import datetime, timedelta

from tests.support.tables import AS_OF, FABRIC, ISSUED, PACKAGING, TRIM

UNKNOWN = 999
LARGE_INT = 2**40

# Deliberate edge cases: near-duplicates, delimiters, quotes and variable substitution syntax.
EDGE_CASE_NAMES = [
    "Acme",
    "Acme",
    "ACME",
    "Acme ",
    "Caf\u00e9",
    "Cafe\u0301",
    'A.B, "C"/`D`',
    "${env:PWD}",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def choose(*values):
        return rng.choice(values)

    def random_timestamp():
        return AS_OF + timedelta(
            days=choose(-70, -30, -9, -1, 0, 1, 8, 15, 31), hours=choose(0, -12)
        )

    def random_nullable_timestamp():
        return choose(
            *(random_timestamp() for _ in range(12)),
            None,
            datetime(2049, 12, 31, 1, 2, 3, 456),
        )

    def random_material_id():
        return choose(1, rng.randint(1, 24), rng.randint(1, 25))

    def random_warehouse_id():
        return choose(0, 0, 1, 1, 2, 3, -4, None, UNKNOWN)

    def random_address_id():
        return choose(*range(len(EDGE_CASE_NAMES)), None, UNKNOWN)

    def random_amount():
        return choose(1, 2, 3, 5, 5, 10, 10, 20, "0.5", "2.0055", 0, -3)

    def should_link(detail, delivery):
        return rng.random() < (
            0.8 if delivery["purchase_id"] == detail["purchase_id"] else 0.001
        )

    def shuffle_with_duplicates(rows):
        return rng.sample(rows + rows[::10], len(rows) + len(rows[::10]))

    codes = {
        FABRIC: "Fabric",
        TRIM: "Trim",
        PACKAGING: "trim",
        ISSUED: "Issued",
        36: "Issued",
    }
    codes |= {40: "Released", 201: "Misc.", 202: "Misc.", 203: "Zip", 800: "Production"}
    details = [
        {
            "purchase_detail_id": LARGE_INT + i,
            "purchase_id": rng.randint(0, 50),
            "item_number": choose(1, 2),
            "raw_material_id": random_material_id(),
            "quantity_ordered": choose(10, 20, 20, 40, 0),
            "quantity_received": choose(0, 0, 0, 4, 19, 22, 23),
            "quantity_rejected": choose(None, 0, 1),
            "unit_price": choose(None, 0, 1, 3, 3, "3.0001", 9),
        }
        for i in range(160)
    ]
    deliveries = [
        {
            "po_delivery_id": i,
            "purchase_id": rng.randint(0, 50),
            "scheduled_delivery_date": random_nullable_timestamp(),
        }
        for i in range(110)
    ]
    return {
        "warehouses": [
            {"warehouse_id": warehouse_id, "warehouse_name": name}
            for warehouse_id, name in {
                0: "North",
                1: "South",
                2: "North",
                3: "north ",
                -4: "Hub",
            }.items()
        ],
        "addresses": [
            {"address_id": i, "company_number": name}
            for i, name in enumerate(EDGE_CASE_NAMES)
        ],
        "code_names": [
            {"code_id": code, "code_kind": "any", "code_name": name}
            for code, name in codes.items()
        ],
        "component_library": [
            {
                "component_id": i,
                "component_name": choose(
                    ' rib, 2" \\ wide ', "twill\r\n\rblue\n", "zip \U0001f9f5"
                ),
                "component_category_id": PACKAGING if i == 5 else choose(FABRIC, TRIM),
                "sub_category_id": [201, 202, 203, None, UNKNOWN][i % 5],
                "conversion_factor": [None, 1, 0, "0.3333", -1, 2][i],
                "vendor_id": random_address_id(),
            }
            for i in range(6)
        ],
        "raw_materials": [
            {
                "raw_material_id": i,
                "part_number": choose("P1", "p1", "P1 ", f"P{i}"),
                "component_id": UNKNOWN if i == 24 else i % 6,
                "color_id": choose(None, 1, 2, 3),
            }
            for i in range(1, 33)
        ],
        "stock_locations": [
            {
                "stock_location_id": i,
                "raw_material_id": choose(
                    random_material_id(),
                    random_material_id(),
                    random_material_id(),
                    rng.randint(20, 33),
                ),
                "stock_warehouse_id": random_warehouse_id(),
                "stock_on_hand": choose(random_amount(), 10, 30),
                "stock_ordered": choose(0, 0, 0, 5, 5, 5, 5, None),
                "stock_inspect": choose(0, 0, random_amount()),
                "stock_rejected": 0,
            }
            for i in range(200)
        ],
        "manufacture_orders": [
            {
                "manufacture_id": LARGE_INT + i,
                "manufacture_number": f"MO{i % 100}",
                "cut_number": choose(None, "", "K1, K2"),
                "status_id": choose(20, 20, 30, 40, 40, 40, 40, 40, 80, 89, 90, 90, 95),
                "customer_id": random_address_id(),
                "warehouse_id": random_warehouse_id(),
                "stock_warehouse_id": random_warehouse_id(),
                "trim_warehouse_id": random_warehouse_id(),
                "mfg_order_type_id": choose(*[800] * 10, UNKNOWN, 820, None),
                "material_date": random_nullable_timestamp(),
                "quantity_ordered": choose(10, 50, 200, 200, 0),
                "blanket_order_id": choose(None, None, 7),
            }
            for i in range(300)
        ],
        "raw_allocations": shuffle_with_duplicates(
            [
                {
                    "manufacture_id": LARGE_INT + rng.randint(0, 305),
                    "raw_material_id": random_material_id(),
                    "stock_location_id": choose(None, rng.randint(0, 100)),
                    "quantity_required": random_amount(),
                    "quantity_adjust": choose(None, 0, 0, 1, -1),
                    "quantity_withdrawn": choose(None, 0, 0, 0, 1, 5),
                    "use_trim_warehouse": choose(0, 0, 1, -1, None),
                    "body_part_id": choose(None, 1, 2),
                }
                for _ in range(1200)
            ]
        ),
        "purchase_orders": [
            {
                "purchase_id": i,
                "po_number": choose("PO", f"PO{i}", f"PO{i % 20}"),
                "status_id": choose(*[ISSUED] * 6, 36, 90, 95),
                "purchase_agent_id": random_address_id(),
                "purchase_type_id": choose(None, 201, UNKNOWN),
                "customer_id": random_address_id(),
                "vendor_id": random_address_id(),
                "stock_warehouse_id": random_warehouse_id(),
                "order_date": min(random_timestamp(), random_timestamp(), AS_OF),
                "schedule_date": random_nullable_timestamp(),
                "sub_total": choose(None, random_amount()),
            }
            for i in range(50)
        ],
        "purchase_details": details,
        "po_deliveries": deliveries,
        "po_delivery_details": shuffle_with_duplicates(
            [
                {
                    "po_delivery_id": delivery["po_delivery_id"],
                    "purchase_detail_id": detail["purchase_detail_id"],
                    "delivery_quantity": choose(
                        random_amount(), random_amount(), 25, None
                    ),
                }
                for detail in details
                for delivery in deliveries
                if should_link(detail, delivery)
            ]
        ),
        "goods_receipts": [
            {
                "receipt_id": i,
                "purchase_detail_id": LARGE_INT + rng.randint(0, 162),
                "received_at": choose(
                    random_nullable_timestamp(),
                    min(random_timestamp(), random_timestamp()),
                ),
                "quantity": choose(random_amount(), random_amount(), 25, -20),
            }
            for i in range(500)
        ],
    }
