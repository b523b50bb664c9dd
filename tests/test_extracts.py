from decimal import Decimal

import pytest

from stitchplan import Erp, Rules
from stitchplan.extracts.orders import mo_line_extract
from stitchplan.extracts.projection import po_schedule_projection
from stitchplan.extracts.purchases import purchase_order_extract
from stitchplan.extracts.stock import inventory_extract
from tests.support.tables import PACKAGING, A, B, SmallErp, parse_month_day

# Each case orders 100 units: (received, schedule, expected (status, quantity) per delivery).
DELIVERY_CASES = {
    "receipts complete the earliest deliveries": (
        30,
        [("09-01", 30), ("09-20", 40), ("10-20", 50)],
        [("Complete", 30), ("Late", 40), ("OnTime", 50)],
    ),
    "the last delivery brings only what is open": (
        60,
        [("09-01", 30), ("09-20", 40), ("10-20", 50)],
        [("Complete", 30), ("Late", 40), ("OnTime", 40)],
    ),
    "deliveries of one date count together, with one unit of tolerance": (
        69,
        [("09-20", 40), ("09-20", 30)],
        [("Complete", 31), ("Complete", 30)],
    ),
    "the as-of time itself is on time": (
        0,
        [("10-01 11:59", 1), ("10-01 12:00", 2), ("09-01", 3)],
        [("Late", 1), ("OnTime", 2), ("Late", 3)],
    ),
    "an undated delivery is late": (0, [(None, 10)], [("Late", 10)]),
    "a delivery without this line brings nothing": (
        0,
        [("10-20", None)],
        [("Complete", 0)],
    ),
    "over-received without a schedule": (120, [], [("Complete", -20)]),
    "over-received with more to come": (120, [("10-20", 150)], [("OnTime", -20)]),
}

# Each case holds the conversion factor, the (ordered, received, schedule) lines for PO number X,
# and the expected (action, PO number, quantity) of each projected row.
PROJECTION_CASES = {
    "an empty row is filled, in stock units": (
        2,
        [(100, 0, [])],
        [("filled", "X (Simulation)", 200)],
    ),
    "without an empty row the schedule is overwritten": (
        1,
        [(100, 0, [("10-20", 60)])],
        [("overwritten", "X", 40)],
    ),
    "a schedule is kept beside a filled row, unconverted": (
        2,
        [(100, 0, [("10-20", 60), ("10-21", None)])],
        [("kept", "X", 60), ("filled", "X (Simulation)", 80)],
    ),
    "a gap below five percent is ignored": (
        1,
        [(100, "95.0001", [])],
        [("kept", "X", 0)],
    ),
    "a gap of five percent counts": (
        0,
        [(100, 95, [])],
        [("filled", "X (Simulation)", 5)],
    ),
    "the second gap overwrites what the first left": (
        None,
        [(100, 0, [("10-20", 30)]), (50, 0, [])],
        [("overwritten", "X", 20), ("filled", "X (Simulation)", 70)],
    ),
    "a complete delivery is reopened": (
        1,
        [(100, 60, [("09-01", 60)])],
        [("overwritten", "X", 40)],
    ),
    "halves are rounded away from zero": (
        "0.5",
        [("0.0001", 0, [])],
        [("filled", "X (Simulation)", Decimal("0.0001"))],
    ),
}


@pytest.fixture(scope="module")
def purchases(tmp_path_factory):
    erp, material_by_case = SmallErp(), {}
    for case, (received, schedule, _) in DELIVERY_CASES.items():
        material_by_case[case] = erp.material()
        erp.purchase(material_by_case[case], "X", 100, received, schedule)
    for case, (factor, lines, _) in PROJECTION_CASES.items():
        material_by_case[case] = erp.material(conversion_factor=factor)
        for line in lines:
            erp.purchase(material_by_case[case], "X", *line)
    return erp.write(tmp_path_factory.mktemp("purchases")), material_by_case


def rows_by_case(job, spark, purchases):
    source_dir, material_by_case = purchases
    rows = job(spark, source_dir).orderBy("row_no").collect()
    return {
        case: [r for r in rows if r.raw_material_id == m]
        for case, m in material_by_case.items()
    }


@pytest.fixture(scope="module")
def extracted(spark, purchases):
    return rows_by_case(purchase_order_extract, spark, purchases)


@pytest.fixture(scope="module")
def projected(spark, purchases):
    return rows_by_case(po_schedule_projection, spark, purchases)


@pytest.mark.parametrize("case", DELIVERY_CASES)
def test_delivery_status_and_quantity(extracted, case):
    assert [(row.status, row.delivery) for row in extracted[case]] == DELIVERY_CASES[
        case
    ][-1]


@pytest.mark.parametrize("case", PROJECTION_CASES)
def test_po_schedule_projection(projected, case):
    rows = projected[case]
    assert [(row.action, row.po, row.delivery) for row in rows] == PROJECTION_CASES[
        case
    ][-1]
    assert all(
        (r.eta, r.status) == (parse_month_day("11-30"), "OnTime")
        for r in rows
        if r.action != "kept"
    )


@pytest.mark.parametrize(("merge", "expected"), [(True, [3, 4]), (False, [3, 4, 5])])
def test_inventory_drops_empty_or_incomplete_bins_and_optionally_deduplicates(
    spark, tmp_path, merge, expected
):
    erp = SmallErp()
    material = erp.material()
    for on_hand, ordered in [(0, 0), (1, None), (0, 5), (7, 0), (7, 0)]:
        erp.bin(material, A, on_hand, ordered=ordered)
    source = Erp.from_folder(spark, erp.write(tmp_path), Rules(merge_equal_rows=merge))
    assert (
        sorted(r.stock_row_id for r in inventory_extract(spark, source).collect())
        == expected
    )


def test_mo_line_extract(spark, tmp_path):
    erp = SmallErp()
    material = erp.material()
    order = erp.order(A, trim_warehouse_id=B)
    erp.line(order, material, 10, quantity_withdrawn=10)
    erp.line(
        order, material, 10, quantity_withdrawn=10, quantity_adjust=0, body_part_id=4
    )
    erp.line(
        order,
        material,
        10,
        quantity_adjust=2,
        quantity_withdrawn=5,
        use_trim_warehouse=1,
    )
    erp.line(order, material, 10, quantity_withdrawn=12, use_trim_warehouse=None)
    erp.line(order, material, 0)
    erp.line(order, erp.material(component_category_id=PACKAGING), 10)
    for excluded_order in [
        {"mfg_order_type_id": None},
        {"mfg_order_type_id": 820},
        {"status_id": 20},
    ]:
        erp.line(erp.order(**excluded_order), material, 10)
    lines_df = mo_line_extract(spark, erp.write(tmp_path))
    rows = lines_df.select(
        "line_no", "warehouse", "pending", "status", "customer"
    ).collect()
    assert sorted(rows) == [
        (1, "A", 0, "Complete", "Dummies"),
        (2, "B", -2, "Overconsumption", "Dummies"),
        (3, "B", 7, "Pending", "Dummies"),
    ]


def test_mo_line_extract_filters_by_configured_categories(spark, tmp_path):
    erp = SmallErp()
    erp.line(erp.order(), erp.material(), 1)
    erp.line(erp.order(), erp.material(component_category_id=PACKAGING), 1)
    source = Erp.from_folder(
        spark, erp.write(tmp_path), Rules(categories=("Packaging", "it's"))
    )
    assert [row.category for row in mo_line_extract(spark, source).collect()] == [
        "Packaging"
    ]
