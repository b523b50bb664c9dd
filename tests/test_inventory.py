import pytest

from stitchplan.inventory.bins import overcommitted_stock
from stitchplan.inventory.holding import safety_stock_levels, stock_age_valuation
from tests.support.tables import A, SmallErp


def test_overcommitted_stock_includes_empty_duplicate_and_null_quantity_bins(
    spark, tmp_path
):
    erp = SmallErp()
    material = erp.material()
    released = erp.order()
    forecast = erp.order(status_id=20)
    commitments = [
        (0, released),
        (0, released),
        (None, released),
        (9, forecast),
        (50, released),
    ]
    for on_hand, order in commitments:
        location_id = erp.bin(material, A, on_hand)
        erp.line(
            order, material, 50, stock_location_id=location_id, quantity_withdrawn=0
        )
    rows = sorted(overcommitted_stock(spark, erp.write(tmp_path)).collect())
    assert [
        (r.stock_location_id, r.excess, r.cause, r.counter_missing) for r in rows
    ] == [
        (1, 50, "released", False),
        (2, 50, "released", False),
        (3, 50, "released", True),
        (4, 41, "forecast", False),
    ]


def test_stock_aging_attributes_stock_to_latest_receipts(spark, tmp_path):
    erp = SmallErp()
    boxed_material = erp.material(conversion_factor=10)
    unit_material = erp.material()
    for material, on_hand, price in [(boxed_material, 45, 20), (unit_material, 9, 0)]:
        erp.bin(material, A, on_hand)
        detail_id = erp.purchase(material, "X", 9)
        erp.tables["purchase_details"][-1]["unit_price"] = price
        for received_at, quantity in [
            ("09-01", 3),
            ("08-31", 2),
            ("01-05", 1),
            ("10-02", 7),
            (None, 7),
        ]:
            erp.receipt(detail_id, received_at, quantity)
    assert sorted(stock_age_valuation(spark, erp.write(tmp_path)).collect()) == [
        (boxed_material, "0-30", 30, 0, 60.0),
        (boxed_material, "31-90", 15, 0, 30.0),
        (unit_material, "0-30", 3, 3, 0.0),
        (unit_material, "181+", 1, 1, 0.0),
        (unit_material, "31-90", 2, 2, 0.0),
        (unit_material, "Unknown", 3, 3, 0.0),
    ]


def test_safety_stock_accounts_for_zero_demand_weeks_and_lead_time_variance(
    spark, tmp_path
):
    erp = SmallErp()
    material = erp.material()
    for due_date in ("09-14", "09-15", "09-29"):
        erp.line(erp.order(A, due_date), material, 20)
    for first_receipt_date in ("08-08", "08-22"):
        erp.receipt(erp.purchase(material, "X", 1), first_receipt_date, 1)
    (row,) = safety_stock_levels(
        spark, erp.write(tmp_path), weeks=2, service_factor=1
    ).collect()
    assert row[1:] == pytest.approx((10, 10, 14, 7, 300**0.5, 20 + 300**0.5))
