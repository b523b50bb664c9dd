from datetime import date

from stitchplan.audits.reconciliation import unit_conversion_audit
from stitchplan.planning.promises import forecast_order_promise
from stitchplan.purchasing.actions import delivery_redirections
from tests.support.tables import A, B, SmallErp, parse_month_day


def test_forecast_order_uses_unallocated_supply_or_new_purchase(spark, tmp_path):
    erp = SmallErp()
    material = erp.material()
    erp.bin(material, A, 10)
    erp.line(erp.order(A, "10-05"), material, 8)
    erp.purchase(material, "open", 6, schedule=[("10-10", 6)])
    erp.receipt(erp.purchase(material, "took 30 days", 1, 1), "08-31", 1)
    for required_qty, due_date in [(2, "10-03"), (8, "10-03"), (9, None)]:
        erp.line(erp.order(A, due_date, status_id=20), material, required_qty)
    assert sorted(forecast_order_promise(spark, erp.write(tmp_path)).collect()) == [
        (2, date(2024, 10, 1), material, 0, 0),
        (3, date(2024, 10, 10), material, 0, 7),
        (4, date(2024, 10, 31), material, 1, None),
    ]


def test_redirects_only_quantity_allocated_to_another_warehouse(spark, tmp_path):
    erp = SmallErp()
    material = erp.material()
    erp.purchase(material, "X", 10, schedule=[("10-10", 10)], to=A)
    for warehouse, due_date, required_qty in [
        (A, "10-11", 3),
        (B, "10-12", 4),
        (B, "10-13", 9),
    ]:
        erp.line(erp.order(warehouse, due_date), material, required_qty)
    assert delivery_redirections(spark, erp.write(tmp_path)).collect() == [
        (
            material,
            1,
            "X",
            parse_month_day("10-10"),
            "A",
            "B",
            7,
            2,
            parse_month_day("10-12"),
        )
    ]


def test_unit_conversion_audit_flags_only_unconverted_scheduled_deliveries(
    spark, tmp_path
):
    erp = SmallErp()
    material_in_cones = erp.material(conversion_factor=500)
    material_in_metres = erp.material()
    for material in (material_in_cones, material_in_metres):
        erp.purchase(material, "scheduled", 10, schedule=[("10-10", 10)])
        erp.purchase(material, "projected", 10)
    audit_df = unit_conversion_audit(spark, erp.write(tmp_path))
    assert audit_df.collect() == [(material_in_cones, 500, 1, 10, 5000, 4990)]
