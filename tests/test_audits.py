from stitchplan.audits.postings import receipt_reconciliation
from stitchplan.audits.validation import source_validation
from stitchplan.storage.versions import VersionStore
from tests.support.tables import SmallErp


def test_invalid_rows_are_quarantined_with_violated_rules(spark, tmp_path):
    erp = SmallErp()
    order = erp.order()
    material = erp.material()
    unknown_id = 404
    for required_qty, ids in enumerate(
        [(order, material), (unknown_id, material), (unknown_id, unknown_id)]
    ):
        erp.line(*ids, required_qty)
    source_validation(spark, erp.write(tmp_path / "erp"), str(tmp_path / "quarantine"))
    quarantined_df = VersionStore(
        spark, str(tmp_path / "quarantine" / "raw_allocations")
    ).read()
    assert {
        row.quantity_required: row.broken_rules for row in quarantined_df.collect()
    } == {
        1: ["allocation_order"],
        2: ["allocation_order", "allocation_material"],
    }


def test_receipt_reconciliation_classifies_mismatches(spark, tmp_path):
    erp = SmallErp()

    def add_po_line(received_qty: int, *receipts: tuple) -> int:
        detail_id = erp.add(
            "purchase_details",
            purchase_id=1,
            item_number=1,
            raw_material_id=1,
            quantity_ordered=20,
            quantity_received=received_qty,
        )
        for received_at, quantity in receipts:
            erp.receipt(detail_id, received_at, quantity)
        return detail_id

    add_po_line(0)
    add_po_line(10, ("09-01", 5), ("09-01", 5))
    erp.receipt(404_404, "09-01", 0)
    expected = {
        add_po_line(5, ("09-01", 5), ("09-01 15:00", 5)): (5, 5, "posted_twice"),
        add_po_line(5, (None, 5), (None, 5)): (5, 5, "posted_twice"),
        add_po_line(5, ("09-01", 5), ("09-02", 5)): (5, 0, "receipts_in_excess"),
        add_po_line(3, ("09-01", 5), ("09-01", -5), ("09-01", 5)): (
            2,
            0,
            "receipts_in_excess",
        ),
        add_po_line(7): (-7, 0, "receipts_missing"),
        404_404: (0, 0, "unknown_line"),
    }
    rows = receipt_reconciliation(spark, erp.write(tmp_path)).collect()
    assert {
        r.purchase_detail_id: (r.difference, r.repeated, r.finding) for r in rows
    } == expected
