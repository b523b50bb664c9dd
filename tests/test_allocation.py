import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from stitchplan.allocation.picking import Bin, MaterialBins
from tests.support import by_hand
from tests.support.tables import A, B, C

PARTIAL_STATUS = "Pending - Less than pieces"

# Bins are (warehouse, on hand, inspect) and deliveries are (PO number, quantity, date, warehouse).
# Lines map (warehouse, date, demand) to the expected (pending, status, po, wh, delivery_balance).
CASES = {
    "own stock, then transfers, then purchases": (
        [(A, 100, 0), (B, 50, 0)],
        [("first", 80, "10-10", A), ("second", 60, "10-25", A)],
        {
            (A, "10-05", 60): (0, "Cover", None, None, 0),
            (A, "10-08", 50): (0, "Cover (Transfer)", None, "B", 10),
            (A, "10-15", 40): (0, "Cover (Transfer)", None, "B", 40),
            (A, "10-20", 50): (0, "Cover with PO", "first", None, 50),
            (A, "10-30", 40): (0, "Cover with PO", "second", None, 10),
        },
    ),
    "inspection before transfers, and the fullest bin first": (
        [(A, 10, 5), (B, 40, 20), (C, 20, 0)],
        [],
        {
            (A, "10-05", 30): (0, "Cover (Transfer)", None, "B", 15),
            (B, "10-06", 50): (0, "Cover (Transfer)", None, "C", 5),
            (C, "10-07", 40): (25, PARTIAL_STATUS, None, None, 0),
        },
    ),
    "dates and warehouses of purchases": (
        [],
        [
            ("overdue", 25, "09-20", A),
            ("elsewhere", 30, "10-10", B),
            ("last", 30, "10-18", A),
        ],
        {
            (A, "10-05", 10): (0, "Cover with PO not received", "overdue", None, 10),
            (A, "10-08", 30): (0, "Out of ETA TW", "elsewhere", None, 15),
            (A, "10-09", 20): (0, "Out of ETA", "last", None, 5),
            (A, "10-20", 15): (0, "Cover with PO", "last", None, 15),
            (A, "10-25", 50): (40, PARTIAL_STATUS, "last", None, 10),
            (A, "10-26", 7): (7, "Pending", "last", None, 0),
        },
    ),
    "an undated purchase settles nothing": (
        [],
        [("undated", 15, None, B)],
        {
            (A, "10-05", 10): (0, "Pending TW", "undated", None, 10),
            (A, "10-06", 10): (5, PARTIAL_STATUS, "undated", None, 5),
        },
    ),
    "an undated purchase after stock": (
        [(A, 4, 1), (None, 2, "0.5")],
        [("undated", 15, None, B)],
        {(A, "10-05", "10.5"): (0, f"{PARTIAL_STATUS} TW", "undated", None, 3)},
    ),
    "a negative delivery raises the need of the line that reaches it": (
        [],
        [
            ("before", 5, "10-02", A),
            ("negative", -3, "10-03", A),
            ("after", 20, "10-04", A),
        ],
        {
            (A, "10-05", 10): (0, "Cover with PO", "after", None, 8),
            (A, "10-06", 10): (0, "Cover with PO", "after", None, 10),
            (A, "10-07", 8): (6, PARTIAL_STATUS, "after", None, 2),
        },
    ),
    "a line that ends just before a negative delivery doesn't reach it": (
        [],
        [("exact", 5, "10-02", A), ("negative", -3, "10-03", A)],
        {
            (A, "10-05", 5): (0, "Cover with PO", "exact", None, 5),
            (A, "10-06", 4): (7, PARTIAL_STATUS, "negative", None, 0),
            (A, None, 4): (4, "Pending", "negative", None, 0),
        },
    ),
}


WAREHOUSES = st.sampled_from([None, -1, 0, 1])


@settings(max_examples=300, deadline=None, database=None)
@given(
    bins=st.lists(
        st.tuples(WAREHOUSES, st.integers(-2, 6), st.integers(-1, 3)), max_size=7
    ),
    demands=st.lists(st.tuples(WAREHOUSES, st.integers(1, 6)), max_size=9),
)
def test_bin_picking_matches_reference_allocation(bins, demands):
    stock = [
        {
            "raw_material_id": 1,
            "stock_row_id": n,
            "warehouse_id": w,
            "on_hand": h,
            "inspect": i,
        }
        for n, (w, h, i) in enumerate(bins)
    ]
    common_fields = {"raw_material_id": 1, "line_no": 1, "prd": None}
    lines = [
        common_fields | {"serial_number": n, "stock_warehouse_id": w, "pending": demand}
        for n, (w, demand) in enumerate(demands)
    ]
    material_bins = MaterialBins()
    for row_id, (warehouse, on_hand, inspect) in enumerate(bins):
        material_bins.add(Bin(row_id, warehouse, None, on_hand, inspect))
    expected_outcomes = by_hand.reference_allocation(lines, stock, []).values()
    for (warehouse, demand), expected in zip(demands, expected_outcomes, strict=True):
        picks = material_bins.serve(warehouse, demand - expected.pending)
        assert [
            (tier, bin_.row_id, picked_qty) for bin_, tier, picked_qty in picks
        ] == expected.draws
