import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import pytest
from stitchplan.planning.kits import best_order_mix
from stitchplan.planning.rescheduling import order_rescheduling
from tests.support.tables import A, SmallErp, parse_month_day


def needs_by_date(lines) -> dict[int, Counter]:
    demand_by_order = defaultdict(Counter)
    for line in sorted(
        lines, key=lambda x: (x["prd"] or datetime.max, x["serial_number"])
    ):
        if line["pending"] > 0:
            demand_by_order[line["serial_number"]][line["raw_material_id"]] += line[
                "pending"
            ]
    return demand_by_order


def test_order_is_rescheduled_again_when_another_releases_supply(spark, tmp_path):
    erp = SmallErp()
    scarce, long_lead, short_lead, undated = (erp.material() for _ in range(4))
    eta_by_material = {
        scarce: "10-20",
        long_lead: "11-15",
        short_lead: "10-08 06:30",
        undated: None,
    }
    for material, eta in eta_by_material.items():
        erp.purchase(material, "X", 10, promised=eta)
    first_order, second_order, undated_order = (
        erp.order(A, due_date) for due_date in ("10-05", "10-06", None)
    )
    for order, materials in {
        first_order: [scarce, long_lead],
        second_order: [scarce, undated],
    }.items():
        for material in materials * 2:
            erp.line(order, material, 10)
    erp.line(second_order, short_lead, 5)
    erp.line(undated_order, short_lead, 5)
    assert sorted(order_rescheduling(spark, erp.write(tmp_path)).collect()) == [
        (first_order, parse_month_day("10-05"), parse_month_day("11-15"), 1),
        (second_order, parse_month_day("10-06"), parse_month_day("10-20"), 2),
    ]


def test_order_mix_prefers_two_small_orders_with_more_total_pieces(spark, tmp_path):
    erp = SmallErp()
    material = erp.material()
    erp.bin(material, A, 6)
    erp.purchase(material, "X", 4)
    for pieces, required_qty in [(100, 10), (60, 5), (60, 5), (500, 11)]:
        erp.line(erp.order(quantity_ordered=pieces), material, required_qty)
    mix_df = best_order_mix(spark, erp.write(tmp_path))
    assert {row.serial_number for row in mix_df.filter("selected").collect()} == {2, 3}


def test_order_mix_swaps_small_blocking_order_for_larger_order(spark, tmp_path):
    erp = SmallErp()
    material = erp.material()
    erp.bin(material, A, 100)
    for pieces, required_qty in [(2, 1), (100, 100)]:
        erp.line(erp.order(quantity_ordered=pieces), material, required_qty)
    mix_df = best_order_mix(spark, erp.write(tmp_path))
    assert [row.pieces for row in mix_df.filter("selected").collect()] == [100]


def test_order_mix_is_near_optimal_and_independent_of_row_order(spark, tmp_path):
    """Compare with brute force on 40 independent cases, each with 8 orders and 3 materials."""
    rng, erp, cases = random.Random(0), SmallErp(), []
    for _ in range(40):
        stock, orders = (
            Counter({erp.material(): rng.randint(20, 60) for _ in range(3)}),
            {},
        )
        for material, on_hand in stock.items():
            erp.bin(material, A, on_hand)
        for _ in range(8):
            pieces = rng.randint(1, 100)
            demand = Counter(
                {key: rng.randint(1, 30) for key in rng.sample(list(stock), 2)}
            )
            orders[order := erp.order(quantity_ordered=pieces)] = pieces, demand
            for material, required_qty in demand.items():
                erp.line(order, material, required_qty)
        cases.append((stock, orders))

    def select_orders(source_dir) -> set[int]:
        mix_df = best_order_mix(spark, erp.write(source_dir))
        return {row.serial_number for row in mix_df.filter("selected").collect()}

    def score_mix(subset, stock) -> int:
        is_feasible = sum((demand for _, demand in subset), Counter()) <= stock
        return sum(pieces for pieces, _ in subset) if is_feasible else -1

    selected = select_orders(tmp_path / "first")
    ratios = []
    for stock, orders in cases:
        subsets = (
            subset
            for size in range(9)
            for subset in combinations(orders.values(), size)
        )
        optimum = max(score_mix(subset, stock) for subset in subsets)
        ratios.append(
            score_mix([orders[key] for key in selected & orders.keys()], stock)
            / optimum
        )
    assert min(ratios) >= 0.75 and sum(ratios) / len(ratios) >= 0.97
    for rows in erp.tables.values():
        rng.shuffle(rows)
    assert select_orders(tmp_path / "shuffled") == selected
