"""Reference planning implementations that process lines and orders sequentially."""

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple


class AllocationOutcome(NamedTuple):
    pending: Decimal
    status_pn: str
    eta: datetime | None
    draws: list[tuple]


def line_key(line: dict) -> tuple:
    return line["serial_number"], line["raw_material_id"], line["line_no"]


def reference_allocation(
    lines, stock, supply, allow_transfers: bool = True
) -> dict[tuple, AllocationOutcome]:
    """Allocate stock and deliveries to each line in priority order, without mutating the inputs."""
    bins = defaultdict(list)
    deliveries = defaultdict(list)
    for row in sorted(stock, key=lambda row: row["stock_row_id"]):
        bins[row["raw_material_id"]].append(dict(row))
    for row in sorted(supply, key=lambda row: row["supply_no"]):
        deliveries[row["raw_material_id"]].append(dict(row))
    sorted_lines = sorted(
        lines, key=lambda line: (line["prd"] or datetime.max, line_key(line))
    )
    return {
        line_key(line): _allocate_line(
            line,
            bins[line["raw_material_id"]],
            deliveries[line["raw_material_id"]],
            allow_transfers,
        )
        for line in sorted_lines
    }


def _allocate_line(
    line: dict, bins: list[dict], deliveries: list[dict], allow_transfers: bool
) -> AllocationOutcome:
    pending = line["pending"]
    if pending <= 0:
        return AllocationOutcome(
            pending, "Complete" if pending == 0 else "Overconsumption", None, []
        )
    warehouse_id = line["stock_warehouse_id"]
    local_bins = [
        row
        for row in bins
        if warehouse_id is not None and row["warehouse_id"] == warehouse_id
    ]
    transfer_bins = sorted(
        (row for row in bins if allow_transfers and row not in local_bins),
        key=lambda row: (
            -row["on_hand"],
            row["warehouse_id"] is None,
            row["warehouse_id"] or 0,
        ),
    )
    sources = [
        (row, quantity_col, prefix + quantity_col.replace("_", ""), row["stock_row_id"])
        for prefix, rows in (("", local_bins), ("transfer_", transfer_bins))
        for row in rows
        for quantity_col in ("on_hand", "inspect")
        if row[quantity_col] > 0
    ] + [(row, "delivery", "po", row["supply_no"]) for row in deliveries]
    allocations = []
    for row, quantity_col, tier, source_id in sources:
        allocated = min(row[quantity_col], pending)
        row[quantity_col] -= allocated
        pending -= allocated
        allocations += [(tier, source_id, allocated)] * (allocated > 0)
        if pending == 0:
            return AllocationOutcome(
                pending,
                _verdict(line, row, bool(local_bins)),
                row.get("eta"),
                allocations,
            )
    return AllocationOutcome(pending, "Material Needed", None, allocations)


def _verdict(line: dict, last_source: dict, has_local_bin: bool) -> str:
    if "eta" not in last_source:
        return "On Hand"
    if line["prd"] and last_source["eta"]:
        return "Late" if line["prd"] < last_source["eta"] else "On Track"
    return "Material Needed" if has_local_bin else "Pending"


def reference_admission(
    ordered_demands: dict[int, dict], capacity: dict
) -> dict[int, list]:
    """Return the resources each claimant lacks, in order. Only those lacking none use capacity."""
    remaining, shortages = Counter(capacity), {}
    for claimant, demand in ordered_demands.items():
        shortages[claimant] = [
            resource for resource in demand if demand[resource] > remaining[resource]
        ]
        if not shortages[claimant]:
            remaining.subtract(demand)
    return shortages


def reference_components(edges) -> set[frozenset]:
    """Return the connected components of a graph as sets of nodes."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())
