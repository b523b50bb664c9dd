"""Pick the bins that fulfill each line. This is the only step that runs in Python workers.

Quantities are integers here to avoid rounding errors.
"""

import heapq
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stitchplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Input row types. A fence is a sentinel row that marks where the task's input was truncated in one
# of the two bin orderings (own warehouse or transfer).
BIN, OWN_FENCE, TRANSFER_FENCE, LINE = range(4)

PICKS_SCHEMA = """
    raw_material_id bigint, serial_number bigint, line_no int, prd timestamp_ntz,
    to_warehouse_id bigint, stock_row_id bigint, from_warehouse_id bigint, source string,
    tier string, step_no int, ticks bigint
"""
_LINE_OUTPUT_COLUMNS = [
    "raw_material_id",
    "serial_number",
    "line_no",
    "prd",
    "warehouse_id",
]
_PICK_ARROW_SCHEMA = pa.schema(
    {
        "stock_row_id": pa.int64(),
        "from_warehouse_id": pa.int64(),
        "source": pa.string(),
        "tier": pa.string(),
        "step_no": pa.int32(),
        "ticks": pa.int64(),
    }
)
_INPUT_COLUMNS = (
    "raw_material_id",
    "kind",
    "place",
    "warehouse_id",
    "source",
    "ticks",
    "inspect",
    "steps",
)


@dataclass(slots=True)
class Bin:
    """A stock row and its remaining quantities."""

    row_id: int
    warehouse_id: int | None
    warehouse: str | None
    on_hand: int
    inspect: int
    kind: int = BIN

    def transfer_rank(self) -> tuple:
        """Return the heap key: ``on_hand`` descending, warehouse (nulls last), id, then fences first."""
        is_null = self.warehouse_id is None
        warehouse_id = self.warehouse_id or 0
        return (
            -self.on_hand,
            is_null,
            warehouse_id,
            self.row_id,
            -self.kind,
            id(self),
            self,
        )


class MaterialBins:
    """One material's bins, held in per-warehouse FIFO queues and a priority queue for transfers."""

    def __init__(self):
        self._by_warehouse = defaultdict(deque)
        self._by_fullness = []
        self._halted = False

    def add(self, bin_: Bin) -> None:
        """Add a bin. Bins must be added in id order."""
        if bin_.warehouse_id is not None and bin_.kind != TRANSFER_FENCE:
            self._by_warehouse[bin_.warehouse_id].append(bin_)
        if bin_.kind != OWN_FENCE:
            heapq.heappush(self._by_fullness, bin_.transfer_rank())

    def serve(
        self, warehouse_id: int | None, demand: int
    ) -> Iterator[tuple[Bin, str, int]]:
        """Pick stock for one line. Hitting a fence halts all further picks, leaving demand unmet."""
        local_bins = self._by_warehouse[warehouse_id]
        while demand > 0 and not self._halted:
            bin_, tier_prefix = (
                (local_bins[0], "") if local_bins else (self._fullest(), "transfer_")
            )
            if bin_.kind != BIN:
                self._halted = True
                return
            if bin_.on_hand > 0:
                picked_ticks = min(bin_.on_hand, demand)
                bin_.on_hand -= picked_ticks
                demand -= picked_ticks
                yield bin_, tier_prefix + "onhand", picked_ticks
            if demand > 0 and bin_.inspect > 0:
                picked_ticks = min(bin_.inspect, demand)
                bin_.inspect -= picked_ticks
                demand -= picked_ticks
                yield bin_, tier_prefix + "inspect", picked_ticks
            if demand > 0 and local_bins:
                local_bins.popleft()
            elif demand > 0:
                heapq.heappop(self._by_fullness)

    def _fullest(self) -> Bin:
        """Return the bin with the most on hand. Stock only decreases, so heap keys update lazily."""
        while True:
            entry = self._by_fullness[0]
            if entry[0] == -entry[-1].on_hand:
                return entry[-1]
            heapq.heapreplace(self._by_fullness, entry[-1].transfer_rank())


def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``PICKS_SCHEMA`` batches from rows sorted by material, with bins before lines.

    Lines are streamed batch by batch; only the current material's bins are kept in memory.
    """
    current_material_id, bins = None, MaterialBins()
    for batch in batches:
        line_indices, picks = [], []
        rows = zip(
            *(_values(batch.column(name)) for name in _INPUT_COLUMNS), strict=True
        )
        for index, row in enumerate(rows):
            material_id, kind, row_id, warehouse_id, source, ticks, inspect, step_no = (
                row
            )
            if material_id != current_material_id:
                current_material_id = material_id
                bins = MaterialBins()
            if kind != LINE:
                bins.add(Bin(row_id, warehouse_id, source, ticks, inspect, kind))
                continue
            for bin_, tier, picked_ticks in bins.serve(warehouse_id, ticks):
                step_no += 1
                line_indices.append(index)
                picks.append(
                    (
                        bin_.row_id,
                        bin_.warehouse_id,
                        bin_.warehouse,
                        tier,
                        step_no,
                        picked_ticks,
                    )
                )
        if picks:
            line_batch = batch.select(_LINE_OUTPUT_COLUMNS).take(line_indices)
            pick_batch = pa.record_batch(
                list(zip(*picks, strict=True)), schema=_PICK_ARROW_SCHEMA
            )
            names = [
                *_LINE_OUTPUT_COLUMNS[:-1],
                "to_warehouse_id",
                *_PICK_ARROW_SCHEMA.names,
            ]
            yield pa.record_batch(line_batch.columns + pick_batch.columns, names=names)


def _values(column: pa.Array) -> list:
    """Convert an Arrow array to a list via NumPy. Equivalent to ``to_pylist``, but much faster."""
    if column.null_count and pa.types.is_integer(column.type):
        return np.ma.array(
            column.fill_null(0), mask=np.asarray(column.is_null())
        ).tolist()
    return np.asarray(column).tolist()
