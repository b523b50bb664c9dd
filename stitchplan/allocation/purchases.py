"""Match demand not covered by stock to open deliveries of the same material.

Lines and deliveries are intervals of cumulative quantity per material. A line's interval ends at
``residual_through``; a delivery's runs from ``reached_at`` to ``supplied``. A single sorted pass
therefore joins them, and the output has no more rows than both inputs combined.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stitchplan.functions.expressions import union_by_name
from stitchplan.functions.quantities import quantity, total
from stitchplan.operators.groups import Groups
from stitchplan.operators.joins import join_as_of

# Quantity drawn from a line's final delivery: its full residual if that was already partly consumed.
FINAL_DRAW_QUANTITY = quantity(
    "IF(residual_through - residual > reached_at, residual, residual_through - supplied + delivery)"
)


def with_last_delivery(
    queue: Groups, supply: Groups, *supply_columns: str
) -> DataFrame:
    """As-of join each queued line to the last delivery that its cumulative demand reaches.

    This is the delivery that fulfills the line or, if none does, the material's last delivery. Adds
    its ``reached_at``, ``supplied``, ``eta``, ``supply_warehouse`` and any ``supply_columns``.
    These are null for lines without a residual and for materials without supply.
    """
    matched = join_as_of(
        queue.holding(queue.rows.filter("residual > 0")),
        supply,
        left_at="residual_through",
        right_at="reached_at",
        tie_break="supply_no",
        columns=("reached_at", "supplied", "eta", "supply_warehouse", *supply_columns),
        inclusive=False,
    )
    return union_by_name(matched, queue.rows.filter("residual = 0"))


def purchase_draws(
    queue: Groups, supply: Groups, of_line: Sequence[str], of_delivery: Sequence[str]
) -> DataFrame:
    """Return each positive ``quantity`` a line draws from a delivery, with the given columns of both.

    Every draw begins at the start of an interval. At a delivery's start, it goes to the currently
    open line. At a line's start, it comes from the remainder of the currently open delivery.
    """
    of_line, of_delivery = ("serial_number", "line_no", *of_line), (
        "supply_no",
        *of_delivery,
    )
    start_expr = total("residual_through - residual")
    line_starts = queue.rows.filter("residual > 0").selectExpr(
        "raw_material_id",
        f"{start_expr} AS position",
        "0L AS supply_no",
        f"{start_expr} AS drawn_from",
        f"struct(residual_through, {', '.join(of_line)}) AS line",
    )
    delivery_starts = supply.rows.filter("delivery > 0").selectExpr(
        "raw_material_id",
        "reached_at AS position",
        "supply_no",
        f"{total('supplied - delivery')} AS drawn_from",
        f"struct({', '.join(of_delivery)}, supplied) AS delivery",
    )
    overlap_expr = (
        "least(open_line.residual_through, open_delivery.supplied) - drawn_from"
    )
    return (
        queue.holding(line_starts)
        .union(supply.holding(delivery_starts))
        .spread_scan("position", "supply_no")
        .running(open_line="max(line)", open_delivery="max(delivery)")
        .rows.filter(
            "open_line.residual_through > position AND open_delivery.supplied > drawn_from"
        )
        .selectExpr(
            "raw_material_id",
            *(f"open_line.{column}" for column in of_line),
            *(f"open_delivery.{column}" for column in of_delivery),
            f"{quantity(overlap_expr)} AS quantity",
        )
    )
