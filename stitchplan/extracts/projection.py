"""Projected deliveries for open purchase quantities that the buyer has not scheduled.

Gaps are computed per material and purchase order number, so orders with the same number share a
schedule.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stitchplan.extracts.purchases import (
    LISTING_ORDER,
    PURCHASE_TABLES,
    with_row_numbers,
    materialize_purchases,
)
from stitchplan.functions.expressions import named_exprs
from stitchplan.functions.quantities import quantity, total, sum_quantity
from stitchplan.operators.groups import Groups
from stitchplan.rules import Rules
from stitchplan.sources.erp import Source, open_erp

_PROJECTED_SUFFIX = " (Simulation)"


def po_schedule_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the gaps between open purchase quantities and outstanding scheduled deliveries."""
    erp = open_erp(spark, source).require(*PURCHASE_TABLES)
    return _compute_schedule_gaps(
        materialize_purchases(erp).within("po"), LISTING_ORDER, erp.rules
    ).selectExpr(
        "raw_material_id",
        "po",
        "CAST(gap_no AS int) AS gap_no",
        "open_quantity",
        "ordered",
        "eta_po",
        "scheduled",
        "gap",
        "qualifies",
    )


def po_schedule_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Return all purchase rows after projecting deliveries for unscheduled open quantities."""
    erp = open_erp(spark, source).require(*PURCHASE_TABLES)
    purchases = with_row_numbers(materialize_purchases(erp))
    return projected(purchases, erp.rules, listing=["row_no"]).rows.selectExpr(
        "raw_material_id", "row_no", "action", "after.*"
    )


def projected(
    purchases: Groups, rules: Rules, listing: Sequence[str] = LISTING_ORDER
) -> Groups:
    """Add ``action`` and an ``after`` struct with the projected po, delivery, eta and status.

    A row with a zero delivery quantity is a free ``slot``. The n-th qualifying gap is assigned to
    the n-th slot, which is marked ``filled``. If there are more gaps than slots, the last gap
    replaces all other deliveries in the group, which are marked ``overwritten``. The remaining
    rows are marked ``kept``. Projected deliveries use stock units and the order's promised date.
    """
    if rules.min_gap_percent is None:
        return purchases.holding(
            purchases.rows.selectExpr(
                "*",
                "0 AS slot",
                "'kept' AS action",
                "struct(po, delivery, eta, status) AS after",
            )
        )
    by_po = purchases.within("po")
    assigned_gaps = (
        _compute_schedule_gaps(by_po, listing, rules)
        .filter("qualifies AND (turn <= slots OR turn = turns)")
        .selectExpr(
            "raw_material_id",
            "po",
            "IF(turn <= slots, turn, 0) AS slot",
            f"{quantity('gap')} AS gap",
            "eta_po AS gap_eta",
        )
    )
    action_expr = "CASE WHEN gap IS NULL THEN 'kept' WHEN slot > 0 THEN 'filled' ELSE 'overwritten' END"
    after_expr = f"""
        struct(
            IF(action = 'filled', concat(po, '{_PROJECTED_SUFFIX}'), po) AS po,
            IF(action = 'kept', delivery, {quantity("gap * conversion_factor")}) AS delivery,
            IF(action = 'kept', eta, gap_eta) AS eta,
            IF(action = 'kept', status, 'OnTime') AS status
        )
    """
    return purchases.holding(
        by_po.scan(*listing)
        .running(slots_so_far="count_if(delivery = 0)")
        .derive(slot="IF(delivery = 0, slots_so_far, 0)")
        .rows.join(assigned_gaps, ["raw_material_id", "po", "slot"], "left")
        .withColumn("action", expr(action_expr))
        .withColumn("after", expr(after_expr))
        .drop("slots_so_far", "gap", "gap_eta")
    )


def _compute_schedule_gaps(
    by_po: Groups, listing: Sequence[str], rules: Rules
) -> DataFrame:
    """Compute the schedule gap for each distinct open quantity.

    Each open quantity is compared with all outstanding deliveries in its group, including those of
    other purchase lines. ``turn`` numbers the qualifying gaps and ``turns`` is their count.
    """
    quantities = by_po.rows.groupBy(
        *by_po.keys, "open_quantity", "ordered", "eta_po"
    ).agg(
        *named_exprs(
            first_listed=f"min(struct({', '.join(listing)}))",
            outstanding=sum_quantity(
                "delivery", "delivery > 0 AND status <> 'Complete'"
            ),
            free_rows="count_if(delivery = 0)",
        )
    )
    min_percent = rules.min_gap_percent
    meets_threshold = (
        "false" if min_percent is None else f"gap * 100 >= ordered * {min_percent}"
    )
    return (
        by_po.holding(quantities)
        .scan("first_listed")
        .totals(all_outstanding="sum(outstanding)", slots="sum(free_rows)")
        .derive(
            scheduled=total("all_outstanding"),
            gap=total("open_quantity - all_outstanding"),
        )
        .derive(qualifies=f"open_quantity > 0 AND gap > 0 AND {meets_threshold}")
        .running(gap_no="count_if(open_quantity > 0)", turn="count_if(qualifies)")
        .totals(turns="count_if(qualifies)")
        .rows.filter("open_quantity > 0")
    )
