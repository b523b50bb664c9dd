"""Classify each order line by its supply source and whether that supply arrives on time.

``status_pn`` is the high-level category that reports group by; ``status`` is more detailed:

=================  ====================================================================
status_pn          status
=================  ====================================================================
On Hand            Cover, Cover (Transfer)
On Track           Cover with PO, Cover with PO not received (the delivery is overdue)
Late               Out of ETA
Material Needed    Pending (not covered), Pending - Less than pieces (partly covered)
Pending            Pending (a purchase covers it, but a date is missing)
Complete           Complete
Overconsumption    Overconsumption
=================  ====================================================================

`` TW`` is appended if the fulfilling delivery goes to another warehouse and has to be transferred.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from stitchplan.functions.expressions import literal
from stitchplan.functions.quantities import quantity

# The first line that cannot be fulfilled consumes all remaining supply, including negative deliveries.
_REMAINING_DEMAND = """
    CASE
        WHEN pending_static <= 0 THEN pending_static
        WHEN purchased THEN 0
        WHEN residual_through - residual <= greatest(reached_at, supplied)
            THEN residual_through - supplied
        ELSE residual
    END
"""

# If either date is null, the purchase is ignored and the line keeps its stock-based status.
_STATUS_PN = """
    CASE
        WHEN pending_static < 0 THEN 'Overconsumption'
        WHEN pending_static = 0 THEN 'Complete'
        WHEN residual = 0 THEN 'On Hand'
        WHEN NOT purchased THEN 'Material Needed'
        WHEN prd < eta THEN 'Late'
        WHEN prd >= eta THEN 'On Track'
        WHEN has_own_row THEN 'Material Needed'
        ELSE 'Pending'
    END
"""

_STATUS = """
    CASE status_pn
        WHEN 'On Hand' THEN NULL
        WHEN 'Late' THEN 'Out of ETA'
        WHEN 'On Track' THEN IF(eta >= {as_of}, 'Cover with PO', 'Cover with PO not received')
        WHEN 'Material Needed'
            THEN IF(pending = pending_static, 'Pending', 'Pending - Less than pieces')
        ELSE status_pn
    END || IF(purchased AND (warehouse = supply_warehouse) IS NOT TRUE, ' TW', '')
"""

STOCK_STATUS = "IF(transferred, 'Cover (Transfer)', 'Cover')"


def with_coverage_status(matched_lines: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``status_pn`` and ``status`` to lines already joined to their last delivery.

    ``pending`` becomes the remaining demand, and ``pending_static`` keeps the original demand.
    ``status`` stays null for lines covered by stock, because their ``STOCK_STATUS`` depends on bin
    picking, which most jobs skip.
    """
    return (
        matched_lines.selectExpr(
            "* EXCEPT (pending)",
            "pending AS pending_static",
            "(residual_through <= supplied) IS TRUE AS purchased",
        )
        .selectExpr(
            "*",
            f"{quantity(_REMAINING_DEMAND)} AS pending",
            f"{_STATUS_PN} AS status_pn",
        )
        .selectExpr("*", f"{_STATUS.format(as_of=literal(as_of))} AS status")
    )
