"""Projected inventory balance per material over time.

Movements are aggregated by day or week before any window function runs, so the size of a material's
window partition is bounded by the number of periods, regardless of how many lines it has.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stitchplan.extracts.orders import by_order, get_unnumbered_lines
from stitchplan.extracts.stock import AVAILABLE, get_stock_rows
from stitchplan.extracts.supply import get_open_deliveries
from stitchplan.functions.dates import day, week_start
from stitchplan.functions.expressions import literal, named_exprs, union_by_name
from stitchplan.functions.quantities import total, sum_quantity
from stitchplan.sources.erp import Erp, Source, open_erp
from stitchplan.sources.schemas import SCHEMAS

_PERIOD_WINDOW = "PARTITION BY raw_material_id ORDER BY period"

# The quantity that can be consumed in a period without making that or any later balance negative.
MIN_FUTURE_BALANCE = (
    f"min(balance) OVER ({_PERIOD_WINDOW} DESC ROWS UNBOUNDED PRECEDING)"
)


def available_to_promise(spark: SparkSession, source: Source) -> DataFrame:
    """Return weekly balances and the quantity available to promise without shorting later orders."""
    return compute_period_balances(open_erp(spark, source), week_start).selectExpr(
        "raw_material_id",
        "period AS week_start",
        "inflow",
        "outflow",
        "balance",
        f"greatest({MIN_FUTURE_BALANCE}, 0) AS promisable",
    )


def stockout_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run of negative-balance days with its start, recovery day and peak deficit."""
    prior_non_negative_days = f"""
        count_if(balance >= 0) OVER ({_PERIOD_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    """
    return (
        compute_period_balances(open_erp(spark, source), day)
        .selectExpr("*", f"{prior_non_negative_days} AS spell")
        .groupBy("raw_material_id", "spell")
        .agg(
            *named_exprs(
                start_day="min(period)",
                recovery_day="max(IF(balance >= 0, period, NULL))",
                peak_deficit="-min(balance)",
                peak_day="min(struct(balance, period)).period",
            )
        )
        .filter("peak_deficit > 0")
        .drop("spell")
    )


def compute_period_balances(
    erp: Erp, truncate_to_period: Callable[[str], str]
) -> DataFrame:
    """Compute each material's closing ``balance`` for every ``period`` in which it has movements.

    Stock and overdue movements are assigned to the as-of date. Undated movements are excluded.
    """
    erp.require(*SCHEMAS)
    as_of = literal(erp.rules.as_of)
    movements = union_by_name(
        get_stock_rows(erp).selectExpr(
            "raw_material_id", f"{as_of} AS due", f"{AVAILABLE} AS inflow"
        ),
        get_open_deliveries(erp).rows.selectExpr(
            "raw_material_id", "eta AS due", "delivery AS inflow"
        ),
        get_unnumbered_lines(erp)
        .filter("pending > 0")
        .selectExpr("raw_material_id", "prd AS due", "pending AS outflow"),
    )
    running_balance = (
        f"sum(inflow - outflow) OVER ({_PERIOD_WINDOW} ROWS UNBOUNDED PRECEDING)"
    )
    period_totals = (
        movements.filter("due IS NOT NULL")
        .groupBy(
            "raw_material_id",
            *named_exprs(period=truncate_to_period(f"greatest(due, {as_of})")),
        )
        .agg(
            *named_exprs(inflow=sum_quantity("inflow"), outflow=sum_quantity("outflow"))
        )
    )
    period_totals = erp.measured("raw_allocations", by_order).spread_alike(
        period_totals, "raw_material_id"
    )
    return period_totals.selectExpr("*", f"{total(running_balance)} AS balance")
