"""Promise dates for forecast orders that leave the supply of firm orders unaffected."""

from pyspark.sql import DataFrame, SparkSession

from stitchplan.allocation.queue import group_by_material
from stitchplan.extracts.orders import get_unnumbered_lines
from stitchplan.functions.dates import day
from stitchplan.functions.expressions import literal, named_exprs
from stitchplan.functions.quantities import sum_quantity
from stitchplan.inventory.timeline import MIN_FUTURE_BALANCE, compute_period_balances
from stitchplan.operators.joins import join_as_of
from stitchplan.purchasing.receipts import with_lead_times
from stitchplan.rules import FORECAST
from stitchplan.session import run_concurrently
from stitchplan.sources.erp import Erp, Source, open_erp
from stitchplan.sources.schemas import RECEIPTS, SCHEMAS
from stitchplan.storage.scratch import stored


def forecast_order_promise(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the earliest date on which each forecast order could have all its material.

    Orders are evaluated independently. A material is available from the day its projected balance
    stays at or above the required quantity. It is purchased instead if there is no such day, or if
    the default vendor would deliver sooner.
    """
    erp = open_erp(spark, source).require(*SCHEMAS, RECEIPTS)
    demand, surplus = run_concurrently(
        spark,
        lambda: group_by_material(_get_forecast_demand(erp)),
        lambda: group_by_material(_compute_surplus_supply(erp)),
    )
    purchase_eta_expr = (
        f"date_add({literal(erp.rules.as_of.date())}, int(ceil(lead_mean)))"
    )
    return (
        join_as_of(
            demand,
            surplus,
            left_at="-need",
            right_at="-spare",
            tie_break="-unix_date(free_day)",
            columns=["free_day"],
            inclusive=True,
        )
        .selectExpr("*", f"least(free_day, {purchase_eta_expr}) AS ready_day")
        .groupBy("serial_number", "prd")
        .agg(
            *named_exprs(
                promise_day="max(ready_day)",
                limiting_material_id="max_by(raw_material_id, (ready_day, ~raw_material_id))",
                buy_count="count_if(ready_day IS DISTINCT FROM free_day)",
            )
        )
        .selectExpr(
            "* EXCEPT (prd)",
            f"datediff(greatest(promise_day, {day('prd')}), {day('prd')}) AS delay_days",
        )
    )


def _get_forecast_demand(erp: Erp) -> DataFrame:
    orders = erp["manufacture_orders"].filter(f"status_id = {FORECAST}")
    demand = (
        get_unnumbered_lines(
            erp.with_tables(manufacture_orders=orders).with_rules(skipped_statuses=())
        )
        .filter("pending > 0")
        .groupBy("serial_number", "prd", "raw_material_id")
        .agg(*named_exprs(need=sum_quantity("pending")))
    )
    return stored(with_lead_times(demand, erp))


def _compute_surplus_supply(erp: Erp) -> DataFrame:
    daily_balances = compute_period_balances(erp, day)
    surplus = daily_balances.selectExpr(
        "raw_material_id", "period AS free_day", f"{MIN_FUTURE_BALANCE} AS spare"
    )
    return stored(surplus.filter("spare > 0"))
