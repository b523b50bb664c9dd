"""What-if analysis of the allocation under different stock, supply and demand assumptions."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from stitchplan.allocation.coverage import (
    Allocation,
    materialize_lines,
    materialize_stock,
    materialize_supply,
)
from stitchplan.allocation.queue import queued, queued_without_transfers
from stitchplan.extracts.orders import LINE_KEY
from stitchplan.extracts.purchases import materialize_purchases
from stitchplan.extracts.supply import project_open_deliveries, build_supply_queue
from stitchplan.functions.expressions import union_by_name
from stitchplan.operators.groups import Groups
from stitchplan.reports.orders import status_totals
from stitchplan.rules import FORECAST
from stitchplan.session import run_concurrently
from stitchplan.sources.erp import Source, open_erp
from stitchplan.sources.schemas import SCHEMAS
from stitchplan.storage.scratch import stored


@dataclass(frozen=True)
class Scenario:
    """Stock and supply assumptions for an allocation.

    Attributes:
        inspected_stock: Whether to include stock that is still under inspection.
        transfers: Whether to include stock from other warehouses.
        projection: Whether to include projected deliveries.
        delay_days: Number of days added to every delivery's ETA.
    """

    name: str
    inspected_stock: bool = True
    transfers: bool = True
    projection: bool = True
    delay_days: int = 0


STANDARD_SCENARIOS = (
    Scenario("baseline"),
    Scenario("no_inspect", inspected_stock=False),
    Scenario("no_transfer", transfers=False),
    Scenario("no_projection", projection=False),
    Scenario("late_14", delay_days=14),
)


def scenario_comparison(
    spark: SparkSession,
    source: Source,
    scenarios: Sequence[Scenario] = STANDARD_SCENARIOS,
) -> DataFrame:
    """Compute status totals per scenario, building each distinct queue only once."""
    erp = open_erp(spark, source).require(*SCHEMAS)
    lines, stock, purchases = run_concurrently(
        spark,
        lambda: materialize_lines(erp),
        lambda: materialize_stock(erp),
        lambda: materialize_purchases(erp),
    )

    def build_demand(inspected_stock: bool, transfers: bool) -> Groups:
        usable_stock = (
            stock.rows if inspected_stock else stock.rows.withColumn("inspect", lit(0))
        )
        return (queued if transfers else queued_without_transfers)(
            lines, usable_stock
        ).stored()

    def build_supply(projection: bool) -> Groups:
        rules = erp.rules if projection else replace(erp.rules, min_gap_percent=None)
        return build_supply_queue(project_open_deliveries(purchases, rules)).stored()

    builders = {}
    for scenario in scenarios:
        stock_options = (scenario.inspected_stock, scenario.transfers)
        builders[stock_options] = partial(build_demand, *stock_options)
        builders[scenario.projection] = partial(build_supply, scenario.projection)
    queues = dict(
        zip(builders, run_concurrently(spark, *builders.values()), strict=True)
    )

    def compute_outcomes(scenario: Scenario) -> DataFrame:
        demand_queue = queues[scenario.inspected_stock, scenario.transfers]
        supply_queue = queues[scenario.projection]
        delayed_eta = expr(f"eta + INTERVAL {scenario.delay_days} DAYS")
        delayed_supply = supply_queue.holding(
            supply_queue.rows.withColumn("eta", delayed_eta)
        )
        allocation = Allocation(demand_queue, stock, delayed_supply, erp.rules.as_of)
        return allocation.outcomes().withColumn("scenario", lit(scenario.name))

    return status_totals(
        union_by_name(*map(compute_outcomes, scenarios)), "scenario", "status_pn"
    )


def forecast_release_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return firm order lines whose outcome would change if all forecast orders were released."""
    erp = open_erp(spark, source).require(*SCHEMAS)
    skipped_statuses = tuple(
        status for status in erp.rules.skipped_statuses if status != FORECAST
    )
    all_lines, stock, supply = run_concurrently(
        spark,
        lambda: materialize_lines(erp.with_rules(skipped_statuses=skipped_statuses)),
        lambda: materialize_stock(erp),
        lambda: materialize_supply(erp),
    )
    pending_lines = all_lines.rows.filter("pending > 0")
    forecast_orders = erp["manufacture_orders"].filter(f"status_id = {FORECAST}")
    firm_lines = pending_lines.join(
        forecast_orders,
        pending_lines.serial_number == forecast_orders.manufacture_id,
        "anti",
    )

    def compute_outcomes(lines: DataFrame, prefix: str) -> DataFrame:
        queue = queued(all_lines.holding(lines), stock.rows).stored()
        return (
            Allocation(queue, stock, supply, erp.rules.as_of)
            .outcomes()
            .selectExpr(
                *LINE_KEY,
                f"status_pn AS {prefix}_status_pn",
                f"pending AS {prefix}_pending",
            )
        )

    old_outcomes, new_outcomes = run_concurrently(
        spark,
        lambda: compute_outcomes(stored(firm_lines), "old"),
        lambda: compute_outcomes(pending_lines, "new"),
    )
    return (
        old_outcomes.join(new_outcomes, list(LINE_KEY))
        .filter("old_status_pn <> new_status_pn OR old_pending <> new_pending")
        .selectExpr(
            *LINE_KEY, "old_status_pn", "new_status_pn", "old_pending", "new_pending"
        )
    )
