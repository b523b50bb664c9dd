"""Allocate stock and supply to order lines and expose line-level views of the result."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stitchplan.allocation.ledger import union_draws, build_ledger, with_draw_summary
from stitchplan.allocation.purchases import (
    FINAL_DRAW_QUANTITY,
    purchase_draws,
    with_last_delivery,
)
from stitchplan.allocation.queue import (
    LINE_COLUMNS,
    group_by_material,
    queued,
    with_stock_allocation,
)
from stitchplan.allocation.status import STOCK_STATUS, with_coverage_status
from stitchplan.allocation.stock import get_lines_covered_by_stock, stock_draws
from stitchplan.extracts.orders import LINE_KEY, ORDER_TABLES, get_order_lines
from stitchplan.extracts.purchases import PURCHASE_TABLES
from stitchplan.extracts.stock import (
    STOCK_TABLES,
    aggregate_stock_by_material,
    get_stock_rows,
)
from stitchplan.extracts.supply import get_open_deliveries, build_supply_queue
from stitchplan.functions.expressions import named_exprs, union_by_name
from stitchplan.functions.quantities import total
from stitchplan.operators.groups import Groups
from stitchplan.session import run_concurrently
from stitchplan.sources.erp import Erp, Source, open_erp
from stitchplan.sources.schemas import SCHEMAS
from stitchplan.storage.scratch import new_scratch_path, stored
from stitchplan.storage.versions import VersionStore

_COVERED_BY_STOCK = "pending > 0 AND residual = 0"

# Columns that are only needed to derive a line's status.
_INTERMEDIATE_COLUMNS = (
    "stock_warehouse_id",
    "queue_no",
    "from_stock",
    "residual",
    "residual_through",
    "has_own_row",
    "reached_at",
    "supplied",
    "purchased",
)


@dataclass(frozen=True)
class StockAllocation:
    """The materialized order line queue and stock rows, both grouped by material."""

    queue: Groups
    stock: Groups

    def stock_draws(self) -> DataFrame:
        """Return the quantity each line draws from each stock row."""
        return stock_draws(self.queue, self.stock)

    def covered_lines(self) -> DataFrame:
        """Return the lines fully covered by stock, with their ``status`` and ``pending_static``."""
        return get_lines_covered_by_stock(self.queue, self.stock).selectExpr(
            *LINE_KEY, "quantity AS pending_static", f"{STOCK_STATUS} AS status"
        )


@dataclass(frozen=True)
class Allocation(StockAllocation):
    """A stock allocation together with the materialized queue of open deliveries."""

    supply: Groups
    as_of: datetime

    def outcomes(self, *supply_columns: str) -> DataFrame:
        """Return each line's status and remaining demand. Skips bin picking, so no Python UDF runs."""
        return with_coverage_status(
            with_last_delivery(self.queue, self.supply, *supply_columns), self.as_of
        )

    def statuses(self) -> DataFrame:
        """Return each line's key, remaining demand, ``status`` and ``status_pn``."""
        other_lines = self.queue.holding(
            self.queue.rows.filter(f"NOT ({_COVERED_BY_STOCK})")
        )
        return union_by_name(
            replace(self, queue=other_lines).outcomes(),
            self.covered_lines().selectExpr(
                "*", "0 AS pending", "'On Hand' AS status_pn"
            ),
        ).selectExpr(*LINE_KEY, "pending", "status", "status_pn")

    def purchased_lines(self, *supply_columns: str) -> DataFrame:
        """Return the lines fulfilled by a delivery, with the ``delivery_balance`` drawn from it."""
        lines = self.outcomes("delivery", *supply_columns).filter("purchased")
        return lines.select("*", *named_exprs(delivery_balance=FINAL_DRAW_QUANTITY))

    def shortages(self) -> DataFrame:
        """Return the distinct (order, material) pairs that have a line with unmet demand."""
        unfulfilled_lines = self.outcomes().filter("pending > 0")
        return unfulfilled_lines.select("serial_number", "raw_material_id").distinct()

    def purchase_draws(
        self, of_line: Sequence[str] = (), of_delivery: Sequence[str] = ()
    ) -> DataFrame:
        """Return each line's draws from deliveries, with the given line and delivery columns."""
        return purchase_draws(self.queue, self.supply, of_line, of_delivery)

    def draws(self) -> DataFrame:
        """Return the union of stock draws and purchase draws."""
        return union_draws(
            self.stock_draws(), self.purchase_draws(of_delivery=["po", "eta"])
        )

    def ledger(self) -> DataFrame:
        """Return all draws, numbered within each line."""
        return build_ledger(self.queue.spread_alike(self.draws(), *LINE_KEY))

    def by_order(self, lines: DataFrame) -> Groups:
        """Group line-level rows by order, using group sizes computed from the queue."""
        return Groups.of(self.queue.rows, "serial_number").holding(lines)

    def for_each_line(self, materials: DataFrame) -> DataFrame:
        """Join every line's key to a lookup table with one row per material."""
        line_keys = self.queue.holding(self.queue.rows.select(*LINE_KEY))
        return line_keys.looked_up(materials, "serial_number", "line_no")

    def looked_up(self, lines: DataFrame, materials: DataFrame) -> DataFrame:
        """Join a per-material lookup table to rows that each represent one queued line."""
        return (
            self.queue.holding(lines)
            .stored()
            .looked_up(materials, "serial_number", "line_no")
        )

    def results(
        self, ledger: DataFrame | None = None, *extra_dfs: DataFrame
    ) -> DataFrame:
        """Return each line with its statuses, sources and log. Pass ``ledger`` if it is materialized.

        Also adds the columns of ``extra_dfs``, which must each have one row per line.
        """
        lines = self.outcomes("po", "unit_price", "vendor", "agent").drop(
            *_INTERMEDIATE_COLUMNS
        )
        draws = self.draws() if ledger is None else ledger
        return with_draw_summary(self.by_order(lines), draws, *extra_dfs).selectExpr(
            "* EXCEPT (status)",
            f"coalesce(status, {STOCK_STATUS}) AS status",
            "unit_price AS unit_cost",
            "vendor AS preferent_vendor",
            "agent AS purchase_agent",
            "supply_warehouse AS stock_warehouse_po",
        )


def materialize_lines(erp: Erp, *extra_columns: str) -> Groups:
    """Materialize the ERP's order lines with the columns the queue needs, plus ``extra_columns``."""
    return group_by_material(
        stored(get_order_lines(erp).selectExpr(*LINE_COLUMNS, *extra_columns))
    )


def materialize_stock(erp: Erp) -> Groups:
    """Materialize the ERP's stock rows."""
    return group_by_material(
        stored(get_stock_rows(erp).drop("ordered", "rejected", "allocated", "forecast"))
    )


def materialize_supply(erp: Erp) -> Groups:
    """Materialize the ERP's queue of open deliveries."""
    return build_supply_queue(get_open_deliveries(erp)).stored()


def materialize_supply_per_run(runs: Sequence[Erp]) -> list[Groups]:
    """Return each run's :func:`materialize_supply`, shared by runs with the same purchases and rules.

    The as-of time only determines whether an open delivery is marked late. That ``status`` column
    is dropped, so runs with different as-of times can also share a supply queue.
    """

    def get_supply_inputs(erp: Erp) -> tuple:
        erp.require(*SCHEMAS)
        rules = erp.rules.to_json() | {"as_of": None}
        return [id(erp[table]) for table in PURCHASE_TABLES], rules

    def materialize_without_status(erp: Erp) -> Groups:
        supply = materialize_supply(erp)
        return supply.holding(supply.rows.drop("status"))

    all_inputs = [get_supply_inputs(erp) for erp in runs]
    first_indices = [all_inputs.index(inputs) for inputs in all_inputs]
    builders = {
        index: partial(materialize_without_status, runs[index])
        for index in first_indices
    }
    supplies = dict(
        zip(builders, run_concurrently(runs[0].spark, *builders.values()), strict=True)
    )
    return [supplies[index] for index in first_indices]


def allocate_stock(erp: Erp, *extra_columns: str) -> StockAllocation:
    """Allocate only stock to the order lines, for jobs that don't depend on purchases."""
    erp.require(*ORDER_TABLES, *STOCK_TABLES)
    lines, stock = run_concurrently(
        erp.spark,
        lambda: materialize_lines(erp, *extra_columns),
        lambda: materialize_stock(erp),
    )
    return StockAllocation(queued(lines, stock.rows).staged(), stock)


def allocate(erp: Erp, *extra_columns: str, supply: Groups | None = None) -> Allocation:
    """Allocate stock and open deliveries to the order lines.

    ``extra_columns`` lists additional order line columns to pass through to the results. Pass the
    ERP's ``supply`` if it is already materialized.
    """
    erp.require(*SCHEMAS)
    stock_allocation, deliveries = run_concurrently(
        erp.spark,
        lambda: allocate_stock(erp, *extra_columns),
        lambda: supply or materialize_supply(erp),
    )
    return Allocation(
        stock_allocation.queue, stock_allocation.stock, deliveries, erp.rules.as_of
    )


def stock_cover(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each open order line's stock coverage across all warehouses, excluding purchases."""
    erp = open_erp(spark, source).require(*ORDER_TABLES, *STOCK_TABLES)
    lines, stock = run_concurrently(
        spark,
        lambda: materialize_lines(erp),
        lambda: stored(aggregate_stock_by_material(get_stock_rows(erp))),
    )
    return with_stock_allocation(
        lines.holding(lines.rows.filter("pending > 0")), stock
    ).selectExpr(
        *LINE_KEY,
        "pending",
        f"{total('demand_through - pending')} AS demand_before",
        "from_stock",
        "residual",
    )


def allocation_ledger(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write and return the ledger of every order line's draws from stock rows and deliveries."""
    ledger = allocate(open_erp(spark, source)).ledger()
    return VersionStore(spark, output or new_scratch_path(spark, "ledger")).write(
        ledger
    )


def coverage_status(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each order line by supply source and timeliness, and report its remaining demand."""
    return allocate(open_erp(spark, source)).statuses()


def coverage_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Return the delivery, vendor, buyer and warehouse to follow up on for each order line."""
    results = allocate(open_erp(spark, source)).results()
    return results.selectExpr(
        *LINE_KEY,
        "inspect",
        "wh",
        "delivery_balance",
        "eta",
        "po",
        "unit_cost",
        "vendor",
        "preferent_vendor",
        "purchase_agent",
        "stock_warehouse_po",
    )


def coverage_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return a human-readable log of each order line's draws."""
    allocation = allocate(open_erp(spark, source))
    lines = allocation.by_order(allocation.queue.rows.select(*LINE_KEY, "pending"))
    return with_draw_summary(lines, allocation.draws()).select(*LINE_KEY, "log")
