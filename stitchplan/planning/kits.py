"""All-or-nothing material allocation, so that stock isn't tied up in partially supplied orders."""

from pyspark.sql import DataFrame, SparkSession

from stitchplan.extracts.lookups import with_order
from stitchplan.extracts.orders import ORDER_TABLES, get_unnumbered_lines
from stitchplan.extracts.stock import (
    STOCK_TABLES,
    aggregate_stock_by_material,
    get_stock_rows,
)
from stitchplan.extracts.supply import get_open_deliveries, build_supply_queue
from stitchplan.functions.expressions import named_exprs, union_by_name
from stitchplan.functions.quantities import total, sum_quantity
from stitchplan.operators.admission import find_rejected_claimants
from stitchplan.operators.exchanges import find_rejected_after_exchanges
from stitchplan.operators.groups import Groups
from stitchplan.sources.erp import Erp, Source, open_erp
from stitchplan.sources.schemas import SCHEMAS
from stitchplan.storage.scratch import stored


def full_kit_release(spark: SparkSession, source: Source) -> DataFrame:
    """Flag orders that stock alone can cover, by need date, and report what the rest are missing."""
    erp = open_erp(spark, source).require(*ORDER_TABLES, *STOCK_TABLES)
    stock = aggregate_stock_by_material(get_stock_rows(erp)).selectExpr(
        "raw_material_id", "stock AS capacity"
    )
    claims = _build_claims(erp, stock).selectExpr(
        "*", "struct(prd IS NULL, prd, claimant) AS turn"
    )
    return (
        Groups.of(claims, "resource")
        .holding(_with_admitted_flag(claims, find_rejected_claimants(claims)))
        .scan("turn")
        .running(taken="sum(IF(admitted, amount, 0))")
        .derive(missing="NOT admitted AND amount > capacity - taken")
        .rows.groupBy(*named_exprs(serial_number="claimant", released="admitted"))
        .agg(
            *named_exprs(
                missing_materials="count_if(missing)",
                first_missing_id="min(IF(missing, resource, NULL))",
            )
        )
    )


def best_order_mix(
    spark: SparkSession, source: Source, max_passes: int = 4
) -> DataFrame:
    """Select orders to supply in full, maximizing the pieces made from stock and open purchases.

    This is a multidimensional knapsack problem, too large to solve exactly. As a heuristic, each
    material gets a price in pieces that rises with how oversubscribed it is, and orders are
    admitted greedily by ``scarcity_cost`` per piece. Then, for up to ``max_passes`` passes,
    rejected orders replace selected orders that together produce fewer pieces.

    The ``selected`` orders always fit within capacity, and no other order can be added. Returns one
    row per order that needs material. The cost is null for orders that produce no pieces or exceed
    capacity on their own.
    """
    erp = open_erp(spark, source).require(*SCHEMAS)
    claims = _build_claims(erp, _compute_supply_capacity(erp), "make")
    infeasible_orders = claims.filter("amount > capacity").select("claimant").distinct()
    feasible_claims = stored(
        claims.filter("make > 0")
        .join(infeasible_orders, "claimant", "anti")
        .selectExpr(
            "*", "CAST(double(amount) / double(capacity) AS decimal(18,15)) AS share"
        )
    )
    # Decimal sums are independent of row order, which keeps the selection deterministic.
    price_expr = "double(sum(make)) / greatest(sum(share), 1) * (1 - 1D / greatest(sum(share), 1))"
    prices = stored(
        feasible_claims.groupBy("resource").agg(*named_exprs(price=price_expr))
    )
    costs = stored(
        feasible_claims.join(prices, "resource")
        .groupBy("claimant")
        .agg(
            *named_exprs(
                scarcity_cost="double(sum(CAST(price * share / make AS decimal(28,12))))"
            )
        )
    )
    ranked_claims = feasible_claims.join(costs, "claimant").selectExpr(
        "claimant",
        "resource",
        "amount",
        "capacity",
        "make AS value",
        "struct(scarcity_cost, -make, claimant) AS turn",
    )
    orders = claims.groupBy("claimant", "make").agg(
        *named_exprs(material_count="count(*)")
    )
    return (
        _with_admitted_flag(
            orders, find_rejected_after_exchanges(stored(ranked_claims), max_passes)
        )
        .join(costs, "claimant", "left")
        .selectExpr(
            "claimant AS serial_number",
            "make AS pieces",
            "material_count",
            "scarcity_cost",
            "admitted AND scarcity_cost IS NOT NULL AS selected",
        )
    )


def _build_claims(erp: Erp, capacities: DataFrame, *order_columns: str) -> DataFrame:
    """Materialize the demand per order and material as claims on the material's ``capacity``."""
    demand = (
        get_unnumbered_lines(erp)
        .filter("pending > 0")
        .groupBy("serial_number", "raw_material_id", "prd")
        .agg(*named_exprs(amount=sum_quantity("pending")))
    )
    if order_columns:
        demand = with_order(demand, erp, *order_columns)
    return stored(
        demand.join(stored(capacities), "raw_material_id", "left").selectExpr(
            "serial_number AS claimant",
            "raw_material_id AS resource",
            "amount",
            f"{total('coalesce(capacity, 0)')} AS capacity",
            "prd",
            *order_columns,
        )
    )


def _compute_supply_capacity(erp: Erp) -> DataFrame:
    """Compute the maximum demand each material can cover, accounting for negative deliveries."""
    return (
        union_by_name(
            aggregate_stock_by_material(get_stock_rows(erp)).select(
                "raw_material_id", "stock"
            ),
            build_supply_queue(get_open_deliveries(erp)).rows.select(
                "raw_material_id", "supplied"
            ),
        )
        .groupBy("raw_material_id")
        .agg(
            *named_exprs(
                capacity="greatest(max(stock), 0) + greatest(max(supplied), 0)"
            )
        )
    )


def _with_admitted_flag(df: DataFrame, rejected_claimants: DataFrame) -> DataFrame:
    rejected_flags = rejected_claimants.selectExpr("claimant", "false AS admitted")
    return df.join(rejected_flags, "claimant", "left").fillna(True, "admitted")
