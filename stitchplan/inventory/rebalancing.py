"""Plan the minimum transfer quantity to cover deficits after each warehouse uses its own stock."""

from pyspark.sql import DataFrame, SparkSession

from stitchplan.extracts.orders import ORDER_TABLES, get_unnumbered_lines
from stitchplan.extracts.stock import AVAILABLE, STOCK_TABLES, get_stock_rows
from stitchplan.functions.expressions import named_exprs
from stitchplan.functions.quantities import total, sum_quantity
from stitchplan.sources.erp import Erp, Source, open_erp


def stock_rebalancing(spark: SparkSession, source: Source) -> DataFrame:
    """Return each material's transfers from warehouses with a surplus to those with a deficit.

    Surpluses and deficits are each converted to cumulative quantity intervals, largest first, and
    every overlap becomes a transfer. This yields fewer transfers than warehouses involved. The
    window partitions and the transfer list hold at most one entry per warehouse.
    """
    erp = open_erp(spark, source).require(*ORDER_TABLES, *STOCK_TABLES)
    balance_sign_window = """
        PARTITION BY raw_material_id, balance > 0
        ORDER BY abs(balance) DESC, warehouse_id ROWS UNBOUNDED PRECEDING
    """
    interval_window = (
        "PARTITION BY raw_material_id ORDER BY start, balance ROWS UNBOUNDED PRECEDING"
    )
    transfer_expr = """
        struct(sender.warehouse_id AS from_warehouse_id, taker.warehouse_id AS to_warehouse_id,
               quantity)
    """
    return (
        _compute_warehouse_balances(erp)
        .repartition("raw_material_id")
        .selectExpr(
            "*", f"{total(f'sum(abs(balance)) OVER ({balance_sign_window})')} AS stop"
        )
        .selectExpr("*", "stop - abs(balance) AS start")
        .selectExpr(
            "*",
            f"max(IF(balance > 0, struct(stop, warehouse_id), NULL)) OVER ({interval_window}) AS sender",
            f"max(IF(balance < 0, struct(stop, warehouse_id), NULL)) OVER ({interval_window}) AS taker",
        )
        .selectExpr(
            "*",
            "sender.stop > start AND taker.stop > start AS overlap",
            f"{total('least(sender.stop, taker.stop) - start')} AS quantity",
        )
        .groupBy("raw_material_id")
        .agg(
            *named_exprs(
                surplus=sum_quantity("balance", "balance > 0"),
                deficit=sum_quantity("-balance", "balance < 0"),
                moved=sum_quantity("quantity", "overlap"),
                moves=f"sort_array(collect_list(IF(overlap, {transfer_expr}, NULL)))",
            )
        )
        .filter("moved > 0")
    )


def _compute_warehouse_balances(erp: Erp) -> DataFrame:
    stock = get_stock_rows(erp).selectExpr(
        "raw_material_id", "warehouse_id", f"{AVAILABLE} AS amount"
    )
    demand = (
        get_unnumbered_lines(erp)
        .filter("pending > 0")
        .selectExpr(
            "raw_material_id",
            "stock_warehouse_id AS warehouse_id",
            "-pending AS amount",
        )
    )
    return (
        stock.unionByName(demand)
        .filter("warehouse_id IS NOT NULL")
        .groupBy("raw_material_id", "warehouse_id")
        .agg(*named_exprs(balance=sum_quantity("amount")))
        .filter("balance <> 0")
    )
