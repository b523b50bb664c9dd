"""Allocate scarce materials among customers by max-min fairness instead of by date."""

from pyspark.sql import DataFrame, SparkSession

from stitchplan.extracts.lookups import with_order
from stitchplan.extracts.orders import get_unnumbered_lines
from stitchplan.extracts.stock import AVAILABLE, get_stock_rows
from stitchplan.extracts.supply import get_open_deliveries
from stitchplan.functions.expressions import named_exprs, union_by_name
from stitchplan.functions.quantities import sum_quantity
from stitchplan.sources.erp import Source, open_erp
from stitchplan.sources.schemas import SCHEMAS


def fair_share_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Return per-customer allocations of each material whose demand exceeds stock and purchases.

    Each customer receives their demand up to a common cap that exhausts the supply (water-filling).
    Filling the smallest demands and splitting the remainder evenly gives a candidate cap at each
    cutoff, and the highest candidate is the final cap. Window partitions have one row per customer.
    """
    erp = open_erp(spark, source).require(*SCHEMAS)
    supply = (
        union_by_name(
            get_stock_rows(erp).selectExpr("raw_material_id", f"{AVAILABLE} AS amount"),
            get_open_deliveries(erp).rows.selectExpr(
                "raw_material_id", "delivery AS amount"
            ),
        )
        .groupBy("raw_material_id")
        .agg(*named_exprs(available=sum_quantity("amount", "amount > 0")))
    )
    material_window = "PARTITION BY raw_material_id"
    running_window = (
        f"{material_window} ORDER BY demand, customer ROWS UNBOUNDED PRECEDING"
    )
    return (
        with_order(get_unnumbered_lines(erp).filter("pending > 0"), erp, "customer")
        .groupBy("raw_material_id", "customer")
        .agg(*named_exprs(demand=sum_quantity("pending")))
        .join(supply, "raw_material_id", "left")
        .selectExpr("*", "coalesce(available, 0) AS supply")
        .selectExpr(
            "*",
            f"supply + demand - sum(demand) OVER ({running_window}) AS rest",
            f"count(*) OVER ({material_window}) + 1 - count(*) OVER ({running_window}) AS sharers",
            f"sum(demand) OVER ({material_window}) AS all_demand",
        )
        .filter("all_demand > supply")
        .selectExpr(
            "raw_material_id",
            "customer",
            "demand",
            f"least(double(demand), max(double(rest) / sharers) OVER ({material_window})) AS granted",
        )
    )
