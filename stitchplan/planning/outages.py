"""Impact analysis of vendor outages on material supply."""

from pyspark.sql import DataFrame, SparkSession

from stitchplan.allocation.coverage import Allocation, allocate
from stitchplan.functions.expressions import named_exprs
from stitchplan.functions.quantities import total, sum_quantity
from stitchplan.operators.groups import Groups
from stitchplan.operators.joins import join_as_of
from stitchplan.sources.erp import Source, open_erp


def vendor_outage_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compute, for each vendor, the extra shortage if only that vendor stopped delivering.

    The allocation is not recomputed. Removing a vendor lowers a material's total supply, so the
    affected lines are those whose cumulative demand falls between the reduced and the full supply.
    Each line is joined only to the vendors it depends on.
    """
    allocation = allocate(open_erp(spark, source))
    vendor_shares = _rank_vendor_shares(allocation)
    lines = allocation.queue.rows.filter("residual > 0").select(
        "raw_material_id", "serial_number", "residual_through"
    )
    demand = lines.groupBy("raw_material_id").agg(
        *named_exprs(needed="max(residual_through)")
    )
    shortages = (
        vendor_shares.rows.join(demand, "raw_material_id", "left")
        .selectExpr(
            "vendor", "least(coalesce(needed, 0), full_supply) - supply_without AS rise"
        )
        .groupBy("vendor")
        .agg(
            *named_exprs(
                extra_shortage=sum_quantity("rise", "rise > 0"),
                material_count="count_if(rise > 0)",
            )
        )
    )
    affected_counts = (
        join_as_of(
            allocation.queue.holding(lines),
            vendor_shares,
            left_at="residual_through",
            right_at="supply_without",
            tie_break="vendor_rank",
            columns=["vendor_rank", "full_supply"],
            inclusive=False,
        )
        .filter("residual_through <= full_supply")
        .selectExpr(*lines.columns, "explode(sequence(1, vendor_rank)) AS vendor_rank")
        .join(vendor_shares.rows, ["raw_material_id", "vendor_rank"])
        .groupBy("vendor")
        .agg(
            *named_exprs(
                line_count="count(*)", order_count="count(DISTINCT serial_number)"
            )
        )
    )
    return shortages.join(affected_counts, "vendor", "left").fillna(
        0, ["line_count", "order_count"]
    )


def _rank_vendor_shares(allocation: Allocation) -> Groups:
    """Return one row per material and non-null vendor, ranked by supply quantity descending."""
    material_window = "PARTITION BY raw_material_id"
    vendor_shares = (
        allocation.supply.rows.filter("delivery > 0")
        .groupBy("raw_material_id", "vendor")
        .agg(*named_exprs(share="sum(delivery)"))
        .selectExpr(
            "*", f"{total(f'sum(share) OVER ({material_window})')} AS full_supply"
        )
        .filter("vendor IS NOT NULL")
        .selectExpr(
            "*",
            f"{total('full_supply - share')} AS supply_without",
            f"row_number() OVER ({material_window} ORDER BY share DESC, vendor) AS vendor_rank",
        )
    )
    return allocation.supply.holding(vendor_shares).stored()
