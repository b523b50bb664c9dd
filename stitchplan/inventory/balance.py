"""Compare each material's demand with its stock and incoming supply."""

from pyspark.sql import DataFrame, SparkSession

from stitchplan.allocation.coverage import allocate
from stitchplan.extracts.lookups import with_material
from stitchplan.extracts.orders import get_unnumbered_lines
from stitchplan.extracts.stock import AVAILABLE, get_stock_rows
from stitchplan.extracts.supply import get_open_deliveries, build_supply_queue
from stitchplan.functions.expressions import named_exprs, union_by_name
from stitchplan.functions.quantities import total, sum_quantity
from stitchplan.sources.erp import Erp, Source, open_erp
from stitchplan.sources.schemas import SCHEMAS
from stitchplan.storage.scratch import stored


def material_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each material's demand, stock, incoming supply, shortage and first shortage date."""
    erp = open_erp(spark, source)
    allocation = allocate(erp)
    first_shortage_dates = (
        allocation.outcomes()
        .filter("pending > 0")
        .groupBy("raw_material_id")
        .agg(*named_exprs(first_short_prd="min(prd)"))
    )
    totals = _aggregate_totals(
        allocation.queue.rows, allocation.stock.rows, allocation.supply.rows
    )
    return (
        with_material(totals, erp, "part_number")
        .join(first_shortage_dates, "raw_material_id", "left")
        .selectExpr(
            "raw_material_id",
            "part_number",
            "demand",
            "stock",
            "incoming",
            "shortage",
            f"{total('stock + incoming - demand')} AS net",
            "first_short_prd",
        )
    )


def compute_material_totals(erp: Erp) -> DataFrame:
    """Compute each material's ``demand``, ``stock``, ``incoming`` and ``shortage``.

    Only aggregates are needed, so the order lines are neither numbered nor sorted.
    """
    erp.require(*SCHEMAS)
    return _aggregate_totals(
        get_unnumbered_lines(erp),
        get_stock_rows(erp),
        build_supply_queue(get_open_deliveries(erp)).rows,
    )


def color_substitutes(spark: SparkSession, source: Source, top_n: int = 3) -> DataFrame:
    """For each shortage, return the top substitutes in the component's other colors by surplus.

    A material excludes only its own color. Keeping the ``top_n`` candidates per color, then twice
    that many per component, therefore bounds the join fan-out without changing the result.
    """
    erp = open_erp(spark, source)
    totals = stored(
        with_material(compute_material_totals(erp), erp, "component_id", "color_id")
    )

    def select_top_n(df: DataFrame, partition_by: str, n: int) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY spare DESC, substitute_id)"
        return (
            df.drop("place")
            .selectExpr("*", f"{rank_expr} AS place")
            .filter(f"place <= {n}")
        )

    surpluses = totals.filter("stock > demand").selectExpr(
        "component_id",
        "color_id AS other_color",
        "raw_material_id AS substitute_id",
        f"{total('stock - demand')} AS spare",
    )
    top_per_color = select_top_n(surpluses, "component_id, other_color", top_n)
    candidates = (
        totals.filter("shortage > 0")
        .join(select_top_n(top_per_color, "component_id", 2 * top_n), "component_id")
        .filter("color_id IS DISTINCT FROM other_color")
    )
    return select_top_n(candidates, "raw_material_id", top_n).selectExpr(
        "raw_material_id",
        "place",
        "substitute_id",
        "shortage",
        "spare",
        "least(shortage, spare) AS coverable",
    )


def _aggregate_totals(
    lines: DataFrame, stock: DataFrame, supply: DataFrame
) -> DataFrame:
    """Aggregate totals per material. Later negative deliveries do not reopen covered demand."""
    shortage_expr = "IF(demand > stock + most_supplied, demand - stock - incoming, 0)"
    return (
        union_by_name(
            lines.selectExpr("raw_material_id", "greatest(pending, 0) AS need"),
            stock.selectExpr("raw_material_id", f"{AVAILABLE} AS available"),
            supply.selectExpr("raw_material_id", "delivery", "supplied"),
        )
        .groupBy("raw_material_id")
        .agg(
            *named_exprs(
                demand=sum_quantity("need"),
                stock=sum_quantity("available"),
                incoming=sum_quantity("delivery"),
                most_supplied="greatest(max(supplied), 0)",
            )
        )
        .selectExpr("* EXCEPT (most_supplied)", f"{total(shortage_expr)} AS shortage")
    )
