"""Material usage statistics."""

from pyspark.sql import DataFrame, SparkSession

from stitchplan.extracts.lookups import with_material
from stitchplan.extracts.orders import ORDER_TABLES, get_unnumbered_lines
from stitchplan.functions.dates import week_start
from stitchplan.functions.expressions import named_exprs, union_by_name
from stitchplan.sources.erp import Erp, Source, open_erp
from stitchplan.storage.scratch import new_scratch_path
from stitchplan.storage.versions import VersionStore

# 2**14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
_SKETCH_PRECISION = 14


def frequent_materials(
    spark: SparkSession, source: Source, min_share: float = 0.002
) -> DataFrame:
    """Return the materials that appear on at least ``min_share`` of all order lines.

    Partial aggregation before the shuffle keeps exact counts cheap.
    """
    lines = open_erp(spark, source)["raw_allocations"]
    return (
        lines.groupBy("raw_material_id")
        .agg(*named_exprs(line_count="count(*)", total_lines=f"{lines.count()}L"))
        .filter(f"line_count >= total_lines * {min_share}")
    )


def approx_weekly_reach(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct counts of orders and materials with open demand, per subcategory and week.

    The output of :func:`build_weekly_summaries` is persisted, and its sketches are merged into
    rollup rows across all weeks, which have a null ``week_start``.
    """
    erp = open_erp(spark, source).require(*ORDER_TABLES)
    weekly_summaries = VersionStore(
        spark, output or new_scratch_path(spark, "reach")
    ).write(build_weekly_summaries(erp))
    subcategory_totals = weekly_summaries.groupBy("sub_category").agg(
        *named_exprs(
            line_count="sum(line_count)",
            orders="hll_union_agg(orders)",
            materials="hll_union_agg(materials)",
        )
    )
    return union_by_name(weekly_summaries, subcategory_totals).selectExpr(
        "sub_category",
        "week_start",
        "line_count",
        "hll_sketch_estimate(orders) AS order_count",
        "hll_sketch_estimate(materials) AS material_count",
    )


def build_weekly_summaries(erp: Erp) -> DataFrame:
    """Count open lines and build HLL sketches of orders and materials, per subcategory and week."""
    lines = with_material(get_unnumbered_lines(erp), erp, "sub_category")
    return (
        lines.filter("pending > 0 AND prd IS NOT NULL AND sub_category IS NOT NULL")
        .groupBy("sub_category", *named_exprs(week_start=week_start("prd")))
        .agg(
            *named_exprs(
                line_count="count(*)",
                orders=f"hll_sketch_agg(serial_number, {_SKETCH_PRECISION})",
                materials=f"hll_sketch_agg(raw_material_id, {_SKETCH_PRECISION})",
            )
        )
    )
