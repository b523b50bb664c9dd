"""Stratified sampling of allocated lines for manual review by planners."""

from pyspark.sql import DataFrame, SparkSession

from stitchplan.allocation.coverage import allocate
from stitchplan.extracts.lookups import select_material_columns
from stitchplan.extracts.orders import LINE_KEY
from stitchplan.functions.expressions import named_exprs
from stitchplan.sources.erp import Source, open_erp
from stitchplan.storage.scratch import stored

_STRATIFY_COLUMNS = ["status", "category"]


def coverage_audit_sample(
    spark: SparkSession, source: Source, size: int = 50, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of up to ``size`` lines for each status and category.

    The lines with the lowest seeded hash of their key are selected, so the sample doesn't depend on
    row order. Spark applies the limit within each task before the shuffle.
    """
    erp = open_erp(spark, source)
    allocation = allocate(erp)
    statuses = allocation.statuses().select(*LINE_KEY, "status")
    lines = stored(
        allocation.looked_up(statuses, select_material_columns(erp, "category"))
    )
    key_sql = ", ".join(LINE_KEY)
    window_spec = f"PARTITION BY {', '.join(_STRATIFY_COLUMNS)} ORDER BY xxhash64({seed}L, {key_sql}), {key_sql}"
    return (
        lines.selectExpr("*", f"row_number() OVER ({window_spec}) AS pick_no")
        .filter(f"pick_no <= {size}")
        .join(
            lines.groupBy(_STRATIFY_COLUMNS).agg(*named_exprs(group_size="count(*)")),
            _STRATIFY_COLUMNS,
        )
        .selectExpr(*_STRATIFY_COLUMNS, "pick_no", "group_size", *LINE_KEY)
    )
