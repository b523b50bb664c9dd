"""Association rule mining for materials used in the same orders."""

from pyspark.sql import DataFrame, SparkSession

from stitchplan.extracts.orders import get_active_orders
from stitchplan.functions.expressions import named_exprs
from stitchplan.operators.groups import Groups
from stitchplan.operators.similarity import join_in_tiles
from stitchplan.session import run_concurrently
from stitchplan.sources.erp import Erp, Source, open_erp
from stitchplan.storage.scratch import stored

_RULE_COLUMNS = (
    "if_material_id",
    "then_material_id",
    "if_orders",
    "then_orders",
    "needed",
)


def material_pair_rules(
    spark: SparkSession,
    source: Source,
    min_support_count: int = 10,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Return association rules between pairs of materials, with confidence and lift."""
    return _mine_association_rules(
        _get_order_materials(open_erp(spark, source)), min_support_count, min_confidence
    )


def missing_order_lines(
    spark: SparkSession,
    source: Source,
    min_support_count: int = 10,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Find materials that association rules suggest are missing from active orders.

    A missing line is demand that is never allocated. Returns one row per order and missing
    material, with the antecedent of the highest-confidence rule. A ``lift`` near 1 means that the
    missing material appears on most orders anyway.
    """
    erp = open_erp(spark, source).require("raw_allocations", "manufacture_orders")
    order_materials = _get_order_materials(erp)
    rules = stored(
        _mine_association_rules(order_materials, min_support_count, min_confidence)
    )
    return (
        order_materials.join(get_active_orders(erp), "manufacture_id", "semi")
        .withColumnRenamed("raw_material_id", "if_material_id")
        .join(
            rules.withColumnRenamed("then_material_id", "raw_material_id"),
            "if_material_id",
        )
        .join(order_materials, ["manufacture_id", "raw_material_id"], "anti")
        .groupBy("manufacture_id", "raw_material_id")
        .agg(
            *named_exprs(
                rule_count="count(*)",
                best="max(struct(confidence, if_material_id, lift))",
            )
        )
        .selectExpr(
            "* EXCEPT (best)", "best.if_material_id", "best.confidence", "best.lift"
        )
    )


def _get_order_materials(erp: Erp) -> DataFrame:
    lines = erp["raw_allocations"].filter("quantity_required > 0")
    return stored(lines.select("manufacture_id", "raw_material_id").distinct())


def _mine_association_rules(
    order_materials: DataFrame, min_support_count: int, min_confidence: float
) -> DataFrame:
    """Return all rules that meet the support and confidence thresholds.

    Prefix filtering keeps the result exact without expanding large orders into all their pairs. A
    consequent must appear on at least ``needed`` of the antecedent's orders, so if fewer than that
    are excluded, it must make up the difference on the rest. Each antecedent therefore excludes
    its largest orders, generates a few candidates from the smaller ones, and looks up only those
    candidates in the excluded orders. If the remaining orders are also large, a tiled join
    distributes their pairs across many tasks.
    """
    material_counts = order_materials.groupBy("raw_material_id").agg(
        *named_exprs(orders="count(*)")
    )
    frequent_materials, order_sizes = run_concurrently(
        order_materials.sparkSession,
        lambda: stored(material_counts.filter(f"orders >= {min_support_count}")),
        lambda: stored(
            order_materials.groupBy("manufacture_id").agg(
                *named_exprs(order_size="count(*)")
            )
        ),
    )
    ranked = stored(
        Groups.of(order_materials, "raw_material_id")
        .holding(
            order_materials.join(frequent_materials, "raw_material_id").join(
                order_sizes, "manufacture_id"
            )
        )
        .scan("-order_size", "manufacture_id")
        .running(size_rank="count(*)")
        .derive(
            needed=f"bigint(greatest({min_support_count}, ceil(orders * {min_confidence})))"
        )
        .derive(set_aside="(needed - 1) * 4 div 5")
        .rows
    )
    antecedents = ranked.withColumnsRenamed(
        {"raw_material_id": "if_material_id", "orders": "if_orders"}
    )
    consequents = ranked.selectExpr(
        "manufacture_id",
        "order_size",
        "raw_material_id AS then_material_id",
        "orders AS then_orders",
    )
    candidates = stored(
        join_in_tiles(
            antecedents.filter("size_rank > set_aside"),
            consequents,
            "manufacture_id",
            "order_size",
        )
        .filter("if_material_id <> then_material_id AND then_orders >= needed")
        .groupBy(*_RULE_COLUMNS, "set_aside")
        .agg(*named_exprs(hits="count(*)"))
        .filter("hits >= needed - set_aside")
        .drop("set_aside")
    )
    large_orders = antecedents.filter("size_rank <= set_aside").select(
        "if_material_id", "manufacture_id"
    )
    large_order_matches = (
        large_orders.join(candidates, "if_material_id")
        .join(consequents, ["manufacture_id", "then_material_id"], "semi")
        .selectExpr(*_RULE_COLUMNS, "1 AS hits")
    )
    return (
        candidates.unionByName(large_order_matches)
        .groupBy(*_RULE_COLUMNS)
        .agg(*named_exprs(together="sum(hits)"))
        .filter("together >= needed")
        .selectExpr(
            "if_material_id",
            "then_material_id",
            "together",
            "together / if_orders AS confidence",
            f"together / if_orders / (then_orders / {order_sizes.count()}) AS lift",
        )
    )
