"""Cluster orders that are connected by shared material shortages."""

from pyspark.sql import DataFrame, SparkSession

from stitchplan.allocation.coverage import allocate
from stitchplan.functions.expressions import named_exprs, union_by_name
from stitchplan.operators.components import connected_components
from stitchplan.sources.erp import Source, open_erp
from stitchplan.storage.scratch import stored


def shortage_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cluster ID and cluster size for each order with a shortage.

    The cluster ID is the lowest order serial number in the cluster. The graph uses materials as
    nodes because there are far fewer materials than orders: each order links all materials it is
    short of to the one with the lowest ID, its ``anchor``.
    """
    shortages = stored(allocate(open_erp(spark, source)).shortages())
    anchors = stored(
        shortages.groupBy("serial_number").agg(
            *named_exprs(anchor="min(raw_material_id)")
        )
    )
    components = connected_components(
        shortages.join(anchors, "serial_number").selectExpr(
            "anchor AS a", "raw_material_id AS b"
        )
    )
    members = stored(
        union_by_name(
            anchors.selectExpr("anchor AS node", "serial_number"),
            shortages.selectExpr("raw_material_id AS node").distinct(),
        )
        .join(components, "node", "left")
        .selectExpr("serial_number", "coalesce(component, node) AS component")
    )
    clusters = members.groupBy("component").agg(
        *named_exprs(
            cluster_id="min(serial_number)",
            cluster_orders="count(serial_number)",
            cluster_materials="count_if(serial_number IS NULL)",
        )
    )
    orders = members.filter("serial_number IS NOT NULL")
    return orders.join(stored(clusters), "component").drop("component")
