"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each pass merges every node into the neighbour with the lowest hash, shrinking the graph by a
constant fraction regardless of topology. It uses only an aggregation and joins, so high-degree
nodes are not a bottleneck. Once the edges fit in one task, union-find resolves the remaining graph.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from stitchplan.functions.expressions import named_exprs
from stitchplan.session import register_pickle_by_value, get_max_task_rows
from stitchplan.storage.scratch import staged, stored

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the bigint edges ``(a, b)`` with its ``component`` representative.

    Nodes that have only self-loops are excluded.
    """
    edges = _deduplicate_edges(edges)
    contractions = []
    while edges.count() > get_max_task_rows(edges.sparkSession):
        leaders = _elect_leaders(edges, seed=len(contractions))
        contractions.append(leaders)
        edges = _deduplicate_edges(
            edges.join(leaders.toDF("a", "new_a"), "a")
            .join(leaders.toDF("b", "new_b"), "b")
            .selectExpr("new_a AS a", "new_b AS b")
        )
    labels = edges.repartition(1).mapInArrow(
        _union_find, "node bigint, component bigint"
    )
    for leaders in reversed(contractions):
        labels = leaders.join(
            stored(labels).toDF("leader", "root"), "leader", "left"
        ).selectExpr("node", "coalesce(root, leader) AS component")
    return stored(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("a <> b").select(
        *named_exprs(low="least(a, b)", high="greatest(a, b)")
    )
    return staged(normalized.distinct().toDF("a", "b"))


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_rank_expr(node_col: str) -> str:
        return f"struct(xxhash64({seed}, {node_col}) AS draw, {node_col} AS id)"

    return stored(
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"least({build_rank_expr('a')}, {build_rank_expr('b')}) AS lot",
        )
        .groupBy("node")
        .agg(*named_exprs(leader="min(lot).id"))
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(
            *(column.to_numpy().tolist() for column in batch.columns), strict=True
        ):
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    if nodes := list(parent):
        yield pa.record_batch(
            {"node": nodes, "component": [find_root(node) for node in nodes]}
        )
