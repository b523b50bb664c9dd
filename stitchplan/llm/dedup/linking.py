"""Group linked nodes using spanning forests within tasks and connected components across tasks."""

import numpy as np
from pyspark.sql import DataFrame

from stitchplan.functions.expressions import named_exprs
from stitchplan.llm.salting import SaltingPlan
from stitchplan.operators.components import connected_components
from stitchplan.session import register_pickle_by_value
from stitchplan.storage.scratch import staged

register_pickle_by_value(__name__)


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots`` maps each node to its set's smallest member.

    A task that outputs only node-to-root edges emits fewer edges than it has nodes, regardless
    of graph density.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every i."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def with_component_minimum(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``minimum``, the smallest ``value`` in the connected component of each ``node``.

    ``edges`` has columns ``(a, b)``. ``nodes`` must be distinct and cheap to rescan.
    """
    components = staged(
        nodes.select("node", "value").join(connected_components(edges), "node")
    )
    minima = staged(
        components.groupBy("component").agg(*named_exprs(least="min(value)"))
    )
    node_minima = SaltingPlan.of(components, "component").join(
        components, minima, by="node"
    )
    return nodes.join(node_minima.select("node", "least"), "node", "left").selectExpr(
        *nodes.columns, "coalesce(least, value) AS minimum"
    )
