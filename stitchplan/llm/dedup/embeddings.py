"""Near-duplicate detection for embeddings: an exact cosine similarity join over PCA-ordered tiles.

Identical vectors are collapsed into one weighted point. Each label's points are sorted by their
leading principal components and split into tiles of bounded size. Two tiles are compared only if
their bounding boxes are close enough to contain a match, and only points near the other tile's box
are shuffled to that task. The task returns a count and at most one edge per point, never all pairs.

Pruning effectiveness depends on the data. If a label's variance is spread evenly over many
dimensions, most of its tile pairs are compared, and only the bounds in :mod:`.cosine` save work.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import mode, monotonically_increasing_id, size

from stitchplan.functions.expressions import named_exprs
from stitchplan.llm.dedup.cosine import (
    TOLERANCE,
    CosineComparator,
    to_scaled_matrix,
    normalize_and_rotate,
)
from stitchplan.llm.dedup.linking import UnionFind, with_component_minimum
from stitchplan.llm.salting import SaltingPlan
from stitchplan.llm.tasks import PerWorker, derive, get_offsets
from stitchplan.operators.groups import Groups
from stitchplan.session import prepare, register_pickle_by_value
from stitchplan.storage.scratch import staged

register_pickle_by_value(__name__)

TILE_VALUES = 2**22

_BOUNDING_BOX_DIMENSIONS = 8
_MAX_PCA_DIMENSIONS = 4096
_IS_VALID_EMBEDDING = """
    label IS NOT NULL AND exists(vector, x -> x <> 0)
    AND forall(vector, x -> abs(x) < double('inf'))
"""


def find_similar_vectors(
    embeddings: DataFrame, threshold: float = 0.98, values_per_tile: int = TILE_VALUES
) -> DataFrame:
    """Cluster similar vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if they share a ``label`` and their ``embedding`` values have the same
    dimension and a double-precision cosine similarity of at least ``threshold``. ``n_links`` counts
    a row's direct neighbors, ``component_id`` is the smallest id in its connected component, and
    ``kept`` marks the rows with that id.

    Rows with a null label, or a vector that is null, empty, all zeros or has a null or non-finite
    element, have no links. Duplicate rows link to each other and get identical results. A component's
    id is null only if all its ids are null. Other columns are ignored, and empty input gives empty
    output.

    Args:
        values_per_tile: Number of vector elements per tile. Each task holds two tiles.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold must be a cosine, from -1 to 1")
    spark = embeddings.sparkSession
    prepare(spark)
    hashed_vectors = staged(
        embeddings.selectExpr("vec_id", "label", "embedding AS vector").selectExpr(
            "CAST(vec_id AS BIGINT) AS vec_id",
            "vector",
            "to_json(struct(label, array_size(vector))) AS block",
            f"IF({_IS_VALID_EMBEDDING}, unhex(sha2(block || to_json(vector), 256)), NULL) AS digest",
        )
    )
    valid_vectors = hashed_vectors.filter("digest IS NOT NULL")
    points = staged(
        valid_vectors.groupBy("digest", "block", "vector")
        .agg(*named_exprs(weight="count(*)", value="min(vec_id)"))
        .withColumn("node", monotonically_increasing_id())
    )
    axes = PerWorker(spark, np.asarray, fit_principal_axes(points))
    radius = math.sqrt(2 - 2 * threshold + TOLERANCE)
    tiles = _assign_tiles(points, axes, radius, values_per_tile)
    edges = staged(
        tiles.join(_find_candidate_tile_pairs(tiles, radius), ["block", "tile"])
        .filter(
            _boxes_within_distance(
                ("leading", "leading"), ("other.low", "other.high"), radius
            )
        )
        .select("block", "first", "second", "tile", "place", "node", "weight", "vector")
        .groupBy("block", "first", "second")
        .applyInArrow(
            lambda tile_pair: _compare_tile_pair(tile_pair, axes.get(), threshold),
            "node bigint, root bigint, links bigint",
        )
    )
    components = staged(
        with_component_minimum(points, edges.selectExpr("node AS a", "root AS b"))
        .join(
            edges.groupBy("node").agg(*named_exprs(links="sum(links)")), "node", "left"
        )
        .selectExpr("digest", "coalesce(links, 0) + weight - 1 AS n_links", "minimum")
    )
    return (
        SaltingPlan.of(valid_vectors, "digest")
        .join(valid_vectors, components, by="vec_id")
        .selectExpr("vec_id", "n_links", "minimum AS component_id")
        .union(
            hashed_vectors.filter("digest IS NULL").selectExpr("vec_id", "0L", "vec_id")
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def fit_principal_axes(points: DataFrame) -> np.ndarray:
    """Fit PCA to the normalized vectors and return an orthogonal matrix of principal axes.

    The axes are its columns, in order of decreasing variance. The fit uses all vectors of the most
    common dimension up to 4,096, and only their moments are collected to the driver. Vectors of
    other dimensions are left unrotated, which is slower but loses no matches.
    """
    vectors = points.select("vector").filter(size("vector") <= _MAX_PCA_DIMENSIONS)
    dimensions = vectors.agg(mode(size("vector"), deterministic=True)).first()[0]
    if dimensions is None:
        return np.empty((0, 0))

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            unit_vectors = normalize_and_rotate(
                to_scaled_matrix(batch["vector"]), axes=np.empty((0, 0))
            )
            augmented = np.column_stack([np.ones(len(unit_vectors)), unit_vectors])
            moments += augmented.T @ augmented
        if moments.any():
            yield pa.record_batch(
                {"cell": np.arange(moments.size), "moment": moments.ravel()}
            )

    partial_moments = vectors.filter(size("vector") == dimensions).mapInArrow(
        accumulate_moments, "cell bigint, moment double"
    )
    total_moments = (
        partial_moments.groupBy("cell")
        .agg(*named_exprs(moment="sum(moment)"))
        .toArrow()
        .sort_by("cell")
    )
    moments = total_moments["moment"].to_numpy().reshape(dimensions + 1, -1)
    count = moments[0, 0]
    sums = moments[0, 1:]
    products = moments[1:, 1:]
    return (
        np.linalg.eigh(products - np.outer(sums, sums) / count)
        .eigenvectors[:, ::-1]
        .copy()
    )


def _assign_tiles(
    points: DataFrame, axes: PerWorker, radius: float, values_per_tile: int
) -> DataFrame:
    """Add each point's ``leading`` coordinates and order by them to assign ``place`` and ``tile``."""

    def project_onto_leading_axes(vectors: pa.Array) -> list[pa.Array]:
        lengths = np.diff(get_offsets(vectors))
        coordinates = np.zeros((len(vectors), _BOUNDING_BOX_DIMENSIONS))
        for length in np.unique(lengths):
            matrix = to_scaled_matrix(vectors.filter(lengths == length))
            rotated = normalize_and_rotate(
                matrix, axes.get()[:, :_BOUNDING_BOX_DIMENSIONS]
            )
            coordinates[lengths == length, :length] = rotated[
                :, :_BOUNDING_BOX_DIMENSIONS
            ]
        return [
            pa.FixedSizeListArray.from_arrays(
                coordinates.ravel(), _BOUNDING_BOX_DIMENSIONS
            )
        ]

    point_vectors = points.select("block", "node", "weight", "vector")
    projected_points = derive(
        point_vectors,
        "vector",
        project_onto_leading_axes,
        "leading array<double>",
        keep_source=True,
    )
    grid_cell_exprs = (
        f"floor(leading[{axis}] / {radius})" for axis in range(_BOUNDING_BOX_DIMENSIONS)
    )
    ordered_scan = (
        Groups.of(points, "block")
        .holding(projected_points)
        .scan(*grid_cell_exprs, "node")
    )
    tile_expr = f"(place - 1) div greatest({values_per_tile} div size(vector), 1)"
    return staged(ordered_scan.running(place="count(*)").derive(tile=tile_expr).rows)


def _find_candidate_tile_pairs(tiles: DataFrame, radius: float) -> DataFrame:
    """Return each tile's nearby pairs (``first <= second``) with the ``other`` tile's bounding box."""

    def build_corner_expr(agg_func: str) -> str:
        return f"array({', '.join(f'{agg_func}(leading[{axis}])' for axis in range(_BOUNDING_BOX_DIMENSIONS))})"

    def build_bins_expr(margin: float) -> str:
        low = f"(low[0] - {margin}) / {radius}"
        high = f"(high[0] + {margin}) / {radius}"
        return f"explode(sequence(floor({low}), floor({high}))) AS slab"

    corner_exprs = named_exprs(
        low=build_corner_expr("min"), high=build_corner_expr("max")
    )
    boxes = staged(tiles.groupBy("block", "tile").agg(*corner_exprs))
    box_expr = "struct(low, high)"
    left_boxes = boxes.selectExpr(
        "block", build_bins_expr(0), "tile AS first", f"{box_expr} AS a"
    )
    right_boxes = boxes.selectExpr(
        "block", build_bins_expr(radius), "tile AS second", f"{box_expr} AS b"
    )
    sides_expr = "array_distinct(array((first AS tile, b AS other), (second AS tile, a AS other)))"
    return (
        left_boxes.join(right_boxes.filter("second > 0"), ["block", "slab"])
        .filter("first < second")
        .filter(
            _boxes_within_distance(("a.low", "a.high"), ("b.low", "b.high"), radius)
        )
        .select("block", "first", "second", "a", "b")
        .distinct()
        .union(boxes.selectExpr("block", "tile", "tile", box_expr, box_expr))
        .selectExpr("block", "first", "second", f"inline({sides_expr})")
    )


def _boxes_within_distance(
    box_a: tuple[str, str], box_b: tuple[str, str], max_distance: float
) -> str:
    """Build a SQL predicate for whether two ``(low, high)`` boxes are at most ``max_distance`` apart."""
    gaps = (
        f"greatest({box_a[0]}[{axis}] - {box_b[1]}[{axis}], {box_b[0]}[{axis}] - {box_a[1]}[{axis}], 0)"
        for axis in range(_BOUNDING_BOX_DIMENSIONS)
    )
    return f"{' + '.join(f'pow({gap}, 2)' for gap in gaps)} <= {max_distance**2}"


def _compare_tile_pair(
    tile_pair: pa.Table, axes: np.ndarray, threshold: float
) -> pa.Table:
    """Return the weighted link count and union-find root of each linked point in one or two tiles."""
    tile_pair = tile_pair.sort_by("place")
    tiles, nodes, weights = (
        tile_pair[name].to_numpy() for name in ("tile", "node", "weight")
    )
    first_range, second_range = (
        range(*np.searchsorted(tiles, [tile, tile + 1]))
        for tile in (tile_pair["first"][0].as_py(), tile_pair["second"][0].as_py())
    )
    comparator = CosineComparator(tile_pair["vector"].combine_chunks(), axes, threshold)
    link_counts = np.zeros(len(nodes), "i8")
    union_find = UnionFind(len(nodes))
    for rows, columns, is_match in comparator.links(first_range, second_range):
        link_counts[rows] += is_match @ weights[columns]
        link_counts[columns] += weights[rows] @ is_match
        left, right = np.nonzero(
            is_match & (union_find.roots[rows, None] != union_find.roots[columns])
        )
        union_find.link(rows[left], columns[right])
    return pa.table(
        {"node": nodes, "root": nodes[union_find.roots], "links": link_counts}
    ).filter(link_counts > 0)
