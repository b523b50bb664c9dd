import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from stitchplan.llm.dedup.cosine import CosineComparator
from stitchplan.llm.dedup.embeddings import fit_principal_axes
from tests.llm.support import reference_component_labels, table

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_clustered_embeddings(count: int, dimensions: int) -> np.ndarray:
    """Generate vectors with varied norms and within-cluster cosines above and below 0.98."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, dimensions))[
        rng.integers(-6, 12, count).clip(min=0)
    ]
    return (centroids + 0.16 * rng.normal(size=centroids.shape)) * rng.uniform(
        0.1, 9, (count, 1)
    )


def deduplicate_brute_force(rows, threshold: float = 0.98) -> Counter:
    edges = [
        (id_a, id_b)
        for (id_a, x, label_a), (id_b, y, label_b) in combinations(rows, 2)
        if label_a == label_b
        and len(x) == len(y)
        and math.sumprod(x, y) / math.hypot(*x) / math.hypot(*y) >= threshold
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = reference_component_labels([row[0] for row in rows], edges)
    return Counter(
        (node, degrees[node], component_id, node == component_id)
        for node, component_id in components.items()
    )


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(3, 0.98), (70, 0.98), (200, 0.1)]
)
def test_early_termination_finds_all_similar_pairs(dimensions, threshold):
    vectors = generate_clustered_embeddings(700, dimensions)
    axes = np.linalg.svd(vectors).Vh.T
    comparator = CosineComparator(pa.array(vectors.tolist()), axes, threshold)
    adjacency = np.zeros((700, 700), int)
    for rows, columns, match_mask in comparator.links(range(700), range(700)):
        adjacency[np.ix_(rows, columns)] += match_mask
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert np.array_equal(
        adjacency, np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
    )


def test_principal_axes_are_orthonormal_and_sorted_by_variance(spark):
    vectors = np.random.default_rng(0).normal([0, 0, 0, 400], [1, 9, 3, 0.1], (500, 4))
    axes = fit_principal_axes(
        table(spark, zip(vectors.tolist()), "vector array<double>")
    )
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 2, 0, 3]
    assert np.allclose(axes.T @ axes, np.eye(4))
