import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from stitchplan.llm.dedup import hamming
from stitchplan.llm.dedup.hamming import (
    to_bit_planes,
    build_hamming_forest,
    find_lanes_within_radius,
)
from stitchplan.llm.dedup.simhash import find_near_duplicates, fingerprint
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    generate_text,
    reference_component_labels,
    table,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_nearby_fingerprints(count: int, max_bit_flips: int) -> list[int]:
    """Generate fingerprints by flipping bits of earlier ones, yielding many chains and gaps."""
    rng = random.Random(0)
    fingerprints = {0: None, 2**64 - 1: None}
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bit_flips))
        )
        fingerprints[rng.choice(list(fingerprints)) ^ flip_mask] = None
    return list(fingerprints)


def reference_simhash_groups(fingerprints, radius: int) -> dict:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    ]
    return reference_component_labels(fingerprints, edges)


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprint_matches_reference(length):
    padded_text = "One" + " " * 600_000 + "two"
    for text in [
        *EDGE_CASE_TEXTS,
        "A b",
        "a B c d",
        "x " * 9,
        padded_text,
        generate_text(0, 45_000),
    ]:
        assert fingerprint((text or "").encode(), length) == reference_fingerprint(
            text, length
        )


@pytest.mark.parametrize("radius", [0, 1, 3, 7, 8, 20, 63])
def test_bit_sliced_distances_match_popcount(radius):
    fingerprints = np.array(generate_nearby_fingerprints(128, 9), "u8")
    rows, blocks = np.divmod(np.arange(256), 2)
    hits, lanes = find_lanes_within_radius(
        to_bit_planes(fingerprints), fingerprints[rows], blocks, radius
    )
    actual = np.column_stack([rows[hits], 64 * blocks[hits] + lanes])
    assert np.array_equal(
        actual,
        np.argwhere(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius),
    )


@pytest.mark.parametrize("count", [10, 10**9, 10**11])
def test_every_three_bit_difference_has_a_disjoint_mask(count):
    masks = hamming._choose_masks(3, count)
    for bits in combinations(range(64), 3):
        difference = sum(1 << bit for bit in bits)
        assert any(mask & difference == 0 for mask in masks)


def test_splits_skewed_bucket(spark, monkeypatch):
    level_dfs = []
    original_bucketed = hamming._bucketed

    def spy_bucketed(entries_df):
        level_dfs.append(original_bucketed(entries_df))
        return level_dfs[-1]

    monkeypatch.setattr(hamming, "_bucketed", spy_bucketed)
    near_duplicate_expr = "IF(id div 2 % 3 = 0, shiftleft(xxhash64(id div 2), 16), xxhash64(id div 2)) ^ (id % 2)"
    fingerprints_df = spark.range(60_000).selectExpr(
        f"{near_duplicate_expr} AS fingerprint"
    )
    edges_df = build_hamming_forest(fingerprints_df, 3, bucket_rows=100).filter(
        "a <> b"
    )
    assert edges_df.selectExpr("a | 1").distinct().count() == 30_000
    assert edges_df.filter("a ^ b <> 1").isEmpty()
    assert [df.count() for df in level_dfs] == pytest.approx(
        [4 * 60_000, 4 * 20_000], abs=50
    )


def test_groups_match_reference_for_edge_cases_and_near_duplicates(spark, small_tasks):
    near_duplicates = [
        f"{generate_text(20, 300)} {generate_text(n, n % 25)}" for n in range(150)
    ]
    rows = make_edge_case_documents() + list(enumerate(near_duplicates, start=100))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    group_by_fingerprint = reference_simhash_groups(set(fingerprints), 3)
    min_id_by_group = {}
    for doc_id, value in sorted(
        (row[0], x) for row, x in zip(rows, fingerprints) if row[0] is not None
    ):
        min_id_by_group.setdefault(group_by_fingerprint[value], doc_id)
    actual = find_near_duplicates(
        with_conflicting_columns(table(spark, rows))
    ).collect()
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == Counter(
        (row[0], value, min_id_by_group.get(group_by_fingerprint[value]))
        for row, value in zip(rows, fingerprints)
    )
    assert len(min_id_by_group) < len(group_by_fingerprint) - 40
