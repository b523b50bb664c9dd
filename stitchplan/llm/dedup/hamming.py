"""Hamming radius search over 64-bit fingerprints using bit-sliced comparison.

Fingerprints that differ in at most r bits agree on k of any r + k disjoint bit ranges (Manku, Jain
and Das Sarma, 2007), so Spark buckets those that agree under a mask of k ranges. Each task stores
them as bit planes, with one word holding the same bit of 64 fingerprints. It accumulates 64
distances at once in carry-save counters, and prunes a block as soon as all 64 exceed the radius.

Oversized buckets are never compared in full. They are split recursively by the same pigeonhole
argument, on the bits that vary within the bucket, until every bucket is within the size limit.
"""

import math
from collections.abc import Iterator
from itertools import combinations, pairwise, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from stitchplan.functions.expressions import named_exprs, union_by_name
from stitchplan.llm.dedup.linking import UnionFind
from stitchplan.llm.salting import SaltingPlan
from stitchplan.session import register_pickle_by_value, get_max_task_rows
from stitchplan.storage.scratch import staged

register_pickle_by_value(__name__)

BUCKET_ROWS = 16_384
MAX_RADIUS = 14

_BITS = _LANES = 64
_ALL_LANES = np.uint64(2**64 - 1)
_PLANES_PER_STEP = 8
_PROBE_BATCH_SIZE = 16_384
_CELL_ROWS = 4096
_TARGET_COLLISION_ROWS = 1024
_MAX_MASKS = 128


def build_hamming_forest(
    fingerprints: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius``.

    Args:
        fingerprints: Distinct bigint ``fingerprint`` values. Must be cheap to rescan.
        bucket_rows: Row count above which a bucket is split. Does not affect connectivity.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be from 0 to {MAX_RADIUS}")
    count = fingerprints.count()
    masks = _choose_masks(radius, count)
    masks_sql = ", ".join(f"{mask}L" for mask in masks)
    entries = _bucketed(
        fingerprints.selectExpr("fingerprint", f"explode(array({masks_sql})) AS mask")
    )
    small_buckets, total_rows = [], count * len(masks)
    while not (
        refined_masks := _refine_masks(entries, radius, max(bucket_rows, 2**radius))
    ).isEmpty():
        joined = _with_refined_masks(entries, refined_masks)
        small_buckets.append(joined.filter("finer IS NULL"))
        split_entries = joined.selectExpr("fingerprint", "explode(finer) AS mask")
        entries = _bucketed(staged(split_entries.distinct()))
        total_rows += entries.count()
    return (
        union_by_name(*small_buckets, entries)
        .selectExpr("fingerprint", "xxhash64(mask, bucket) AS key")
        .selectExpr("*", f"pmod(key, {total_rows // _CELL_ROWS + 1}) AS cell")
        .groupBy("cell")
        .applyInArrow(
            lambda cell: _build_cell_forest(cell, radius), "a bigint, b bigint"
        )
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, padding unused lanes with the last fingerprint.

    Bit j of ``planes[p, b]`` is bit p of fingerprint ``64 * b + j``.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES), mode="edge")
    bits = _unpack_bits(padded).T
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(
        "<u8"
    )


def find_lanes_within_radius(
    planes: np.ndarray, probes: np.ndarray, blocks: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each i and lane where that lane of ``blocks[i]`` is within radius of ``probes[i]``.

    The counters are initialized so that they overflow exactly when a distance exceeds the radius.
    """
    counter_bits = max(radius, _PLANES_PER_STEP - 1).bit_length()
    bias = np.full(len(probes), 2**counter_bits - 1 - radius, "u8")
    counters = [_broadcast_bit(bias, level) for level in range(counter_bits)]
    overflow, active = np.zeros(len(probes), "u8"), np.arange(len(probes))
    for start_bit in range(0, _BITS, _PLANES_PER_STEP):
        bit_range = range(start_bit, start_bit + _PLANES_PER_STEP)
        differences = [
            planes[bit][blocks] ^ _broadcast_bit(probes, bit) for bit in bit_range
        ]
        overflow |= _add_to_counters(counters, differences)
        candidates = np.flatnonzero(overflow != _ALL_LANES)
        active, probes, blocks, overflow, *counters = (
            values[candidates]
            for values in (active, probes, blocks, overflow, *counters)
        )
        if not len(active):
            break
    matches, lanes = np.nonzero(_unpack_bits(~overflow))
    return active[matches], lanes


def _choose_masks(radius: int, count: int) -> list[int]:
    """Choose the fewest masks that keep random collisions low. The choice does not affect recall."""
    ranges_per_mask = 1
    while (
        count >> (_BITS * ranges_per_mask // (radius + ranges_per_mask))
        > _TARGET_COLLISION_ROWS
        and math.comb(radius + ranges_per_mask + 1, radius) <= _MAX_MASKS
    ):
        ranges_per_mask += 1
    bounds = (
        _BITS * i // (radius + ranges_per_mask)
        for i in range(radius + ranges_per_mask + 1)
    )
    ranges = [2**high - 2**low for low, high in pairwise(bounds)]
    return (
        np.array(list(map(sum, combinations(ranges, ranges_per_mask))), "u8")
        .view("i8")
        .tolist()
    )


def _bucketed(entries: DataFrame) -> DataFrame:
    return entries.selectExpr("*", "fingerprint & mask AS bucket")


def _refine_masks(entries: DataFrame, radius: int, max_rows: int) -> DataFrame:
    """Distribute each oversized bucket's varying bits round-robin across radius + 1 new masks."""
    varying_bits = "filter(transform(sequence(0, 63), n -> shiftleft(1L, n)), bit -> (varying & bit) <> 0)"
    assigned_bits = (
        f"filter({varying_bits}, (bit, number) -> number % {radius + 1} = hand)"
    )
    mask = f"aggregate({assigned_bits}, ~varying, (so_far, bit) -> so_far | bit)"
    return staged(
        entries.groupBy("mask", "bucket")
        .agg(
            *named_exprs(
                members="count(*)", varying="bit_or(fingerprint) ^ bit_and(fingerprint)"
            )
        )
        .filter(f"members > {max_rows}")
        .selectExpr(
            "mask",
            "bucket",
            f"transform(sequence(0, {radius}), hand -> {mask}) AS finer",
        )
    )


def _with_refined_masks(entries: DataFrame, refined_masks: DataFrame) -> DataFrame:
    """Left join the refined masks, which are usually few enough to broadcast and avoid a shuffle."""
    if refined_masks.count() <= get_max_task_rows(refined_masks.sparkSession):
        return entries.join(broadcast(refined_masks), ["mask", "bucket"], "left")
    return SaltingPlan.of(entries, "bucket").join(
        entries, refined_masks, by="fingerprint", how="left"
    )


def _build_cell_forest(cell: pa.Table, radius: int) -> pa.Table:
    """Build the spanning forest of a cell, which batches many buckets to vectorize comparisons."""
    cell = cell.sort_by("key")
    fingerprints = cell["fingerprint"].to_numpy()
    planes = to_bit_planes(fingerprints.view("u8"))
    forest = UnionFind(len(fingerprints))
    for rows, blocks in _iter_probe_blocks(cell["key"].to_numpy()):
        matches, lanes = find_lanes_within_radius(
            planes, fingerprints.view("u8")[rows], blocks, radius
        )
        forest.link(
            rows[matches],
            np.minimum(blocks[matches] * _LANES + lanes, len(fingerprints) - 1),
        )
    non_root = forest.roots != np.arange(len(fingerprints))
    return pa.table(
        {"a": fingerprints[non_root], "b": fingerprints[forest.roots[non_root]]}
    )


def _iter_probe_blocks(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches pairing each row with every block that holds a later row with the same key.

    ``keys`` must be sorted.
    """
    last_equal = np.searchsorted(keys, keys, side="right") - 1
    rows = np.flatnonzero(last_equal > np.arange(len(keys)))
    last_blocks = last_equal[rows] // _LANES
    end_offsets = np.cumsum(last_blocks - (rows + 1) // _LANES + 1)
    num_pairs = end_offsets.max(initial=0)
    for start in range(0, num_pairs, _PROBE_BATCH_SIZE):
        pair_idx = np.arange(start, min(start + _PROBE_BATCH_SIZE, num_pairs))
        probe_idx = np.searchsorted(end_offsets, pair_idx, side="right")
        yield rows[probe_idx], last_blocks[probe_idx] - (
            end_offsets[probe_idx] - 1 - pair_idx
        )


def _add_to_counters(
    counters: list[np.ndarray], inputs: list[np.ndarray]
) -> np.ndarray:
    """Add one-bit inputs to the counter planes, two per full adder, and return the overflow."""
    for level, total in enumerate(counters):
        carries = []
        for first, second in zip_longest(inputs[::2], inputs[1::2], fillvalue=0):
            partial_sum = total ^ first
            carries.append((total & first) | (partial_sum & second))
            total = partial_sum ^ second
        counters[level], inputs = total, carries
    (overflow,) = inputs
    return overflow


def _broadcast_bit(values: np.ndarray, bit: int) -> np.ndarray:
    return ((values >> bit) & 1) * _ALL_LANES


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view("u1"), bitorder="little").reshape(
        -1, _BITS
    )
