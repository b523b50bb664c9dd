"""Bin-pack tokenized documents into as few training sequences as the planner can find.

Only documents longer than a sequence are split. The plan is built from the histogram of piece
lengths (:mod:`.configurations`), so nothing that scales with the corpus is collected to the driver.
The pieces of each length are then ranked in parallel, and each rank maps to a slot in the plan.
"""

import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from stitchplan.functions.expressions import named_exprs
from stitchplan.llm.documents import DOC_ID
from stitchplan.llm.salting import array_literal
from stitchplan.llm.tasks import PerWorker, derive, get_offsets, to_strings
from stitchplan.llm.tokens.configurations import Configuration, plan_sequences
from stitchplan.llm.tokens.encoders import TokenizerFile
from stitchplan.session import prepare, register_pickle_by_value, get_shuffle_partitions
from stitchplan.storage.scratch import staged

register_pickle_by_value(__name__)

_ID_BYTES = 4
_GROUPS_PER_TASK = 32


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    capacity: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into pieces of ``capacity`` tokens.

    The last piece may be shorter. The columns are ``doc_id``, ``piece`` (zero-based), ``start``
    (token offset in the document), ``length`` and ``ids`` (little-endian unsigned 32-bit values).
    A null or empty text yields only ``eos_id``, and long texts are not truncated. Null ids and
    duplicate rows are treated as ordinary documents, other columns are ignored, and empty input
    produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    encoder = TokenizerFile.read(tokenizer_path).on_workers(docs.sparkSession)

    def encode_and_chunk(texts: pa.Array) -> list[pa.Array]:
        return [_chunk_token_ids(encoder.get()(to_strings(texts)), capacity, eos_id)]

    return (
        derive(
            docs.selectExpr(DOC_ID, "text"),
            "text",
            encode_and_chunk,
            "pieces array<binary>",
        )
        .selectExpr("doc_id", "posexplode(pieces) AS (piece, ids)")
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(ids) div {_ID_BYTES} AS length",
            "ids",
        )
    )


def assign_to_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in it.

    Pieces of equal length are interchangeable. They are ranked within salted groups, so a dominant
    length doesn't cause skew, and ordered by row hash, so the assignment is deterministic. Existing
    ``sequence_id`` and ``offset`` columns are replaced, other columns pass through, and empty input
    produces empty output.

    Raises:
        ValueError: If a length is null or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    prepare(spark)
    df = staged(
        pieces.drop("sequence_id", "offset").selectExpr(
            "struct(*) AS row", "coalesce(length, 0) AS length", "xxhash64(*) AS lot"
        )
    )
    histogram = dict(df.groupBy("length").count().take(capacity + 1))
    plan = plan_sequences(histogram, capacity)
    salt_counts = _compute_salts_by_length(
        histogram, capacity, get_shuffle_partitions(spark)
    )
    first_group = f"{array_literal(accumulate(salt_counts, initial=0))}[int(length)]"
    salt = f"pmod(lot, {array_literal(salt_counts)}[int(length)])"
    df = df.selectExpr("*", f"{first_group} + {salt} AS group_no")
    # Safe to collect: one group per length plus a fixed number per task, regardless of data size.
    counts = df.groupBy("group_no").count().toArrow()
    group_sizes = np.zeros(sum(salt_counts), "i8")
    group_sizes[counts["group_no"].to_numpy()] = counts["count"].to_numpy()
    layout = PerWorker(spark, _SlotLayout, plan, group_sizes)

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_slots(groups: pa.Array, ranks: pa.Array) -> pa.Array:
        slots = layout.get().seats(np.asarray(groups), np.asarray(ranks))
        return pa.StructArray.from_arrays(slots, ["sequence_id", "offset"])

    return (
        df.selectExpr(
            "*", "row_number() OVER (PARTITION BY group_no ORDER BY lot) - 1 AS number"
        )
        .select("row", assign_slots("group_no", "number").alias("seat"))
        .select("row.*", "seat.*")
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(
            *named_exprs(pieces="sort_array(collect_list(struct(offset, doc_id, ids)))")
        )
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, X'', (joined, piece) -> concat(joined, piece.ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


class _SlotLayout:
    """The slots of a packing plan, stored as one run per piece length and configuration."""

    def __init__(self, plan: Counter[Configuration], group_sizes: np.ndarray):
        runs, sequence_id = [], 0
        for configuration, count in sorted(plan.items()):
            offset = 0
            for length, repeats in configuration:
                runs.append((length, sequence_id, offset, repeats, count * repeats))
                offset += length * repeats
            sequence_id += count
        self._lengths, self._sequences, self._offsets, self._times, sizes = np.array(
            sorted(runs)
        ).T
        self._first_seats = np.cumsum(sizes) - sizes
        self._group_starts = np.cumsum(group_sizes) - group_sizes

    def seats(
        self, groups: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each (group, rank) to a sequence id and offset. Groups are ordered by length."""
        slots = self._group_starts[groups] + ranks
        runs = np.searchsorted(self._first_seats, slots, side="right") - 1
        sequences, indices = np.divmod(
            slots - self._first_seats[runs], self._times[runs]
        )
        return (
            self._sequences[runs] + sequences,
            self._offsets[runs] + indices * self._lengths[runs],
        )


def _compute_salts_by_length(
    histogram: dict[int, int], capacity: int, num_tasks: int
) -> list[int]:
    """Return salt counts that limit each group to a small share of a task's pieces and tokens."""
    counts = np.array([histogram.get(length, 0) for length in range(capacity + 1)])
    tokens = counts * np.arange(capacity + 1)
    shares = np.maximum(counts / max(counts.sum(), 1), tokens / max(tokens.sum(), 1))
    return (shares * num_tasks * _GROUPS_PER_TASK + 1).astype(int).tolist()


def _chunk_token_ids(encoded: pa.Array, capacity: int, eos_id: int) -> pa.Array:
    offsets = get_offsets(encoded)
    ids = np.insert(encoded.values.to_numpy().astype("<u4"), offsets[1:], eos_id)
    piece_counts = np.diff(offsets) // capacity + 1
    piece_offsets = np.append(0, np.cumsum(piece_counts))
    doc_starts = offsets[:-1] + np.arange(len(piece_counts))
    starts = np.repeat(doc_starts - piece_offsets[:-1] * capacity, piece_counts)
    starts += np.arange(len(starts)) * capacity
    buffers = [
        None,
        pa.py_buffer(np.append(starts, len(ids)) * _ID_BYTES),
        pa.py_buffer(ids),
    ]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return pa.LargeListArray.from_arrays(piece_offsets, pieces)
