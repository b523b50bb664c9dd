import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stitchplan.llm.tokens import configurations
from stitchplan.llm.tokens.configurations import plan_sequences, solve_relaxation
from stitchplan.llm.tokens.packing import (
    assemble_sequences,
    chunk_documents,
    assign_to_sequences,
)
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    table,
    get_tokenizer_path,
    with_conflicting_columns,
)

WORD_BPE_FILE = "word_bpe_49k.json"


def validate_and_count_sequences(histogram: dict, capacity: int) -> int:
    """Assert that the plan packs each chunk once within capacity, and return its sequence count."""
    plan = plan_sequences(histogram, capacity)
    packed_counts = Counter()
    for configuration, count in plan.items():
        assert 0 < sum(length * copies for length, copies in configuration) <= capacity
        packed_counts.update(
            {length: copies * count for length, copies in configuration}
        )
    assert packed_counts == histogram
    return plan.total()


def min_sequences_brute_force(
    lengths: list[int], capacity: int, loads: tuple = ()
) -> int:
    if not lengths:
        return len(loads)
    length, *remaining = lengths
    candidates = {
        tuple(sorted((*loads[:index], load + length, *loads[index + 1 :])))
        for index, load in enumerate((*loads, 0))
        if load + length <= capacity
    }
    return min(
        min_sequences_brute_force(remaining, capacity, candidate)
        for candidate in candidates
    )


def assert_gapless(chunks, capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=8))
def test_small_inputs_have_valid_lower_bound_and_plan_within_one_of_optimum(lengths):
    optimum = min_sequences_brute_force(lengths, 20)
    assert solve_relaxation(Counter(lengths), 20).lower_bound <= optimum + 1e-9
    assert validate_and_count_sequences(Counter(lengths), 20) <= optimum + 1


def test_linear_program_outperforms_best_fit_decreasing():
    """Best-fit decreasing uses 11/9 of the optimal sequence count on this input."""
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert validate_and_count_sequences(histogram, 100) <= 9020


def test_pricing_is_robust_to_skewed_length_counts():
    rng = random.Random(0)
    for _ in range(20):
        histogram = {
            rng.randint(1, 256): int(10 ** rng.uniform(0, 10)) for _ in range(30)
        }
        greedy_plan = configurations._pack_best_fit_decreasing(
            Counter(), Counter(histogram), 256
        )
        assert (
            validate_and_count_sequences(histogram, 256) <= 1.001 * greedy_plan.total()
        )


def test_dual_bound_is_tighter_than_volume_bound():
    assert solve_relaxation({60: 1000, 45: 1000}, 100).lower_bound == pytest.approx(
        1500, rel=0.01
    )


def test_plans_billions_of_chunks_with_minimal_waste():
    rng = random.Random(0)
    length_counts = Counter(
        int(rng.lognormvariate(4.5, 0.9)) % 512 + 1 for _ in range(50_000)
    )
    histogram = {length: count * 10**6 for length, count in length_counts.items()}
    volume_bound = sum(length * count for length, count in histogram.items()) / 512
    lp_counts = solve_relaxation(histogram, 512).amounts
    plan = plan_sequences(histogram, 512)
    assert validate_and_count_sequences(histogram, 512) <= 1.0003 * volume_bound
    assert (
        sum(
            min(plan[configuration], count)
            for configuration, count in lp_counts.items()
        )
        >= 0.99 * volume_bound
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = make_edge_case_documents() + [
        (100 + n, generate_text(n, n)) for n in range(60)
    ]
    rows += [(200 + n, "a " * n) for n in (62, 63, 64, 127)]
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(WORD_BPE_FILE)))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start // 64, start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )

    docs_df = with_conflicting_columns(table(spark, rows))
    assigned_df = assign_to_sequences(
        chunk_documents(docs_df, get_tokenizer_path(WORD_BPE_FILE), 64), 64
    )
    chunks = assigned_df.collect()
    sequences = assemble_sequences(assigned_df).collect()
    ids_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    }
    assert_gapless(chunks, 64)
    assert expected == Counter(
        (
            c.doc_id,
            c.piece,
            c.start,
            *ids_by_sequence[c.sequence_id][c.offset :][: c.length],
        )
        for c in chunks
    )
    assert len(sequences) <= math.ceil(sum(chunk.length for chunk in chunks) / 64) + 4


@pytest.mark.parametrize("length", [None, 0, 51])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 50"):
        assign_to_sequences(table(spark, [(5,), (length,)], "length bigint"), 50)
