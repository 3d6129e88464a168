import zlib
from collections import defaultdict

import numpy as np
import pytest

from tallymeans.llm import packing, packing_plan
from tests.helpers import get_physical_plan, collect_sorted_rows


def get_sequence_lengths(rows, window):
    """Return each sequence's token count, asserting that sequence ids and offsets are contiguous."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert all(n <= window for n in sequence_lengths.values())
    return list(sequence_lengths.values())


def test_chunks_are_not_split_when_padding_is_unlimited(documents, tokenizer_file):
    chunks_df = packing.chunk_documents(
        documents(["a " * 32] * 50), tokenizer_file, 1, 64, "<u2", 1
    )
    assert [row.length for row in chunks_df.collect()] == [33] * 50
    assert (
        "ids"
        not in get_physical_plan(chunks_df.select("length"))
        .partition("ReadSchema")[2]
        .split("\n")[0]
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(table, monkeypatch):
    monkeypatch.setattr(packing, "N_LANES", 16)
    rows = [(i, 0, 30 if i % 2 else 1 + i % 100, "old") for i in range(3000)]
    chunks_df = table(rows, "doc_id long, start long, length long, offset string")
    packed_df = packing.assign_chunks_to_sequences(chunks_df, 100)
    assert (
        len(get_sequence_lengths(packed_df.collect(), 100))
        <= 1.05 * sum(r[2] for r in rows) / 100
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        packing.assign_chunks_to_sequences(chunks_df.repartition(3), 100)
    )


def test_rejects_chunk_longer_than_context_window(table):
    with pytest.raises(Exception, match="from 1 to 8"):
        packing.assign_chunks_to_sequences(
            table([(1, 0, 9)], "doc_id long, start long, length long"), 8
        )


def test_least_squares_alone_finds_exact_packing():
    remaining_counts = np.zeros(11, np.int64)
    remaining_counts[[2, 3, 4, 6]] = 2 * 10**9, 2 * 10**9, 10**9, 10**9
    patterns = list(packing_plan.least_squares_patterns(remaining_counts))
    assert not remaining_counts.any()
    assert sum(pattern.n_sequences for pattern in patterns) == 2 * 10**9


@pytest.mark.parametrize("seed", range(5))
def test_repeat_counts_satisfy_kkt_conditions(seed):
    demand = np.append(
        0, np.random.default_rng(seed).integers(0, 1000, 40) / np.arange(1, 41)
    )
    combinations = packing_plan.exact_fit_combinations(demand > 0)
    assert (combinations.sum(axis=1) == 40).all()
    matrix = np.array([np.bincount(row, minlength=41)[1:] for row in combinations]).T
    weights = np.linspace(0.5, 2, 41)
    repeat_counts = packing_plan.solve_repeat_counts(combinations, demand, weights)
    negative_gradient = matrix.T @ (weights[1:] * (demand[1:] - matrix @ repeat_counts))
    assert (repeat_counts >= 0).all() and (negative_gradient < 0.01).all()
    assert np.allclose(negative_gradient[repeat_counts > 0], 0, atol=1e-6)


@pytest.mark.parametrize(
    "window, lengths",
    [
        (1, [1] * 5),
        (7, [4] * 9),
        (2048, [1] * 5000),
        (2048, [2048] * 3),
        (1000, range(1, 1001)),
    ],
)
def test_patterns_fit_window_and_match_length_histogram(window, lengths):
    patterns = packing_plan.plan_patterns(np.bincount(lengths, minlength=window + 1))
    assert all(sum(length_counts.elements()) <= window for length_counts, _ in patterns)
    packed_lengths = [
        length
        for length_counts, n in patterns
        for length in list(length_counts.elements()) * n
    ]
    assert sorted(packed_lengths) == sorted(lengths)
