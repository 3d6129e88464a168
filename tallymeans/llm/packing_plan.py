"""Plan which chunk lengths to pack into each sequence, using only the length histogram.

Implements the method of Krell et al., "Efficient Sequence Packing without Cross-contamination"
(2021). Run time and plan size depend on the window size, not on the number of chunks.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Number of length bins for the least-squares solver, which gives about 22,000 combinations.
N_BINS = 512


class PackingPattern(NamedTuple):
    """``n_sequences`` sequences, each containing ``pieces[length]`` chunks of each length."""

    pieces: Counter
    n_sequences: int


def plan_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns covering exactly ``histogram[length]`` chunks of each positive length.

    Non-negative least squares assigns repeat counts to combinations of up to three lengths that
    fill the window. The counts are rounded, and the remaining chunks are packed greedily.
    """
    remaining = histogram.astype(np.int64)
    return [*least_squares_patterns(remaining), *greedy_patterns(remaining)]


def excess_padding_fractions(histogram: np.ndarray, max_padding: float) -> np.ndarray:
    """Return, per length, the fraction of chunks in sequences padded beyond ``max_padding``.

    All fractions are 0 if total padding, minus one sequence's worth, is within that ratio.
    """
    window = len(histogram) - 1
    n_overpadded = np.zeros(window + 1)
    n_padding = 0
    total_capacity = 0
    for chunk_counts, n_sequences in plan_patterns(histogram):
        padding = window - sum(length * n for length, n in chunk_counts.items())
        n_padding += padding * n_sequences
        total_capacity += window * n_sequences
        if padding > max_padding * window:
            for length, n in chunk_counts.items():
                n_overpadded[length] += n * n_sequences
    if n_padding - window <= max_padding * total_capacity:
        return np.zeros(window + 1)
    return n_overpadded / np.maximum(histogram, 1)


def least_squares_patterns(remaining: np.ndarray) -> Iterator[PackingPattern]:
    """Yield the least-squares patterns, subtracting their chunks from ``remaining`` in place."""
    window = len(remaining) - 1
    n_bins = min(N_BINS, window)
    # Round lengths up, so that lengths whose bins sum to n_bins always fit in the window.
    length_to_bin = -(-np.arange(window + 1) * n_bins // window)
    demand = np.bincount(length_to_bin, remaining)
    combinations = exact_fit_combinations(demand > 0)
    # Down-weight short chunks, which are easy to pack later, and frequent lengths, which must not
    # exhaust the complementary chunks.
    weights = np.linspace(0, 1, n_bins + 1) ** 2 / np.maximum(demand, 1)
    repeats = np.rint(solve_repeat_counts(combinations, demand, weights)).astype(
        np.int64
    )
    lengths_by_bin = np.split(
        np.arange(window + 1), np.flatnonzero(np.diff(length_to_bin)) + 1
    )

    # The solution may need more chunks than exist, so allocate the longest first.
    for index in sorted(
        np.flatnonzero(repeats), key=lambda row: -combinations[row, -1]
    ):
        candidates = [
            lengths_by_bin[bin_id] for bin_id in combinations[index] if bin_id
        ]
        n_needed = int(repeats[index])
        while n_needed and (
            chunk_counts := _select_longest_remaining(candidates, remaining)
        ):
            pattern = _take(chunk_counts, remaining, n_needed)
            n_needed -= pattern.n_sequences
            yield pattern


def exact_fit_combinations(occupied: np.ndarray) -> np.ndarray:
    """Return all triples ``a <= b <= c`` of occupied bins summing to the last; 0 means no chunk."""
    total = len(occupied) - 1
    a, b = np.triu_indices(total // 2 + 1)
    triples = np.column_stack([a, b, total - a - b])[a + 2 * b <= total]
    return triples[(occupied[triples] | (triples == 0)).all(axis=1)]


def solve_repeat_counts(
    combinations: np.ndarray, demand: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve for repeat counts ``x >= 0`` that minimise ``weights @ (A @ x - demand)**2``.

    Uses Lawson and Hanson's active-set method. The bin-by-combination matrix ``A`` has up to three
    entries per column and is never materialised. The inverse Gram matrix of the active columns is
    updated incrementally as columns enter and leave the active set.
    """
    active = np.empty(0, np.intp)
    repeats = np.empty(0)
    inverse = np.empty((0, 0))
    bin_ids = np.ascontiguousarray(combinations.T)

    def count_per_bin(columns: np.ndarray, counts: np.ndarray) -> np.ndarray:
        per_bin = np.bincount(
            bin_ids[:, columns].ravel(), np.tile(counts, 3), len(demand)
        )
        per_bin[0] = 0
        return per_bin

    rhs = (weights * demand)[bin_ids].sum(axis=0)
    for _ in range(6 * len(demand) if len(combinations) else 0):
        gains = (
            (weights * (demand - count_per_bin(active, repeats)))
            .take(bin_ids)
            .sum(axis=0)
        )
        best = gains.argmax()
        column = count_per_bin(np.array([best]), np.ones(1))
        gram_column = (weights * column)[bin_ids[:, active]].sum(axis=0)
        update_vector = np.append(inverse @ gram_column, -1)
        schur_complement = weights @ column**2 - gram_column @ update_vector[:-1]
        if (
            gains[best] <= 1e-7 * rhs.max()
            or schur_complement <= 1e-9 * weights @ column**2
        ):
            break
        inverse = np.pad(inverse, (0, 1))
        inverse += np.outer(update_vector, update_vector / schur_complement)
        active = np.append(active, best)
        repeats = np.append(repeats, 0)

        # Step towards the unconstrained optimum, dropping each column whose count reaches 0.
        while (negative := np.flatnonzero((optimum := inverse @ rhs[active]) < 0)).size:
            step_sizes = repeats[negative] / (repeats[negative] - optimum[negative])
            drop_idx = negative[step_sizes.argmin()]
            repeats = np.delete(
                repeats + step_sizes.min() * (optimum - repeats), drop_idx
            ).clip(0)
            inverse -= np.outer(
                inverse[drop_idx], inverse[drop_idx] / inverse[drop_idx, drop_idx]
            )
            inverse = np.delete(np.delete(inverse, drop_idx, 0), drop_idx, 1)
            active = np.delete(active, drop_idx)
        repeats = optimum
    return np.bincount(active, repeats, len(combinations))


def greedy_patterns(remaining: np.ndarray) -> Iterator[PackingPattern]:
    """Yield patterns until ``remaining`` is empty, filling each greedily from the longest chunk."""
    while remaining.any():
        available = remaining.copy()
        chunk_counts = Counter()
        capacity = len(remaining) - 1
        length = int(np.flatnonzero(available)[-1])
        while length:
            chunk_counts[length] += 1
            available[length] -= 1
            capacity -= length
            length = _select_next_length(available[: capacity + 1] > 0)
        yield _take(chunk_counts, remaining, int(remaining.max()))


def _select_next_length(available: np.ndarray) -> int:
    """Return the next chunk length for a capacity of ``len(available) - 1``, or 0 if none fits.

    Prefers a length that fills the capacity exactly, alone or with a second chunk; then the longest
    that leaves space for two median-length chunks; then the longest overall.
    """
    capacity = len(available) - 1
    lengths = np.flatnonzero(available)
    if available[capacity] or not lengths.size:
        return capacity if lengths.size else 0
    pair_fits = lengths[available[capacity - lengths]]
    triple_fits = lengths[lengths <= capacity - 2 * lengths[len(lengths) // 2]]
    return next(
        int(options[-1])
        for options in (pair_fits, triple_fits, lengths)
        if options.size
    )


def _select_longest_remaining(
    candidates: list[np.ndarray], remaining: np.ndarray
) -> Counter | None:
    """Select the longest remaining length from each array, or return ``None`` if one has none."""
    chunk_counts = Counter()
    for lengths in candidates:
        length = next(
            (n for n in lengths[::-1].tolist() if remaining[n] > chunk_counts[n]), None
        )
        if length is None:
            return None
        chunk_counts[length] += 1
    return chunk_counts


def _take(
    chunk_counts: Counter, remaining: np.ndarray, max_sequences: int
) -> PackingPattern:
    n_sequences = min(
        max_sequences,
        *(int(remaining[length]) // n for length, n in chunk_counts.items()),
    )
    for length, n in chunk_counts.items():
        remaining[length] -= n * n_sequences
    return PackingPattern(chunk_counts, n_sequences)
