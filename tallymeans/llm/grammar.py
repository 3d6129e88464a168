"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000), in NumPy."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymeans.llm.tasks import offsets_from_sizes

# Storing a rule costs as much as four 16-bit symbols, so it only saves space from the fifth use.
MIN_PAIR_COUNT = 5

# Compression stops after a round that removes at most this fraction of the symbols.
MIN_ROUND_GAIN = 0.01

# Use 16-bit symbols if that leaves room for this many rules.
_MIN_RULES = 4096


class Grammar(NamedTuple):
    """Token ids encoded as symbols, each either an id or a rule that expands to two symbols.

    Symbols below ``first_rule`` are token ids. Symbol ``first_rule + r`` expands to the pair
    ``rules[r]``, and to ``lengths[r]`` ids when fully expanded.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only symbols that overlap the range."""
        sizes = np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])
        bounds = offsets_from_sizes(sizes.take(self.symbols)) - start
        first, end = np.searchsorted(bounds, [1, stop - start])
        symbols = self.symbols[first - 1 : end]
        positions = bounds[first - 1 : end]

        ids = np.empty(stop - start, "<u4")
        while len(ids) and len(symbols):
            # A rule symbol written here is later overwritten by the first id of its expansion.
            ids[np.maximum(positions, 0)] = symbols
            pending = np.flatnonzero(symbols >= self.first_rule)
            left, right = self.rules.take(
                symbols.take(pending) - self.first_rule, axis=0
            ).T
            positions = positions.take(pending)
            right_positions = positions + sizes.take(left)
            in_range = np.concatenate([right_positions > 0, right_positions < len(ids)])
            symbols = np.concatenate([left, right])[in_range]
            positions = np.concatenate([positions, right_positions])[in_range]
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Build a grammar by repeatedly replacing frequent symbol pairs with new symbols.

    Each round replaces all frequent pairs at once. Where two overlap, the more frequent takes
    priority, as it would if pairs were replaced one at a time. An infrequent pair cannot become
    frequent later, so each round only counts positions whose pair was frequent or is new.
    """
    first_rule = int(ids.max(initial=0)) + 1
    symbols = ids.astype(symbol_dtype(first_rule))
    rules = np.empty((0, 2), symbols.dtype)
    sizes = np.ones(first_rule, "<u4")
    active_positions = np.arange(len(symbols) - 1)
    while True:
        capacity = np.iinfo(symbols.dtype).max - len(sizes)
        matches, ranks, candidates = _find_frequent_pairs(symbols, active_positions)
        selected, rule_ids, new_rules = _select_disjoint_pairs(
            matches, ranks, candidates, capacity
        )
        n_before = len(symbols)
        symbols[selected] = len(sizes) + rule_ids
        is_active = np.zeros(n_before, bool)
        keep_mask = np.ones(n_before, bool)
        is_active[matches] = is_active[selected - 1] = True
        keep_mask[selected + 1] = False
        keep_idx = np.flatnonzero(keep_mask)
        symbols = symbols.take(keep_idx)
        active_positions = np.flatnonzero(is_active.take(keep_idx[:-1]))
        rules = np.concatenate([rules, new_rules])
        sizes = np.concatenate([sizes, sizes[new_rules].sum(axis=1, dtype=sizes.dtype)])
        if len(selected) <= MIN_ROUND_GAIN * n_before:
            return Grammar(first_rule, rules, sizes[first_rule:], symbols)


def symbol_dtype(first_rule: int) -> np.dtype:
    """Return the dtype used for a grammar's symbols and rules."""
    return np.dtype("<u2" if first_rule + _MIN_RULES < 2**16 else "<u4")


def _find_frequent_pairs(
    symbols: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the ``positions`` that start a frequent pair, their ranks, and the pairs by rank."""
    pair_type = np.dtype(f"<u{2 * symbols.itemsize}")
    all_pairs = np.ndarray(
        max(len(symbols) - 1, 0), pair_type, symbols, strides=symbols.strides
    )
    pairs = all_pairs.take(positions)
    sorted_pairs = np.sort(pairs)
    # After sorting, a pair is frequent if it equals the entry MIN_PAIR_COUNT - 1 positions later.
    shifted = sorted_pairs[MIN_PAIR_COUNT - 1 :]
    distinct, excess_counts = np.unique(
        shifted[shifted == sorted_pairs[: len(shifted)]], return_counts=True
    )
    # Break ties randomly: in sorted order, a run of ascending ids would shrink by one per round.
    shuffled = np.random.default_rng(0).permutation(len(distinct))
    candidates = distinct[shuffled[np.argsort(-excess_counts[shuffled], kind="stable")]]
    ranks = pc.index_in(pairs, pa.array(candidates)).fill_null(-1).to_numpy()
    found = np.flatnonzero(ranks >= 0)
    return (
        positions.take(found),
        ranks.take(found),
        candidates.view(symbols.dtype).reshape(-1, 2),
    )


def _select_disjoint_pairs(
    positions: np.ndarray, ranks: np.ndarray, candidates: np.ndarray, max_rules: int
) -> tuple[np.ndarray, ...]:
    """Return non-overlapping pair positions, their rule ids, and up to ``max_rules`` new rules."""
    # Within a run of identical pairs, even positions take priority.
    priority = 2 * ranks + (positions & 1)
    is_disjoint = np.diff(positions) > 1
    is_selected = np.ones(len(positions), bool)
    is_selected[1:] &= is_disjoint | (priority[1:] < priority[:-1])
    is_selected[:-1] &= is_disjoint | (priority[:-1] < priority[1:])
    positions = positions.compress(is_selected)
    ranks = ranks.compress(is_selected)

    accepted = np.flatnonzero(np.bincount(ranks) >= MIN_PAIR_COUNT)[:max_rules]
    rule_ids = np.full(len(candidates), -1, np.int32)
    rule_ids[accepted] = np.arange(len(accepted))
    rule_ids = rule_ids.take(ranks)
    used = np.flatnonzero(rule_ids >= 0)
    return positions.take(used), rule_ids.take(used), candidates[accepted]
