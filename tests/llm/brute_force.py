"""Brute-force reference implementations of the text operators."""

import hashlib
import re
import struct
from collections import Counter

import numpy as np
import xxhash

SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def encode_token_ids(tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def pack_token_ids(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def compute_text_signals(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def simhash(text: str) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(n_nodes: int, edges) -> list[int]:
    """Return the smallest node id in each node's connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def find_hamming_components(fingerprints: list[int], radius: int) -> list[int]:
    pairs = ((i, j) for i in range(len(fingerprints)) for j in range(i))
    edges = [
        (i, j)
        for i, j in pairs
        if ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= radius
    ]
    return find_connected_components(len(fingerprints), edges)


def find_known_secrets(text: str) -> list[tuple[str, int, int]]:
    assignments = re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *m.span()) for m in assignments if len(m[2]) >= 6]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def apply_bpe_merges(symbols: list[str], merges: list[tuple[str, str]]) -> list[str]:
    """Apply byte-pair encoding by repeatedly merging the lowest-rank pair, leftmost first."""
    ranks, symbols = {pair: rank for rank, pair in enumerate(merges)}, list(symbols)
    while candidates := [
        (ranks[p], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


def assert_gradients(weights: dict, loss_fn, gradients: dict) -> None:
    """Check each gradient against a central difference of ``loss_fn`` in a random direction."""
    rng = np.random.default_rng(0)
    for name, gradient in gradients.items():
        step = 1e-6 * rng.normal(size=weights[name].shape)
        loss_plus, loss_minus = (
            loss_fn(weights | {name: weights[name] + sign * step}) for sign in (1, -1)
        )
        assert np.isclose(
            (loss_plus - loss_minus) / 2, (gradient * step).sum(), 1e-4, 1e-13
        ), name
