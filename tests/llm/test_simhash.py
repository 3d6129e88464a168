import random
from collections import defaultdict

import pytest

from tallymeans.llm import groups, simhash
from tallymeans.llm.components import find_component_roots
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force


def label_components(corpus):
    """Return each document's fingerprint, component root and that component's smallest ``doc_id``."""
    fingerprints = [brute_force.simhash(text) for _, text in corpus]
    roots = brute_force.find_hamming_components(fingerprints, 3)
    doc_ids_by_root = defaultdict(list)
    for (doc_id, _), root in zip(corpus, roots):
        doc_ids_by_root[root] += [] if doc_id is None else [doc_id]
    return [
        (value, root, min(doc_ids_by_root[root], default=None))
        for value, root in zip(fingerprints, roots)
    ]


@pytest.mark.parametrize("zone_size, radius", [(2**15, 3), (4, 3), (4, 6), (4, 0)])
def test_components_match_brute_force_across_tile_and_zone_boundaries(
    table, monkeypatch, zone_size, radius
):
    monkeypatch.setattr(simhash, "TILE_SIZE", 5)
    monkeypatch.setattr(simhash, "ZONE_SIZE", zone_size)
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(80))]
    while len(fingerprints) < 500:
        flipped_bits = rng.sample(
            range(64), rng.choice([0, radius, radius, radius + 1])
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(2**bit for bit in flipped_bits)
        )
    signed_fingerprints = [(value + 2**63) % 2**64 - 2**63 for value in fingerprints]
    fingerprints_df = table(
        enumerate(signed_fingerprints), "doc_id long, fingerprint long"
    )
    result_df = simhash.with_components(fingerprints_df, radius).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        result_df.collect(),
        enumerate(brute_force.find_hamming_components(fingerprints, radius)),
    )


def test_component_root_is_smallest_node_in_chain_and_star_graphs(table):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 900)),
        (250, 250),
    ]
    roots = brute_force.find_connected_components(1000, edges)
    expected = [(node, root) for node, root in enumerate(roots) if node != root]
    assert_same_rows(
        collect_sorted_rows(find_component_roots(table(edges * 2, "a long, b long"))),
        expected,
    )
