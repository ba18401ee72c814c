"""Test SimHash clustering against all-pairs comparison, and connected components against depth-first search."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash

from inkprint.llm.components import EDGE_SCHEMA, connected_components
from inkprint.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    cluster_fingerprints,
)
from inkprint.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

SHARED_DOC_ID = -11
ROWS = [
    *edge_case_rows(),
    *((i, generate_text(40, i)) for i in range(20)),
    *((i, f"{generate_text(1_500, i % 3)} and {i}") for i in range(20, 50)),
]


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def find_connected_components(nodes, edges):
    neighbours, component_ids = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def reference_components(fingerprints, max_distance):
    fingerprints = [
        (doc_id, bits) for doc_id, bits in fingerprints if doc_id is not None
    ]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components({doc_id for doc_id, _ in fingerprints}, edges)


def test_report_matches_all_pairs_comparison(spark):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in ROWS]
    components = reference_components(fingerprints, 2)
    component_by_hash = {
        bits: components[doc_id] for doc_id, bits in fingerprints if doc_id is not None
    }
    report = find_near_duplicates(with_clashing_columns(documents(spark, ROWS)))
    assert to_multiset(report) == to_multiset(
        (doc_id, bits, component_by_hash.get(bits)) for doc_id, bits in fingerprints
    )
    assert len(set(component_by_hash.values())) < len(component_by_hash)


def test_keeps_one_row_per_component(spark):
    docs = with_clashing_columns(documents(spark, ROWS))
    deduped_rows = to_multiset(drop_near_duplicates(docs))
    components = reference_components(
        [(i, reference_fingerprint(text)) for i, text in ROWS], 2
    )
    assert deduped_rows <= to_multiset(docs)
    expected_ids = [*set(components.values()), None, None, SHARED_DOC_ID]
    assert to_multiset(row[:1] for row in deduped_rows.elements()) == to_multiset(
        zip(expected_ids)
    )


@pytest.mark.parametrize(
    ("max_distance", "max_shard_size"), [(0, 512), (1, 8), (2, 16), (3, 512)]
)
def test_clustering_matches_reference_for_chains_and_dense_clusters(
    spark, max_distance, max_shard_size
):
    rng, fingerprints = random.Random(max_distance), []

    def flip_random_bits(bits, n_flips):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))

    for _ in range(40):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(15):
            fingerprints.append(
                flip_random_bits(fingerprints[-1], rng.randint(0, max_distance + 1))
            )
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(1, 4)) for _ in range(600)
    ]
    rng.shuffle(fingerprints)
    rows = list(enumerate(map(signed, fingerprints)))
    fingerprints_df = create_small_dataframe(spark, rows, "id long, print long")
    clustered_df = cluster_fingerprints(
        fingerprints_df, max_distance, max_shard_size
    ).select("id", "component_id")
    assert to_multiset(clustered_df) == to_multiset(
        reference_components(rows, max_distance).items()
    )


def test_components_span_multiple_tasks(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-5_000, 5_000), 1_200)
    path = nodes[:400]
    star = nodes[400:800]
    sparse = nodes[800:]
    edges = [
        *zip(path, path[1:], strict=False),
        *((max(star), leaf) for leaf in star),
        *(tuple(rng.choices(sparse, k=2)) for _ in range(200)),
    ]
    edges_df = create_small_dataframe(spark, edges * 2, EDGE_SCHEMA).repartition(8)
    expected = [
        (node, root)
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    ]
    assert to_multiset(
        connected_components(edges_df, links_per_task=400)
    ) == to_multiset(expected)


def test_rejects_hamming_distance_above_index_limit(spark):
    with pytest.raises(ValueError, match="0 to 3 bits"):
        cluster_fingerprints(
            create_small_dataframe(spark, [], "id long, print long"), 4
        )
