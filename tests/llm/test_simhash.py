import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tabulant.llm.components import connected_components
from tabulant.llm.kernels import golay
from tabulant.llm.kernels.forests import find_component_roots, spanning_edges
from tabulant.llm.queries import near_duplicate_components
from tabulant.llm.simhash import (
    drop_near_duplicates,
    fingerprint_edges,
    near_duplicate_groups,
)
from tabulant.operators import joins
from tests.llm.texts import EDGE_CASE_ROWS, ascii_lower, ascii_words, generate_prose
from tests.support import assert_rows


def reference_simhash(text):
    words = ascii_words(ascii_lower(text))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_groups(edges):
    groups = {}
    for left, right in edges:
        left_group = groups.setdefault(left, {left})
        right_group = groups.setdefault(right, {right})
        if left_group is not right_group:
            left_group |= right_group
            groups |= dict.fromkeys(right_group, left_group)
    return {frozenset(group) for group in groups.values()}


def close_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def clustered_fingerprints(count):
    rng = random.Random(0)
    centers = [rng.getrandbits(64) for _ in range(3)]
    bit_samples = (rng.sample(range(64), rng.randrange(7)) for _ in range(count))
    masks = (sum(1 << bit for bit in bits) for bits in bit_samples)
    return sorted({(rng.choice(centers) ^ mask) - 2**63 for mask in masks})


def test_query_matches_brute_force(spark, data_dir, sample):
    fingerprints = {
        doc_id: reference_simhash(doc["text"]) for doc_id, doc in sample.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = {
        doc_id: min(group) for group in find_connected_groups(edges) for doc_id in group
    }
    expected = [
        (i, f"{value:016x}", component_ids.get(i, i))
        for i, value in fingerprints.items()
    ]
    assert_rows(near_duplicate_components(spark, data_dir), expected)


def test_golay_code_is_perfect():
    indices = golay.Decoder().indices(np.arange(0, 2**23, 2**11), np.arange(2**11))
    assert set(np.bincount(indices.ravel(), minlength=4096)) == {2048}


def test_fingerprints_at_hamming_distance_four_share_a_key():
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 4)], "u8"
    )
    decoder = golay.Decoder()
    for seed, batch in enumerate(np.array_split(masks.view(np.int64), 500)):
        center = np.random.default_rng(seed).integers(-(2**63), 2**63, 1)
        rows, keys = decoder.keys(center ^ batch)
        assert len(set(rows[np.isin(keys, decoder.keys(center)[1])])) == len(batch)


def test_large_bucket_produces_spanning_forest():
    fingerprints = clustered_fingerprints(900)
    left, right = spanning_edges(
        np.zeros(len(fingerprints), np.int64), np.array(fingerprints), 4
    )
    assert find_connected_groups(
        zip(left.tolist(), right.tolist())
    ) == find_connected_groups(close_pairs(fingerprints))
    assert len(left) < len(fingerprints)


@pytest.mark.parametrize("distance, bucket_rows", [(4, 100_000), (4, 10), (2, 50)])
def test_components_match_brute_force_for_any_bucket_size(table, distance, bucket_rows):
    fingerprints = clustered_fingerprints(600)
    edges_df = fingerprint_edges(
        table("fingerprint long", zip(fingerprints)), distance, bucket_rows
    )
    assert find_connected_groups(edges_df.collect()) == find_connected_groups(
        close_pairs(fingerprints, distance)
    )


def test_graph_contraction_handles_long_chains_and_stars(table):
    edges = [(i, i + 1) for i in range(300) if i % 100] + [
        (-1, i) for i in range(1000, 1200)
    ]
    edges += [(2000, 2001)]
    components_df = connected_components(
        table("left long, right long", edges), edges_per_task=40
    )
    assert find_connected_groups(components_df.collect()) == find_connected_groups(
        edges
    )
    nodes, roots = find_component_roots(*np.array(edges).T)
    assert set(roots) == {-1, 1, 101, 201, 2000} and components_df.count() == len(nodes)


def test_deduplicates_skewed_group_to_one_document(documents, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    duplicate = generate_prose(0, 30)
    texts = [
        generate_prose(1, 30),
        *[duplicate, duplicate.upper().replace(" ", "\n")] * 4000,
        generate_prose(2, 30),
    ]
    assert_rows(
        drop_near_duplicates(documents(texts)).select("doc_id"), [(0,), (1,), (8001,)]
    )


def test_handles_edge_case_rows(awkward):
    def build_expected_row(doc_id, text):
        fingerprint = reference_simhash(text)
        return (
            doc_id,
            fingerprint - (fingerprint >> 63 << 64),
            doc_id if fingerprint else 0,
        )

    assert_rows(
        near_duplicate_groups(awkward),
        [build_expected_row(*row[:2]) for row in EDGE_CASE_ROWS],
    )
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    counts = Counter(row.doc_id for row in deduplicated_df.collect())
    assert counts == {0: 1, 3: 1, 4: 1, 5: 1, 6: 2, None: 2, -7: 1}


def test_handles_empty_input_and_rejects_invalid_max_distance(no_documents):
    assert drop_near_duplicates(no_documents).count() == 0
    with pytest.raises(ValueError, match="0 to 4 bits"):
        near_duplicate_groups(no_documents, max_distance=5)
