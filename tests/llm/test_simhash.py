"""Test SimHash fingerprints, edges and connected components against naive implementations."""

from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from isotherm.llm import queries, simhash
from isotherm.llm.components import connected_components
from tests.llm.support import (
    ODD_TEXTS,
    documents,
    ascii_lower,
    prose,
    with_conflicting_columns,
    words_of,
)


def naive_fingerprint(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = [
        words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    votes = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in votes), 2
    )


def naive_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def naive_hamming_pairs(fingerprints: dict, max_distance: int) -> list[tuple]:
    keys = list(fingerprints)
    bits = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    is_close = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    return [(keys[a], keys[b]) for a, b in np.argwhere(is_close)]


def make_near_duplicates(count: int) -> list[str]:
    """Return variants of one text, each with a different word replaced."""
    words = prose(7, 500).split()
    return [
        " ".join([*words[: 9 * i], "changed", *words[9 * i + 1 :]])
        for i in range(count)
    ]


def test_components_match_naive_implementation(spark):
    texts = (
        ODD_TEXTS + make_near_duplicates(30) + [prose(seed) for seed in range(3, 20)]
    )
    fingerprints = dict(enumerate(map(naive_fingerprint, texts)))
    expected = naive_connected_components(
        fingerprints, naive_hamming_pairs(fingerprints, 4)
    )
    assert len(set(expected.values())) < len(set(fingerprints.values()))

    docs = with_conflicting_columns(
        documents(spark, texts), "fingerprint", "component_id", "key", "root"
    )
    rows = sorted(simhash.near_duplicates(docs).collect())
    assert [(row.fingerprint % 2**64, row.component_id) for row in rows] == [
        (fingerprints[doc_id], expected[doc_id]) for doc_id in fingerprints
    ]


def test_groups_full_corpus_and_returns_hex_fingerprints(spark, corpus, texts):
    fingerprints = {doc_id: naive_fingerprint(text) for doc_id, text in texts.items()}
    component_ids = naive_connected_components(
        fingerprints, naive_hamming_pairs(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(queries.near_duplicate_groups(spark, corpus).collect()) == expected


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(4, 2), (3, 8), (5, 16), (0, 2)]
)
def test_spanning_edges_preserve_connectivity_in_skewed_buckets(
    spark, distance, segment_bits
):
    rng = Random(0)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.choice([fingerprints[2], rng.choice(fingerprints)]) ^ flip_mask
        )
    fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = simhash.find_spanning_edges(
        df, distance, segment_bits, tile_rows=16
    ).collect()
    expected = naive_hamming_pairs(dict(zip(fingerprints, fingerprints)), distance)
    assert naive_connected_components(
        fingerprints, edges
    ) == naive_connected_components(fingerprints, expected)


def test_embedding_encodes_popcount_per_segment(spark):
    fingerprint = F.lit(0x5A_FF_00_81 - 2**63)
    embedding = spark.range(1).select(simhash.embedding(fingerprint, 8)).first()[0]
    assert embedding == 0x01_00_00_00_0F_FF_00_03


@pytest.mark.parametrize("points", [10, 10**8, 10**11])
def test_four_bit_flips_leave_at_least_one_lsh_mask_unaffected(points):
    masks = simhash.build_lsh_masks(points, 4, 2)
    rng = Random(0)
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in masks)


def test_long_chains_and_hubs_resolve_to_component_roots(spark):
    chain = Random(0).sample(range(100), 40)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(200, 300))]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:5], (600, 600), (601, None)], "a long, b long"
    )
    roots = naive_connected_components({node for edge in edges for node in edge}, edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert sorted(connected_components(edges_df).collect()) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (prose(seed) for seed in range(4))
    expected = [(1, a), (5, b), (5, c), (None, d), (8, None)]
    ids, texts = zip(*expected, (1, a), (2, a.upper()), (None, a), (None, d), (9, " "))
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "fingerprint", "component_id"
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated.collect()), key=repr) == sorted(
        expected, key=repr
    )
