"""Check SimHash clustering against a brute-force pairwise comparison of fingerprints."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from editlife.llm.simhash import (
    SimHashConfig,
    covering_masks,
    near_duplicate_groups,
    spanning_links,
    without_near_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up_corpus import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_clashing,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = np.array(
        [
            xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
            for start in shingle_starts
        ],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def find_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def brute_force_clusters(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    clusters = find_connected_components(fingerprints, find_near_pairs(fingerprints, 2))
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in clusters[fingerprint] and row[0] is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(1), []
    for _ in range(4):
        words = generate_text(rng, 900).split()
        for _ in range(25):
            words[rng.randrange(len(words))] = "Changed"
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, texts[0]),
        (500, "TWO\twords"),
        *make_edge_case_rows(),
    ]


def test_clusters_match_brute_force_on_near_duplicates_and_edge_cases(hot_spark, rows):
    expected = list(brute_force_clusters(rows))
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 20
    assert_same_rows(near_duplicate_groups(create_corpus_df(hot_spark, rows)), expected)


def test_deduplication_keeps_one_full_row_per_cluster(spark, rows):
    expected = {
        row
        for row, (doc_id, _, component_id) in zip(rows, brute_force_clusters(rows))
        if doc_id == component_id
    }
    assert_same_rows(
        without_near_duplicates(create_corpus_df(spark, rows)),
        map(with_clashing, expected),
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("agreed", [0, 0xF0F0_1234_FFFF_0001, 2**64 - 2**5])
def test_masks_cover_all_bit_flips_within_hamming_radius(agreed, radius):
    masks = covering_masks(agreed, radius)
    assert len(masks) < 2 ** (radius + 1) and all(
        mask & agreed == agreed for mask in masks
    )
    for flipped_bits in combinations(
        [1 << bit for bit in range(64) if not agreed >> bit & 1], radius
    ):
        assert any(not mask & sum(flipped_bits) for mask in masks)


@pytest.mark.parametrize(
    "simhash",
    [SimHashConfig(bucket_size=4), SimHashConfig(max_distance=3, bucket_size=30)],
    ids=str,
)
def test_splitting_oversized_buckets_preserves_connected_components(spark, simhash):
    rng = random.Random(2)
    varying_bits = rng.sample(range(63), 10 + 3 * simhash.max_distance) + [63]
    values = {
        to_signed_int64(sum(rng.getrandbits(1) << bit for bit in varying_bits))
        for _ in range(900)
    }
    edges = spanning_links(
        spark.createDataFrame([(value,) for value in values], "fingerprint long"),
        simhash,
    ).collect()
    expected = find_connected_components(
        values, find_near_pairs(values, simhash.max_distance)
    )
    assert (
        50 < len(set(expected.values())) < 700
        and find_connected_components(values, edges) == expected
    )


def test_empty_corpus_returns_no_rows(spark):
    assert near_duplicate_groups(create_corpus_df(spark, [])).collect() == []
