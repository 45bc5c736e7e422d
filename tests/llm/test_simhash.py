"""Tests for SimHash fingerprints, bit-sliced Hamming search, and near-duplicate clustering."""

import random

import numpy as np
import pytest
import xxhash

from reviewlake.llm import queries
from reviewlake.llm.dedup.bit_slices import find_pairs_within_radius
from reviewlake.llm.dedup.components import connected_components
from reviewlake.llm.dedup.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    assign_component_ids,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    make_documents,
    generate_prose,
    read_texts_by_id,
    split_words,
)
from tests.support import records, collect_sorted_tuples


def reference_simhash(text: str) -> int:
    words = split_words(text.encode().lower().decode())
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    component_ids: dict[int, int] = {}
    for root in sorted(fingerprints):
        queue = [] if root in component_ids else [root]
        for node in queue:
            neighbors = [
                id
                for id, value in fingerprints.items()
                if (value ^ fingerprints[node]).bit_count() <= radius
            ]
            queue += [id for id in neighbors if id not in component_ids]
            component_ids |= dict.fromkeys(neighbors, root)
    return component_ids


def generate_fingerprint_cluster(
    count: int, bits: range, max_flips: int, seed: int
) -> list[int]:
    """Generate fingerprints around a random centre to simulate a large cluster of near-duplicates."""
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    return [
        centre ^ sum(2**bit for bit in rng.sample(bits, rng.randint(0, max_flips)))
        for _ in range(count)
    ]


def test_simhash_dedup_matches_brute_force(spark, corpus_dir):
    fingerprints = {
        id: reference_simhash(text) for id, text in read_texts_by_id(corpus_dir).items()
    }
    component_ids = reference_groups(fingerprints, 2)
    expected = [
        (id, f"{value:016x}", component_ids[id]) for id, value in fingerprints.items()
    ]
    assert collect_sorted_tuples(queries.simhash_dedup(spark, corpus_dir)) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_search_matches_brute_force_within_each_bucket(radius):
    fingerprints = generate_fingerprint_cluster(400, range(64), 6, seed=radius)
    bucket_sizes = [1, 62, 2, 64, 129, 1, 141]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    actual = [
        pair
        for pairs in find_pairs_within_radius(
            np.array(fingerprints, np.uint64), bucket_ends, radius
        )
        for pair in zip(*pairs)
    ]
    candidate_pairs = [(i, j) for i in range(400) for j in range(i + 1, bucket_ends[i])]
    assert sorted(actual) == [
        (a, b)
        for a, b in candidate_pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def test_splitting_oversized_buckets_preserves_components(spark, as_if_large):
    fingerprints = dict(
        enumerate(
            generate_fingerprint_cluster(500, range(40, 64), 7, seed=1)
            + generate_fingerprint_cluster(200, range(64), 4, seed=2)
        )
    )
    signed_rows = [
        (id, value - 2**64 * (value >> 63)) for id, value in fingerprints.items()
    ]
    component_ids = dict(
        assign_component_ids(
            spark.createDataFrame(signed_rows, "id long, fingerprint long"),
            bucket_limit=8,
        ).collect()
    )
    expected = reference_groups(fingerprints, 2)
    assert {id: component_ids[value] for id, value in signed_rows} == expected
    assert 2 < len(set(expected.values())) < 500


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    ).collect()
    star = [*range(1001, 1200), 2000]
    assert sorted(roots) == [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in star
    ]


def test_dedup_keeps_one_document_per_component(spark):
    long_text = generate_prose(1, 70_000)
    rows = [
        (5, long_text),
        (3, long_text + " end"),
        (3, long_text + " end"),
        (None, long_text),
        (7, generate_prose(2)),
        (8, None),
        (9, " "),
    ]
    docs = make_documents(spark, rows)
    deduplicated = collect_by_id(drop_near_duplicates(docs))
    assert_conflicting_columns_preserved(list(deduplicated.values()))
    assert {id: row["text"] for id, row in deduplicated.items()} == {
        3: long_text + " end",
        7: generate_prose(2),
        8: None,
    }

    component_rows = records(find_near_duplicates(docs))
    assert sorted(row["component_id"] for row in component_rows) == [
        3,
        3,
        3,
        3,
        7,
        8,
        8,
    ]
    assert {
        row["fingerprint"] % 2**64 for row in component_rows if row["doc_id"] == 5
    } == {reference_simhash(long_text)}
