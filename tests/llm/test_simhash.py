import random
import string
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import make_documents_df, generate_text, read_rows, split_words
from tests.support import assert_same_rows
from tillhouse.llm.pigeonhole import (
    allocate_thresholds,
    choose_partition_count,
    group_bits,
    plan_search,
)
from tillhouse.llm.queries import find_near_duplicates
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicate_groups,
)


def compute_reference_simhash(text: str | None) -> int:
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_clustered_fingerprints() -> list[int]:
    """Generate chains of fingerprints in which consecutive values differ by up to six bits.

    Most chains share their lowest 26 bits to simulate data skew.
    """
    rng, fingerprints = random.Random(5), set()
    for chain in range(150):
        value = rng.getrandbits(64) << (26 if chain < 120 else 0) & (2**64 - 1)
        for _ in range(10):
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(26 if chain < 120 else 0, 64), rng.randint(1, 6)
                )
            )
            fingerprints.add(value)
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


def test_near_duplicate_query_matches_all_pairs_comparison(spark, corpus_dir):
    fingerprints = {
        doc_id: compute_reference_simhash(text)
        for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text")
    }
    edges = [
        (a, b)
        for a, b in product(fingerprints, fingerprints)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    expected = [
        (i, f"{fingerprints[i]:016x}", component)
        for i, component in find_connected_components(fingerprints, edges).items()
    ]
    result_df = find_near_duplicates(spark, corpus_dir)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "distance, n_partitions, tile_side",
    [(4, None, 2048), (4, 3, 3), (3, 2, 50), (6, 9, 16)],
)
def test_connected_components_are_independent_of_partitioning_and_tiling(
    spark, distance, n_partitions, tile_side
):
    fingerprints = make_clustered_fingerprints()
    bits = np.array(fingerprints).view(np.uint64)
    expected_edges = [
        (fingerprints[a], fingerprints[b])
        for a, b in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= distance)
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = build_hamming_edges(
        fingerprints_df, distance, n_partitions, tile_side
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected_edges
    )


def test_search_plan_skips_skewed_partition(spark):
    fingerprints = np.array(make_clustered_fingerprints())
    plan = plan_search(
        spark.createDataFrame(
            [(value,) for value in fingerprints.tolist()], "fingerprint bigint"
        ),
        4,
    )
    thresholds = plan.thresholds(fingerprints)
    assert (thresholds.sum(0) == 4 - len(plan.partitions) + 1).all()
    has_hot_key = fingerprints % 2**26 == 0
    assert (thresholds[:, has_hot_key].min(0) == -1).all() and (
        thresholds[:, ~has_hot_key] == 0
    ).all()


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 6, 50))
    thresholds, min_costs = allocate_thresholds(costs)
    candidate_costs = [
        costs[0, a] + costs[1, b] + costs[2, 5 - a - b]
        for a in range(6)
        for b in range(6 - a)
    ]
    assert np.allclose(min_costs, np.min(candidate_costs, axis=0))
    assert np.allclose(
        sum(costs[p, thresholds[p] + 1, np.arange(50)] for p in range(3)), min_costs
    )


def test_correlated_bits_share_a_partition_and_larger_corpora_use_fewer_partitions():
    group_ids = np.arange(64) % 4
    assert [
        len(set(group_ids[bits]))
        for bits in group_bits((group_ids[:, None] == group_ids) * -0.5, 4)
    ] == [1] * 4
    assert [
        choose_partition_count(size, 4) for size in (10**4, 10**8, 10**11)
    ] == [5, 3, 2]


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    long_text = generate_text(1, 3000)
    short_text = generate_text(2, 50)
    rows = [
        (5, long_text),
        (5, long_text),
        (None, short_text),
        (8, None),
        (9, " "),
        (None, long_text),
        (6, long_text + " more"),
        (None, short_text),
    ]
    docs_df = make_documents_df(spark, rows, clashing=True)
    groups_df = find_near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert_same_rows(
        groups_df,
        [(5, 5), (5, 5), (None, None), (8, 8), (9, 8), (None, 5), (6, 5), (None, None)],
    )
    assert_same_rows(drop_near_duplicates(docs_df), docs_df.collect()[1:4])
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
