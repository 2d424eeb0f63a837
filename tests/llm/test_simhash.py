import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from millrace.llm import queries
from millrace.llm.components import connected_components
from millrace.llm.documents import read_table
from millrace.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicates,
)
from millrace.sources.literals import create_dataframe
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    write_corpus,
    documents,
    generate_text,
)
from tests.support import collect_sorted_rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "radius, fixed",
    [(0, 0), (2, 0), (4, 0), (4, 0xFF00FF00FF00FF00), (4, (1 << 64) - 64)],
)
def test_masks_cover_all_bit_differences_within_radius(radius, fixed):
    masks = np.array(build_covering_masks(radius, fixed), np.uint64)
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    differences = np.array(
        [sum(bits) for bits in combinations(free_bits, radius)], np.uint64
    )
    assert (differences[:, None] & masks == 0).any(axis=1).all()
    assert (masks & fixed == fixed).all() and (masks != fixed).all()


def test_report_matches_brute_force(spark, sample_dir, tmp_path):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    rows += enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 200_000),
            generate_text(1, 199_990).upper(),
        ],
        -50,
    )
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)
    expected = [
        (i, f"{fingerprints[i]:016x}", component_id)
        for i, component_id in sorted(
            brute_force_connected_components(fingerprints, similar_pairs).items()
        )
    ]
    assert (
        collect_sorted_rows(
            queries.simhash_components(
                spark, write_corpus(documents(spark, rows), tmp_path)
            )
        )
        == expected
    )


@pytest.mark.parametrize("radius, bucket_size", [(4, 2048), (4, 64), (2, 8)])
def test_oversized_buckets_preserve_connectivity(spark, radius, bucket_size):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) - (1 << 63) for _ in range(3)]
    fingerprints = {
        rng.choice(centres)
        ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(9)))
        for _ in range(1500)
    }
    df = create_dataframe(spark, zip(fingerprints), "fingerprint long")
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % (1 << 64)).bit_count() <= radius
    ]
    edges = collect_sorted_rows(find_hamming_edges(df, radius, bucket_size))
    assert brute_force_connected_components(
        fingerprints, edges
    ) == brute_force_connected_components(fingerprints, similar_pairs)


def test_connected_components_on_path_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(1000, node) for node in range(1001, 3000)]
        + [(5, 4), (7, 7)]
    )
    roots = dict(
        collect_sorted_rows(
            connected_components(create_dataframe(spark, edges, "a long, b long"))
        )
    )
    assert roots == dict.fromkeys(range(61), roots[0]) | dict.fromkeys(
        range(1000, 3000), roots[1000]
    )
    assert roots[0] != roots[1000]


def test_deduplication_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "A  B"),
        (None, "a b"),
        (4, None),
        (5, ""),
        (6, "other"),
    ]
    rows += [(doc_id, "a b") for doc_id in range(10, 2000)]
    expected = [(None, "a b"), (2, "a b"), (4, None), (6, "other")]
    assert collect_sorted_rows(drop_near_duplicates(documents(spark, rows))) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    ]


def test_report_preserves_rows_with_null_and_duplicate_ids(spark):
    report = find_near_duplicates(
        documents(spark, [(2, "a"), (2, "a"), (None, "a"), (None, "b")])
    )
    assert collect_sorted_rows(report, "doc_id", "component_id") == [
        (None, None),
        (None, 2),
        (2, 2),
        (2, 2),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
