"""Tests for Golay code keys and SimHash near-duplicate grouping."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pricetrail.llm import queries
from pricetrail.llm.golay import GolayDecoder
from pricetrail.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    encoded,
    make_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

UINT64_MASK = 2**64 - 1


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", encoded(text).lower())
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def group_by_hamming_distance(fingerprints, max_distance: int) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        (
            pair
            for pair in pairs
            if ((pair[0] ^ pair[1]) & UINT64_MASK).bit_count() <= max_distance
        ),
    )


def compute_reference_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    groups = group_by_hamming_distance(
        [fingerprint for _, fingerprint in doc_fingerprints], 2
    )
    docs_with_id = [pair for pair in doc_fingerprints if pair[0] is not None]
    group_ids = {
        fingerprint: min(
            (
                doc_id
                for doc_id, candidate in docs_with_id
                if candidate in groups[fingerprint]
            ),
            default=None,
        )
        for fingerprint in groups
    }
    return [
        (doc_id, fingerprint, group_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_golay_code_is_perfect():
    home_keys = GolayDecoder().nearby(np.arange(1 << 23, dtype=np.int32))[:, 0]
    assert set(np.bincount(home_keys)) == {1 << 11} and home_keys.max() == (1 << 12) - 1


def test_probe_keys_include_home_key_after_up_to_two_bit_flips():
    decoder = GolayDecoder()
    error_masks = np.array(
        [1 << a | 1 << b for a in range(64) for b in range(a + 1)], np.uint64
    ).view(np.int64)
    for fingerprint in [
        0,
        -1,
        *np.random.default_rng(0).integers(-(2**63), 2**63, 200),
    ]:
        home_keys = decoder.keys(np.array([fingerprint]))[:, :, :1]
        assert (
            (decoder.keys(fingerprint ^ error_masks) == home_keys)
            .any(axis=(1, 2))
            .all()
        )


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(2, 1000), (2, 3), (1, 1000), (1, 3), (0, 3)]
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, distance, max_bucket
):
    rng, fingerprints = random.Random(2), set()
    for centre in [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(20))]:
        for _ in range(rng.choice([2, 6, 60])):
            fingerprints.add(
                (
                    centre
                    ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
                )
                - 2**63
            )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = build_fingerprint_edges(fingerprints_df, distance, max_bucket).collect()
    assert find_connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark):
    text = generate_text(4000, "copied")
    rows = [
        *make_edge_case_documents(),
        (20, text),
        (21, text + " more"),
        (None, text.replace("ba", "BA").replace(" ", "\t")),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    expected = compute_reference_groups(rows)
    actual = [
        (row[0], row[1] & UINT64_MASK, row[2])
        for row in near_duplicate_groups(docs).collect()
    ]
    assert_same_rows(actual, expected)
    assert [group_id for _, _, group_id in expected[-3:]] == [20, 20, 20]

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [rows[i] for i in (0, 3, 5, 6, 7, 9, 10, 11, 12, 13, 14)],
    )


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_query_on_sample_data(spark, tiny_sample):
    expected = compute_reference_groups(
        read_rows(tiny_sample, "documents", "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
    assert_same_rows(queries.simhash_groups(spark, tiny_sample), expected_hex)
