"""Tests for external-memory suffix sorting and the substring deduplication built on it."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.llm import queries
from pricetrail.llm.induced_sorting import MAX_LCP, sorted_suffixes
from pricetrail.llm.spill import SpillQueue, SpillStore
from pricetrail.llm.substring_dedup import remove_repeated_strings
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    encoded,
    make_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)


def assert_suffixes_sorted(blocks: list[list[bytes]], store: SpillStore) -> None:
    suffixes, offset = {}, 0
    for string in (string for block in blocks for string in block):
        suffixes |= {offset + start: string[start:] for start in range(len(string))}
        offset += len(string) + 1
    actual = [
        row
        for block in sorted_suffixes(blocks, store)
        for row in zip(*(column.tolist() for column in block))
    ]
    assert sorted(position for position, _, _ in actual) == sorted(suffixes)
    ordered = [suffixes[position] for position, _, _ in actual]
    assert ordered == sorted(ordered, reverse=True)
    lcp_lengths = [
        min(len(os.path.commonprefix(pair)), MAX_LCP)
        for pair in zip([b"", *ordered], [*ordered, b""])
    ]
    assert [row[1:] for row in actual] == list(zip(lcp_lengths, lcp_lengths[1:]))


def compute_reference_substring_dedup(
    rows: list[tuple], min_length: int
) -> list[tuple]:
    """Return each row's ID, removed spans and remaining bytes by brute-force counting of sliding windows."""
    texts = [encoded(text) for _, text in rows]
    window_counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            if window_counts[text[start : start + min_length]] > 1:
                removed_mask[start : start + min_length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(text)), removed_mask.tolist().__getitem__
            )
            if is_removed
        ]
        results.append(
            (
                doc_id,
                [(run[0], run[-1] + 1) for run in runs],
                np.frombuffer(text, "u1")[~removed_mask].tobytes(),
            )
        )
    return results


def assert_removes_duplicate_substrings(
    spark, rows: list[tuple], min_length: int, **options
) -> None:
    result = remove_repeated_strings(
        with_conflicting_columns(make_documents_df(spark, rows)), min_length, **options
    ).collect()
    actual = [
        (row.doc_id, [tuple(span) for span in row.removed_spans], bytes(row.kept))
        for row in result
    ]
    assert_same_rows(actual, compute_reference_substring_dedup(rows, min_length))
    assert all(
        row.n_bytes == len(encoded(row.text)) == row.n_removed + len(row.kept)
        for row in result
    )
    assert all(row.key == row["a.b"] == "mine" for row in result)


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\0é", max_size=30).map(str.encode), max_size=5), max_size=4
    ),
    st.sampled_from([2_000, 20_000, 1 << 20]),
)
def test_suffixes_are_sorted_with_correct_lcp_lengths(
    tmp_path_factory, blocks, memory_bytes
):
    with SpillStore(str(tmp_path_factory.getbasetemp()), memory_bytes) as store:
        assert_suffixes_sorted(blocks, store)


@pytest.mark.parametrize("memory_bytes", [100_000, 1 << 24])
def test_suffix_sort_handles_runs_periodic_strings_and_deep_recursion(
    tmp_path, memory_bytes
):
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    strings = [
        fibonacci,
        b"a" * 300 + b"b",
        b"b" * 270 + b"a" * 280,
        b"ab" * 300,
        bytes(range(256)),
        fibonacci[5:700],
    ]
    with SpillStore(str(tmp_path), memory_bytes) as store:
        assert_suffixes_sorted([strings[:2], strings[2:]], store)


def test_oversized_shard_spills_to_disk_and_cleans_up(tmp_path):
    strings = [
        generate_text(30, seed % 150).encode()[seed % 7 :] for seed in range(240)
    ]
    with SpillStore(str(tmp_path), memory_bytes=40_000) as store:
        assert_suffixes_sorted(
            [strings[start : start + 3] for start in range(0, len(strings), 3)], store
        )
    assert store.files_written > 1000 and not list(tmp_path.iterdir())


def test_spill_queue_order_is_stable_across_merges(tmp_path):
    keys = np.random.default_rng(0).integers(0, 40, 6000)
    with SpillStore(tmp_path.as_uri(), memory_bytes=20_000) as store:
        queue = SpillQueue(store)
        for indices in np.array_split(np.arange(keys.size), 150):
            queue.push(pa.record_batch({"key": keys[indices], "arrival": indices}))
        popped = [queue.pop_below(7), *queue]
    assert (
        pa.concat_batches(popped)["arrival"].to_pylist()
        == keys.argsort(kind="stable").tolist()
    )


def test_duplicates_must_meet_min_length_without_crossing_document_boundaries(spark):
    shared = generate_text(60, "shared").encode().decode("ascii", "ignore")
    rows = [
        (1, "1" + shared[:200] + "1"),
        (2, "22" + shared[:200] + "2"),
        (3, "3" + shared[50:249] + "3"),
        (4, "4" + shared[50:249] + "4"),
        (5, shared[:100]),
        (6, shared[100:200]),
        (7, "x" * 201),
        (8, "y" * 200),
    ]
    result = remove_repeated_strings(make_documents_df(spark, rows, partitions=1))
    assert [row.n_removed for row in result.orderBy("doc_id").collect()] == [
        200,
        200,
        0,
        0,
        0,
        0,
        201,
        0,
    ]


def test_edge_case_rows(spark):
    assert_removes_duplicate_substrings(spark, make_edge_case_documents(), 200)


def test_empty_input(spark):
    assert_removes_duplicate_substrings(spark, [], 200)


@pytest.mark.parametrize("options", [{}, {"max_variants": 2}, {"memory_bytes": 60_000}])
def test_results_are_unaffected_by_anchor_skew_or_low_memory(spark, options):
    rng = random.Random(1)
    passages = [generate_text(num_words, num_words) for num_words in (3, 5, 8, 14)] + [
        "ab" * 13,
        "z" * 25,
    ]
    rows = [
        (
            doc_id,
            " ".join(
                rng.choice([*passages, generate_text(4, doc_id)]) for _ in range(3)
            ),
        )
        for doc_id in range(40)
    ]
    assert_removes_duplicate_substrings(spark, rows + rows[:2], 24, **options)


def test_query_on_sample_data(spark, tiny_sample):
    rows = read_rows(tiny_sample, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(encoded(text)),
            len(encoded(text)) - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, remaining_bytes) in zip(
            rows, compute_reference_substring_dedup(rows, 200)
        )
    ]
    assert_same_rows(queries.substring_dedup(spark, tiny_sample), expected)
