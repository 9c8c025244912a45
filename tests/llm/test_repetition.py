"""Tests for detecting repetition within a document."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.llm import queries
from pricetrail.llm.repetition import (
    lcp_array,
    flag_repetition,
    maximal_repeats,
    suffix_array,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    read_rows,
    with_conflicting_columns,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def find_repeated_word_positions(words: list[str]) -> list[int]:
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return sorted(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )


def compute_reference_counts(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(find_repeated_word_positions(words)),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=40))
def test_suffix_and_lcp_arrays_match_brute_force(values):
    symbols = [*values, 0]
    suffix_order = suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_order]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    expected_lcp = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in pairwise(suffixes)),
    ]
    assert lcp_array(np.array(symbols), suffix_order).tolist() == expected_lcp


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=30))
def test_maximal_repeats_match_brute_force(values):
    symbols = np.array([*values, 0])
    contexts_by_substring = defaultdict(list)
    for start, end in combinations(range(len(symbols)), 2):
        contexts_by_substring[tuple(values[start:end])].append(
            (symbols[start - 1], symbols[end])
        )
    expected = [
        (repeat, len(contexts))
        for repeat, contexts in contexts_by_substring.items()
        if len(repeat) >= 2 and all(len(set(side)) > 1 for side in zip(*contexts))
    ]
    suffix_order = suffix_array(symbols)
    repeats = maximal_repeats(
        symbols, suffix_order, lcp_array(symbols, suffix_order), 2
    )
    actual = [
        (tuple(values[suffix_order[first] :][:length]), last - first + 1)
        for length, first, last in repeats
    ]
    assert sorted(actual) == sorted(expected)


def test_repeat_length_and_coverage_limits_are_inclusive(spark):
    def make_text(repeat_length: int, num_words: int) -> str:
        words = [f"{i:04}" for i in range(num_words - repeat_length)]
        return " ".join(words + words[:repeat_length])

    rows = list(
        enumerate(
            [
                make_text(4, 10),
                make_text(5, 50),
                make_text(5, 49),
                make_text(100, 2000),
                make_text(101, 2000),
            ]
        )
    )
    result_df = flag_repetition(make_documents_df(spark, rows)).orderBy("doc_id")
    expected = [
        (0, 0.0, False),
        (5, 0.2, False),
        (5, 10 / 49, True),
        (100, 0.1, False),
        (101, 0.101, True),
    ]
    assert (
        result_df.select("longest_repeat", "covered_fraction", "repetitive").collect()
        == expected
    )


def test_edge_case_and_random_documents_match_reference(spark):
    rng = random.Random(4)
    rows = make_edge_case_documents() + [
        (n, " ".join(rng.choices(["a", "é"], k=n % 30))) for n in range(200)
    ]
    result_rows = (
        flag_repetition(with_conflicting_columns(make_documents_df(spark, rows)))
        .filter("kept = 'mine'")
        .collect()
    )
    assert_same_rows(
        [[row[name] for name in COUNT_COLUMNS] for row in result_rows],
        [compute_reference_counts(*row) for row in rows],
    )
    for row in result_rows:
        words = re.findall(WORD_PATTERN, row.text or "")
        assert [
            i for start, end in row.repeat_spans for i in range(start, end)
        ] == find_repeated_word_positions(words)
        assert row.repeat_chars == sum(
            len(words[i]) for i in find_repeated_word_positions(words)
        )


def test_handles_empty_input(spark):
    assert flag_repetition(make_documents_df(spark, [])).collect() == []


def test_repetition_rules_query_on_sample_data(spark, small_sample):
    result_rows = queries.repetition_rules(spark, small_sample).collect()
    rows = read_rows(small_sample, "documents", "doc_id", "text")
    assert_same_rows(
        [row[:6] for row in result_rows],
        [compute_reference_counts(*row) for row in rows],
    )
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_rows(small_sample, "labels", "doc_id", "quality")
        if quality
    }
    assert (
        np.mean([row.kept for row in result_rows if row.doc_id in high_quality_ids])
        > 0.97
    )
    assert not any(row.kept and row.base_failed for row in result_rows)
