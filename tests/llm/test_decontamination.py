"""Tests for benchmark decontamination by seed matching and local alignment. All items are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.llm import queries
from pricetrail.llm.decontamination import (
    benchmark_matches,
    flag_contamination,
    local_alignment,
)
from tests.comparing import assert_same_rows, get_sorted_column
from tests.llm.corpus import (
    make_documents_df,
    encoded,
    make_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(40, "item")


def make_items_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "item_id long, text string")


def compute_reference_score(item: list, passage: list) -> int:
    row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        prev_row, row = row, [0]
        for i, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    row[-1] - 1,
                    prev_row[i + 1] - 1,
                    prev_row[i] + (2 if passage_word == item_word else -1),
                )
            )
        best_score = max(best_score, *row)
    return best_score


def apply_random_edits(
    words: list[str], edit_rate: float, rng: random.Random
) -> list[str]:
    """Apply a deletion, substitution or insertion at each word with probability ``edit_rate``."""
    choices = (
        [[], ["other"], [word, "added"]] if rng.random() < edit_rate else [[word]]
        for word in words
    )
    return [word for options in choices for word in rng.choice(options)]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 5), max_size=20)
)
def test_local_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = local_alignment(np.array(item), np.array(passage))
    assert (
        score
        == compute_reference_score(item, passage)
        == compute_reference_score(item, passage[start:end])
    )


def test_edited_copy_scores_match_all_pairs_comparison(spark):
    rng = random.Random(3)
    items = [generate_text(rng.randint(20, 60), ("item", i)).split() for i in range(6)]
    copies = [
        apply_random_edits(rng.choice(items), rng.choice([0, 0.1, 0.2, 0.3, 0.9]), rng)
        for _ in range(40)
    ]
    texts = [
        [
            *generate_text(n * 7, n).split(),
            *copy,
            *generate_text(n % 3 * 40, -n).split(),
        ]
        for n, copy in enumerate(copies)
    ]
    pairs = [
        (n, m, compute_reference_score(items[m], texts[n]) / (2 * len(items[m])))
        for n in range(40)
        for m in range(6)
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    matches_df = benchmark_matches(
        docs_df, make_items_df(spark, list(enumerate(map(" ".join, items))))
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "score"),
        [pair for pair in pairs if pair[2] >= 0.5],
    )


def test_detects_copies_with_no_shared_trigrams(spark):
    item = generate_text(41, "item").split()
    with_substitutions = [
        "other" if i % 3 == 2 else word for i, word in enumerate(item)
    ]
    with_deletions = [word for word in with_substitutions if word != "other"]
    with_insertions = [
        word for i in range(0, len(item), 2) for word in (*item[i : i + 2], "added")
    ]
    copies = map(" ".join, [with_substitutions, with_deletions, with_insertions])
    texts = [
        f"{generate_text(200, i)} {copy} {generate_text(90, -i)}"
        for i, copy in enumerate(copies)
    ]
    matches_df = benchmark_matches(
        make_documents_df(spark, enumerate(texts)),
        make_items_df(spark, [(7, " ".join(item))]),
    )
    expected = [
        (i, compute_reference_score(item, text.split()) / (2 * len(item)))
        for i, text in enumerate(texts)
    ]
    assert_same_rows(matches_df.select("doc_id", "score"), expected)


def test_ignores_case_and_punctuation_and_does_not_flag_short_quotes(spark):
    reformatted_item = ", ".join(BENCHMARK_ITEM.replace("ba", "BA").split())
    rows = [
        (1, f"Ñandú: «{reformatted_item}»"),
        (2, f"{generate_text(50, 2)} {' '.join(BENCHMARK_ITEM.split()[:9])}"),
    ]
    copy_row, quote_row = (
        flag_contamination(
            make_documents_df(spark, rows), make_items_df(spark, [(7, BENCHMARK_ITEM)])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (
        copy_row.contaminated,
        copy_row.score,
        quote_row.contaminated,
        quote_row.score,
    ) == (True, 1, False, 0)
    assert (
        encoded(copy_row.text)[copy_row.match_start : copy_row.match_end]
        == reformatted_item.encode()
    )


def test_detects_item_with_high_document_frequency(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(20, doc_id)} {BENCHMARK_ITEM if doc_id % 3 == 0 else ''}",
        )
        for doc_id in range(300)
    ]
    matches_df = benchmark_matches(
        make_documents_df(spark, rows), make_items_df(spark, [(7, BENCHMARK_ITEM)])
    )
    assert get_sorted_column(matches_df, "doc_id") == list(range(0, 300, 3))


@pytest.mark.parametrize(
    "verbatim", [[], [(-1, BENCHMARK_ITEM)]], ids=["alone", "beside a verbatim copy"]
)
def test_detects_thousands_of_edited_copies(spark, verbatim):
    # Synthetic edit: replace every fourth word.
    edited_words = [
        "other" if i % 4 == 3 else word for i, word in enumerate(BENCHMARK_ITEM.split())
    ]
    rows = [
        (i, f"{generate_text(20, i)} {' '.join(edited_words)} {generate_text(9, -i)}")
        for i in range(2000)
    ]
    matches_df = benchmark_matches(
        make_documents_df(spark, rows + verbatim),
        make_items_df(spark, [(7, BENCHMARK_ITEM)]),
    )
    expected = [
        (doc_id, compute_reference_score(BENCHMARK_ITEM.split(), text.split()) / 80)
        for doc_id, text in rows + verbatim
    ]
    assert_same_rows(matches_df.select("doc_id", "score"), expected)


def test_handles_edge_case_documents_and_items(spark):
    rows = make_edge_case_documents()
    shared_text = generate_text(80, "ordinary")
    items = [
        (2, shared_text),
        (1, shared_text),
        (1, shared_text),
        (None, generate_text(70, "nameless")),
        (3, None),
        (4, ""),
        (5, "one two"),
    ]
    result_rows = flag_contamination(
        with_conflicting_columns(make_documents_df(spark, rows)),
        make_items_df(spark, items),
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text) for row in result_rows if row.first == "mine"], rows
    )
    matches = [
        (row.doc_id, row.item_id, row.n_items)
        for row in result_rows
        if row.contaminated
    ]
    assert_same_rows(matches, [(4, 1, 2), (4, 1, 2), (2**40, 1, 2), (None, None, 1)])


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        flag_contamination(
            make_documents_df(spark, []), make_items_df(spark, [(7, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    assert get_sorted_column(
        flag_contamination(
            make_documents_df(spark, [(1, BENCHMARK_ITEM)]), make_items_df(spark, [])
        ),
        "contaminated",
    ) == [False]


def test_benchmark_contamination_query_on_sample_data(spark, small_sample):
    items = [text for (text,) in read_rows(small_sample, "benchmark", "text")]
    rows = read_rows(small_sample, "documents", "doc_id", "text")
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in rows]
    assert_same_rows(
        queries.benchmark_contamination(spark, small_sample).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
