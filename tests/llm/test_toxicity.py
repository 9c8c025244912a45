"""Tests for fuzzy matching, context windows and toxicity model fitting. The insults are synthetic test data."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.llm import queries
from pricetrail.llm.lexicon import Lexicon
from pricetrail.llm.toxicity import TermFinder, ToxicityModel, score_toxicity, sigmoid
from pricetrail.llm.toxicity_fit import fit_toxicity
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    encoded,
    make_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

MODEL = ToxicityModel(
    {"idiot": 6.0, "loser": 6.0, "worthless": 6.0, "blöd": 6.0},
    ordinary=frozenset({"closer"}),
)
LABELS_SCHEMA = "doc_id long, toxic int"


def score_texts(*texts: str | None, model: ToxicityModel = MODEL) -> list[float]:
    return sigmoid(
        TermFinder(model).features(list(map(encoded, texts)))[0] @ model.coefficients
    ).tolist()


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        previous, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    previous[i + 1] + 1,
                    previous[i] + (source_char != target_char),
                )
            )
    return row[-1]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("abñ", min_size=1, max_size=6), max_size=8),
    st.lists(
        st.tuples(st.text("abñx", min_size=1, max_size=9), st.integers(0, 2)),
        max_size=8,
    ),
)
def test_lexicon_finds_nearest_term_by_edit_distance(terms, lookups):
    words = [word for word, _ in lookups]
    edit_limits = np.array([max_edits for _, max_edits in lookups], int)
    for (word, max_edits), term_index, distance in zip(
        lookups, *Lexicon(terms).nearest(words, edit_limits), strict=True
    ):
        candidates = [
            pair
            for i, term in enumerate(terms)
            if (pair := (edit_distance(word, term), i))[0] <= max_edits
        ]
        assert (distance, term_index) == min(candidates, default=(0, -1))


@pytest.mark.parametrize(
    "text",
    [
        "What an IDIOT!",
        "such an idi0t",
        "id*ot",
        "a w0rthles plan",
        "so BLÖD…",
        'She wrote "fine" and left. Anyway nobody here doubts that he is an idiot, "period"',
        "> quoted line\nidiot",
    ],
)
def test_detects_abuse(text):
    assert score_texts(text)[0] > 0.5


@pytest.mark.parametrize(
    "text",
    [
        "come closer",
        "an idiosyncratic view",
        'The sign read "you idiot" in red.',
        "Er rief „du bist blöd“ und ging.",
        "He was called an idiot by the press.",
        "> you loser\nPlease be kind.",
    ],
)
def test_quotations_and_similar_words_are_not_flagged(text):
    assert score_texts(text)[0] < 0.5


def test_targeted_abuse_scores_higher_and_context_stays_within_document():
    targeted_score, baseline_score, _, adjacent_cues_score, _ = score_texts(
        "you idiot", "an idiot", 'you said "', "an idiot", '" you'
    )
    assert targeted_score > baseline_score == adjacent_cues_score


def test_edge_case_rows(spark):
    rows = [
        *make_edge_case_documents(),
        (30, generate_text(50_000, "long") + " you idiot"),
    ]
    scored = score_toxicity(
        with_conflicting_columns(make_documents_df(spark, rows)), MODEL
    ).filter("score = 'mine'")
    expected = [
        (doc_id, score_texts(text)[0], int(doc_id == 30)) for doc_id, text in rows
    ]
    assert_same_rows(scored.select("doc_id", "toxicity", "n_terms"), expected)
    assert [doc_id for doc_id, score, _ in expected if score >= 0.5] == [30]


@pytest.mark.parametrize(
    "labels",
    [[], [(4, 0)], [(None, 1), (4, None), (99, 1)], [(1, 1), (2, 0), (5, 1), (5, 0)]],
)
def test_fit_with_too_few_labels_learns_no_terms(spark, labels):
    docs = make_documents_df(spark, make_edge_case_documents())
    model = fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert (
        not model.terms
        and score_toxicity(docs, model).filter("toxicity >= 0.5").isEmpty()
    )


def test_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert (
        score_toxicity(
            docs, fit_toxicity(docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize("copies", [10, 280])
def test_fit_learns_only_toxic_terms_despite_near_duplicates(spark, copies):
    rng = random.Random(0)
    insults = ["numbskull", "dimwit", "loser"]
    toxic_texts = [
        f"{generate_text(40, i)} {' '.join(rng.sample(insults, 1 + i % 2))}"
        for i in range(60)
    ]
    toxic_texts += [f"{generate_text(300, 'copied')} dimwit {i}" for i in range(copies)]
    clean_texts = [
        generate_text(40, -i) + " closer" * (i % 50 == 0) for i in range(1, 500)
    ]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(559 + copies)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(
        make_documents_df(spark, enumerate(toxic_texts + clean_texts)), labels
    )
    assert sorted(model.terms) == sorted(insults) and "closer" in model.ordinary
    texts = [
        f"{generate_text(40, 'new')} {suffix}"
        for suffix in ("dimwit", "numbsku1l and dimw1t", 'said "dimwit"', "closer")
    ]
    assert [
        score > 0.5
        for score in score_texts(*texts, generate_text(300, "copied"), model=model)
    ] == [True] * 2 + [False] * 3


def test_max_labelled_limits_training_sample_size(spark):
    rows = [(doc_id, "dimwit" if doc_id % 2 else "hello") for doc_id in range(2000)]
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(2000)], LABELS_SCHEMA
    )
    weight = fit_toxicity(
        make_documents_df(spark, rows), labels, max_labelled=100
    ).terms["dimwit"]
    clean_sample_count = np.exp(weight) / 2
    assert 35 < clean_sample_count < 65


def test_query_precision_and_recall_on_held_out_labels(spark, large_sample):
    labels = {
        row[0]: row[1:]
        for row in read_rows(large_sample, "labels", "doc_id", "toxic", "quality")
    }
    result = queries.toxicity_scores(spark, large_sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    eval_rows = [
        (row.predicted, *labels[row.doc_id])
        for row in result
        if row.held_out and row.doc_id in labels
    ]
    predicted, is_toxic, is_prose = np.array(eval_rows, bool).T
    assert (
        is_toxic[predicted].mean() > 0.95
        and predicted[is_toxic & is_prose].mean() > 0.97
    )
    # Overall recall is lower because some junk documents keep their source text's label but not its words.
    assert predicted[is_toxic].mean() > 0.9
