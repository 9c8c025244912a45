"""Tests for the context-mixing language model and its unigram baseline."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from pricetrail.llm import context_mixing, queries
from pricetrail.llm.context_mixing import (
    ContextMixingModel,
    score_context_mixing,
    train_context_mixing,
)
from pricetrail.llm.mixer import BitPredictors, Mixer
from pricetrail.llm.unigrams import count_tokens, score_unigrams
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    encoded,
    make_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark) -> ContextMixingModel:
    return train_context_mixing(
        make_documents_df(
            spark, [(doc_id, generate_text(500, doc_id)) for doc_id in range(120)]
        )
    )


def build_predictors(model: ContextMixingModel) -> BitPredictors:
    counts = model.counts.toArrow()
    return BitPredictors(
        counts["event"].to_numpy().view(np.uint64), counts["count"].to_numpy()
    )


def build_mixer(model: ContextMixingModel) -> Mixer:
    return Mixer(build_predictors(model), model.parameters)


def generate_random_chars(length: int, seed: int) -> str:
    """Generate random characters so that nearly every long context is unique."""
    return "".join(
        random.Random(seed).choices("abcdefghijklmnopqrstuvwxyzñ0123456789", k=length)
    )


def compute_reference_counts(
    train_events: np.ndarray, events: np.ndarray
) -> np.ndarray:
    """Count zeros and ones for each predictor and bit by brute force."""
    counts = np.zeros((2, 5, 8, events.size))
    for predictor_idx, order in enumerate((1, 2, 3, 4, 7)):
        contexts = train_events >> 8 & 256**order - 1
        for event_idx, event in enumerate(events.tolist()):
            next_bytes = train_events[contexts == event >> 8 & 256**order - 1] & 255
            for bit, value in np.ndindex(8, 2):
                bit_prefix = (event & 255) >> (8 - bit)
                counts[value, predictor_idx, bit, event_idx] = (
                    next_bytes >> (7 - bit) == 2 * bit_prefix + value
                ).sum()
    return counts.reshape(2, 5, -1)


def events_of(text: str | None) -> np.ndarray:
    """Encode each byte with its context: the current word prefix plus the preceding byte, clamped to 4-7 bytes."""
    data = b"\t" * 4 + b" ".join(encoded(text).lower().split()) + b"\n"
    events = []
    prefix_length = 0
    for i in range(4, len(data)):
        events.append(
            int.from_bytes(data[i - min(max(prefix_length + 1, 4), 7) : i + 1])
        )
        prefix_length = 0 if data[i] == ord(" ") else prefix_length + 1
    return np.array(events, np.uint64)


def compute_unigram_scores(rows: list[tuple], train_rows: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*encoded(text).lower().split(), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total()
    return [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokenize(text)
            ),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("context", [b"\t\t\t\t", b" bace", b"a di", b"\xff?~1"])
def test_byte_probabilities_sum_to_one(model, context):
    events = np.array(
        [int.from_bytes(context + bytes([byte])) for byte in range(256)], np.uint64
    )
    assert np.exp2(-build_mixer(model).costs(events)).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_training_counts_every_event(spark):
    rows = make_edge_case_documents()
    trained_model = train_context_mixing(make_documents_df(spark, rows))
    expected = Counter(
        event for _, text in rows for event in events_of(text).view(np.int64).tolist()
    )
    assert sorted(map(tuple, trained_model.counts.collect())) == sorted(
        expected.items()
    )


def test_frequent_context_counts_are_exact():
    events = events_of(generate_text(1500, "crowd"))
    assert np.array_equal(
        BitPredictors(events, np.ones(events.size)).seen(events),
        compute_reference_counts(events, events),
    )


def test_rare_and_unseen_contexts_have_no_collisions_in_large_model(spark):
    texts = [generate_random_chars(50_000, seed) for seed in range(12)]
    trained_model = train_context_mixing(make_documents_df(spark, enumerate(texts)))
    events = events_of(texts[0][:100] + generate_random_chars(100, 99))
    expected = compute_reference_counts(
        np.concatenate(list(map(events_of, texts))), events
    )
    assert (
        np.count_nonzero(
            np.array(build_predictors(trained_model).seen(events)) != expected
        )
        == 0
    )


def test_minibatch_weights_sum_to_event_counts(monkeypatch):
    monkeypatch.setattr(context_mixing, "_PORTIONS_SHUFFLED", 50)
    counts = np.array([1, 64, 65, 3, 20_000, 700])
    batches = context_mixing._weighted_minibatches(counts, np.random.default_rng(0))
    assert sum(
        np.bincount(indices, weights, counts.size) for indices, weights in batches
    ) == pytest.approx(counts)


def test_leave_one_out_counts_match_training_without_event():
    events = events_of(generate_text(300, "left out"))
    with_event = BitPredictors(events, np.ones(events.size))
    without_event = BitPredictors(events[:-1], np.ones(events.size - 1))
    assert np.array_equal(
        with_event.seen(events[-1:], leave_out=True), without_event.seen(events[-1:])
    )


def test_learned_weights_get_closer_to_entropy_than_uniform_weights(model):
    events = events_of(generate_text(3000, "new"))
    # Each word has one of four lengths (2 bits) and averages 2.5 syllables, each drawn from a set of 18.
    entropy = 3000 * (2 + 2.5 * math.log2(18))
    uniform_mixer = Mixer(build_predictors(model))
    assert (
        0
        < build_mixer(model).costs(events).sum() - entropy
        < 0.85 * (uniform_mixer.costs(events).sum() - entropy)
    )


def test_in_distribution_text_scores_fewer_bits_per_byte(spark, model):
    text = generate_text(500, "new")
    shuffled_text = "".join(random.Random(0).sample(text, len(text)))
    scored_df = score_context_mixing(
        make_documents_df(spark, enumerate([text, shuffled_text])), model
    )
    original_bpb, shuffled_bpb = (
        row.bits_per_byte for row in scored_df.orderBy("doc_id").collect()
    )
    assert original_bpb < 2.3 < 6 < shuffled_bpb


def test_edge_case_scores_match_per_byte_reference(spark, model, monkeypatch):
    monkeypatch.setattr(context_mixing, "_BYTES_SCORED", 5000)
    rows = make_edge_case_documents()
    costs = [
        build_mixer(model).costs(events_of(text)).astype(float) for _, text in rows
    ]
    expected = [
        (row[0], "mine", -doc_costs.sum() * math.log10(2), doc_costs.mean())
        for row, doc_costs in zip(rows, costs)
    ]
    scored_df = score_context_mixing(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    assert_same_rows(
        scored_df.select("doc_id", "Results", "score", "bits_per_byte"),
        expected,
        tolerance=1e-4,
    )


@pytest.mark.parametrize("frequent", [0, 2000])
def test_join_based_scores_match_in_memory_scores(
    spark, model, monkeypatch, configure, frequent
):
    monkeypatch.setattr(context_mixing, "_EVENTS_PER_PART", 500)
    configure("spark.sql.execution.arrow.maxBytesPerBatch", 4000)
    texts = [
        generate_text(300, "new"),
        generate_random_chars(500, 0),
        None,
        f"{generate_random_chars(500, 0)} {generate_text(50, 1)}",
    ]
    mixer = build_mixer(model)
    expected = [
        (doc_id, mixer.costs(events_of(text)).astype(float).mean())
        for doc_id, text in enumerate(texts)
    ]
    scored_df = score_context_mixing(
        make_documents_df(spark, enumerate(texts)), model, frequent
    )
    assert_same_rows(
        scored_df.select("doc_id", "bits_per_byte"), expected, tolerance=1e-5
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained_model = train_context_mixing(make_documents_df(spark, []))
    assert score_context_mixing(
        make_documents_df(spark, [(1, "text")]), untrained_model
    ).first().bits_per_byte == pytest.approx(8)
    assert (
        score_context_mixing(make_documents_df(spark, []), untrained_model).collect()
        == []
    )


@pytest.mark.parametrize("training", [make_edge_case_documents()[3:12], []])
@pytest.mark.parametrize("frequent", [3, 100_000])
def test_unigram_scores_match_for_lookup_and_join_paths(spark, training, frequent):
    rows = make_edge_case_documents()
    token_counts = count_tokens(make_documents_df(spark, training))
    scored_df = score_unigrams(
        with_conflicting_columns(make_documents_df(spark, rows)), token_counts, frequent
    ).filter("id = 'mine'")
    actual_df = scored_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert_same_rows(actual_df, compute_unigram_scores(rows, training))


def test_language_model_scores_query_on_sample_data(spark, small_sample):
    rows = read_rows(small_sample, "documents", "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    result_rows = queries.language_model_scores(spark, small_sample).collect()
    assert_same_rows(
        [(row.doc_id, *row[2:6]) for row in result_rows],
        compute_unigram_scores(rows, train_rows),
    )
    held_out_bpb = [row.bits_per_byte for row in result_rows if row.held_out]
    assert (
        len(held_out_bpb) == len(rows) - len(train_rows)
        and np.median(held_out_bpb) < 2.4
    )


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, large_sample):
    held_out_rows = (
        queries.language_model_scores(spark, large_sample).filter("held_out").collect()
    )
    gains = np.array([row.score - row.base_score for row in held_out_rows])
    assert gains.sum() > 0 and (gains > 0).mean() > 0.6
