"""Fit a toxicity model's lexicon, misspelling weights and coefficients to labelled documents."""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.llm.arrays import is_run_start
from pricetrail.llm.frames import map_text_batches
from pricetrail.llm.lexicon import MAX_TERM_LETTERS
from pricetrail.llm.toxicity import TermFinder, ToxicityModel, sigmoid, toxicity_words
from pricetrail.llm.words import Words
from pricetrail.session import materialise, ensure_parallelism, temporary_results

# A term's minimum document frequency in the toxic class, and its minimum toxic-to-clean likelihood ratio.
_MIN_TOXIC_DOCS, _MIN_LIKELIHOOD_RATIO = 3, 8

# A term's minimum mean attribution ("blame") across its toxic documents, and the number of attribution passes.
_MIN_BLAME, _BLAME_PASSES = 0.03, 2

# Prior for the fraction of a term's occurrences that are misspelled.
_EXPECTED_MISSPELLINGS = 0.05

# L2 regularisation strength. Keeps coefficients near their defaults where the labels are uninformative.
_PRIOR_PRECISION = 0.25


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 200_000,
    max_terms: int = 5_000,
    max_allowlist: int = 100_000,
) -> ToxicityModel:
    """Fit a model to the ``labels`` (``doc_id``, ``toxic`` 0 or 1) of at most ``max_labelled`` documents.

    Documents are sampled by a hash of their id. The model has at most ``max_terms`` terms and excludes at
    most ``max_allowlist`` words from fuzzy matching. Labels with nulls or no matching document are
    ignored. A document is toxic if at least half of its labels are, and texts are deduplicated by id.
    Unless both classes are present, the model has no terms and classifies nothing as toxic.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.avg("toxic") >= 0.5).alias("toxic"))
    )
    # Downsample first so that the single task applying the limit doesn't receive max_labelled rows per partition.
    downsampled = doc_labels.filter(
        F.pmod(
            F.xxhash64("doc_id"),
            F.lit(max(doc_labels.count() // (2 * max_labelled), 1)),
        )
        == 0
    )
    sample = downsampled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    with temporary_results(docs.sparkSession):
        texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        labelled = materialise(
            texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")),
            "labelled",
        )
        class_counts = dict(labelled.groupBy("toxic").count().collect())
        labelled = ensure_parallelism(labelled)
        model = ToxicityModel(
            _terms(labelled, class_counts[True], class_counts[False], max_terms)
            if len(class_counts) == 2
            else {}
        )
        if not model.terms:
            return model
        model = _fit_fuzzy_matches(
            model, labelled, class_counts[False] / class_counts[True], max_allowlist
        )
        return replace(model, coefficients=_fit_coefficients(model, labelled))


def _terms(
    labelled: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> dict[str, float]:
    """Return the words that predict toxicity, mapped to their log-likelihood ratios.

    Counts alone would select every rare word in a heavily duplicated toxic text. Instead, each toxic
    document is iteratively attributed to its candidate words in proportion to their current attribution
    (``blame``), and words that are explained away by others are dropped.
    """

    def extract_distinct_words(
        batches: Iterator[list[bytes]],
    ) -> Iterator[list[pa.Array]]:
        for words in map(toxicity_words, batches):
            yield [
                _distinct_values_per_text(
                    words,
                    words.ends - words.starts <= MAX_TERM_LETTERS,
                    words.vocabulary,
                )
            ]

    word = F.explode(
        map_text_batches("words array<binary>", extract_distinct_words)["words"]
    ).alias("word")
    counts = labelled.select("toxic", word).groupBy("word").agg(*_label_counts())
    meets_min_ratio = (
        F.col("in_toxic") / n_toxic
        >= _MIN_LIKELIHOOD_RATIO * (F.col("in_clean") + 2) / n_clean
    )
    candidates = counts.filter(meets_min_ratio & (F.col("in_toxic") >= _MIN_TOXIC_DOCS))

    scores = materialise(
        candidates.withColumn("blame", F.col("in_toxic")), "candidates"
    )
    occurrences = materialise(
        labelled.filter("toxic")
        .select("doc_id", word)
        .join(scores, "word", "left_semi"),
        "suspects",
    )
    attribution = F.col("blame") / F.sum("blame").over(Window.partitionBy("doc_id"))
    for _ in range(_BLAME_PASSES):
        attributions = occurrences.join(scores, "word").withColumn("blame", attribution)
        scores = attributions.groupBy(counts.columns).agg(F.sum("blame").alias("blame"))
    ranked = scores.filter(F.col("blame") >= _MIN_BLAME * F.col("in_toxic")).orderBy(
        F.round("blame", 6).desc(), "word"
    )
    return {
        row.word.decode(): math.log(
            row.in_toxic / n_toxic * n_clean / (row.in_clean + 0.5)
        )
        for row in ranked.take(max_terms)
    }


def _fit_fuzzy_matches(
    model: ToxicityModel,
    labelled: DataFrame,
    clean_per_toxic: float,
    max_allowlist: int,
) -> ToxicityModel:
    """Fit the fuzzy-match allowlist and the per-term misspelling weights.

    Fuzzy matches that recur mostly in clean documents are allowlisted. The rest are a proxy for unseen
    misspellings: their split between toxic and clean documents sets each term's misspelling weight.
    """

    def extract_matches(batches: Iterator[list[bytes]]) -> Iterator[list[pa.Array]]:
        finder = TermFinder(model)
        for words in map(toxicity_words, batches):
            term_ids, _ = finder.match(words)
            matched_terms = pa.array(finder.terms).take(np.maximum(term_ids, 0))
            pairs = pa.StructArray.from_arrays(
                [words.vocabulary.cast(pa.string()), matched_terms], ["word", "term"]
            )
            yield [_distinct_values_per_text(words, term_ids[words.ids] >= 0, pairs)]

    matches = map_text_batches(
        "pairs array<struct<word: string, term: string>>", extract_matches
    )["pairs"]
    counts = (
        labelled.select("toxic", F.inline(matches))
        .groupBy("word", "term")
        .agg(*_label_counts())
    )
    counts = materialise(counts, "lookalikes")
    is_exact = F.col("word") == F.col("term")
    is_benign = ~is_exact & (F.col("in_clean") > F.greatest("in_toxic", F.lit(1)))
    allowlist_rows = (
        counts.filter(is_benign).orderBy(F.desc("in_clean"), "word").take(max_allowlist)
    )
    count_weight = F.when(is_exact, _EXPECTED_MISSPELLINGS).otherwise(1)
    odds = (F.sum(count_weight * F.col("in_toxic")) + 0.5) / (
        F.sum(count_weight * F.col("in_clean")) + 0.5
    )
    weights = (
        counts.filter(~is_benign)
        .groupBy("term")
        .agg(F.log(odds * clean_per_toxic))
        .collect()
    )
    misspelling_weights = {
        term: min(max(weight / model.terms[term], 0), 1) for term, weight in weights
    }
    return replace(
        model,
        trust=misspelling_weights,
        ordinary=frozenset(row.word for row in allowlist_rows),
    )


def _label_counts() -> list[Column]:
    return [
        F.count_if("toxic").alias("in_toxic"),
        F.count_if(~F.col("toxic")).alias("in_clean"),
    ]


def _fit_coefficients(model: ToxicityModel, labelled: DataFrame) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, regularised towards the model's current coefficients."""
    sample = (
        labelled.select("doc_id", "toxic", _extract_features(model).alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    labels = sample["toxic"].to_numpy()
    features = (
        sample["row"].combine_chunks().flatten().to_numpy().reshape(labels.size, -1)
    )
    prior = fitted = np.array(model.coefficients)

    def loss(coefficients: np.ndarray) -> float:
        log_loss = np.logaddexp(
            0, np.where(labels, -1, 1) * (features @ coefficients)
        ).sum()
        return log_loss + _PRIOR_PRECISION / 2 * np.square(coefficients - prior).sum()

    while True:
        probs = sigmoid(features @ fitted)
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + _PRIOR_PRECISION * np.eye(prior.size)
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - _PRIOR_PRECISION * (fitted - prior)
        )
        candidate = min(
            (fitted + step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(candidate) > loss(fitted) - 1e-9:
            return tuple(fitted.tolist())
        fitted = candidate


def _extract_features(model: ToxicityModel) -> Column:
    def compute_features(batches: Iterator[list[bytes]]) -> Iterator[list]:
        finder = TermFinder(model)
        for texts in batches:
            yield [list(finder.features(texts)[0])]

    return map_text_batches("row array<double>", compute_features)["row"]


def _distinct_values_per_text(
    words: Words, mask: np.ndarray, values: pa.Array
) -> pa.ListArray:
    """For each text, look up ``values`` by vocabulary id for the distinct words selected by ``mask``."""
    vocab_size = max(len(words.vocabulary), 1)
    pairs = np.sort((words.owners * vocab_size + words.ids)[mask])
    pairs = pairs[is_run_start(pairs)]
    offsets = pairs.searchsorted(np.arange(words.bounds.size) * vocab_size)
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values.take(pairs % vocab_size)
    )
