"""Benchmark decontamination: find candidates by shared n-gram seeds and score them with Smith-Waterman alignment."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pricetrail.llm.arrays import stable_argsort
from pricetrail.llm.frames import (
    document_key,
    build_struct_lists,
    map_text_batches,
    text_bytes,
    join_by_document_key,
)
from pricetrail.llm.words import letters_and_digits, split_words
from pricetrail.session import materialise

# Alignment reward for a matching word, and penalty for a substitution, insertion or deletion.
_MATCH, _EDIT = 2, 1

# Size of the Bloom filter used to prefilter the corpus (16 MB), regardless of benchmark size.
_BLOOM_FILTER_BITS = 1 << 27

# Maximum net word insertions or deletions between two seeds of the same match.
_MAX_DRIFT = 8

_NGRAM_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_NGRAMS_SCHEMA = "grams array<struct<gram: long, word: int, byte: int>>"


def flag_contamination(
    docs: DataFrame, items: DataFrame, seed_words: int = 3, min_score: float = 0.5
) -> DataFrame:
    """Add a ``contaminated`` flag, the number of `benchmark_matches` as ``n_items``, and the best match.

    The best match is given by ``item_id``, ``score``, ``match_start`` and ``match_end``, with ties broken by
    the smallest item id. Clean documents, including those with null or empty text, get a score of 0 and nulls
    in the other match columns. Duplicate rows get the same result. If ``items`` is empty, all documents are clean.
    Empty input gives empty output. Other columns pass through unless an output column has the same name.
    """
    matches = _find_matches(docs, items, seed_words, min_score)
    best_match = F.min(
        F.struct(-F.col("score"), "item_id", "score", "match_start", "match_end")
    )
    summary = matches.groupBy("key").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    summary = summary.select(
        "key",
        "n_items",
        "best.item_id",
        "best.score",
        "best.match_start",
        "best.match_end",
    )
    return join_by_document_key(docs, summary).withColumns(
        {
            "n_items": F.coalesce("n_items", F.lit(0)),
            "score": F.coalesce("score", F.lit(0.0)),
            "contaminated": F.col("n_items").isNotNull(),
        }
    )


def benchmark_matches(
    docs: DataFrame, items: DataFrame, seed_words: int = 3, min_score: float = 0.5
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs where the document contains an exact or fuzzy match of the item.

    Words are runs of letters and digits, compared ignoring ASCII case. A passage is aligned with an item
    if they share two seeds with similar spacing. A seed is ``seed_words`` consecutive words, or
    ``seed_words + 1`` words around a single substitution, insertion or deletion. Seeds are not filtered
    by frequency, so a document's matches do not depend on the rest of the corpus.

    ``score`` is the best local alignment score, normalised by that of an exact match: half of the item, or
    all of it with a third of the words replaced, scores 0.5. ``match_start`` and ``match_end`` are
    the byte offsets of the best match. Null items and items too short for two seeds never match.
    """
    return (
        _find_matches(docs, items, seed_words, min_score)
        .select("key.doc_id", "*")
        .drop("key")
    )


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best Smith-Waterman score and its start and end (exclusive) word indices in the passage."""
    score, item_end, end = _best_cell(item, passage)
    length = _best_cell(item[:item_end][::-1], passage[:end][::-1])[2]
    return score, end - length, end


def _find_matches(
    docs: DataFrame, items: DataFrame, seed_words: int, min_score: float
) -> DataFrame:
    docs = docs.select("doc_id", "text")
    items = (
        items.select("item_id", "text")
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "text"))
    )
    items = items.select(
        "item",
        "item_id",
        text_bytes().alias("wanted"),
        _hashed_ngrams(seed_words).alias("found"),
    )
    items = materialise(items.select("item", "item_id", "wanted", "found.*"), "items")
    item_ngrams = items.select(
        "item", F.length("wanted").alias("item_bytes"), F.inline("grams")
    ).drop("byte")

    prefiltered = docs.select(
        document_key().alias("key"),
        _hashed_ngrams(seed_words, _broadcast_bloom_filter(item_ngrams)).alias("found"),
    )
    prefiltered = materialise(prefiltered.select("key", "found.*"), "screened")
    hits = prefiltered.select("key", F.inline("grams"))
    seeds = item_ngrams.withColumnRenamed("word", "item_word")
    windows = materialise(_candidate_windows(hits, seeds), "windows")

    passage = text_bytes().substr(F.col("first") + 1, F.col("length"))
    passages = join_by_document_key(docs, windows, how="inner")
    passages = passages.select(
        document_key().alias("key"), "item", "first", passage.alias("passage")
    )
    # Repartition to avoid skew: alignment is expensive, and one item may appear in a large share of the passages.
    pairs = passages.join(
        items.select("item", "item_id", "wanted"), "item"
    ).repartition("key", "item")
    align_udf = F.arrow_udf(
        _align, "score double, start long, end long"
    ).asNondeterministic()
    aligned = pairs.select(
        "key", "item", "item_id", "first", align_udf("wanted", "passage").alias("best")
    )
    match = F.struct(
        -F.col("best.score"),
        "item_id",
        "best.score",
        (F.col("first") + F.col("best.start")).alias("match_start"),
        (F.col("first") + F.col("best.end")).alias("match_end"),
    )
    best = (
        aligned.filter(F.col("best.score") >= min_score)
        .groupBy("key", "item")
        .agg(F.min(match).alias("match"))
    )
    return best.select(
        "key", "match.item_id", "match.score", "match.match_start", "match.match_end"
    )


def _hashed_ngrams(seed_words: int, bloom_filter=None) -> Column:
    """Return a column of each text's hashed n-grams, optionally filtered by a broadcast ``bloom_filter``."""

    def iter_candidate_ngrams(
        hashes: np.ndarray, doc_indices: np.ndarray
    ) -> Iterator[np.ndarray]:
        for pattern in _seed_patterns(seed_words):
            ngrams = _hash_ngrams(hashes, pattern)
            is_candidate = doc_indices[: ngrams.size] == doc_indices[pattern[-1] :]
            if bloom_filter is not None:
                slots = ngrams & (_BLOOM_FILTER_BITS - 1)
                is_candidate &= (
                    bloom_filter.value[slots >> 6] >> (slots & 63) & 1
                ).astype(bool)
            positions = np.flatnonzero(is_candidate)
            yield np.stack([positions, ngrams[positions]])

    def extract_ngrams(batches: Iterator[list[bytes]]) -> Iterator[tuple]:
        for texts in batches:
            words = split_words(texts, letters_and_digits)
            hashes = np.fromiter(
                map(xxh3_64_intdigest, words.vocabulary.to_numpy(zero_copy_only=False)),
                np.uint64,
            )
            doc_indices = words.owners
            candidates = np.hstack(
                list(iter_candidate_ngrams(hashes[words.ids], doc_indices))
            )
            positions, ngrams = candidates[:, stable_argsort(candidates[0])]
            word_offsets = positions - words.bounds[doc_indices[positions]]
            byte_offsets = (
                words.starts[positions] - words.origins[doc_indices[positions]]
            )
            list_offsets = positions.searchsorted(words.bounds)
            yield (
                build_struct_lists(
                    list_offsets, gram=ngrams, word=word_offsets, byte=byte_offsets
                ),
            )

    return map_text_batches(_NGRAMS_SCHEMA, extract_ngrams)


def _seed_patterns(seed_words: int) -> list[Sequence[int]]:
    """Return the word offsets of each seed pattern: an n-gram, an (n+1)-gram, and an (n+1)-gram with a middle gap.

    The last two hash the same way, so they match whether a word is skipped in the passage, the item or both.
    """
    offsets = range(seed_words + 2)
    middle = (seed_words + 1) // 2
    return [offsets[:-2], offsets[:-1], [*offsets[:middle], *offsets[middle + 1 :]]]


def _hash_ngrams(word_hashes: np.ndarray, pattern: Sequence[int]) -> np.ndarray:
    ngrams = word_hashes[: max(word_hashes.size - pattern[-1], 0)]
    for offset in pattern[1:]:
        ngrams = (
            ngrams * _NGRAM_HASH_MULTIPLIER + word_hashes[offset : offset + ngrams.size]
        )
    return ngrams.view(np.int64)


def _broadcast_bloom_filter(item_ngrams: DataFrame):
    slot = F.pmod("gram", F.lit(_BLOOM_FILTER_BITS)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), slot % 64)
    blocks = (
        item_ngrams.groupBy(F.shiftright(slot, 6)).agg(F.bit_or(bit_mask)).toArrow()
    )
    bitset = np.zeros(_BLOOM_FILTER_BITS // 64, np.int64)
    bitset[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return item_ngrams.sparkSession.sparkContext.broadcast(bitset)


def _candidate_windows(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return byte windows extending at least twice the item's length on either side of each seed pair."""
    seed = F.struct(
        (F.col("word") - F.col("item_word")).alias("diagonal"), "item_word", "byte"
    )
    seed_matches = hits.join(seeds, "gram").groupBy(
        "key", "item", (2 * F.col("item_bytes")).alias("reach")
    )
    seed_matches = seed_matches.agg(
        F.sort_array(F.collect_set(seed)).alias("seeds")
    ).filter(F.size("seeds") > 1)

    def bucket_if_paired(current: Column, index: Column) -> Column:
        next_seed = F.get("seeds", index + 1)
        is_paired = (next_seed.diagonal - current.diagonal <= _MAX_DRIFT) & (
            next_seed.item_word != current.item_word
        )
        return F.when(is_paired, current.byte - current.byte % F.col("reach"))

    buckets = seed_matches.withColumn(
        "cell",
        F.explode(
            F.array_distinct(F.array_compact(F.transform("seeds", bucket_if_paired)))
        ),
    )
    window_start = F.greatest(F.col("cell") - F.col("reach"), F.lit(0))
    return buckets.select(
        "key", "item", window_start.alias("first"), (3 * F.col("reach")).alias("length")
    )


def _align(items: pa.Array, passages: pa.Array) -> pa.Array:
    results = []
    for item, passage in zip(items, passages):
        words = split_words([passage.as_py(), item.as_py()], letters_and_digits)
        passage_ids, item_ids = np.split(words.ids, words.bounds[1:2])
        score, start, end = local_alignment(item_ids, passage_ids)
        offset = words.origins[0]
        results.append(
            (
                score / (_MATCH * item_ids.size),
                words.starts[start] - offset,
                words.ends[end - 1] - offset,
            )
        )
    return pa.array(
        results,
        pa.struct({"score": pa.float64(), "start": pa.int64(), "end": pa.int64()}),
    )


def _best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return (score, row, column) of the first maximum in the alignment matrix, keeping only one row in memory."""
    row = np.zeros(passage.size + 1, np.int64)
    gap_costs = _EDIT * np.arange(passage.size + 1)
    best = (0, 0, 0)
    for row_index, word in enumerate(item.tolist(), 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, _MATCH, -_EDIT), row[1:] - _EDIT
        )
        # Adding the cumulative gap costs lets a running maximum handle skipped passage words.
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_costs) - gap_costs
        if row[column := int(row.argmax())] > best[0]:
            best = (int(row[column]), row_index, column)
    return best
