"""A full-vocabulary unigram model with add-one smoothing, used as the baseline for other scores."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.arrays import reduce_segments
from pricetrail.llm.frames import map_text_batches, map_text_partitions
from pricetrail.llm.words import split_words
from pricetrail.session import materialise

# End-of-text token. It cannot collide with a word because words are never empty.
END = b""

_BATCH_BYTES = 4 << 20

# The most frequent tokens are selected from a log-scale histogram of counts with at most a few hundred buckets.
_BANDS_PER_DOUBLING = 8


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``token``, including `END`. Splits on ASCII whitespace and lowercases A-Z."""

    def count_batches(batches: Iterator[list[bytes]]) -> Iterator[tuple]:
        for texts in batches:
            words = split_words(texts)
            yield words.vocabulary.cast(pa.binary()), np.bincount(words.ids)
            yield [END], [len(texts)]

    partial_counts = map_text_partitions(
        docs, "token binary, count long", count_batches, _BATCH_BYTES
    )
    return materialise(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")), "tokens"
    )


def score_unigrams(
    docs: DataFrame, counts: DataFrame, broadcast_limit: int = 1 << 18
) -> DataFrame:
    """Replace ``text`` with ``base_score``, ``n_tokens``, ``n_known`` and ``train_tokens`` (the sum of ``counts``).

    The score is the sum of log10((c + 1) / (N + V + 1)) over the tokens, where c is the token's count, N the
    total count and V the vocabulary size. Up to ``broadcast_limit`` of the most frequent tokens are broadcast
    and the rest are joined, which avoids join skew without limiting the vocabulary size. A null or blank text
    is scored as just the end token. Duplicate rows get the same score. If ``counts`` is empty, every score is 0.
    """
    bucket = F.floor(_BANDS_PER_DOUBLING * F.log2("count")).alias("band")
    histogram = (
        counts.groupBy(bucket)
        .agg(F.count("*").alias("tokens"), F.sum("count").alias("uses"))
        .collect()
    )
    total_count = sum(row.uses for row in histogram)
    vocab_size = sum(row.tokens for row in histogram)
    top_buckets = [
        row.band
        for row in histogram
        if sum(other.tokens for other in histogram if other.band >= row.band)
        <= broadcast_limit
    ]
    top_tokens = counts.filter(
        bucket.isin(top_buckets) | (F.col("token") == F.lit(END))
    )
    # Sorting puts the end token first.
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        top_tokens.toArrow().sort_by("token")
    )

    def look_up_tokens(batches: Iterator[list[bytes]]) -> Iterator[tuple]:
        tokens = (
            broadcast_counts.value["token"].cast(pa.large_binary()).combine_chunks()
        )
        token_counts = np.append(broadcast_counts.value["count"].to_numpy(), 0)
        log_counts = np.log10(token_counts + 1)
        for texts in batches:
            words = split_words(texts)
            indices = (
                pc.index_in(words.vocabulary, tokens)
                .fill_null(-1)
                .to_numpy()[words.ids]
            )
            rare = np.flatnonzero(indices < 0)
            offsets = rare.searchsorted(words.bounds)
            yield (
                words.counts + 1,
                words.counts - np.diff(offsets) + (token_counts[0] > 0),
                reduce_segments(log_counts[indices], words.bounds) + log_counts[0],
                pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()),
                    words.vocabulary.take(words.ids[rare]),
                ),
            )

    lookup = map_text_batches(
        "n_tokens long, n_known long, logs double, rare array<binary>",
        look_up_tokens,
        _BATCH_BYTES,
    )
    passthrough = docs.drop("text", "n_tokens", "n_known", "train_tokens", "base_score")
    partial_scores = docs.select(
        F.struct(passthrough["*"]).alias("row"), lookup.alias("found")
    )
    partial_scores = materialise(
        partial_scores.select(
            F.monotonically_increasing_id().alias("id"), "row", "found.*"
        ),
        "looked-up",
    )
    rare_by_doc = (
        partial_scores.select("id", F.explode("rare").alias("token"))
        .join(counts, "token")
        .groupBy("id")
    )
    rare_scores = rare_by_doc.agg(
        F.count("*").alias("more_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("more_logs"),
    )
    log_normaliser = F.col("n_tokens") * F.log10(F.lit(total_count + vocab_size + 1))
    return (
        partial_scores.join(rare_scores, "id", "left")
        .fillna(0, ["more_known", "more_logs"])
        .select(
            "row.*",
            "n_tokens",
            (F.col("n_known") + F.col("more_known")).alias("n_known"),
            F.lit(total_count).cast("long").alias("train_tokens"),
            (F.col("logs") + F.col("more_logs") - log_normaliser).alias("base_score"),
        )
    )
