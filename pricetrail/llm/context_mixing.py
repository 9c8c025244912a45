"""Language-model scoring with logistic context mixing, trained on the full corpus.

Text is normalised by lowercasing ASCII letters, collapsing whitespace and appending an end marker.
The context of a byte is the previous four bytes, or the current word prefix if that is longer, up to
seven. An event is a byte with its context. Events in a batch are deduplicated and weighted by count.

The count table grows with the corpus. It is partitioned by the last three context bytes, a suffix
shared by all of an event's long contexts, so one task has everything needed to predict the event.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.arrays import lengths_to_offsets, reduce_segments
from pricetrail.llm.frames import (
    document_key,
    map_text_batches,
    map_text_partitions,
    join_by_document_key,
)
from pricetrail.llm.mixer import (
    LONG_ORDERS,
    SHORT_ORDERS,
    BitPredictors,
    Mixer,
    context_mask,
    count_short_contexts,
)
from pricetrail.operators.groups import join_totals
from pricetrail.session import materialise

# Neither marker can occur in whitespace-normalised text. The start marker is only used as context.
_START, _END = b"\t", b"\n"
_SHORTEST_CONTEXT, _LONGEST_CONTEXT = 4, 7

_EVENTS_PER_STEP = 2048
_BYTES_SORTED, _BYTES_SCORED = 1 << 20, 1 << 17
_MAX_BUFFERED_EVENTS = 1 << 20
_EVENTS_PER_PART = 1 << 17
_CACHE_BITS = 21

# Frequent events are split into samples of at most this weight and spread across training steps.
_MAX_SAMPLE_WEIGHT = 64
_PORTIONS_SHUFFLED = 1 << 20

# The most frequent events are selected from a log-scale histogram of counts with at most a few hundred buckets.
_BANDS_PER_DOUBLING = 8


@dataclass(frozen=True)
class ContextMixingModel:
    """A trained model: the ``count`` per ``event``, counts aggregated by short context, and `Mixer` parameters."""

    counts: DataFrame
    short: pa.Table
    parameters: np.ndarray


def train_context_mixing(docs: DataFrame) -> ContextMixingModel:
    """Train a context-mixing model on every byte of ``docs``.

    Event counts are first materialised in the shared directory. Each task then trains a mixer online
    on its partition, and the parameters are averaged. With an empty corpus, every bit costs one bit to encode.
    """

    def count_partition(batches: Iterator[list[bytes]]) -> Iterator[tuple]:
        for events, event_counts in _count_events(batches):
            yield events.view(np.int64), event_counts

    partial_counts = map_text_partitions(
        docs, "event long, count long", count_partition
    )
    counts = materialise(
        partial_counts.groupBy("event").agg(F.sum("count").alias("count")), "events"
    )
    short_event = (
        F.col("event").bitwiseAND(context_mask(SHORT_ORDERS[-1])).alias("event")
    )
    short_counts = (
        counts.groupBy(short_event).agg(F.sum("count").alias("count")).toArrow()
    )

    def train_mixer(
        chunks: Iterator[tuple[BitPredictors, pa.Table]],
    ) -> Iterator[pa.RecordBatch]:
        mixer = _untrained_mixer()
        n_events = 0
        rng = np.random.default_rng(0)
        for predictors, chunk in chunks:
            mixer.predictors, (events, event_counts) = (
                predictors,
                _to_event_count_arrays(chunk),
            )
            for indices, weights in _weighted_minibatches(event_counts, rng):
                mixer.learn(events[indices], weights)
            n_events += int(event_counts.sum())
        weighted_params = np.append(mixer.parameters, 1) * n_events
        if n_events:
            yield pa.record_batch(
                {"place": np.arange(weighted_params.size), "value": weighted_params}
            )

    # Averaging undertrained mixers gives a poor model, so scale the number of mixers with the sample count.
    n_samples = (
        counts.agg(F.sum(F.ceil(F.col("count") / _MAX_SAMPLE_WEIGHT))).first()[0] or 0
    )
    n_mixers = n_samples // _PORTIONS_SHUFFLED + 1
    sums = (
        _map_context_partitions(
            counts, short_counts, "place long, value double", train_mixer, n_mixers
        )
        .groupBy("place")
        .sum("value")
    )
    weighted_sums = sums.toArrow().sort_by("place")[1].to_numpy()
    parameters = (
        weighted_sums[:-1] / weighted_sums[-1]
        if weighted_sums.size
        else _untrained_mixer().parameters
    )
    return ContextMixingModel(counts, short_counts, parameters)


def score_context_mixing(
    docs: DataFrame, model: ContextMixingModel, max_broadcast_events: int = 1 << 20
) -> DataFrame:
    """Add ``score``, the log10 probability of the full text including its end marker, and ``bits_per_byte``.

    Costs for up to ``max_broadcast_events`` of the most frequent events are broadcast and the rest are
    joined; both paths give the same result. Null or blank text is scored as just the end marker. The
    model is not updated, so a score depends only on its text and duplicate rows get the same score.
    Empty input gives empty output. Other columns pass through unless an output column has the same name.
    """
    frequent_costs = _compute_event_costs(
        model.counts.withColumn(
            "asked", _is_frequent_event(model.counts, max_broadcast_events)
        ),
        model,
    )
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(
        frequent_costs.toArrow().sort_by("event")
    )

    def score_frequent_events(batches: Iterator[list[bytes]]) -> Iterator[tuple]:
        lookup_costs = _with_cost_cache(_make_cost_lookup(broadcast_costs.value))
        for texts in batches:
            data, offsets = _concat_with_markers(texts)
            bits = np.zeros(len(texts))
            rare_chunks = []
            rare_offsets = np.zeros(offsets.size, np.int64)
            for start, events in _iter_event_chunks(data, _BYTES_SCORED):
                costs = lookup_costs(events)
                chunk_offsets = (offsets - start).clip(0, events.size)
                missing = np.flatnonzero(np.isnan(costs))
                costs[missing] = 0
                bits += reduce_segments(costs, chunk_offsets)
                rare_chunks.append(events[missing].view(np.int64))
                rare_offsets += missing.searchsorted(chunk_offsets)
            rare_lists = pa.ListArray.from_arrays(
                pa.array(rare_offsets, pa.int32()), np.concatenate(rare_chunks)
            )
            yield np.diff(offsets) - _SHORTEST_CONTEXT, bits, rare_lists

    partial_score = map_text_batches(
        "n_bytes long, bits double, rare array<long>", score_frequent_events
    )
    rows = docs.select(document_key().alias("key"), partial_score.alias("found"))
    rows = materialise(
        rows.select(F.monotonically_increasing_id().alias("id"), "key", "found.*"),
        "looked-up",
    )
    rare_events = rows.select("id", F.explode("rare").alias("event"))
    requested_events = (
        rare_events.select("event")
        .distinct()
        .withColumns({"count": F.lit(0), "asked": F.lit(True)})
    )
    rare_costs = _compute_event_costs(
        model.counts.withColumn("asked", F.lit(False)).unionByName(requested_events),
        model,
    )
    rare_bits = (
        join_totals(rare_events, rare_costs, ["event"])
        .groupBy("id")
        .agg(F.sum("cost").alias("more_bits"))
    )
    total_bits = F.col("bits") + F.coalesce("more_bits", F.lit(0.0))
    scores = rows.join(rare_bits, "id", "left").select(
        "key",
        (-total_bits * F.log10(F.lit(2))).alias("score"),
        (total_bits / F.col("n_bytes")).alias("bits_per_byte"),
    )
    return join_by_document_key(docs, scores.dropDuplicates(["key"]))


def _untrained_mixer() -> Mixer:
    return Mixer(BitPredictors(np.empty(0, np.uint64), np.empty(0)))


def _to_event_count_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["event"].to_numpy().view(np.uint64), rows["count"].to_numpy()


def _map_context_partitions(
    counts: DataFrame,
    short_counts: pa.Table,
    schema: str,
    func: Callable[
        [Iterator[tuple[BitPredictors, pa.Table]]], Iterator[pa.RecordBatch]
    ],
    n_partitions: int | None = None,
) -> DataFrame:
    """Repartition ``counts`` by context and apply ``func`` to each partition's (predictors, chunk) pairs."""
    broadcast_counts = counts.sparkSession.sparkContext.broadcast(short_counts)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = count_short_contexts(*_to_event_count_arrays(broadcast_counts.value))
        chunks = _rebatch_by_group(batches, _EVENTS_PER_PART)
        yield from func(
            (BitPredictors(*_to_event_count_arrays(chunk), tables), chunk)
            for chunk in chunks
        )

    # Sorting by hash interleaves unrelated contexts, so each mixer trains on varied data.
    grouped = counts.withColumn(
        "group",
        F.hash(
            F.col("event").bitwiseAND(context_mask(LONG_ORDERS[0]) - context_mask(0))
        ),
    )
    partitioned = (
        grouped.repartition(n_partitions, "group")
        if n_partitions
        else grouped.repartition("group")
    )
    return partitioned.sortWithinPartitions("group", "event").mapInArrow(
        process_partition, schema
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``group`` into tables of about ``chunk_size`` rows without splitting a group."""
    buffer, size = [], 0
    for batch in batches:
        groups = batch["group"].to_numpy()
        if size >= chunk_size and (end := int(groups.searchsorted(groups[-1]))):
            yield pa.Table.from_batches([*buffer, batch.slice(0, end)])
            buffer, size, batch = [], 0, batch.slice(end)
        buffer.append(batch)
        size += batch.num_rows
    if size:
        yield pa.Table.from_batches(buffer)


def _weighted_minibatches(
    times: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield event indices and weights for each training step. An event's weights sum to its count in ``times``."""
    sample_counts = -(-times // _MAX_SAMPLE_WEIGHT)
    n_rounds = -(-int(sample_counts.sum()) // _PORTIONS_SHUFFLED)
    indices = np.arange(times.size)
    for round_index in range(n_rounds):
        order = np.repeat(
            indices, (sample_counts + (indices + round_index) % n_rounds) // n_rounds
        )
        rng.shuffle(order)
        for step in _step_slices(order.size):
            yield order[step], times[order[step]] / sample_counts[order[step]]


def _is_frequent_event(counts: DataFrame, limit: int) -> Column:
    bucket = F.floor(_BANDS_PER_DOUBLING * F.log2("count"))
    histogram = dict(counts.groupBy(bucket).count().collect())
    return bucket.isin(
        [
            b
            for b in histogram
            if sum(size for other, size in histogram.items() if other >= b) <= limit
        ]
    )


def _compute_event_costs(counts: DataFrame, model: ContextMixingModel) -> DataFrame:
    """Compute the ``cost`` in bits of each ``event`` flagged ``asked``. ``counts`` must include all model counts."""
    parameters = model.parameters

    def compute_costs(
        chunks: Iterator[tuple[BitPredictors, pa.Table]],
    ) -> Iterator[pa.RecordBatch]:
        for predictors, chunk in chunks:
            mixer = Mixer(predictors, parameters)
            events = _to_event_count_arrays(chunk.filter(chunk["asked"]))[0]
            for step in _step_slices(events.size):
                costs = mixer.costs(events[step]).astype(np.float32)
                yield pa.record_batch(
                    {"event": events[step].view(np.int64), "cost": costs}
                )

    return _map_context_partitions(
        counts, model.short, "event long, cost float", compute_costs
    )


def _make_cost_lookup(cost_table: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    """Build a lookup function over a cost table sorted by event. Unknown events map to NaN."""
    known_events = np.append(cost_table["event"], 0)
    costs = np.append(cost_table["cost"], np.float32("nan"))

    def lookup_costs(events: np.ndarray) -> np.ndarray:
        signed_events = events.view(np.int64)
        indices = known_events[:-1].searchsorted(signed_events)
        return np.where(known_events[indices] == signed_events, costs[indices], np.nan)

    return lookup_costs


def _concat_with_markers(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    marked = [
        _START * _SHORTEST_CONTEXT + b" ".join(text.lower().split()) + _END
        for text in texts
    ]
    return b"".join(marked), lengths_to_offsets(list(map(len, marked)))


def _iter_event_chunks(
    data: bytes, target_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start offset, events) chunks of roughly equal size, with one event per byte."""
    padded = _START * _LONGEST_CONTEXT + data
    masks = np.array(
        [context_mask(size) for size in range(_SHORTEST_CONTEXT, _LONGEST_CONTEXT + 1)],
        np.uint64,
    )
    chunk_size = -(-len(data) // max(len(data) // target_size, 1))
    for start in range(0, len(data), chunk_size):
        size = min(chunk_size, len(data) - start)
        values = np.frombuffer(padded, np.uint8, size + _LONGEST_CONTEXT, start)
        in_word = (values != ord(" ")) & (values != ord(_START))
        same_word = np.ones(size, bool)
        extra_context = np.zeros(size, np.uint8)
        for lag in range(1, _LONGEST_CONTEXT):
            same_word &= in_word[_LONGEST_CONTEXT - lag : -lag]
            if lag >= _SHORTEST_CONTEXT:
                extra_context += same_word
        yield start, np.ndarray(size, ">u8", padded, start, strides=(1,)) & masks.take(
            extra_context
        )


def _is_start_marker(events: np.ndarray) -> np.ndarray:
    return events & 0xFF == ord(_START)


def _count_events(
    batches: Iterable[list[bytes]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial event counts, aggregating across batches and flushing whenever the buffer is full."""
    events = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for texts in batches:
        for _, chunk in _iter_event_chunks(
            _concat_with_markers(texts)[0], _BYTES_SORTED
        ):
            chunk_events, chunk_counts = np.unique(chunk, return_counts=True)
            indices = events.searchsorted(chunk_events)
            is_known = (
                events.take(indices, mode="clip") == chunk_events
                if events.size
                else np.zeros(chunk_events.size, bool)
            )
            counts[indices[is_known]] += chunk_counts[is_known]
            new_indices = np.flatnonzero(~is_known & ~_is_start_marker(chunk_events))
            events = np.insert(events, indices[new_indices], chunk_events[new_indices])
            counts = np.insert(counts, indices[new_indices], chunk_counts[new_indices])
            if events.size >= _MAX_BUFFERED_EVENTS:
                yield events, counts
                events = events[:0].copy()
                counts = counts[:0].copy()
    yield events, counts


def _with_cost_cache(
    lookup_costs: Callable[[np.ndarray], np.ndarray],
) -> Callable[[np.ndarray], np.ndarray]:
    """Wrap ``lookup_costs`` in a direct-mapped cache. Start markers have zero cost."""
    cached_events = np.full(1 << _CACHE_BITS, ord(_START), np.uint64)
    cached_costs = np.zeros(1 << _CACHE_BITS, "f4")

    def hash_to_slots(events: np.ndarray) -> np.ndarray:
        return ((events * 0x9E3779B97F4A7C15) >> (64 - _CACHE_BITS)).view(np.int64)

    def cached_lookup(events: np.ndarray) -> np.ndarray:
        slots = hash_to_slots(events)
        costs = cached_costs.take(slots)
        misses = np.flatnonzero(cached_events.take(slots) != events)
        new_events, inverse = np.unique(events[misses], return_inverse=True)
        new_costs = np.zeros(new_events.size, np.float32)
        for step in _step_slices(new_events.size):
            new_costs[step] = np.where(
                _is_start_marker(new_events[step]), 0, lookup_costs(new_events[step])
            )
        costs[misses], slots = new_costs[inverse], hash_to_slots(new_events)
        cached_events[slots] = new_events
        is_stored = cached_events[slots] == new_events
        cached_costs[slots[is_stored]] = new_costs[is_stored]
        return costs

    return cached_lookup


def _step_slices(size: int) -> Iterator[slice]:
    return (
        slice(start, start + _EVENTS_PER_STEP)
        for start in range(0, size, _EVENTS_PER_STEP)
    )
