"""Exact substring deduplication of a corpus using suffix sorting (based on Lee et al., 2022).

A *window* is a substring of the target length. Its *anchor* is its minimizer: the smallest hash among
its substrings of a fixed shorter length. Identical windows have the same anchor, so partitioning by
anchor produces shards that can be sorted independently without missing a match. Consecutive windows
with the same anchor form a *fragment*. Fragments whose anchor occurs only once cannot contain a repeat
and are filtered out. The rest are deduplicated into *variants* with a copy count, and the suffix sort
finds the windows shared between variants.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pricetrail.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    stable_argsort,
    is_run_start,
    merge_spans,
)
from pricetrail.llm.frames import (
    document_key,
    build_struct_lists,
    map_text_batches,
    text_bytes,
    join_by_document_key,
    with_struct_fields,
)
from pricetrail.llm.induced_sorting import MAX_LCP, sorted_suffixes
from pricetrail.llm.spill import SpillQueue, SpillStore
from pricetrail.operators.groups import join_totals
from pricetrail.session import materialise, new_scratch_path

_FRAGMENT_KEY = ["anchor", "content"]
_WINDOWS_PER_BATCH = 1 << 16

# Approximate bytes of queued tuples per byte of input text.
_TUPLE_BYTES = 96


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 200,
    memory_bytes: int = 64 << 20,
    max_variants: int = 100_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Matches
    never cross document boundaries. Adds ``removed_spans`` (maximal zero-based, end-exclusive byte ranges),
    ``n_bytes``, ``n_removed`` and ``kept`` (the remaining bytes, which may include partial characters).

    Null texts are treated as empty, texts shorter than ``length`` are unchanged, and duplicate rows count
    as repeats of each other. Each task buffers up to ``memory_bytes`` of queue data and spills the rest to
    the shared scratch directory. Skewed anchors with more than ``max_variants`` distinct fragments are
    repartitioned by individual window. Neither setting affects the result.
    Empty input yields empty output. Other columns are preserved unless an output column has the same name.
    """
    if not 1 <= length <= MAX_LCP:
        raise ValueError(f"length must be between 1 and {MAX_LCP}")
    texts = docs.select(document_key().alias("key"), F.lit(1).alias("copies"), "text")
    spans = _find_repeated_spans(
        texts, length, (length + 2) // 3, memory_bytes, max_variants
    ).groupBy("key")
    spans = spans.agg(F.collect_set(F.struct("start", "end")).alias("removed_spans"))
    return with_struct_fields(
        join_by_document_key(docs, spans),
        _remove_spans(text_bytes(), F.sort_array("removed_spans")),
    )


def _find_repeated_spans(
    texts: DataFrame,
    length: int,
    anchor_length: int,
    memory_bytes: int,
    max_variants: int,
) -> DataFrame:
    """Find repeated spans (``key``, ``start``, ``end``), which may overlap. Each text counts ``copies`` times."""
    fragments = _locate_candidate_fragments(texts, length, anchor_length)
    variants = _deduplicate_fragments(fragments)
    resolved = variants.filter(~F.col("contested"))
    spans = resolved.select(
        *_FRAGMENT_KEY, F.lit(0).alias("start"), F.col("place.size").alias("end")
    )
    unresolved = variants.filter("contested")
    is_skewed = F.col("variants") > max_variants
    spans = spans.unionByName(
        _find_fragment_spans(
            _with_fragment_text(texts, unresolved.filter(~is_skewed)),
            length,
            memory_bytes,
        )
    )
    if not unresolved.filter(is_skewed).isEmpty():
        # Split again using the hash of the whole window as the anchor, so each anchor has a single variant.
        skewed = _with_fragment_text(texts, unresolved.filter(is_skewed))
        skewed = materialise(
            skewed.select(F.struct(*_FRAGMENT_KEY).alias("key"), "copies", "text"),
            "crowds",
        )
        skewed_spans = _find_repeated_spans(
            skewed, length, length, memory_bytes, max_variants=sys.maxsize
        )
        spans = spans.unionByName(skewed_spans.select("key.*", "start", "end"))
    absolute_bounds = [
        (F.col("first") + F.col(field)).alias(field) for field in ("start", "end")
    ]
    return fragments.join(spans, _FRAGMENT_KEY).select("key", *absolute_bounds)


def _locate_candidate_fragments(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the locations of fragments whose anchor occurs more than once."""
    fragments_col = map_text_batches(
        "cuts array<struct<anchor: long, content: long, first: int, size: int, occurrences: int>>",
        lambda batches: (
            [_split_into_fragments(batch, length, anchor_length)] for batch in batches
        ),
    )
    fragments = materialise(
        texts.select("key", "copies", F.inline(fragments_col["cuts"])), "cuts"
    )
    anchor_counts = fragments.groupBy("anchor").agg(
        F.sum(F.col("copies") * F.col("occurrences")).alias("total")
    )
    candidates = join_totals(
        fragments.drop("occurrences"),
        anchor_counts.filter("total > 1").drop("total"),
        ["anchor"],
        "left_semi",
    )
    return materialise(candidates, "shared-cuts")


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Return distinct fragments with their ``copies``, one location (``place``) and their anchor's ``variants`` count.

    An anchor is ``contested`` if any of its variants occurs only once. Otherwise every variant is
    a known duplicate and no suffix sort is needed.
    """
    location = F.min(F.struct("key", "first", "size"))
    variants = fragments.groupBy(_FRAGMENT_KEY).agg(
        F.sum("copies").alias("copies"), location.alias("place")
    )
    variants = materialise(variants, "variants")
    anchor_stats = variants.groupBy("anchor").agg(
        F.count("*").alias("variants"), (F.min("copies") == 1).alias("contested")
    )
    return materialise(join_totals(variants, anchor_stats, ["anchor"]), "variants")


def _with_fragment_text(texts: DataFrame, variants: DataFrame) -> DataFrame:
    """Join variants to their source texts and extract each fragment's bytes as ``text``."""
    fragment_list = F.collect_list(
        F.struct(*_FRAGMENT_KEY, "copies", "place.first", "place.size")
    ).alias("wanted")
    sources = texts.select("text", "key").join(
        variants.groupBy("place.key").agg(fragment_list), "key"
    )

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            locations = batch["wanted"].flatten()
            doc_indices = batch["wanted"].value_parent_indices().to_numpy()
            data = batch["text"].to_pylist()
            spans = zip(
                doc_indices.tolist(),
                locations.field("first").to_pylist(),
                locations.field("size").to_pylist(),
            )
            fragment_texts = pa.array(
                (
                    data[doc_index][start : start + size]
                    for doc_index, start, size in spans
                ),
                pa.binary(),
            )
            yield pa.record_batch(
                [*locations.flatten()[:3], fragment_texts],
                [*_FRAGMENT_KEY, "copies", "text"],
            )

    schema = "anchor long, content long, copies long, text binary"
    return sources.select(text_bytes().alias("text"), "wanted").mapInArrow(
        extract_fragments, schema
    )


def _find_fragment_spans(
    fragments: DataFrame, length: int, memory_bytes: int
) -> DataFrame:
    """Find the spans (``start``, ``end``) of each fragment that are covered by repeated windows."""
    spill_dir = new_scratch_path(fragments.sparkSession, "queues")

    def find_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, blocks in groupby(
            _split_into_shards(batches, memory_bytes // _TUPLE_BYTES, length),
            lambda block: block[0],
        ):
            with SpillStore(spill_dir, memory_bytes) as store:
                yield from _spans_in_shard(
                    (block for _, block in blocks), length, store
                )

    partitioned = fragments.repartition("anchor").sortWithinPartitions("anchor")
    return partitioned.mapInArrow(
        find_partition_spans, "anchor long, content long, start long, end long"
    )


def _spans_in_shard(
    blocks: Iterable[pa.RecordBatch], length: int, store: SpillStore
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort one shard of fragments and yield its repeated spans.

    A window is repeated if it is a common prefix of adjacent sorted suffixes or its fragment has duplicates.
    """
    stored_blocks = []

    def iter_texts() -> Iterator[list[bytes]]:
        for block in blocks:
            texts = block["text"].to_pylist()
            sizes = pa.array(list(map(len, texts)), pa.int64())
            stored_blocks.append(
                store.hold(block.drop_columns("text").append_column("size", sizes))
            )
            yield texts

    repeat_queue, offset = SpillQueue(store), 0
    for suffixes in sorted_suffixes(iter_texts(), store):
        is_repeated = np.maximum(suffixes.above, suffixes.below) >= length
        repeat_queue.push(pa.record_batch({"key": suffixes.positions[is_repeated]}))
    for chunks in stored_blocks:
        block = pa.concat_batches(list(chunks))
        bounds = offset + lengths_to_offsets(block["size"].to_numpy() + 1)
        offset = bounds[-1]
        repeats = repeat_queue.pop_below(offset)
        window_starts = repeats["key"].to_numpy() if repeats else bounds[:0]
        is_duplicate = block["copies"].to_numpy() > 1
        starts = np.append(window_starts, bounds[:-1][is_duplicate])
        ends = np.append(window_starts + length, bounds[1:][is_duplicate] - 1)
        order = stable_argsort(starts)
        starts, ends = merge_spans(starts[order], ends[order])
        row_indices = bounds.searchsorted(starts, "right") - 1
        columns = [
            *block.select(_FRAGMENT_KEY).take(row_indices),
            starts - bounds[row_indices],
            ends - bounds[row_indices],
        ]
        yield pa.record_batch(columns, [*_FRAGMENT_KEY, "start", "end"])


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int, length: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (shard number, fragment block) pairs, ending each shard at the first new anchor after ``shard_bytes``."""
    shard = 0
    n_bytes = 0
    last_anchor = None
    rows_per_block = max(shard_bytes // (8 * length), 1)
    for block in (
        batch.slice(offset, rows_per_block)
        for batch in batches
        for offset in range(0, len(batch), rows_per_block)
    ):
        anchors = block["anchor"].to_numpy()
        if n_bytes >= shard_bytes and anchors[-1] != last_anchor:
            split_index = np.count_nonzero(anchors == last_anchor)
            yield shard, block[:split_index]
            shard = shard + 1
            n_bytes = 0
            block = block[split_index:]
        yield shard, block
        n_bytes = n_bytes + block["text"].nbytes
        last_anchor = anchors[-1]


def _split_into_fragments(
    texts: list[bytes], length: int, anchor_length: int
) -> pa.ListArray:
    """Split each text into fragments. Boundaries are content-defined, so duplicate content is split identically."""
    data = b"".join(texts)
    doc_offsets = lengths_to_offsets(list(map(len, texts)))
    change_points, anchors, recurrences = _anchor_runs(data, length, anchor_length)
    window_limits = np.maximum(doc_offsets[1:] - length + 1, doc_offsets[:-1])
    split_points = np.unique(
        np.concatenate([change_points, doc_offsets, window_limits])
    )
    in_bounds = (
        split_points[:-1]
        < window_limits[doc_offsets.searchsorted(split_points[:-1], "right") - 1]
    )
    run_starts = split_points[:-1][in_bounds]
    run_ends = split_points[1:][in_bounds]

    # Split runs longer than ``length`` windows into several fragments. These occur only in periodic text.
    n_fragments = -((run_starts - run_ends) // length)
    starts = np.repeat(run_starts, n_fragments) + length * concat_ranges(
        np.zeros_like(n_fragments), n_fragments
    )
    ends = np.minimum(starts + length, np.repeat(run_ends, n_fragments)) + length - 1
    content_hashes = [
        xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    bounds = starts.searchsorted(doc_offsets)
    return build_struct_lists(
        bounds,
        anchor=anchors[change_points.searchsorted(starts, "right") - 1].view(np.int64),
        content=np.array(content_hashes, np.uint64).view(np.int64),
        first=starts - np.repeat(doc_offsets[:-1], np.diff(bounds)),
        size=ends - starts,
        occurrences=1
        + (
            recurrences.searchsorted(ends - length + 1)
            > recurrences.searchsorted(starts + 1)
        ),
    )


def _anchor_runs(
    data: bytes, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes, the new anchors, and the offsets where it recurs.

    An anchor recurs when another occurrence of it enters the sliding window. Two windows in the same
    fragment can be identical only if there is a recurrence between them.
    """
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    recurrences = [np.empty(0, np.int64)]
    for offset in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        hashes = _substring_hashes(
            data[offset : offset + _WINDOWS_PER_BATCH + length], anchor_length
        )
        minimizers = _sliding_window_reduce(
            hashes, 1, length - anchor_length + 1, np.minimum
        )
        changed = is_run_start(minimizers)
        recurrences.append(
            offset
            + np.flatnonzero(
                ~changed & (hashes[length - anchor_length :] == minimizers)
            )
        )
        changed[0] = offset == 0
        change_points.append(offset + np.flatnonzero(changed))
        anchors.append(minimizers[changed])
    return (
        np.concatenate(change_points),
        np.concatenate(anchors),
        np.concatenate(recurrences),
    )


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    width = 8 if length >= 8 else 1
    hashes = splitmix64(
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(
            np.uint64
        )
        + 1
    )
    return _sliding_window_reduce(
        hashes,
        width,
        length,
        lambda left, right: (left ^ left >> 29) * 0x9E3779B97F4A7C15 + right,
    )


def _sliding_window_reduce(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Combine sliding-window aggregates of size ``width`` into aggregates of size ``target_width`` by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _remove_spans(text: Column, sorted_spans: Column) -> Column:
    def remove_batch_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        data = texts.to_pylist()
        sizes = np.array(list(map(len, data)), np.int64)
        n_removed = np.zeros(len(data), np.int64)
        doc_offsets = lengths_to_offsets(sizes + 1)
        spans = span_lists.flatten()
        base_offsets = doc_offsets[span_lists.value_parent_indices().to_numpy()]
        starts, ends = merge_spans(
            *(
                spans.field(field).to_numpy() + base_offsets
                for field in ("start", "end")
            )
        )
        bounds = starts.searchsorted(doc_offsets)
        base_offsets = np.repeat(doc_offsets[:-1], np.diff(bounds))
        starts, ends = starts - base_offsets, ends - base_offsets
        for doc_index in np.flatnonzero(np.diff(bounds)).tolist():
            doc_spans = slice(bounds[doc_index], bounds[doc_index + 1])
            data[doc_index] = b"".join(
                data[doc_index][start:end]
                for start, end in zip([0, *ends[doc_spans]], [*starts[doc_spans], None])
            )
            n_removed[doc_index] = sizes[doc_index] - len(data[doc_index])
        columns = [
            build_struct_lists(bounds, start=starts, end=ends),
            sizes,
            n_removed,
            pa.array(data, pa.binary()),
        ]
        return pa.StructArray.from_arrays(
            columns, ["removed_spans", "n_bytes", "n_removed", "kept"]
        )

    schema = "removed_spans array<struct<start: long, end: long>>, n_bytes long, n_removed long, kept binary"
    return F.arrow_udf(remove_batch_spans, schema).asNondeterministic()(
        text, sorted_spans
    )
