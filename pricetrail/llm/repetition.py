"""Quality rules for within-document repetition, based on a word-level suffix array."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.arrays import (
    lengths_to_offsets,
    reduce_segments,
    stable_argsort,
    is_run_start,
    merge_spans,
)
from pricetrail.llm.frames import (
    build_struct_lists,
    map_text_batches,
    with_struct_fields,
)
from pricetrail.llm.words import Words, split_words

_SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeats long,
    n_repeat_words long, repeat_chars long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>
"""


def flag_repetition(
    docs: DataFrame,
    min_repeat_words: int = 5,
    max_covered_fraction: float = 0.2,
    max_repeat_words: int = 100,
) -> DataFrame:
    """Add repetition metrics, basic text statistics and a ``repetitive`` flag to each document.

    Words are split on ASCII whitespace and compared exactly. A repeat is a maximal sequence of at least
    ``min_repeat_words`` words that occurs more than once in the text. All occurrences count, even if they overlap.

    - ``n_repeats``: number of distinct repeats
    - ``repeat_spans``: union of the repeats, as zero-based, end-exclusive word ranges
    - ``n_repeat_words``, ``repeat_chars``: number of words in those spans, and of code points in those words
    - ``covered_fraction``: ``repeat_chars / word_chars``; flagged above ``max_covered_fraction``
    - ``longest_repeat``: length in words; flagged above ``max_repeat_words``
    - ``n_words``, ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines
      that duplicate an earlier line)

    Null or blank texts get zero metrics and are not flagged, nor are texts exactly at a threshold. Each row
    is evaluated independently and in full, without a shuffle, so duplicate rows get the same result.
    Empty input yields empty output. Other columns are preserved unless an output column has the same name.
    """
    with_metrics = with_struct_fields(
        docs,
        map_text_batches(
            _METRICS_SCHEMA,
            lambda batches: (
                _compute_metrics(texts, min_repeat_words) for texts in batches
            ),
        ),
    )
    covered_fraction = F.col("repeat_chars") / F.greatest("word_chars", F.lit(1))
    is_repetitive = (covered_fraction > max_covered_fraction) | (
        F.col("longest_repeat") > max_repeat_words
    )
    return with_metrics.withColumns(
        {"covered_fraction": covered_fraction, "repetitive": is_repetitive}
    )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    order = np.arange(symbols.size)
    rank = np.empty(symbols.size, np.int64)
    tied = np.arange(symbols.size)
    keys = symbols
    prefix_length = 1
    while tied.size:
        key_order = stable_argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_group_start = is_run_start(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        keys = rank[order[tied]] * symbols.size + rank[order[tied] + prefix_length]
        prefix_length *= 2
    return order


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``order`` and its predecessor.

    Only left-maximal pairs are compared. Every other match ends at the same position as the match
    starting one symbol earlier (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    match_ends = np.arange(symbols.size)
    left_maximal = np.flatnonzero(is_run_start(symbols[order - 1]))[1:]
    curr = order[left_maximal]
    prev = order[left_maximal - 1]
    n_matched = 0
    while curr.size:
        offsets = np.arange(n_matched, 2 * n_matched + 1)
        equal = symbols.take(curr[:, None] + offsets, mode="clip") == symbols.take(
            prev[:, None] + offsets, mode="clip"
        )
        match_ends[curr] = curr + n_matched + equal.argmin(axis=1)
        all_equal = equal.all(axis=1)
        curr = curr[all_equal]
        prev = prev[all_equal]
        n_matched = 2 * n_matched + 1
    return np.maximum.accumulate(match_ends)[order] - order


def maximal_repeats(
    symbols: np.ndarray, order: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return one (length, first suffix rank, last suffix rank) row per maximal repeat, shortest first.

    Each LCP interval is a right-maximal repeat. It is also left-maximal if the symbols
    preceding its suffixes are not all equal.
    """
    heights = np.append(np.where(lcp >= min_length, lcp, 0), 0)
    run_starts = np.flatnonzero(is_run_start(heights))
    intervals, stack = [], [(0, 0)]
    for rank, height in zip(run_starts.tolist(), heights[run_starts].tolist()):
        first_rank = rank - 1
        while stack[-1][0] > height:
            length, first_rank = stack.pop()
            intervals.append((length, first_rank, rank - 1))
        if stack[-1][0] < height:
            stack.append((height, first_rank))
    candidates = np.array(sorted(intervals), np.int64).reshape(-1, 3)
    bwt_run_ids = is_run_start(symbols[order - 1]).cumsum()
    return candidates[bwt_run_ids[candidates[:, 1]] < bwt_run_ids[candidates[:, 2]]]


def _find_repeats(words: Words, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of the non-nested repeat starting at each word, and the number of repeats per text.

    All texts share one suffix array, with a disjoint alphabet and an end sentinel for each text.
    """
    alphabet_size = len(words.vocabulary) + 1
    doc_indices = words.owners
    symbols = np.insert(
        doc_indices * alphabet_size + words.ids + 1,
        words.bounds[1:],
        np.arange(words.counts.size) * alphabet_size,
    )
    order = suffix_array(symbols)
    lcp = lcp_array(symbols, order)
    sizes, first_ranks, last_ranks = maximal_repeats(symbols, order, lcp, min_length).T

    # Only the innermost LCP interval containing a suffix can extend the union of spans.
    max_lcp = np.maximum(lcp, np.roll(lcp, -1))
    stride = symbols.size
    keys = max_lcp * stride + np.arange(stride)
    is_maximal = (sizes * stride + first_ranks).searchsorted(keys, "right") > (
        sizes * stride + last_ranks
    ).searchsorted(keys)
    lengths = np.empty_like(lcp)
    lengths[order] = max_lcp * is_maximal
    n_repeats = np.bincount(
        symbols[order[first_ranks]] // alphabet_size, minlength=words.counts.size
    )
    return lengths[np.arange(doc_indices.size) + doc_indices], n_repeats


def _compute_metrics(texts: list[bytes], min_repeat_words: int) -> tuple:
    words = split_words(texts, lower=False)
    (lengths, n_repeats), doc_indices = (
        _find_repeats(words, min_repeat_words),
        words.owners,
    )
    positions = np.flatnonzero(lengths)
    # Offset by document index so that spans from adjacent documents are not merged.
    starts, ends = merge_spans(
        positions + doc_indices[positions],
        positions + doc_indices[positions] + lengths[positions],
    )
    span_bounds = starts.searchsorted(words.bounds + np.arange(words.bounds.size))
    span_doc_indices = np.repeat(np.arange(len(texts)), np.diff(span_bounds))
    starts = starts - span_doc_indices
    ends = ends - span_doc_indices

    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) >> 6 == 0b10
    )
    n_continuation_bytes = np.bincount(
        words.starts.searchsorted(continuation_offsets, "right") - 1,
        minlength=doc_indices.size,
    )
    char_offsets = lengths_to_offsets(words.ends - words.starts - n_continuation_bytes)
    return (
        words.counts,
        np.diff(char_offsets[words.bounds]),
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        n_repeats,
        reduce_segments(ends - starts, span_bounds),
        reduce_segments(char_offsets[ends] - char_offsets[starts], span_bounds),
        reduce_segments(lengths, words.bounds, np.maximum),
        build_struct_lists(
            span_bounds,
            start=starts - words.bounds[span_doc_indices],
            end=ends - words.bounds[span_doc_indices],
        ),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
