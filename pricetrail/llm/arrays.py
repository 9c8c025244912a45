"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, operation: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each segment with ``operation`` (sum by default). Empty segments reduce to zero."""
    non_empty = offsets[:-1] < offsets[1:]
    results = np.zeros(non_empty.size, np.result_type(values, np.int64))
    results[non_empty] = operation.reduceat(
        values, offsets[:-1][non_empty], dtype=results.dtype
    )
    return results


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    starts = np.ones(values.size, bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort integer keys, preserving the order of ties.

    When a key and its index fit into 63 bits, they are packed and sorted together, which is several times faster.
    """
    index_bits = keys.size.bit_length()
    if not keys.size or (int(keys.max()) - int(keys.min())) >> (63 - index_bits):
        return np.argsort(keys, kind="stable")
    packed = np.subtract(keys, keys.min(), dtype=np.int64)
    packed <<= index_bits
    packed |= np.arange(keys.size)
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_new_span = np.ones(starts.size, bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers with pseudorandom output."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
