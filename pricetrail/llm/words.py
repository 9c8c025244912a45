"""Vectorised word splitting for batches of texts, without allocating a Python object per word."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pricetrail.llm.arrays import lengths_to_offsets

# Lookup tables that flag the byte values allowed in a word.
_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LETTER_OR_DIGIT = bytes(bytes([byte]).isalnum() or byte > 0x7F for byte in range(256))


@dataclass
class Words:
    """Dictionary-encoded words for a batch of texts.

    ``data`` holds the newline-delimited texts, with text t starting at byte offset ``origins[t]``.
    Word i is ``vocabulary[ids[i]]`` and spans ``data[starts[i]:ends[i]]``. Text t contains the words
    from index ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: bytes
    origins: np.ndarray
    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(self.counts.size), self.counts)


def between_spaces(data: bytes) -> np.ndarray:
    """Return a mask of word bytes, treating only ASCII whitespace as a delimiter."""
    return np.frombuffer(data.translate(_NOT_SPACE), bool)


def letters_and_digits(data: bytes) -> np.ndarray:
    """Return a mask of word bytes, excluding ASCII and Latin-1 symbols and general and CJK punctuation."""
    values = np.frombuffer(data + b"  ", np.uint8)
    word_mask = np.frombuffer(bytearray(values).translate(_LETTER_OR_DIGIT), bool)
    lead_offsets = np.flatnonzero(values[:-2] >= 0xC2)
    two_byte = lead_offsets[values[lead_offsets] == 0xC2]
    three_byte = lead_offsets[
        np.isin(values[lead_offsets], (0xE2, 0xE3)) & (values[lead_offsets + 1] == 0x80)
    ]
    word_mask[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = False
    return word_mask[:-2]


def split_words(
    texts: list[bytes],
    mask_fn: Callable[[bytes], np.ndarray] = between_spaces,
    lower: bool = True,
) -> Words:
    """Split UTF-8 texts into words, using ``mask_fn`` to flag word bytes. ``lower`` lowercases A-Z only."""
    data = b"\n".join([b"", *texts, b""])
    data = data.lower() if lower else data
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    word_mask = mask_fn(data)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(np.frombuffer(data, np.uint8)[word_mask]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), starts.size, buffers
    ).dictionary_encode()
    return Words(
        data,
        text_offsets,
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        ends,
        starts.searchsorted(text_offsets),
    )


class WordCache:
    """Caches ``compute`` results for the first ``capacity`` words seen, which tend to include the frequent ones."""

    def __init__(
        self, compute: Callable[[list[bytes]], Iterable], capacity: int = 400_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._known: dict[bytes, object] = {}

    def __call__(self, words: list[bytes]) -> list:
        results = list(map(self._known.get, words))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        new_words = [words[index] for index in miss_indices]
        new_results = list(self._compute(new_words)) if miss_indices else []
        for index, result in zip(miss_indices, new_results, strict=True):
            results[index] = result
        if len(self._known) < self._capacity:
            self._known.update(zip(new_words, new_results))
        return results
