"""Batch tokenization that caches token ids so that each distinct word is encoded once."""

import json
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pricetrail.llm.arrays import lengths_to_offsets, concat_ranges
from pricetrail.llm.words import WordCache

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, given the tokenizer's JSON.

    A plain byte-level tokenizer never merges a visible character with the whitespace after it, so
    texts can be split there and the pieces cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_level(json.loads(tokenizer_json))
        self._memo = WordCache(self._encode_words)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if not self._by_words:
            return [self._encode(text) for text in texts]
        texts = [text.decode(errors="replace").encode() for text in texts]
        data = b"".join(texts)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        split_mask = np.append(_is_safe_split_point(data), True)
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), word_offsets.size - 1, buffers
        ).dictionary_encode()

        encoded = self._memo(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, encoded), np.int64) // ID_TYPE.itemsize
        indices = words.indices.to_numpy()
        ids = np.frombuffer(b"".join(encoded), ID_TYPE)[
            concat_ranges(lengths_to_offsets(sizes)[indices], sizes[indices])
        ]
        return np.split(
            ids,
            lengths_to_offsets(sizes[indices])[
                word_offsets.searchsorted(text_offsets[1:-1])
            ],
        )

    def _encode(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Return each word's packed token ids. Words that meet at a safe split point share a tokenizer call."""
        data = b"".join(words)
        bounds = lengths_to_offsets(list(map(len, words)))
        is_batch_start = np.append(~_is_safe_split_point(data)[bounds[:-1]], True)
        is_batch_start[::_WORDS_PER_CALL] = True
        ids = np.concatenate(
            [
                self._encode(data[start:end])
                for start, end in pairwise(bounds[is_batch_start].tolist())
            ]
        )
        packed = ids.tobytes()
        offsets = (
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(bounds)
            * ID_TYPE.itemsize
        )
        return [packed[start:end] for start, end in pairwise(offsets.tolist())]


def _is_safe_split_point(data: bytes) -> np.ndarray:
    """Flag spaces and newlines that follow a visible character. Non-ASCII whitespace has lead byte C2 or E1-E3."""
    values = np.frombuffer(b"   " + data, np.uint8)
    current = values[3:]
    prev1 = values[2:-1]
    prev2 = values[1:-2]
    prev3 = values[:-3]
    return (
        ((current == 0x20) | (current == 0x0A))
        & (prev1 > 0x20)
        & (prev2 != 0xC2)
        & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not any(
            config["model"].get(key)
            for key in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or not all("!" <= char <= "~" for char in token["content"])
            for token in config.get("added_tokens", [])
        )
    )
