"""Harmonic bin packing (Lee and Lee, 1985) of tokenised documents into training sequences.

A piece longer than 1/(k+1) and at most 1/k of the capacity is in size class k, and a sequence of that
class is full at k pieces. A worker needs only one open sequence per class, so each partition is
packed independently, in a single pass and without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricetrail.llm.frames import text_batches, text_bytes
from pricetrail.llm.tokenising import ID_TYPE, TextEncoder

_PACKED_PIECE_SCHEMA = pa.schema(
    (name, pa.binary() if name == "ids" else pa.int64())
    for name in (
        "doc_id",
        "doc_tokens",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    )
)
_PIECES_PER_BATCH = 2000


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    classes: int = 32,
    max_waste: float = 0.03,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens, returning one row per piece.

    A document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. A piece is the
    ``length`` tokens from ``start``, stored in ``ids`` as little-endian 32-bit integers and placed at
    ``offset`` in ``sequence_id``. See `compute_piece_lengths` and `harmonic_bins` for the other arguments.

    A null or empty text encodes to just ``end_id``. Duplicate rows and null document ids are packed
    normally, empty input gives empty output, and other columns are ignored. Each partition is sorted
    first, so packing is deterministic across task retries.
    """
    if capacity < 1 or classes < 1:
        raise ValueError("capacity and classes must be positive")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenise_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = TextEncoder(tokenizer_broadcast.value)
        for batch in batches:
            encoded = (
                ids
                for texts in text_batches([batch["text"]])
                for ids in encoder.encode(texts)
            )
            for doc_id, text_ids in zip(batch["doc_id"].to_pylist(), encoded):
                ids, start = np.append(text_ids, ID_TYPE.type(end_id)), 0
                for length in compute_piece_lengths(
                    ids.size, capacity, classes, max_waste
                ):
                    yield Piece(
                        doc_id,
                        ids.size,
                        start,
                        length,
                        ids[start : start + length].tobytes(),
                    )
                    start += length

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, group in groupby(
            batches, lambda batch: batch["partition"][0].as_py()
        ):
            rows = _assign_positions(
                harmonic_bins(tokenise_and_split(group), capacity, classes),
                first_id=partition_id << 32,
            )
            while chunk := list(islice(rows, _PIECES_PER_BATCH)):
                yield pa.record_batch(list(zip(*chunk)), _PACKED_PIECE_SCHEMA)

    sorted_docs = docs.select(
        "doc_id", text_bytes().alias("text")
    ).sortWithinPartitions("doc_id", "text")
    return sorted_docs.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack, from_arrow_schema(_PACKED_PIECE_SCHEMA)
    )


def padded_sequences(pieces: DataFrame, pad_id: int, capacity: int = 2048) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` padded to ``capacity`` and the piece ``lengths`` in order."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def compute_piece_lengths(
    num_tokens: int, capacity: int, classes: int, max_waste: float
) -> list[int]:
    """Compute the lengths of the pieces to split a document into.

    The remainder after the full sequences is not split if the unused space in its slot is at most
    ``max_waste`` times the document length. Otherwise a piece that exactly fills a slot of the next
    size class is split off. With a ``max_waste`` of 1, a document that fits in a sequence is never split.
    """
    lengths = [capacity] * (num_tokens // capacity)
    remainder = num_tokens % capacity
    while remainder:
        size_class = capacity // remainder
        keep_whole = (
            size_class >= classes
            or capacity // size_class - remainder <= max_waste * num_tokens
        )
        lengths.append(remainder if keep_whole else capacity // (size_class + 1))
        remainder -= lengths[-1]
    return lengths


def harmonic_bins(
    pieces: Iterable[Piece], capacity: int, classes: int
) -> Iterator[list[Piece]]:
    """Yield the pieces of each sequence. The last size class holds all smaller pieces and is packed next-fit.

    Sequences still open at the end are repacked together using first-fit decreasing.
    """
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    small_bin_free = capacity
    for piece in pieces:
        size_class = min(capacity // piece.length, classes)
        if size_class == classes:
            if piece.length > small_bin_free:
                yield open_bins.pop(classes)
                small_bin_free = capacity
            small_bin_free -= piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class < classes:
            yield open_bins.pop(size_class)
    yield from _first_fit(
        [piece for bin_pieces in open_bins.values() for piece in bin_pieces], capacity
    )


def _first_fit(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    pending = sorted(pieces, key=lambda piece: -piece.length)
    while pending:
        packed, deferred, free_space = [], [], capacity
        for piece in pending:
            if piece.length <= free_space:
                packed.append(piece)
                free_space -= piece.length
            else:
                deferred.append(piece)
        yield packed
        pending = deferred


def _assign_positions(
    sequences: Iterable[list[Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for piece in pieces:
            yield *piece, sequence_id, offset
            offset += piece.length
