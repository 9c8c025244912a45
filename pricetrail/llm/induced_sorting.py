"""External-memory suffix and LCP array construction by induced sorting (Bingmann, Fischer and Osipov, 2013).

A suffix is *S-type* (rising) if it is smaller than the next one and *L-type* (falling) otherwise. An
*LMS suffix* (seed) is an S-type suffix preceded by an L-type one. The *LMS substrings* (stretches)
between them are named by rank, and the resulting reduced text, which is at most half as long, is
suffix-sorted recursively. From the sorted LMS suffixes, an ascending pass induces the L-type suffixes
and a descending pass the S-type ones, along with their longest common prefix (LCP) lengths.

The text is only scanned sequentially: each suffix is queued as a tuple that includes its preceding
symbols. With no random access, a shard may be far larger than memory.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricetrail.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
    is_run_start,
)
from pricetrail.llm.spill import SpillQueue, SpillStore

# LCP values are exact up to this length and capped beyond it.
MAX_LCP = 255

# A code packs a symbol above nine bits that hold its suffix type and remaining run length,
# so that codes sort in suffix order. Symbol 0 is the end-of-string sentinel and matches nothing.
_RISING, _STOP = 256, 511
_NO_KEY = np.iinfo(np.int64).max


class Suffixes(NamedTuple):
    """Suffix start positions, and their LCPs with the next greater (``above``) and next smaller (``below``) suffix."""

    positions: np.ndarray
    above: np.ndarray
    below: np.ndarray


def sorted_suffixes(
    blocks: Iterable[list[bytes]], store: SpillStore
) -> Iterator[Suffixes]:
    """Yield all suffixes of the strings in descending order. Positions count a sentinel byte after each string."""

    def to_symbols(strings: list[bytes]) -> np.ndarray:
        symbols = (
            np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.int64) + 1
        )
        symbols[lengths_to_offsets([len(string) + 1 for string in strings])[1:] - 1] = 0
        return symbols

    return _sort_suffixes(map(to_symbols, blocks), store)


def _sort_suffixes(text: Iterable[np.ndarray], store: SpillStore) -> Iterator[Suffixes]:
    substrings = SpillQueue(store)
    stored_codes = []
    stored_ids = []
    num_ids = 0
    for symbols in filter(len, text):
        block = _TextBlock(_encode_symbols(symbols))
        encoded = block.stretch_keys().filter(block.inner).dictionary_encode()
        ids = np.full(block.seeds.size, -1, np.int32)
        ids[block.inner] = encoded.indices.to_numpy()
        substrings.push(
            pa.record_batch(
                {
                    "key": encoded.dictionary,
                    "id": num_ids + np.arange(len(encoded.dictionary)),
                }
            )
        )
        num_ids += len(encoded.dictionary)
        stored_codes.append(store.hold(pa.record_batch({"code": block.codes})))
        stored_ids.append((store.hold(pa.record_batch({"id": ids})), num_ids))

    lms_ranks, rank = SpillQueue(store), 0
    for reduced in (
        _sort_suffixes(_build_reduced_text(substrings, stored_ids, store), store)
        if num_ids
        else ()
    ):
        ranks = rank - np.arange(reduced.positions.size)
        lms_ranks.push(
            pa.record_batch(
                [reduced.positions, ranks, *reduced[1:]],
                ["key", "rank", "above", "below"],
            )
        )
        rank -= ranks.size

    ascending_queue = _build_seed_queue(stored_codes, lms_ranks, store)
    descending_queue = SpillQueue(store)
    l_type_blocks = [
        store.hold(scan.falling_reversed()) for scan in _induce(ascending_queue, sign=1)
    ]
    descending_queue.add_run(_shift_lcps(chain(*reversed(l_type_blocks))))
    sorted_blocks = (
        (scan.positions, scan.common) for scan in _induce(descending_queue, sign=-1)
    )
    for (positions, lcps), (_, next_lcps) in pairwise(
        chain(sorted_blocks, [(None, np.zeros(1, np.uint8))])
    ):
        yield Suffixes(positions, lcps, np.append(lcps[1:], next_lcps[0]))


class _TextBlock:
    """A block of complete, encoded strings. ``inner`` is a mask of the LMS positions that aren't sentinels."""

    def __init__(self, codes: np.ndarray):
        is_lms = np.append(False, (codes[1:] & ~codes[:-1] & _RISING) > 0)
        self.codes = codes
        self.seeds = np.flatnonzero(is_lms)
        self.inner = codes[self.seeds] != _STOP
        # An LMS substring runs from one LMS position to the next, inclusive.
        self._stretches = np.repeat(codes, 1 + is_lms)
        self._bounds = np.append(
            self.seeds + np.arange(self.seeds.size) + 1, self._stretches.size
        )

    def stretches(self) -> pa.Array:
        return _to_list_array(self._bounds, self._stretches)

    def stretch_keys(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self._bounds * 8),
            pa.py_buffer(self._stretches.astype(">u8").tobytes()),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.seeds.size, buffers)


def _build_reduced_text(
    substrings: SpillQueue, stored_ids: list[tuple], store: SpillStore
) -> Iterator[np.ndarray]:
    names_by_id = SpillQueue(store)
    name = 0
    last_key = pa.array([b""], pa.large_binary())
    for batch in substrings:
        keys = batch["key"]
        names = (
            name
            + pc.not_equal(keys, pa.concat_arrays([last_key, keys[:-1]]))
            .to_numpy(zero_copy_only=False)
            .cumsum()
        )
        names_by_id.push(pa.record_batch({"key": batch["id"], "name": names}))
        name, last_key = names[-1], keys[-1:]
    for ids, end in stored_ids:
        batch = names_by_id.pop_below(end)
        yield np.append(batch["name"] if batch else 0, 0)[_concat_chunks(ids)]


def _build_seed_queue(
    stored_codes: list[Iterator], lms_ranks: SpillQueue, store: SpillStore
) -> SpillQueue:
    """Build a sorted queue of all LMS suffixes, converting reduced-text LCPs to lengths in symbols."""
    queue = SpillQueue(store)
    by_rank = SpillQueue(store)
    block_offset = 0
    lms_count = 0
    for codes in map(_concat_chunks, stored_codes):
        block = _TextBlock(codes)
        lms_count += block.seeds.size
        preceding = _to_list_array(np.append(0, block.seeds), codes)
        zeros = np.zeros(block.seeds.size, np.uint8)
        lms = _build_suffix_tuples(
            codes[block.seeds], block_offset + block.seeds, zeros, preceding
        )
        queue.push(lms.filter(~block.inner), is_sorted=True)
        block_offset += codes.size
        if ranked := lms_ranks.pop_below(lms_count):
            inner_idx, substrings = np.flatnonzero(block.inner), block.stretches()
            above, below = (
                inner_idx + ranked[side].to_numpy() for side in ("above", "below")
            )
            mismatches = {
                "above": substrings.take(above),
                "below": substrings.take(below),
            }
            payload = dict(
                zip(
                    ("code", "position", "before"),
                    lms.select(["key", "position", "before"]).take(inner_idx),
                )
            )
            base_lcps = np.minimum(
                block.seeds[below] - block.seeds[inner_idx], MAX_LCP
            ).astype(np.uint8)
            by_rank.push(
                pa.record_batch(
                    {"key": ranked["rank"], "agreed": base_lcps} | mismatches | payload
                )
            )
    queue.add_run(_compute_seed_lcps(by_rank))
    return queue


def _compute_seed_lcps(by_rank: SpillQueue) -> Iterator[pa.RecordBatch]:
    """Compute LCPs of adjacent LMS suffixes: their matching LMS substrings plus the LCP of the first differing pair."""
    last_above = pa.array([[_STOP]])
    for batch in by_rank:
        sides = [batch["below"], pa.concat_arrays([last_above, batch["above"][:-1]])]
        lengths = np.minimum(*(side.value_lengths().to_numpy() for side in sides))
        curr, prev = (
            side.values.to_numpy()[concat_ranges(side.offsets.to_numpy()[:-1], lengths)]
            for side in sides
        )
        offsets = lengths_to_offsets(lengths)
        is_mismatch = (curr != prev) | (curr == _STOP)
        is_mismatch[offsets[1:] - 1] = True
        first_diff = np.minimum.reduceat(
            np.where(is_mismatch, np.arange(curr.size), curr.size), offsets[:-1]
        )
        lcps = (
            first_diff
            - offsets[:-1]
            + batch["agreed"].to_numpy()
            + _lcp_from_codes(curr[first_diff], prev[first_diff])
        )
        yield _build_suffix_tuples(
            batch["code"],
            batch["position"],
            np.minimum(lcps, MAX_LCP).astype(np.uint8),
            batch["before"],
        )
        last_above = batch["above"][-1:]


def _shift_lcps(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shift LCPs by one row so that each reversed tuple holds the LCP with its new predecessor."""
    last_lcp = np.uint8(0)
    for batch in filter(len, chunks):
        lcps = batch["common"].to_numpy()
        yield _build_suffix_tuples(
            batch["key"],
            batch["position"],
            np.append(last_lcp, lcps[:-1]),
            batch["before"],
        )
        last_lcp = lcps[-1]


@dataclass
class _ScanBlock:
    """A block of suffixes in final sorted order. The codes preceding suffix i are ``codes[starts[i]:ends[i]]``."""

    keys: np.ndarray
    positions: np.ndarray
    common: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def before(self, rows: np.ndarray, drop_last: int = 0) -> pa.Array:
        lengths = self.ends[rows] - self.starts[rows] - drop_last
        return _to_list_array(
            lengths_to_offsets(lengths),
            self.codes[concat_ranges(self.starts[rows], lengths)],
        )

    def falling_reversed(self) -> pa.RecordBatch:
        rows = np.flatnonzero(self.keys & _RISING == 0)[::-1]
        columns = [
            -self.keys[rows],
            self.positions[rows],
            self.common[rows],
            self.before(rows),
        ]
        return pa.record_batch(columns, ["key", "position", "common", "before"])


def _induce(queue: SpillQueue, sign: int) -> Iterator[_ScanBlock]:
    """Drain the queue in order, pushing each suffix's text predecessor if it has the type this pass induces.

    The LCP of two induced suffixes with the same key is one more than that of their successors, which
    is the minimum LCP scanned between those successors. If they were scanned in different blocks, it is
    the minimum over the first one's ``trail``, the blocks in between and the second one's ``lead``.
    """
    block_mins, last_row = np.empty(0, np.uint8), (0, -1, np.uint8(0))
    for batch in queue:
        keys, blocks, trails = (
            batch[name].to_numpy() for name in ("key", "block", "trail")
        )
        prev_keys, prev_blocks, prev_trails = (
            np.append(*pair)[:-1] for pair in zip(last_row, (keys, blocks, trails))
        )
        lcps = batch["common"].to_numpy().copy()
        idx = np.flatnonzero((blocks != prev_blocks) & (keys == prev_keys))
        min_lcps = np.minimum(
            prev_trails[idx], _range_min(block_mins, prev_blocks[idx] + 1, blocks[idx])
        )
        lcps[idx] = _increment_lcp(np.minimum(min_lcps, batch["lead"].to_numpy()[idx]))
        idx = np.flatnonzero(keys != prev_keys)
        lcps[idx] = _lcp_from_codes(sign * keys[idx], sign * prev_keys[idx])

        codes = batch["before"].values.to_numpy()
        inducible = (
            codes & _RISING == 0
            if sign > 0
            else (codes & _RISING > 0) & (codes != _STOP)
        )
        key_by_end = np.append(_NO_KEY, np.where(inducible, sign * codes, _NO_KEY))
        scan = _complete_block(batch, lcps, key_by_end, block_mins, sign)

        new_keys = np.where(scan.ends > scan.starts, key_by_end[scan.ends], _NO_KEY)
        parents = np.flatnonzero((new_keys >= keys[-1]) & (new_keys != _NO_KEY))
        parents = parents[stable_argsort(new_keys[parents])]
        new_lcps = _increment_lcp(
            _range_min(scan.common, np.roll(parents, 1) + 1, parents + 1)
        )
        lead = np.minimum.accumulate(scan.common)
        trail = np.minimum.accumulate(np.append(np.uint8(MAX_LCP), scan.common[:0:-1]))[
            ::-1
        ]
        scan_info = (
            np.full(parents.size, block_mins.size, np.int32),
            lead[parents],
            trail[parents],
        )
        induced = _build_suffix_tuples(
            new_keys[parents],
            scan.positions[parents] - 1,
            new_lcps,
            scan.before(parents, 1),
            scan_info,
        )
        queue.push(induced, is_sorted=True)
        block_mins, last_row = np.append(block_mins, lead[-1]), (
            keys[-1],
            blocks[-1],
            trails[-1],
        )
        yield scan


def _complete_block(
    batch: pa.RecordBatch,
    batch_lcps: np.ndarray,
    key_by_end: np.ndarray,
    block_mins: np.ndarray,
    sign: int,
) -> _ScanBlock:
    """Extend the batch with the suffixes it induces below its last key, bypassing the queue.

    ``levels[d]`` holds the batch rows that induce a chain of d or more such suffixes. Starting with the
    longest chains, each step induces from the current order and merges in the next level.
    """
    batch_keys = batch["key"].to_numpy()
    offsets = batch["before"].offsets.to_numpy().astype(np.int64)
    starts, ends = offsets[:-1], offsets[1:]
    levels, rows = [], np.arange(len(batch))
    while rows.size:
        cursors = ends[rows] - len(levels)
        levels.append(rows)
        rows = rows[(cursors > starts[rows]) & (key_by_end[cursors] < batch_keys[-1])]

    def compute_subset_lcps(subset: np.ndarray) -> np.ndarray:
        if subset.size == len(batch):
            return batch_lcps
        return np.minimum.reduceat(
            batch_lcps[: subset[-1] + 1], np.append(0, subset[:-1] + 1)
        )

    roots = levels.pop()
    keys = batch_keys[roots]
    cursors = ends[roots]
    lcps = compute_subset_lcps(roots)
    for rows in reversed(levels):
        keys = np.append(batch_keys[rows], key_by_end[cursors])
        order = stable_argsort(keys)
        keys, roots, cursors = (
            keys[order],
            np.append(rows, roots)[order],
            np.append(ends[rows], cursors - 1)[order],
        )
        is_bucket_start = is_run_start(keys)
        parents = order - rows.size
        idx = np.flatnonzero(~is_bucket_start & (parents >= 0))
        min_lcps = _range_min(
            lcps, np.maximum(parents[idx - 1] + 1, 0), parents[idx] + 1
        )
        boundaries = np.flatnonzero(parents[idx - 1] < 0)
        blocks, trails = (
            batch[name].to_numpy()[roots[idx[boundaries] - 1]]
            for name in ("block", "trail")
        )
        min_lcps[boundaries] = np.minimum(
            min_lcps[boundaries],
            np.minimum(trails, _range_min(block_mins, blocks + 1, block_mins.size)),
        )

        lcps = np.append(compute_subset_lcps(rows), lcps)[order]
        lcps[idx] = _increment_lcp(min_lcps)
        idx = np.flatnonzero(is_bucket_start)[1:]
        lcps[idx] = _lcp_from_codes(sign * keys[idx], sign * keys[idx - 1])
    positions = (batch["position"].to_numpy() - ends)[roots] + cursors
    return _ScanBlock(
        keys, positions, lcps, batch["before"].values.to_numpy(), starts[roots], cursors
    )


def _build_suffix_tuples(
    keys, positions, lcps, preceding: pa.Array, scan_info: tuple | None = None
) -> pa.RecordBatch:
    """Build a batch of suffix tuples. For an induced suffix, ``scan_info`` records where its successor was scanned.

    It holds the block index, the minimum LCP from the block's start through the successor, and the minimum after it.
    """
    zeros = np.zeros(len(preceding), np.uint8)
    columns = [
        keys,
        positions,
        lcps,
        preceding,
        *(scan_info or (np.full(len(preceding), -1, np.int32), zeros, zeros)),
    ]
    return pa.record_batch(
        columns, ["key", "position", "common", "before", "block", "lead", "trail"]
    )


def _encode_symbols(symbols: np.ndarray) -> np.ndarray:
    run_offsets = np.append(np.flatnonzero(is_run_start(symbols)), symbols.size)
    run_ends = np.repeat(run_offsets[1:], np.diff(run_offsets))
    run_lengths = np.minimum(run_ends - np.arange(symbols.size), MAX_LCP)
    is_s_type = np.append(symbols, 0)[run_ends] > symbols
    return np.where(
        symbols == 0,
        _STOP,
        symbols << 9 | np.where(is_s_type, _STOP - run_lengths, run_lengths),
    )


def _lcp_from_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCP of suffixes whose first codes differ: the shorter run length if the symbols match, else 0."""
    run_lengths = [np.minimum(codes & _STOP, ~codes & _STOP) for codes in (left, right)]
    return np.where(left >> 9 == right >> 9, np.minimum(*run_lengths), 0)


def _increment_lcp(lcps: np.ndarray) -> np.ndarray:
    return np.minimum(lcps, MAX_LCP - 1) + 1


def _range_min(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray | int
) -> np.ndarray:
    """Answer range minimum queries with a sparse table, returning `MAX_LCP` for an empty range."""
    levels = np.frexp(np.maximum(ends - starts, 0))[1].astype(np.int64)
    table = np.full((levels.max(initial=1) + 1, values.size + 1), MAX_LCP, np.uint8)
    table[1, :-1] = values
    for level in range(2, len(table)):
        half = 1 << (level - 2)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * table.shape[1]
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends - (1 << levels >> 1)),
    )


def _to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _concat_chunks(chunks: Iterable[pa.RecordBatch]) -> np.ndarray:
    return np.concatenate([chunk[0].to_numpy() for chunk in chunks])
