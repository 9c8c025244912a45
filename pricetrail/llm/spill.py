"""An external-memory priority queue that spills to files when it exceeds a task's memory budget."""

import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem

from pricetrail.llm.arrays import stable_argsort

# Merge runs of the same generation once there are this many, to limit the number open at a time.
_FAN_IN = 64


class SpillStore:
    """Read-once storage for record batches that buffers up to ``memory_bytes`` and spills the rest to files.

    Spill files are written to a private subdirectory of ``parent_uri``, which is deleted on exit.
    I/O uses Arrow's filesystems, so an HDFS location requires libhdfs on the executors.
    """

    def __init__(self, parent_uri: str, memory_bytes: int):
        self.block_bytes = max(memory_bytes // 32, 1)
        self.files_written = 0
        self._parent = parent_uri
        self._free_bytes = memory_bytes
        self._files, self._folder = None, None

    def __enter__(self) -> "SpillStore":
        return self

    def __exit__(self, *_) -> None:
        if self._folder:
            self._files.delete_dir(self._folder)

    def hold(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Store the batch eagerly and return an iterator that reads it back lazily in chunks."""
        n_bytes = batch.nbytes
        rows_per_chunk = max(len(batch) * self.block_bytes // (8 * n_bytes + 1), 1)
        chunks = [
            batch.slice(offset, rows_per_chunk)
            for offset in range(0, max(len(batch), 1), rows_per_chunk)
        ]
        if n_bytes <= self._free_bytes:
            self._free_bytes -= n_bytes
            return self._release(chunks, n_bytes)
        if not self._folder:
            self._files, parent_path = FileSystem.from_uri(
                re.sub("^s3a:", "s3:", self._parent)
            )
            self._folder = f"{parent_path}/{uuid.uuid4().hex}"
            self._files.create_dir(self._folder)
        self.files_written += 1
        path = f"{self._folder}/{self.files_written}"
        with self._files.open_output_stream(path, "lz4") as file, pa.ipc.new_stream(
            file, batch.schema
        ) as writer:
            for chunk in chunks:
                writer.write(chunk)
        return self._read(path)

    def _release(
        self, chunks: list[pa.RecordBatch], n_bytes: int
    ) -> Iterator[pa.RecordBatch]:
        yield from chunks
        self._free_bytes += n_bytes

    def _read(self, path: str) -> Iterator[pa.RecordBatch]:
        with self._files.open_input_stream(path, "lz4") as file:
            yield from pa.ipc.open_stream(file)
        self._files.delete_file(path)


class SpillQueue:
    """A min-priority queue of rows ordered by a numeric or binary ``key``, with ties in insertion order.

    Each push is stored as a sorted run, and only the first chunk of each run has to be in memory.
    Iteration pops blocks of rows and includes any rows pushed while iterating.
    """

    def __init__(self, store: SpillStore):
        self._store = store
        self._runs: list[_SortedRun] = []

    def push(self, batch: pa.RecordBatch, is_sorted: bool = False) -> None:
        if len(batch):
            self.add_run(self._store.hold(batch if is_sorted else _sort_by_key(batch)))

    def add_run(self, chunks: Iterable[pa.RecordBatch], generation: int = 0) -> None:
        """Add a run of presorted rows. Chunks are read lazily."""
        self._runs = [
            run for run in (*self._runs, _SortedRun(chunks, generation)) if run.head
        ]
        latest_runs = self._runs[-_FAN_IN:]
        if len(latest_runs) == _FAN_IN and all(
            run.generation == generation for run in latest_runs
        ):
            merge_queue = SpillQueue(self._store)
            merge_queue._runs, self._runs = latest_runs, self._runs[:-_FAN_IN]
            self.add_run(
                chain(*[self._store.hold(block) for block in merge_queue]),
                generation + 1,
            )

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        while runs := [run for run in self._runs if run.head]:
            chunks_by_run = {run: [] for run in runs}
            n_bytes = 0
            while n_bytes < self._store.block_bytes and (
                active_runs := [run for run in runs if run.head]
            ):
                min_run = min(active_runs, key=lambda run: run.keys[-1])
                upper_bound = min_run.keys[-1]
                chunks_by_run[min_run].append(min_run.take(len(min_run.keys)))
                n_bytes += chunks_by_run[min_run][-1].nbytes
            bisect_fn = bisect_right
            for run in runs:
                if run is min_run:
                    bisect_fn = bisect_left
                elif run.head and (n_rows := bisect_fn(run.keys, upper_bound)):
                    chunks_by_run[run].append(run.take(n_rows))
            block = pa.concat_batches(list(chain(*chunks_by_run.values())))
            yield (
                _sort_by_key(block)
                if sum(map(bool, chunks_by_run.values())) > 1
                else block
            )

    def pop_below(self, upper_bound: int) -> pa.RecordBatch | None:
        """Pop all rows with a key less than ``upper_bound``, or return None if there are none."""
        chunks = []
        for run in self._runs:
            while run.head and (n_rows := bisect_left(run.keys, upper_bound)):
                chunks.append(run.take(n_rows))
        return _sort_by_key(pa.concat_batches(chunks)) if chunks else None


class _SortedRun:
    def __init__(self, chunks: Iterable[pa.RecordBatch], generation: int):
        self.generation = generation
        self._chunks = filter(len, chunks)
        self._advance()

    def take(self, n_rows: int) -> pa.RecordBatch:
        batch = self.head[:n_rows]
        self.head, self.keys = self.head[n_rows:], self.keys[n_rows:]
        if not self.head:
            self._advance()
        return batch

    def _advance(self) -> None:
        self.head = next(self._chunks, None)
        self.keys = (
            self.head["key"].to_numpy(zero_copy_only=False) if self.head else None
        )


def _sort_by_key(batch: pa.RecordBatch) -> pa.RecordBatch:
    keys = batch["key"]
    return batch.take(
        stable_argsort(keys.to_numpy())
        if pa.types.is_integer(keys.type)
        else pc.sort_indices(keys)
    )
