"""A merge-on-read table that appends batches without rewriting existing data."""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricetrail.sources.files import Location, empty_dataframe, staged_writer

# Number of similarly sized segments that triggers a compaction.
_SEGMENTS_PER_COMPACTION = 8


class _BatchRange(NamedTuple):
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"batches-{self.first:010}-{self.last:010}"


class MergeOnReadTable:
    """A table that stores each batch as a segment and merges the segments on read with ``merge_fn``.

    ``merge_fn`` reduces rows while preserving the schema, and must give the same result whether applied
    in one pass or incrementally. Size-tiered compaction merges segments of similar size, so each row is
    rewritten a logarithmic number of times and reads scan few segments.

    A segment is committed with a single rename and supersedes those whose batches it covers. A writer
    deletes its own superseded segments one compaction later, so that in-flight reads can finish. Those
    from earlier runs are listed by `hidden_segments`. Only one writer is supported at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = schema
        self._fold = merge_fn
        self._made: set[_BatchRange] = set()

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch, skipping it if ``batch_id`` is at or below the latest committed batch ID."""
        next_batch_id = max((segment.last + 1 for segment in self._spans()), default=0)
        batch_id = next_batch_id if batch_id is None else batch_id
        if batch_id >= next_batch_id:
            self._write(df, _BatchRange(batch_id, batch_id))
        while to_compact := self._due_for_folding():
            self._remove_own_hidden_segments()
            self._write(
                self._read(to_compact),
                _BatchRange(to_compact[0].first, to_compact[-1].last),
            )

    def read(self) -> DataFrame:
        live_segments = self._live()
        df = self._read(live_segments)
        return (
            self._fold(df).select(self.schema.names) if len(live_segments) > 1 else df
        )

    def unfolded(self) -> DataFrame:
        """Read all live segments without merging them, so that the caller can filter first."""
        return self._read(self._live())

    def hidden_segments(self) -> list[Location]:
        """Return the folders of superseded segments, which are no longer read."""
        return [
            self.root / segment.name
            for segment in sorted(set(self._spans()) - set(self._live()))
        ]

    def _due_for_folding(self) -> list[_BatchRange]:
        """Select for compaction the longest run of newest segments in which none exceeds half the total size."""
        segments = self._live()
        if len(segments) < _SEGMENTS_PER_COMPACTION:
            return []
        sizes = [(self.root / segment.name).size() for segment in segments]
        start_indices = range(len(segments) - _SEGMENTS_PER_COMPACTION + 1)
        return next(
            (
                segments[start:]
                for start in start_indices
                if 2 * max(sizes[start:]) <= sum(sizes[start:])
            ),
            [],
        )

    def _write(self, df: DataFrame, segment: _BatchRange) -> None:
        staging_dir = self.root / f"_staged-{uuid.uuid4().hex}"
        staged_writer(
            self._fold(df.select(self.schema.names)).select(self.schema.names)
        ).parquet(staging_dir.path)
        staging_dir.move_to(self.root / segment.name)
        self._made.add(segment)

    def _remove_own_hidden_segments(self) -> None:
        for segment in self._made - set(self._live()):
            (self.root / segment.name).remove()
            self._made.remove(segment)

    def _read(self, segments: Sequence[_BatchRange]) -> DataFrame:
        if not segments:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *((self.root / segment.name).path for segment in segments)
        )

    def _live(self) -> list[_BatchRange]:
        live_segments: list[_BatchRange] = []
        for segment in sorted(
            self._spans(), key=lambda segment: (segment.first, -segment.last)
        ):
            if not live_segments or segment.first > live_segments[-1].last:
                live_segments.append(segment)
        return live_segments

    def _spans(self) -> list[_BatchRange]:
        matches = (
            re.fullmatch(r"batches-(\d+)-(\d+)", name) for name in self.root.names()
        )
        return [_BatchRange(int(match[1]), int(match[2])) for match in matches if match]
