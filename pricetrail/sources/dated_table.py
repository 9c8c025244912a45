"""A date-partitioned table with atomic writes.

Spark's built-in append leaves files behind if a job fails during commit, and its partition overwrite
can neither empty a partition nor recover from a partial failure. A load guard that relies on the table's
dates needs stronger guarantees, so writes are staged in a hidden folder and renamed into place once complete::

    <table>/search_date=2024-03-04/     live data: a plain partitioned table that any tool can read
    <table>/_writes/<id>/new, old       a write's staged partitions and the partitions it replaced
    <table>/_pending/<name>             marker for a fully staged write whose renames are in progress
    <table>/_applied/<name>             marker for a finished write

Only one writer is supported at a time, and it finishes any pending write. Readers never modify the table:
they read a pending write's partitions from their current location. A writer deletes backups of replaced
partitions only if it wrote them itself. Backups of data from earlier runs are retained.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricetrail.operators.groups import (
    count_rows_by_date,
    repartition_by_date,
    observe_date_counts,
)
from pricetrail.session import materialise, temporary_results
from pricetrail.sources.files import (
    Location,
    get_compression_options,
    empty_dataframe,
    staged_writer,
)

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DateConflictError(RuntimeError):
    """Raised when a concurrent run has already added a date that is being loaded."""


class DatedTable:
    """A table with an explicit schema, partitioned by ``date_column`` and then by any ``subfolders``.

    Dates moved to ``archive`` are no longer read from this table, but still count as already loaded.
    With ``compress``, large writes in a line-based format are gzipped. Reads handle plain and gzipped files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        date_column: str = "search_date",
        subfolders: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        archive: "DatedTable | None" = None,
        compress: bool = False,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = schema
        self.file_format = file_format
        self.date_column = date_column
        self.folder_columns = [date_column, *subfolders]
        self.sort_by = list(sort_by)
        self.archive = archive
        self.compress = compress
        self._own_jobs: set[str] = set()
        self._own_copies: list[Location] = []
        self._counted_rows: dict[date, int] = {}

    def dates(self, start: date | None = None, end: date | None = None) -> list[date]:
        """Return the partition dates in ascending order, without reading any data."""
        return [
            day
            for day in dict(self.live_folders())
            if (start or day) <= day <= (end or day)
        ]

    def taken_dates(self) -> list[date]:
        """Return the dates already loaded or archived, which a new load must reject."""
        return sorted({*self.dates(), *(self.archive.dates() if self.archive else ())})

    def counted_rows(self, dates: Sequence[date]) -> dict[date, int] | None:
        """Return row counts for ``dates`` if this instance's last write counted them all, otherwise None."""
        return (
            {day: self._counted_rows[day] for day in dates}
            if self._counted_rows.keys() >= set(dates)
            else None
        )

    def folder(self, day: date) -> Location:
        return self.root / self._folder_name(day)

    def live_folders(self) -> list[tuple[date, Location]]:
        """Return (date, folder) pairs, oldest first. A date with an append in progress can have two folders."""
        previous, current = None, self._look()
        # The writer may rename folders between the listings of a single scan, so repeat until stable.
        while current != previous:
            previous, current = current, self._look()
        return [(day, self.root / path) for day, path in current]

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given dates without listing files in other partitions."""
        return self.read_folders(self._folders_of(dates))

    def read_folders(self, folders: Sequence[Location]) -> DataFrame:
        """Read the given partition folders. A malformed record raises an error instead of becoming a null row."""
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        paths_by_base: dict[str, list[str]] = {}
        for folder in folders:
            paths_by_base.setdefault(
                folder.path.rpartition(f"/{self.date_column}=")[0], []
            ).append(folder.path)
        dfs = [
            self.spark.read.load(
                paths,
                self.file_format,
                self.schema,
                basePath=base_path,
                mode="FAILFAST",
            )
            for base_path, paths in paths_by_base.items()
        ]
        return reduce(DataFrame.unionByName, dfs).selectExpr(self.schema.names)

    def append(
        self, rows: DataFrame, *, once: str | None = None, clustered: bool = False
    ) -> None:
        """Append rows, creating the table if needed. ``once`` is an optional idempotency key.

        Rows are shuffled to avoid small files. Set ``clustered`` to skip the shuffle when each task
        already covers few partitions, such as when reading directly from another date-partitioned table.
        """
        if not self._has_applied(once):
            self._commit(self._stage(rows, clustered), [], once)

    def add_dates(self, rows: DataFrame, *, clustered: bool = False) -> None:
        """Append new date partitions. If a concurrent run has already added any of them, add none and raise."""
        write_dir = self._stage(rows, clustered)
        if conflicts := set(self._dates_in(write_dir / "new")).intersection(
            self.taken_dates()
        ):
            raise DateConflictError(f"{self.root.path} already holds {min(conflicts)}")
        self._commit(write_dir, [], None)

    def replace(
        self,
        rows: DataFrame,
        dates: Iterable[date] = (),
        *,
        keep_empty: bool = False,
        once: str | None = None,
        clustered: bool = False,
        in_order: bool = False,
        counted: bool = False,
        complete: Callable[[dict[date, Location]], None] | None = None,
    ) -> None:
        """Overwrite the partitions for ``dates`` and for every date in ``rows``, leaving the rest unchanged.

        A partition left without rows is dropped, or gets an empty file if ``keep_empty`` is set
        (line-based formats only). ``rows`` may be read from this table.
        ``complete`` is a pre-commit callback that may add files to the staged folders. With ``counted``,
        rows are materialised first, so that tasks are sized by row count rather than compressed size.
        With ``clustered``, set ``in_order`` to skip the sort if each task's rows are already in output order.
        """
        if self._has_applied(once):
            return
        write_dir, row_counts = (
            self._stage_counted(rows)
            if counted
            else (self._stage(rows, clustered, in_order), {})
        )
        staged_dates = set(self._dates_in(write_dir / "new"))
        requested_dates = set(dates)
        if keep_empty:
            for day in requested_dates - staged_dates:
                (
                    write_dir
                    / "new"
                    / self._folder_name(day)
                    / f"part-00000.{self.file_format}"
                ).write_text("")
        if complete:
            complete(
                {
                    day: write_dir / "new" / self._folder_name(day)
                    for day in staged_dates
                }
            )
        self._commit(
            write_dir,
            sorted((staged_dates | requested_dates).intersection(self.dates())),
            once,
        )
        if counted:
            self._counted_rows = dict.fromkeys(requested_dates, 0) | row_counts

    def drop_dates(self, dates: Iterable[date]) -> None:
        """Atomically drop the given date partitions."""
        self._commit(
            self.root / "_writes" / uuid.uuid4().hex,
            sorted(set(dates).intersection(self.dates())),
            None,
        )

    def upsert(
        self,
        rows: DataFrame,
        stale: DataFrame,
        dates: Sequence[date],
        *,
        once: str | None = None,
        counted: bool = False,
    ) -> None:
        """Within ``dates``, delete the rows whose keys are in ``stale`` and insert ``rows``.

        The columns of ``stale`` form the join key. ``dates`` must include every existing date present in ``rows``.
        """
        retained_df = self.read(dates).join(stale, stale.columns, "left_anti")
        self.replace(
            retained_df.unionByName(rows.select(self.schema.names)),
            dates,
            once=once,
            counted=counted,
        )

    def finish_pending_writes(self) -> None:
        """Apply the renames of pending writes, one partition at a time. Safe to retry after a crash at any point."""
        for name in (self.root / "_pending").names():
            marker = self.root / "_pending" / name
            commit_info = json.loads(marker.read_text())
            write_dir = self.root / "_writes" / commit_info["write"]
            to_back_up = set(commit_info["replaces"]).difference(
                (write_dir / "old").names()
            )
            staged_dates = self._dates_in(write_dir / "new")
            for folder in sorted(
                to_back_up.union(map(self._folder_name, staged_dates))
            ):
                if folder in to_back_up:
                    (self.root / folder).move_to(
                        (write_dir / "old").make_folder() / folder
                    )
                if date.fromisoformat(folder.partition("=")[2]) in staged_dates:
                    _merge_into(write_dir / "new" / folder, self.root / folder)
            marker.move_to((self.root / "_applied").make_folder() / name)

    def _has_applied(self, idempotency_key: str | None) -> bool:
        if idempotency_key and (self.root / "_pending" / idempotency_key).exists():
            self.finish_pending_writes()
        return (
            bool(idempotency_key)
            and (self.root / "_applied" / idempotency_key).exists()
        )

    def _stage(
        self, rows: DataFrame, clustered: bool, in_order: bool = False
    ) -> Location:
        # Rebalancing co-locates the rows of each output partition and splits large partitions across tasks.
        df = rows if clustered else rows.hint("rebalance", *self.folder_columns)
        sorted_df = (
            df
            if clustered and in_order
            else df.sortWithinPartitions(*self.folder_columns, *self.sort_by)
        )
        write_dir = self.root / "_writes" / uuid.uuid4().hex
        self._save(sorted_df.select(self.schema.names), write_dir / "new")
        if (write_dir / "new" / f"{self.date_column}={NULL_PARTITION}").exists():
            raise ValueError(f"rows for {self.root.path} have no {self.date_column}")
        return write_dir

    def _stage_counted(self, rows: DataFrame) -> tuple[Location, dict[date, int]]:
        with temporary_results(self.spark):
            observed_df, observation = observe_date_counts(rows, self.date_column)
            temp_df = materialise(observed_df, "uncounted")
            row_counts = count_rows_by_date(temp_df, self.date_column, observation)
            return (
                self._stage(
                    repartition_by_date(temp_df, self.date_column, row_counts),
                    clustered=True,
                ),
                row_counts,
            )

    def _save(self, sorted_df: DataFrame, target: Location) -> None:
        writer = staged_writer(sorted_df).options(
            **(get_compression_options(sorted_df) if self.compress else {})
        )
        writer.format(self.file_format).partitionBy(*self.folder_columns).save(
            target.path
        )

    def _commit(
        self, write_dir: Location, replaced: Sequence[date], idempotency_key: str | None
    ) -> None:
        self._counted_rows = {}
        # This must run after staging, because the input may be read from folders that a pending write will move.
        self.finish_pending_writes()
        write_id = write_dir.path.rsplit("/", 1)[1]
        marker = write_dir / "note"
        for day in self._dates_in(write_dir / "new")[:1]:
            self._own_jobs |= _get_write_job_ids(
                write_dir / "new" / self._folder_name(day)
            ) - {None}
        marker.write_text(
            json.dumps(
                {
                    "write": write_id,
                    "replaces": [self._folder_name(day) for day in replaced],
                }
            )
        )
        marker.move_to(
            (self.root / "_pending").make_folder() / (idempotency_key or write_id)
        )
        self.finish_pending_writes()
        self._remove_own_copies(
            [write_dir / "old" / self._folder_name(day) for day in replaced]
        )

    def _remove_own_copies(self, new_backups: Sequence[Location]) -> None:
        """Delete the previous write's partition backups that contain only files written by this instance."""
        for folder in self._own_copies:
            folder.remove()
        self._own_copies = [
            folder
            for folder in new_backups
            if set() < _get_write_job_ids(folder) <= self._own_jobs
        ]

    def _look(self) -> list[tuple[date, str]]:
        """List partition dates and their paths relative to the root, treating pending writes as applied."""
        partitions = {self._folder_name(day): day for day in self._dates_in(self.root)}
        for name in (self.root / "_pending").names():
            commit_info = json.loads(
                (self.root / "_pending" / name).read_text(
                    moved_to=self.root / "_applied" / name
                )
            )
            write_dir = f"_writes/{commit_info['write']}"
            for folder in set(commit_info["replaces"]).difference(
                (self.root / write_dir / "old").names()
            ):
                partitions.pop(folder, None)
            partitions |= {
                f"{write_dir}/new/{self._folder_name(day)}": day
                for day in self._dates_in(self.root / write_dir / "new")
            }
        return sorted((day, path) for path, day in partitions.items())

    def _folders_of(self, dates: Iterable[date] | None) -> list[Location]:
        requested_dates = None if dates is None else set(dates)
        return [
            folder
            for day, folder in self.live_folders()
            if requested_dates is None or day in requested_dates
        ]

    def _folder_name(self, day: date) -> str:
        return f"{self.date_column}={day.isoformat()}"

    def _dates_in(self, parent: Location) -> list[date]:
        prefix = f"{self.date_column}="
        return [
            date.fromisoformat(name.removeprefix(prefix))
            for name in parent.names()
            if name.startswith(prefix)
        ]


def _get_write_job_ids(folder: Location) -> set[str | None]:
    """Extract the Spark write job IDs from a folder's part file names. Any other entry yields None."""
    matches = (re.match(r"part-\d+-([0-9a-f-]{36})", name) for name in folder.names())
    return {match and match[1] for match in matches}


def _merge_into(source: Location, target: Location) -> None:
    """Rename ``source`` to ``target``, or recursively move its contents if ``target`` already exists."""
    if not target.exists():
        source.move_to(target)
        return
    for name in source.names():
        _merge_into(source / name, target / name)
