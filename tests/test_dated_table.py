"""Tests for atomic writes to date-partitioned tables."""

from itertools import count
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pricetrail.schemas import PRODUCTS_FILTERED
from pricetrail.sources.dated_table import DatedTable, DateConflictError
from pricetrail.sources.files import Location
from tests.building import list_data_files, day, stored
from tests.comparing import assert_same_rows


class SimulatedCrash(Exception):
    pass


def listings(frames, title, *day_offsets):
    return frames.stored(
        *(stored(title=title, search_date=day(offset)) for offset in day_offsets)
    )


def read_table_contents(table):
    return sorted(
        ((row.search_date - day(0)).days, row.title) for row in table.read().collect()
    )


@pytest.fixture
def table(spark, frames, tmp_path):
    table = DatedTable(spark, str(tmp_path / "table"), PRODUCTS_FILTERED)
    table.append(listings(frames, "old", 0, 1, 2))
    return table


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path / "missing"), PRODUCTS_FILTERED)
    assert (table.dates(), table.read().collect(), table.read().schema) == (
        [],
        [],
        PRODUCTS_FILTERED,
    )


def test_table_is_readable_as_plain_partitioned_parquet(spark, frames, table):
    table.replace(listings(frames, "new", 1))
    table.append(listings(frames, "more", 1, 5))
    assert read_table_contents(table) == [
        (0, "old"),
        (1, "more"),
        (1, "new"),
        (2, "old"),
        (5, "more"),
    ]
    assert_same_rows(
        spark.read.parquet(table.root.path).select(PRODUCTS_FILTERED.names),
        table.read(),
    )


def test_replace_clears_specified_dates_and_preserves_other_partitions(frames, table):
    original_files = list_data_files(table.folder(day(0)))
    table.replace(listings(frames, "new", 1), [day(2), day(9)])
    assert read_table_contents(table) == [(0, "old"), (1, "new")]
    assert list_data_files(table.folder(day(0))) == original_files


def test_read_by_date_prunes_partitions(table):
    assert [
        path.split("/")[-2] for path in table.read([day(1), day(7)]).inputFiles()
    ] == ["search_date=2024-01-02"]


def test_write_with_idempotency_key_is_applied_once(frames, table):
    for title in ("first", "again"):
        table.append(listings(frames, title, 3), once="batch-1")
        table.replace(listings(frames, title, 0), once="batch-2")
    assert read_table_contents(table) == [
        (0, "first"),
        (1, "old"),
        (2, "old"),
        (3, "first"),
    ]


def test_add_dates_rejects_write_if_any_date_already_exists(frames, table):
    with pytest.raises(DateConflictError, match="2024-01-03"):
        table.add_dates(listings(frames, "new", 2, 3))
    assert read_table_contents(table) == [(0, "old"), (1, "old"), (2, "old")]


def test_failed_job_commits_no_rows(frames, table):
    failing_title = F.when(
        F.col("search_date") == day(6), F.raise_error("lost")
    ).otherwise("new")
    with pytest.raises(Exception, match="lost"):
        table.append(
            listings(frames, "new", 3, 4, 5, 6)
            .repartition(4)
            .withColumn("title", failing_title),
            clustered=True,
        )
    assert read_table_contents(table) == [(0, "old"), (1, "old"), (2, "old")]


def test_null_date_raises_and_leaves_table_unchanged(frames, table):
    with pytest.raises(ValueError, match="no search_date"):
        table.append(frames.stored(stored(), stored(search_date=None)))
    assert read_table_contents(table) == [(0, "old"), (1, "old"), (2, "old")]


def test_task_retry_does_not_duplicate_rows(frames, table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    table.append(
        listings(frames, "new", 3, 3, 4).mapInArrow(
            fail_on_first_attempt, PRODUCTS_FILTERED
        ),
        clustered=True,
    )
    assert read_table_contents(table)[3:] == [(3, "new"), (3, "new"), (4, "new")]


def test_replace_is_atomic_when_crashing_at_any_rename(
    spark, frames, tmp_path, monkeypatch
):
    old_rows = [(0, "old"), (1, "old"), (2, "old")]
    new_rows = [(0, "old"), (1, "new"), (3, "new")]
    original_move_to, outcomes = Location.move_to, []
    for crash_index in count():
        path, rename_counter = str(tmp_path / f"table-{crash_index}"), count()
        DatedTable(spark, path, PRODUCTS_FILTERED).append(
            listings(frames, "old", 0, 1, 2)
        )

        def rename_or_crash(source, target):
            if next(rename_counter) == crash_index:
                raise SimulatedCrash
            original_move_to(source, target)

        try:
            with monkeypatch.context() as patch:
                patch.setattr(Location, "move_to", rename_or_crash)
                DatedTable(spark, path, PRODUCTS_FILTERED).replace(
                    listings(frames, "new", 1, 3), [day(2)]
                )
            break
        except SimulatedCrash:
            outcomes.append(
                read_table_contents(DatedTable(spark, path, PRODUCTS_FILTERED))
            )
    assert len(outcomes) > 3 and outcomes == [old_rows] + [new_rows] * (
        len(outcomes) - 1
    )


def test_reader_sees_consistent_table_mid_commit_without_moving_files(
    spark, frames, table, monkeypatch
):
    reader = DatedTable(spark, table.root.path, PRODUCTS_FILTERED)
    original_move_to = Location.move_to
    observed_states = []

    def rename_and_read(source, target):
        original_move_to(source, target)
        with monkeypatch.context() as patch:
            patch.delattr(Location, "move_to")
            observed_states.append((reader.dates(), read_table_contents(reader)))

    monkeypatch.setattr(Location, "move_to", rename_and_read)
    table.replace(listings(frames, "new", 0, 1, 3), [day(2)])
    expected_dates = [day(0), day(1), day(3)]
    expected_rows = [(0, "new"), (1, "new"), (3, "new")]
    assert len(observed_states) == 8 and all(
        state == (expected_dates, expected_rows) for state in observed_states
    )

    observed_states.clear()
    table.append(listings(frames, "now", 3, 3, 3).repartition(3), clustered=True)
    assert len(observed_states) > 2 and all(
        state == (expected_dates, expected_rows + [(3, "now")] * 3)
        for state in observed_states
    )


def test_next_writer_reads_and_completes_interrupted_commit(
    spark, frames, table, monkeypatch
):
    original_move_to = Location.move_to

    def rename_and_crash(source, target):
        original_move_to(source, target)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "move_to", rename_and_crash)
        table.replace(listings(frames, "new", 1))
    next_writer = DatedTable(spark, table.root.path, PRODUCTS_FILTERED)
    next_writer.replace(
        next_writer.read([day(1)]).withColumn("search_date", F.lit(day(2))), [day(0)]
    )
    parquet_df = spark.read.parquet(table.root.path).select("search_date", "title")
    assert_same_rows(parquet_df, [(day(1), "new"), (day(2), "new")])


def test_writer_cleans_up_only_its_own_superseded_files(spark, frames, table):
    next_writer = DatedTable(spark, table.root.path, PRODUCTS_FILTERED)
    for title in "abcde":
        next_writer.replace(listings(frames, title, 0))
    retained_files = [
        str(path) for path in Path(table.root.path, "_writes").rglob("*.parquet")
    ]
    assert_same_rows(
        spark.read.parquet(*retained_files).select("title"), [("old",), ("d",)]
    )
