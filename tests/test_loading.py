"""Tests for the load guard, quarantine, corrections and merges."""

from itertools import permutations
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricetrail.operators.load_guard import assign_dates_to_batches, summarise_batches
from pricetrail.operators.validation import TableDefinitionError, get_invalid_rows
from pricetrail.plans import archiving, importing, loading
from pricetrail.plans.current_listings import CurrentListings
from tests.building import (
    list_data_files,
    day,
    make_price_stats,
    read_json_lines,
    staged,
    stored,
)
from tests.comparing import assert_same_rows, get_sorted_column

TODAY = day(30)


def make_staged_batch(batch_id, *day_offsets, **overrides):
    return [
        staged(
            batch_id=batch_id,
            search_date=day(offset),
            listing_id=f"B{batch_id}",
            **overrides,
        )
        for offset in day_offsets
    ]


def test_batch_with_date_conflict_is_fully_rejected_without_blocking_others(
    frames, workspace
):
    workspace.listings.append(frames.stored(stored()))
    staged_rows = (
        make_staged_batch(1, 0, 1)
        + make_staged_batch(2, 1, 1, 2)
        + make_staged_batch(3, 2, 3)
        + make_staged_batch(4, 3)
        + make_staged_batch(4, 0, title=None)
    )
    decisions_df = loading.load_batches(
        workspace,
        frames.staged(*staged_rows, *make_staged_batch(5, 7, price=None)),
        TODAY,
    )

    assert_same_rows(
        decisions_df,
        [
            (1, 2, 0, "refused", day(0), None),
            (2, 3, 0, "accepted", None, None),
            (3, 2, 0, "refused", day(2), 2),
            (4, 1, 1, "accepted", None, None),
            (5, 0, 1, "empty", None, None),
        ],
    )
    loaded_df = workspace.listings.read().select("listing_id", "load_date")
    assert_same_rows(loaded_df, [("L1", day(0)), *[("B2", TODAY)] * 3, ("B4", TODAY)])
    report_rows = read_json_lines(workspace.root / "reports" / "batch_loads")
    assert sorted(
        row["batch_id"] for row in report_rows if row["decision"] == "refused"
    ) == [1, 3]


def test_date_assignment_matches_sequential_batch_loading(frames):
    rng = Random(3)
    offsets_by_batch = {
        batch_id: rng.sample(range(40), rng.randrange(1, 4)) for batch_id in range(60)
    }
    expected = {}
    for batch_id, offsets in offsets_by_batch.items():
        if all(offset >= 5 and day(offset) not in expected for offset in offsets):
            expected.update({day(offset): batch_id for offset in offsets})
    staged_df = frames.staged(
        *(
            row
            for batch_id, offsets in offsets_by_batch.items()
            for row in make_staged_batch(batch_id, *offsets)
        )
    )
    assert (
        assign_dates_to_batches(
            summarise_batches(staged_df), [day(offset) for offset in range(5)]
        )
        == expected
    )


def test_load_is_idempotent_for_table_and_quarantine(frames, workspace):
    staged_df = frames.staged(
        *make_staged_batch(1, 0, 0), *make_staged_batch(1, 0, 0, seller_id=None)
    )
    loading.load_batches(workspace, staged_df, TODAY)
    initial_files = list_data_files(workspace.listings.root)
    loading.load_batches(workspace, staged_df, day(31))
    assert list_data_files(workspace.listings.root) == initial_files
    assert (
        get_sorted_column(workspace.quarantine.read(), "reason")
        == ["seller_id is null"] * 2
    )


def test_validation_measures_length_in_bytes_and_allows_empty_strings(frames):
    rows = [
        staged(title="é" * 128),
        staged(title=""),
        staged(title="é" * 128 + "x", price=None),
    ]
    assert get_sorted_column(get_invalid_rows(frames.staged(*rows)), "reason") == [
        "title is too long; price is null"
    ]


def test_load_raises_on_schema_mismatch(frames, workspace):
    staged_df = frames.staged(staged()).drop("title").withColumn("seller_id", F.lit(7))
    with pytest.raises(
        TableDefinitionError,
        match="title is missing, not string; seller_id is int, not string",
    ):
        loading.load_batches(workspace, staged_df, TODAY)


def test_staged_batches_round_trip(spark, frames, tmp_path):
    staged_df = frames.staged(
        staged(seller_id="0012", title="700", price=0.1 + 0.2),
        staged(batch_id=2, title="", price=None),
    )
    loading.write_staged_batches(staged_df, str(tmp_path / "batches"))
    assert_same_rows(
        loading.read_staged_batches(spark, str(tmp_path / "batches")),
        staged_df,
        tolerance=0,
    )


def test_date_with_existing_figures_is_rejected_even_for_other_products(
    frames, workspace
):
    workspace.figures.append(
        frames.figures(make_price_stats(0, 5.0, product_name="other"))
    )
    report = loading.load_missing_figures(
        workspace, frames.stored(stored(), stored(search_date=day(1))), TODAY
    )
    assert report == loading.LoadReport(accepted=[day(1)], refused=[day(0)])
    loaded_df = workspace.figures.read().select("product_name", "load_date")
    assert_same_rows(loaded_df, [("other", day(0)), ("kettle", TODAY)])
    assert read_json_lines(workspace.root / "reports" / "loads")[0]["refused"] == [
        "2024-01-01"
    ]


def test_replace_dates_uses_latest_batch_with_valid_rows(frames, workspace):
    workspace.listings.append(frames.stored(stored(), stored(search_date=day(1))))
    staged_df = frames.staged(
        *make_staged_batch(1, 0, 2),
        *make_staged_batch(2, 0),
        *make_staged_batch(3, 0, 1, title=None),
    )
    assert loading.replace_dates(workspace, staged_df, TODAY) == {day(0): 2, day(2): 1}
    actual_df = workspace.listings.read().select("search_date", "listing_id")
    assert_same_rows(actual_df, [(day(0), "B2"), (day(1), "L1"), (day(2), "B1")])


def test_import_accepts_short_column_names(frames, workspace):
    figures_df = frames.figures(make_price_stats(0, 5.0))
    short_names_df = figures_df.toDF(
        *(name.removeprefix("price_") for name in figures_df.columns)
    )
    assert importing.import_table(
        workspace, workspace.figures, short_names_df
    ).accepted == [day(0)]
    assert importing.import_table(
        workspace, workspace.figures, short_names_df
    ).refused == [day(0)]
    assert_same_rows(workspace.figures.read(), figures_df)
    with pytest.raises(TableDefinitionError, match="price is null"):
        importing.import_table(
            workspace, workspace.listings, frames.stored(stored(price=None))
        )


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_merge_is_order_independent_and_idempotent(spark, frames, tmp_path, order):
    batches = [
        [
            stored(price=5.0),
            stored(listing_id="L2", price=1.0),
            stored(listing_id=None),
        ],
        [
            stored(search_date=day(40), price=8.0, seller_id=None),
            stored(search_date=day(70), price=None),
        ],
        [
            stored(search_date=day(40), price=8.0, title="Renamed"),
            stored(search_date=day(40), price=9.0),
        ],
    ]
    current_listings = CurrentListings(spark, str(tmp_path))
    for batch_index in [*order, order[0]]:
        current_listings.merge(frames.stored(*batches[batch_index]))
    assert_same_rows(
        current_listings.read(),
        [
            ("L1", day(0), day(40), "Renamed", 8.0, "007", 5.0, 9.0),
            ("L2", day(0), day(0), "Steel kettle", 1.0, "007", 1.0, 1.0),
        ],
    )


def test_long_backlog_is_merged_one_batch_at_a_time(
    spark, frames, tmp_path, monkeypatch
):
    current_listings = CurrentListings(spark, str(tmp_path))
    merged_batch_ids = []
    original_merge = current_listings.merge
    monkeypatch.setattr(
        current_listings,
        "merge",
        lambda df: (
            merged_batch_ids.append(get_sorted_column(df, "batch_id")),
            original_merge(df),
        ),
    )
    current_listings.merge_batches(
        frames.staged(
            *(row for batch_id in range(30) for row in make_staged_batch(batch_id, 0))
        )
    )
    assert (
        merged_batch_ids == [[batch_id] for batch_id in range(30)]
        and current_listings.read().count() == 30
    )


def test_small_merges_avoid_rewriting_large_table_and_keep_disk_usage_bounded(
    spark, frames, tmp_path
):
    current_listings = CurrentListings(spark, str(tmp_path))
    current_listings.merge(
        frames.stored(
            *(stored(listing_id=f"L{i}", price=float(i)) for i in range(50_000))
        )
    )
    initial_files = set(list_data_files(tmp_path))
    for offset in range(1, 26):
        current_listings.merge(
            frames.stored(stored(search_date=day(offset), price=0.5))
        )
    assert (
        initial_files <= set(list_data_files(tmp_path))
        and len(list(tmp_path.iterdir())) <= 17
    )
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        <= 50_016
    )
    assert_same_rows(
        current_listings.read()
        .filter("lowest_price = 0.5")
        .select("listing_id", "last_seen"),
        [("L1", day(25))],
    )


def test_merge_retains_segments_from_previous_runs(spark, frames, tmp_path):
    for i in range(8):
        CurrentListings(spark, str(tmp_path)).merge(
            frames.stored(stored(listing_id=f"L{i}"))
        )
    table = CurrentListings(spark, str(tmp_path)).table
    assert len(table.hidden_segments()) == 8 == table.read().count()


@pytest.fixture
def long_history(frames, workspace):
    listings_df = frames.stored(
        *(stored(search_date=day(offset), price=5.0) for offset in (0, 1, 1, 2, 12))
    )
    workspace.listings.append(listings_df)
    workspace.figures.append(frames.figures(make_price_stats(0, 9.0)))
    return listings_df


def test_archiving_backfills_figures_moves_old_dates_and_blocks_reloads(
    frames, workspace, long_history
):
    assert [
        archiving.archive_old_listings(workspace, TODAY, keep_days=10) for _ in "12"
    ] == [[day(0), day(1)], []]
    assert (workspace.archive.dates(), workspace.listings.dates()) == (
        [day(0), day(1)],
        [day(2), day(12)],
    )
    assert_same_rows(
        workspace.archive.read().union(workspace.listings.read()), long_history
    )
    assert_same_rows(
        workspace.figures.read().select("price_count", "price_min"),
        [(1, 9.0), (2, 5.0)],
    )

    assert get_sorted_column(
        loading.load_batches(workspace, frames.staged(*make_staged_batch(1, 1)), TODAY),
        "decision",
    ) == ["refused"]
    assert loading.load_dates(
        workspace, workspace.listings, long_history, [day(0)]
    ).refused == [day(0)]


def test_archive_mismatch_retains_source_listings_until_retry_succeeds(
    workspace, long_history, monkeypatch
):
    original_replace = workspace.archive.replace
    with monkeypatch.context() as patch, pytest.raises(
        archiving.ArchiveMismatchError, match="2024-01-02"
    ):
        patch.setattr(
            workspace.archive,
            "replace",
            lambda df, *dates, **options: original_replace(df.distinct()),
        )
        archiving.archive_old_listings(workspace, TODAY, keep_days=10)
    assert_same_rows(workspace.listings.read(), long_history)

    archiving.archive_old_listings(workspace, TODAY, keep_days=10)
    assert_same_rows(
        workspace.archive.read().union(workspace.listings.read()), long_history
    )
