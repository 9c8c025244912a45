"""Test that each streaming job produces the same result regardless of batching, arrival order and restarts."""

from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pricetrail.queries.sql import load_statement
from pricetrail.sources.files import Location
from pricetrail.sources.inputs import TABLES, read_table, stream_files
from pricetrail.streaming.figures import DailyPrices, LiveAlerts
from pricetrail.streaming.listings import (
    FirstSightings,
    ListingPresence,
    PriceChanges,
    RowFilters,
)
from pricetrail.streaming.pages import FetchHealth, PageListings
from tests.building import (
    make_arrow_table,
    list_data_files,
    day,
    make_search_entry,
    make_price_stats,
    make_timestamp,
    page,
    raw,
    make_alert_rule,
    stored,
    read_table_rows,
)
from tests.comparing import assert_same_rows, get_sorted_column, connect

# Maps each SQL statement name to its job class, streaming source table and any static tables.
JOBS = {
    "stream_page_listings": (PageListings, "search_pages"),
    "stream_fetch_health": (FetchHealth, "search_pages"),
    "stream_row_filters": (RowFilters, "raw_listings", "search_config"),
    "stream_first_sightings": (FirstSightings, "raw_listings"),
    "stream_price_changes": (PriceChanges, "raw_listings"),
    "stream_listing_presence": (ListingPresence, "raw_listings"),
    "stream_daily_prices": (DailyPrices, "products_filtered"),
    "stream_alerts": (LiveAlerts, "price_analysis", "alert_config"),
}


class StreamHarness:
    """Write input rows to a landing directory and restart the streaming job on each ``deliver`` call."""

    def __init__(self, spark, base_dir: Path, job_class, table, *static_dfs):
        self.new_job = lambda: job_class(spark, str(base_dir / "job"), *static_dfs)
        self.landing = base_dir / "landing"
        self.schema = TABLES[table]
        self.numbers = count()
        self.landing.mkdir()
        self.stream = stream_files(
            spark, str(self.landing), self.schema, files_per_batch=1
        )

    def land(self, *rows):
        pq.write_table(
            make_arrow_table(self.schema, rows),
            self.landing / f"{next(self.numbers)}.parquet",
        )

    def deliver(self, *rows):
        self.land(*rows)
        return self.new_job().catch_up(self.stream)


def crash_after_first_commit(monkeypatch):
    original_move_to = Location.move_to

    def move_then_fail(source, target):
        original_move_to(source, target)
        raise OSError("machine lost")

    monkeypatch.setattr(Location, "move_to", move_then_fail)


def test_quarantines_failed_and_malformed_pages_with_response_body(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, PageListings, "search_pages")
    # The truncated response body is synthetic test data.
    pages = [
        page(http_status=500),
        page(page_offset=50, http_status=None),
        page(body='{"results": ['),
    ]
    assert get_sorted_column(harness.deliver(*pages), "page_id") == [
        pages[0]["page_id"]
    ]
    quarantined_df = harness.new_job().set_aside.read().select("body", "reason")
    assert_same_rows(
        quarantined_df, [(pages[1]["body"], "failed"), (pages[2]["body"], "unreadable")]
    )


def test_filter_job_outputs_failed_batch_only_after_replay(spark, frames, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, RowFilters, "raw_listings", frames.entries(make_search_entry())
    )
    harness.deliver(raw(listing_id="A"))
    original_stream = harness.stream
    failing_title = F.when(
        F.col("listing_id") == "C", F.raise_error("machine lost")
    ).otherwise(F.col("title"))
    harness.stream = original_stream.withColumn("title", failing_title)
    with pytest.raises(StreamingQueryException, match="machine lost"):
        harness.deliver(raw(listing_id="B"), raw(listing_id="C"))
    assert get_sorted_column(harness.new_job().read(), "listing_id") == ["A"]
    harness.stream = original_stream
    assert get_sorted_column(harness.deliver(raw(listing_id="D")), "listing_id") == [
        "A",
        "B",
        "C",
        "D",
    ]


def test_late_data_retracts_alert(spark, frames, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        LiveAlerts,
        "price_analysis",
        frames.rules(make_alert_rule(alert_period=2, alert_threshold=0.1)),
    )
    assert get_sorted_column(
        harness.deliver(make_price_stats(0, 10.0), make_price_stats(2, 20.0)),
        "search_date",
    ) == [day(2)]
    assert get_sorted_column(
        harness.deliver(make_price_stats(1, 30.0)), "search_date"
    ) == [day(1)]


def test_price_changes_handle_late_data_and_retain_last_price_across_gaps(
    spark, tmp_path
):
    def process_prices(*observations):
        rows = (
            raw(listing_id=listing_id, search_date=day(offset), price=price)
            for listing_id, offset, price in observations
        )
        return harness.deliver(*rows).select(
            "previous_date", "search_date", "price_ratio"
        )

    harness = StreamHarness(spark, tmp_path, PriceChanges, "raw_listings")
    assert_same_rows(
        process_prices(("A", 0, 10.0), ("A", 5, 20.0), ("B", 60, 1.0)),
        [(day(0), day(5), 2.0)],
    )
    assert_same_rows(process_prices(("A", 3, 20.0)), [(day(0), day(3), 2.0)])
    assert_same_rows(
        process_prices(("A", 90, 5.0)), [(day(0), day(3), 2.0), (day(5), day(90), 0.25)]
    )


def test_late_sighting_merges_presence_periods(spark, tmp_path):
    def process_sightings(*rows):
        return harness.deliver(*rows).select(
            "first_date", "last_date", "sightings", "is_open"
        )

    harness = StreamHarness(spark, tmp_path, ListingPresence, "raw_listings")
    assert_same_rows(
        process_sightings(raw(), raw(search_date=day(6))),
        [(day(0), day(0), 1, False), (day(6), day(6), 1, True)],
    )
    merged_df = process_sightings(
        raw(search_date=day(3)), raw(listing_id=None, search_date=day(10))
    )
    assert_same_rows(merged_df, [(day(0), day(6), 3, False)])


@pytest.mark.parametrize(
    ("job_type", "result_rows"), [(PriceChanges, 3), (ListingPresence, 50_000)]
)
def test_small_batches_avoid_write_amplification(
    spark, tmp_path, job_type, result_rows
):
    harness = StreamHarness(spark, tmp_path, job_type, "raw_listings")
    harness.deliver(*(raw(listing_id=f"L{i}") for i in range(50_000)))
    initial_files = set((tmp_path / "job").rglob("*.parquet"))
    for offset in (1, 2, 3):
        result_df = harness.deliver(raw(search_date=day(offset), price=float(offset)))
    final_files = set((tmp_path / "job").rglob("*.parquet"))
    assert (
        initial_files <= final_files
        and sum(pq.read_metadata(path).num_rows for path in final_files - initial_files)
        <= 9
    )
    assert result_df.count() == result_rows


@pytest.mark.parametrize("name", ["stream_price_changes", "stream_listing_presence"])
def test_out_of_order_batches_are_compacted_without_data_loss(
    spark, odd_data, tmp_path, name
):
    harness = StreamHarness(spark, tmp_path, *JOBS[name])
    rng = Random(8)
    rows = [row.asDict() for row in read_table_rows(odd_data, "raw_listings")]
    rows.sort(key=lambda row: row["search_date"].toordinal() + rng.expovariate(0.3))
    batch_size = len(rows) // 18 + 1
    for start in range(0, len(rows), batch_size):
        harness.land(*rows[start : start + batch_size])
    expected = connect(odd_data).sql(load_statement(name))
    assert_same_rows(harness.deliver().select(expected.columns), expected.fetchall())
    assert all(
        len(list(table_dir.glob("batches-*"))) <= 16
        for table_dir in (tmp_path / "job").iterdir()
    )


def test_fetch_health_aggregates_by_hour_across_batches(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, FetchHealth, "search_pages")
    harness.deliver(page(), page(http_status=429), page(fetched_at=make_timestamp(7)))
    hourly_df = harness.deliver(
        page(fetched_at=make_timestamp(6.99), body=None), page(http_status=None)
    )
    assert_same_rows(
        hourly_df,
        [
            (make_timestamp(6), 4, 2, 1, 1, 1, 0.75),
            (make_timestamp(7), 1, 0, 0, 0, 1, 0.0),
        ],
    )


def test_late_listing_updates_stats_only_for_its_product_and_date(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, DailyPrices, "products_filtered")
    harness.deliver(
        stored(price=2.0), stored(price=2.0), stored(price=7.0, product_name="lid")
    )
    stats_df = harness.deliver(stored(price=4.0, load_date=day(5)), stored(price=12.0))
    stats_df = stats_df.drop("search_date", "product_category")
    assert_same_rows(
        stats_df,
        [("kettle", 4, 5.0, 3.0, 2.0, day(5)), ("lid", 1, 7.0, 7.0, 7.0, day(0))],
    )


def test_previously_seen_listing_writes_no_new_files(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, FirstSightings, "raw_listings")
    harness.deliver(raw())
    initial_files = list_data_files(harness.new_job().sightings.root)
    assert get_sorted_column(
        harness.deliver(raw(), raw(search_date=day(1))), "first_seen"
    ) == [day(0)]
    assert list_data_files(harness.new_job().sightings.root) == initial_files
