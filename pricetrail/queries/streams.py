"""Streaming jobs. Each processes all available data in its source table and returns the final result."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.queries.tables import open_stream, open_table
from pricetrail.schemas import PRODUCT_KEYS
from pricetrail.session import new_scratch_path
from pricetrail.streaming.figures import DailyPrices, LiveAlerts
from pricetrail.streaming.listings import (
    FirstSightings,
    ListingPresence,
    PriceChanges,
    RowFilters,
)
from pricetrail.streaming.pages import FetchHealth, PageListings


def stream_page_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten incoming search pages into listing rows."""
    job = PageListings(spark, new_scratch_path(spark, "page-listings"))
    return job.catch_up(open_stream(spark, data_dir, "search_pages"))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched, failed, throttled and unparseable pages per hour."""
    job = FetchHealth(spark, new_scratch_path(spark, "fetch-health"))
    return job.catch_up(open_stream(spark, data_dir, "search_pages"))


def stream_row_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the four row-level filters to incoming listings and enrich them with their product."""
    job = RowFilters(
        spark,
        new_scratch_path(spark, "row-filters"),
        open_table(spark, data_dir, "search_config"),
    )
    return job.catch_up(open_stream(spark, data_dir, "raw_listings"))


def stream_first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate offers, keeping the first occurrence returned by a search."""
    job = FirstSightings(spark, new_scratch_path(spark, "first-sightings"))
    return job.catch_up(open_stream(spark, data_dir, "raw_listings"))


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track every listing price change, correcting for late-arriving data."""
    job = PriceChanges(spark, new_scratch_path(spark, "price-changes"))
    return job.catch_up(open_stream(spark, data_dir, "raw_listings"))


def stream_listing_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the intervals in which each offer is listed, closing an interval after three days without an observation."""
    job = ListingPresence(spark, new_scratch_path(spark, "listing-presence"))
    return job.catch_up(open_stream(spark, data_dir, "raw_listings"))


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each product's daily stats as filtered listings arrive."""
    job = DailyPrices(spark, new_scratch_path(spark, "daily-prices"))
    return job.catch_up(open_stream(spark, data_dir, "products_filtered"))


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts as daily stats arrive and revise them when late-arriving data changes an average."""
    job = LiveAlerts(
        spark,
        new_scratch_path(spark, "live-alerts"),
        open_table(spark, data_dir, "alert_config"),
    )
    alerts = job.catch_up(open_stream(spark, data_dir, "price_analysis"))
    return alerts.select(
        "search_date", "rule_id", *PRODUCT_KEYS, "new_value", "old_value", "variation"
    )
