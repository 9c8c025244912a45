"""Warehouse table loads and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.analytics import warehouse
from pricetrail.functions.dates import distinct_dates
from pricetrail.operators import load_guard
from pricetrail.operators.validation import get_invalid_rows, check_table_definition
from pricetrail.plans import archiving, loading
from pricetrail.plans.current_listings import CurrentListings
from pricetrail.queries.tables import open_table, open_tables
from pricetrail.queries.trial import LOAD_DATE, create_seeded_workspace
from pricetrail.session import run_concurrently, materialise, new_scratch_path


def load_staged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged JSON Lines batches, rejecting any with an already loaded date, and return the listings table."""
    staging_path = new_scratch_path(spark, "staged")
    workspace, _ = run_concurrently(
        spark,
        lambda: create_seeded_workspace(spark, data_dir, "products_filtered"),
        lambda: loading.write_staged_batches(
            open_table(spark, data_dir, "staged_listings"), staging_path
        ),
    )
    loading.load_batches(
        workspace, loading.read_staged_batches(spark, staging_path), LOAD_DATE
    )
    return workspace.listings.read()


def load_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load, reporting whether each staged batch would be accepted or which date conflicts."""
    staged, stored = open_tables(
        spark, data_dir, "staged_listings", "products_filtered"
    )
    summaries = materialise(load_guard.summarise_batches(staged), "batches")
    loaded_dates = distinct_dates(stored)
    return load_guard.compute_load_decisions(
        summaries,
        loaded_dates,
        load_guard.assign_dates_to_batches(summaries, loaded_dates),
    )


def rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that a load would quarantine, each with all its constraint violations."""
    return get_invalid_rows(open_table(spark, data_dir, "staged_listings"))


def load_price_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing dates in the daily stats table from the stored listings and return the table."""
    workspace = create_seeded_workspace(spark, data_dir, "price_analysis")
    loading.load_missing_figures(
        workspace, open_table(spark, data_dir, "products_filtered"), LOAD_DATE
    )
    return workspace.figures.read()


def replace_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite date partitions with their latest staged batch and return the listings table."""
    workspace = create_seeded_workspace(spark, data_dir, "products_filtered")
    loading.replace_dates(
        workspace, open_table(spark, data_dir, "staged_listings"), LOAD_DATE
    )
    return workspace.listings.read()


def repair_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite daily stats for dates where they do not match the stored listings and return the stats table."""
    workspace = create_seeded_workspace(spark, data_dir, "price_analysis")
    loading.repair_figures(
        workspace, open_table(spark, data_dir, "products_filtered"), LOAD_DATE
    )
    return workspace.figures.read()


def archive_old_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive listings for old dates that already have daily stats, then read back all listings."""
    workspace = create_seeded_workspace(
        spark, data_dir, "products_filtered", "price_analysis"
    )
    archiving.archive_old_listings(workspace, LOAD_DATE)
    tables = (workspace.listings, workspace.archive, workspace.figures)
    return warehouse.listings_with_daily_stats(*(table.read() for table in tables))


def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each listing's latest state from the stored listings, then upsert the staged batches sequentially."""
    stored, staged = open_tables(
        spark, data_dir, "products_filtered", "staged_listings"
    )
    current_listings = CurrentListings(
        spark, new_scratch_path(spark, "current-listings")
    )
    current_listings.merge(stored)
    current_listings.merge_batches(staged)
    return current_listings.read()


def table_definition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the warehouse's NOT NULL and length constraints per staged batch and column."""
    return check_table_definition(open_table(spark, data_dir, "staged_listings"))


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each calendar day, which pipeline stages have data and where a backfill must start."""
    stages = (
        "search_pages",
        "raw_listings",
        "staged_listings",
        "products_filtered",
        "price_analysis",
    )
    return warehouse.load_calendar(*open_tables(spark, data_dir, *stages))


def figures_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored daily stats with stored listings, flagging missing, orphaned, duplicate or mismatched rows."""
    return warehouse.reconcile_daily_stats(
        *open_tables(spark, data_dir, "products_filtered", "price_analysis")
    )


def repeated_listing_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of same-day duplicate listings on each product's daily stats."""
    return warehouse.repeated_listing_effect(
        open_table(spark, data_dir, "products_filtered")
    )
