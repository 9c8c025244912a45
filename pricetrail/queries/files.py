"""File-based jobs: search and alert config validation, snapshot archiving and per-product export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.dates import date_literal, latest_date
from pricetrail.plans import config_checks
from pricetrail.plans.workspace import Workspace
from pricetrail.queries.tables import open_table, open_tables
from pricetrail.schemas import ENTRY_LABELS, LISTING, PRODUCT_DAY_KEYS, SEARCH_KEYS
from pricetrail.sources.config_files import write_alert_config, write_search_config
from pricetrail.sources.snapshots import flatten_snapshots, build_snapshot_records


def search_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the search config as JSON, read it back in file order and flag entries that need attention."""
    workspace = Workspace.scratch(spark, "search-config")
    path = (workspace.root / "searches").path
    write_search_config(open_table(spark, data_dir, "search_config"), path)
    return config_checks.check_search_file(workspace, path)


def alert_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alert rules as JSON, read them back in file order and report which are valid."""
    workspace = Workspace.scratch(spark, "alert-config")
    path = (workspace.root / "rules").path
    write_alert_config(open_table(spark, data_dir, "alert_config"), path)
    return config_checks.check_rule_file(workspace, path)


def snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw listings as nested JSON partitioned by date, then read them back as flat rows."""
    archive = Workspace.scratch(spark, "archive").snapshots
    archive.replace(
        build_snapshot_records(
            *open_tables(spark, data_dir, "raw_listings", "search_config")
        ),
        clustered=True,
    )
    keyword_count = F.array_size("keywords").alias("keyword_count")
    return flatten_snapshots(archive.read()).select(
        *SEARCH_KEYS, *ENTRY_LABELS, keyword_count, *LISTING.names
    )


def per_product_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest date's listings to one JSON directory per product, then read them back."""
    listings = open_table(spark, data_dir, "products_filtered")
    export = Workspace.scratch(spark, "export").product_export
    export.write(
        listings.filter(F.col("search_date") == date_literal(latest_date(listings)))
    )
    return export.read().select(
        *PRODUCT_DAY_KEYS, "listing_id", "title", "price", "seller_id", "search_terms"
    )
