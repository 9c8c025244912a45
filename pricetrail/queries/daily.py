"""Run the daily pipeline, end to end or step by step, on copies of the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.dates import distinct_dates, latest_date
from pricetrail.operators.rules import profile_rules
from pricetrail.plans import daily, steps
from pricetrail.plans.steps import STEPS, RunContext
from pricetrail.plans.workspace import Workspace
from pricetrail.queries.tables import open_table, open_tables
from pricetrail.queries.trial import LOAD_DATE, RETRY, create_seeded_workspace
from pricetrail.schemas import LISTING, PRODUCT_KEYS, SEARCH_KEYS
from pricetrail.sources.snapshots import flatten_snapshots

_WAREHOUSE_TABLES = ("products_filtered", "price_analysis")


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the latest landed date from search pages to alert message and return its alerts."""
    pages, search_config, rules = open_tables(
        spark, data_dir, "search_pages", "search_config", "alert_config"
    )
    workspace = create_seeded_workspace(spark, data_dir, *_WAREHOUSE_TABLES)
    if run_date := latest_date(pages):
        daily.run_day(
            workspace, run_date, pages, search_config, rules, LOAD_DATE, retry=RETRY
        )
    return workspace.alerts.read()


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every landed date, stopping the last run between its two load steps and resuming it.

    Returns the row count, distinct product count and price total per warehouse table and date.
    """
    pages, search_config, rules = open_tables(
        spark, data_dir, "search_pages", "search_config", "alert_config"
    )
    workspace = create_seeded_workspace(spark, data_dir, *_WAREHOUSE_TABLES)
    dates = distinct_dates(pages)
    profile = profile_rules(rules)
    earlier_context, latest_context = (
        RunContext(
            workspace,
            run_dates,
            LOAD_DATE,
            pages=pages,
            entries=search_config,
            rules=rules,
            profile=profile,
        )
        for run_dates in (dates[:-1], dates[-1:])
    )
    daily.run_steps(earlier_context, STEPS, retry=RETRY)
    daily.run_steps(
        latest_context,
        ["extract", "filter", "load_listings"],
        run_id="last-date",
        retry=RETRY,
    )
    daily.run_steps(latest_context, STEPS, run_id="last-date", retry=RETRY)

    def compute_totals(table_name: str, df: DataFrame, price_column: str) -> DataFrame:
        return df.groupBy(F.lit(table_name).alias("table_name"), "search_date").agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*PRODUCT_KEYS).alias("products"),
            F.sum(price_column).alias("price_total"),
        )

    listing_totals = compute_totals(
        "products_filtered", workspace.listings.read(), "price"
    )
    return listing_totals.unionByName(
        compute_totals("price_analysis", workspace.figures.read(), "price_mean")
    )


def backfill_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill listings, daily stats and alerts for every date in the saved raw listings and return the alerts."""
    raw_listings, search_config, rules = open_tables(
        spark, data_dir, "raw_listings", "search_config", "alert_config"
    )
    workspace = create_seeded_workspace(spark, data_dir, *_WAREHOUSE_TABLES)
    return daily.backfill(
        workspace,
        rules=rules,
        raw_listings=raw_listings,
        entries=search_config,
        load_date=LOAD_DATE,
        retry=RETRY,
    )


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a raw snapshot for every landed date and return the flattened listings."""
    pages, search_config = open_tables(spark, data_dir, "search_pages", "search_config")
    workspace = Workspace.scratch(spark, "extract")
    daily.run_steps(
        RunContext(
            workspace, distinct_dates(pages), pages=pages, entries=search_config
        ),
        ["extract"],
        retry=RETRY,
    )
    return flatten_snapshots(workspace.snapshots.read()).select(
        *SEARCH_KEYS, "page_offset", "result_pos", *LISTING.names
    )


def filter_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all five filters to the raw listings and return the rows staged for loading."""
    raw_listings, search_config = open_tables(
        spark, data_dir, "raw_listings", "search_config"
    )
    workspace = Workspace.scratch(spark, "filter")
    daily.backfill(
        workspace,
        steps=["filter"],
        raw_listings=raw_listings,
        entries=search_config,
        retry=RETRY,
    )
    return workspace.filtered.read()


def analyse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily count, mean, median and minimum price, as staged for loading."""
    return steps.write_figures(
        Workspace.scratch(spark, "analyse"),
        open_table(spark, data_dir, "products_filtered"),
    )
