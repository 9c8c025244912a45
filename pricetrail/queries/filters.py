"""Reports for evaluating and tuning the listing filters."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.analytics import converged_outliers, filter_effects, keywords
from pricetrail.operators import filters
from pricetrail.plans.workspace import Workspace
from pricetrail.queries.tables import open_table, open_tables


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the removed listings with their reasons and return removal counts per search and filter."""
    listings, search_config = open_tables(
        spark, data_dir, "raw_listings", "search_config"
    )
    removed_table = Workspace.scratch(spark, "funnel").removed_listings
    removed_table.replace(filters.removed_listings(listings, search_config))
    return filters.filter_funnel(listings, search_config, removed_table.read())


def filter_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each search entry's keyword and outlier filters against manual reviews for false positives and negatives."""
    tables = open_tables(
        spark, data_dir, "raw_listings", "search_config", "listing_reviews"
    )
    return filter_effects.filter_accuracy(*tables)


def outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier filter's median, spread and price bounds for each search."""
    return filters.outlier_bounds(
        *open_tables(spark, data_dir, "raw_listings", "search_config")
    )


def converged_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each search's prices after iterating the outlier filter to convergence."""
    return converged_outliers.converged_outlier_filter(
        open_table(spark, data_dir, "raw_listings")
    )


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings each exclusion keyword removes and flag unmatched or redundant keywords."""
    return keywords.keyword_hits(
        *open_tables(spark, data_dir, "raw_listings", "search_config")
    )


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title words associated with abnormally priced listings that the current keywords miss."""
    return keywords.keyword_candidates(
        *open_tables(spark, data_dir, "raw_listings", "search_config")
    )


def free_shipping_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the free-shipping threshold affects each search entry's listings and prices."""
    return filter_effects.free_shipping_limit_sweep(
        open_table(spark, data_dir, "raw_listings")
    )


def offer_term_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the price impact of condition, interest-free instalments and free shipping per category."""
    return filter_effects.offer_term_premiums(
        *open_tables(spark, data_dir, "raw_listings", "search_config")
    )
