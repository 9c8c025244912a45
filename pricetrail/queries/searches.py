"""Reports on the results of the configured searches."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.analytics import missed_offers as missed
from pricetrail.analytics import searches, sketches
from pricetrail.queries.tables import open_table, open_tables


def listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per configured search and day, including searches with no results."""
    return searches.listing_counts(
        *open_tables(spark, data_dir, "raw_listings", "search_config")
    )


def search_term_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search entry's results whose titles contain all its search terms."""
    return searches.search_term_match(
        *open_tables(spark, data_dir, "raw_listings", "search_config")
    )


def missed_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers whose titles contain all of a search's terms but that only other searches returned that day."""
    return missed.missed_offers(
        *open_tables(spark, data_dir, "raw_listings", "search_config")
    )


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of search entries that share listings, which are then double-counted or attributed to two products."""
    return searches.search_overlap(
        *open_tables(spark, data_dir, "raw_listings", "search_config")
    )


def linked_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of search entries linked by shared listings."""
    return searches.search_connected_components(
        *open_tables(spark, data_dir, "raw_listings", "search_config")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weekly price quantiles of new-condition listings for each search entry."""
    return sketches.approx_price_quantiles(open_table(spark, data_dir, "raw_listings"))


def approx_dominant_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers that account for at least one percent of a week's search results."""
    return sketches.approx_dominant_sellers(open_table(spark, data_dir, "raw_listings"))
