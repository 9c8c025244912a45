"""Reports on the landed search pages."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import attributes, extraction
from pricetrail.queries.tables import open_table, open_tables


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the page requests for each search from the result count on its first page."""
    return extraction.build_request_plan(
        *open_tables(spark, data_dir, "search_pages", "search_config")
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each search entry's pending requests for pages that are missing or whose latest fetch failed."""
    return extraction.build_refetch_plan(
        *open_tables(spark, data_dir, "search_pages", "search_config")
    )


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract site, query and pagination metadata from each landed response and flag whether it is parseable."""
    return extraction.extract_page_metadata(open_table(spark, data_dir, "search_pages"))


def fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and landed pages per search to identify prices based on incomplete results."""
    return extraction.check_fetch_completeness(
        open_table(spark, data_dir, "search_pages")
    )


def listing_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each search result's attribute list to one value per attribute."""
    return attributes.extract_listing_attributes(
        open_table(spark, data_dir, "search_pages")
    )


def attribute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each search entry's prices by attribute, such as brand, colour or units per pack."""
    return attributes.attribute_prices(open_table(spark, data_dir, "search_pages"))
