"""Reports on the stored listings: prices, offers and sellers."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.analytics import listings, markets, relisting, sellers, sketches
from pricetrail.queries.tables import open_table
from pricetrail.session import new_scratch_path
from pricetrail.sources.dated_table import DatedTable


def listing_price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a history table of each listing's price validity intervals."""
    intervals = listings.price_validity_intervals(
        open_table(spark, data_dir, "products_filtered")
    )
    table = DatedTable(
        spark,
        new_scratch_path(spark, "price-spells"),
        intervals.schema,
        date_column="valid_from",
    )
    table.replace(intervals)
    return table.read()


def false_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify large price cuts as real discounts or reversals of a recent increase."""
    return listings.false_discounts(open_table(spark, data_dir, "products_filtered"))


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's listings with its previous day: added, removed, price up, price down or unchanged."""
    return listings.listing_churn(open_table(spark, data_dir, "products_filtered"))


def min_price_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each change in a product's minimum price to the listing that caused it."""
    return listings.min_price_change_causes(
        open_table(spark, data_dir, "products_filtered")
    )


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long new offers stay listed per category, treating active offers as right-censored."""
    return listings.listing_survival(open_table(spark, data_dir, "products_filtered"))


def relisted_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers that a seller withdrew and relisted under a new ID with a near-duplicate title."""
    return relisting.relisted_offers(open_table(spark, data_dir, "products_filtered"))


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly price stats by product, by category and overall."""
    return markets.price_rollup(open_table(spark, data_dir, "products_filtered"))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained daily price index per category that is unaffected by listing churn."""
    return markets.category_price_index(
        open_table(spark, data_dir, "products_filtered")
    )


def cheapest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cheapest offers per product and day, with their prices relative to the median."""
    return markets.cheapest_offers(open_table(spark, data_dir, "products_filtered"))


def approx_distinct_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing and seller counts per category over a trailing week."""
    return sketches.approx_distinct_offers(
        open_table(spark, data_dir, "products_filtered")
    )


def seller_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's prices with competitor prices for the same product and day."""
    return sellers.seller_price_position(
        open_table(spark, data_dir, "products_filtered")
    )


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure seller concentration in each product's weekly offers."""
    return sellers.seller_concentration(
        open_table(spark, data_dir, "products_filtered")
    )
