"""Time series reports on each product's daily price stats."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.analytics import history
from pricetrail.queries.tables import open_table


def filled_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous daily series per product, forward-filling stats for up to a week."""
    return history.forward_fill_price_history(
        open_table(spark, data_dir, "price_analysis")
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top five products by week-over-week median price increase and by decrease."""
    return history.top_movers(open_table(spark, data_dir, "price_analysis"))


def record_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a product's price reached a new all-time low."""
    return history.record_lows(open_table(spark, data_dir, "price_analysis"))


def price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price growth over its full history and the dispersion around that trend."""
    return history.price_trends(open_table(spark, data_dir, "price_analysis"))


def smoothed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's exponentially smoothed median price."""
    return history.smoothed_prices(open_table(spark, data_dir, "price_analysis"))


def robust_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a product's median price is anomalous relative to its recent variability."""
    return history.robust_price_anomalies(open_table(spark, data_dir, "price_analysis"))
