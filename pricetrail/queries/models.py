"""Machine learning jobs. Predictive jobs hold out the last week and save a report of their holdout error."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.dates import latest_date, shift_date
from pricetrail.models import (
    categories,
    discovery,
    fair_price,
    forecast,
    level_shifts,
    listing_kind,
    markups,
    tiers,
)
from pricetrail.plans.workspace import Workspace
from pricetrail.queries.tables import open_table, open_tables
from pricetrail.session import materialise

HOLDOUT_DAYS = 7


def listing_kind_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each search result as the product itself, a bundle, an accessory or unrelated."""
    reviews, listings, search_config = open_tables(
        spark, data_dir, "listing_reviews", "raw_listings", "search_config"
    )
    workspace = Workspace.scratch(spark, "listing-kind")
    cutoff = _get_holdout_cutoff(reviews, "reviewed_on")
    model_path = (workspace.root / "model").path
    tokenized_results = materialise(
        listing_kind.tokenize_results(listings, search_config), "described-results"
    )
    iterations = listing_kind.train(tokenized_results, reviews, cutoff, model_path)
    predictions = listing_kind.predict(tokenized_results, model_path)
    errors = listing_kind.held_out_errors(predictions, reviews, cutoff)
    workspace.report_rows(
        "accuracy", errors.withColumn("iterations", F.lit(iterations))
    )
    return predictions


def fair_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a fair price for each offer first seen in the last week, to detect bargains and placeholder prices."""
    listings = open_table(spark, data_dir, "raw_listings")
    workspace = Workspace.scratch(spark, "fair-price")
    cutoff = _get_holdout_cutoff(listings)
    model_path = (workspace.root / "model").path
    iterations = fair_price.train(listings, cutoff, model_path)
    predictions = materialise(
        fair_price.predict(fair_price.get_new_offers(listings, cutoff), model_path),
        "fair-prices",
    )
    errors = fair_price.evaluate_holdout(predictions, listings, cutoff)
    workspace.report_rows(
        "accuracy", errors.withColumn("iterations", F.lit(iterations))
    )
    return predictions


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's median price for the last week from earlier data, with a prediction interval."""
    daily_stats = open_table(spark, data_dir, "price_analysis")
    cutoff = _get_holdout_cutoff(daily_stats)
    forecasts = forecast.forecast_prices(daily_stats, cutoff)
    Workspace.scratch(spark, "forecast").report_rows(
        "accuracy", forecast.held_out_errors(forecasts, daily_stats, cutoff)
    )
    return forecasts


def category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each search entry from its listing titles, to fill missing values and catch typos."""
    listings, search_config = open_tables(
        spark, data_dir, "raw_listings", "search_config"
    )
    suggestions = materialise(
        categories.suggest_categories(listings, search_config), "suggestions"
    )
    Workspace.scratch(spark, "categories").report_rows(
        "accuracy", categories.category_agreement_rate(suggestions)
    )
    return suggestions


def discover_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the distinct products in each search's results and suggest a narrower search entry for each."""
    return discovery.discover_products(
        *open_tables(spark, data_dir, "raw_listings", "search_config")
    )


def offer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each offer in a search to a product and save a report of agreement with the reviewed pairs."""
    listings, search_config, reviews = open_tables(
        spark, data_dir, "raw_listings", "search_config", "match_reviews"
    )
    offers = materialise(
        discovery.assign_offer_products(listings, search_config), "offer-products"
    )
    agreement = discovery.evaluate_against_reviews(offers, reviews)
    Workspace.scratch(spark, "offer-products").report_rows("accuracy", agreement)
    return offers


def seller_markups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's overall markup, controlling for the price levels of the products it sells."""
    return markups.estimate_seller_markups(
        open_table(spark, data_dir, "products_filtered")
    )


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each search entry's offers by price into accessories, the product itself and bundles."""
    return tiers.cluster_price_tiers(open_table(spark, data_dir, "raw_listings"))


def price_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each product's history into periods with a stable price level."""
    return level_shifts.detect_price_level_shifts(
        open_table(spark, data_dir, "price_analysis")
    )


def _get_holdout_cutoff(
    rows: DataFrame, date_column: str = "search_date"
) -> date | None:
    max_date = latest_date(rows, date_column)
    return max_date and shift_date(max_date, -HOLDOUT_DAYS)
