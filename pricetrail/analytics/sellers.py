"""Seller analytics: price competitiveness and market concentration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.dates import week_start
from pricetrail.operators.medians import aggregate_with_median, with_group_median
from pricetrail.schemas import PRODUCT_KEYS, PRODUCT_DAY_KEYS
from pricetrail.session import materialise


def seller_price_position(listings: DataFrame) -> DataFrame:
    """Summarise how each seller's lowest price compares in markets (product and day) with multiple sellers."""
    price = F.col("price")
    seller_prices = (
        listings.filter(price > 0)
        .groupBy(*PRODUCT_DAY_KEYS, "seller_id")
        .agg(F.min(price).alias("price"))
    )
    competing_prices = (
        with_group_median(
            seller_prices,
            PRODUCT_DAY_KEYS,
            "price",
            "median",
            listings,
            sellers=F.count("*"),
            lowest=F.min(price),
        )
        .filter(F.col("sellers") > 1)
        .withColumns(
            {"ratio": price / F.col("median"), "won": price == F.col("lowest")}
        )
        .select("seller_id", *PRODUCT_KEYS, "ratio", "won")
    )
    competing_prices = materialise(competing_prices, "contested-markets")
    positions = aggregate_with_median(
        competing_prices,
        ["seller_id"],
        "ratio",
        "median_ratio",
        F.count("*").alias("markets"),
        F.count_if("won").alias("cheapest_markets"),
    )
    product_counts = competing_prices.groupBy("seller_id").agg(
        F.count_distinct(*PRODUCT_KEYS).alias("products")
    )
    return positions.join(product_counts, "seller_id").select(
        "seller_id", "markets", "products", "cheapest_markets", "median_ratio"
    )


def seller_concentration(listings: DataFrame) -> DataFrame:
    """Compute the Herfindahl index of sellers' offer shares, and the top seller, per product and week."""
    seller_offers = F.col("own_offers")
    return (
        listings.groupBy(week_start(), *PRODUCT_KEYS, "seller_id")
        .agg(F.count_distinct("listing_id").alias("own_offers"))
        .groupBy("week_start", *PRODUCT_KEYS)
        .agg(
            F.sum(seller_offers).alias("offers"),
            F.count("*").alias("sellers"),
            (F.sum(seller_offers**2) / F.sum(seller_offers) ** 2).alias(
                "concentration"
            ),
            F.min(F.struct(-seller_offers, "seller_id"))["seller_id"].alias(
                "top_seller"
            ),
            (F.max(seller_offers) / F.sum(seller_offers)).alias("top_share"),
        )
    )
