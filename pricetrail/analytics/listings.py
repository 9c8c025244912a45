"""Listing lifecycle reports: price changes, churn and survival."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.dates import by_date, calendar_window
from pricetrail.operators.listing_days import (
    compute_daily_lows,
    compare_with_previous_date,
    with_previous_price,
)
from pricetrail.schemas import PRODUCT_KEYS


def price_validity_intervals(listings: DataFrame) -> DataFrame:
    """Build SCD Type 2 price intervals per listing, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    Missing days don't close an interval.
    """
    cumulative_window = by_date("listing_id").rowsBetween(Window.unboundedPreceding, 0)
    interval_window = Window.partitionBy("listing_id").orderBy("spell")
    return (
        with_previous_price(compute_daily_lows(listings))
        .withColumn(
            "spell",
            F.count_if(F.col("price") != F.col("previous_price")).over(
                cumulative_window
            ),
        )
        .groupBy("listing_id", "spell")
        .agg(
            F.min("search_date").alias("valid_from"),
            F.max("search_date").alias("last_seen"),
            F.min("price").alias("price"),
            F.count("*").alias("days_seen"),
        )
        .select(
            "listing_id",
            "valid_from",
            F.lead("valid_from").over(interval_window).alias("valid_to"),
            "last_seen",
            "price",
            F.lag("price").over(interval_window).alias("previous_price"),
            "days_seen",
        )
    )


def false_discounts(listings: DataFrame) -> DataFrame:
    """Return price cuts over 10%, setting ``is_false`` if the listing was at least as cheap in the prior 30 days."""
    price = F.col("price")
    return (
        with_previous_price(compute_daily_lows(listings.filter(price > 0)))
        .withColumn(
            "low_30d", F.min(price).over(calendar_window(["listing_id"], -30, -1))
        )
        .filter(
            (F.datediff("search_date", "previous_date") <= 30)
            & (price * 10 < F.col("previous_price") * 9)
        )
        .withColumn("is_false", price >= F.col("low_30d"))
    )


def listing_churn(listings: DataFrame) -> DataFrame:
    """Count added, removed, repriced and unchanged listings per product and date, relative to its previous date."""
    price = F.col("price")
    previous_price = F.col("previous_price")
    change_flags = {
        "dearer": price > previous_price,
        "cheaper": price < previous_price,
        "unchanged": price == previous_price,
    }
    daily_totals = compare_with_previous_date(
        listings,
        PRODUCT_KEYS,
        **{name: flag.cast("int") for name, flag in change_flags.items()},
    )
    return daily_totals.dropna(subset="previous_date").select(
        *PRODUCT_KEYS,
        "search_date",
        "previous_date",
        "listings",
        (F.col("listings") - F.col("matched")).alias("new_listings"),
        (F.col("previous_listings") - F.col("matched")).alias("gone_listings"),
        *change_flags,
    )


def min_price_change_causes(listings: DataFrame) -> DataFrame:
    """Attribute each change in a product's minimum price to a listing and a cause."""
    product_window = by_date(*PRODUCT_KEYS)
    is_decrease = F.col("new_min") < F.col("old_min")
    changes = (
        listings.groupBy(*PRODUCT_KEYS, "search_date")
        .agg(F.min(F.struct("price", "listing_id")).alias("now"))
        .withColumns(
            {
                "before": F.lag("now").over(product_window),
                "previous_date": F.lag("search_date").over(product_window),
            }
        )
        .withColumns({"old_min": F.col("before.price"), "new_min": F.col("now.price")})
        .filter(F.col("new_min") != F.col("old_min"))
        .withColumn(
            "listing_id",
            F.when(is_decrease, F.col("now.listing_id")).otherwise(
                F.col("before.listing_id")
            ),
        )
        .withColumn(
            "other_date",
            F.when(is_decrease, F.col("previous_date")).otherwise(F.col("search_date")),
        )
    )
    listing_dates = listings.select(
        *PRODUCT_KEYS, "listing_id", F.col("search_date").alias("other_date")
    ).distinct()
    on_both_dates = F.col("is_listed").isNotNull()
    cause = (
        F.when(is_decrease & on_both_dates, "price_cut")
        .when(is_decrease, "new_listing")
        .when(on_both_dates, "price_rise")
        .otherwise("listing_gone")
    )
    return changes.join(
        listing_dates.withColumn("is_listed", F.lit(True)),
        listing_dates.columns,
        "left",
    ).select(
        *PRODUCT_KEYS,
        "search_date",
        "previous_date",
        "old_min",
        "new_min",
        "listing_id",
        cause.alias("cause"),
    )


def listing_survival(listings: DataFrame, grace_days: int = 3) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of newly listed offers per category.

    An offer has ended once it is unseen for more than ``grace_days``. Offers already present on
    the category's first date are excluded, as their age is unknown.
    """
    category_window = Window.partitionBy("product_category")
    first_date = F.col("first_date")
    last_date = F.col("last_date")
    offer_count = F.col("offers")
    # Aggregate offers by first and last date, so the date range bounds each category's window size.
    cohorts = (
        listings.groupBy("product_category", "listing_id")
        .agg(
            F.min("search_date").alias("first_date"),
            F.max("search_date").alias("last_date"),
        )
        .groupBy("product_category", first_date, last_date)
        .agg(F.count("*").alias("offers"))
        .withColumn("is_new", first_date > F.min(first_date).over(category_window))
        .withColumn(
            "has_ended",
            F.datediff(F.max(last_date).over(category_window), last_date) > grace_days,
        )
    )
    return (
        cohorts.filter("is_new")
        .groupBy(
            "product_category", F.datediff(last_date, first_date).alias("age_days")
        )
        .agg(
            F.sum(offer_count).alias("offers"),
            F.sum(F.when(F.col("has_ended"), offer_count)).alias("ended"),
        )
        .withColumn(
            "at_risk",
            F.sum(offer_count).over(category_window.orderBy(F.desc("age_days"))),
        )
        .dropna(subset="ended")
        .withColumn(
            "survival",
            F.product(1 - F.col("ended") / F.col("at_risk")).over(
                category_window.orderBy("age_days")
            ),
        )
        .select("product_category", "age_days", "at_risk", "ended", "survival")
    )
