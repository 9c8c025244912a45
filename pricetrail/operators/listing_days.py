"""Daily listing prices, shared by the reports that track listings over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.dates import by_date, calendar_window


def compute_daily_lows(listings: DataFrame, *scope: str) -> DataFrame:
    """Return the minimum ``price`` per ``scope``, listing and date.

    This removes duplicates, so any window over a listing's rows is bounded by the number of dates.
    """
    return listings.groupBy(*scope, "listing_id", "search_date").agg(
        F.min("price").alias("price")
    )


def with_previous_price(daily_lows: DataFrame, *scope: str) -> DataFrame:
    """Add each listing's ``previous_date`` and ``previous_price``, which are null on its first date."""
    window = by_date(*scope, "listing_id")
    return daily_lows.withColumns(
        {
            "previous_date": F.lag("search_date").over(window),
            "previous_price": F.lag("price").over(window),
        }
    )


def compare_with_previous_date(
    listings: DataFrame, scope: Sequence[str], **sum_exprs: Column
) -> DataFrame:
    """Compare each date in a ``scope`` with the scope's previous date that has rows, regardless of the gap.

    Returns ``listings``, ``previous_date``, ``previous_listings``, the number ``matched`` on both dates
    and each of ``sum_exprs`` summed over the matches. The expressions may use ``price`` and
    ``previous_price``. Listings are pre-aggregated by their own previous date, so the scope's date
    window runs on aggregates and no listing-level join is needed.
    """
    sum_exprs = {"matched": F.lit(1), **sum_exprs}
    totals = (
        with_previous_price(compute_daily_lows(listings, *scope), *scope)
        .groupBy(*scope, "search_date", F.col("previous_date").alias("last_listed"))
        .agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
        .withColumn(
            "previous_date",
            F.max("search_date").over(
                calendar_window(scope, Window.unboundedPreceding, -1)
            ),
        )
    )
    is_matched = F.col("last_listed") == F.col("previous_date")
    return (
        totals.groupBy(*scope, "search_date", "previous_date")
        .agg(
            F.sum("matched").alias("listings"),
            *(
                F.sum(F.when(is_matched, F.col(name)).otherwise(0)).alias(name)
                for name in sum_exprs
            ),
        )
        .withColumn("previous_listings", F.lag("listings").over(by_date(*scope)))
    )
