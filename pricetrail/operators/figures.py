"""Daily price metrics per product: count, mean, median and minimum."""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pricetrail.functions.dates import on_dates
from pricetrail.operators.groups import get_group_limit, build_oversized_predicate
from pricetrail.operators.medians import aggregate_with_median
from pricetrail.schemas import DAILY_FIGURES, METRICS, PRODUCT_KEYS, PRODUCT_DAY_KEYS
from pricetrail.session import materialise


def compute_daily_figures(
    listings: DataFrame, skewed_dates: Sequence[date] | None = None
) -> DataFrame:
    """Aggregate prices per product and date, across all of the product's searches and including duplicates.

    Only ``skewed_dates`` (all dates by default) are scanned for oversized products.
    """
    priced_listings = listings.dropna(subset=[*PRODUCT_DAY_KEYS, "price"])
    figures = aggregate_with_median(
        priced_listings,
        PRODUCT_DAY_KEYS,
        "price",
        "price_median",
        F.count("*").cast("int").alias("price_count"),
        F.avg("price").alias("price_mean"),
        F.min("price").alias("price_min"),
        superset=(
            None
            if skewed_dates is None
            else priced_listings.filter(on_dates(skewed_dates))
        ),
    )
    return figures.select(DAILY_FIGURES.names)


def compute_daily_totals(figures: DataFrame) -> DataFrame:
    """Compute the ``figure_rows`` count and each metric's ``total_<metric>`` per product and date.

    The same date may be stored any number of times. This leaves one row per product and date, so
    any window over a product's history is bounded by the number of dates.
    """
    return figures.groupBy(*PRODUCT_KEYS, "search_date").agg(
        F.count("*").alias("figure_rows"),
        *(F.sum(f"price_{name}").alias(f"total_{name}") for name in METRICS),
    )


class HistorySizes(NamedTuple):
    """Upper bounds on the rows in the `with_history` windows, in total and for the ``longest`` product history."""

    # A materialised table with each product's ``rows`` and ``compared_rows``.
    products: DataFrame
    rows: int
    longest: int
    compared_rows: int
    oversized_products: int


def measure_history(figures: DataFrame, is_compared: Column) -> HistorySizes:
    """Collect the row counts needed to plan an evaluation of the figures, in a single scan."""
    is_oversized = F.count("*") > get_group_limit(figures.sparkSession)
    span_days = F.datediff(F.max("search_date"), F.min("search_date")) + 1
    product_sizes = figures.groupBy(*PRODUCT_KEYS).agg(
        F.least(F.count("*"), F.when(is_oversized, span_days)).alias("rows"),
        F.count_if(is_compared).alias("compared_rows"),
        is_oversized.alias("is_oversized"),
    )
    observation = Observation()
    product_sizes = product_sizes.observe(
        observation,
        F.sum("rows").alias("rows"),
        F.max("rows").alias("longest"),
        F.sum("compared_rows").alias("compared_rows"),
        F.count_if("is_oversized").alias("oversized_products"),
    )
    product_sizes = materialise(product_sizes, "product-sizes")
    return HistorySizes(
        product_sizes, **{name: value or 0 for name, value in observation.get.items()}
    )


def with_history(
    figures: DataFrame,
    add_windows: Callable[[DataFrame], DataFrame],
    sizes: HistorySizes | None = None,
) -> DataFrame:
    """Add the window columns that ``add_windows`` derives from each product's totals.

    Normally each row serves as its own total, and one shuffle by product is enough. A product with too
    many rows for one task is pre-aggregated with `compute_daily_totals`, then joined back to its rows.
    The scan for oversized products is skipped if ``sizes`` shows that there are none.
    """
    total_columns = {
        "figure_rows": F.lit(1),
        **{f"total_{name}": F.col(f"price_{name}") for name in METRICS},
    }
    rows_to_scan = (
        figures if sizes is None or sizes.oversized_products else figures.limit(0)
    )
    is_oversized = build_oversized_predicate(rows_to_scan, PRODUCT_KEYS)
    if is_oversized is None:
        return add_windows(figures.withColumns(total_columns))
    oversized = figures.filter(is_oversized)
    joined = oversized.join(
        materialise(add_windows(compute_daily_totals(oversized)), "heavy-totals"),
        PRODUCT_DAY_KEYS,
    )
    return add_windows(
        figures.filter(~is_oversized).withColumns(total_columns)
    ).unionByName(joined)


def compute_daily_median(figures: DataFrame) -> DataFrame:
    """Return the median price per product and date as ``day_value``, averaging over duplicate rows."""
    min_median = F.min("price_median")
    max_median = F.max("price_median")
    day_value = F.when(min_median == max_median, min_median).otherwise(
        F.avg("price_median")
    )
    return figures.groupBy(*PRODUCT_KEYS, "search_date").agg(
        day_value.alias("day_value")
    )
