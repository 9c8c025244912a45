"""Filter out listings that would distort a product's price.

Four filters are row-level. The fifth drops price outliers from each search's remaining listings.
Nulls pass every filter, except that a listing with an unknown condition is dropped.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.dates import on_dates
from pricetrail.functions.keywords import (
    compile_exclusions,
    is_excluded,
    valid_keywords,
)
from pricetrail.functions.logic import null_as_false
from pricetrail.functions.prices import is_outlier
from pricetrail.operators.groups import get_group_limit
from pricetrail.operators.medians import with_group_median
from pricetrail.schemas import (
    ENTRY_LABELS,
    FILTERED_LISTINGS,
    LISTING,
    PRODUCT_KEYS,
    SEARCH_KEYS,
)
from pricetrail.session import materialise, ensure_parallelism
from pricetrail.sources.snapshots import flatten_snapshots

# Below this price, the seller pays for free shipping, so its cost is built into the price.
FREE_SHIPPING_LIMIT = 8000

REMOVAL_REASONS = (
    "not_new",
    "by_keyword",
    "by_shipping",
    "by_installments",
    "outliers",
)


def is_new() -> Column:
    return F.col("item_condition") == "new"


def has_excluded_keyword() -> Column:
    """Check the title for excluded keywords. Requires the ``exclusions`` column from `with_exclusions`."""
    return is_excluded(F.col("title"), F.col("exclusions"))


def is_cheap_with_free_shipping(limit: float | Column) -> Column:
    return null_as_false((F.col("price") < limit) & F.col("shipping_free"))


def is_interest_free() -> Column:
    return null_as_false(F.col("installments_rate") == 0)


def with_exclusions(entries: DataFrame) -> DataFrame:
    """Replace each entry's ``keywords`` with compiled ``exclusions``, validated once rather than per listing."""
    validated = entries.withColumn("keywords", valid_keywords(F.col("keywords")))
    return validated.withColumn(
        "exclusions", compile_exclusions(F.col("keywords"))
    ).drop("keywords")


def attach_entries(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Join listings to their entry's labels and exclusions, keeping only configured searches."""
    return ensure_parallelism(listings).join(
        with_exclusions(entries.select("item_id", "keywords", *ENTRY_LABELS)), "item_id"
    )


def apply_row_filters(
    labelled_listings: DataFrame, free_shipping_limit: float = FREE_SHIPPING_LIMIT
) -> DataFrame:
    """Apply the four row-level filters. The cheap predicates come first and are pushed down to the scan."""
    return labelled_listings.filter(
        is_new()
        & ~is_cheap_with_free_shipping(free_shipping_limit)
        & ~is_interest_free()
        & ~has_excluded_keyword()
    ).drop("exclusions")


def mark_outliers(
    candidates: DataFrame, superset: DataFrame, price_col: str = "price"
) -> DataFrame:
    """Add each search's ``price_median`` and ``price_stddev``, and an ``is_outlier`` flag for each listing.

    Bounds are per search, not per product: two entries for one product are evaluated separately.
    ``superset`` holds the searches' rows before filtering and is used to detect oversized searches cheaply.
    """
    with_stats = with_group_median(
        candidates,
        SEARCH_KEYS,
        price_col,
        "price_median",
        superset,
        price_stddev=F.stddev_samp(price_col),
    )
    outlier = is_outlier(F.col(price_col), F.col("price_median"), F.col("price_stddev"))
    return with_stats.withColumn("is_outlier", null_as_false(outlier))


def filter_listings(
    listings: DataFrame,
    entries: DataFrame,
    free_shipping_limit: float = FREE_SHIPPING_LIMIT,
    max_search_sizes: Mapping[date, int] | None = None,
) -> DataFrame:
    """Return the flattened listings that pass all five filters, labelled with their product.

    Pass the result of `largest_searches` as ``max_search_sizes`` to avoid scanning dates with no oversized search.
    """
    rows_to_scan = listings
    limit = get_group_limit(listings.sparkSession)
    if max_search_sizes is not None:
        rows_to_scan = listings.filter(
            on_dates(day for day, size in max_search_sizes.items() if size > limit)
        )
    return _remove_outliers(
        _select_candidates(attach_entries(listings, entries), free_shipping_limit),
        rows_to_scan,
    )


def largest_searches(listings: DataFrame) -> dict[date, int]:
    """Return the row count of the largest search on each date, in ascending date order."""
    return dict(
        sorted(
            listings.groupBy(*SEARCH_KEYS)
            .count()
            .groupBy("search_date")
            .max("count")
            .collect()
        )
    )


def count_entries(entries: DataFrame) -> tuple[int, int]:
    """Return the total number of entries and the maximum per product, which are the top two counts of a rollup."""
    counts = (
        entries.select(F.xxhash64(*PRODUCT_KEYS).alias("product"))
        .rollup("product")
        .count()
    )
    total, max_per_product = [
        row["count"] for row in counts.orderBy(F.desc("count")).take(2)
    ] or (0, 0)
    return total, max_per_product


def filter_snapshots(
    snapshots: DataFrame,
    free_shipping_limit: float = FREE_SHIPPING_LIMIT,
    skewed_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Apply all five filters to snapshot records, which embed their entry and so need no join.

    Rows that pass the row-level filters are materialised, which is cheaper than parsing the snapshots again.
    Only ``skewed_dates`` (all dates by default) are scanned for oversized searches.
    """
    labelled_listings = flatten_snapshots(with_exclusions(snapshots))
    candidates = materialise(
        _select_candidates(labelled_listings, free_shipping_limit), "candidates"
    )
    return _remove_outliers(
        candidates,
        (
            candidates
            if skewed_dates is None
            else candidates.filter(on_dates(skewed_dates))
        ),
    )


def with_removal_reason(
    listings: DataFrame,
    entries: DataFrame,
    free_shipping_limit: float = FREE_SHIPPING_LIMIT,
) -> DataFrame:
    """Return the listings of configured searches with the first filter they fail as ``reason``, or null if kept."""
    reason = (
        F.when(~null_as_false(is_new()), "not_new")
        .when(has_excluded_keyword(), "by_keyword")
        .when(is_cheap_with_free_shipping(free_shipping_limit), "by_shipping")
        .when(is_interest_free(), "by_installments")
    )
    flagged = attach_entries(listings, entries).select(
        *SEARCH_KEYS, *LISTING.names, reason.alias("reason")
    )
    flagged = flagged.withColumn(
        "candidate_price", F.when(F.col("reason").isNull(), F.col("price"))
    )
    reason = F.coalesce("reason", F.when(F.col("is_outlier"), "outliers"))
    return mark_outliers(flagged, listings, "candidate_price").select(
        *SEARCH_KEYS, *LISTING.names, reason.alias("reason")
    )


def removed_listings(
    listings: DataFrame,
    entries: DataFrame,
    free_shipping_limit: float = FREE_SHIPPING_LIMIT,
) -> DataFrame:
    return with_removal_reason(listings, entries, free_shipping_limit).dropna(
        subset="reason"
    )


def filter_funnel(
    listings: DataFrame, entries: DataFrame, removed: DataFrame
) -> DataFrame:
    """Count the rows found, ``removed`` for each reason, and kept, per configured search."""
    input_counts = (
        listings.groupBy(*SEARCH_KEYS)
        .agg(F.count("*").alias("found_rows"))
        .join(entries, "item_id", "left_semi")
    )
    count_exprs = (
        F.count_if(F.col("reason") == name).alias(name) for name in REMOVAL_REASONS
    )
    removed_counts = removed.groupBy(*SEARCH_KEYS).agg(*count_exprs)
    kept_count = F.col("found_rows") - sum(map(F.col, REMOVAL_REASONS))
    funnel = input_counts.join(removed_counts, SEARCH_KEYS, "left").fillna(
        0, list(REMOVAL_REASONS)
    )
    return funnel.select(
        *SEARCH_KEYS, "found_rows", *REMOVAL_REASONS, kept_count.alias("kept_rows")
    )


def outlier_bounds(
    listings: DataFrame,
    entries: DataFrame,
    free_shipping_limit: float = FREE_SHIPPING_LIMIT,
) -> DataFrame:
    """Summarise the outlier filter per search: median, standard deviation, outlier counts and retained price range."""
    price = F.col("price")
    outlier = F.col("is_outlier")
    candidates = apply_row_filters(
        attach_entries(listings.filter(price.isNotNull()), entries), free_shipping_limit
    )
    # Floating-point error from merging partial aggregates can give identical prices a non-zero standard deviation.
    has_zero_variance = (F.count("*") > 1) & (F.min(price) == F.max(price))
    return (
        mark_outliers(candidates.select(*SEARCH_KEYS, price), listings)
        .groupBy(*SEARCH_KEYS)
        .agg(
            F.count("*").alias("prices"),
            F.max("price_median").alias("price_median"),
            F.when(has_zero_variance, 0.0)
            .otherwise(F.max("price_stddev"))
            .alias("price_stddev"),
            F.count_if(outlier & (price < F.col("price_median"))).alias("low_outliers"),
            F.count_if(outlier & (price > F.col("price_median"))).alias(
                "high_outliers"
            ),
            F.min(F.when(~outlier, price)).alias("lowest_kept"),
            F.max(F.when(~outlier, price)).alias("highest_kept"),
        )
    )


def _select_candidates(
    labelled_listings: DataFrame, free_shipping_limit: float
) -> DataFrame:
    return apply_row_filters(labelled_listings, free_shipping_limit).select(
        FILTERED_LISTINGS.names
    )


def _remove_outliers(candidates: DataFrame, superset: DataFrame) -> DataFrame:
    return (
        mark_outliers(candidates, superset)
        .filter(~F.col("is_outlier"))
        .select(FILTERED_LISTINGS.names)
    )
