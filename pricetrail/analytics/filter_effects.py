"""Reports on how filter settings affect prices, used to tune the filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.logic import null_as_false
from pricetrail.operators.filters import (
    is_cheap_with_free_shipping,
    is_interest_free,
    is_new,
    with_removal_reason,
)
from pricetrail.operators.medians import aggregate_with_median, with_group_median
from pricetrail.schemas import KINDS, SEARCH_KEYS
from pricetrail.session import materialise

SHIPPING_LIMITS = (0, 4000, 8000, 16000, 32000)


def free_shipping_limit_sweep(
    listings: DataFrame, limits: Sequence[int] = SHIPPING_LIMITS
) -> DataFrame:
    """Summarize the new-condition listings that pass the free-shipping filter alone, per entry and limit.

    Identical offers are pre-aggregated before being exploded by limit.
    """
    offers = listings.filter(is_new() & F.col("price").isNotNull())
    weight = F.col("rows")
    kept_price = F.col("kept_price")
    trials = (
        offers.groupBy("item_id", "price", "shipping_free")
        .agg(F.count("*").alias("rows"))
        .withColumn("price_limit", F.explode(F.lit(list(limits))))
        .withColumn(
            "kept_price",
            F.when(~is_cheap_with_free_shipping(F.col("price_limit")), F.col("price")),
        )
    )
    kept_rows = F.sum(F.when(kept_price.isNotNull(), weight).otherwise(0))
    return aggregate_with_median(
        trials,
        ["item_id", "price_limit"],
        "kept_price",
        "price_median",
        kept_rows.alias("kept_rows"),
        (F.sum(weight) - kept_rows).alias("dropped_rows"),
        F.try_divide(F.sum(kept_price * weight), kept_rows).alias("price_mean"),
        F.min(kept_price).alias("price_min"),
        weight="rows",
        superset=listings,
    ).select(
        "item_id",
        "price_limit",
        "kept_rows",
        "dropped_rows",
        "price_mean",
        "price_median",
        "price_min",
    )


def offer_term_premiums(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the median ratio of price to search median, per category and combination of offer terms."""
    terms = {
        "is_new": null_as_false(is_new()),
        "interest_free": is_interest_free(),
        "free_shipping": null_as_false(F.col("shipping_free")),
    }
    offers = (
        listings.filter(F.col("price") > 0)
        .withColumns(terms)
        .select(*SEARCH_KEYS, "price", *terms)
    )
    group_keys = ["product_category", *terms]
    ratios = (
        with_group_median(offers, SEARCH_KEYS, "price", "median", listings)
        .join(entries.dropna(subset="product_category"), "item_id")
        .select(*group_keys, (F.col("price") / F.col("median")).alias("ratio"))
    )
    return aggregate_with_median(
        materialise(ratios, "price-ratios"),
        group_keys,
        "ratio",
        "median_ratio",
        F.count("*").alias("listing_rows"),
    ).select(*group_keys, "listing_rows", "median_ratio")


def filter_accuracy(
    listings: DataFrame, entries: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute per-entry precision and recall of the keyword and outlier filters on reviewed offers.

    An offer's latest valid verdict labels all its rows. Rows removed for their condition or terms
    say nothing about these two filters and are excluded.
    """
    offer_keys = ["item_id", "listing_id"]
    latest_verdict = F.max(F.struct("reviewed_on", "review_id", "verdict"))["verdict"]
    verdicts = (
        reviews.filter(F.col("verdict").isin(*KINDS))
        .groupBy(*offer_keys)
        .agg((latest_verdict == KINDS[0]).alias("is_single"))
    )
    outcomes = (
        with_removal_reason(listings, entries)
        .groupBy(*offer_keys)
        .agg(
            F.count_if(F.col("reason").isNull()).alias("kept"),
            F.count_if(F.col("reason").isin("by_keyword", "outliers")).alias("removed"),
        )
    )
    confusion_counts = (
        F.sum(F.when(is_of_kind, F.col(outcome)).otherwise(0)).alias(
            f"{kind}_{outcome}"
        )
        for kind, is_of_kind in (
            ("single", F.col("is_single")),
            ("other", ~F.col("is_single")),
        )
        for outcome in ("kept", "removed")
    )
    true_positives = F.col("single_kept")
    return (
        outcomes.filter(F.col("kept") + F.col("removed") > 0)
        .join(verdicts, offer_keys)
        .groupBy("item_id")
        .agg(F.count("*").alias("offers"), *confusion_counts)
        .withColumn(
            "kept_purity",
            F.try_divide(true_positives, true_positives + F.col("other_kept")),
        )
        .withColumn(
            "single_recall",
            F.try_divide(true_positives, true_positives + F.col("single_removed")),
        )
    )
