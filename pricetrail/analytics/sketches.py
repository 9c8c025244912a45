"""Approximate reports built on mergeable sketches, whose size doesn't grow with a group's row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.dates import calendar_window, week_start
from pricetrail.operators.filters import is_new

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# With this many counters, the error in a seller's count is below 0.1% of the week's rows.
SELLER_COUNTERS = 3000

# Each week is a single key, so its sketches are merged in two stages, first in groups of this many partitions.
_SPLITS_PER_MERGE = 256


def approx_price_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate price quantiles of new-condition listings per week and entry. Each is an observed price."""
    quantiles = F.percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        listings.filter(is_new() & F.col("price").isNotNull())
        .groupBy(week_start(), "item_id")
        .agg(
            F.count("*").alias("prices"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_distinct_offers(listings: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct listings and sellers per category and date over a trailing window of ``days`` days.

    Each day is sketched once and the window merges the sketches, so no row is read twice.
    """
    id_cols = {"listings": "listing_id", "sellers": "seller_id"}
    # Hash the ids first, because the sketch ignores empty strings.
    sketches = (
        F.hll_sketch_agg(F.xxhash64(id_cols[name]), DISTINCT_SKETCH_BITS).alias(name)
        for name in id_cols
    )
    window = calendar_window(["product_category"], 1 - days, 0)
    return (
        listings.groupBy("product_category", "search_date")
        .agg(F.count("*").alias("listing_rows"), *sketches)
        .select(
            "product_category",
            "search_date",
            F.sum("listing_rows").over(window).alias("listing_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name).over(window)).alias(name)
                for name in id_cols
            ),
        )
    )


def approx_dominant_sellers(listings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the sellers with at least ``min_share`` of a week's results in a single pass.

    The frequent-items sketch never undercounts, so there are no false negatives.
    """
    sketch = F.call_function(
        "approx_top_k_accumulate", "seller_id", F.lit(SELLER_COUNTERS)
    )
    merged = F.call_function("approx_top_k_combine", "sketch", F.lit(SELLER_COUNTERS))
    top_sellers = F.call_function(
        "approx_top_k_estimate", merged, F.lit(round(2 / min_share))
    )
    return (
        listings.dropna(subset="seller_id")
        .select(week_start(), "seller_id")
        .withColumn("merge", F.floor(F.spark_partition_id() / _SPLITS_PER_MERGE))
        .groupBy("week_start", "merge")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy("week_start")
        .agg(top_sellers.alias("leaders"), F.sum("rows").alias("week_rows"))
        .select(
            "week_start",
            F.inline("leaders").alias("seller_id", "seller_rows"),
            "week_rows",
        )
        .filter(F.col("seller_rows") / F.col("week_rows") >= min_share)
    )
