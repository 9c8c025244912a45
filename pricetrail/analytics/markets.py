"""Market-level price reports: weekly rollups, a category index and each day's cheapest offers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.dates import by_date, week_start
from pricetrail.operators.listing_days import compare_with_previous_date
from pricetrail.operators.medians import aggregate_with_median, with_group_median
from pricetrail.operators.rules import WILDCARD
from pricetrail.schemas import PRODUCT_KEYS, PRODUCT_DAY_KEYS
from pricetrail.session import materialise


def price_rollup(listings: DataFrame) -> DataFrame:
    """Compute weekly statistics per product, per category and overall, each directly from the listings.

    An offer repeated within a week is pre-aggregated to one weighted row before being exploded into the three levels.
    """

    def build_level(name: str, *group_cols: str) -> Column:
        key_cols = (
            F.col(column) if column in group_cols else F.lit(WILDCARD).alias(column)
            for column in PRODUCT_KEYS
        )
        return F.struct(F.lit(name).alias("rollup_level"), *key_cols)

    offer_keys = ["listing_id", "seller_id", "price"]
    offers = materialise(
        listings.groupBy(week_start(), *PRODUCT_KEYS, *offer_keys).agg(
            F.count("*").alias("rows")
        ),
        "offers",
    )
    levels = F.array(
        build_level("product", *PRODUCT_KEYS),
        build_level("category", "product_category"),
        build_level("total"),
    )
    offers_by_level = offers.select("week_start", F.inline(levels), *offer_keys, "rows")
    group_keys = ["week_start", "rollup_level", *PRODUCT_KEYS]
    counts = offers_by_level.groupBy(*group_keys).agg(
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct("seller_id").alias("sellers"),
    )
    price_stats = aggregate_with_median(
        offers_by_level,
        group_keys,
        "price",
        "price_median",
        F.sum("rows").alias("listing_rows"),
        (F.sum(F.col("price") * F.col("rows")) / F.sum("rows")).alias("price_mean"),
        F.min("price").alias("price_min"),
        weight="rows",
    )
    return price_stats.join(counts, group_keys).select(
        *group_keys,
        "listing_rows",
        "listings",
        "sellers",
        "price_mean",
        "price_median",
        "price_min"
    )


def category_price_index(listings: DataFrame) -> DataFrame:
    """Compute a chained daily price index per category, starting at 100.

    Each link is the geometric mean price ratio of the listings present on both dates, so listing
    churn doesn't affect it.
    """
    log_change = F.log(F.col("price") / F.col("previous_price"))
    daily_totals = compare_with_previous_date(
        listings.filter(F.col("price") > 0), ["product_category"], log_change=log_change
    )
    log_link = F.col("log_change") / F.greatest("matched", F.lit(1))
    return daily_totals.select(
        "product_category",
        "search_date",
        F.col("matched").alias("matched_listings"),
        F.exp(log_link).alias("price_link"),
        (100 * F.exp(F.sum(log_link).over(by_date("product_category")))).alias(
            "price_index"
        ),
    )


def cheapest_offers(listings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the cheapest offers per product and day, with their price relative to the median offer."""
    offers = (
        listings.filter(F.col("price") > 0)
        .groupBy(*PRODUCT_DAY_KEYS, "listing_id")
        .agg(F.min(F.struct("price", "seller_id", "title")).alias("best"))
        .select(*PRODUCT_DAY_KEYS, "listing_id", "best.*")
    )
    rank_window = Window.partitionBy(*PRODUCT_DAY_KEYS).orderBy("price", "listing_id")
    return (
        with_group_median(
            offers, PRODUCT_DAY_KEYS, "price", "median", listings, offers=F.count("*")
        )
        .withColumn("offer_rank", F.row_number().over(rank_window))
        .filter(F.col("offer_rank") <= top_n)
        .withColumn("median_ratio", F.col("price") / F.col("median"))
        .select(
            *PRODUCT_DAY_KEYS,
            "offer_rank",
            "listing_id",
            "seller_id",
            "title",
            "price",
            "offers",
            "median_ratio"
        )
    )
