"""Data quality checks: date coverage per pipeline stage and reconciliation of daily stats with listings."""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.dates import distinct_dates, on_dates
from pricetrail.functions.logic import null_as_false
from pricetrail.operators.figures import compute_daily_figures, compute_daily_totals
from pricetrail.operators.groups import join_totals
from pricetrail.operators.medians import aggregate_with_median
from pricetrail.schemas import METRICS, PRODUCT_DAY_KEYS

# Stored and recomputed stats match if they differ by less than this.
STATS_TOLERANCE = 0.001

# The next step to run for a date, keyed by the furthest stage that has rows for it.
NEXT_STEPS = {
    "figure_rows": "done",
    "stored_rows": "analyse",
    "staged_rows": "load",
    "raw_rows": "filter",
    "page_rows": "extract",
}


def load_calendar(
    pages: DataFrame,
    raw: DataFrame,
    staged: DataFrame,
    stored: DataFrame,
    stats: DataFrame,
) -> DataFrame:
    """Return each calendar day's row count per stage and the step a backfill has to start from.

    A day with no rows in any stage is marked ``lost``, since past days can't be refetched.
    """
    stages = {
        "page_rows": pages,
        "raw_rows": raw,
        "staged_rows": staged,
        "stored_rows": stored,
        "figure_rows": stats,
    }

    def count_rows_by_date(name: str, df: DataFrame) -> DataFrame:
        load_date_aggs = (
            [F.max("load_date").alias("load_date")] if "load_date" in df.columns else []
        )
        return df.groupBy("search_date").agg(F.count("*").alias(name), *load_date_aggs)

    def union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.unionByName(right, allowMissingColumns=True)

    stage_counts = reduce(
        union_by_name, (count_rows_by_date(name, df) for name, df in stages.items())
    )
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in stages]
    lag = F.max(F.datediff("load_date", "search_date")).alias("load_lag_days")
    # The map stays small: it holds at most one entry per calendar day.
    totals_by_date = F.map_from_entries(F.collect_list(F.struct("search_date", "day")))
    calendar = (
        stage_counts.groupBy("search_date")
        .agg(F.struct(*totals, lag).alias("day"))
        .agg(
            totals_by_date.alias("days"),
            F.sequence(F.min("search_date"), F.max("search_date")).alias("dates"),
        )
        .select("days", F.explode("dates").alias("search_date"))
        .select("search_date", F.col("days")[F.col("search_date")].alias("day"))
        .select("search_date", "day.*")
        .fillna(0, list(stages))
    )
    next_step = F.coalesce(
        *(F.when(F.col(name) > 0, step) for name, step in NEXT_STEPS.items()),
        F.lit("lost"),
    )
    return calendar.select(
        "search_date", *stages, next_step.alias("next_step"), "load_lag_days"
    )


def reconcile_daily_stats(listings: DataFrame, stats: DataFrame) -> DataFrame:
    """Check that each product's daily stats are present, unique and correct on the dates that have listings."""
    recomputed = compute_daily_figures(listings)
    stored = compute_daily_totals(stats.filter(on_dates(distinct_dates(listings))))
    listing_rows = F.col("listing_rows")
    stats_rows = F.col("figure_rows")
    verdict = (
        F.when(stats_rows == 0, "missing")
        .when(listing_rows == 0, "surplus")
        .when(stats_rows > 1, "doubled")
        .otherwise("compared")
    )
    metric_checks = (
        F.when(
            verdict == "compared",
            F.abs(F.col(f"price_{name}") - F.col(f"total_{name}")) < STATS_TOLERANCE,
        ).alias(f"{name}_ok")
        for name in METRICS
    )
    return (
        recomputed.join(stored, PRODUCT_DAY_KEYS, "full")
        .withColumn("listing_rows", F.col("price_count").cast("long"))
        .fillna(0, ["listing_rows", "figure_rows"])
        .select(
            *PRODUCT_DAY_KEYS,
            listing_rows,
            stats_rows,
            verdict.alias("verdict"),
            *metric_checks,
        )
    )


def find_inconsistent_dates(listings: DataFrame, stats: DataFrame) -> list[date]:
    """Return the dates with listings on which any product's stats are missing, orphaned, duplicated or wrong."""
    is_consistent = null_as_false(
        reduce(and_, (F.col(f"{name}_ok") for name in METRICS))
    )
    return distinct_dates(reconcile_daily_stats(listings, stats).filter(~is_consistent))


def repeated_listing_effect(listings: DataFrame) -> DataFrame:
    """Compare stats before and after deduplication for each product and day with duplicate listings."""
    deduplicated = listings.groupBy(*PRODUCT_DAY_KEYS, "listing_id").agg(
        F.count("*").alias("copies"),
        F.min("price").alias("price"),
        F.max("price").alias("highest"),
    )
    deduplicated_stats = aggregate_with_median(
        deduplicated,
        PRODUCT_DAY_KEYS,
        "price",
        "distinct_median",
        F.sum("copies").alias("listing_rows"),
        F.count("*").alias("listings"),
        F.count_if(F.col("highest") > F.col("price")).alias("conflicting_listings"),
        F.avg("price").alias("distinct_mean"),
        superset=listings,
    )
    original_stats = compute_daily_figures(listings)
    return (
        deduplicated_stats.filter(F.col("listing_rows") > F.col("listings"))
        .join(original_stats, PRODUCT_DAY_KEYS)
        .select(
            *PRODUCT_DAY_KEYS,
            "listing_rows",
            "listings",
            "conflicting_listings",
            "price_mean",
            "price_median",
            "distinct_mean",
            "distinct_median",
        )
    )


def listings_with_daily_stats(
    table: DataFrame, archive: DataFrame, stats: DataFrame
) -> DataFrame:
    """Union current and archived listings, adding ``stored_in`` and the daily ``figure_rows`` and ``day_median``."""
    listings = table.select(F.lit("table").alias("stored_in"), "*")
    listings = listings.unionByName(archive.withColumn("stored_in", F.lit("archive")))
    daily_summary = stats.groupBy(*PRODUCT_DAY_KEYS).agg(
        F.count("*").alias("figure_rows"), F.avg("price_median").alias("day_median")
    )
    joined = join_totals(listings, daily_summary, PRODUCT_DAY_KEYS, "left").fillna(
        0, ["figure_rows"]
    )
    return joined.select(*listings.columns, "figure_rows", "day_median")
