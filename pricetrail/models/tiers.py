"""Cluster each entry's log prices into three tiers (accessories, the product itself, bundles) using k-means."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.filters import is_new
from pricetrail.operators.groups import dispatch_by_group_size
from pricetrail.operators.medians import aggregate_with_median
from pricetrail.session import materialise

# Centroids start at a fifth of the median price, the median, and three times the median.
INITIAL_CENTROID_OFFSETS = (-math.log(5), 0.0, math.log(3))


def cluster_price_tiers(listings: DataFrame) -> DataFrame:
    """Run k-means until no assignment changes and return one row per entry and non-empty tier."""
    offers = (
        listings.filter(
            is_new() & F.col("listing_id").isNotNull() & (F.col("price") > 0)
        )
        .groupBy("item_id", "listing_id")
        .agg(F.min("price").alias("price"))
        .drop("listing_id")
    )
    return (
        dispatch_by_group_size(
            offers, ["item_id"], listings, _cluster_local, _cluster_distributed
        )
        .groupBy("item_id", "tier")
        .agg(
            F.sum("rows").alias("listings"),
            F.exp(F.sum(F.log("price") * F.col("rows")) / F.sum("rows")).alias(
                "tier_price"
            ),
            F.min("price").alias("lowest_price"),
            F.max("price").alias("highest_price"),
        )
    )


def _cluster_local(offers: DataFrame) -> DataFrame:
    assign_tiers_udf = F.arrow_udf(_assign_tiers, "array<int>")
    return (
        offers.groupBy("item_id")
        .agg(F.sort_array(F.collect_list(F.struct("price", "rows"))).alias("offer"))
        .withColumn("tier", assign_tiers_udf(F.col("offer.price"), F.col("offer.rows")))
        .select("item_id", F.inline(F.arrays_zip("offer", "tier")))
        .select("item_id", "offer.*", "tier")
    )


def _assign_tiers(prices: pa.Array, weights: pa.Array) -> pa.Array:
    """Run vectorised k-means on a batch of sorted price lists, skipping entries that have converged."""
    entry_idx = pc.list_parent_indices(prices).to_numpy()
    log_prices = np.log(prices.flatten().to_numpy())
    flat_weights = weights.flatten().to_numpy()
    row_counts = np.bincount(entry_idx, flat_weights)
    median_ranks = np.cumsum(row_counts) - row_counts / 2
    medians = (
        sum(
            log_prices[np.searchsorted(np.cumsum(flat_weights), median_ranks, side)]
            for side in ("left", "right")
        )
        / 2
    )
    centroids = medians[:, None] + INITIAL_CENTROID_OFFSETS

    assignments = np.full(log_prices.size, -1)
    active_idx = np.arange(log_prices.size)
    while active_idx.size:
        nearest = np.abs(
            log_prices[active_idx, None] - centroids[entry_idx[active_idx]]
        ).argmin(axis=1)
        has_changed = (
            np.bincount(entry_idx[active_idx], nearest != assignments[active_idx]) > 0
        )
        assignments[active_idx] = nearest
        cluster_idx = entry_idx[active_idx] * len(INITIAL_CENTROID_OFFSETS) + nearest
        sizes = np.bincount(cluster_idx, flat_weights[active_idx])
        totals = np.bincount(
            cluster_idx, flat_weights[active_idx] * log_prices[active_idx]
        )
        non_empty = np.flatnonzero(sizes)
        centroids.flat[non_empty] = totals[non_empty] / sizes[non_empty]
        active_idx = active_idx[has_changed[entry_idx[active_idx]]]
    offsets = np.searchsorted(entry_idx, np.arange(len(prices) + 1))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), (assignments + 1).astype(np.int32)
    )


def _cluster_distributed(offers: DataFrame) -> DataFrame:
    """Run k-means with one aggregation per iteration. Tiers are price ranges, so unchanged sizes imply convergence."""
    points = offers.withColumn("point", F.log("price"))
    tiers = range(1, len(INITIAL_CENTROID_OFFSETS) + 1)
    distances = [F.abs(F.col("point") - F.col(f"centre_{tier}")) for tier in tiers]
    nearest = F.array_position(F.array(*distances), F.least(*distances)).cast("int")
    tier_weights = {
        tier: F.when(F.col("tier") == tier, F.col("rows")).otherwise(0)
        for tier in tiers
    }
    sizes = F.array(*(F.sum(tier_weights[tier]) for tier in tiers))
    means = {
        tier: F.try_divide(
            F.sum(tier_weights[tier] * F.col("point")), F.sum(tier_weights[tier])
        )
        for tier in tiers
    }

    initial_state = aggregate_with_median(
        points, ["item_id"], "point", "median", weight="rows"
    ).select(
        "item_id",
        *(
            (F.col("median") + offset).alias(f"centre_{tier}")
            for tier, offset in zip(tiers, INITIAL_CENTROID_OFFSETS)
        ),
        F.array().cast("array<long>").alias("sizes"),
        F.lit(True).alias("has_changed"),
    )
    state = materialise(initial_state, "tier-centres")
    while True:
        assigned = points.join(state, "item_id").withColumn("tier", nearest)
        if state.filter("has_changed").isEmpty():
            return assigned.select("item_id", "price", "rows", "tier")
        next_state = assigned.groupBy("item_id").agg(
            *(
                F.coalesce(means[tier], F.max(f"centre_{tier}")).alias(f"centre_{tier}")
                for tier in tiers
            ),
            sizes.alias("sizes"),
            (sizes != F.first("sizes")).alias("has_changed"),
        )
        state = materialise(next_state, "tier-centres")
