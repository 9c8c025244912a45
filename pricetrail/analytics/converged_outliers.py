"""Iterative outlier removal, run until convergence so that one extreme price can't mask other outliers.

A search that fits in one task runs all its iterations there, after a single shuffle. A larger one is
first reduced to its distinct prices; if it is still too large, each iteration is distributed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.logic import null_as_false
from pricetrail.functions.prices import OUTLIER_DEVIATIONS, is_outlier
from pricetrail.operators.filters import is_new
from pricetrail.operators.groups import dispatch_by_group_size, join_totals, number_rows
from pricetrail.schemas import DOUBLE, INT, LONG, SEARCH_KEYS, make_struct
from pricetrail.session import materialise

_RESULT_SCHEMA = make_struct(
    input_rows=LONG,
    rounds=INT,
    kept_rows=LONG,
    price_mean=DOUBLE,
    price_median=DOUBLE,
    price_min=DOUBLE,
)


def converged_outlier_filter(listings: DataFrame) -> DataFrame:
    """Trim each search's new-condition listings; return the number of removal rounds and final price statistics."""
    prices = listings.filter(is_new() & F.col("price").isNotNull()).select(
        *SEARCH_KEYS, "price"
    )
    return dispatch_by_group_size(
        prices, SEARCH_KEYS, listings, _trim_outliers_local, _trim_outliers_distributed
    )


def _trim_outliers_local(prices: DataFrame) -> DataFrame:
    trim_udf = F.arrow_udf(_trim_outliers_batch, _RESULT_SCHEMA)
    searches = prices.groupBy(*SEARCH_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("price", "rows"))).alias("prices")
    )
    result = trim_udf(F.col("prices.price"), F.col("prices.rows"))
    return searches.select(*SEARCH_KEYS, result.alias("outcome")).select(
        *SEARCH_KEYS, "outcome.*"
    )


def _trim_outliers_batch(prices: pa.Array, weights: pa.Array) -> pa.Array:
    """Trim a batch of sorted price lists in vectorized passes, skipping searches that have converged."""
    search_idx = pc.list_parent_indices(prices).to_numpy()
    price, weight = prices.flatten().to_numpy(), weights.flatten().to_numpy()
    input_rows = np.bincount(search_idx, weight).astype(np.int64)
    rounds = np.zeros(len(prices), np.int32)
    kept_rows = input_rows.copy()
    mean, median, minimum = np.empty((3, len(prices)))
    while price.size:
        active, starts, inverse_idx = np.unique(
            search_idx, return_index=True, return_inverse=True
        )
        counts, cum_weight = np.add.reduceat(weight, starts), np.cumsum(weight)
        rank_offset = cum_weight[starts] - weight[starts]
        lower, upper = (
            price[np.searchsorted(cum_weight, rank_offset + rank)]
            for rank in ((counts + 1) // 2, counts // 2 + 1)
        )
        kept_rows[active], minimum[active], median[active] = (
            counts,
            price[starts],
            (lower + upper) / 2,
        )
        mean[active] = np.add.reduceat(price * weight, starts) / counts
        variance = np.add.reduceat(
            weight * (price - mean[search_idx]) ** 2, starts
        ) / np.maximum(counts - 1, 1)
        outlier_mask = (
            np.abs(price - median[search_idx])
            > OUTLIER_DEVIATIONS * np.sqrt(variance)[inverse_idx]
        )
        has_changed = np.logical_or.reduceat(outlier_mask, starts)
        rounds[active] += has_changed
        next_round_mask = has_changed[inverse_idx] & ~outlier_mask
        search_idx, price, weight = (
            search_idx[next_round_mask],
            price[next_round_mask],
            weight[next_round_mask],
        )
    return pa.StructArray.from_arrays(
        [input_rows, rounds, kept_rows, mean, median, minimum], _RESULT_SCHEMA.names
    )


def _trim_outliers_distributed(prices: DataFrame) -> DataFrame:
    """Trim outliers after ranking prices once, so the inliers form a rank range and their median is a lookup."""
    ranked = materialise(
        number_rows(
            prices, SEARCH_KEYS, ["price"], "rank", "input_rows", weight="rows"
        ),
        "ranked-prices",
    )
    price = F.col("price")
    weight = F.col("rows")
    rank = F.col("rank")

    def aggregate_state(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        return df.groupBy(*SEARCH_KEYS).agg(
            F.sum(weight).alias("kept_rows"),
            F.min(rank - weight).alias("ranks_below"),
            (F.sum(price * weight) / F.sum(weight)).alias("price_mean"),
            F.min(price).alias("price_min"),
            *extra_aggs,
        )

    def get_price_at_rank(relative_rank: Column) -> Column:
        return F.min(F.when(rank - F.col("ranks_below") >= relative_rank, price))

    state = materialise(
        aggregate_state(ranked, F.lit(0).alias("rounds")), "kept-ranges"
    )
    kept_rows = F.col("kept_rows")
    while True:
        remaining = ranked.join(state, SEARCH_KEYS).filter(
            (rank - F.col("ranks_below")).between(1, kept_rows)
        )
        stats = remaining.groupBy(*SEARCH_KEYS).agg(
            (
                (
                    get_price_at_rank(kept_rows / 2)
                    + get_price_at_rank((kept_rows + 1) / 2)
                )
                / 2
            ).alias("median"),
            F.sqrt(
                F.try_divide(
                    F.sum(weight * (price - F.col("price_mean")) ** 2),
                    F.sum(weight) - 1,
                )
            ).alias("stddev"),
        )
        inliers = join_totals(remaining, stats, SEARCH_KEYS).filter(
            ~null_as_false(is_outlier(price, F.col("median"), F.col("stddev")))
        )
        has_changed = F.sum(weight) < F.max(kept_rows)
        state = aggregate_state(
            inliers,
            has_changed.alias("has_changed"),
            (F.max("rounds") + has_changed.cast("int")).alias("rounds"),
            F.max("median").alias("price_median"),
            F.max("input_rows").alias("all_rows"),
        )
        state = materialise(state, "kept-ranges")
        if state.filter("has_changed").isEmpty():
            return state.withColumnRenamed("all_rows", "input_rows").select(
                *SEARCH_KEYS, *_RESULT_SCHEMA.names
            )
