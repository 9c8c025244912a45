"""Change point detection for price levels, using optimal partitioning (Jackson et al., 2005)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.figures import compute_daily_median
from pricetrail.schemas import PRODUCT_KEYS

# Penalty per segment: an extra segment must reduce the squared error of the log prices by this much.
SEGMENT_COST = 0.05

_SERIES_PER_CHUNK = 256


def detect_price_level_shifts(
    figures: DataFrame, segment_cost: float = SEGMENT_COST
) -> DataFrame:
    """Split each product's history into segments of minimum total cost, each with its ``price_level``.

    Each product is passed to the UDF as one array with a value per date, so the date range bounds its size.
    """

    @F.arrow_udf("array<struct<start: int, days: int>>")
    def find_segments(levels: pa.Array) -> pa.Array:
        return _find_optimal_segments(levels, segment_cost)

    segment_history = F.slice("history", F.col("start") + 1, F.col("days"))
    total_level = F.aggregate(
        segment_history["level"], F.lit(0.0), lambda acc, x: acc + x
    )
    return (
        compute_daily_median(figures.filter(F.col("price_median") > 0))
        .groupBy(*PRODUCT_KEYS)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("search_date", F.log("day_value").alias("level"))
                )
            ).alias("history")
        )
        .withColumn("segments", find_segments(F.col("history.level")))
        .select(*PRODUCT_KEYS, "history", F.inline_outer("segments"))
        .select(
            *PRODUCT_KEYS,
            F.array_min(segment_history["search_date"]).alias("first_date"),
            F.array_max(segment_history["search_date"]).alias("last_date"),
            F.col("days").cast("long").alias("segment_days"),
            F.exp(total_level / F.col("days")).alias("price_level"),
        )
    )


def _find_optimal_segments(series: pa.Array, segment_cost: float) -> pa.Array:
    """Segment a batch in chunks of similar-length series, so one long history doesn't force padding on all others."""
    length_order = np.argsort(pc.list_value_length(series).to_numpy())
    chunks = np.array_split(length_order, len(series) // _SERIES_PER_CHUNK + 1)
    segments = pa.concat_arrays(
        [_segment_chunk(series.take(indices), segment_cost) for indices in chunks]
    )
    return segments.take(np.argsort(length_order))


def _segment_chunk(series: pa.Array, segment_cost: float) -> pa.Array:
    """Segment series in one vectorised pass, padded to equal length; trailing padding doesn't affect the result."""
    lengths = pc.list_value_length(series).to_numpy()
    max_length = lengths.max(initial=1)
    values = np.zeros((len(lengths), max_length))
    values[np.arange(max_length) < lengths[:, None]] = series.flatten().to_numpy()
    prefix_sums = np.pad(np.cumsum(values - values[:, :1], axis=1), ((0, 0), (1, 0)))

    # The sum of squared values is the same for every segmentation, so it is omitted from the costs.
    min_cost = np.zeros(prefix_sums.shape)
    last_start = np.zeros(prefix_sums.shape, int)
    for end in range(1, max_length + 1):
        costs = min_cost[:, :end] - (
            prefix_sums[:, end, None] - prefix_sums[:, :end]
        ) ** 2 / np.arange(end, 0, -1)
        last_start[:, end] = costs.argmin(axis=1)
        min_cost[:, end] = costs.min(axis=1) + segment_cost

    def backtrack(starts: np.ndarray, end: int) -> list[tuple[int, int]]:
        segments = []
        while end:
            segments.append((starts[end], end - starts[end]))
            end = starts[end]
        return segments

    segment_type = pa.struct({"start": pa.int32(), "days": pa.int32()})
    return pa.array(list(map(backtrack, last_start, lengths)), pa.list_(segment_type))
