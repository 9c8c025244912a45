"""Exact medians for groups of any size.

Spark's ``median`` keeps all distinct values of a group in one task, which is fine for regular groups.
For groups above `get_group_limit`, histograms first narrow down the range that contains the median.
Grouping keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.prices import sorted_median
from pricetrail.operators.groups import get_group_limit, build_oversized_predicate
from pricetrail.session import materialise

_HISTOGRAM_BINS = 1024


def aggregate_with_median(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    *aggregates: Column,
    weight: str | None = None,
    superset: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with the exact median of ``value`` as ``name``, plus any ``aggregates``.

    ``weight`` names a column of row frequencies. ``superset`` is a DataFrame that is cheaper to scan
    and has at least as many rows per group, such as the input of an expensive filter. It is only used
    to detect oversized groups, based on whichever grouping keys it contains.
    """
    is_oversized = _detect_oversized_groups(rows, keys, superset)
    regular_value = (
        F.col(value) if is_oversized is None else F.when(~is_oversized, F.col(value))
    )
    if weight:
        median = F.percentile(regular_value, 0.5, F.col(weight))
    else:
        median = sorted_median(F.sort_array(F.collect_list(regular_value)))
    aggregated_df = rows.groupBy(*keys).agg(median.alias(name), *aggregates)
    if is_oversized is None:
        return aggregated_df

    oversized_df = materialise(
        rows.filter(is_oversized).select(*keys, value, *filter(None, [weight])),
        "heavy-groups",
    )
    medians_df = _distributed_median(
        oversized_df, keys, value, "_median", weight=weight
    )
    return (
        aggregated_df.join(medians_df, list(keys), "left")
        .withColumn(name, F.coalesce(name, "_median"))
        .drop("_median")
    )


def with_group_median(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    superset: DataFrame | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add the group's exact median of ``value`` to each row as ``name``, plus any ``aggregates``.

    Regular groups use a single window. Oversized groups are aggregated and joined back instead. Rows are
    repartitioned by all keys, because partitioning by a subset of them can put many groups in one task.
    """
    is_oversized = _detect_oversized_groups(rows, keys, superset)
    window = Window.partitionBy(*keys)
    window_columns = {
        column: expr.over(window)
        for column, expr in {name: F.median(value), **aggregates}.items()
    }
    if is_oversized is None:
        return rows.repartition(*keys).withColumns(window_columns)

    oversized_df = materialise(rows.filter(is_oversized), "heavy-groups")
    extra_aggregates = [expr.alias(column) for column, expr in aggregates.items()]
    aggregated_df = materialise(
        _distributed_median(oversized_df, keys, value, name, *extra_aggregates),
        "heavy-totals",
    )
    return (
        rows.filter(~is_oversized)
        .repartition(*keys)
        .withColumns(window_columns)
        .unionByName(oversized_df.join(aggregated_df, list(keys)))
    )


def _detect_oversized_groups(
    rows: DataFrame, keys: Sequence[str], superset: DataFrame | None
) -> Column | None:
    source_df = rows if superset is None else superset
    return build_oversized_predicate(
        source_df, [key for key in keys if key in source_df.columns]
    )


def _distributed_median(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    *aggregates: Column,
    weight: str | None = None,
) -> DataFrame:
    """Aggregate like `aggregate_with_median` for groups of any size, scanning ``rows`` a few times without shuffling them.

    Clamping values to a range that contains both middle values preserves the median, and limits the
    distinct values to track to those within that range.
    """
    value_col = F.col(value)
    frequency = F.col(weight) if weight else F.lit(1)
    values_df = rows.filter(value_col.isNotNull()).select(
        *keys, value_col.alias("_value"), frequency.alias("_rows")
    )
    clamped = F.when(
        value_col.isNotNull(), F.greatest("_low", F.least("_high", value_col))
    )
    with_ranges_df = rows.join(_find_median_ranges(values_df, keys), list(keys), "left")
    return with_ranges_df.groupBy(*keys).agg(
        F.percentile(clamped, 0.5, frequency).alias(name), *aggregates
    )


def _find_median_ranges(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find a range ``_low`` to ``_high`` per group that contains its middle values and few others.

    The first histogram uses logarithmic bins to handle prices of any magnitude. An oversized median bin
    is then repeatedly split into equal-width bins. Its endpoints never share a bin, so the range shrinks
    on every iteration.
    """
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    log_bin = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _HISTOGRAM_BINS)
    equal_width_bin = (
        F.when(value < low, -1)
        .when(value > high, _HISTOGRAM_BINS + 1)
        .when(value == high, _HISTOGRAM_BINS)
        .otherwise(F.floor((value - low) / (high - low) * _HISTOGRAM_BINS))
    )
    ranges_df = materialise(_find_median_bins(values_df, keys, log_bin), "ranges")
    while not ranges_df.filter("_crowded").isEmpty():
        ranges_df = materialise(
            _find_median_bins(
                values_df.join(ranges_df, list(keys)), keys, equal_width_bin
            ),
            "ranges",
        )
    return ranges_df.drop("_crowded")


def _find_median_bins(
    values_df: DataFrame, keys: Sequence[str], bin_index: Column
) -> DataFrame:
    """Build a histogram per group and return the range of the one or two bins containing its middle ranks."""
    window = Window.partitionBy(*keys)
    row_count = F.col("_rows")
    cumulative_count = F.sum(row_count).over(window.orderBy("_cell"))
    total_count = F.sum(row_count).over(window)
    # If the middle ranks fall in two bins, these are the two middle values themselves.
    inner_bounds = [F.min("_max"), F.max("_min")]
    is_single_oversized_bin = (F.count("*") == 1) & (
        F.sum(row_count) > get_group_limit(values_df.sparkSession)
    )
    return (
        values_df.groupBy(*keys, bin_index.alias("_cell"))
        .agg(
            F.sum(row_count).alias("_rows"),
            F.min("_value").alias("_min"),
            F.max("_value").alias("_max"),
        )
        .withColumn(
            "_is_middle",
            (2 * cumulative_count >= total_count)
            & (2 * (cumulative_count - row_count) <= total_count),
        )
        .filter("_is_middle")
        .groupBy(*keys)
        .agg(
            F.least(*inner_bounds).alias("_low"),
            F.greatest(*inner_bounds).alias("_high"),
            (is_single_oversized_bin & (F.min("_min") < F.max("_max"))).alias(
                "_crowded"
            ),
        )
    )
