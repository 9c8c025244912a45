"""Arithmetic on prices and daily stats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetrail.schemas import METRICS

# Two standard deviations, plus an epsilon so that rounding error can't exclude a price on the boundary.
OUTLIER_DEVIATIONS = 2.000000001

# A change must exceed its threshold by this much; anything less may be rounding error in the average.
THRESHOLD_TOLERANCE = 1e-9


def is_outlier(price: Column, median: Column, stddev: Column) -> Column:
    """Flag prices too far from the median; null if the price is null or ``stddev`` is (a single-price group)."""
    return F.abs(price - median) > OUTLIER_DEVIATIONS * stddev


def relative_change(old: Column, new: Column) -> Column:
    """Return the absolute change relative to the new value: infinite for a drop to 0, null if both are 0."""
    return F.when(new != 0, F.abs(old - new) / new).when(
        (new == 0) & (old != 0), float("inf")
    )


def exceeds_threshold(change: Column, threshold: Column | float) -> Column:
    return change - threshold > THRESHOLD_TOLERANCE


def metric_value(metric: Column, prefix: str = "price_") -> Column:
    """Select the column ``<prefix><metric>`` for each row, cast to double."""
    return F.coalesce(
        *(
            F.when(metric == name, F.col(prefix + name).cast("double"))
            for name in METRICS
        )
    )


def clamp(value: Column, limit: float) -> Column:
    """Clamp ``value`` between ``-limit`` and ``limit``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(values)
    lower = F.floor((size - 1) / 2).cast("int")
    upper = F.floor(size / 2).cast("int")
    return (F.get(values, lower) + F.get(values, upper)) / 2


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format ``value`` as a string with exactly ``decimals`` decimal places, rounded half up.

    Rounding to six places first keeps floating-point error in an average from affecting how ties round.
    """
    rounded = F.round(value.try_cast("decimal(38, 6)"), decimals).cast("string")
    return F.coalesce(
        F.when(value == float("inf"), "inf"),
        rounded,
        F.format_string(f"%.{decimals}f", value),
    )
