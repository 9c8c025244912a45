"""Product price history reports: forward fill, top movers, record lows, trends, smoothing and anomalies.

Every report first aggregates to one row per product and date, so the number of dates bounds window and array sizes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.dates import by_date, calendar_window, week_start
from pricetrail.functions.logic import with_pushdown_barrier
from pricetrail.functions.prices import exceeds_threshold, sorted_median
from pricetrail.operators.figures import compute_daily_median
from pricetrail.schemas import METRICS, PRODUCT_KEYS

# Scales a median absolute deviation to the standard deviation of normally distributed data.
MAD_TO_STDDEV = 1.4826


def forward_fill_price_history(figures: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Return a row for every day in a product's date range, forward-filling values for up to ``max_age_days``.

    If a date has several rows, the earliest loaded one is used.
    """
    metric_cols = [f"price_{name}" for name in METRICS]
    days_to_next = F.datediff(
        F.lead("search_date").over(by_date(*PRODUCT_KEYS)), "search_date"
    )
    is_fresh = F.col("age_days") <= max_age_days
    return (
        figures.groupBy(*PRODUCT_KEYS, "search_date")
        .agg(F.min(F.struct("load_date", *metric_cols)).alias("first"))
        .withColumn("days", F.coalesce(days_to_next, F.lit(1)))
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .select(
            *PRODUCT_KEYS,
            F.date_add("search_date", "age_days").alias("search_date"),
            F.col("search_date").alias("source_date"),
            "age_days",
            *(
                F.when(is_fresh, F.col("first")[name]).alias(name)
                for name in metric_cols
            ),
        )
    )


def top_movers(figures: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the products with the largest week-over-week rises and falls in median price, per week and category."""
    previous_week_window = (
        Window.partitionBy(*PRODUCT_KEYS)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    # Round so that floating-point noise in the averages can't register as a change or break a tie.
    ratio = F.round("price_ratio", 9)
    rank_window = Window.partitionBy("week_start", "product_category", "direction")
    rank_window = rank_window.orderBy(
        F.when(ratio > 1, -ratio).otherwise(ratio), "product_name"
    )
    return (
        figures.filter(F.col("price_median") > 0)
        .groupBy(*PRODUCT_KEYS, week_start())
        .agg(F.avg("price_median").alias("week_price"))
        .withColumn("previous_price", F.max("week_price").over(previous_week_window))
        .withColumn("price_ratio", F.col("week_price") / F.col("previous_price"))
        .withColumn("direction", F.when(ratio > 1, "up").when(ratio < 1, "down"))
        .dropna(subset="direction")
        .select(
            "week_start",
            "product_category",
            "direction",
            F.row_number().over(rank_window).alias("mover_rank"),
            "product_name",
            "week_price",
            "previous_price",
            "price_ratio",
        )
        .filter(F.col("mover_rank") <= top_n)
    )


def record_lows(figures: DataFrame) -> DataFrame:
    """Return the dates on which a product's price hit an all-time low, with the previous record."""
    preceding_window = by_date(*PRODUCT_KEYS).rowsBetween(Window.unboundedPreceding, -1)
    record = F.struct(
        F.col("new_low").alias("previous_low"),
        F.col("search_date").alias("previous_date"),
    )
    return (
        figures.filter(F.col("price_min") > 0)
        .groupBy(*PRODUCT_KEYS, "search_date")
        .agg(F.min("price_min").alias("new_low"))
        .withColumn("record", F.min(record).over(preceding_window))
        .select(*PRODUCT_KEYS, "search_date", "new_low", "record.*")
        .filter(F.col("new_low") < F.col("previous_low"))
        .withColumn("days_standing", F.datediff("search_date", "previous_date"))
        .withColumn("low_ratio", F.col("new_low") / F.col("previous_low"))
    )


def price_trends(figures: DataFrame, min_days: int = 7) -> DataFrame:
    """Fit a log-linear least-squares trend to each product's median price; return growth and scatter as factors."""
    day = F.unix_date("search_date").cast("double")
    log_price = F.log("day_value")
    slope = F.regr_slope(log_price, day)
    residual_variance = F.greatest(
        F.var_pop(log_price) - slope * F.covar_pop(log_price, day), F.lit(0.0)
    )
    return (
        compute_daily_median(figures.filter(F.col("price_median") > 0))
        .groupBy(*PRODUCT_KEYS)
        .agg(
            F.count("*").alias("observed_days"),
            F.max("search_date").alias("last_date"),
            F.exp(30 * slope).alias("growth_30d"),
            F.exp(F.avg(log_price) + slope * (F.max(day) - F.avg(day))).alias(
                "trend_price"
            ),
            F.exp(F.sqrt(residual_variance)).alias("scatter"),
        )
        .filter(F.col("observed_days") >= min_days)
    )


def smoothed_prices(figures: DataFrame, daily_decay: float = 0.7) -> DataFrame:
    """Exponentially smooth each product's median price. Weights decay per calendar day, including across gaps."""

    def smooth(histories: pa.Array) -> pa.Array:
        """Smooth a batch of histories, vectorizing each time step across the batch."""
        days = histories.flatten()
        lengths = histories.value_lengths().to_numpy()
        smoothed = days.field("day_value").to_numpy(zero_copy_only=False, writable=True)
        decay_weights = daily_decay ** days.field("gap_days").to_numpy(
            zero_copy_only=False
        )
        offsets = np.append(0, lengths.cumsum())
        for step in range(1, lengths.max(initial=0)):
            idx = offsets[:-1][lengths > step] + step
            smoothed[idx] += decay_weights[idx] * (smoothed[idx - 1] - smoothed[idx])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), smoothed)

    return (
        compute_daily_median(figures)
        .withColumn(
            "gap_days",
            F.datediff(
                "search_date", F.lag("search_date").over(by_date(*PRODUCT_KEYS))
            ),
        )
        .groupBy(*PRODUCT_KEYS)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("search_date", "day_value", "gap_days"))
            ).alias("day")
        )
        .withColumn(
            "smoothed", F.arrow_udf(smooth, "array<double>").asNondeterministic()("day")
        )
        .select(*PRODUCT_KEYS, F.inline(F.arrays_zip("day", "smoothed")))
        .select(*PRODUCT_KEYS, "day.*", "smoothed")
    )


def robust_price_anomalies(
    figures: DataFrame,
    history_days: int = 28,
    min_days: int = 7,
    max_score: float = 3.5,
) -> DataFrame:
    """Detect anomalous daily median prices using a robust z-score based on the rolling median and MAD.

    The spread is at least 1% of the baseline, so that the first small change in a stable price isn't flagged.
    """
    baseline = F.col("baseline")
    abs_deviations = F.sort_array(
        F.transform("history", lambda value: F.abs(value - baseline))
    )
    spread = F.greatest(
        MAD_TO_STDDEV * sorted_median(F.col("distances")), 0.01 * F.abs(baseline)
    )
    return (
        compute_daily_median(figures)
        .withColumn(
            "history",
            F.collect_list("day_value").over(
                calendar_window(PRODUCT_KEYS, -history_days, -1)
            ),
        )
        .filter(F.size("history") >= min_days)
        .withColumn("history", with_pushdown_barrier(F.sort_array("history")))
        .withColumn("baseline", sorted_median(F.col("history")))
        .withColumn("distances", with_pushdown_barrier(abs_deviations))
        .select(
            *PRODUCT_KEYS,
            "search_date",
            "day_value",
            baseline,
            F.size("history").cast("long").alias("history_days"),
            F.try_divide(F.col("day_value") - baseline, spread).alias("score"),
        )
        .filter(exceeds_threshold(F.abs("score"), max_score))
    )
