"""Seven-day forecast of each product's median price, with an 80% prediction interval.

The base forecast is the median of the last three log prices, extrapolated with a drift term. The median
ignores one-day spikes but still follows a level shift. The forecast is then adjusted towards the medians
of shorter and longer windows. The adjustment weights are fitted by backtesting every week before the
cutoff, and the backtest residuals give the intervals.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.dates import calendar_window, date_literal
from pricetrail.functions.logic import with_pushdown_barrier
from pricetrail.functions.prices import clamp, sorted_median
from pricetrail.operators.figures import compute_daily_median
from pricetrail.schemas import PRODUCT_KEYS
from pricetrail.session import materialise

HORIZONS = range(1, 8)
ACTIVE_DAYS = 14
INTERVAL_QUANTILES = (0.1, 0.9)

# Window sizes of the trailing medians, in observations. The base forecast uses the first.
SPANS = (3, 1, 5, 9, 28)

# Clamp log price gaps and deviations from the daily market drift to these limits; larger values are jumps.
_MAX_GAP = 0.05
_MAX_PRODUCT_DRIFT = 0.01

# Keeps the weights near zero until a few dozen backtest forecasts support them.
_RIDGE_PENALTY = 0.01

# Fallback interval, in log prices, when there is no history to backtest.
_DEFAULT_MARGINS = [-0.1, 0.1]

_FEATURE_COLUMNS = ["constant", "weekly_drift", *(f"gap_{span}" for span in SPANS[1:])]


def forecast_prices(figures: DataFrame, cutoff: date | None) -> DataFrame:
    """Forecast the seven days after ``cutoff`` for products seen in the 14 days up to it. Later rows are ignored."""
    log_prices = _compute_log_prices(
        figures.filter(F.col("search_date") <= date_literal(cutoff)), cutoff
    )
    prior_week_level = F.max("level").over(calendar_window(PRODUCT_KEYS, -7, -7))
    log_prices = log_prices.withColumn("drift", (F.col("level") - prior_week_level) / 7)
    history = F.sort_array(F.collect_list(F.struct("day", "level", "drift")), asc=False)
    histories = materialise(
        log_prices.groupBy(*PRODUCT_KEYS).agg(history.alias("history")),
        "price-histories",
    )
    observations = histories.select(F.inline("history"))
    weekly_drift, first_day = observations.agg(
        _quantiles(7 * F.col("drift"), 0.5), F.min("day")
    ).first()
    market_drift = (weekly_drift or 0.0) / 7
    backtest_origins = range(-7, min(first_day or 0, -7) - 1, -7)

    backtest = materialise(
        _build_features(histories, backtest_origins, market_drift).dropna(
            subset="actual"
        ),
        "replay",
    )
    log_forecast = F.col("start") + _fit_correction(backtest)
    residual_quantiles = backtest.groupBy("horizon_days").agg(
        _quantiles(F.col("actual") - log_forecast, list(INTERVAL_QUANTILES))
    )
    margins = _lookup_by_horizon(dict(residual_quantiles.collect()), _DEFAULT_MARGINS)
    return _build_features(histories, [0], market_drift).select(
        *PRODUCT_KEYS,
        F.date_add(date_literal(cutoff), "horizon_days").alias("forecast_date"),
        "horizon_days",
        F.exp(log_forecast).alias("forecast"),
        F.exp(log_forecast + F.least(margins[0], F.lit(0.0))).alias("lower_price"),
        F.exp(log_forecast + F.greatest(margins[1], F.lit(0.0))).alias("upper_price"),
    )


def held_out_errors(
    forecasts: DataFrame, figures: DataFrame, cutoff: date | None
) -> DataFrame:
    """Return one row with the mean absolute log error of the model and a last-price baseline, plus interval coverage."""
    log_prices = _compute_log_prices(figures, cutoff)
    recent = log_prices.filter(F.col("day").between(1 - ACTIVE_DAYS, 0))
    last_levels = recent.groupBy(*PRODUCT_KEYS).agg(
        F.max_by("level", "day").alias("last_level")
    )
    actuals = log_prices.filter(F.col("day") > 0).withColumnRenamed(
        "day", "horizon_days"
    )
    return (
        forecasts.join(actuals, [*PRODUCT_KEYS, "horizon_days"])
        .join(last_levels, PRODUCT_KEYS)
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(F.abs(F.log("forecast") - F.col("level"))).alias("model_error"),
            F.avg(F.abs(F.col("last_level") - F.col("level"))).alias("baseline_error"),
            F.avg(
                F.col("day_value")
                .between(F.col("lower_price"), F.col("upper_price"))
                .cast("int")
            ).alias("coverage"),
        )
    )


def _compute_log_prices(figures: DataFrame, cutoff: date | None) -> DataFrame:
    """Return the log price (``level``) and offset from the cutoff (``day``) per product and date."""
    return compute_daily_median(figures.filter(F.col("price_median") > 0)).withColumns(
        {
            "level": F.log("day_value"),
            "day": F.datediff("search_date", date_literal(cutoff)),
        }
    )


def _build_features(
    histories: DataFrame, origins: Sequence[int], market_drift: float
) -> DataFrame:
    """Return the base forecast (``start``), point-in-time features and ``actual`` per product, origin and horizon."""
    origin, horizon, drift, medians = map(
        F.col, ("origin", "horizon_days", "drift", "medians")
    )
    deviations = F.transform(
        F.array_compact("known.drift"),
        lambda x: clamp(x - market_drift, _MAX_PRODUCT_DRIFT),
    )
    mean_deviation = F.aggregate(
        deviations, F.lit(0.0), lambda acc, x: acc + x
    ) / F.size("known")
    drift_adjusted = F.transform(
        F.slice("known", 1, max(SPANS)),
        lambda obs: obs.level + drift * (origin - obs.day),
    )
    sorted_windows = F.transform(
        F.lit(list(SPANS)), lambda span: F.sort_array(F.slice("carried", 1, span))
    )
    gaps = [clamp(medians[i] - medians[0], _MAX_GAP) for i in range(1, len(SPANS))]
    return (
        histories.withColumn("origin", F.explode(F.lit(list(origins))))
        .withColumn(
            "known",
            with_pushdown_barrier(F.filter("history", lambda obs: obs.day <= origin)),
        )
        .filter(F.get("known.day", 0) > origin - ACTIVE_DAYS)
        # Per-product drift is noisy, so shrink it halfway towards the market drift.
        .withColumn("drift", with_pushdown_barrier(market_drift + mean_deviation / 2))
        .withColumn("carried", with_pushdown_barrier(drift_adjusted))
        .withColumn("medians", F.transform(sorted_windows, sorted_median))
        .withColumn("levels", F.map_from_arrays("history.day", "history.level"))
        .withColumn("horizon_days", F.explode(F.lit(list(HORIZONS))))
        .select(
            *PRODUCT_KEYS,
            horizon,
            (medians[0] + drift * horizon).alias("start"),
            *(
                feature.alias(name)
                for feature, name in zip(
                    [F.lit(1.0), 7 * drift, *gaps], _FEATURE_COLUMNS
                )
            ),
            F.col("levels")[origin + horizon].alias("actual"),
        )
    )


def _fit_correction(backtest: DataFrame) -> Column:
    """Fit a ridge regression per horizon and return the correction term. One aggregation builds all normal equations."""
    features = [F.col(name) for name in _FEATURE_COLUMNS]
    residual = clamp(F.col("actual") - F.col("start"), _MAX_GAP)
    equations = F.array(
        *(
            F.array(*(F.sum(left * right) for right in [*features, residual]))
            for left in features
        )
    )
    weights_by_horizon = {}
    for horizon, sums in backtest.groupBy("horizon_days").agg(equations).collect():
        system = np.array(sums)
        weights_by_horizon[horizon] = np.linalg.solve(
            system[:, :-1] + _RIDGE_PENALTY * np.eye(len(features)), system[:, -1]
        ).tolist()
    weights = _lookup_by_horizon(weights_by_horizon, [0.0] * len(features))
    return sum(weights[i] * feature for i, feature in enumerate(features))


def _lookup_by_horizon(values: dict[int, list[float]], default: list[float]) -> Column:
    return F.lit([values.get(horizon, default) for horizon in HORIZONS])[
        F.col("horizon_days") - 1
    ]


def _quantiles(log_change: Column, probabilities: float | list[float]) -> Column:
    """Compute quantiles on a fixed grid of 40,001 values, with bounded memory and independent of row order."""
    return F.percentile(F.round(clamp(log_change, 2), 4), probabilities)
