"""Reports for tuning alert rules: their coverage, their baselines, and how often they fire."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.dates import (
    by_date,
    calendar_window,
    date_literal,
    latest_date,
    value_on_date,
)
from pricetrail.functions.prices import exceeds_threshold, metric_value, relative_change
from pricetrail.operators.figures import compute_daily_totals, with_history
from pricetrail.operators.groups import (
    count_and_find_oversized,
    join_totals,
    repartition_for_load,
)
from pricetrail.operators.medians import aggregate_with_median
from pricetrail.operators.rules import SCOPE_KEYS, rename_to_scope_keys, explode_scopes
from pricetrail.schemas import METRICS, PRODUCT_KEYS, PRODUCT_DAY_KEYS
from pricetrail.session import materialise

PERIODS = (1, 3, 7)
THRESHOLDS = (0.001, 0.03, 0.05, 0.1, 0.2)

# A later value must be this much closer to the new value than to the old one; less may be rounding error.
_OUTCOME_TOLERANCE = 1e-6


def rule_coverage(rules: DataFrame, figures: DataFrame) -> DataFrame:
    """Count the stored products each rule covers, aggregating by scope to avoid a rule-to-product join."""
    products = figures.groupBy(*PRODUCT_KEYS).agg(
        F.max("search_date").alias("last_date")
    )
    is_current = F.col("last_date") == date_literal(latest_date(figures))
    scope_totals = (
        explode_scopes(products)
        .groupBy(*SCOPE_KEYS)
        .agg(
            F.count("*").alias("products"),
            F.count_distinct("product_category").alias("categories"),
            F.count_if(is_current).alias("current_products"),
            F.max("last_date").alias("last_date"),
        )
    )
    count_cols = ["products", "categories", "current_products"]
    return (
        join_totals(rename_to_scope_keys(rules), scope_totals, SCOPE_KEYS, "left")
        .fillna(0, count_cols)
        .select("rule_id", *count_cols, "last_date")
    )


def trailing_averages(
    figures: DataFrame, periods: Sequence[int] = PERIODS
) -> DataFrame:
    """Compute the alert baselines per product, date and period: trailing averages including that date."""
    return _with_trailing_averages(compute_daily_totals(figures), periods).select(
        *PRODUCT_KEYS, "search_date", F.inline("averages")
    )


def alert_episodes(alerts: DataFrame) -> DataFrame:
    """Group consecutive alert days into episodes per rule and product, so a sustained change appears once."""
    group_keys = ["rule_id", *PRODUCT_KEYS]
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    episode_id = F.unix_date("search_date") - F.row_number().over(by_date(*group_keys))
    return (
        alerts.groupBy(*group_keys, "search_date")
        .agg(F.max("variation").alias("variation"))
        .withColumn("episode", episode_id)
        .groupBy(*group_keys, "episode")
        .agg(
            F.min("search_date").alias("first_date"),
            F.max("search_date").alias("last_date"),
            F.count("*").cast("int").alias("episode_days"),
            F.max("variation").alias("peak_variation"),
        )
        .drop("episode")
    )


def alert_outcomes(alerts: DataFrame, figures: DataFrame, days: int = 7) -> DataFrame:
    """Count alerts per rule and direction by outcome: ``lasted``, ``reverted`` or ``undecided``.

    A change has lasted if the metric's median over the following ``days`` is closer to the new value
    than to the old. That median is computed once, however many rules raised the alert.
    """
    alert_keys = [*PRODUCT_KEYS, "alert_date", "alert_type"]
    alerts = materialise(alerts, "alerts")
    alerts = alerts.withColumnRenamed("search_date", "alert_date")
    following_dates = F.sequence(
        F.date_add("alert_date", 1), F.date_add("alert_date", days)
    )
    lookups = (
        alerts.select(alert_keys)
        .distinct()
        .withColumn("search_date", F.explode(following_dates))
    )
    values = _join_daily_stats(lookups, days * alerts.count(), figures)
    values = values.select(
        *alert_keys, metric_value(F.col("alert_type")).alias("value")
    )
    medians = aggregate_with_median(
        values, alert_keys, "value", "later", superset=figures
    )

    later_median = F.col("later")
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    has_lasted = (
        F.abs(later_median - old_value) - F.abs(later_median - new_value)
        > _OUTCOME_TOLERANCE
    )
    outcomes = {
        "lasted": has_lasted,
        "reverted": ~has_lasted,
        "undecided": later_median.isNull(),
    }
    return (
        join_totals(alerts, medians, alert_keys, "left")
        .groupBy(
            "rule_id",
            F.when(new_value > old_value, "up").otherwise("down").alias("direction"),
            *PRODUCT_KEYS,
        )
        .agg(
            F.count("*").alias("alerts"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in outcomes.items()
            ),
        )
        .groupBy("rule_id", "direction")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.count("*").alias("products"),
            *(F.sum(n).alias(n) for n in outcomes),
        )
        .withColumn(
            "lasting_share", F.try_divide("lasted", F.col("lasted") + F.col("reverted"))
        )
    )


def compare_alerts(
    before: DataFrame, after: DataFrame, message_blocks: Mapping[date, int]
) -> DataFrame:
    """Diff two runs per date, rule and product, labelling the alerts ``raised``, ``withdrawn`` or ``kept``."""
    runs = before.withColumn("run", F.lit("before")).unionByName(
        after.withColumn("run", F.lit("after"))
    )
    run_filters = {name: F.col("run") == name for name in ("before", "after")}
    outcome = F.when(F.col("alerts_before") == 0, "raised").when(
        F.col("alerts_after") == 0, "withdrawn"
    )
    return (
        runs.groupBy("search_date", "rule_id", *PRODUCT_KEYS)
        .agg(
            *(
                F.count_if(in_run).alias(f"alerts_{name}")
                for name, in_run in run_filters.items()
            ),
            *(
                F.max(F.when(in_run, F.col("variation"))).alias(f"variation_{name}")
                for name, in_run in run_filters.items()
            ),
        )
        .withColumn("outcome", outcome.otherwise("kept"))
        .withColumn(
            "message_blocks",
            F.coalesce(value_on_date(message_blocks, F.col("search_date")), F.lit(0)),
        )
    )


def threshold_backtest(
    figures: DataFrame,
    periods: Sequence[int] = PERIODS,
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Backtest every metric, period and threshold, counting alerts and their distinct products and dates.

    Changes below all thresholds are filtered out early. Aggregating the rest per product and per date
    also yields the distinct counts, so only totals are shuffled.
    """
    grid = [
        (metric, period, threshold)
        for metric in METRICS
        for period in periods
        for threshold in thresholds
    ]
    changes = (
        relative_change(
            F.col("averages")[period_idx][f"avg_{metric}"], F.col(f"price_{metric}")
        )
        for metric in METRICS
        for period_idx in range(len(periods))
    )
    change = F.col("change")
    alert_count = F.col("alerts")
    is_date_subtotal = F.col("search_date").isNotNull()
    subtotals = (
        with_history(figures, lambda totals: _with_trailing_averages(totals, periods))
        .select(
            *PRODUCT_DAY_KEYS,
            F.posexplode(F.array(*changes)).alias("comparison", "change"),
        )
        .filter(exceeds_threshold(change, min(thresholds)))
        .groupingSets(
            [["comparison", *PRODUCT_KEYS], ["comparison", "search_date"]],
            "comparison",
            *PRODUCT_DAY_KEYS,
        )
        .agg(
            F.array(
                *(
                    F.count_if(exceeds_threshold(change, threshold))
                    for threshold in thresholds
                )
            ).alias("counts")
        )
    )
    trial_results = (
        subtotals.select(
            "comparison", "search_date", F.posexplode("counts").alias("place", "alerts")
        )
        .groupBy(
            (F.col("comparison") * len(thresholds) + F.col("place")).alias("trial")
        )
        .agg(
            F.sum(F.when(is_date_subtotal, alert_count)).alias("alerts"),
            F.count_if(~is_date_subtotal & (alert_count > 0)).alias("alerted_products"),
            F.count_if(is_date_subtotal & (alert_count > 0)).alias("alerted_dates"),
        )
        .withColumn("alert_share", alert_count / figures.count())
    )
    trial_id = F.col("id").cast("int")
    param_cols = ("alert_type", "alert_period", "alert_threshold")
    trials = figures.sparkSession.range(len(grid), numPartitions=1).select(
        trial_id.alias("trial"),
        *(
            F.lit(list(values))[trial_id].alias(name)
            for name, values in zip(param_cols, zip(*grid))
        ),
    )
    return trials.join(trial_results, "trial", "left").drop("trial").fillna(0)


def _join_daily_stats(
    lookups: DataFrame, lookup_count: int, figures: DataFrame
) -> DataFrame:
    """Join on product and date in bounded partitions. Skewed products use a separate join that Spark can split."""
    stats_count, is_oversized = count_and_find_oversized(figures, PRODUCT_KEYS)
    left, right = (
        repartition_for_load(
            df if is_oversized is None else df.filter(~is_oversized),
            PRODUCT_DAY_KEYS,
            lookup_count + stats_count,
        )
        for df in (lookups, figures)
    )
    joined = left.join(right, PRODUCT_DAY_KEYS)
    if is_oversized is None:
        return joined
    return joined.unionByName(
        lookups.filter(is_oversized).join(
            figures.filter(is_oversized), PRODUCT_DAY_KEYS
        )
    )


def _with_trailing_averages(totals: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Add an ``averages`` array of each product's trailing averages, in the order of ``periods``."""

    def build_averages(period: int) -> Column:
        window = calendar_window(PRODUCT_KEYS, -period, 0)
        row_count = F.sum("figure_rows").over(window)
        means = (
            (F.sum(f"total_{name}").over(window) / row_count).alias(f"avg_{name}")
            for name in METRICS
        )
        return F.struct(
            F.lit(period).alias("period_days"), row_count.alias("window_rows"), *means
        )

    return totals.withColumn("averages", F.array(*map(build_averages, periods)))
