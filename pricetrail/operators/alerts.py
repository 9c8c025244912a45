"""Generate alerts for daily figures that deviate from their trailing average by more than a rule's threshold."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.dates import (
    calendar_window,
    date_literal,
    on_dates,
    period_window,
    shift_date,
    within_dates,
)
from pricetrail.functions.logic import null_as_false
from pricetrail.functions.prices import (
    exceeds_threshold,
    format_fixed_point,
    metric_value,
    relative_change,
)
from pricetrail.operators.figures import HistorySizes, measure_history, with_history
from pricetrail.operators.groups import number_rows, get_rows_per_task
from pricetrail.operators.rules import (
    RuleProfile,
    attach_rules,
    profile_rules,
    get_valid_rules,
)
from pricetrail.schemas import ALERTS, PRODUCT_KEYS


def evaluate_rules(
    figures: DataFrame,
    rules: DataFrame,
    start: date | None = None,
    end: date | None = None,
    include_today: bool = True,
    profile: RuleProfile | None = None,
    sizes: HistorySizes | None = None,
) -> DataFrame:
    """Return the alerts for all valid rules from ``start`` through ``end``, using a single query plan.

    A rule's average covers the product's rows from ``alert_period`` calendar days earlier through the
    current day; missing dates never extend the window. If ``include_today`` is false, the current day is
    excluded from its average. Duplicate rows are each counted and each raise an alert. Callers can pass a
    precomputed rule ``profile``, or ``sizes`` from `measure_alert_history` for the dates they will keep.
    """
    profile = profile or profile_rules(rules)
    return _build_comparisons(
        figures, rules, start, end, include_today, profile, sizes
    ).filter(_exceeds_threshold())


def measure_alert_history(
    figures: DataFrame, dates: Sequence[date], profile: RuleProfile
) -> HistorySizes:
    """Return size statistics for the history needed to evaluate alerts on ``dates``."""
    return measure_history(
        _filter_required_history(figures, min(dates), max(dates), profile),
        on_dates(dates),
    )


def may_exceed_write_capacity(
    figures: DataFrame,
    dates: Sequence[date],
    profile: RuleProfile,
    sizes: HistorySizes | None = None,
) -> bool:
    """Return whether alerts for ``dates`` could exceed the per-task row limit in a write partitioned only by date."""
    spark = figures.sparkSession
    row_count = (
        sizes.compared_rows if sizes else figures.filter(on_dates(dates)).count()
    )
    comparison_count = row_count * profile.rules_per_product
    return comparison_count > get_rows_per_task(spark) * min(
        len(dates), spark.sparkContext.defaultParallelism
    )


def compute_rule_variations(
    figures: DataFrame, rules: DataFrame, day: date | None
) -> DataFrame:
    """Return every comparison made by the valid rules on ``day``, with a ``fires`` flag.

    Useful for explaining why a product raised no alert and finding rules that nearly fired.
    """
    comparisons = _build_comparisons(
        figures, rules, day, day, include_today=True, profile=profile_rules(rules)
    )
    return comparisons.withColumn("fires", null_as_false(_exceeds_threshold()))


def build_digest_blocks(
    alerts: DataFrame, group_stats: tuple[int, Column | None] | None = None
) -> DataFrame:
    """Build each date's digest as one row per alert, with a subject and a text block numbered in rule order.

    ``group_stats`` is passed to `number_rows` as ``counted``, with one group per date.
    """
    block_text = F.concat_ws(
        " | ",
        "category_and_name",
        "alert_type",
        F.col("alert_period").cast("string"),
        format_fixed_point(F.col("new_value"), 2),
        format_fixed_point(F.col("old_value"), 2),
        format_fixed_point(F.col("variation"), 3),
        format_fixed_point(F.col("alert_threshold"), 3),
    )
    sort_keys = ["rule_id", *PRODUCT_KEYS, "new_value"]
    numbered = number_rows(
        alerts,
        ["search_date"],
        sort_keys,
        "block_no",
        "block_count",
        counted=group_stats,
    )
    return numbered.select(
        "search_date",
        "block_no",
        "block_count",
        "rule_id",
        F.concat(F.lit("Price alerts for "), F.col("search_date").cast("string")).alias(
            "subject"
        ),
        block_text.alias("block_text"),
    )


def _exceeds_threshold() -> Column:
    return exceeds_threshold(F.col("variation"), F.col("alert_threshold"))


def _filter_required_history(
    figures: DataFrame, start: date | None, end: date | None, profile: RuleProfile
) -> DataFrame:
    return figures.filter(
        within_dates(start and shift_date(start, -profile.longest_period), end)
    )


def _build_comparisons(
    figures: DataFrame,
    rules: DataFrame,
    start: date | None,
    end: date | None,
    include_today: bool,
    profile: RuleProfile,
    sizes: HistorySizes | None = None,
) -> DataFrame:
    """Return one row per valid rule and matching figure row in the date range, with its baseline and current value."""
    metric = F.col("alert_type")
    partition_keys = [*PRODUCT_KEYS, "lot", "alert_type"]
    if start is not None and start == end:
        # For a single date, rows are filtered to the rule's lookback period, so a running total gives its sum.
        window = calendar_window(
            [*partition_keys, "alert_period"],
            Window.unboundedPreceding,
            0 if include_today else -1,
        )
    else:
        window = period_window(partition_keys, "alert_period", include_today)

    required_history = _filter_required_history(figures, start, end, profile)
    sizes = sizes or measure_history(required_history, within_dates(start, end))
    products = sizes.products.filter(F.col("compared_rows") > 0)

    def add_baselines(history: DataFrame) -> DataFrame:
        series = attach_rules(history, products, get_valid_rules(rules), profile, sizes)
        if start is not None:
            series = series.filter(
                F.datediff(date_literal(start), "search_date") <= F.col("alert_period")
            )
        total = F.sum(metric_value(metric, "total_")).over(window)
        row_count = F.sum("figure_rows").over(window)
        return series.withColumn("old_value", total / row_count).filter(
            within_dates(start, end)
        )

    return (
        with_history(required_history, add_baselines, sizes)
        .withColumn("new_value", metric_value(metric))
        .withColumn(
            "variation", relative_change(F.col("old_value"), F.col("new_value"))
        )
        .withColumn(
            "category_and_name",
            F.concat("product_category", F.lit(" "), "product_name"),
        )
        .select("*", F.inline("rules"))
        .select(ALERTS.names)
    )
