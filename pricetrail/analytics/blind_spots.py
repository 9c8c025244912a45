"""Data quality gaps that alerts don't reveal: stale products and statistics from incomplete fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.dates import (
    date_array,
    date_literal,
    distinct_dates,
    latest_date,
)
from pricetrail.functions.logic import null_as_false
from pricetrail.operators.alerts import evaluate_rules
from pricetrail.operators.extraction import check_fetch_completeness
from pricetrail.operators.groups import join_totals
from pricetrail.schemas import PRODUCT_KEYS, PRODUCT_DAY_KEYS, SEARCH_KEYS


def find_stale_products(entries: DataFrame, figures: DataFrame) -> DataFrame:
    """Return configured products with no statistics on the latest date, and the ``last_date`` that had any.

    A product with no remaining offers has no statistics row, so even a rule on its count can't fire.
    """
    days_stale = F.datediff(date_literal(latest_date(figures)), "last_date")
    return (
        entries.dropna(subset=PRODUCT_KEYS)
        .groupBy(*PRODUCT_KEYS)
        .agg(F.count("*").alias("entries"))
        .join(
            figures.groupBy(*PRODUCT_KEYS).agg(F.max("search_date").alias("last_date")),
            PRODUCT_KEYS,
            "left",
        )
        .withColumn("silent_days", days_stale)
        .filter(~null_as_false(F.col("silent_days") == 0))
    )


def find_incomplete_fetch_alerts(
    figures: DataFrame, rules: DataFrame, pages: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return alerts for products with an incompletely fetched search, on dates that have landed pages.

    Missing results can shift a count or minimum price just like a real market change.
    """
    dates = distinct_dates(pages)
    incomplete_fetches = (
        entries.select(
            F.explode(date_array(dates)).alias("search_date"), "item_id", *PRODUCT_KEYS
        )
        .join(check_fetch_completeness(pages), SEARCH_KEYS, "left")
        .groupBy(*PRODUCT_DAY_KEYS)
        .agg(
            F.count("*").alias("searches"),
            F.count_if(~null_as_false(F.col("is_complete"))).alias(
                "incomplete_searches"
            ),
        )
        .filter(F.col("incomplete_searches") > 0)
    )
    alerts = evaluate_rules(
        figures, rules, min(dates, default=None), max(dates, default=None)
    )
    return join_totals(alerts, incomplete_fetches, PRODUCT_DAY_KEYS).select(
        *PRODUCT_DAY_KEYS,
        "rule_id",
        "alert_type",
        "variation",
        "searches",
        "incomplete_searches"
    )
