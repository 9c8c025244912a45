"""Tests for daily price statistics, alert rules and digest messages."""

import math

import pytest
from pyspark.sql import functions as F

from pricetrail.operators.alerts import (
    build_digest_blocks,
    evaluate_rules,
    compute_rule_variations,
)
from pricetrail.operators.figures import compute_daily_figures
from pricetrail.operators.rules import match_rules_to_products, skipped_rules
from pricetrail.schemas import PRODUCT_KEYS
from pricetrail.sources.inputs import read_tables
from pricetrail.sources.messages import MessageFolder
from tests.building import day, make_price_stats, make_alert_rule, stored
from tests.comparing import assert_same_rows, get_sorted_column

PRICE_HISTORY = [
    make_price_stats(20, 10.0),
    make_price_stats(21, 12.0),
    make_price_stats(23, 20.0),
    make_price_stats(27, 5.0),
]


def read_message_lines(messages, date):
    parts = messages.manifests()[date]["parts"]
    return "".join(
        (messages.table.folder(date) / part).read_text() for part in parts
    ).splitlines()


def changes(name, old_price, new_price, **overrides):
    return [
        make_price_stats(0, old_price, product_name=name, **overrides),
        make_price_stats(1, new_price, product_name=name, **overrides),
    ]


def test_daily_figures_aggregate_across_searches_and_skip_null_price_or_product(
    frames, both_routes
):
    listings = [
        stored(price=1.0),
        stored(price=2.0),
        stored(price=10.0, search_terms="other"),
        stored(price=20.0),
    ]
    price_stats = compute_daily_figures(
        frames.stored(*listings, stored(price=None), stored(product_name=None))
    )
    assert_same_rows(price_stats, [(day(0), "kitchen", "kettle", 4, 8.25, 6.0, 1.0)])


def test_moving_average_includes_current_day_and_ignores_missing_days(frames):
    alerts = evaluate_rules(
        frames.figures(*PRICE_HISTORY), frames.rules(make_alert_rule(alert_period=3))
    )
    expected = [(day(21), 11.0, 1 / 12), (day(23), 14.0, 0.3)]
    assert_same_rows(alerts.select("search_date", "old_value", "variation"), expected)


def test_moving_average_can_exclude_current_day(frames):
    alerts = evaluate_rules(
        frames.figures(*PRICE_HISTORY),
        frames.rules(make_alert_rule(alert_period=3)),
        include_today=False,
    )
    assert_same_rows(
        alerts.select("search_date", "old_value"), [(day(21), 10.0), (day(23), 11.0)]
    )


def test_handles_zero_values_and_threshold_boundary(frames):
    price_changes = {
        "to zero": (8.0, 0.0),
        "stays zero": (0.0, 0.0),
        "equal": (1.2, 1.0),
        "above": (1.21, 1.0),
    }
    price_stats = frames.figures(
        *(
            row
            for name, prices in price_changes.items()
            for row in changes(name, *prices)
        )
    )
    rules = frames.rules(make_alert_rule(alert_threshold=0.1))
    assert get_sorted_column(evaluate_rules(price_stats, rules), "product_name") == [
        "above",
        "to zero",
    ]
    assert_same_rows(
        compute_rule_variations(price_stats, rules, day(1)).select(
            "product_name", "variation", "fires"
        ),
        [
            ("to zero", math.inf, True),
            ("stays zero", None, False),
            ("equal", 0.1, False),
            ("above", 0.105, True),
        ],
    )


def test_duplicate_row_is_counted_and_alerted_twice(frames):
    alerts = evaluate_rules(
        frames.figures(
            make_price_stats(0, 10.0),
            make_price_stats(1, 40.0),
            make_price_stats(1, 40.0),
        ),
        frames.rules(make_alert_rule()),
    )
    assert get_sorted_column(alerts, "old_value") == [30.0, 30.0]


def test_products_with_colliding_labels_are_evaluated_separately(frames):
    price_stats = changes("c", 10.0, 10.0, product_category="a b") + changes(
        "b c", 90.0, 30.0, product_category="a"
    )
    alerts = evaluate_rules(
        frames.figures(*price_stats), frames.rules(make_alert_rule())
    )
    assert_same_rows(
        alerts.select("product_name", "category_and_name", "old_value"),
        [("b c", "a b c", 60.0)],
    )


def test_rule_matches_each_product_in_scope_once(frames):
    products = [
        ("kitchen", "kettle"),
        ("kitchen", "all"),
        ("camping", "kettle"),
        ("all", "all"),
    ]
    scopes = [
        *products,
        ("all", "kettle"),
        ("ALL", "all"),
        ("kitchen ", "all"),
        (None, "all"),
    ]
    rules = [
        make_alert_rule(rule_id=rule_id, **dict(zip(PRODUCT_KEYS, scope)))
        for rule_id, scope in enumerate(scopes)
    ]
    products_df = frames.tuples(
        "product_category string, product_name string", products
    )
    matches = match_rules_to_products(products_df, frames.rules(*rules))
    expected = [
        (rule_id, *product)
        for rule_id, scope in enumerate(scopes)
        for product in products
        if all(
            scope_value in ("all", product_value)
            for scope_value, product_value in zip(scope, product)
        )
    ]
    assert_same_rows(matches.select("rule_id", *PRODUCT_KEYS), expected)


def test_invalid_rules_are_skipped_with_reason(frames):
    rules = frames.rules(
        make_alert_rule(product_name=None),
        make_alert_rule(alert_type="Mean"),
        make_alert_rule(alert_period=0),
        make_alert_rule(alert_threshold=-0.1),
    )
    assert get_sorted_column(skipped_rules(rules), "reason") == [
        "bad_period",
        "bad_threshold",
        "bad_type",
        "missing_field",
    ]
    assert evaluate_rules(frames.figures(*PRICE_HISTORY), rules).isEmpty()


@pytest.mark.parametrize("include_today", [True, False])
@pytest.mark.parametrize("first, last", [(35, 35), (12, 40)])
def test_date_range_matches_filtered_full_history(
    spark, odd_data, first, last, include_today
):
    price_stats, rules = read_tables(spark, odd_data, "price_analysis", "alert_config")
    all_alerts = evaluate_rules(price_stats, rules, include_today=include_today)
    expected = all_alerts.filter(
        F.col("search_date").between(day(first), day(last))
    ).collect()
    assert expected
    assert_same_rows(
        evaluate_rules(price_stats, rules, day(first), day(last), include_today),
        expected,
    )


def test_message_contains_subject_then_blocks_in_rule_order(spark, frames, tmp_path):
    price_stats = frames.figures(
        *changes("ñandú", 5.35, 0.0), *changes("Zinc", 3e7, 1e7)
    )
    rules = frames.rules(
        make_alert_rule(rule_id=9, alert_threshold=0.0625),
        make_alert_rule(alert_type="min", alert_threshold=2.0),
    )
    messages = MessageFolder(spark, str(tmp_path))
    messages.write(
        build_digest_blocks(evaluate_rules(price_stats, rules)), [day(0), day(1)]
    )

    assert list(messages.manifests()) == [day(1)]
    assert read_message_lines(messages, day(1)) == [
        "Subject: Price alerts for 2024-01-02",
        "",
        "kitchen ñandú | min | 1 | 0.00 | 2.68 | inf | 2.000",
        "kitchen Zinc | mean | 1 | 10000000.00 | 20000000.00 | 1.000 | 0.063",
        "kitchen ñandú | mean | 1 | 0.00 | 2.68 | inf | 0.063",
    ]


def test_manifest_lists_subject_block_count_and_ordered_parts(
    spark, frames, tmp_path, configure, both_routes
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    names = [f"product {i:02}" for i in range(40)]
    price_stats = frames.figures(
        *(row for name in reversed(names) for row in changes(name, 1.0, 2.0))
    )
    alerts = evaluate_rules(price_stats, frames.rules(make_alert_rule()))
    messages = MessageFolder(spark, str(tmp_path))
    messages.write(build_digest_blocks(alerts))

    manifest = messages.manifests()[day(1)]
    blocks = read_message_lines(messages, day(1))[2:]
    assert (manifest["subject"], manifest["blocks"]) == (
        "Price alerts for 2024-01-02",
        40,
    )
    assert len(manifest["parts"]) > 1
    assert [block.split(" | ")[0] for block in blocks] == [
        f"kitchen {name}" for name in names
    ]
