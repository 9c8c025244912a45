"""Tests for the ML jobs: holdout accuracy, data leakage and prediction coverage on edge-case rows."""

import math
import re
from collections import Counter
from datetime import timedelta
from random import Random
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from pricetrail.functions.dates import latest_date
from pricetrail.models import (
    categories,
    discovery,
    fair_price,
    features,
    forecast,
    listing_kind,
)
from pricetrail.queries import models
from pricetrail.sources.inputs import read_table, read_tables
from tests.brute_force import group_by_key, filter_priced_offers, product
from tests.building import (
    day,
    make_search_entry,
    make_price_stats,
    raw,
    read_table_rows,
)
from tests.comparing import assert_same_rows


def get_holdout_cutoff(dates):
    return max(dates) - timedelta(days=7)


def mean_absolute_log_error(pairs):
    return fmean(abs(math.log(predicted / actual)) for predicted, actual in pairs)


def replace_column_where(df, condition, column_name, value):
    return df.withColumn(
        column_name, F.when(condition, value).otherwise(F.col(column_name))
    )


def test_listing_kind_model_halves_errors_of_always_single_baseline(
    spark, large_sample
):
    predictions = {
        row[:2]: row.predicted_kind
        for row in models.listing_kind_model(spark, large_sample).collect()
    }
    rows = read_table_rows(large_sample, "listing_reviews")
    reviews = [
        ((row.item_id, row.listing_id), row.reviewed_on, row.verdict) for row in rows
    ]
    cutoff = get_holdout_cutoff(reviewed_on for _, reviewed_on, _ in reviews)
    unseen_offers = predictions.keys() - {
        offer for offer, reviewed_on, _ in reviews if reviewed_on <= cutoff
    }
    holdout_pairs = [
        (predictions[offer], verdict)
        for offer, _, verdict in reviews
        if offer in unseen_offers and verdict
    ]
    assert len(holdout_pairs) >= 500
    assert 2 * sum(kind != verdict for kind, verdict in holdout_pairs) <= sum(
        verdict != "single" for _, verdict in holdout_pairs
    )


def test_listing_kind_model_covers_all_offers_without_label_leakage(
    spark, odd_data, tmp_path, both_routes
):
    listings_df, entries_df, reviews_df = read_tables(
        spark, odd_data, "raw_listings", "search_config", "listing_reviews"
    )
    tokenized_df = listing_kind.tokenize_results(listings_df, entries_df)
    cutoff = day(35)

    def train_and_predict(model_name, labels_df):
        listing_kind.train(tokenized_df, labels_df, cutoff, str(tmp_path / model_name))
        return listing_kind.predict(tokenized_df, str(tmp_path / model_name)).collect()

    predictions = train_and_predict("true", reviews_df)
    assert_same_rows(
        [row[:2] for row in predictions],
        listings_df.select("item_id", "listing_id").dropna().distinct(),
    )
    assert all(
        row.predicted_kind in listing_kind.KINDS and 0 <= row.confidence <= 1
        for row in predictions
    )
    altered_df = replace_column_where(
        reviews_df, F.col("reviewed_on") > cutoff, "verdict", "unrelated"
    )
    assert_same_rows(train_and_predict("altered", altered_df), predictions)


def test_holdout_scores_only_post_cutoff_reviews_of_unseen_offers(frames):
    verdicts = [("seen", 0, None), ("seen", 9, "bundle")]
    verdicts += [("new", 9, verdict) for verdict in ("bundle", "accessory", "Single")]
    reviews_df = frames.tuples(
        "item_id long, listing_id string, reviewed_on date, verdict string",
        [
            (1, listing_id, day(offset), verdict)
            for listing_id, offset, verdict in verdicts
        ],
    )
    predictions_df = reviews_df.select(
        "item_id", "listing_id", F.lit("bundle").alias("predicted_kind")
    ).distinct()
    assert_same_rows(
        listing_kind.held_out_errors(predictions_df, reviews_df, day(0)), [(2, 1, 2)]
    )


def test_fair_price_baseline_uses_median_up_to_cutoff(frames):
    listings_df = frames.raw(
        raw(price=1.0),
        raw(price=3.0),
        raw(listing_id="new", search_date=day(9), price=8.0),
    )
    predictions_df = frames.tuples(
        "item_id long, price double, fair_price double", [(1, 8.0, 16.0)]
    )
    assert_same_rows(
        fair_price.evaluate_holdout(predictions_df, listings_df, day(0)),
        [(1, math.log(2), math.log(4))],
    )


def test_fair_price_model_beats_per_search_median_baseline(spark, large_sample):
    priced_offers = filter_priced_offers(read_table_rows(large_sample, "raw_listings"))
    cutoff = get_holdout_cutoff(row.search_date for row in priced_offers)
    train_rows = (row for row in priced_offers if row.search_date <= cutoff)
    train_prices = group_by_key(
        train_rows, lambda row: row.item_id, lambda row: row.price
    )
    history_by_offer = group_by_key(
        priced_offers,
        lambda row: (row.item_id, row.listing_id),
        lambda row: (row.search_date, row.price),
    )
    new_offers = [
        (*offer, *min(history))
        for offer, history in history_by_offer.items()
        if min(history)[0] > cutoff and offer[0] in train_prices
    ]

    predictions = models.fair_price_model(spark, large_sample).collect()
    assert_same_rows([row[:4] for row in predictions], new_offers)
    median_by_item = {
        item_id: median(prices) for item_id, prices in train_prices.items()
    }
    baseline_error = mean_absolute_log_error(
        (median_by_item[row.item_id], row.price) for row in predictions
    )
    assert (
        mean_absolute_log_error((row.fair_price, row.price) for row in predictions)
        <= 0.75 * baseline_error
    )


def test_fair_prices_are_positive_and_ignore_post_cutoff_prices(
    spark, odd_data, tmp_path, both_routes
):
    listings_df = read_table(spark, odd_data, "raw_listings")
    cutoff = day(28)

    def train_and_predict(model_name, df):
        fair_price.train(df, cutoff, str(tmp_path / model_name))
        return (
            fair_price.predict(
                fair_price.get_new_offers(df, cutoff), str(tmp_path / model_name)
            )
            .drop("price")
            .collect()
        )

    predictions = train_and_predict("true", listings_df)
    assert predictions and all(0 < row.fair_price < math.inf for row in predictions)
    is_holdout_price = (F.col("search_date") > cutoff) & (F.col("price") > 0)
    altered_df = replace_column_where(
        listings_df, is_holdout_price, "price", 1e6 / F.col("price")
    )
    assert_same_rows(train_and_predict("altered", altered_df), predictions)


def test_forecasts_beat_last_price_baseline_with_calibrated_intervals(
    spark, large_sample
):
    figures = read_table_rows(large_sample, "price_analysis")
    cutoff = get_holdout_cutoff(row.search_date for row in figures)
    priced_rows = (row for row in figures if row.price_median > 0)
    medians = group_by_key(
        priced_rows,
        lambda row: (*product(row), row.search_date),
        lambda row: row.price_median,
    )
    last_prices = {
        key[:2]: fmean(medians[key])
        for key in sorted(medians)
        if 0 <= (cutoff - key[2]).days < 14
    }

    forecasts = models.price_forecast(spark, large_sample).collect()
    expected_keys = [
        (*key, cutoff + timedelta(days=horizon), horizon)
        for key in last_prices
        for horizon in range(1, 8)
    ]
    assert_same_rows([row[:4] for row in forecasts], expected_keys)
    holdout_pairs = [
        (row, fmean(medians[row[:3]])) for row in forecasts if row[:3] in medians
    ]
    baseline_error = mean_absolute_log_error(
        (last_prices[product(row)], actual) for row, actual in holdout_pairs
    )
    assert (
        mean_absolute_log_error((row.forecast, actual) for row, actual in holdout_pairs)
        <= 0.98 * baseline_error
    )
    assert (
        0.7
        <= fmean(
            row.lower_price <= actual <= row.upper_price
            for row, actual in holdout_pairs
        )
        <= 0.9
    )


@pytest.mark.parametrize("weeks_back", [2, 4])
def test_forecasts_beat_last_price_baseline_at_earlier_cutoffs(
    spark, large_sample, weeks_back
):
    figures_df = read_table(spark, large_sample, "price_analysis")
    cutoff = latest_date(figures_df) - timedelta(weeks=weeks_back)
    metrics = forecast.held_out_errors(
        forecast.forecast_prices(figures_df, cutoff), figures_df, cutoff
    ).first()
    assert (
        metrics.model_error <= 0.95 * metrics.baseline_error
        and 0.7 <= metrics.coverage <= 0.9
    )


def test_forecasts_are_within_intervals_and_ignore_post_cutoff_rows(spark, odd_data):
    figures_df = read_table(spark, odd_data, "price_analysis")
    cutoff = day(45)
    forecasts = forecast.forecast_prices(figures_df, cutoff).collect()
    assert forecasts and all(
        0 < row.lower_price <= row.forecast <= row.upper_price < math.inf
        for row in forecasts
    )
    altered_df = replace_column_where(
        figures_df, F.col("search_date") > cutoff, "price_median", 1.0
    )
    assert_same_rows(forecast.forecast_prices(altered_df, cutoff), forecasts)


def test_forecast_uses_full_price_history(frames):
    def forecast_week_ahead(*history):
        figures_df = frames.figures(*history, make_price_stats(400, 100.0))
        return (
            forecast.forecast_prices(figures_df, day(400))
            .filter("horizon_days = 7")
            .first()
            .forecast
        )

    assert forecast_week_ahead() == pytest.approx(100)
    prior_year_rows = [
        make_price_stats(offset, 100 * 1.01 ** (offset - 400)) for offset in range(60)
    ]
    assert forecast_week_ahead(*prior_year_rows) == pytest.approx(
        100 * 1.01**7, rel=0.01
    )


def test_both_models_stop_training_at_convergence_tolerance(
    spark, small_sample, tmp_path, monkeypatch
):
    listings_df, entries_df, reviews_df = read_tables(
        spark, small_sample, "raw_listings", "search_config", "listing_reviews"
    )
    tokenized_df = listing_kind.tokenize_results(listings_df, entries_df)
    iterations = []
    for tolerance in (1e-2, 1e-7):
        monkeypatch.setitem(features.CONVERGENCE_PARAMS, "tol", tolerance)
        classifier_iterations = listing_kind.train(
            tokenized_df, reviews_df, day(365), str(tmp_path / f"kinds-{tolerance}")
        )
        iterations.append(
            (
                classifier_iterations,
                fair_price.train(
                    listings_df, day(365), str(tmp_path / f"prices-{tolerance}")
                ),
            )
        )
    assert all(strict > max(loose, 30) for loose, strict in zip(*iterations))


def test_category_suggestions_mostly_match_configured_categories(spark, large_sample):
    suggestions = models.category_suggestions(spark, large_sample).collect()
    matches = [
        row.suggested_category == row.product_category
        for row in suggestions
        if row.product_category is not None
    ]
    assert len(matches) >= 500 and fmean(matches) >= 0.85


def test_category_suggestion_is_independent_of_own_label(spark, odd_data):
    listings_df, entries_df = read_tables(
        spark, odd_data, "raw_listings", "search_config"
    )
    is_target_entry = F.col("item_id") == 1
    relabelled_dfs = (
        replace_column_where(entries_df, is_target_entry, "product_category", label)
        for label in ("kitchen", "unheard of", None)
    )
    suggestions = [
        categories.suggest_categories(listings_df, config_df)
        .filter(is_target_entry)
        .first()[2:]
        for config_df in relabelled_dfs
    ]
    assert suggestions[0][0] is not None and 0 <= suggestions[0][1] <= 1
    assert_same_rows(suggestions, [suggestions[0]] * 3)


def test_category_is_suggested_when_another_entry_is_labelled(frames):
    listings_df = frames.raw(
        raw(), raw(item_id=2, title="0700"), raw(item_id=3, title=None)
    )
    entries_df = frames.entries(
        make_search_entry(),
        make_search_entry(item_id=2, product_category=None),
        make_search_entry(item_id=3),
    )
    suggestions_df = categories.suggest_categories(listings_df, entries_df).select(
        "item_id", "suggested_category"
    )
    assert_same_rows(suggestions_df, [(1, None), (2, "kitchen")])


COLOURS = ["red", "blue", "black", "for kids"]

# Offer variants generated for each product, as (title template, price multiplier).
OFFER_VARIANTS = [
    ("{}", 1),
    ("{}", 1),
    ("{}", 1),
    ("pack of 6 {}", 6),
    ("cover for {}", 0.1),
]


def make_market_data(frames, products):
    """Build listings and entries for search 1 ("lamp") and 30 narrow searches, with five sellers per (search, title)."""
    rng = Random(9)
    narrow_searches = [(item_id, f"thing{item_id}") for item_id in range(2, 32)]
    listings = [
        raw(
            item_id=item_id,
            listing_id=f"{name}/{product_index}/{seller}",
            title=f"{template.format(name)} {rng.choice(COLOURS)}",
            price=100 * multiplier * rng.uniform(0.9, 1.1),
            seller_id=str(seller),
        )
        for product_index, (item_id, name) in enumerate(
            [*products, *narrow_searches, *narrow_searches]
        )
        for seller, (template, multiplier) in enumerate(OFFER_VARIANTS)
    ]
    entries = [
        make_search_entry(item_id=item_id, search_terms=name)
        for item_id, name in [(1, "lamp"), *narrow_searches]
    ]
    return frames.raw(*listings), frames.entries(*entries)


def test_discovery_splits_by_brand_and_model_but_not_colour_kind_or_spelling(
    frames, both_routes
):
    lamps = [
        "lamp Zorvex 40W",
        "Zorvéx 40w LAMP",
        "lamp Zorvex 60W",
        "lamp Quillon 40W",
    ]
    products = [
        *((1, name) for name in lamps),
        (2, "Thing-2"),
        (3, "Hose Brümo HB-1200"),
        (3, "hose brumo hb 1200"),
    ]
    proposals_df = discovery.discover_products(
        *make_market_data(frames, [*products, (3, "Brumo hb1200")])
    )
    assert_same_rows(
        proposals_df.select(
            "proposed_terms", "basis", "offers", "bundles", "accessories"
        ),
        [
            ("lamp zorvex 40w", "name", 10, 2, 2),
            ("lamp zorvex 60w", "name", 5, 1, 1),
            ("lamp quillon 40w", "name", 5, 1, 1),
            ("hose brumo hb1200", "stray", 15, 3, 3),
            ("thing3", "rest", 10, 2, 2),
        ],
    )


def test_discovery_finds_all_5000_products_when_brands_share_model_codes(frames):
    names = [
        f"lamp brand{brand} {watts}w" for brand in range(100) for watts in range(50)
    ]
    proposals_df = discovery.discover_products(
        *make_market_data(frames, [(1, name) for name in names])
    )
    assert_same_rows(
        proposals_df.select("proposed_terms", "offers"), [(name, 5) for name in names]
    )


def test_product_matching_has_high_precision_and_recall_on_reviewed_pairs(
    spark, large_sample
):
    markers = {
        row[:2]: row.marker
        for row in models.offer_products(spark, large_sample).collect()
    }
    reviews = [
        row
        for row in read_table_rows(large_sample, "match_reviews")
        if row.same_product is not None
    ]
    pairs = [
        ((row.item_id, row.listing_a), (row.item_id, row.listing_b), row.same_product)
        for row in reviews
    ]
    confusion_matrix = Counter(
        (markers[a] == markers[b], is_match)
        for a, b, is_match in pairs
        if a in markers and b in markers
    )
    assert confusion_matrix[True, True] > max(
        1000, 9 * confusion_matrix[True, False], 9 * confusion_matrix[False, True]
    )


def test_proposals_exclude_bare_wattages_and_stop_words(spark, large_sample):
    proposals = (
        models.discover_products(spark, large_sample)
        .filter("basis != 'rest'")
        .collect()
    )
    assert sum(row.item_id == 1 for row in proposals) > 200
    assert [
        row.marker
        for row in proposals
        if re.search(r"^\d+w$|\b(para|con|de|en|la|los)\b", row.marker)
    ] == []


def test_discovery_counts_every_titled_offer_in_edge_case_data(spark, odd_data):
    listings_df, entries_df = read_tables(
        spark, odd_data, "raw_listings", "search_config"
    )
    actual_df = (
        discovery.discover_products(listings_df, entries_df)
        .groupBy("item_id")
        .sum("offers")
    )
    offer_counts_df = (
        listings_df.dropna(subset=["listing_id", "title"])
        .groupBy("item_id")
        .agg(F.count_distinct("listing_id"))
    )
    assert_same_rows(
        actual_df, offer_counts_df.join(actual_df.select("item_id"), "item_id")
    )
