"""Tests comparing the iterative jobs and the similarity join with brute-force reference implementations."""

import math
from collections import Counter
from itertools import combinations, pairwise
from random import Random
from statistics import fmean

import pytest
from pyspark.sql import Row

from pricetrail.analytics.converged_outliers import converged_outlier_filter
from pricetrail.analytics.relisting import relisted_offers
from pricetrail.analytics.searches import search_overlap
from pricetrail.models.level_shifts import detect_price_level_shifts
from pricetrail.models.tiers import cluster_price_tiers
from pricetrail.operators.graph import connected_components
from pricetrail.operators.groups import GROUP_LIMIT_SETTING
from pricetrail.queries import filters, markets, models
from tests import brute_force
from tests.brute_force import group_by_key, product
from tests.building import (
    day,
    make_search_entry,
    make_price_stats,
    raw,
    stored,
    read_table_rows,
)
from tests.comparing import assert_same_rows


def make_large_searches():
    """Build raw listings for searches with many distinct prices, heavily duplicated prices, or a single row."""
    rng = Random(2)
    prices_by_item = {
        1: [round(rng.lognormvariate(7, 1.5), -1) + 1 for _ in range(40)],
        2: [rng.uniform(90, 110) for _ in range(31)] + [5.0, 5.0, 400.0, 9999999.0],
        3: [100.0] * 30 + [0.1, 700.0],
        4: [3.0],
    }
    return [
        raw(item_id=item_id, listing_id=f"L{i}", price=price)
        for item_id in prices_by_item
        for i, price in enumerate(prices_by_item[item_id])
    ]


def assert_valid_predecessor_links(links, expected):
    assert sorted(tuple(link[:5]) for link in links) == sorted(expected)
    for link in links:
        assert link.similarity == expected[tuple(link[:5])][link.previous_listing_id]


def test_converged_outlier_filter(spark, data_dir):
    expected = brute_force.filter_outliers_until_converged(
        read_table_rows(data_dir, "raw_listings")
    )
    assert_same_rows(filters.converged_outlier_filter(spark, data_dir), expected)


def test_converged_outlier_filter_on_large_searches(frames, both_routes):
    expected = brute_force.filter_outliers_until_converged(
        [Row(**row) for row in make_large_searches()]
    )
    assert_same_rows(
        converged_outlier_filter(frames.raw(*make_large_searches())), expected
    )


def test_price_tiers(spark, data_dir):
    assert_same_rows(
        models.price_tiers(spark, data_dir),
        brute_force.compute_price_tiers(read_table_rows(data_dir, "raw_listings")),
    )


def test_price_tiers_on_large_searches(frames, both_routes):
    expected = brute_force.compute_price_tiers(
        [Row(**row) for row in make_large_searches()]
    )
    assert_same_rows(cluster_price_tiers(frames.raw(*make_large_searches())), expected)


def test_price_level_shifts_minimize_segmentation_cost(spark, data_dir):
    segments = group_by_key(
        models.price_level_shifts(spark, data_dir).collect(), product
    )
    histories = group_by_key(
        (
            row
            for row in read_table_rows(data_dir, "price_analysis")
            if row.price_median > 0
        ),
        product,
    )
    assert segments.keys() == histories.keys()
    for key, rows in histories.items():
        medians = group_by_key(
            rows, lambda row: row.search_date, lambda row: row.price_median
        )
        log_prices = {date: math.log(fmean(medians[date])) for date in sorted(medians)}
        covered_dates, cost = [], 0.0
        for segment in sorted(segments[key]):
            dates = [
                date
                for date in log_prices
                if segment.first_date <= date <= segment.last_date
            ]
            assert (dates[0], dates[-1], len(dates)) == (
                segment.first_date,
                segment.last_date,
                segment.segment_days,
            )
            assert segment.price_level == pytest.approx(
                math.exp(fmean(map(log_prices.get, dates)))
            )
            covered_dates += dates
            cost += brute_force.compute_segment_cost(
                [log_prices[date] for date in dates]
            )
        assert covered_dates == list(log_prices)
        assert cost == pytest.approx(
            brute_force.compute_min_segmentation_cost(list(log_prices.values())),
            rel=0,
            abs=1e-9,
        )


def test_detects_level_shift_per_product_across_variable_length_histories(frames):
    segment_lengths = {str(i): (1 + i % 7, 1 + i % 11) for i in range(1500)}
    price_stats = [
        make_price_stats(
            day_offset, 10.0 if day_offset < days_before else 30.0, product_name=name
        )
        for name, (days_before, days_after) in segment_lengths.items()
        for day_offset in range(days_before + days_after)
    ]
    actual = detect_price_level_shifts(frames.figures(*price_stats)).select(
        "product_name", "segment_days", "price_level"
    )
    assert_same_rows(
        actual,
        [
            (name, *segment)
            for name in segment_lengths
            for segment in zip(segment_lengths[name], (10.0, 30.0))
        ],
    )


def test_seller_markups_match_least_squares_solution(spark, data_dir):
    expected = brute_force.compute_seller_markups(
        read_table_rows(data_dir, "products_filtered")
    )
    assert_same_rows(models.seller_markups(spark, data_dir), expected, tolerance=1e-8)


def test_seller_markups_with_products_exceeding_group_limit(spark, odd_data, configure):
    configure(GROUP_LIMIT_SETTING, 2)
    expected = brute_force.compute_seller_markups(
        read_table_rows(odd_data, "products_filtered")
    )
    assert_same_rows(models.seller_markups(spark, odd_data), expected, tolerance=1e-8)


def test_relisted_offers(spark, data_dir):
    expected = brute_force.find_predecessors(
        read_table_rows(data_dir, "products_filtered")
    )
    assert expected
    assert_valid_predecessor_links(
        markets.relisted_offers(spark, data_dir).collect(), expected
    )


def test_relisted_offers_for_single_seller_with_variable_length_titles(frames):
    rng, listings = Random(4), []
    for i in range(600):
        num_words = rng.randrange(1, 50)
        word_ids = rng.sample(range(num_words + num_words // 3 + 1), num_words)
        title = " ".join(f"w{word_id}" for word_id in word_ids)
        listings.append(
            stored(listing_id=f"L{i}", title=title, search_date=day(rng.randrange(6)))
        )
    expected = brute_force.find_predecessors([Row(**row) for row in listings])
    assert 100 < len(expected) < 450
    assert_valid_predecessor_links(
        relisted_offers(frames.stored(*listings)).collect(), expected
    )


def test_connected_components_on_chain_star_and_random_graphs(frames, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rng = Random(6)
    chain_edges = list(pairwise(rng.sample(range(200), 200)))
    star_edges = [(350, leaf) for leaf in range(300, 400)]
    random_edges = [
        (rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)
    ]
    edges = chain_edges + star_edges + random_edges + chain_edges[:5]
    actual = connected_components(frames.tuples("node long, other long", edges))
    assert_same_rows(actual, brute_force.find_component_roots(edges).items())


def test_search_overlap_when_listing_spans_multiple_entry_blocks(frames):
    rng = Random(8)
    item_ids_by_listing = {
        f"L{i}": sorted(rng.sample(range(20), rng.choice([1, 2, 5, 20])))
        for i in range(30)
    }
    listings = frames.raw(
        *(
            raw(listing_id=listing_id, item_id=item_id)
            for listing_id in item_ids_by_listing
            for item_id in item_ids_by_listing[listing_id]
        )
    )
    pairs = search_overlap(
        listings,
        frames.entries(*(make_search_entry(item_id=item_id) for item_id in range(20))),
        block_size=3,
    )
    shared_counts = Counter(
        pair
        for item_ids in item_ids_by_listing.values()
        for pair in combinations(item_ids, 2)
    )
    assert_same_rows(
        pairs.select("item_a", "item_b", "shared_listings"),
        [(*pair, shared_counts[pair]) for pair in shared_counts],
    )
