"""Tests for the five listing filters, including boundary values and null handling."""

import re
from itertools import combinations

from pricetrail.operators import filters
from pricetrail.sources.inputs import read_tables
from pricetrail.sources.snapshots import build_snapshot_records
from tests.building import day, make_search_entry, raw
from tests.comparing import assert_same_rows, get_sorted_column


def apply_listing_filters(frames, listings, keywords=(), **options):
    entries = frames.entries(
        make_search_entry(keywords=list(keywords)), make_search_entry(item_id=2)
    )
    return filters.filter_listings(frames.raw(*listings), entries, **options)


def test_condition_filter_requires_exact_match_on_new(frames):
    listings = [
        raw(listing_id=str(condition), item_condition=condition)
        for condition in ("new", "used", "New", "new ", None)
    ]
    assert get_sorted_column(apply_listing_filters(frames, listings), "listing_id") == [
        "new"
    ]


def test_installments_filter_drops_zero_rates_and_keeps_nulls(frames):
    listings = [
        raw(listing_id=str(rate), installments_rate=rate) for rate in (None, 0.0, 5.0)
    ]
    assert get_sorted_column(apply_listing_filters(frames, listings), "listing_id") == [
        "5.0",
        "None",
    ]


def test_free_shipping_filter_drops_only_prices_strictly_below_limit(frames):
    listings = [
        raw(price=price, shipping_free=True) for price in (7999.99, 8000.0, None)
    ]
    listings.append(raw(item_id=2, price=10.0, shipping_free=None))
    assert get_sorted_column(apply_listing_filters(frames, listings), "price") == [
        None,
        10.0,
        8000.0,
    ]
    assert get_sorted_column(
        apply_listing_filters(frames, listings, free_shipping_limit=9000), "price"
    ) == [None, 10.0]


def test_keywords_are_matched_as_regexes_without_normalization(frames):
    expected_titles = [None, "Cámara X", "Paraguas", "SET x", "a+b", "kit (x2"]
    listings = [
        raw(title=title)
        for title in [*expected_titles, "PAR de pavas", "CAMARA", "aab"]
    ]
    assert (
        get_sorted_column(
            apply_listing_filters(
                frames, listings, ["par ", "camara", "SET", "a+b", "(x2", None]
            ),
            "title",
        )
        == expected_titles
    )


def test_keyword_pairs_exclude_union_of_individual_matches(frames):
    simple_keywords = ["dos ", "tapa|estuche", "z|", ""]
    keywords = [
        *simple_keywords,
        "^base",
        r"x ?[2-9]\b",
        r"(\w)\1",
        "(a)(b)?$",
        "(?i)KIT",
        r"\w+ú",
        "e.t",
    ]
    titles = [
        "Dos pavas",
        "estuche",
        "con base",
        "x2",
        "x2ñ",
        "x 23",
        "olla",
        "kit",
        "ñú",
        "",
    ]
    titles += ["base\n", "e\nt", "e\rt"]
    keyword_pairs = list(combinations(keywords, 2))
    entries = frames.entries(
        *(
            make_search_entry(item_id=item_id, keywords=list(pair))
            for item_id, pair in enumerate(keyword_pairs)
        )
    )
    listings = frames.raw(
        *(
            raw(item_id=item_id, title=title)
            for item_id in range(len(keyword_pairs))
            for title in titles
        )
    )
    expected = [
        (item_id, title)
        for item_id, pair in enumerate(keyword_pairs)
        for title in titles
        if not any(re.search(keyword, title.lower()) for keyword in pair)
    ]
    assert_same_rows(
        filters.filter_listings(listings, entries).select("item_id", "title"), expected
    )


def test_outlier_filter_is_single_pass_and_keeps_nulls_and_single_row_groups(
    frames, both_routes
):
    prices = [100.0] * 8 + [130.0, 9000.0, None]
    listings = [raw(price=price) for price in prices] + [
        raw(search_date=day(1), price=77777.0)
    ]
    assert get_sorted_column(apply_listing_filters(frames, listings), "price") == [
        None,
        *[100.0] * 8,
        130.0,
        77777.0,
    ]


def test_outlier_filter_keeps_price_at_exactly_two_standard_deviations(
    frames, both_routes
):
    # With three equal prices, the fourth always falls exactly on the outlier bound, regardless of the values.
    price_pairs = [(1000.1 + i / 7, 3000.3 + i / 3) for i in range(40)]
    listings = [
        raw(search_date=day(offset), price=price)
        for offset, (base_price, boundary_price) in enumerate(price_pairs)
        for price in (base_price, base_price, base_price, boundary_price)
    ]
    assert apply_listing_filters(frames, listings).count() == len(listings)


def test_outlier_bounds_are_computed_per_search_after_other_filters(frames):
    first_search = [raw(price=100.0)] * 9 + [
        raw(price=500.0),
        raw(price=1e9, item_condition="used"),
    ]
    same_product_search = [raw(item_id=2, price=500.0)] * 2
    counts = (
        apply_listing_filters(frames, first_search + same_product_search)
        .groupBy("item_id", "price")
        .count()
    )
    assert_same_rows(counts, [(1, 100.0, 9), (2, 500.0, 2)])


def test_removed_listing_reports_first_matching_reason(frames):
    violations = [
        {"installments_rate": 0.0},
        {"shipping_free": True},
        {"title": "combo"},
        {"item_condition": None},
    ]
    listings = [raw()] * 9 + [raw(listing_id="0", price=1.0)]
    for i, violation in enumerate(violations, start=1):
        listings.append(listings[-1] | violation | {"listing_id": str(i)})
    removed_df = filters.removed_listings(
        frames.raw(*listings), frames.entries(make_search_entry(keywords=["combo"]))
    )
    assert_same_rows(
        removed_df.select("listing_id", "reason"), zip("43210", filters.REMOVAL_REASONS)
    )


def test_filter_snapshots_matches_filter_listings(spark, odd_data, both_routes):
    listings, entries = read_tables(spark, odd_data, "raw_listings", "search_config")
    snapshots = build_snapshot_records(listings, entries, per_record=7)
    assert_same_rows(
        filters.filter_snapshots(snapshots), filters.filter_listings(listings, entries)
    )
