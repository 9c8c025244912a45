"""Test that approximate reports meet their error bounds, even for groups far larger than the sketch size."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pricetrail.analytics import sketches
from pricetrail.queries import markets, searches
from tests.brute_force import group_by_key, filter_priced_new_listings
from tests.building import day, read_table_rows


def week(row):
    return row.search_date - timedelta(days=row.search_date.weekday())


def assert_quantile_ranks_close(row, sorted_prices):
    assert row.prices == len(sorted_prices)
    for name, quantile in sketches.QUANTILES.items():
        lower_rank = bisect_left(sorted_prices, row[name])
        upper_rank = bisect_right(sorted_prices, row[name])
        assert lower_rank < upper_rank
        assert (
            lower_rank <= (quantile + 0.01) * len(sorted_prices) + 1
            and upper_rank >= (quantile - 0.01) * len(sorted_prices) - 1
        )


@pytest.fixture
def crowd(spark):
    """Return 300,000 distinct offers for one search. One seller has the first third and another has the last 1%."""
    id_col = F.col("id")
    seller_id = (
        F.when(id_col < 100_000, "chain")
        .when(id_col >= 297_000, "late")
        .otherwise(id_col.cast("string"))
    )
    constants = {
        "item_id": 1,
        "search_date": day(0),
        "item_condition": "new",
        "product_category": "kitchen",
    }
    derived_columns = {
        "listing_id": id_col.cast("string"),
        "price": id_col.cast("double"),
        "seller_id": seller_id,
    }
    df = spark.range(300_000, numPartitions=300)
    return df.withColumns(
        derived_columns | {name: F.lit(value) for name, value in constants.items()}
    )


def test_approx_price_quantiles_within_rank_tolerance(spark, data_dir):
    valid_rows = filter_priced_new_listings(read_table_rows(data_dir, "raw_listings"))
    prices_by_key = group_by_key(
        valid_rows, lambda row: (week(row), row.item_id), lambda row: row.price
    )
    actual = searches.approx_price_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(prices_by_key)
    for row in actual:
        assert_quantile_ranks_close(row, sorted(prices_by_key[row[:2]]))


def test_approx_distinct_offers_over_trailing_week_within_tolerance(spark, data_dir):
    rows_by_category_date = group_by_key(
        read_table_rows(data_dir, "products_filtered"),
        lambda row: (row.product_category, row.search_date),
    )
    actual = markets.approx_distinct_offers(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(rows_by_category_date)
    for category, end_date, listing_rows, listings, sellers in actual:
        window_rows = [
            row
            for offset in range(7)
            for row in rows_by_category_date[
                category, end_date - timedelta(days=offset)
            ]
        ]
        assert listing_rows == len(window_rows)
        assert listings == pytest.approx(
            len({row.listing_id for row in window_rows}), rel=0.05
        )
        assert sellers == pytest.approx(
            len({row.seller_id for row in window_rows}), rel=0.05
        )


def test_approx_dominant_sellers_within_tolerance(spark, data_dir):
    valid_rows = [
        row
        for row in read_table_rows(data_dir, "raw_listings")
        if row.seller_id is not None
    ]
    week_counts = Counter(map(week, valid_rows))
    seller_counts = Counter((week(row), row.seller_id) for row in valid_rows)
    actual = searches.approx_dominant_sellers(spark, data_dir).collect()
    assert {row[:2] for row in actual} >= {
        key
        for key, row_count in seller_counts.items()
        if 100 * row_count >= week_counts[key[0]]
    }
    for row in actual:
        assert (
            row.week_rows == week_counts[row.week_start] <= 200 * seller_counts[row[:2]]
        )
        assert row.seller_rows == pytest.approx(
            seller_counts[row[:2]], abs=0.005 * row.week_rows
        )


def test_sketches_stay_within_tolerance_for_large_group(crowd):
    assert_quantile_ranks_close(
        sketches.approx_price_quantiles(crowd).first(), range(300_000)
    )
    distinct_counts = sketches.approx_distinct_offers(crowd).first()
    assert (distinct_counts.listings, distinct_counts.sellers) == pytest.approx(
        (300_000, 197_002), rel=0.05
    )
    seller_counts = {
        row.seller_id: row.seller_rows
        for row in sketches.approx_dominant_sellers(crowd).collect()
    }
    assert seller_counts == pytest.approx({"chain": 100_000, "late": 3_000}, abs=1_500)
