"""Tests that group medians, totals and row numbers are correct for both regular and oversized groups."""

from collections import defaultdict
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from pricetrail.operators import groups, medians
from tests.comparing import assert_same_rows, get_sorted_column


def make_sample_groups():
    rng = Random(5)
    return {
        "odd count": [rng.gauss(0, 100) for _ in range(301)],
        "even count": [rng.lognormvariate(9, 2) for _ in range(300)],
        "all equal": [4.5] * 50,
        "two far halves": [1.0] * 20 + [1e12] * 20,
        "crowded middle": [1 + i * 1e-12 for i in range(100)] + [-1e15, 1e15],
        "around zero": [-1e-9, -1e-300, -0.0, 0.0, 1e-300, 2e-300, 1e-9, 5.0],
        "with nulls": [None, 3.0, None, 1.0, 2.0, 8.0],
        "only nulls": [None] * 5,
        "alone": [7.0],
    }


def compute_reference_median(values):
    non_null_values = [value for value in values if value is not None]
    return median(non_null_values) if non_null_values else None


@pytest.fixture
def rows(frames):
    pairs = [
        (key, value) for key, values in make_sample_groups().items() for value in values
    ]
    return frames.tuples("key string, value double", pairs).repartition(3)


def test_median_per_group(rows, both_routes):
    actual = medians.aggregate_with_median(
        rows, ["key"], "value", "median", F.count("*").alias("size")
    )
    expected = [
        (key, compute_reference_median(values), len(values))
        for key, values in make_sample_groups().items()
    ]
    assert_same_rows(actual.select("key", "median", "size"), expected, tolerance=1e-15)


def test_weighted_median_matches_median_of_repeated_rows(rows, both_routes):
    value_counts = rows.groupBy("key", "value").agg(F.count("*").alias("copies"))
    actual = medians.aggregate_with_median(
        value_counts, ["key"], "value", "median", weight="copies"
    )
    assert_same_rows(
        actual,
        [
            (key, compute_reference_median(values))
            for key, values in make_sample_groups().items()
        ],
        tolerance=1e-15,
    )


def test_group_median_is_added_to_every_row(rows, both_routes):
    actual = medians.with_group_median(
        rows, ["key"], "value", "median", size=F.count("*")
    )
    expected = [
        (key, value, compute_reference_median(values), len(values))
        for key, values in make_sample_groups().items()
        for value in values
    ]
    assert_same_rows(actual.select("key", "value", "median", "size"), expected)


def test_group_totals_are_added_to_every_row(rows, both_routes):
    actual = groups.with_group_totals(
        rows,
        ["key"],
        groups.build_oversized_predicate(rows, ["key"]),
        size=F.count("*"),
    )
    expected = [
        (key, len(values))
        for key, values in make_sample_groups().items()
        for _ in values
    ]
    assert_same_rows(actual.select("key", "size"), expected)


def test_row_numbers_are_consecutive_even_with_ties(rows, both_routes):
    rows_by_key = defaultdict(list)
    for row in groups.number_rows(
        rows.dropna(), ["key"], ["value"], "position", "size"
    ).collect():
        rows_by_key[row.key].append((row.position, row.value, row.size))
    for key, values in make_sample_groups().items():
        sorted_values = sorted(value for value in values if value is not None)
        assert sorted(rows_by_key[key]) == [
            (position, value, len(sorted_values))
            for position, value in enumerate(sorted_values, start=1)
        ]


def test_only_groups_above_limit_are_oversized(rows):
    assert groups.build_oversized_predicate(rows, ["key"], limit=301) is None
    assert set(
        get_sorted_column(
            rows.filter(groups.build_oversized_predicate(rows, ["key"], limit=300)),
            "key",
        )
    ) == {"odd count"}
