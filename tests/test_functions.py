"""Tests for the text, number and date column helpers."""

import math
import unicodedata
from datetime import date

from pyspark.sql import functions as F

from pricetrail.functions.dates import period_window, shift_date, week_start
from pricetrail.functions.prices import format_fixed_point
from pricetrail.functions.text import LETTERS, fold_case_and_accents, extract_words
from tests.building import day
from tests.comparing import assert_same_rows
from tests.odd_tables import TITLES


def test_fold_case_and_accents_matches_nfd_without_combining_marks(frames):
    def reference_fold(text):
        decomposed = unicodedata.normalize("NFD", text.lower())
        return "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )

    texts = [*TITLES, "ÑANDÚ", "Łódź ½ ﬁn", "Việt", "한글"]
    actual = frames.tuples("text string", [(text,) for text in [*texts, None]]).select(
        "text", fold_case_and_accents(F.col("text"))
    )
    assert_same_rows(
        actual, [(None, None), *((text, reference_fold(text)) for text in texts)]
    )


def test_extract_words_tokenizes_with_or_without_digits(spark):
    title = F.lit("Pava ELÉCTRICA 1.7l x2, pava")
    with_digits, letters_only = (
        spark.range(1)
        .select(extract_words(title), extract_words(title, LETTERS))
        .first()
    )
    assert with_digits == ["pava", "eléctrica", "1", "7l", "x2", "pava"]
    assert letters_only == ["pava", "eléctrica", "l", "x", "pava"]


def test_format_fixed_point_rounds_half_up_without_scientific_notation(frames):
    expected = {2.675: "2.68", 1.0049999999: "1.01", 1.004: "1.00", 12.0: "12.00"}
    expected |= {
        1e15: "1000000000000000.00",
        1e40: f"1{'0' * 40}.00",
        -0.001: "0.00",
        math.inf: "inf",
    }
    actual = frames.tuples("value double", [(value,) for value in expected]).select(
        "value", format_fixed_point(F.col("value"), 2)
    )
    assert_same_rows(actual, expected.items())


def test_weeks_start_on_monday(frames):
    weeks = frames.tuples(
        "search_date date", [(day(offset),) for offset in (-1, 0, 6, 7)]
    ).select(week_start())
    assert_same_rows(weeks, [(day(-7),), (day(0),), (day(0),), (day(7),)])


def test_shift_date_clamps_to_min_and_max_date():
    assert [shift_date(day(0), days) for days in (-(2**31), 3, 2**31)] == [
        date.min,
        day(3),
        date.max,
    ]


def test_period_window_supports_per_row_period_lengths(frames):
    day_offsets = [-19725, -19724, -19722, 0, 1, 2, 5, 9, 10, 40]
    periods = [1, 2, 7, 30, 2**31 - 1]
    pairs = [(period, day(offset)) for period in periods for offset in day_offsets]
    df = frames.tuples("period int, search_date date", pairs)
    counts = (
        F.count("*").over(period_window([], "period", include_today))
        for include_today in (True, False)
    )
    expected = [
        (
            period,
            day(offset),
            *(
                sum(
                    min_lag <= offset - other_offset <= period
                    for other_offset in day_offsets
                )
                for min_lag in (0, 1)
            ),
        )
        for period in periods
        for offset in day_offsets
    ]
    assert_same_rows(df.select("*", *counts), expected)
