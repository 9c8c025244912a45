"""Calendar helpers. All of them work on dates, so none depends on the session's time zone."""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Larger than any period length in days that fits in a 32-bit integer.
_PERIOD_STRIDE = 2**32


def date_literal(day: date | None) -> Column:
    return F.lit(day and day.isoformat()).cast("date")


def date_array(dates: Iterable[date]) -> Column:
    return F.expr(f"array({_to_sql_date_list(dates)})").cast("array<date>")


def value_on_date(values: Mapping[date, int], day: Column) -> Column:
    """Look up ``day`` in ``values``, returning null if it is missing."""
    return F.map_from_arrays(
        date_array(values), F.lit(list(values.values())).cast("array<long>")
    )[day]


def shift_date(day: date, days: int) -> date:
    """Add ``days`` to ``day``, clamping the result to the supported date range."""
    return day + timedelta(
        days=max((date.min - day).days, min(days, (date.max - day).days))
    )


def on_dates(dates: Iterable[date]) -> Column:
    dates_sql = _to_sql_date_list(dates)
    return F.expr(f"search_date IN ({dates_sql})") if dates_sql else F.lit(False)


def within_dates(
    start: date | None, end: date | None, column: str = "search_date"
) -> Column:
    """Check whether the date is between ``start`` and ``end`` inclusive; ``None`` means unbounded."""
    condition = F.lit(True)
    if start is not None:
        condition &= F.col(column) >= date_literal(start)
    if end is not None:
        condition &= F.col(column) <= date_literal(end)
    return condition


def week_start(column: str = "search_date") -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(column, "week").alias("week_start")


def distinct_dates(df: DataFrame, column: str = "search_date") -> list[date]:
    """Return the distinct dates in ``df`` in ascending order. Safe to collect: at most one row per day."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def earliest_date(df: DataFrame, column: str = "search_date") -> date | None:
    return df.agg(F.min(column)).first()[0]


def latest_date(df: DataFrame, column: str = "search_date") -> date | None:
    return df.agg(F.max(column)).first()[0]


def by_date(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date. Assumes one row per key and date."""
    return Window.partitionBy(*keys).orderBy("search_date")


def calendar_window(keys: Iterable[str], start: int, end: int) -> WindowSpec:
    """Return a per-key range window from ``start`` through ``end`` days relative to the current row's date."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("search_date"))
        .rangeBetween(start, end)
    )


def period_window(
    keys: Iterable[str], period_col: str, include_today: bool
) -> WindowSpec:
    """Like `calendar_window`, but with the lookback in days taken from the column ``period_col``.

    Spark supports only constant frame bounds. Encoding a date as (whole periods, remaining days)
    with a fixed stride per period preserves date order and puts "one period earlier" exactly one
    stride away, so a single frame works for every period.
    """
    epoch_day = F.unix_date("search_date").cast("long")
    period_days = F.col(period_col).cast("long")
    sort_key = F.floor(epoch_day / period_days) * _PERIOD_STRIDE + F.pmod(
        epoch_day, period_days
    )
    window = Window.partitionBy(*keys, period_col).orderBy(sort_key)
    return window.rangeBetween(-_PERIOD_STRIDE, 0 if include_today else -1)


def _to_sql_date_list(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
