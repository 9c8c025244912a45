"""Enforce first-write-wins per date: a batch containing any already loaded date is rejected entirely."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.dates import date_array, value_on_date
from pricetrail.functions.logic import null_as_false
from pricetrail.operators.validation import violates_definition, require_columns
from pricetrail.schemas import STAGED_LISTINGS


def summarise_batches(batches: DataFrame) -> DataFrame:
    """Count each batch's ``good_rows`` and ``bad_rows``, and collect the ``dates`` of its valid rows only."""
    require_columns(batches, STAGED_LISTINGS)
    is_invalid = F.col("is_bad")
    row_count = F.col("count")
    return (
        batches.groupBy(
            "batch_id", "search_date", violates_definition().alias("is_bad")
        )
        .count()
        .groupBy("batch_id")
        .agg(
            F.sum(F.when(is_invalid, 0).otherwise(row_count)).alias("good_rows"),
            F.sum(F.when(is_invalid, row_count).otherwise(0)).alias("bad_rows"),
            F.collect_set(F.when(~is_invalid, F.col("search_date"))).alias("dates"),
        )
    )


def assign_dates_to_batches(
    summaries: DataFrame, existing_dates: Collection[date]
) -> dict[date, int]:
    """Map each new date to its batch, assuming batches load by ascending id into a table with ``existing_dates``.

    A batch with the lowest id on all of its dates is assigned them, and conflicting batches are
    eliminated. Each iteration collects one row per date, regardless of the number of batches.
    """
    assignments: dict[date, int] = {}
    while True:
        pending = summaries.filter(
            ~F.arrays_overlap("dates", date_array([*existing_dates, *assignments]))
        )
        pending_by_date = pending.withColumn("day", F.explode("dates")).groupBy("day")
        first_batches = dict(
            pending_by_date.agg(F.min(F.struct("batch_id", "dates"))).collect()
        )
        for day, batch in first_batches.items():
            if all(
                first_batches[batch_date].batch_id == batch.batch_id
                for batch_date in batch.dates
            ):
                assignments[day] = batch.batch_id
        if first_batches.keys() <= assignments.keys():
            return assignments


def compute_load_decisions(
    summaries: DataFrame, existing_dates: Collection[date], assignments: dict[date, int]
) -> DataFrame:
    """Return each batch's ``decision``: accepted, refused, or empty if it has no valid rows.

    For a refused batch, ``taken_date`` is the earliest conflicting date and ``taken_by`` is the batch
    assigned that date, or null if the date was already in the table.
    """

    def has_conflict(day: Column) -> Column:
        return F.array_contains(date_array(existing_dates), day) | null_as_false(
            value_on_date(assignments, day) < F.col("batch_id")
        )

    conflict_date = F.col("taken_date")
    decision = (
        F.when(F.col("good_rows") == 0, "empty")
        .when(conflict_date.isNull(), "accepted")
        .otherwise("refused")
    )
    return summaries.withColumn(
        "taken_date", F.array_min(F.filter("dates", has_conflict))
    ).select(
        "batch_id",
        "good_rows",
        "bad_rows",
        decision.alias("decision"),
        conflict_date,
        value_on_date(assignments, conflict_date).alias("taken_by"),
    )
