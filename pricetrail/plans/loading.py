"""Load data into the warehouse tables. The first write for a date wins, unless it is explicitly replaced."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.analytics.warehouse import find_inconsistent_dates
from pricetrail.functions.dates import (
    date_literal,
    distinct_dates,
    on_dates,
    value_on_date,
)
from pricetrail.operators.figures import compute_daily_figures
from pricetrail.operators.load_guard import (
    assign_dates_to_batches,
    compute_load_decisions,
    summarise_batches,
)
from pricetrail.operators.validation import get_invalid_rows, get_valid_rows
from pricetrail.plans.workspace import Workspace
from pricetrail.schemas import STAGED_LISTINGS
from pricetrail.session import run_concurrently, materialise, parsed_once
from pricetrail.sources.dated_table import DatedTable


@dataclass(frozen=True)
class LoadReport:
    """The dates that a load accepted and rejected."""

    accepted: list[date]
    refused: list[date]


def write_staged_batches(batches: DataFrame, path: str) -> None:
    """Stage batches as JSON Lines, partitioned by ``batch_id``. ``path`` must not already exist."""
    batches.select(STAGED_LISTINGS.names).hint(
        "rebalance", "batch_id"
    ).write.partitionBy("batch_id").json(path)


def read_staged_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read staged batches. The explicit schema keeps digit-only values, such as seller ids, as strings."""
    return (
        spark.read.schema(STAGED_LISTINGS)
        .json(path, mode="FAILFAST")
        .select(STAGED_LISTINGS.names)
    )


def split_new_dates(table: DatedTable, dates: Iterable[date]) -> LoadReport:
    """Apply the load guard to each date independently: accept new dates and reject those already loaded."""
    existing_dates = set(table.taken_dates())
    incoming_dates = set(dates)
    return LoadReport(
        sorted(incoming_dates - existing_dates), sorted(incoming_dates & existing_dates)
    )


def load_dates(
    workspace: Workspace,
    table: DatedTable,
    df: DataFrame,
    dates: Iterable[date],
    *,
    clustered: bool = False
) -> LoadReport:
    """Append rows for the ``dates`` not yet loaded into ``table``, and report the rest as rejected."""
    table.finish_pending_writes()
    report = split_new_dates(table, dates)
    if report.accepted:
        table.add_dates(df.filter(on_dates(report.accepted)), clustered=clustered)
    workspace.report("loads", table=table.root.path, **asdict(report))
    return report


def load_missing_figures(
    workspace: Workspace,
    listings: DataFrame,
    load_date: date,
    dates: Sequence[date] | None = None,
) -> LoadReport:
    """Compute and load figures for the listing ``dates`` that lack them. Existing dates are not recomputed."""
    dates = distinct_dates(listings) if dates is None else dates
    new_listings_df = listings.filter(
        on_dates(split_new_dates(workspace.figures, dates).accepted)
    )
    return load_dates(
        workspace,
        workspace.figures,
        with_load_date(compute_daily_figures(new_listings_df), load_date),
        dates,
    )


def load_batches(
    workspace: Workspace, batches: DataFrame, load_date: date
) -> DataFrame:
    """Load staged batches in ascending id order, rejecting a whole batch if any of its dates is already loaded.

    The decision depends only on each batch's dates, so accepted batches are written together in one
    pass and one commit. Invalid rows are quarantined. Returns and reports the decision for each batch.
    """
    workspace.listings.finish_pending_writes()
    spark = workspace.spark
    existing_dates = workspace.listings.taken_dates()
    with parsed_once(batches):
        summaries_df = materialise(summarise_batches(batches), "batches")
        batch_id_by_date = assign_dates_to_batches(summaries_df, existing_dates)
        accepted_df = get_valid_rows(batches).filter(
            F.col("batch_id").isin(set(batch_id_by_date.values()))
        )
        run_concurrently(
            spark,
            lambda: quarantine(workspace, batches),
            lambda: batch_id_by_date
            and workspace.listings.add_dates(with_load_date(accepted_df, load_date)),
        )
    decisions_df = compute_load_decisions(
        summaries_df, existing_dates, batch_id_by_date
    )
    workspace.report_rows("batch_loads", decisions_df)
    return decisions_df


def replace_dates(
    workspace: Workspace, batches: DataFrame, load_date: date
) -> dict[date, int]:
    """Overwrite each date partition that has valid staged rows with those from its latest batch.

    Returns the batch id selected for each date. Other partitions are neither read nor written.
    """
    valid_df = get_valid_rows(batches)
    latest_batch_by_date, _ = run_concurrently(
        workspace.spark,
        lambda: dict(valid_df.groupBy("search_date").agg(F.max("batch_id")).collect()),
        lambda: quarantine(workspace, batches),
    )
    if latest_batch_by_date:
        latest_df = valid_df.filter(
            F.col("batch_id")
            == value_on_date(latest_batch_by_date, F.col("search_date"))
        )
        workspace.listings.replace(with_load_date(latest_df, load_date))
    workspace.report(
        "replacements",
        batches={
            str(day): latest_batch_by_date[day] for day in sorted(latest_batch_by_date)
        },
    )
    return latest_batch_by_date


def repair_figures(
    workspace: Workspace, listings: DataFrame, load_date: date
) -> list[date]:
    """Recompute figures for the dates where they are inconsistent with the listings, and return those dates.

    Use this to refresh the figures after `replace_dates`, since a regular load would reject those dates.
    """
    dates = find_inconsistent_dates(listings, workspace.figures.read())
    if dates:
        workspace.figures.replace(
            with_load_date(
                compute_daily_figures(listings.filter(on_dates(dates))), load_date
            ),
            dates,
        )
    workspace.report("repairs", dates=dates)
    return dates


def quarantine(
    workspace: Workspace, batches: DataFrame, dates: Iterable[date] | None = None
) -> None:
    """Append invalid rows to the quarantine table. Reprocessing a batch doesn't create duplicates.

    Pass the batches' ``dates`` to avoid scanning the other quarantine partitions.
    """
    table = workspace.quarantine
    invalid_df = get_invalid_rows(batches).select(table.schema.names)
    existing_dates = (
        table.dates() if dates is None else split_new_dates(table, dates).refused
    )
    table.append(
        invalid_df.exceptAll(table.read(existing_dates))
        if existing_dates
        else invalid_df
    )


def with_load_date(df: DataFrame, load_date: date) -> DataFrame:
    """Add a ``load_date`` column recording when the rows are loaded into the warehouse."""
    return df.withColumn("load_date", date_literal(load_date))
