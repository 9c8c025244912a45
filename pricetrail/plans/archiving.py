"""Archive old date partitions to keep the listings table small."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import functions as F

from pricetrail.plans.loading import load_missing_figures
from pricetrail.plans.workspace import Workspace
from pricetrail.session import run_concurrently
from pricetrail.sources.dated_table import DatedTable

RETENTION_DAYS = 30


class ArchiveMismatchError(RuntimeError):
    """The archived rows don't match the source rows."""


def archive_old_listings(
    workspace: Workspace, load_date: date, keep_days: int = RETENTION_DAYS
) -> list[date]:
    """Archive partitions more than ``keep_days`` older than the table's latest, and return their dates.

    Their figures are loaded first, and a partition is only dropped after its copy has been read back
    and verified. An interrupted run is safe to rerun. Later loads still reject archived dates.
    """
    if keep_days < 0:
        raise ValueError("keep_days must not be negative")
    table = workspace.listings
    archive = workspace.archive
    table.finish_pending_writes()
    existing_dates = table.dates()
    expired_dates = [
        day for day in existing_dates if (existing_dates[-1] - day).days > keep_days
    ]
    if expired_dates:
        run_concurrently(
            workspace.spark,
            lambda: load_missing_figures(
                workspace, table.read(expired_dates), load_date, expired_dates
            ),
            lambda: archive.replace(
                table.read(expired_dates), expired_dates, clustered=True
            ),
        )
        source_checksums, archive_checksums = run_concurrently(
            workspace.spark,
            lambda: _compute_checksums(table, expired_dates),
            lambda: _compute_checksums(archive, expired_dates),
        )
        if source_checksums != archive_checksums:
            raise ArchiveMismatchError(
                f"the copy of {min(source_checksums ^ archive_checksums)[0]} in {archive.root.path} differs"
            )
        table.drop_dates(expired_dates)
    workspace.report("archivings", dates=expired_dates)
    return expired_dates


def _compute_checksums(table: DatedTable, dates: Sequence[date]) -> set[tuple]:
    """Return the row count and sum of row hashes per date. The sum reflects duplicates but ignores row order."""
    hash_sum = F.sum(F.xxhash64(*table.schema.names).cast("decimal(20, 0)"))
    return set(
        table.read(dates).groupBy("search_date").agg(F.count("*"), hash_sum).collect()
    )
