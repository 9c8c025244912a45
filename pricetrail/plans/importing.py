"""Import historical data into a workspace. Dates that are already loaded are rejected."""

from pyspark.sql import DataFrame

from pricetrail.functions.dates import distinct_dates
from pricetrail.operators.validation import TableDefinitionError, get_invalid_rows
from pricetrail.plans.loading import LoadReport, load_dates
from pricetrail.plans.workspace import Workspace
from pricetrail.schemas import METRICS
from pricetrail.sources.dated_table import DatedTable
from pricetrail.sources.snapshots import read_daily_archive

# Maps the shorter column names that the listings and figures tables may use in a SQL warehouse.
WAREHOUSE_COLUMN_MAPPING = {
    "id": "listing_id",
    **{metric: f"price_{metric}" for metric in METRICS},
}


def import_table(workspace: Workspace, table: DatedTable, df: DataFrame) -> LoadReport:
    """Append historical listings or figures, preserving their load dates. Raise if any row fails validation."""
    renamed_df = df.withColumnsRenamed(WAREHOUSE_COLUMN_MAPPING)
    if (
        invalid_row := get_invalid_rows(renamed_df, table.schema)
        .select("reason")
        .first()
    ):
        raise TableDefinitionError(invalid_row.reason)
    return load_dates(workspace, table, renamed_df, distinct_dates(renamed_df))


def import_day_files(workspace: Workspace, path: str) -> LoadReport:
    """Import an archive with one JSON file per day as snapshots that a backfill can start from."""
    snapshots = read_daily_archive(workspace.spark, path)
    return load_dates(
        workspace,
        workspace.snapshots,
        snapshots,
        distinct_dates(snapshots),
        clustered=True,
    )
