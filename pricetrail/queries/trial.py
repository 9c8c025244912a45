"""Scratch workspaces for trial runs on copies of the warehouse tables."""

from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from pricetrail.plans.daily import Retry
from pricetrail.plans.workspace import Workspace
from pricetrail.queries.tables import open_table
from pricetrail.session import run_concurrently

# Trial runs use a fixed load date for new rows so that results are reproducible.
LOAD_DATE = date(2024, 7, 1)

# Trial runs are interactive, so failed steps are retried immediately.
RETRY = Retry(delay_seconds=0)


def create_seeded_workspace(
    spark: SparkSession, data_dir: str, *names: str
) -> Workspace:
    """Create a workspace seeded with copies of the named warehouse tables from ``data_dir``."""
    workspace = Workspace.scratch(spark, "trial")
    tables = {
        "products_filtered": workspace.listings,
        "price_analysis": workspace.figures,
    }
    run_concurrently(
        spark,
        *(
            partial(tables[name].append, open_table(spark, data_dir, name))
            for name in names
        )
    )
    return workspace
