"""Storage layout for job tables and the intermediate files passed between steps."""

import json
import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from pricetrail import schemas
from pricetrail.schemas import PRODUCT_KEYS, TEXT, extend_schema
from pricetrail.session import apply_job_settings, new_scratch_path
from pricetrail.sources.dated_table import DatedTable
from pricetrail.sources.files import Location
from pricetrail.sources.messages import MessageFolder
from pricetrail.sources.product_files import FilteredFiles, ProductExport
from pricetrail.sources.snapshots import snapshot_table

log = logging.getLogger(__name__)


class Workspace:
    """Table and file locations under ``root``. Each table is created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_job_settings(spark)
        self.root = Location(spark, root)
        path = self.root.path

        listing_options = {
            "schema": schemas.PRODUCTS_FILTERED,
            "sort_by": ["search_terms"],
        }
        self.archive = DatedTable(spark, f"{path}/archived_listings", **listing_options)
        self.listings = DatedTable(
            spark, f"{path}/products_filtered", archive=self.archive, **listing_options
        )
        self.figures = DatedTable(
            spark,
            f"{path}/price_analysis",
            schemas.PRICE_ANALYSIS,
            sort_by=PRODUCT_KEYS,
        )

        self.snapshots = snapshot_table(spark, f"{path}/snapshots")
        self.filtered = FilteredFiles(spark, f"{path}/filtered")
        self.product_export = ProductExport(spark, f"{path}/products")
        self.figure_batches = DatedTable(
            spark, f"{path}/figures", schemas.DAILY_FIGURES, "json", compress=True
        )
        self.alerts = DatedTable(
            spark,
            f"{path}/alerts",
            schemas.ALERTS,
            "json",
            sort_by=["rule_id", *PRODUCT_KEYS],
            compress=True,
        )
        self.messages = MessageFolder(spark, f"{path}/messages")

        quarantine_schema = extend_schema(schemas.STAGED_LISTINGS, reason=TEXT)
        removed_schema = extend_schema(
            schemas.drop_fields(schemas.RAW_LISTINGS, "saved_at"), reason=TEXT
        )
        self.unreadable_pages = DatedTable(
            spark, f"{path}/unreadable_pages", schemas.SEARCH_PAGES
        )
        self.removed_listings = DatedTable(
            spark, f"{path}/removed_listings", removed_schema
        )
        self.quarantine = DatedTable(spark, f"{path}/quarantine", quarantine_schema)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Workspace":
        """Create an empty workspace in the cluster's shared directory."""
        return cls(spark, new_scratch_path(spark, label))

    def report_rows(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new JSON Lines report and return its path. Earlier reports are preserved."""
        path = self._new_report(name).path
        df.write.json(path)
        return path

    def report(self, name: str, **metadata: object) -> None:
        """Log run metadata and save it as a new report."""
        payload = json.dumps(metadata, default=str)
        log.info("%s: %s", name, payload)
        (self._new_report(name) / "report.json").write_text(payload + "\n")

    def _new_report(self, name: str) -> Location:
        return (
            self.root
            / "reports"
            / name
            / f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
