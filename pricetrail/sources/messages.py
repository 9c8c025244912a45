"""Write alert messages as UTF-8 text files for a downstream mailer."""

import json
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricetrail.schemas import DATE, TEXT, make_struct
from pricetrail.sources.dated_table import DatedTable
from pricetrail.sources.files import Location

MANIFEST = "_manifest.json"


class MessageFolder:
    """Alert messages partitioned by date, each with a manifest of its ``subject``, ``blocks`` count and ``parts``.

    Concatenating the part files in manifest order gives the message: the subject line, a blank line and the blocks.
    The parts are written in parallel and committed atomically with the manifest.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = DatedTable(
            spark,
            path,
            make_struct(value=TEXT, search_date=DATE),
            "text",
            sort_by=["block_no"],
        )

    def write(
        self, blocks: DataFrame, dates: Iterable[date] = (), *, in_order: bool = False
    ) -> None:
        """Overwrite the messages for the dates in ``blocks``, and remove those for any other ``dates``.

        Set ``in_order`` if the blocks come directly from a window that numbered each date in a single task.
        Otherwise they are range-partitioned, which makes Spark compute them twice.
        """
        is_first = F.col("block_no") == 1
        observation = Observation()
        headers_agg = F.collect_set(
            F.when(is_first, F.struct("search_date", "subject", "block_count"))
        )
        ordered_df = blocks.select(
            "search_date", "block_no", "block_count", "subject", "block_text"
        )
        if not in_order:
            ordered_df = ordered_df.repartitionByRange("search_date", "block_no")
        ordered_df = ordered_df.observe(
            observation, F.to_json(headers_agg).alias("heads")
        )

        def add_manifests(folders_by_date: dict[date, Location]) -> None:
            headers = json.loads(observation.get["heads"]) if folders_by_date else []
            message_folders = [
                folders_by_date[date.fromisoformat(header["search_date"])]
                for header in headers
            ]
            with ThreadPoolExecutor() as pool:
                list(pool.map(_write_manifest, message_folders, headers))

        subject_line = F.when(
            is_first, F.concat(F.lit("Subject: "), "subject", F.lit("\n\n"))
        )
        lines = ordered_df.withColumn(
            "value", F.concat_ws("", subject_line, "block_text")
        )
        self.table.replace(
            lines, dates, clustered=True, in_order=in_order, complete=add_manifests
        )

    def manifests(self) -> dict[date, dict]:
        """Return the manifest for each date that has a message."""
        return {
            day: json.loads((folder / MANIFEST).read_text())
            for day, folder in self.table.live_folders()
        }


def _write_manifest(folder: Location, head: dict) -> None:
    part_files = [name for name in folder.names() if name.startswith("part-")]
    manifest = {
        "subject": head["subject"],
        "blocks": head["block_count"],
        "parts": part_files,
    }
    (folder / MANIFEST).write_text(json.dumps(manifest) + "\n")
