"""A date-partitioned JSON Lines table with a very large number of small partition folders.

On a local or mounted disk, Hadoop without its native library spawns a process to set the permissions
of every file and folder it creates, which takes far longer than writing a few rows. On such disks,
tasks write the files directly. Tasks also list and read the folders, since Spark's file source would
collect the whole listing on the driver. Other file systems use the standard file source.
"""

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricetrail.functions.logic import with_pushdown_barrier
from pricetrail.schemas import drop_fields
from pricetrail.sources.dated_table import NULL_PARTITION, DatedTable
from pricetrail.sources.files import Location

_ROWS_PER_BATCH = 10_000


class SmallFolderTable(DatedTable):
    """A table with the layout and guarantees of `DatedTable`. ``subfolders`` values must be valid folder names."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        subfolders: Sequence[str],
    ):
        super().__init__(spark, path, schema, "json", subfolders=subfolders)
        self._record = drop_fields(schema, *self.folder_columns)

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read all rows, or only the given dates. Paths are repartitioned after listing each folder level."""
        paths = [folder.mounted_path() for folder in self._folders_of(dates)]
        if not paths or None in paths:
            return super().read(dates)
        num_partitions = self.spark.sparkContext.defaultParallelism
        paths_df = self.spark.range(1, numPartitions=1).select(
            F.explode(F.lit(paths)).alias("path")
        )
        for _ in self.folder_columns:
            paths_df = paths_df.mapInArrow(_list_folders, "path string").repartition(
                num_partitions, "path"
            )
        record = F.from_json(
            F.col("line").cast("string"), self._record, {"mode": "FAILFAST"}
        )
        records = paths_df.mapInArrow(
            _read_files, "path string, line binary"
        ).withColumn("record", with_pushdown_barrier(record))
        partition_values = {
            name: F.substring_index(
                F.split_part("path", F.lit("/"), F.lit(level)), "=", -1
            )
            for level, name in enumerate(
                self.folder_columns, -len(self.folder_columns) - 1
            )
        }
        partition_columns = (
            value.cast(self.schema[name].dataType).alias(name)
            for name, value in partition_values.items()
        )
        return records.select("record.*", *partition_columns).select(self.schema.names)

    def _save(self, sorted_df: DataFrame, target: Location) -> None:
        base = target.mounted_path()
        if base is None:
            super()._save(sorted_df, target)
            return
        path_segments = (
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(F.col(name).cast("string"), F.lit(NULL_PARTITION)),
            )
            for name in self.folder_columns
        )
        line = F.to_json(F.struct(*self._record.names)).cast("binary")
        lines = sorted_df.select(
            F.concat_ws("/", *path_segments).alias("folder"), line.alias("line")
        )
        lines.mapInArrow(
            partial(_write_folders, base, str(uuid.uuid4())), "files long"
        ).collect()


def _write_folders(
    base: str, job: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write lines pre-sorted by folder. Files stay hidden until all are complete; a task retry overwrites them."""
    task_context, folders = TaskContext.get(), []
    file_name = f"part-{task_context.partitionId():05}-{job}.json"
    temp_name = f".{file_name}.{task_context.taskAttemptId()}"
    rows = (
        row
        for batch in batches
        for row in zip(batch["folder"].to_pylist(), batch["line"].to_pylist())
    )
    for folder, folder_rows in groupby(rows, itemgetter(0)):
        os.makedirs(f"{base}/{folder}", exist_ok=True)
        with open(f"{base}/{folder}/{temp_name}", "xb") as file:
            file.writelines(line + b"\n" for _, line in folder_rows)
        folders.append(folder)
    for folder in folders:
        os.replace(f"{base}/{folder}/{temp_name}", f"{base}/{folder}/{file_name}")
    yield pa.record_batch({"files": [len(folders)]})


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    folders = (path for batch in batches for path in batch["path"].to_pylist())
    return _batched(
        {"path": f"{path}/{name}"}
        for path in folders
        for name in os.listdir(path)
        if name[0] not in "._"
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_lines(path: str) -> Iterator[dict]:
        with open(path, "rb") as file:
            yield from (
                {"path": path, "line": line} for line in file if not line.isspace()
            )

    return _batched(
        row
        for batch in batches
        for path in batch["path"].to_pylist()
        for row in read_lines(path)
    )


def _batched(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)
