"""File utilities for any file system available through the session's Hadoop configuration."""

from __future__ import annotations

from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PLAIN_JSON_SETTING = "spark.pricetrail.maxPlainJsonInputBytes"
DEFAULT_PLAIN_JSON_INPUT = 64 * 2**20

# Gzip files are not splittable, so keep them small.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "50000"}

_STAGED_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Skip Hadoop's hidden checksum files, which would double the file count on a local or mounted disk.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def staged_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for a new staging folder that is only read if the whole write succeeds.

    Each task can therefore commit its files directly, leaving no renames for the job commit.
    """
    return df.write.options(**_STAGED_WRITE_OPTIONS)


def get_compression_options(df: DataFrame) -> dict[str, str]:
    """Return gzip writer options if Spark's estimated input size for ``df`` exceeds the threshold.

    JSON repeats its keys in every record and is about ten times the size of Parquet. Small outputs
    stay uncompressed so that they are easy to inspect.
    """
    threshold_bytes = int(
        df.sparkSession.conf.get(PLAIN_JSON_SETTING, str(DEFAULT_PLAIN_JSON_INPUT))
    )
    plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(plan_leaves.apply(i).stats().sizeInBytes()))
        for i in range(plan_leaves.size())
    )
    return _GZIP_OPTIONS if input_bytes > threshold_bytes else {}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


class Location:
    """A file or folder path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._base = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._below = ""
        self._files = self._base.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> Location:
        child = object.__new__(Location)
        child.spark, child.path, child._files = (
            self.spark,
            f"{self.path}/{name}",
            self._files,
        )
        child._base, child._below = self._base, f"{self._below}/{name}"
        return child

    @cached_property
    def _path(self):
        return self._base.suffix(self._below) if self._below else self._base

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def mounted_path(self) -> str | None:
        """Return the OS-level path, or None if this location is not on a local or mounted disk."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch all paths as a single string to save three JVM calls per entry.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        joined_paths = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> Location:
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self.path}")
        return self

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``. The target must not exist, but its parent must."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete this folder. Only use this on folders created by the current run."""
        self._files.delete(self._path, True)

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self, moved_to: Location | None = None) -> str:
        """Read a small UTF-8 file, falling back to ``moved_to`` in case it was renamed concurrently."""
        try:
            stream = self._files.open(self._path)
        except Py4JJavaError:
            if moved_to and moved_to.exists():
                return moved_to.read_text()
            raise
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
