"""Spark session settings, shared storage for intermediate results, and job execution helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.sources.files import Location, staged_writer

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition even if an aggregation on the same key follows the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listings compress so well that a partition of this size already holds a million rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Base broadcast decisions on a table's in-memory size rather than its size on disk.
    "spark.sql.sources.fileCompressionFactor": "5",
    # Streaming state has one record per offer, which is too large for the executor heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark's defaults target a cluster. In local mode, small tasks balance the load across the few cores.
LOCAL_MODE_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8MB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8MB",
    # Listing partitions on the driver is faster than launching a partition discovery job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)


def create_session(
    app_name: str = "pricetrail", master: str | None = None, **settings: str
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Capturing the Python call site of every column expression takes longer than running a small job.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A daily run generates more classes than the default cache holds, which would force recompilation.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName(app_name).config(map=defaults | settings)
    if master:
        builder = builder.master(master)
    return apply_job_settings(builder.getOrCreate())


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Apply the default tuning settings without overriding any that the user has set.

    These settings do not affect results. No job forces a broadcast: Spark broadcasts a join side whose
    measured size is below the threshold, and otherwise splits the skewed partitions of the shuffle join.
    """
    settings = JOB_SETTINGS | (LOCAL_MODE_SETTINGS if is_local_mode(spark) else {})
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricetrail-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, grouped by application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/pricetrail-{app_id}/{label}-{uuid.uuid4().hex}"


def materialise(
    rows: DataFrame, label: str = "step", read_session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, using ``read_session`` if given.

    The copy survives executor loss and truncates the lineage. Unlike a checkpointed RDD, it is
    columnar and has accurate size statistics, which Spark uses to choose join strategies.
    """
    spark = read_session or rows.sparkSession
    return _write_and_read_back(rows, new_scratch_path(spark, label), spark)


def make_iteration_materialiser(label: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `materialise` variant for loops that deletes the previous result after each write."""
    paths: list[str] = []

    def materialise_iteration(rows: DataFrame) -> DataFrame:
        paths.append(new_scratch_path(rows.sparkSession, label))
        materialised_df = _write_and_read_back(rows, paths[-1], rows.sparkSession)
        if len(paths) > 1:
            Location(rows.sparkSession, paths.pop(0)).remove()
        return materialised_df

    return materialise_iteration


def _write_and_read_back(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    staged_writer(rows).parquet(path)
    if (temp_paths := _temporary_folders.get()) is not None:
        temp_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders that `materialise` created within this context."""
    temp_paths: list[str] = []
    reset_token = _temporary_folders.set(temp_paths)
    try:
        yield
    finally:
        _temporary_folders.reset(reset_token)
        for path in temp_paths:
            Location(spark, path).remove()


@contextmanager
def parsed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows that are expensive to read until the context exits. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions to keep the cores busy during expensive per-row work.

    Large inputs are returned unchanged, as are streams, whose partition count is only known per micro-batch.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if (
        num_cores / 2 < num_partitions <= 2 * num_cores
        and len(df.inputFiles()) <= num_cores / 2
    ):
        # Parquet is read in whole row groups, so with only a few files most partitions may be empty.
        num_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df if num_partitions > num_cores / 2 else df.repartition(num_cores)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
