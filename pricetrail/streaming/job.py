"""Base classes for streaming jobs, providing checkpointing and exactly-once batch semantics.

Late rows are never dropped, so no job sets a watermark. State is kept in the state store when it
is one small record per key, and in tables otherwise. A batch either appends to those tables or
rewrites only the date partitions it can affect.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricetrail.session import apply_job_settings, materialise, temporary_results


def format_batch_name(batch_id: int) -> str:
    return f"batch-{batch_id}"


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``folder`` and resumes from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_job_settings(spark)
        self.folder = str(folder)

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the streaming plan and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as ``"5 minutes"``. Without one, process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.writer(stream)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process the data that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.read()


class TableMergeJob(StreamJob):
    """A streaming job that merges each micro-batch into tables."""

    output_mode = "append"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""
        return stream

    def condense(self, batch: DataFrame) -> DataFrame:
        """Reduce a batch to what `merge` needs. The result is materialised, so it is computed only once."""
        return batch

    @abstractmethod
    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a reduced batch into the tables, which use ``batch_id`` to detect replays."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Use the job's session, since the stream's own session may have adaptive query execution disabled.
        with temporary_results(self.spark):
            self.merge(materialise(self.condense(batch), "batch", self.spark), batch_id)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
