"""Schemas and readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.session import apply_job_settings

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}

# Cap the Arrow batch size: Spark defaults to 10,000 rows, and the JVM and Python each hold several copies of a batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8MB"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the default Spark config for corpus jobs without overriding user settings."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    return apply_job_settings(spark)


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session and read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return (
        prepare_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )
