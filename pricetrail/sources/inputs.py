"""Batch and streaming readers for the input tables in a data folder, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricetrail import schemas
from pricetrail.sources.files import Location

TABLES = {
    "search_config": schemas.SEARCH_CONFIG,
    "alert_config": schemas.ALERT_CONFIG,
    "search_pages": schemas.SEARCH_PAGES,
    "raw_listings": schemas.RAW_LISTINGS,
    "staged_listings": schemas.STAGED_LISTINGS,
    "products_filtered": schemas.PRODUCTS_FILTERED,
    "price_analysis": schemas.PRICE_ANALYSIS,
    "listing_reviews": schemas.LISTING_REVIEWS,
    "match_reviews": schemas.MATCH_REVIEWS,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a folder."""
    return read_files(spark, f"{data_dir}/{table_name}.parquet", TABLES[table_name])


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read ``path`` without schema inference, failing on records that don't match ``schema``."""
    reader = spark.read.format(file_format).schema(schema)
    return reader.load(path, mode="FAILFAST").select(schema.names)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` as a file stream."""
    return stream_files(spark, f"{data_dir}/{table_name}.parquet", TABLES[table_name])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at ``path``, regardless of their age on arrival."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path).select(schema.names)
