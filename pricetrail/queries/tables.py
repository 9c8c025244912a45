"""Helpers for built-in jobs that apply the job settings to the Spark session and read input tables."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.session import apply_job_settings
from pricetrail.sources.inputs import read_table, read_tables, stream_table


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(apply_job_settings(spark), data_dir, name)


def open_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return read_tables(apply_job_settings(spark), data_dir, *names)


def open_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(apply_job_settings(spark), data_dir, name)
