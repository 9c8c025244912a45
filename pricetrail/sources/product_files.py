"""Filtered listings as JSON Lines, partitioned so that a single product and date can be read on its own."""

import math
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.dates import on_dates
from pricetrail.functions.text import safe_folder_name
from pricetrail.operators.groups import build_oversized_predicate
from pricetrail.schemas import (
    FILTERED_LISTINGS,
    LOADABLE_LISTINGS,
    PRODUCT_KEYS,
    PRODUCT_DAY_KEYS,
    TEXT,
    extend_schema,
)
from pricetrail.sources.dated_table import DatedTable
from pricetrail.sources.files import Location
from pricetrail.sources.small_folders import SmallFolderTable


class ProductExport:
    """An export partitioned by date, category and name, for users and tools that read individual products.

    Folder names are sanitised. The records store the original values, so every name round-trips exactly.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = extend_schema(LOADABLE_LISTINGS, category=TEXT, name=TEXT)
        self.table = SmallFolderTable(
            spark, path, schema, subfolders=["category", "name"]
        )

    def write(
        self,
        listings: DataFrame,
        dates: Iterable[date] = (),
        skewed_dates: Sequence[date] | None = None,
    ) -> None:
        """Overwrite the partitions for the listings' dates and for ``dates``.

        Only ``skewed_dates`` (all dates by default) are scanned for oversized products.
        """
        repartitioned = _repartition_by_product(
            listings.select(LOADABLE_LISTINGS.names), skewed_dates
        )
        partition_columns = {
            "category": safe_folder_name(F.col("product_category")),
            "name": safe_folder_name(F.col("product_name")),
        }
        self.table.replace(
            repartitioned.withColumns(partition_columns), dates, clustered=True
        )

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        return self.table.read(dates).select(LOADABLE_LISTINGS.names)

    def read_product(
        self, day: date, category: str | None, name: str | None
    ) -> DataFrame:
        partition_values = _evaluate_constants(
            self.table.spark,
            safe_folder_name(_string_literal(category)),
            safe_folder_name(_string_literal(name)),
        )
        folders = [
            folder / "category={}/name={}".format(*partition_values)
            for folder in _folders_of(self.table, day)
        ]
        existing_folders = [folder for folder in folders if folder.exists()]
        return self.table.read_folders(existing_folders).select(LOADABLE_LISTINGS.names)


class FilteredFiles:
    """Intermediate files between the filter and load steps, partitioned by date, then bucketed and sorted by product.

    Partitioning by product would create millions of small files a day. With bucketing, reading one
    product still scans a single folder, whose size is bounded at about one input split.
    """

    FEWEST_BUCKETS = 4
    PRODUCTS_PER_BUCKET = 32_768

    def __init__(self, spark: SparkSession, path: str):
        schema = extend_schema(FILTERED_LISTINGS, bucket=TEXT)
        self.table = DatedTable(
            spark,
            path,
            schema,
            "json",
            subfolders=["bucket"],
            sort_by=PRODUCT_KEYS,
            compress=True,
        )

    def write(
        self, listings: DataFrame, products: int, dates: Iterable[date] = ()
    ) -> None:
        """Overwrite the listings' dates and ``dates``. The ``products`` count determines the number of buckets."""
        num_buckets = max(
            self.FEWEST_BUCKETS, math.ceil(products / self.PRODUCTS_PER_BUCKET)
        )
        self.table.replace(
            listings.withColumn(
                "bucket", _bucket(num_buckets, *map(F.col, PRODUCT_KEYS))
            ),
            dates,
        )

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        return self.table.read(dates).select(FILTERED_LISTINGS.names)

    def read_product(
        self, day: date, category: str | None, name: str | None
    ) -> DataFrame:
        folders = []
        for folder in _folders_of(self.table, day):
            bucket_names = folder.names()
            num_buckets = int(bucket_names[0].rsplit("-of-", 1)[1])
            (bucket,) = _evaluate_constants(
                self.table.spark,
                _bucket(num_buckets, _string_literal(category), _string_literal(name)),
            )
            folders += [
                folder / bucket_name
                for bucket_name in bucket_names
                if bucket_name == f"bucket={bucket}"
            ]
        matches_product = F.col("product_category").eqNullSafe(category) & F.col(
            "product_name"
        ).eqNullSafe(name)
        return (
            self.table.read_folders(folders)
            .filter(matches_product)
            .select(FILTERED_LISTINGS.names)
        )


def _folders_of(table: DatedTable, day: date) -> list[Location]:
    return [
        folder
        for partition_date, folder in table.live_folders()
        if partition_date == day
    ]


def _repartition_by_product(
    listings: DataFrame, skewed_dates: Sequence[date] | None
) -> DataFrame:
    """Distribute products evenly across partitions, leaving the rows of oversized products unshuffled.

    Write time is dominated by folder creation rather than data size, so Spark must not coalesce small partitions.
    """
    num_partitions = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_oversized = build_oversized_predicate(
        listings if skewed_dates is None else listings.filter(on_dates(skewed_dates)),
        PRODUCT_DAY_KEYS,
    )
    if is_oversized is None:
        return listings.repartition(num_partitions, *PRODUCT_DAY_KEYS)
    return (
        listings.filter(~is_oversized)
        .repartition(num_partitions, *PRODUCT_DAY_KEYS)
        .unionByName(listings.filter(is_oversized))
    )


def _bucket(num_buckets: int, category: Column, name: Column) -> Column:
    return F.concat(
        F.pmod(F.xxhash64(category, name), num_buckets).cast("string"),
        F.lit(f"-of-{num_buckets}"),
    )


def _string_literal(value: str | None) -> Column:
    return F.lit(value).cast("string")


def _evaluate_constants(spark: SparkSession, *constants: Column) -> tuple:
    return tuple(spark.range(1, numPartitions=1).select(*constants).first())
