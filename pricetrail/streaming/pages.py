"""Streaming jobs over incoming search pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.dates import distinct_dates
from pricetrail.functions.logic import null_as_false
from pricetrail.operators.extraction import HTTP_OK, is_primary, parse_listings
from pricetrail.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LISTING,
    LONG,
    SEARCH_PAGES,
    TEXT,
    TIMESTAMP,
    extend_schema,
    make_struct,
)
from pricetrail.session import run_concurrently
from pricetrail.sources.dated_table import DatedTable
from pricetrail.sources.pages import parse_pages, result_count
from pricetrail.streaming.job import TableMergeJob, format_batch_name

HTTP_TOO_MANY_REQUESTS = 429

PAGE_LISTINGS = make_struct(
    page_id=LONG,
    result_pos=INT,
    search_date=DATE,
    item_id=LONG,
    fetched_at=TIMESTAMP,
    is_primary=BOOLEAN,
    **{field.name: field.dataType for field in LISTING},
)

FETCH_HEALTH = make_struct(
    hour_start=TIMESTAMP,
    pages=LONG,
    failed_pages=LONG,
    throttled_pages=LONG,
    unreadable_pages=LONG,
    result_rows=LONG,
    failure_share=DOUBLE,
)


class PageListings(TableMergeJob):
    """Extract all results from usable pages, including retries. Other pages are quarantined with a reason."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.listings = DatedTable(spark, f"{folder}/listings", PAGE_LISTINGS)
        self.set_aside = DatedTable(
            spark, f"{folder}/set_aside", extend_schema(SEARCH_PAGES, reason=TEXT)
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        reason = F.when(_is_failed_page(), "failed").when(
            ~F.col("readable"), "unreadable"
        )
        return parse_listings(batch, keep_body=reason.isNotNull()).withColumn(
            "reason", reason
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        is_usable = F.col("reason").isNull()
        results = (
            batch.filter(is_usable)
            .drop("page_offset")
            .select("*", F.inline("listings"))
        )
        run_concurrently(
            self.spark,
            lambda: self.listings.append(
                results.withColumn("is_primary", is_primary()),
                once=format_batch_name(batch_id),
            ),
            lambda: self.set_aside.append(
                batch.filter(~is_usable), once=format_batch_name(batch_id)
            ),
        )

    def read(self) -> DataFrame:
        return self.listings.read()


class FetchHealth(TableMergeJob):
    """Count fetched, failed, throttled and unreadable pages per UTC hour. The state is one row per hour."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = DatedTable(
            spark,
            f"{folder}/hours",
            extend_schema(FETCH_HEALTH, utc_date=DATE),
            date_column="utc_date",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_ok = null_as_false(F.col("http_status") == HTTP_OK)
        return (
            parse_pages(stream)
            .groupBy(F.window("fetched_at", "1 hour"))
            .agg(
                F.count("*").alias("pages"),
                F.count_if(~is_ok).alias("failed_pages"),
                F.count_if(F.col("http_status") == HTTP_TOO_MANY_REQUESTS).alias(
                    "throttled_pages"
                ),
                F.count_if(is_ok & ~F.col("readable")).alias("unreadable_pages"),
                F.coalesce(F.sum(F.when(is_ok, result_count())), F.lit(0)).alias(
                    "result_rows"
                ),
            )
            .withColumn("hour_start", F.col("window.start"))
            .withColumn(
                "failure_share",
                (F.col("failed_pages") + F.col("unreadable_pages")) / F.col("pages"),
            )
            .select(FETCH_HEALTH.names)
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        days_since_epoch = F.floor(F.unix_seconds("hour_start") / (24 * 60 * 60)).cast(
            "int"
        )
        hourly_stats = batch.withColumn(
            "utc_date", F.date_from_unix_date(days_since_epoch)
        )
        self.hours.upsert(
            hourly_stats,
            hourly_stats.select("hour_start"),
            distinct_dates(hourly_stats, "utc_date"),
            once=format_batch_name(batch_id),
        )

    def read(self) -> DataFrame:
        return self.hours.read().select(FETCH_HEALTH.names)


def _is_failed_page() -> Column:
    """Match follow-up pages without an HTTP 200 status. First pages are read regardless of status."""
    return (F.col("page_offset") != 0) & ~null_as_false(F.col("http_status") == HTTP_OK)
