"""Streaming jobs over raw listings, whose snapshots may arrive out of order."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pricetrail.functions.dates import by_date, date_literal, earliest_date, latest_date
from pricetrail.functions.logic import nulls_last
from pricetrail.operators.filters import (
    FREE_SHIPPING_LIMIT,
    apply_row_filters,
    attach_entries,
)
from pricetrail.operators.listing_days import compute_daily_lows, with_previous_price
from pricetrail.schemas import (
    DATE,
    DOUBLE,
    LONG,
    TEXT,
    TIMESTAMP,
    extend_schema,
    make_struct,
)
from pricetrail.session import materialise
from pricetrail.sources.dated_table import DatedTable
from pricetrail.sources.folded_table import MergeOnReadTable
from pricetrail.streaming.job import StreamJob, TableMergeJob, format_batch_name

FILTERED_LISTINGS = make_struct(
    search_date=DATE,
    item_id=LONG,
    saved_at=TIMESTAMP,
    listing_id=TEXT,
    title=TEXT,
    price=DOUBLE,
    seller_id=TEXT,
    search_terms=TEXT,
    product_category=TEXT,
    product_name=TEXT,
)
SIGHTINGS = make_struct(
    item_id=LONG,
    listing_id=TEXT,
    first_seen=DATE,
    saved_at=TIMESTAMP,
    title=TEXT,
    price=DOUBLE,
    seller_id=TEXT,
)
LINKED_DAILY_MIN_PRICES = make_struct(
    listing_id=TEXT, search_date=DATE, price=DOUBLE, next_date=DATE
)
PRICE_TRANSITIONS = make_struct(
    listing_id=TEXT,
    search_date=DATE,
    previous_date=DATE,
    previous_price=DOUBLE,
    price=DOUBLE,
)
PRESENCE_PERIODS = make_struct(
    listing_id=TEXT,
    first_date=DATE,
    last_date=DATE,
    sightings=LONG,
    lowest_price=DOUBLE,
    highest_price=DOUBLE,
)


class RowFilters(StreamJob):
    """Join listings to their product and apply the four row-level filters. Outlier removal needs the whole day."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        entries: DataFrame,
        free_shipping_limit: float = FREE_SHIPPING_LIMIT,
    ):
        super().__init__(spark, folder)
        self.entries = entries
        self.free_shipping_limit = free_shipping_limit
        self.path = f"{folder}/listings"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        filtered = apply_row_filters(
            attach_entries(stream, self.entries), self.free_shipping_limit
        )
        parquet_writer = filtered.select(FILTERED_LISTINGS.names).writeStream.format(
            "parquet"
        )
        return parquet_writer.partitionBy("search_date").option("path", self.path)

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(FILTERED_LISTINGS)
            .parquet(self.path)
            .select(FILTERED_LISTINGS.names)
        )


class FirstSightings(TableMergeJob):
    """Keep the earliest row per search entry and offer. An earlier row that arrives late replaces the stored one.

    The state store holds each offer's earliest row, tagged with the timestamp of its batch. Repeat
    sightings, which are the vast majority, therefore never reach the table.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sightings = DatedTable(
            spark, f"{folder}/sightings", SIGHTINGS, date_column="first_seen"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # In a streaming query this is the batch timestamp, which is stable across replays.
        batch_time = F.current_timestamp()
        sort_keys = [
            F.col("search_date").alias("first_seen"),
            "saved_at",
            *nulls_last("price", "seller_id", "title"),
        ]
        return (
            stream.dropna(subset="listing_id")
            .withColumn("batch_time", batch_time)
            .groupBy("item_id", "listing_id")
            .agg(F.min(F.struct(*sort_keys, "batch_time")).alias("first"))
            .select("item_id", "listing_id", "first.*")
            .filter(F.col("batch_time") == batch_time)
            .select(SIGHTINGS.names)
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        if start_date := earliest_date(batch, "first_seen"):
            offer_keys = batch.select("item_id", "listing_id")
            self.sightings.upsert(
                batch,
                offer_keys,
                self.sightings.dates(start_date),
                once=format_batch_name(batch_id),
            )

    def read(self) -> DataFrame:
        return self.sightings.read()


class PriceChanges(TableMergeJob):
    """Track price changes between each listing's consecutive observed dates, correcting them for late data.

    ``lows`` stores each listing's daily minimum price and its next known date. However old the previous
    date is, a batch finds it among the rows whose next date is on or after the batch's earliest date.
    A batch writes only the rows it affects for its own listings.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lows = MergeOnReadTable(
            spark, f"{folder}/lows", LINKED_DAILY_MIN_PRICES, _merge_daily_min_prices
        )
        self.changes = MergeOnReadTable(
            spark,
            f"{folder}/changes",
            extend_schema(PRICE_TRANSITIONS, batch=LONG),
            _get_latest_revisions,
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        return compute_daily_lows(
            batch.filter(F.col("listing_id").isNotNull() & (F.col("price") > 0))
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        start_date, min_id, max_id = batch.agg(
            F.min("search_date"), F.min("listing_id"), F.max("listing_id")
        ).first()
        if start_date is None:
            return
        in_range = (F.col("next_date") >= date_literal(start_date)) & F.col(
            "listing_id"
        ).between(min_id, max_id)
        existing = (
            self.lows.unfolded()
            .filter(in_range)
            .join(batch, "listing_id", "left_semi")
            .drop("next_date")
        )
        combined = existing.withColumn("is_new", F.lit(False)).unionByName(
            batch.withColumn("is_new", F.lit(True))
        )
        # Both inputs have few rows per listing and date, so one shuffle by listing is safe and the window reuses it.
        daily_prices = (
            combined.repartition("listing_id")
            .groupBy("listing_id", "search_date")
            .agg(
                F.min("price").alias("price"),
                F.bool_or("is_new").alias("arrived"),
                F.bool_and("is_new").alias("is_new"),
            )
        )
        listing_window = by_date("listing_id")
        linked = with_previous_price(daily_prices).withColumns(
            {
                "next_date": F.coalesce(
                    F.lead("search_date").over(listing_window), date_literal(date.max)
                ),
                "has_new_link": F.col("arrived")
                | F.lead("is_new").over(listing_window),
                "has_new_step": F.col("arrived")
                | F.lag("arrived").over(listing_window),
                "batch": F.lit(batch_id).cast("long"),
            }
        )
        linked = materialise(linked, "linked")
        # Write a transition with an unchanged price only if it may need to retract an earlier change.
        self.changes.add(
            linked.filter(
                F.col("has_new_step") & (_is_price_change() | ~F.col("is_new"))
            ),
            batch_id,
        )
        self.lows.add(linked.filter("has_new_link"), batch_id)

    def read(self) -> DataFrame:
        ratio = F.col("price") / F.col("previous_price")
        return (
            self.changes.read()
            .filter(_is_price_change())
            .select(*PRICE_TRANSITIONS.names, ratio.alias("price_ratio"))
        )


class ListingPresence(TableMergeJob):
    """Track the periods during which each offer is listed. A late sighting can merge two periods into one.

    A batch appends its own periods without reading existing ones. They are merged on read or compaction.
    """

    MAX_GAP_DAYS = 3

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.periods = MergeOnReadTable(
            spark, f"{folder}/periods", PRESENCE_PERIODS, self._joined
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        """Aggregate to one-day periods. Rows with a null listing id are kept, as they count towards the latest date."""
        date_bounds = (
            F.col("search_date").alias(name) for name in ("first_date", "last_date")
        )
        return batch.groupBy("listing_id", *date_bounds).agg(
            F.count("*").alias("sightings"),
            F.min("price").alias("lowest_price"),
            F.max("price").alias("highest_price"),
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.periods.add(batch, batch_id)

    def read(self) -> DataFrame:
        max_date = date_literal(latest_date(self.periods.unfolded(), "last_date"))
        periods = self.periods.read().dropna(subset="listing_id")
        return periods.withColumn(
            "is_open", F.datediff(max_date, "last_date") <= self.MAX_GAP_DAYS
        )

    def _joined(self, periods: DataFrame) -> DataFrame:
        listing_window = Window.partitionBy("listing_id").orderBy("first_date")
        max_previous_end = F.max("last_date").over(
            listing_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            periods.withColumn("gap", F.datediff("first_date", max_previous_end))
            .withColumn(
                "period",
                F.count_if(F.col("gap") > self.MAX_GAP_DAYS).over(listing_window),
            )
            .groupBy("listing_id", "period")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.sum("sightings").alias("sightings"),
                F.min("lowest_price").alias("lowest_price"),
                F.max("highest_price").alias("highest_price"),
            )
        )


def _is_price_change() -> Column:
    return F.col("price") != F.col("previous_price")


def _merge_daily_min_prices(lows: DataFrame) -> DataFrame:
    """Merge to one row per listing and date, sorted so scans can skip old next dates and unrelated listings."""
    min_aggs = (F.min(name).alias(name) for name in ("price", "next_date"))
    return (
        lows.groupBy("listing_id", "search_date")
        .agg(*min_aggs)
        .sortWithinPartitions("next_date", "listing_id")
    )


def _get_latest_revisions(steps: DataFrame) -> DataFrame:
    latest = F.max(F.struct("batch", "previous_date", "previous_price", "price")).alias(
        "latest"
    )
    return (
        steps.groupBy("listing_id", "search_date")
        .agg(latest)
        .select("listing_id", "search_date", "latest.*")
    )
