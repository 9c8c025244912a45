"""A table of each listing's latest state, maintained by upserting batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.logic import nulls_last
from pricetrail.schemas import DATE, DOUBLE, TEXT, make_struct
from pricetrail.sources.folded_table import MergeOnReadTable

CURRENT_LISTINGS = make_struct(
    listing_id=TEXT,
    first_seen=DATE,
    last_seen=DATE,
    title=TEXT,
    price=DOUBLE,
    seller_id=TEXT,
    lowest_price=DOUBLE,
    highest_price=DOUBLE,
)


class CurrentListings:
    """A table with one row per listing. A merge writes the states of the batch's listings and reads no others.

    Every column is a min or max aggregate, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeOnReadTable(spark, path, CURRENT_LISTINGS, _merge_states)

    def merge(self, batch: DataFrame) -> None:
        """Upsert the batch's listings, dropping rows with no id or price."""
        self.table.add(_as_states(batch.dropna(subset=["listing_id", "price"])))

    def merge_batches(self, batches: DataFrame) -> None:
        """Merge staged batches one at a time, in ascending ``batch_id`` order."""
        for row in (
            batches.select("batch_id").distinct().orderBy("batch_id").toLocalIterator()
        ):
            self.merge(batches.filter(F.col("batch_id") == row.batch_id))

    def read(self) -> DataFrame:
        return self.table.read()


def _as_states(listings: DataFrame) -> DataFrame:
    search_date = F.col("search_date")
    price = F.col("price")
    min_max_columns = {
        "first_seen": search_date,
        "last_seen": search_date,
        "lowest_price": price,
        "highest_price": price,
    }
    return listings.withColumns(min_max_columns).select(CURRENT_LISTINGS.names)


def _merge_states(states: DataFrame) -> DataFrame:
    """Reduce to one state per listing, taking its attributes from the cheapest row on its latest date."""
    latest_record = F.min(
        F.struct(-F.unix_date("last_seen"), "price", *nulls_last("seller_id", "title"))
    )
    return states.groupBy("listing_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *(latest_record[name].alias(name) for name in ("title", "price", "seller_id")),
        F.min("lowest_price").alias("lowest_price"),
        F.max("highest_price").alias("highest_price"),
    )
