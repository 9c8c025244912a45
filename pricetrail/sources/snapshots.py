"""Raw snapshots: each search's listings nested under its config entry, as date-partitioned JSON Lines.

A snapshot stores the entry's keywords and labels, so a past day can be filtered again with its
original configuration. Large searches are split across several records to bound record size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pricetrail.operators.groups import (
    count_and_find_oversized,
    number_rows,
    repartition_for_load,
)
from pricetrail.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LISTING,
    PRODUCT_KEYS,
    SEARCH_KEYS,
    SEARCH_CONFIG,
    TEXT,
    extend_schema,
    make_struct,
    drop_fields,
)
from pricetrail.session import materialise
from pricetrail.sources.dated_table import DatedTable

# A listing's position in the results is known only for snapshots built from pages.
SNAPSHOT_LISTING = extend_schema(LISTING, page_offset=INT, result_pos=INT)
SNAPSHOT = extend_schema(
    SEARCH_CONFIG, search_date=DATE, listings=ArrayType(SNAPSHOT_LISTING)
)

LISTINGS_PER_RECORD = 5_000

# File name glob and schemas of the daily archive. Listing fields follow the order of `LISTING`.
DAY_FILE_NAME = "????-??-??-raw_data.json"
DAY_FILE_LISTING = make_struct(
    id=TEXT,
    title=TEXT,
    condition=TEXT,
    price=DOUBLE,
    installments_rate=DOUBLE,
    seller_id=TEXT,
    shipping_free=BOOLEAN,
)
DAY_FILE_ENTRY = make_struct(
    search_terms=TEXT,
    keywords=ArrayType(TEXT),
    category=TEXT,
    name=TEXT,
    data=ArrayType(DAY_FILE_LISTING),
)

# Delimiter between listings in a daily file. Its quotes are unescaped, so it cannot occur inside a JSON string.
_LISTING_SEPARATOR = '}, {"id": '


def snapshot_table(spark: SparkSession, path: str) -> DatedTable:
    return DatedTable(spark, path, SNAPSHOT, "json", sort_by=["item_id"], compress=True)


def build_snapshot_records(
    listings: DataFrame, entries: DataFrame, per_record: int = LISTINGS_PER_RECORD
) -> DataFrame:
    """Nest flat listings into snapshot records, dropping those with no matching entry. Entries may be keyed by date.

    The listings are shuffled once, along with one header row per record that carries its entry. The
    output is range-partitioned by date, so the records can be written as ``clustered``.
    """
    rows = listings.select(*SEARCH_KEYS, *LISTING.names)
    chunk_keys = [*SEARCH_KEYS, "piece"]
    chunked = rows.withColumn("piece", F.lit(-1))
    row_count, is_oversized = count_and_find_oversized(rows, SEARCH_KEYS, per_record)
    if is_oversized is not None:
        # Row ids can split even duplicate rows. Materialise them so that every scan sees the same chunks.
        oversized = rows.filter(is_oversized).sortWithinPartitions(*SEARCH_KEYS)
        oversized_chunks = oversized.withColumn(
            "piece", F.expr(f"monotonically_increasing_id() div {per_record}")
        )
        chunked = chunked.filter(~is_oversized).unionByName(
            materialise(oversized_chunks, "large-searches")
        )
    listing = F.struct(
        *LISTING.names,
        *(
            F.lit(None).cast("int").alias(name)
            for name in ("page_offset", "result_pos")
        ),
    )
    entry = F.struct(*drop_fields(SEARCH_CONFIG, *SEARCH_KEYS).names)
    headers = (
        chunked.select(chunk_keys)
        .distinct()
        .join(entries, [key for key in SEARCH_KEYS if key in entries.columns])
    )
    combined = chunked.select(*chunk_keys, listing.alias("listing"))
    combined = combined.unionByName(
        headers.select(*chunk_keys, entry.alias("entry")), allowMissingColumns=True
    )
    return (
        repartition_for_load(combined, chunk_keys, row_count, by_range=True)
        .groupBy(chunk_keys)
        .agg(
            F.collect_list("listing").alias("listings"),
            F.collect_list("entry").alias("entries"),
        )
        .select(*SEARCH_KEYS, "listings", F.inline("entries"))
        .select(SNAPSHOT.names)
    )


def read_daily_archive(
    spark: SparkSession, path: str, per_record: int = LISTINGS_PER_RECORD
) -> DataFrame:
    """Read snapshot records from an archive that stores each day as one JSON array of entries with their ``data``.

    The files have no entry ids, so an entry's position is used as its id. A malformed file raises an
    error. Each file is a single line but is read in parallel: it is split between listings, and each
    fragment is bracketed into a valid array of entries, the first of which continues the previous fragment.
    """
    text = F.col("value")
    is_first = text.rlike(r"^\s*\[")
    is_last = text.rlike(r"\]\s*$")
    json_array = F.concat(
        F.when(is_first, "").otherwise('[{"data": [{"id": '),
        text,
        F.when(is_last, "").otherwise("}]}]"),
    )
    fragments = spark.read.text(
        path, lineSep=_LISTING_SEPARATOR, pathGlobFilter=DAY_FILE_NAME
    ).select(
        F.substring("_metadata.file_name", 1, 10).cast("date").alias("search_date"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.from_json(json_array, ArrayType(DAY_FILE_ENTRY), {"mode": "FAILFAST"}).alias(
            "entries"
        ),
        is_last.alias("is_last"),
    )
    fragments = materialise(
        fragments.withColumn("begun", F.greatest(F.size("entries") - 1, F.lit(0))),
        "day-files",
    )
    if (
        truncated := fragments.groupBy("search_date")
        .agg(F.bool_or("is_last").alias("ends"))
        .filter("NOT ends")
        .first()
    ):
        raise ValueError(f"the file of {truncated.search_date} is cut off")

    numbered = number_rows(
        fragments, ["search_date"], ["place"], "reached", "last_entry", weight="begun"
    )
    exploded = numbered.select("*", F.posexplode("entries").alias("index", "entry"))
    entry_position = F.col("reached") - F.col("begun") + F.col("index")
    exploded = exploded.select(
        "search_date", entry_position.alias("item_id"), "entry.*"
    )
    column_mapping = zip(
        DAY_FILE_ENTRY.names, ("search_terms", "keywords", *PRODUCT_KEYS)
    )
    entries = exploded.groupBy(*SEARCH_KEYS).agg(
        *(F.max(key).alias(name) for key, name in column_mapping)
    )
    return build_snapshot_records(
        exploded.select(*SEARCH_KEYS, F.inline("data")).toDF(
            *SEARCH_KEYS, *LISTING.names
        ),
        entries,
        per_record,
    )


def flatten_snapshots(snapshots: DataFrame) -> DataFrame:
    """Explode snapshots to one row per listing, keeping all other columns of the record."""
    return snapshots.select(
        *(name for name in snapshots.columns if name != "listings"),
        F.inline("listings"),
    )
