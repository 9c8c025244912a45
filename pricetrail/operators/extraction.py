"""Extract listings from raw search pages, deduplicate retries and identify missing pages."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.dates import date_array, distinct_dates, on_dates
from pricetrail.functions.logic import null_as_false
from pricetrail.functions.text import encode_spaces
from pricetrail.schemas import SEARCH_KEYS, SEARCH_PAGES
from pricetrail.session import materialise
from pricetrail.sources.pages import (
    LISTING_FIELDS,
    listing_columns,
    parse_pages,
    result_count,
)
from pricetrail.sources.snapshots import SNAPSHOT

# Results per request, and the status code of a successful response.
PAGE_LIMIT = 50
HTTP_OK = 200

PAGE_KEYS = [*SEARCH_KEYS, "page_offset"]


def parse_listings(pages: DataFrame, keep_body: Column | None = None) -> DataFrame:
    """Parse each page into an array of flattened ``listings``. By default only unreadable pages keep their body.

    The result is meant to be materialised once. Retry deduplication and truncation then read a few
    narrow columns of that table, so no body is parsed twice or shuffled.
    """

    def build_listing(result: Column, position: Column) -> Column:
        return F.struct(
            *listing_columns(result), F.col("page_offset"), position.alias("result_pos")
        )

    body = F.when(~F.col("readable") if keep_body is None else keep_body, F.col("body"))
    parsed = parse_pages(pages, LISTING_FIELDS).withColumns(
        {"body": body, "listings": F.transform("results", build_listing)}
    )
    return parsed.select(*SEARCH_PAGES.names, "readable", "primary_results", "listings")


def unreadable_pages(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.filter(~F.col("readable")).select(SEARCH_PAGES.names)


def extract_snapshots(parsed_pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Build one snapshot record per eligible page of the configured searches.

    The first page reports how many results match all search terms. If they fit on that page, the partial
    matches after them are dropped. Otherwise it and every successful follow-up page are kept in full.
    """
    latest = get_latest_fetches(
        parsed_pages, "readable", "http_status", "primary_results"
    ).filter("readable")
    first_pages = latest.filter(F.col("page_offset") == 0).select(
        *SEARCH_KEYS, F.col("primary_results").alias("expected")
    )
    expected = F.col("expected")
    is_follow_up = (
        (F.col("page_offset") > 0)
        & (F.col("http_status") == HTTP_OK)
        & (expected > PAGE_LIMIT)
    )
    eligible_pages = (
        latest.join(first_pages, SEARCH_KEYS)
        .filter((F.col("page_offset") == 0) | is_follow_up)
        .join(entries, "item_id")
        .withColumn(
            "taken",
            F.when(expected <= PAGE_LIMIT, F.greatest(expected, F.lit(0)).cast("int")),
        )
    )
    truncated_listings = F.coalesce(F.slice("listings", 1, F.col("taken")), "listings")
    return (
        parsed_pages.select("page_id", "listings")
        .join(eligible_pages, "page_id")
        .withColumn("listings", truncated_listings)
        .filter(F.size("listings") > 0)
        .select(SNAPSHOT.names)
    )


def max_listings_per_search() -> Column:
    """Aggregate parsed pages to an upper bound on listings per search: possible offsets times the largest page."""
    offset = F.col("page_offset")
    offset_count = (
        F.floor(F.max(offset) / PAGE_LIMIT) + 1 + F.count_if(offset % PAGE_LIMIT != 0)
    )
    return F.coalesce(offset_count * F.max(F.array_size("listings")), F.lit(0))


def get_latest_fetches(pages: DataFrame, *columns: str) -> DataFrame:
    """Return the ``columns`` of the latest fetch and the number of ``fetches`` per search and offset."""
    latest_fetch = F.max(F.struct("fetched_at", "page_id", *columns))
    latest = pages.groupBy(*PAGE_KEYS).agg(
        latest_fetch.alias("last"), F.count("*").alias("fetches")
    )
    return latest.select(*PAGE_KEYS, "last.*", "fetches")


def last_planned_offset(primary_results: Column) -> Column:
    """Return the last offset to request. The result count is inclusive: 51 results need two pages, 100 need three."""
    return F.when(
        primary_results > PAGE_LIMIT, primary_results - primary_results % PAGE_LIMIT
    ).otherwise(0)


def build_request_plan(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per request that a configured search needs, based on its first page."""
    first_pages = get_latest_fetches(
        parse_pages(pages.filter(F.col("page_offset") == 0)), "primary_results"
    )
    return _generate_requests(first_pages.join(entries, "item_id"))


def build_refetch_plan(
    pages: DataFrame, entries: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Return the outstanding requests: each entry's planned pages that are ``missing`` or have ``failed``.

    Covers ``run_date`` if given, otherwise every date with pages. A search with no fetched pages gets
    a request for its first page, so each day starts with one such request per entry. ``fetches`` counts
    the attempts so far.
    """
    statuses = _get_page_statuses(
        pages.filter(on_dates([run_date])) if run_date else pages
    )
    dates = [run_date] if run_date else distinct_dates(statuses)
    searches = entries.select(
        F.explode(date_array(dates)).alias("search_date"), "item_id", "search_terms"
    )
    planned_requests = _generate_requests(
        searches.join(statuses.filter(F.col("page_offset") == 0), SEARCH_KEYS, "left")
    )
    return (
        planned_requests.join(statuses.drop("primary_results"), PAGE_KEYS, "left")
        .filter(~null_as_false(F.col("good")))
        .select(
            *PAGE_KEYS,
            "page_limit",
            "encoded_terms",
            F.when(F.col("fetches").isNull(), "missing")
            .otherwise("failed")
            .alias("reason"),
            F.coalesce("fetches", F.lit(0)).alias("fetches"),
        )
    )


def extract_page_metadata(pages: DataFrame) -> DataFrame:
    """Return one row per fetch with the response's site, query and pagination metadata."""
    return parse_pages(pages).select(
        "page_id",
        *PAGE_KEYS,
        "http_status",
        "readable",
        "site_id",
        "query_text",
        F.col("total_results").try_cast("int").alias("total_results"),
        F.col("primary_results").try_cast("int").alias("primary_results"),
        result_count().alias("result_count"),
    )


def check_fetch_completeness(pages: DataFrame) -> DataFrame:
    """Count how many of each search's planned pages succeeded, failed or are missing."""
    statuses = _get_page_statuses(pages)
    first_pages = statuses.filter(F.col("page_offset") == 0).select(
        *SEARCH_KEYS, F.col("primary_results").alias("expected")
    )
    last_offset = last_planned_offset(F.col("expected"))
    is_planned = F.col("page_offset").between(0, last_offset) & (
        F.col("page_offset") % PAGE_LIMIT == 0
    )
    planned = F.col("planned_pages")
    succeeded = F.col("good_pages")
    failed = F.col("failed_pages")
    return (
        statuses.join(first_pages, SEARCH_KEYS, "left")
        .groupBy(*SEARCH_KEYS)
        .agg(
            F.sum("fetches").alias("fetches"),
            (F.floor(F.max(last_offset) / PAGE_LIMIT) + 1).alias("planned_pages"),
            F.count_if(is_planned & F.col("good")).alias("good_pages"),
            F.count_if(is_planned & ~F.col("good")).alias("failed_pages"),
            F.count_if(~is_planned).alias("unplanned_pages"),
        )
        .select(
            *SEARCH_KEYS,
            "fetches",
            planned,
            succeeded,
            failed,
            (planned - succeeded - failed).alias("missing_pages"),
            "unplanned_pages",
            (succeeded == planned).alias("is_complete"),
        )
    )


def explode_page_results(pages: DataFrame, *result_fields: str) -> DataFrame:
    """Explode readable pages into one row per ``result``, with its ``result_pos`` and ``is_primary`` flag."""
    page_columns = [name for name in pages.columns if name != "body"]
    results = parse_pages(pages, result_fields).select(
        *page_columns,
        "primary_results",
        F.posexplode("results").alias("result_pos", "result"),
    )
    return results.withColumn("is_primary", is_primary())


def is_primary() -> Column:
    """Return whether a result is among those matching all search terms, or null if its page omits that count."""
    return F.col("page_offset").cast("long") + F.col("result_pos") < F.col(
        "primary_results"
    )


def _get_page_statuses(pages: DataFrame) -> DataFrame:
    """Return each page's latest fetch, flagged ``good`` if it has status 200 and a result list (even if empty)."""
    is_successful = (
        null_as_false(F.col("http_status") == HTTP_OK) & F.col("results").isNotNull()
    )
    latest = get_latest_fetches(
        parse_pages(pages).withColumn("good", is_successful), "good", "primary_results"
    )
    return materialise(latest, "judged-pages")


def _generate_requests(searches: DataFrame) -> DataFrame:
    """Generate one request per planned offset. A result count that overflows an int offset is treated as null."""
    primary_count = F.col("primary_results").try_cast("int")
    return searches.select(
        *SEARCH_KEYS,
        F.explode(
            F.sequence(F.lit(0), last_planned_offset(primary_count), F.lit(PAGE_LIMIT))
        ).alias("page_offset"),
        F.lit(PAGE_LIMIT).alias("page_limit"),
        primary_count.alias("primary_results"),
        encode_spaces(F.col("search_terms")).alias("encoded_terms"),
    )
