"""Quality metrics for the configured searches: result counts, relevance and overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.dates import by_date, date_array, distinct_dates
from pricetrail.functions.logic import null_as_false
from pricetrail.functions.text import fold_case_and_accents
from pricetrail.operators.graph import connected_components
from pricetrail.operators.groups import join_totals
from pricetrail.schemas import PRODUCT_KEYS, SEARCH_KEYS
from pricetrail.session import materialise

# Approximate block size used to split the entries that return the same listing.
ENTRIES_PER_BLOCK = 256


def listing_counts(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Count each entry's results on every date with listings, including searches with no results."""
    counts = listings.groupBy(*SEARCH_KEYS).agg(
        F.count("*").alias("listing_rows"),
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct("seller_id").alias("sellers"),
    )
    searches = entries.select(
        F.explode(date_array(distinct_dates(listings))).alias("search_date"), "item_id"
    )
    return (
        searches.join(counts, SEARCH_KEYS, "left")
        .fillna(0, ["listing_rows", "listings", "sellers"])
        .withColumn("previous_rows", F.lag("listing_rows").over(by_date("item_id")))
        .withColumn(
            "went_empty",
            null_as_false((F.col("listing_rows") == 0) & (F.col("previous_rows") > 0)),
        )
    )


def search_term_match(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute each entry's share of rows whose title contains all search terms, ignoring case and accents."""
    terms = entries.select(
        "item_id",
        F.array_remove(
            F.split(fold_case_and_accents(F.col("search_terms")), " "), ""
        ).alias("words"),
    )
    titles = listings.groupBy("item_id", "title").agg(F.count("*").alias("rows"))
    has_all_words = F.forall("words", lambda word: F.col("title").contains(word))
    return (
        titles.withColumn("title", fold_case_and_accents(F.col("title")))
        .join(terms.filter(F.size("words") > 0), "item_id")
        .groupBy("item_id")
        .agg(
            F.sum("rows").alias("listing_rows"),
            F.sum(F.when(has_all_words, F.col("rows")).otherwise(0)).alias(
                "matching_rows"
            ),
        )
        .withColumn("match_share", F.col("matching_rows") / F.col("listing_rows"))
    )


def search_overlap(
    listings: DataFrame, entries: DataFrame, block_size: int = ENTRIES_PER_BLOCK
) -> DataFrame:
    """Return the entry pairs that share listings, with their set sizes, intersection size and Jaccard similarity."""
    entry_listings = materialise(_entry_listing_pairs(listings, entries), "found-by")
    sizes = (
        entry_listings.groupBy("item_id")
        .agg(F.count("*").alias("listings"))
        .join(entries, "item_id")
    )

    def alias_sizes(suffix: str) -> DataFrame:
        suffixed_cols = (
            F.col(name).alias(f"{name}_{suffix}")
            for name in ("listings", *PRODUCT_KEYS)
        )
        return sizes.select(F.col("item_id").alias(f"item_{suffix}"), *suffixed_cols)

    pairs = join_totals(
        join_totals(
            _count_shared_listings(entry_listings, block_size),
            alias_sizes("a"),
            ["item_a"],
        ),
        alias_sizes("b"),
        ["item_b"],
    )
    shared = F.col("shared_listings")
    same_category, same_name = (
        F.col(f"{name}_a") == F.col(f"{name}_b") for name in PRODUCT_KEYS
    )
    return pairs.select(
        "item_a",
        "item_b",
        "listings_a",
        "listings_b",
        shared,
        (shared / (F.col("listings_a") + F.col("listings_b") - shared)).alias(
            "overlap"
        ),
        null_as_false(same_category & same_name).alias("same_product"),
    )


def search_connected_components(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Assign each entry to its connected component in the graph of entries that share listings.

    Each listing adds an edge from each of its entries to the one with the smallest id, which
    yields the same components as adding an edge for every pair.
    """
    entry_listings = _entry_listing_pairs(listings, entries)
    min_entries = entry_listings.groupBy("listing_id").agg(
        F.min("item_id").alias("other"), F.count("*").alias("entries")
    )
    edges = join_totals(
        entry_listings, min_entries.filter(F.col("entries") > 1), ["listing_id"]
    )
    roots = connected_components(edges.select(F.col("item_id").alias("node"), "other"))
    members = entries.join(
        roots.withColumnRenamed("node", "item_id"), "item_id", "left"
    ).select("item_id", F.coalesce("root", "item_id").alias("group_id"), *PRODUCT_KEYS)
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.count_distinct(*PRODUCT_KEYS).alias("group_products"),
    )
    return join_totals(members, groups, ["group_id"]).select(
        "item_id", "group_id", "group_size", "group_products"
    )


def _entry_listing_pairs(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the distinct (entry, listing) pairs for the configured entries, across all dates."""
    return (
        listings.select("item_id", "listing_id")
        .dropna()
        .distinct()
        .join(entries, "item_id", "left_semi")
    )


def _count_shared_listings(entry_listings: DataFrame, block_size: int) -> DataFrame:
    """Count the shared listings for each pair of entries that has at least one.

    Listings returned by a single entry (the vast majority) are filtered out first. The rest are
    pre-aggregated by entry set, so two searches that share a million listings produce one pair
    rather than a million. To limit skew, the entries of a listing that many searches return are
    split into blocks, and the block pairs are spread across tasks.
    """
    entry_counts = (
        entry_listings.groupBy("listing_id")
        .agg(F.count("*").alias("entries"))
        .filter(F.col("entries") > 1)
    )
    blocks = (
        join_totals(entry_listings, entry_counts, ["listing_id"])
        .withColumn("blocks", F.ceil(F.col("entries") / block_size))
        .groupBy(
            "listing_id",
            "blocks",
            F.pmod(F.xxhash64("item_id"), "blocks").alias("block"),
        )
        .agg(F.sort_array(F.collect_list("item_id")).alias("items"))
    )
    target_blocks = F.explode(F.sequence("block", F.col("blocks") - 1))
    block_pairs = (
        blocks.select(
            "listing_id", target_blocks.alias("block"), F.col("items").alias("visitors")
        )
        .join(blocks, ["listing_id", "block"])
        .groupBy("visitors", "items")
        .agg(F.count("*").alias("listings"))
    )
    left_item = F.col("one")
    right_item = F.col("another")
    return (
        block_pairs.withColumn("is_own_block", F.col("visitors") == F.col("items"))
        .withColumn("one", F.explode("visitors"))
        .withColumn("another", F.explode("items"))
        .filter(~F.col("is_own_block") | (left_item < right_item))
        .groupBy(
            F.least(left_item, right_item).alias("item_a"),
            F.greatest(left_item, right_item).alias("item_b"),
        )
        .agg(F.sum("listings").alias("shared_listings"))
    )
