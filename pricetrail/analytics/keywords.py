"""Reports for maintaining exclusion keywords: hit counts for existing ones and candidates for new ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.keywords import matches, valid_keywords
from pricetrail.functions.text import LETTERS, distinct_words
from pricetrail.operators.filters import attach_entries, has_excluded_keyword, is_new
from pricetrail.operators.medians import with_group_median
from pricetrail.schemas import SEARCH_KEYS

# A price is anomalous if it falls outside these multiples of its search's median.
LOW_PRICE_RATIO = 0.5
HIGH_PRICE_RATIO = 1.5


def keyword_hits(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Count total and exclusive matches among new-condition listings, per entry and keyword.

    A keyword with no hits is unused; one with no exclusive hits is redundant. Titles repeat across
    days, so they are deduplicated before matching.
    """
    titles = listings.filter(is_new()).groupBy("item_id", "title")
    titles = titles.agg(
        F.count("*").alias("rows"), F.max("search_date").alias("last_date")
    )
    validated_entries = entries.select(
        "item_id", "keywords", valid_keywords(F.col("keywords")).alias("valid")
    )
    hits = (
        titles.withColumn("title", F.lower("title"))
        .join(validated_entries, "item_id")
        .withColumn(
            "hits", F.filter("valid", lambda keyword: matches(F.col("title"), keyword))
        )
        # A plain explode would add a filter on the array size, which re-evaluates the match for every title.
        .withColumn("keyword", F.explode_outer("hits"))
        .groupBy("item_id", "keyword")
        .agg(
            F.sum("rows").alias("hit_rows"),
            F.sum(F.when(F.size("hits") == 1, F.col("rows"))).alias("sole_rows"),
            F.max("last_date").alias("last_hit"),
        )
    )
    keywords = validated_entries.withColumn(
        "keyword", F.explode(F.array_distinct(F.array_compact("keywords")))
    ).select(
        "item_id",
        "keyword",
        F.array_contains("valid", F.col("keyword")).alias("valid_pattern"),
    )
    return keywords.join(hits, ["item_id", "keyword"], "left").fillna(
        0, ["hit_rows", "sole_rows"]
    )


def keyword_candidates(
    listings: DataFrame,
    entries: DataFrame,
    top_n: int = 5,
    min_anomaly_count: int = 5,
    min_anomaly_rate: float = 0.8,
) -> DataFrame:
    """Return the title words that best identify anomalously priced listings missed by each entry's keywords."""
    offers = listings.filter(
        is_new() & F.col("title").isNotNull() & (F.col("price") > 0)
    )
    filtered_offers = (
        attach_entries(offers, entries)
        .filter(~has_excluded_keyword())
        .select(*SEARCH_KEYS, "title", "price")
    )
    price = F.col("price")
    median = F.col("median")
    anomaly_count = F.col("odd_rows")
    is_anomalous = (price > HIGH_PRICE_RATIO * median) | (
        price < LOW_PRICE_RATIO * median
    )
    rank_window = Window.partitionBy("item_id").orderBy(anomaly_count.desc(), "word")
    return (
        with_group_median(filtered_offers, SEARCH_KEYS, "price", "median", listings)
        .groupBy("item_id", "title")
        .agg(F.count("*").alias("rows"), F.count_if(is_anomalous).alias("odd_rows"))
        .withColumn("word", F.explode(distinct_words(F.col("title"), LETTERS)))
        .groupBy("item_id", "word")
        .agg(F.sum("rows").alias("word_rows"), F.sum(anomaly_count).alias("odd_rows"))
        .filter(
            (anomaly_count >= min_anomaly_count)
            & (anomaly_count / F.col("word_rows") >= min_anomaly_rate)
        )
        .select(
            "item_id",
            F.row_number().over(rank_window).alias("word_rank"),
            "word",
            "word_rows",
            anomaly_count,
        )
        .filter(F.col("word_rank") <= top_n)
    )
