"""Detect offers that a search missed, based on what other searches returned on the same day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.text import distinct_words, fold_case_and_accents
from pricetrail.operators.groups import join_totals
from pricetrail.session import materialise


def missed_offers(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the days on which an offer's title contained all of an entry's search terms but the search missed it.

    Matching ignores case and accents. Among the matching rows on those days, ``found_by`` is the smallest
    entry id and ``lowest_price`` the minimum price. ``ever_found`` considers all of the entry's dates.
    """
    offers = listings.dropna(subset="listing_id")
    daily_offers = offers.groupBy("title", "listing_id", "search_date").agg(
        F.min("item_id").alias("found_by"), F.min("price").alias("price")
    )
    found_dates = offers.groupBy("item_id", "listing_id").agg(
        F.collect_set("search_date").alias("found_on")
    )
    return (
        daily_offers.join(_match_titles_to_entries(offers, entries), "title")
        .join(found_dates, ["item_id", "listing_id"], "left")
        .filter(
            F.col("found_on").isNull()
            | ~F.array_contains("found_on", F.col("search_date"))
        )
        .groupBy("item_id", "listing_id")
        .agg(
            F.size(F.collect_set("search_date")).cast("long").alias("missed_days"),
            F.max("search_date").alias("last_missed"),
            F.min("found_by").alias("found_by"),
            F.min("price").alias("lowest_price"),
            F.bool_or(F.col("found_on").isNotNull()).alias("ever_found"),
        )
    )


def _match_titles_to_entries(offers: DataFrame, entries: DataFrame) -> DataFrame:
    """Pair each distinct ``title`` with every ``item_id`` whose search terms all appear in it.

    Only an entry's rarest word is used as the join key, which avoids a many-to-many join explosion
    on common words.
    """
    titles = materialise(
        offers.select("title")
        .distinct()
        .withColumn("words", _normalized_words("title")),
        "titles",
    )
    title_words = titles.withColumn("word", F.explode("words"))
    entry_words = entries.select(
        "item_id", _normalized_words("search_terms").alias("wanted")
    ).withColumn("word", F.explode("wanted"))
    word_frequencies = join_totals(
        entry_words, title_words.groupBy("word").count(), ["word"], "left"
    )
    rarest_words = word_frequencies.groupBy("item_id", "wanted").agg(
        F.min(F.struct("count", "word"))["word"].alias("word")
    )
    candidates = title_words.join(materialise(rarest_words, "entry-words"), "word")
    matches = candidates.filter(F.size(F.array_except("wanted", "words")) == 0)
    return materialise(matches.select("title", "item_id"), "fits")


def _normalized_words(text_col: str) -> Column:
    return distinct_words(fold_case_and_accents(F.col(text_col)))
