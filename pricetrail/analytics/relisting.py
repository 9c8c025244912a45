"""Detect offers that a seller withdrew and relisted under a new id with a near-duplicate title.

This is an exact set-similarity join that avoids comparing all pairs of a seller's offers. With
words sorted by ascending frequency, similar titles must have overlapping prefixes (the prefix and
positional filters of Xiao et al., 2008). Withdrawn offers are blocked by prefix signature, and a
new offer probes only the blocks that can contain a match. Similarity is computed on full titles.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.text import distinct_words
from pricetrail.operators.groups import join_totals
from pricetrail.schemas import PRODUCT_KEYS
from pricetrail.session import materialise

# Minimum Jaccard similarity of the titles, and maximum days from an offer's end to its successor's start.
MIN_SIMILARITY = Fraction(7, 10)
MAX_GAP_DAYS = 3

# Titles of up to this many words are indexed by word pairs, which are far more selective.
# Longer titles have enough rare words to be indexed by single words.
_SHORT_TITLE_WORDS = 24
_OFFERS_PER_SLICE = 1024

_PRODUCT_SELLER_KEY = [*PRODUCT_KEYS, "seller_id"]
_OFFER_KEY = [*_PRODUCT_SELLER_KEY, "listing_id"]
_BLOCKING_KEY = [*_PRODUCT_SELLER_KEY, "last_date", "signature"]
_SUB_BLOCK_KEY = [*_BLOCKING_KEY, "old_size", "old_reach"]


def relisted_offers(listings: DataFrame) -> DataFrame:
    """Return one row per relisted offer, with one of its predecessors for the same product and seller.

    Each new offer is first compared with one sample per block, which resolves large clusters of
    near-duplicates. Only offers that remain unmatched are compared with the rest of their blocks.
    """
    offers = materialise(
        _with_words_rarest_first(_candidate_offers(listings)), "ranked-offers"
    )
    signatures = offers.select(
        "*", F.size("words").alias("size"), F.inline(_prefix_signatures(F.col("words")))
    )
    withdrawn = signatures.filter("may_precede AND is_shelved").select(
        *_BLOCKING_KEY,
        F.col("size").alias("old_size"),
        F.col("reach").alias("old_reach"),
        F.struct("listing_id", "words").alias("old"),
    )
    blocks = withdrawn.groupBy(*_SUB_BLOCK_KEY).agg(
        F.min("old").alias("old"), F.count("*").alias("offers")
    )
    blocks = materialise(
        blocks.withColumn("slices", F.ceil(F.col("offers") / _OFFERS_PER_SLICE)),
        "shelves",
    )

    # Force sort-merge joins: Spark's size estimates miss the signature fan-out, so broadcasting is unsafe.
    max_overlap = F.least("reach", "old_reach")
    candidates = (
        signatures.filter("may_follow")
        .withColumn("last_date", F.explode(_days_before("first_date")))
        .join(blocks.hint("merge"), _BLOCKING_KEY)
        .filter(_is_similar(max_overlap, F.col("size") + F.col("old_size")))
    )
    sample_matches = materialise(_best_matches(candidates), "sample-matches")

    # Salt large blocks so that no single task has to compare an entire block.
    salted = withdrawn.join(
        blocks.filter("offers > 1").drop("old", "offers").hint("merge"), _SUB_BLOCK_KEY
    )
    salted = salted.withColumn(
        "slice", F.pmod(F.xxhash64("old.listing_id"), "slices")
    ).drop("slices")
    unmatched = (
        candidates.filter("offers > 1")
        .drop("old")
        .join(sample_matches, _OFFER_KEY, "left_anti")
    )
    replicated = unmatched.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    return sample_matches.unionByName(
        _best_matches(replicated.join(salted, [*_SUB_BLOCK_KEY, "slice"]))
    )


def _candidate_offers(listings: DataFrame) -> DataFrame:
    """Return offers whose dates allow them to precede or follow another of the same product and seller."""
    offers = listings.groupBy(*_OFFER_KEY).agg(
        F.min("search_date").alias("first_date"),
        F.max("search_date").alias("last_date"),
        F.min("title").alias("title"),
    )
    offers = materialise(offers, "offers")
    # Both sets stay small: they hold at most one element per calendar day.
    dates = offers.groupBy(*_PRODUCT_SELLER_KEY).agg(
        F.collect_set("first_date").alias("starts"),
        F.collect_set("last_date").alias("ends"),
    )

    def is_within_gap(start: Column, end: Column) -> Column:
        return F.datediff(start, end).between(1, MAX_GAP_DAYS)

    flags = {
        "may_precede": F.exists(
            "starts", lambda start: is_within_gap(start, F.col("last_date"))
        ),
        "may_follow": F.exists(
            "ends", lambda end: is_within_gap(F.col("first_date"), end)
        ),
    }
    flagged_offers = join_totals(offers, dates, _PRODUCT_SELLER_KEY).withColumns(flags)
    return flagged_offers.filter("may_precede OR may_follow").drop("starts", "ends")


def _with_words_rarest_first(offers: DataFrame) -> DataFrame:
    group_cols = [name for name in offers.columns if name != "title"]
    words = offers.select(
        *group_cols, F.explode(distinct_words(F.col("title"))).alias("word")
    )
    word_counts = words.groupBy(*_PRODUCT_SELLER_KEY, "word").agg(
        F.count("*").alias("uses")
    )
    ranked = F.sort_array(F.collect_list(F.struct("uses", "word")))["word"]
    return (
        join_totals(words, word_counts, [*_PRODUCT_SELLER_KEY, "word"])
        .groupBy(*group_cols)
        .agg(ranked.alias("words"))
    )


def _prefix_signatures(words: Column) -> Column:
    """Build single-word and word-pair signatures from a title's prefix.

    The prefix contains the first words shared with any similar title. ``reach`` is the upper bound
    on the overlap if the signature's words are the first shared ones. A title is indexed by one
    signature type, but probes with every type that a title of similar length could be indexed by.
    """
    size = F.size(words)
    min_overlap = F.ceil(size * MIN_SIMILARITY.numerator / MIN_SIMILARITY.denominator)
    max_unmatched = (size - min_overlap).cast("int")
    is_short = size.between(2, _SHORT_TITLE_WORDS)

    def signature(text: Column, max_overlap: Column, is_indexed: Column) -> Column:
        return F.struct(
            F.xxhash64(text).alias("signature"),
            max_overlap.alias("reach"),
            is_indexed.alias("is_shelved"),
        )

    def build_pair_signatures(word: Column, pos: Column) -> Column:
        preceding = F.slice(words, 1, pos)
        return F.transform(
            preceding,
            lambda first: signature(F.array(first, word), size - pos + 1, is_short),
        )

    singles = F.transform(
        F.slice(words, 1, max_unmatched + 1),
        lambda word, pos: signature(word, size - pos, ~is_short),
    )
    pairs = F.flatten(
        F.transform(F.slice(words, 1, max_unmatched + 2), build_pair_signatures)
    )
    needs_pairs = (size > 1) & (min_overlap <= _SHORT_TITLE_WORDS)
    needs_singles = (size == 1) | (size > float(_SHORT_TITLE_WORDS * MIN_SIMILARITY))
    return (
        F.when(~needs_pairs, singles)
        .when(~needs_singles, pairs)
        .otherwise(F.concat(singles, pairs))
    )


def _days_before(column: str) -> Column:
    return F.array(*(F.date_sub(column, days) for days in range(1, MAX_GAP_DAYS + 1)))


def _is_similar(overlap: Column, total_size: Column) -> Column:
    return (
        overlap * MIN_SIMILARITY.denominator
        >= (total_size - overlap) * MIN_SIMILARITY.numerator
    )


def _best_matches(candidates: DataFrame) -> DataFrame:
    overlap = F.size(F.array_intersect("words", "old.words"))
    total_size = F.col("size") + F.col("old_size")
    match = F.struct(
        (overlap / (total_size - overlap)).alias("similarity"), F.col("old.listing_id")
    )
    return (
        candidates.filter(_is_similar(overlap, total_size))
        .groupBy(*_OFFER_KEY, "first_date")
        .agg(F.max(match).alias("best"))
        .select(
            *_OFFER_KEY,
            "first_date",
            F.col("best.listing_id").alias("previous_listing_id"),
            "best.similarity",
        )
    )
