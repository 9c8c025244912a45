"""Discover the distinct products in a broad search and propose a narrower search entry for each.

A title word is a *name token*, such as a brand or model code, if its occurrences are concentrated in
few searches. Colours, sizes, marketing terms and bundle or accessory words occur across all searches.
A product is identified by its two rarest name tokens, so brands may share a model code, and bundles
and accessories are grouped with their product. A product whose titles mostly lack a search term is
labelled ``stray`` and needs its own search. Offers that add no name token to the search terms, or
have too little support, fall into the catch-all ``rest`` group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.logic import null_as_false
from pricetrail.functions.text import distinct_words, fold_case_and_accents
from pricetrail.operators.groups import join_totals
from pricetrail.operators.medians import with_group_median
from pricetrail.session import materialise

# Minimum distinct sellers required to accept a name token, a stray, or a product with one name token.
MIN_SELLERS = 2

# Minimum ratio of a name token's frequency within a search to its frequency in other searches.
NAME_CONCENTRATION = 3.0

# With fewer occurrences, a name token can't be distinguished from a typo.
_MIN_OCCURRENCES = 4

# Offers priced above their product's median by more than this factor are bundles; as far below, accessories.
PRICE_FACTOR = 1.6

# Matches a hyphen or space that a seller may insert into a model code such as "hg40" or "hg4000".
_MODEL_CODE_SEPARATOR = r"(?<=\p{L})-(?=\d)|(?<=(?<![\p{L}\d])\p{L}{2}) (?=\d{4,}\b)"

# Matches "x6", "6u", "lote de 6" or "6 unidades". Pack sizes correlate with products, so they would pass as name tokens.
_QUANTITY_PATTERN = r"\b(x ?\d{1,2}|\d{1,2}[xu]|(de|of|combo|pack|kit|set) \d{1,2}|\d{1,2} (unidades|units))\b"

_OFFER_KEYS = ["item_id", "listing_id"]
_PRODUCT_KEYS = ["item_id", "marker"]
_CATCH_ALL_MARKER = ""


def assign_offer_products(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the latest titled row per offer of a configured search, with its product's name tokens as ``marker``.

    The marker is null if the title adds no name token to the search terms, as for the entry's own product.
    """
    return _get_offers_with_markers(listings, entries).select(
        *_OFFER_KEYS,
        F.nullif("marker", F.lit(_CATCH_ALL_MARKER)).alias("marker"),
        "title",
    )


def discover_products(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per product for each multi-product entry; their ``offers`` sum to the entry's total.

    A proposed entry appends the product's name tokens to the search terms and can reuse the entry's keywords.
    A stray is searched for by its name tokens alone, and its category is null.
    """
    products = materialise(
        _aggregate_products(
            materialise(_get_offers_with_markers(listings, entries), "marked-offers")
        ),
        "products",
    )
    entry_totals = (
        products.groupBy("item_id")
        .agg(F.sum("offers").alias("all_offers"))
        .join(entries, "item_id")
    )
    marker = F.nullif("marker", F.lit(_CATCH_ALL_MARKER))
    is_stray = F.col("basis") == "stray"

    def build_proposed_text(column_name: str) -> Column:
        return F.when(is_stray, F.col("full_name")).otherwise(
            F.concat_ws(" ", column_name, F.col("added_name"))
        )

    return (
        join_totals(products, entry_totals, ["item_id"])
        .filter(F.col("offers") < F.col("all_offers"))
        .select(
            "item_id",
            marker.alias("marker"),
            "basis",
            build_proposed_text("search_terms").alias("proposed_terms"),
            F.when(~is_stray, F.col("product_category")).alias("product_category"),
            build_proposed_text("product_name").alias("proposed_name"),
            "offers",
            "bundles",
            "accessories",
            (F.col("offers") / F.col("all_offers")).alias("offer_share"),
            "price_median",
            "example_title",
        )
    )


def evaluate_against_reviews(offers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row of metrics for the output of `assign_offer_products` on the reviewed ``pairs``.

    ``purity`` is the fraction of pairs grouped together that are the same product (pairwise precision).
    ``recall`` is the fraction of same-product pairs that are grouped together.
    """
    pairs = reviews.dropna(subset="same_product")
    for side in "ab":
        markers = offers.select(
            "item_id",
            F.col("listing_id").alias(f"listing_{side}"),
            F.col("marker").alias(side),
        )
        pairs = pairs.join(markers, ["item_id", f"listing_{side}"])
    predicted_match = F.col("a").eqNullSafe(F.col("b"))
    actual_match = F.col("same_product")
    return pairs.agg(
        F.count("*").alias("pairs"),
        F.try_divide(
            F.count_if(predicted_match & actual_match), F.count_if(predicted_match)
        ).alias("purity"),
        F.try_divide(
            F.count_if(predicted_match & actual_match), F.count_if(actual_match)
        ).alias("recall"),
    )


def _get_offers_with_markers(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Return offers with their ``marker``, the name tokens they add to the search, and all name tokens in title order."""
    offers = materialise(_get_latest_offers(listings, entries), "offers")
    words = offers.select(
        *_OFFER_KEYS, "searched", F.posexplode("words").alias("place", "word")
    )
    is_extra_word = ~F.array_contains("searched", F.col("word"))
    offer_names = (
        join_totals(words, _extract_name_tokens(offers), ["word"])
        .groupBy(*_OFFER_KEYS)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.when(is_extra_word, F.struct("is_doubtful", "uses", "word"))
                )
            )["word"].alias("names"),
            F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                "in_order"
            ),
        )
    )
    offer_names = materialise(
        offer_names.filter(F.size("names") > 0).withColumn("rarest", F.col("names")[0]),
        "named-offers",
    )

    # A title that omits a name token is still grouped with the majority of titles containing its rarest token.
    name_counts = (
        offer_names.withColumn("rarest", F.explode("names"))
        .groupBy("item_id", "rarest", "names")
        .count()
    )
    majority_names = name_counts.groupBy("item_id", "rarest")
    majority_names = majority_names.agg(
        F.when(2 * F.max("count") > F.sum("count"), F.max_by("names", "count")).alias(
            "usual"
        )
    )
    names = F.when(
        null_as_false(F.array_size(F.array_except("names", "usual")) == 0),
        F.col("usual"),
    ).otherwise(F.col("names"))
    markers = join_totals(
        offer_names, majority_names, ["item_id", "rarest"]
    ).withColumn("names", F.slice(names, 1, 2))
    markers = markers.select(
        *_OFFER_KEYS, "in_order", "names", F.array_join("names", " ").alias("marker")
    )
    return offers.join(markers, _OFFER_KEYS, "left").fillna(
        {"marker": _CATCH_ALL_MARKER}
    )


def _get_latest_offers(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the latest titled row per offer, with title tokens as ``words`` and search tokens as ``searched``."""
    price = F.when(F.col("price") > 0, F.col("price")).alias("price")
    latest = (
        listings.dropna(subset=["listing_id", "title"])
        .groupBy(*_OFFER_KEYS)
        .agg(F.max(F.struct("search_date", price, "title", "seller_id")).alias("last"))
        .select(*_OFFER_KEYS, "last.*")
    )
    entry_tokens = entries.select(
        "item_id", F.coalesce(_tokenize("search_terms"), F.array()).alias("searched")
    )
    return latest.withColumn("words", _tokenize("title")).join(entry_tokens, "item_id")


def _tokenize(column_name: str) -> Column:
    return distinct_words(
        F.regexp_replace(
            fold_case_and_accents(F.col(column_name)),
            f"{_MODEL_CODE_SEPARATOR}|{_QUANTITY_PATTERN}",
            "",
        )
    )


def _extract_name_tokens(offers: DataFrame) -> DataFrame:
    """Return each name token as ``word`` with its count as ``uses``. Titles are deduplicated per entry and seller.

    Words too rare to classify are flagged ``is_doubtful`` and only used if an offer lacks two better name tokens.
    """
    titles = materialise(
        offers.select("item_id", "seller_id", "words").distinct(), "titles"
    )
    counts = titles.withColumn("word", F.explode("words")).groupBy("item_id", "word")
    counts = counts.agg(
        F.count("*").cast("double").alias("uses"),
        F.count_distinct("seller_id").alias("sellers"),
    )
    occurrences = F.col("uses")
    title_count = F.col("count")
    other_title_count = F.greatest(titles.count() - title_count, F.lit(1))
    # Probability that another title contains the word, within the search and outside it, summed over occurrences.
    within_score = F.sum(
        occurrences * (occurrences - 1) / F.greatest(title_count - 1, F.lit(1))
    )
    outside_score = F.sum(occurrences) * F.sum(occurrences / other_title_count) - F.sum(
        occurrences * occurrences / other_title_count
    )
    is_name = (F.max("sellers") >= MIN_SELLERS) & (
        within_score >= NAME_CONCENTRATION * outside_score
    )
    by_word = join_totals(
        counts, titles.groupBy("item_id").count(), ["item_id"]
    ).groupBy("word")
    word_stats = by_word.agg(
        F.sum(occurrences).alias("uses"), (~is_name).alias("is_doubtful")
    )
    return word_stats.filter(~F.col("is_doubtful") | (occurrences < _MIN_OCCURRENCES))


def _aggregate_products(offers: DataFrame) -> DataFrame:
    is_stray = 2 * F.count_if(
        F.size(F.array_except("searched", "words")) > 0
    ) > F.count("*")
    is_supported = (F.count_distinct("seller_id") >= MIN_SELLERS) | (
        (F.max(F.size("names")) == 2) & ~is_stray
    )
    support = offers.groupBy(*_PRODUCT_KEYS).agg(is_supported.alias("is_supported"))
    marker = F.when(F.col("is_supported"), F.col("marker")).otherwise(_CATCH_ALL_MARKER)
    assigned_offers = join_totals(offers, support, _PRODUCT_KEYS).withColumn(
        "marker", marker
    )

    price = F.col("price")
    median = F.col("price_median")
    is_catch_all = F.col("marker") == _CATCH_ALL_MARKER
    example = F.min(
        F.struct(
            -F.array_size("in_order"), F.length("title"), "title", "in_order", "names"
        )
    )
    added_name = F.array_union(
        F.array_intersect(example["in_order"], example["names"]), example["names"]
    )
    return (
        with_group_median(
            assigned_offers,
            _PRODUCT_KEYS,
            "price",
            "price_median",
            offers.select("item_id"),
        )
        .groupBy(*_PRODUCT_KEYS)
        .agg(
            F.when(is_catch_all, "rest")
            .when(is_stray, "stray")
            .otherwise("name")
            .alias("basis"),
            F.when(~is_catch_all, F.array_join(added_name, " ")).alias("added_name"),
            F.array_join(example["in_order"], " ").alias("full_name"),
            F.count("*").alias("offers"),
            F.count_if(price > median * PRICE_FACTOR).alias("bundles"),
            F.count_if(price < median / PRICE_FACTOR).alias("accessories"),
            F.max(median).alias("price_median"),
            example["title"].alias("example_title"),
        )
    )
