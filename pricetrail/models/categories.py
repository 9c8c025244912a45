"""Predict each search entry's category from the titles and categories of all other entries.

Each word in an entry's titles votes for the category in which other entries use it most. The vote is
weighted by the fraction of the entry's titles containing the word and by the word's purity (its share of
weight in that category). Subtracting an entry's own counts from the totals gives leave-one-out
predictions for the cost of training a single model.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.text import LETTERS, distinct_words
from pricetrail.operators.groups import join_totals
from pricetrail.session import materialise

# Weight of a word that appears in all of an entry's titles. Integer weights keep subtraction from totals exact.
_FULL_WEIGHT = 1000

# Exponent applied to a word's purity. Set high so that colours and marketing terms get negligible votes.
_VOTE_EXPONENT = 4


def suggest_categories(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the current category, suggested category and confidence (vote share) for each entry with titles."""
    word_weights = materialise(_word_weights(listings, entries), "entry-words")
    own_weight = F.when(
        F.col("product_category").isNotNull(), F.col("weight")
    ).otherwise(0)

    def subtract_own_weight(candidate: Column) -> Column:
        weight = candidate.weight - F.when(
            candidate.category == F.col("product_category"), own_weight
        ).otherwise(0)
        return F.struct(weight.alias("weight"), candidate.category.alias("category"))

    purity = F.col("leader.weight") / (F.col("total") - own_weight + _FULL_WEIGHT / 2)
    votes = (
        join_totals(word_weights, _top_categories(word_weights), ["word"], "left")
        .withColumn("leader", F.array_max(F.transform("leaders", subtract_own_weight)))
        .withColumn(
            "candidate", F.when(F.col("leader.weight") > 0, F.col("leader.category"))
        )
        .groupBy("item_id", "product_category", "candidate")
        .agg(
            F.sum(F.col("weight") * purity**_VOTE_EXPONENT)
            .cast("float")
            .cast("double")
            .alias("votes")
        )
    )
    return votes.groupBy("item_id", "product_category").agg(
        F.max(F.struct("votes", "candidate"))["candidate"].alias("suggested_category"),
        F.coalesce(F.try_divide(F.max("votes"), F.sum("votes")), F.lit(0.0)).alias(
            "confidence"
        ),
    )


def category_agreement_rate(suggestions: DataFrame) -> DataFrame:
    """Return one row with the number of categorised entries and the fraction that match their suggested category."""
    is_match = F.col("suggested_category").eqNullSafe(F.col("product_category"))
    return suggestions.dropna(subset="product_category").agg(
        F.count("*").alias("entries"), F.avg(is_match.cast("int")).alias("agreement")
    )


def _word_weights(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute a ``weight`` per entry and word from the fraction of the entry's distinct titles containing the word.

    An empty-string token is appended to every title. Its weak vote for the most common category is
    the fallback when no other word is informative.
    """
    titles = (
        listings.select("item_id", "title")
        .dropna()
        .distinct()
        .withColumn("title", F.lower("title"))
        .distinct()
    )
    title_words = F.array_append(distinct_words(F.col("title"), LETTERS), "")
    word_counts = (
        titles.select("item_id", F.explode(title_words).alias("word"))
        .groupBy("item_id", "word")
        .count()
    )
    title_counts = (
        titles.groupBy("item_id")
        .agg(F.count("*").alias("titles"))
        .join(entries, "item_id")
    )
    weight = F.ceil(_FULL_WEIGHT * F.col("count") / F.col("titles"))
    return join_totals(word_counts, title_counts, ["item_id"]).select(
        "item_id", "product_category", "word", weight.alias("weight")
    )


def _top_categories(word_weights: DataFrame) -> DataFrame:
    """Return each word's ``total`` weight and its top two categories as ``leaders``.

    Two are enough because leaving out an entry lowers the weight of only one category.
    """
    labelled = word_weights.dropna(subset="product_category")
    weights = labelled.groupBy("word", F.col("product_category").alias("category")).agg(
        F.sum("weight").alias("weight")
    )
    rank = F.row_number().over(
        Window.partitionBy("word").orderBy(F.desc("weight"), F.desc("category"))
    )
    return (
        weights.withColumn("place", rank)
        .filter(F.col("place") <= 2)
        .groupBy("word")
        .agg(F.collect_list(F.struct("weight", "category")).alias("leaders"))
        .join(weights.groupBy("word").agg(F.sum("weight").alias("total")), "word")
    )
